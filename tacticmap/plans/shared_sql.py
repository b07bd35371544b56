"""Shared DuckDB common table expressions (CTEs) used to build the ``*_SQL`` constants."""

# current_alerts: the latest version of each alert.
CURRENT_ALERTS_CTE = """
current_alerts AS (
    SELECT *, timezone('UTC', create_time)::DATE AS create_date FROM alerts
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_update_time DESC) = 1
)"""

# found: the weekly search results.
SEARCH_RESULTS_CTE = f"""{CURRENT_ALERTS_CTE},
found AS (
    SELECT * FROM current_alerts
    WHERE type IN ('CB_ANALYTICS', 'WATCHLIST') AND severity >= 1
      AND create_time BETWEEN TIMESTAMPTZ '2024-02-19 00:00:00+00'
                          AND TIMESTAMPTZ '2024-02-26 00:00:00+00'
)"""


def build_facts_cte(alerts_table: str, catalog_table: str = "techniques") -> str:
    """Build the indicators, tokens, usable, bridge and facts CTEs from the given relations."""
    return f"""
indicators AS (
    SELECT *, unnest(threat_indicators) AS indicator,
           generate_subscripts(threat_indicators, 1) - 1 AS indicator_pos
    FROM {alerts_table} WHERE type = 'CB_ANALYTICS'
),
tokens AS (
    SELECT *, nullif(regexp_extract(token, 'MITRE_([^_]*)_', 1), '') AS code
    FROM (SELECT *, unnest(if(len(indicator.ttps) > 0, indicator.ttps, [NULL])) AS token
          FROM indicators)
),
usable AS (SELECT * FROM {catalog_table} WHERE NOT x_mitre_is_subtechnique AND revoked IS NOT TRUE),
bridge AS (
    SELECT matrix, unnest(if(len(tactic) > 0, tactic, [NULL])) AS tactic, technique, technique_id
    FROM usable
),
facts AS (SELECT * FROM tokens JOIN bridge ON code = technique_id)"""


FACTS_CTE = build_facts_cte("alerts")

# facts: current alerts only; alert_techniques and alert_tactics: one row per distinct pair.
CURRENT_FACTS_CTE = f"""{CURRENT_ALERTS_CTE}, {build_facts_cte("current_alerts")},
alert_techniques AS (
    SELECT * FROM (SELECT DISTINCT id, technique_id FROM facts) JOIN current_alerts USING (id)
),
alert_tactics AS (
    SELECT * FROM (SELECT DISTINCT id, tactic FROM facts WHERE tactic IS NOT NULL)
    JOIN current_alerts USING (id)
)"""


def build_report_techniques_cte(reports_table: str) -> str:
    """Build the report_techniques CTE, extracting distinct technique IDs from report tags."""
    return f"""
report_techniques AS (
    SELECT DISTINCT id AS report_id, upper(regexp_extract(tag, '[tT][0-9]{{4}}')) AS technique_id
    FROM (SELECT id, unnest(tags) AS tag FROM {reports_table})
    WHERE regexp_matches(tag, '[tT][0-9]{{4}}')
)"""


REPORT_TECHNIQUES_CTE = build_report_techniques_cte("reports")


def _json_string_sql(expr: str, path: str) -> str:
    return f"if(json_type({expr}, '$.{path}') = 'VARCHAR', {expr} ->> '$.{path}', NULL)"


def _json_boolean_sql(expr: str, path: str) -> str:
    return f"if(json_type({expr}, '$.{path}') = 'BOOLEAN', ({expr} ->> '$.{path}') = 'true', NULL)"


def _json_integer_sql(expr: str, path: str, sql_type: str = "INTEGER") -> str:
    is_integer = f"json_type({expr}, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    return f"if({is_integer}, try_cast({expr} ->> '$.{path}' AS {sql_type}), NULL)"


def _time(expr: str, path: str) -> str:
    return f"try_cast({_json_string_sql(expr, path)} AS TIMESTAMPTZ)"


def _json_array_sql(expr: str, path: str) -> str:
    is_array = f"json_type({expr}, '$.{path}') = 'ARRAY'"
    return f"if({is_array}, json_extract({expr}, '$.{path}[*]'), NULL)"


def _json_string_array_sql(expr: str, path: str) -> str:
    element_sql = "if(json_type(t) = 'VARCHAR', t ->> '$', NULL)"
    return f"list_transform({_json_array_sql(expr, path)}, lambda t: {element_sql})"


# exports: the parsed export files; exported: one typed row per element of each results array.
EXPORTED_ALERTS_CTE = f"""
exports AS (
    SELECT *, {_json_array_sql("doc", "results")} AS results,
           {_json_integer_sql("doc", "num_found", "BIGINT")} AS num_found
    FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS doc FROM alert_exports)
),
exported AS (
    SELECT *, {_json_string_sql("a", "id")} AS id, {_json_string_sql("a", "type")} AS type,
           {_json_integer_sql("a", "severity")} AS severity,
           {_time("a", "create_time")} AS create_time,
           {_time("a", "last_update_time")} AS last_update_time,
           {_json_string_sql("a", "device_name")} AS device_name, {_json_string_sql("a", "reason")} AS reason,
           {_json_string_sql("a", "report_id")} AS report_id, {_json_string_sql("a", "sensor_action")} AS sensor_action,
           {_json_string_sql("a", "workflow.state")} AS workflow_state,
           list_transform({_json_array_sql("a", "threat_indicators")},
                          lambda i: {{'ttps': {_json_string_array_sql("i", "ttps")}}}) AS threat_indicators
    FROM (SELECT export_id, alert_type, exported_at, unnest(results) AS a,
                 (generate_subscripts(results, 1) - 1)::INTEGER AS position
          FROM exports)
)"""

# releases: catalog downloads that parse as JSON arrays; downloaded: their entries;
# newest_catalog: the entries of the latest valid release.
CATALOG_RELEASES_CTE = f"""
releases AS (
    SELECT * FROM (SELECT release_id, if(json_valid(body), body, NULL)::JSON AS doc
                   FROM catalog_files)
    WHERE json_type(doc) = 'ARRAY'
),
downloaded AS (
    SELECT release_id, position, {_json_string_sql("e", "technique_id")} AS technique_id,
           {_json_string_sql("e", "technique")} AS technique, {_json_string_sql("e", "matrix")} AS matrix,
           {_json_string_array_sql("e", "tactic")} AS tactic,
           {_json_boolean_sql("e", "x_mitre_is_subtechnique")} AS x_mitre_is_subtechnique,
           {_json_boolean_sql("e", "revoked")} AS revoked, {_json_string_sql("e", "source.edition")} AS source_edition
    FROM (SELECT release_id, unnest(entries) AS e,
                 (generate_subscripts(entries, 1) - 1)::INTEGER AS position
          FROM (SELECT release_id, json_extract(doc, '$[*]') AS entries FROM releases))
),
newest_catalog AS (
    SELECT * FROM downloaded WHERE release_id = (SELECT max(release_id) FROM releases)
)"""

# answered: the valid report responses; latest_answers: the latest valid response per report.
REPORT_RESPONSES_CTE = f"""
answered AS (
    SELECT response_id, fetched_at, {_json_string_sql("doc", "id")} AS id, {_json_string_sql("doc", "title")} AS title,
           {_json_integer_sql("doc", "severity")} AS severity, {_json_string_sql("doc", "owner.team")} AS team,
           {_json_string_array_sql("doc", "tags")} AS tags
    FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS doc FROM report_responses)
    WHERE json_type(doc, '$.id') = 'VARCHAR'
),
latest_answers AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS n_valid FROM answered
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC) = 1
)"""
