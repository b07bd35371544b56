"""Queries over the stored watchlist alerts and their reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tacticmap.functions.labels import join_values
from tacticmap.operators import layers, watchlist
from tacticmap.operators.reshape import flatten_structs
from tacticmap.plans.inputs import AS_OF, PROJECT, alerts_and_catalog, watchlist_alerts
from tacticmap.plans.layers import COMMON_LEAVES
from tacticmap.plans.shared_sql import (
    REPORT_RESPONSES_CTE,
    CURRENT_ALERTS_CTE,
    CURRENT_FACTS_CTE,
    REPORT_TECHNIQUES_CTE,
)
from tacticmap.schemas import REPORT_BODY
from tacticmap.sources import layer_files
from tacticmap.sources.csv_files import read_csv, write_watchlist_csv
from tacticmap.sources.report_answers import parse_reports, report_versions
from tacticmap.sources.stored import read_table
from tacticmap.workspace import materialize, scratch_folder

_TAGGED_REPORT = StructType([REPORT_BODY["id"], REPORT_BODY["tags"]])


def lookup_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened row per report referenced by a watchlist alert."""
    reports = read_table(spark, data_dir, "reports").select(
        "id", "title", "severity", "owner"
    )
    report_ids = watchlist.distinct_report_ids(watchlist_alerts(spark, data_dir))
    return flatten_structs(
        watchlist.lookup_reports(reports, report_ids), "report_", separator="_"
    )


LOOKUP_REPORTS_SQL = """
SELECT id AS report_id, title AS report_title, severity AS report_severity,
       owner.team AS report_owner_team, owner.feed AS report_owner_feed
FROM reports WHERE id IN (SELECT report_id FROM alerts WHERE type = 'WATCHLIST')
"""


def unresolved_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referenced report ids missing from ``reports``, with their latest lookup status."""
    alerts_by_report = watchlist_alerts(spark, data_dir).groupBy("report_id")
    alert_counts = alerts_by_report.agg(expr("count(DISTINCT id) AS n_alerts"))
    unresolved = watchlist.unresolved_reports(
        alert_counts, read_table(spark, data_dir, "reports")
    )
    return watchlist.with_last_lookup(
        unresolved, read_table(spark, data_dir, "report_responses")
    )


UNRESOLVED_REPORTS_SQL = """
SELECT report_id, count(DISTINCT id) AS n_alerts,
       (SELECT count(*) FROM report_responses WHERE requested_id = report_id) AS n_lookups,
       (SELECT http_status FROM report_responses WHERE requested_id = report_id
        ORDER BY fetched_at DESC, response_id DESC LIMIT 1) AS last_http_status
FROM alerts
WHERE type = 'WATCHLIST' AND report_id IS NOT NULL AND report_id NOT IN (SELECT id FROM reports)
GROUP BY report_id
"""


def report_tag_techniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per report and tag, with the technique id extracted from the tag."""
    tags = watchlist.explode_report_tags(read_table(spark, data_dir, "reports"))
    return tags.selectExpr("id AS report_id", "tag_pos", "tag", "technique_id")


REPORT_TAG_TECHNIQUES_SQL = """
SELECT id AS report_id, tag_pos::INTEGER AS tag_pos, tags[tag_pos + 1] AS tag,
       nullif(upper(regexp_extract(tag, '[tT][0-9]{4}')), '') AS technique_id
FROM (SELECT id, tags, unnest(if(len(tags) > 0, range(len(tags)), [NULL])) AS tag_pos FROM reports)
"""


def layer_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one watchlist layer entry per technique tagged in a triggered report."""
    reports = read_table(spark, data_dir, "reports")
    return layers.layer_watchlist(watchlist_alerts(spark, data_dir), reports)


LAYER_WATCHLIST_SQL = f"""
WITH {REPORT_TECHNIQUES_CTE}
SELECT DISTINCT technique_id, 1::BIGINT AS score, '' AS color, '' AS comment, true AS enabled,
       '' AS metadata, false AS show_subtechniques
FROM report_techniques JOIN alerts USING (report_id) WHERE type = 'WATCHLIST'
"""


def watchlist_layer_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the watchlist layer document, then read it back and return its leaf values."""
    kind = layers.WATCHLIST_COVERAGE
    items = layers.to_layer_items(layer_watchlist(spark, data_dir), kind)
    path = layer_files.layer_path(scratch_folder(spark, "layers"), kind, PROJECT, AS_OF)
    return layer_files.read_layer(
        spark, layer_files.write_layer(items, kind, PROJECT, path)
    )


WATCHLIST_LAYER_DOCUMENT_SQL = f"""
SELECT * FROM (VALUES {COMMON_LEAVES}, ('description', 'watchlist'), ('version', '4.1'),
                      ('gradient.colors.1', '#7F35B2'), ('legendItems', '[]')
              ) AS leaves(path, value)
UNION ALL
SELECT 'techniques', '[]' WHERE NOT EXISTS ({LAYER_WATCHLIST_SQL})
UNION ALL
SELECT 'techniques.' || i || '.' || unnest(
       ['techniqueID', 'score', 'color', 'comment', 'enabled', 'metadata', 'showSubtechniques']),
       unnest([technique_id, '1', '', '', 'true', '', 'false'])
FROM (SELECT *, row_number() OVER (ORDER BY technique_id) - 1 AS i FROM ({LAYER_WATCHLIST_SQL}))
"""


def watchlist_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join watchlist alerts to their reports, write them as CSV and read the records back."""
    enriched_alerts = watchlist.enrich_watchlist_alerts(
        watchlist_alerts(spark, data_dir, open_schema=True),
        read_table(spark, data_dir, "reports", open_schema=True),
    )
    path = write_watchlist_csv(enriched_alerts, scratch_folder(spark, "csv"), PROJECT)
    return read_csv(spark, path, enriched_alerts.schema).selectExpr(
        "id",
        "last_update_time",
        "reason",
        "report_id",
        "report_title_x",
        "report_title_y",
        "report_severity",
        "`report_owner.team` AS report_owner_team",
        "array_size(report_tags) AS n_tags",
    )


WATCHLIST_CSV_EXPORT_SQL = """
SELECT nullif(a.id, '') AS id, last_update_time, nullif(reason, '') AS reason,
       nullif(report_id, '') AS report_id, nullif(report_title, '') AS report_title_x,
       nullif(title, '') AS report_title_y, r.severity AS report_severity,
       nullif(owner.team, '') AS report_owner_team, len(tags)::INTEGER AS n_tags
FROM alerts AS a JOIN reports AS r ON a.report_id = r.id WHERE type = 'WATCHLIST'
"""


def watchlist_technique_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score tagged techniques by their current alerts and flag whether each is in the catalog."""
    alerts, catalog = alerts_and_catalog(spark, data_dir)
    reports = read_table(spark, data_dir, "reports")
    return watchlist.watchlist_technique_scores(alerts, reports, catalog)


WATCHLIST_TECHNIQUE_SCORES_SQL = f"""
WITH {CURRENT_FACTS_CTE}, {REPORT_TECHNIQUES_CTE}
SELECT technique_id, count(*) AS n_alerts, count(DISTINCT report_id) AS n_reports,
       count(DISTINCT device_id) AS n_devices, max(severity) AS max_severity,
       (technique_id IN (SELECT technique_id FROM usable)) IS TRUE AS in_catalog
FROM current_alerts JOIN report_techniques USING (report_id)
WHERE type = 'WATCHLIST' GROUP BY technique_id
"""


def report_tags_at_alert_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current watchlist alert to its report's techniques as of alert creation time."""
    parsed = parse_reports(
        read_table(spark, data_dir, "report_responses"), _TAGGED_REPORT
    )
    versions = report_versions(materialize(parsed.drop("body")))
    joined = watchlist.report_tags_at_alert_time(
        read_table(spark, data_dir, "alerts"), versions
    )
    return joined.withColumn("technique_ids", join_values("technique_ids", ","))


REPORT_TAGS_AT_ALERT_TIME_SQL = f"""
WITH {CURRENT_ALERTS_CTE}, {REPORT_RESPONSES_CTE},
versions AS (
    SELECT *, list_transform(tags, lambda t: nullif(upper(regexp_extract(t, '[tT][0-9]{{4}}')), ''))
           AS found
    FROM answered
)
SELECT a.id, report_id, response_id,
       if(response_id IS NULL, NULL,
          coalesce(array_to_string(list_sort(list_distinct(found)), ','), '')) AS technique_ids
FROM current_alerts AS a LEFT JOIN versions AS v ON v.id = report_id AND fetched_at <= create_time
WHERE type = 'WATCHLIST'
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY fetched_at DESC, response_id DESC) = 1
"""
