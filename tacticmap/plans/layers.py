"""Queries that build analytics layer entries and layer documents from the stored alerts."""

from pyspark.sql import DataFrame, SparkSession

from tacticmap.operators import layers
from tacticmap.operators.enrich import aggregate_facts
from tacticmap.plans.inputs import AS_OF, PROJECT, read_facts
from tacticmap.plans.shared_sql import FACTS_CTE
from tacticmap.sources import layer_files
from tacticmap.workspace import materialize, scratch_folder

# evidence: one row per evidence item in the three evidence layers. The item may be null.
_EVIDENCE_CTE = f"""{FACTS_CTE},
evidence AS (
    SELECT DISTINCT 'devices' AS layer, technique_id, tactic, device_name AS item, ', ' AS separator
    FROM facts WHERE tactic IS NOT NULL
    UNION ALL
    SELECT 'alert_count', technique_id, NULL, id, ',' || chr(10) || chr(10) FROM facts
    UNION ALL
    SELECT 'sensor_action', technique_id, NULL, id || coalesce(' (' || sensor_action || ')', ''),
           ',' || chr(10) || chr(10)
    FROM (SELECT DISTINCT technique_id, device_name, id, sensor_action FROM facts)
)"""

# JSON leaf nodes common to all layer documents, as (path, value) pairs.
COMMON_LEAVES = """
    ('name', 'review'), ('domain', 'enterprise-attack'), ('filters.platforms.0', 'windows'),
    ('filters.platforms.1', 'linux'), ('filters.platforms.2', 'macOS'),
    ('gradient.colors.0', '#ffffff'), ('gradient.minValue', '0'), ('gradient.maxValue', '1'),
    ('metadata', '[]'), ('showTacticRowBackground', 'true'), ('tacticRowBackground', '#1d428a')"""


def _materialize_layer_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate facts to the layer input columns and materialize them for reuse across layers."""
    return materialize(
        aggregate_facts(read_facts(spark, data_dir), *layers.LAYER_INPUT_COLUMNS)
    )


def technique_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occurrence count of each technique, in ascending order."""
    return layers.technique_scores(read_facts(spark, data_dir)).orderBy(
        "score", "technique_id"
    )


TECHNIQUE_SCORES_SQL = f"""
WITH {FACTS_CTE} SELECT technique_id, count(*) AS score FROM facts GROUP BY technique_id
"""


def layer_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basic layer entries, one per distinct technique and tactic pair."""
    return layers.layer_basic(read_facts(spark, data_dir))


LAYER_BASIC_SQL = f"""
WITH {FACTS_CTE}
SELECT DISTINCT technique_id, tactic, 1::BIGINT AS score, '' AS color, '' AS comment,
       true AS enabled, '' AS metadata, false AS show_subtechniques
FROM facts
"""


def layer_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device layer entries, with one row per entry and affected device."""
    return layers.layer_devices(read_facts(spark, data_dir))


LAYER_DEVICES_SQL = f"""
WITH {FACTS_CTE}
SELECT *, 1::BIGINT AS score,
       count(device_name) OVER (PARTITION BY technique_id, tactic) AS n_devices
FROM (SELECT DISTINCT technique_id, tactic, device_name FROM facts WHERE tactic IS NOT NULL)
QUALIFY device_name IS NOT NULL OR n_devices = 0
"""


def layer_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score layer entries, with the maximum score for the colour scale."""
    return layers.layer_score(read_facts(spark, data_dir))


LAYER_SCORE_SQL = (
    f"SELECT *, max(score) OVER () AS max_value FROM ({TECHNIQUE_SCORES_SQL})"
)


def layer_sensor_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor-action layer entries, with one row per entry and labelled alert."""
    return layers.layer_sensor_action(read_facts(spark, data_dir))


LAYER_SENSOR_ACTION_SQL = f"""
WITH {FACTS_CTE}
SELECT *, id || coalesce(' (' || sensor_action || ')', '') AS label,
       count(*) OVER (PARTITION BY technique_id) AS score,
       (SELECT max(score) FROM ({TECHNIQUE_SCORES_SQL})) AS max_value
FROM (SELECT DISTINCT technique_id, device_name, id, sensor_action FROM facts)
"""


def layer_alert_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert-count layer entries, with one row per entry and alert ID."""
    return layers.layer_alert_count(read_facts(spark, data_dir))


LAYER_ALERT_COUNT_SQL = f"""
WITH {FACTS_CTE}
SELECT technique_id, id, repeats, score,
       count(*) OVER (PARTITION BY technique_id) AS distinct_score, max_value
FROM (SELECT technique_id, id, count(*) AS repeats FROM facts GROUP BY technique_id, id)
JOIN ({LAYER_SCORE_SQL}) USING (technique_id)
"""


def layer_capped_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three evidence layers, capped at 100 items per entry, with exact totals."""
    items = layers.layer_items(
        _materialize_layer_facts(spark, data_dir), layers.EVIDENCE_LAYERS
    )
    return layers.capped_evidence(materialize(items))


LAYER_CAPPED_EVIDENCE_SQL = f"""
WITH {_EVIDENCE_CTE},
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY layer, technique_id, tactic ORDER BY item NULLS LAST) AS position
    FROM evidence
)
SELECT layer, technique_id, tactic, count(item) AS n_items,
       coalesce(string_agg(if(position > 1, separator, '') || item, '' ORDER BY position)
                FILTER (position <= 100), '') AS evidence
FROM numbered GROUP BY layer, technique_id, tactic
"""


def analytics_layer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five layer documents with full evidence and read back their totals."""
    items = layers.layer_items(_materialize_layer_facts(spark, data_dir))
    write_result = layer_files.write_layers(
        items, scratch_folder(spark, "layers"), PROJECT, AS_OF
    )
    return layer_files.read_layer_totals(spark, write_result.paths)


ANALYTICS_LAYER_FILES_SQL = f"""
WITH {_EVIDENCE_CTE},
entries AS (
    SELECT layer, if(layer = 'devices', 1, count(*)) AS score,
           sum(length(item) + length(separator)) - max(length(separator)) AS chars
    FROM evidence GROUP BY layer, technique_id, tactic
    UNION ALL SELECT 'basic', 1, 0 FROM facts GROUP BY technique_id, tactic
    UNION ALL SELECT 'score', count(*), 0 FROM facts GROUP BY technique_id
)
SELECT layer, '20240226-000000_review_' || layer || '.json' AS file_name, count(score) AS n_entries,
       coalesce(sum(score), 0)::BIGINT AS score_sum,
       coalesce(sum(chars), 0)::BIGINT AS evidence_chars,
       if(layer IN ('basic', 'devices'), NULL,
          (SELECT max(score) FROM entries WHERE entries.layer = 'score')) AS max_value
FROM (SELECT unnest(['basic', 'devices', 'score', 'sensor_action', 'alert_count']) AS layer)
LEFT JOIN entries USING (layer) GROUP BY layer
"""


def score_layer_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the score layer document and read it back as flattened (path, value) rows."""
    layer_type = layers.SCORE
    items = layers.layer_items(read_facts(spark, data_dir), [layer_type])
    path = layer_files.layer_path(
        scratch_folder(spark, "layers"), layer_type, PROJECT, AS_OF
    )
    return layer_files.read_layer(
        spark, layer_files.write_layer(items, layer_type, PROJECT, path)
    )


SCORE_LAYER_DOCUMENT_SQL = f"""
WITH entries AS (
    SELECT *, row_number() OVER (ORDER BY technique_id) - 1 AS i FROM ({TECHNIQUE_SCORES_SQL})
)
SELECT * FROM (VALUES {COMMON_LEAVES}, ('description', 'analytics'), ('version', '4.2'),
                      ('sorting', '3'), ('gradient.colors.1', '#78BE20')) AS leaves(path, value)
UNION ALL
SELECT * FROM (VALUES ('legendItems.0.color', '#ffffff'),
                      ('legendItems.0.label', 'No alerts or events'),
                      ('legendItems.1.color', '#0091da'), ('legendItems.1.label', 'TTP identified'))
WHERE EXISTS (FROM entries)
UNION ALL
SELECT if(count(*) > 0, 'maxValue', 'legendItems'), coalesce(max(score)::VARCHAR, '[]') FROM entries
UNION ALL
SELECT 'techniques', '[]' WHERE NOT EXISTS (FROM entries)
UNION ALL
SELECT 'techniques.' || i || '.' || unnest(
       ['techniqueID', 'score', 'color', 'comment', 'enabled', 'metadata', 'showSubtechniques']),
       unnest([technique_id, score::VARCHAR, '', '', 'true', '[]', 'false'])
FROM entries
"""
