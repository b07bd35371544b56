"""Build the content of ATT&CK Navigator layers: heat maps with one entry per technique.

Three layers list devices or alerts as evidence for each entry. These lists are unbounded and skewed
towards a few techniques, so they are never collected into a single value: evidence stays at one row
per item, and entry totals are aggregated separately.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from tacticmap.functions.labels import alert_action_label, join_values
from tacticmap.operators.enrich import fact_count
from tacticmap.operators.joins import salted_join
from tacticmap.operators.ordering import top_per_group
from tacticmap.operators.watchlist import (
    distinct_report_ids,
    explode_report_tags,
    lookup_reports,
    watchlist_techniques,
)

MAX_EVIDENCE_ITEMS = 100
ENTRY_KEYS = ("layer", "technique_id", "tactic")
LAYER_INPUT_COLUMNS = ("technique_id", "tactic", "device_name", "id", "sensor_action")


@dataclass(frozen=True)
class LayerKind:
    """Scoring, evidence and display settings for a layer.

    The gradient normally ends at a score of 1, so all observed techniques share one colour. With
    ``scale_gradient`` it ends at the layer's maximum. ``title`` names its tab in the viewer.
    """

    name: str
    scored: bool = False
    evidence_title: str | None = None
    separator: str = ","
    description: str = "analytics"
    version: str = "4.2"
    color: str = "#78BE20"
    sorting: int | None = 3
    scale_gradient: bool = False
    title: str | None = None


# Layer definitions: evidence titles and separators, format versions and gradient colours.
BASIC = LayerKind("basic")
DEVICES = LayerKind("devices", evidence_title="Device(s)", separator=", ")
SCORE = LayerKind("score", scored=True)
SENSOR_ACTION = LayerKind(
    "sensor_action", True, evidence_title="Alert ID", separator=",\n\n"
)
ALERT_COUNT = LayerKind(
    "alert_count", True, evidence_title="Alert ID", separator=",\n\n"
)
WATCHLIST_COVERAGE = LayerKind(
    "watchlist", description="watchlist", version="4.1", color="#7F35B2", sorting=None
)

ANALYTICS_LAYERS = (BASIC, DEVICES, SCORE, SENSOR_ACTION, ALERT_COUNT)
EVIDENCE_LAYERS = (DEVICES, SENSOR_ACTION, ALERT_COUNT)


def get_layers_with_titles(titles: Mapping[str, str]) -> list[LayerKind]:
    """Return the analytics layers with ``titles`` applied by layer name."""
    if unknown := titles.keys() - {kind.name for kind in ANALYTICS_LAYERS}:
        raise ValueError(f"no layer is called {', '.join(sorted(unknown))}")
    return [replace(kind, title=titles.get(kind.name)) for kind in ANALYTICS_LAYERS]


def technique_scores(facts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count the facts per technique id and optional ``keys`` as ``score``."""
    return facts.groupBy(*keys, "technique_id").agg(fact_count(facts).alias("score"))


def max_score(
    scores: DataFrame, column: str = "score", keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``max_value``, the upper bound of the colour scale. Expects one row per technique."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return scores.selectExpr(
        "*", f"max({column}) OVER ({partition_clause}) AS max_value"
    )


def distinct_tactic_techniques(facts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the distinct technique-tactic pairs, including those with a null tactic."""
    return facts.select(*keys, "technique_id", "tactic").distinct()


def devices_by_technique(facts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the distinct device names, including null, per technique and non-null tactic."""
    facts_with_tactic = facts.filter("tactic IS NOT NULL")
    return facts_with_tactic.select(
        *keys, "technique_id", "tactic", "device_name"
    ).distinct()


def alert_actions_by_technique(facts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``n_facts`` and a ``label`` per technique, device, alert and sensor action."""
    return (
        facts.groupBy(*keys, "technique_id", "device_name", "id", "sensor_action")
        .agg(fact_count(facts).alias("n_facts"))
        .withColumn("label", alert_action_label("id", "sensor_action"))
    )


def alert_ids_by_technique(
    facts: DataFrame, distinct: bool = False, keys: Sequence[str] = ()
) -> DataFrame:
    """Return alert ids per technique; ``repeats`` is the id's fact count, or 1 if ``distinct``."""
    repeats = expr("max(1L)") if distinct else fact_count(facts)
    return facts.groupBy(*keys, "technique_id", "id").agg(repeats.alias("repeats"))


def _with_entry_defaults(entries: DataFrame) -> DataFrame:
    return entries.selectExpr(
        "*",
        "1L AS score",
        "'' AS color",
        "'' AS comment",
        "true AS enabled",
        "'' AS metadata",
        "false AS show_subtechniques",
    )


def layer_basic(facts: DataFrame) -> DataFrame:
    """Return one entry with a score of 1 per observed technique-tactic pair."""
    return _with_entry_defaults(distinct_tactic_techniques(facts))


def layer_watchlist(alerts: DataFrame, reports: DataFrame) -> DataFrame:
    """Return one entry with a score of 1 per technique tagged in reports the alerts reference."""
    referenced_reports = lookup_reports(reports, distinct_report_ids(alerts))
    return _with_entry_defaults(
        watchlist_techniques(explode_report_tags(referenced_reports))
    )


def layer_score(facts: DataFrame) -> DataFrame:
    """Return one entry per technique, scored by fact count, with the top score as ``max_value``."""
    return max_score(technique_scores(facts))


def _with_totals(
    items: DataFrame, totals: DataFrame, entry_keys: Sequence[str], item: str
) -> DataFrame:
    """Join each entry's totals to its items. There are few entries, so salting is cheap."""
    total_cols = [name for name in totals.columns if name not in entry_keys]
    joined = salted_join(totals, items, entry_keys, f"xxhash64({item})")
    return joined.selectExpr(*items.columns, *total_cols)


def layer_devices(facts: DataFrame) -> DataFrame:
    """Return one row per entry and device name; an entry with no names keeps one row with null."""
    entry_keys = ["technique_id", "tactic"]
    devices = devices_by_technique(facts)
    totals = devices.groupBy(*entry_keys).agg(expr("count(device_name) AS n_devices"))
    return (
        _with_totals(devices, totals, entry_keys, "device_name")
        .filter("device_name IS NOT NULL OR n_devices = 0")
        .selectExpr(*entry_keys, "device_name", "1L AS score", "n_devices")
    )


def layer_sensor_action(facts: DataFrame) -> DataFrame:
    """Return one row per technique and labelled alert, scored by the technique's row count.

    ``max_value`` matches the score layer's, so the two share a colour scale.
    """
    # This no-op filter stops n_facts from being pruned on either side of the join, which lets Spark
    # compute the labels once instead of once per side.
    labels = alert_actions_by_technique(facts).filter("n_facts > 0")
    totals = labels.groupBy("technique_id").agg(
        expr("count(*) AS score"), expr("sum(n_facts) AS all_facts")
    )
    scored = _with_totals(
        labels, max_score(totals, "all_facts"), ["technique_id"], "id"
    )
    return scored.drop("n_facts", "all_facts")


def layer_alert_count(facts: DataFrame) -> DataFrame:
    """Return one row per technique and alert id; ``score`` counts facts, ``distinct_score`` ids."""
    ids = alert_ids_by_technique(facts)
    totals = ids.groupBy("technique_id").agg(
        expr("sum(repeats) AS score"), expr("count(*) AS distinct_score")
    )
    return _with_totals(ids, max_score(totals), ["technique_id"], "id")


def to_layer_items(
    df: DataFrame,
    kind: LayerKind,
    keys: Sequence[str] = (),
    *,
    tactic: str = "NULL",
    item: str = "NULL",
    repeats: str = "1",
    n_facts: str = "NULL",
) -> DataFrame:
    """Project a layer's rows to the common item schema; keyword-only arguments are SQL expressions.

    An *item* row belongs to the entry identified by ``ENTRY_KEYS``. It lists ``item`` (null for
    none) ``repeats`` times as evidence, adds ``repeats`` to the score in scored layers, and
    represents ``n_facts`` facts.
    """
    return df.selectExpr(
        *keys,
        f"'{kind.name}' AS layer",
        "technique_id",
        f"string({tactic}) AS tactic",
        f"string({item}) AS item",
        f"bigint({repeats}) AS repeats",
        f"bigint({n_facts}) AS n_facts",
    )


def layer_items(
    facts: DataFrame,
    kinds: Sequence[LayerKind] = ANALYTICS_LAYERS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Build and union the items of the given analytics layers, optionally grouped by ``keys``.

    Each layer reads ``facts``, so pre-aggregate and materialize them first.
    """
    return reduce(
        DataFrame.unionByName,
        (_build_items_for_kind(facts, kind, keys) for kind in kinds),
    )


def _build_items_for_kind(
    facts: DataFrame, kind: LayerKind, keys: Sequence[str]
) -> DataFrame:
    match kind.name:
        case BASIC.name:
            return to_layer_items(
                distinct_tactic_techniques(facts, keys), kind, keys, tactic="tactic"
            )
        case DEVICES.name:
            devices = devices_by_technique(facts, keys)
            return to_layer_items(
                devices, kind, keys, tactic="tactic", item="device_name"
            )
        case SCORE.name:
            scores = technique_scores(facts, keys)
            return to_layer_items(scores, kind, keys, repeats="score", n_facts="score")
        case SENSOR_ACTION.name:
            labels = alert_actions_by_technique(facts, keys)
            return to_layer_items(labels, kind, keys, item="label", n_facts="n_facts")
        case ALERT_COUNT.name:
            ids = alert_ids_by_technique(facts, keys=keys)
            return to_layer_items(
                ids, kind, keys, item="id", repeats="repeats", n_facts="repeats"
            )
    raise ValueError(f"{kind.name} is not an analytics layer")


def layer_entries(
    items: DataFrame, keys: Sequence[str] = (), *aggregates: Column
) -> DataFrame:
    """Compute ``score``, ``n_items``, the layer's ``max_value`` and ``aggregates`` per entry.

    ``n_items`` counts evidence items. Items with null ``n_facts`` belong to an unscored layer,
    whose entries get a score of 1 and a null maximum.
    """
    entries = items.groupBy(*keys, *ENTRY_KEYS).agg(
        expr("if(count(n_facts) = 0, 1, sum(repeats)) AS score"),
        expr("sum(if(item IS NULL, 0, repeats)) AS n_items"),
        expr("sum(n_facts) AS all_facts"),
        *aggregates,
    )
    return max_score(entries, "all_facts", [*keys, "layer"]).drop("all_facts")


def _limit_items_per_entry(items: DataFrame, max_items: int) -> DataFrame:
    """Keep each entry's first items in sort order, capping total ``repeats`` at ``max_items``."""
    running_total = (
        f"sum(repeats) OVER (PARTITION BY {', '.join(ENTRY_KEYS)} ORDER BY position)"
    )
    return (
        top_per_group(items.filter("item IS NOT NULL"), ENTRY_KEYS, ["item"], max_items)
        .selectExpr(
            *ENTRY_KEYS,
            "item",
            f"repeats - greatest({running_total} - {max_items}, 0) repeats",
        )
        .filter("repeats > 0")
    )


def cap_items(items: DataFrame, max_items: int = MAX_EVIDENCE_ITEMS) -> DataFrame:
    """Limit each entry to its first ``max_items`` items so that a browser can load the document.

    The remainder is aggregated into one row with a null item to keep scores exact. ``items`` is
    read several times.
    """
    capped = _limit_items_per_entry(items, max_items)
    remainder = (
        items.unionByName(
            capped.withColumn("repeats", -col("repeats")), allowMissingColumns=True
        )
        .groupBy(*ENTRY_KEYS)
        .agg(expr("sum(repeats) AS repeats"), expr("sum(n_facts) AS n_facts"))
    )
    return capped.unionByName(remainder, allowMissingColumns=True)


def capped_evidence(items: DataFrame, max_items: int = MAX_EVIDENCE_ITEMS) -> DataFrame:
    """Return each entry's exact ``n_items`` and its first ``max_items`` joined as ``evidence``."""
    capped = _limit_items_per_entry(items, max_items).selectExpr(
        *ENTRY_KEYS, "array_repeat(item, int(repeats)) AS listed"
    )
    totals = layer_entries(items).select(*ENTRY_KEYS, "n_items")
    entries = (
        totals.unionByName(capped, allowMissingColumns=True)
        .groupBy(*ENTRY_KEYS)
        .agg(
            expr("max(n_items) AS n_items"),
            expr("sort_array(flatten(collect_list(listed))) AS listed"),
        )
    )
    evidence_exprs = (
        when(col("layer") == kind.name, join_values("listed", kind.separator))
        for kind in EVIDENCE_LAYERS
    )
    return entries.withColumn("evidence", coalesce(*evidence_exprs)).drop("listed")
