"""Backfill weekly layers from point-in-time alert versions."""

from collections.abc import Mapping
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    sequence,
    unix_micros,
)

from tacticmap.filesystem import FileSystem
from tacticmap.functions.labels import run_stamp
from tacticmap.functions.times import DAY, as_utc
from tacticmap.operators.enrich import build_facts, aggregate_facts
from tacticmap.operators.layers import (
    LAYER_INPUT_COLUMNS,
    layer_items,
    get_layers_with_titles,
)
from tacticmap.operators.search import (
    LOOKBACK_DAYS,
    filter_lookback,
    filter_min_severity,
)
from tacticmap.operators.versions import filter_recent_versions, versions_as_of
from tacticmap.sources.layer_files import (
    layer_path,
    read_layer_entries,
    write_layer_runs,
)
from tacticmap.workspace import discard, materialize

WEEK = timedelta(days=7)
RUNS_PER_BATCH = 13


def backfill_layers(
    alerts: DataFrame,
    catalog: DataFrame,
    output: str,
    project: str,
    first_run: datetime,
    last_run: datetime,
    days: int = LOOKBACK_DAYS,
    titles: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write the five layers for each weekly run from ``first_run`` to ``last_run`` to ``output``.

    Each run covers the alerts created in the preceding ``days``, using their versions as of the
    run time. Existing files are skipped, so rerunning resumes an interrupted backfill. Returns the
    entries read back from all the files, with their ``as_of``, ``layer`` and ``title``.
    """
    spark = alerts.sparkSession
    start = as_utc(first_run)
    runs = [start + n * WEEK for n in range((as_utc(last_run) - start) // WEEK + 1)]
    if not runs:
        raise ValueError("the last run is before the first")
    kinds = get_layers_with_titles(titles or {})
    paths = {
        (run, kind): layer_path(output, kind, project, run)
        for run in runs
        for kind in kinds
    }
    fs = FileSystem(spark, output)
    while missing := [
        document for document, path in paths.items() if not fs.exists(path)
    ]:
        batch_runs = [run for run in runs if run >= missing[0][0]][:RUNS_PER_BATCH]
        facts = build_facts(_search_alerts_by_run(alerts, batch_runs, days), catalog)
        aggregated = materialize(aggregate_facts(facts, "run", *LAYER_INPUT_COLUMNS))
        documents = [(run, kind) for run, kind in missing if run in batch_runs]
        write_layer_runs(
            layer_items(aggregated, kinds, ["run"]), output, project, documents
        )
        discard(aggregated)

    file_metadata = [
        {"file_name": path.rpartition("/")[2], "as_of": run, "layer": kind.name}
        for (run, kind), path in paths.items()
    ]
    entries = read_layer_entries(spark, list(paths.values()))
    documents = broadcast(spark.createDataFrame(pa.Table.from_pylist(file_metadata)))
    return documents.join(entries, "file_name").drop("file_name")


def _search_alerts_by_run(
    alerts: DataFrame, runs: list[datetime], days: int
) -> DataFrame:
    """Return the search results for each of the consecutive ``runs``, with its stamp in ``run``."""
    in_window = filter_lookback(alerts, runs[-1], (runs[-1] - runs[0]).days + days)
    tokens = expr(
        "transform(threat_indicators.ttps, t -> struct(t AS ttps)) threat_indicators"
    )
    columns = (
        "type",
        "severity",
        "create_time",
        "device_name",
        "sensor_action",
        tokens,
    )
    versions = versions_as_of(
        filter_recent_versions(alerts, in_window), runs[0], WEEK, len(runs), *columns
    )
    age_micros = unix_micros(lit(runs)[col("number")]) - unix_micros("create_time")
    return (
        filter_min_severity(versions)
        .withColumn("number", explode(sequence("from_time", "until_time")))
        .filter(age_micros.between(0, days * DAY))
        .withColumn("run", lit(list(map(run_stamp, runs)))[col("number")])
    )
