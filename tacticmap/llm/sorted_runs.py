"""An append-only set of hashes, stored as LSM-style sorted runs in bucketed Parquet tables."""

import json
from functools import reduce
from itertools import count
from typing import NamedTuple, Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tacticmap.filesystem import FileSystem
from tacticmap.llm.cluster import STEP_SETTINGS, shuffle_partitions
from tacticmap.session import temporary_settings
from tacticmap.workspace import working_path

RUNS_PER_LEVEL = 2

# Spark ignores the sort order of bucket files unless this setting is enabled.
_MERGE_SETTINGS = {
    **STEP_SETTINGS,
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


class Run(NamedTuple):
    """Metadata for a run covering batches ``first`` to ``last``, compacted ``level`` times."""

    name: str
    level: int
    first: int
    last: int
    n_buckets: int
    columns: str


class SortedRuns:
    """A store of rows deduplicated by ``hash``. Use as a context manager, with a single writer.

    All runs share the same bucketing and are sorted within buckets, so a batch is shuffled and
    sorted once, then merge-joined against each run, which only needs a scan. When a level reaches
    ``runs_per_level`` runs, they are compacted into one run at the next level. This keeps both the
    run count and write amplification logarithmic in the number of batches.

    Runs are persisted in ``folder`` if given; otherwise they last for the application's lifetime.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        runs_per_level: int = RUNS_PER_LEVEL,
    ):
        if runs_per_level < 2:
            raise ValueError("a compaction needs at least two runs")
        self._spark = spark
        self._folder = folder or working_path(spark)
        self._files = FileSystem(spark, self._folder)
        self._runs_per_level = runs_per_level
        self._tables = {run: self._declare(run) for run in self._stored_runs()}
        self._n_buckets = (
            self.runs[0].n_buckets if self.runs else shuffle_partitions(spark)
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for run in self.runs:
            self._forget(run)

    @property
    def runs(self) -> list[Run]:
        return list(self._tables)

    def entries(self) -> DataFrame:
        """Return the rows of all runs. The result is valid until the next call to ``admit``."""
        return self._spark.read.schema(self.runs[0].columns).parquet(
            *map(self._path, self.runs)
        )

    def unseen(self, batch: DataFrame) -> DataFrame:
        """Return the rows of ``batch`` whose ``hash`` is not in any run."""
        new_rows = batch.repartition(self._n_buckets, "hash")
        for table in self._tables.values():
            run_hashes = self._spark.table(table).select("hash")
            new_rows = new_rows.join(run_hashes.hint("merge"), "hash", "left_anti")
        return new_rows

    def admit(self, batch: DataFrame) -> None:
        """Append the unseen rows of ``batch`` as a new run. Expects one row per ``hash``."""
        self._compact()
        batch_id = max((run.last for run in self.runs), default=-1) + 1
        self._add_run(self.unseen(batch), 0, batch_id, batch_id)

    def _compact(self) -> None:
        for level in count():
            level_runs = [run for run in self.runs if run.level == level]
            if len(level_runs) < self._runs_per_level:
                return
            merged = reduce(
                DataFrame.union,
                (self._spark.table(self._tables[run]) for run in level_runs),
            )
            first_batch = min(run.first for run in level_runs)
            last_batch = max(run.last for run in level_runs)
            self._add_run(
                merged.repartition(self._n_buckets, "hash"),
                level + 1,
                first_batch,
                last_batch,
            )
            for run in level_runs:
                self._forget(run)
                self._files.remove_if_own(f"{self._folder}/{run.name}")

    def _add_run(
        self, df: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> None:
        """Write a run, then commit its manifest, so an interruption leaves other runs intact."""
        folder = self._files.new_folder(self._folder, "run")
        table = _table_name()
        name = folder.rpartition("/")[2]
        run = Run(
            name, level, first_batch, last_batch, self._n_buckets, df.schema.toDDL()
        )
        with temporary_settings(self._spark, _MERGE_SETTINGS):
            writer = df.write.bucketBy(run.n_buckets, "hash").sortBy("hash")
            writer.saveAsTable(table, format="parquet", path=self._path(run))
        self._tables[run] = table
        self._files.write_text(f"{folder}/draft.json", json.dumps(run._asdict()))
        self._files.publish(f"{folder}/draft.json", f"{folder}/run.json")

    def _stored_runs(self) -> list[Run]:
        """List the committed runs in the folder that have not been superseded by a compaction."""
        entries = (
            self._files.entries(self._folder)
            if self._files.exists(self._folder)
            else []
        )
        manifest_paths = filter(
            self._files.exists, (f"{self._folder}/{e.name}/run.json" for e in entries)
        )
        committed = [
            Run(**json.loads(self._files.read_text(path))) for path in manifest_paths
        ]
        return [
            run
            for run in committed
            if not any(
                o.level > run.level and o.first <= run.first <= o.last
                for o in committed
            )
        ]

    def _declare(self, run: Run) -> str:
        table = _table_name()
        location = self._path(run).replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table} ({run.columns}) USING parquet LOCATION '{location}'"
            f" CLUSTERED BY (hash) SORTED BY (hash) INTO {run.n_buckets} BUCKETS"
        )
        return table

    def _forget(self, run: Run) -> None:
        """Drop a run's external table from the catalog, leaving its data files in place."""
        self._spark.sql(f"DROP TABLE {self._tables.pop(run)}")

    def _path(self, run: Run) -> str:
        return f"{self._files.resolve(f'{self._folder}/{run.name}')}/rows"


def _table_name() -> str:
    return f"tacticmap_run_{uuid4().hex}"
