"""Base class and shared helpers for streaming jobs.

Devices can report days late and every row must be counted, so no job uses a watermark to drop late
data. State is kept either in day-partitioned tables, where a micro-batch reads only the affected
days, or in Spark's state store, where a micro-batch accesses only its own keys.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from tacticmap.filesystem import FileSystem
from tacticmap.session import temporary_settings
from tacticmap.sources.tables import Load, Table

_DISK_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob:
    """A streaming job that maintains ``table``, with its checkpoint and tables in one folder.

    Each table records its last committed batch, so a batch replayed after a restart is applied
    exactly once. Jobs with ``large_state`` use RocksDB for state, unless the session overrides it.
    """

    output_mode = "append"
    large_state = False
    table: Table

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, df: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``write_batch``."""
        return df

    def write_batch(self, batch: DataFrame, load: Load) -> None:
        """Write one micro-batch to the job's tables."""
        self.table.append(batch, load)

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.table.read()

    def tables(self) -> list[Table]:
        """Return all tables that the job writes."""
        candidates = (getattr(attr, "table", attr) for attr in vars(self).values())
        return [candidate for candidate in candidates if isinstance(candidate, Table)]

    def start(
        self, df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with an interval such as ``"5 minutes"``, or ``availableNow`` if unset."""
        checkpoint_path = f"{self.folder}/checkpoint"
        if self.table.version() and not FileSystem(self.spark, checkpoint_path).exists(
            checkpoint_path
        ):
            # Batch ids would restart at 0, and the tables would skip those batches as replays.
            raise RuntimeError(
                f"{checkpoint_path} is gone; start the stream in a new folder"
            )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.transform(df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .foreachBatch(
                lambda batch, batch_id: self.write_batch(
                    batch, Load("stream", batch_id)
                )
            )
        )
        # A query copies the session config at startup, so the settings are only needed until then.
        with temporary_settings(
            self.spark, _DISK_STATE_SETTINGS if self.large_state else {}
        ):
            return writer.start()

    def catch_up(self, df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(df).awaitTermination()
        return self.read()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist and fully evaluate a batch, then unpersist it on exit.

    Stateful jobs need this even if they read the batch only once: state is committed as the output
    is consumed, and a table skips an already committed batch without reading it.
    """
    batch = batch.persist()
    try:
        batch.count()
        yield batch
    finally:
        batch.unpersist()


def aggregate_with_new_flag(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream by ``keys`` for update mode, with ``is_new`` true in a key's first batch.

    Unlike streaming ``dropDuplicates``, this partially aggregates duplicates before the shuffle.
    """
    # In a stream, current_timestamp() is the batch timestamp, which is stable across replays.
    return (
        df.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(expr("min(_batch_time) = max(_batch_time) AS is_new"), *aggregates)
    )
