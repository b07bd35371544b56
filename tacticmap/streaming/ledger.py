"""Deduplication across micro-batches, with no limit on how late a row may arrive."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tacticmap.operators.joins import prefilter_by_keys
from tacticmap.sources.tables import Load, Table, distinct_days
from tacticmap.streaming.base import cached


class Ledger:
    """Tracks the distinct keys (``day``, alert ``id`` and ``extra_keys``) a stream has counted.

    Keys are stored in day-partitioned files rather than streaming state, so old partitions are read
    only for late data. Record a batch only after writing all output derived from it, so that a
    replay after a partial failure flags the same rows as new.
    """

    def __init__(self, spark: SparkSession, path: str, extra_keys: Sequence[str]):
        self.table = Table(spark, path, day_column="day")
        self._columns = ["day", "id", *extra_keys]

    def recall(self, batch: DataFrame, days: Iterable[int]) -> DataFrame:
        """Read entries on ``days`` for the batch's alert ids; may include a few false positives."""
        if not self.table.version():
            return batch.select(*self._columns).limit(0)
        return prefilter_by_keys(self.table.read(days), batch, ["id"])

    def record(self, df: DataFrame, load: Load) -> None:
        """Append the keys in ``df``, which must not already be in the ledger."""
        self.table.append(df.select(*self._columns), load)

    @contextmanager
    def checking(self, batch: DataFrame, load: Load) -> Iterator[DataFrame]:
        """Yield an already deduplicated batch with an ``is_new`` flag; record new keys on success."""
        with cached(batch) as df:
            existing = self.recall(df, distinct_days(df, "day")).selectExpr(
                "*", "true AS known"
            )
            joined = df.join(existing, self._columns, "left")
            with cached(
                joined.selectExpr("* EXCEPT (known)", "known IS NULL AS is_new")
            ) as flagged:
                yield flagged
                self.record(flagged.filter("is_new"), load)
