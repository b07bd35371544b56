"""Distributed running counts and row numbers over a globally sorted DataFrame."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tacticmap.llm.cluster import ship_package, stage


def running_counts(
    df: DataFrame,
    order_by: Sequence[Column | str],
    keep_columns: Sequence[str],
    **conditions: Column
) -> DataFrame:
    """Return ``keep_columns`` and an inclusive running count of matching rows for each condition.

    Rows are sorted with one range shuffle and counted within each partition, then offset by the
    totals of preceding partitions. ``order_by`` should end in a unique column so that ties can be
    split across partitions.
    """
    ship_package(df.sparkSession)
    count_columns = list(conditions)

    def count_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = dict.fromkeys(count_columns, 0)
        for batch in batches:
            for name in count_columns:
                counts = totals[name] + np.cumsum(batch[name].to_numpy())
                totals[name] = counts.max(initial=totals[name])
                batch = batch.set_column(
                    batch.schema.get_field_index(name), name, pa.array(counts)
                )
            yield batch

    flags = [
        when(condition, 1).otherwise(0).cast("bigint").alias(c)
        for c, condition in conditions.items()
    ]
    sorted_df = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .select(*keep_columns, spark_partition_id().alias("slice"), *flags)
    )
    local_counts = stage(sorted_df.mapInArrow(count_in_partition, sorted_df.schema))

    # This unpartitioned window sees only one row per shuffle partition, regardless of table size.
    preceding_window = Window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_offsets = (
        local_counts.groupBy("slice")
        .agg(*(F.max(name).alias(name) for name in count_columns))
        .select(
            "slice",
            struct(
                *(F.sum(c).over(preceding_window).alias(c) for c in count_columns)
            ).alias("carry"),
        )
    )
    return local_counts.join(broadcast(partition_offsets), "slice").select(
        *keep_columns,
        *((col(c) + zeroifnull(col("carry")[c])).alias(c) for c in count_columns)
    )


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column | str], keep_columns: Sequence[str]
) -> DataFrame:
    """Return ``keep_columns`` and ``rank``, the 1-based row number when sorted by ``order_by``."""
    return running_counts(df, order_by, keep_columns, rank=lit(True))
