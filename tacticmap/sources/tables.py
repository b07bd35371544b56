"""Versioned Parquet tables with atomic commits.

Plain Parquet directories cannot be updated safely: an overwrite deletes the old data before the new
data is written. Here, each write goes to a new directory and becomes visible when a versioned
manifest listing the table's directories is renamed into place. An interrupted write leaves the last
version readable, and replaced directories are retained until ``clear_replaced`` is called. A table
supports one writer at a time.

Dates are passed as days since the Unix epoch, since Python dates do not cover Spark's full range.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, struct, unix_date
from pyspark.sql.types import StructType

from tacticmap.filesystem import FileSystem
from tacticmap.operators.joins import (
    prefilter_by_keys,
    split_by_keys,
    split_duplicate_candidates,
)
from tacticmap.operators.versions import latest_per_key

MAX_SEGMENTS = 24

# Up to this fraction of the largest segment's size, shuffling the other segments is cheaper than
# counting all keys.
_SMALL_CHANGE_RATIO = 0.05

_DAY_PARTITION_COLUMN = "table_day"
_NULL_DAY_PARTITION = "none"


class Load(NamedTuple):
    """A batch ID for idempotent writes. Numbers increase per source, like streaming batch IDs."""

    source: str
    number: int = 0


def distinct_days(df: DataFrame, column: str) -> list[int | None]:
    """Collect the distinct epoch days in a date column. The date range bounds the result size."""
    return [row[0] for row in df.select(unix_date(column)).distinct().collect()]


class Table:
    """A table stored as segments, each a directory produced by a single write.

    With ``day_column``, segments are partitioned by date, so days can be read and overwritten
    independently. ``merge`` combines rows for the same entity across segments. It must be
    commutative and associative, which makes the cost of an append independent of the table's size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        day_column: str | None = None,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        max_segments: int = MAX_SEGMENTS,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._day_column = day_column
        self._merge = merge or (lambda df: df)
        self._max_segments = max_segments
        self._files = FileSystem(spark, path)
        self._version = 0

    def version(self) -> int:
        """Return the number of commits so far, or 0 if the table has never been written."""
        # Versions are contiguous, so use exponential search from the last known version.
        step = 1
        while step:
            if self._files.exists(self._manifest_path(self._version + step)):
                self._version, step = self._version + step, 2 * step
            else:
                step //= 2
        return self._version

    def loads(self) -> dict[str, int]:
        """Return the last committed load number for each source."""
        return self._manifest()["loads"]

    def days(self) -> set[int | None]:
        """Return the days that contain rows."""
        partition_values = {segment["day"] for segment in self._manifest()["segments"]}
        return {
            None if value == _NULL_DAY_PARTITION else int(value)
            for value in partition_values
        }

    def folders(self) -> list[str]:
        """Return the segment directories of the current version."""
        return self._paths(self._manifest()["segments"])

    def read(self, days: Iterable[int | None] | None = None) -> DataFrame:
        """Read the current snapshot, optionally only ``days``. Later commits do not affect it."""
        segments, schema = self._segments(days)
        df = self._rows(segments, schema)
        return self._merge(df) if _has_overlapping_days(segments) else df

    def read_matching(
        self,
        lookup_keys: DataFrame,
        key_columns: Sequence[str],
        days: Iterable[int | None] | None = None,
    ) -> DataFrame:
        """Read rows matching ``lookup_keys`` on ``key_columns``, possibly with false positives.

        The filter is applied before segments are merged, so only the selected rows are shuffled.
        """
        return self._merge(
            prefilter_by_keys(
                self._rows(*self._segments(days)), lookup_keys, key_columns
            )
        )

    def append(
        self, df: DataFrame, load: Load | None = None, *, is_merged: bool = False
    ) -> None:
        """Append ``df``, unless ``load`` has already been committed.

        Set ``is_merged`` to skip a shuffle when ``df`` already has at most one row per entity.
        """
        manifest = self._manifest()
        if not _is_load_committed(manifest, load):
            merged = df if is_merged else self._merge(df)
            schema = _merge_schema(manifest, merged.schema)
            segments = manifest["segments"] + self._write(merged)
            self._commit(manifest, self._fold_small(segments, schema), schema, load)

    def replace(
        self,
        df: DataFrame,
        load: Load | None = None,
        days: Iterable[int | None] | None = None,
    ) -> None:
        """Overwrite the whole table or only ``days``, unless ``load`` has already been committed.

        A listed day with no rows in ``df`` becomes empty; other days keep their files.
        """
        manifest = self._manifest()
        if _is_load_committed(manifest, load):
            return
        if days is None:
            retained, schema = [], df.schema
        else:
            partition_values = _day_partition_values(days)
            retained = [
                segment
                for segment in manifest["segments"]
                if segment["day"] not in partition_values
            ]
            schema = _merge_schema(manifest, df.schema)
        self._commit(manifest, retained + self._write(df), schema, load)

    def compact(self) -> None:
        """Rewrite the table fully merged so that reads need no shuffle."""
        if _has_overlapping_days(self._manifest()["segments"]):
            self.replace(self.read())

    def clear_replaced(self) -> list[str]:
        """Delete unreferenced data directories written by this process.

        Returns the unreferenced directories of other runs, which are left for their owner to
        delete. Call this only after all readers of earlier versions have finished.
        """
        data_dir = f"{self.path}/data"
        referenced = {
            segment["folder"].split("/")[1] for segment in self._manifest()["segments"]
        }
        listing = self._files.entries(data_dir) if self._files.exists(data_dir) else []
        unreferenced = [
            f"{data_dir}/{entry.name}"
            for entry in listing
            if entry.name not in referenced
        ]
        return [path for path in unreferenced if not self._files.remove_if_own(path)]

    def _manifest(self) -> dict:
        version = self.version()
        if not version:
            return {
                "version": 0,
                "schema": StructType().jsonValue(),
                "segments": [],
                "loads": {},
            }
        return json.loads(self._files.read_text(self._manifest_path(version)))

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/manifests/{version:010d}.json"

    def _paths(self, segments: list[dict]) -> list[str]:
        return [f"{self.path}/{segment['folder']}" for segment in segments]

    def _segments(
        self, days: Iterable[int | None] | None = None
    ) -> tuple[list[dict], StructType]:
        manifest = self._manifest()
        if not manifest["version"]:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        segments = manifest["segments"]
        if days is not None:
            partition_values = _day_partition_values(days)
            segments = [
                segment for segment in segments if segment["day"] in partition_values
            ]
        return segments, StructType.fromJson(manifest["schema"])

    def _rows(self, segments: list[dict], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*self._paths(segments))

    def _write(self, df: DataFrame) -> list[dict]:
        write_dir = self._files.new_folder(f"{self.path}/data", "write")
        output_dir = f"{write_dir}/rows"
        relative_dir = output_dir.removeprefix(f"{self.path}/")
        if self._day_column:
            day = expr(
                f"coalesce(string(unix_date({self._day_column})), '{_NULL_DAY_PARTITION}')"
            )
            rebalanced = df.withColumn(_DAY_PARTITION_COLUMN, day).hint(
                "rebalance", _DAY_PARTITION_COLUMN
            )
            rebalanced.write.partitionBy(_DAY_PARTITION_COLUMN).parquet(output_dir)
            partitions = [
                entry.name
                for entry in self._files.entries(output_dir, _DAY_PARTITION_COLUMN)
            ]
            day_by_dir = {
                f"{relative_dir}/{name}": name.partition("=")[2] for name in partitions
            }
        else:
            df.write.parquet(output_dir)
            day_by_dir = {relative_dir: _NULL_DAY_PARTITION}
        return [
            {
                "folder": name,
                "day": day,
                "n_bytes": self._files.size(f"{self.path}/{name}"),
            }
            for name, day in day_by_dir.items()
        ]

    def _fold_small(self, segments: list[dict], schema: StructType) -> list[dict]:
        """Compact the small segments of each day that exceeds the segment limit.

        A segment is skipped while it is larger than all smaller ones combined, so each row is
        rewritten only a logarithmic number of times.
        """
        segments_by_day = defaultdict(list)
        for segment in sorted(segments, key=lambda segment: segment["n_bytes"]):
            segments_by_day[segment["day"]].append(segment)
        to_compact = []
        for candidates in segments_by_day.values():
            if len(candidates) > self._max_segments:
                while len(candidates) > 2 and candidates[-1]["n_bytes"] > sum(
                    s["n_bytes"] for s in candidates[:-1]
                ):
                    candidates.pop()
                to_compact += candidates
        if not to_compact:
            return segments
        retained = [segment for segment in segments if segment not in to_compact]
        return retained + self._write(self._merge(self._rows(to_compact, schema)))

    def _commit(
        self,
        previous_manifest: dict,
        segments: list[dict],
        schema: StructType,
        load: Load | None,
    ) -> None:
        manifest = {
            "version": previous_manifest["version"] + 1,
            "schema": schema.jsonValue(),
            "segments": segments,
            "loads": previous_manifest["loads"]
            | ({load.source: load.number} if load else {}),
        }
        temp_path = f"{self.path}/drafts/{uuid4().hex}.json"
        self._files.write_text(temp_path, json.dumps(manifest))
        self._files.publish(temp_path, self._manifest_path(manifest["version"]))


class KeyedTable(Table):
    """A table deduplicated by key, keeping the row that ranks highest by ``precedence``.

    With ``day_column``, all rows for a key must fall on the same day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        precedence: Sequence[str],
        max_segments: int = MAX_SEGMENTS,
        day_column: str | None = None,
    ):
        super().__init__(
            spark,
            path,
            day_column=day_column,
            merge=lambda df: latest_per_key(df, keys, precedence),
            max_segments=max_segments,
        )
        self._keys = list(keys)
        self._precedence = list(precedence)
        self._identity = list(dict.fromkeys([*keys, *precedence]))

    def read(self, days: Iterable[int | None] | None = None) -> DataFrame:
        return self._settled(days, ["*"])

    def read_columns(self, *expressions: str) -> DataFrame:
        """Read and merge only the key columns, the precedence columns and ``expressions``."""
        return self._settled(None, [*self._identity, *expressions])

    def lookup(self, lookup_keys: DataFrame, *expressions: str) -> DataFrame:
        """Return ``read_columns`` filtered to ``lookup_keys``, possibly with false positives."""
        projected = self._rows(*self._segments()).selectExpr(
            *self._identity, *expressions
        )
        return self._merge(prefilter_by_keys(projected, lookup_keys, self._keys))

    def merge_repeated(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key. Scans ``df`` several times but shuffles only duplicate candidates."""
        duplicate_candidates, unique_rows = split_duplicate_candidates(df, self._keys)
        return unique_rows.unionByName(self._merge(duplicate_candidates))

    def _settled(
        self, days: Iterable[int | None] | None, columns: list[str]
    ) -> DataFrame:
        """Merge segments on read. In large segments, only rows with duplicate keys are shuffled."""
        segments, schema = self._segments(days)
        sorted_segments = sorted(segments, key=lambda segment: segment["n_bytes"])
        base_segments = list(
            {segment["day"]: segment for segment in sorted_segments}.values()
        )
        base_rows = self._rows(base_segments, schema).selectExpr(*columns)
        if not _has_overlapping_days(segments):
            return base_rows
        delta_segments = [
            segment for segment in segments if segment not in base_segments
        ]
        delta_rows = self._rows(delta_segments, schema).selectExpr(*columns)
        if _total_bytes(delta_segments) > _SMALL_CHANGE_RATIO * _total_bytes(
            base_segments
        ):
            return self.merge_repeated(base_rows.union(delta_rows))
        matched, unmatched = split_by_keys(base_rows, delta_rows, self._keys)
        return unmatched.unionByName(self._merge(matched.union(delta_rows)))

    def improvements(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` and return rows with a new key or a higher precedence than stored."""
        deduplicated = self._merge(df)
        if not self.version():
            return deduplicated
        precedence = struct(*self._precedence)
        existing = self.lookup(df).select(*self._keys, precedence.alias("_held"))
        return (
            deduplicated.join(existing, self._keys, "left")
            .filter(isnull("_held") | (precedence > col("_held")))
            .drop("_held")
        )


def _is_load_committed(manifest: dict, load: Load | None) -> bool:
    return (
        load is not None
        and manifest["loads"].get(load.source, -math.inf) >= load.number
    )


def _total_bytes(segments: list[dict]) -> int:
    return sum(segment["n_bytes"] for segment in segments)


def _has_overlapping_days(segments: list[dict]) -> bool:
    return len({segment["day"] for segment in segments}) < len(segments)


def _day_partition_values(days: Iterable[int | None]) -> set[str]:
    return {_NULL_DAY_PARTITION if day is None else str(day) for day in days}


def _merge_schema(manifest: dict, incoming_schema: StructType) -> StructType:
    """Return the table schema with any new columns appended; raise if a column's type changes."""
    fields = {field.name: field for field in StructType.fromJson(manifest["schema"])}
    for field in incoming_schema:
        existing_type = fields.setdefault(field.name, field).dataType.simpleString()
        if existing_type != field.dataType.simpleString():
            raise ValueError(
                f"column {field.name} is {existing_type}, not {field.dataType.simpleString()}"
            )
    return StructType(list(fields.values()))
