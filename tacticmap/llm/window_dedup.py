"""Substring deduplication: remove word windows that also occur in an earlier document."""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_set
from xxhash import xxh3_64_intdigest

from tacticmap.llm.arrays import build_list_array, iter_numpy_arrays, python_values
from tacticmap.llm.cluster import ship_package, shuffle_partitions, stage
from tacticmap.llm.columns import as_long, pack_row, in_box, unpack_row, utf8_bytes
from tacticmap.llm.spans import (
    SPANS_TYPE,
    merge_spans,
    slices_outside_spans,
    spans_column,
)

WINDOW_WORDS = 50

# The bases of the two polynomial hashes. Both are odd, so they are invertible modulo 2 ** 64.
_BASE = 0x9E3779B97F4A7C15
_BUCKET_BASE = 0xD6E8FEB86659FD93
_INVERSES = {base: pow(base, -1, 1 << 64) for base in (_BASE, _BUCKET_BASE)}

_WINDOWS_PER_CHUNK = 1 << 20
_REMOVAL_SCHEMA = (
    f"n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}, kept binary"
)


def remove_repeated_windows(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Each window gets a 64-bit Rabin-Karp
    hash and is kept only in the document with the smallest id for that hash. In other documents,
    the duplicate windows are merged into maximal spans. Adds ``n_words``, ``n_removed``,
    ``removed_spans`` (word offsets, end exclusive) and ``kept_text`` (the remaining words, joined
    by single spaces).

    A second hash assigns each window to a partition, so the collision probability grows with
    partition size rather than corpus size.

    Null or empty text has no words, and long text is never truncated. Duplicates within a document
    are kept. Rows that share an id belong to one document and are not deduplicated against each
    other, so identical rows get identical results. Rows with a null id are excluded from matching.
    Empty input gives empty output. Other columns pass through unless an added column replaces them.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    ship_package(docs.sparkSession)
    packed = pack_row(docs, id=as_long(id_column), text=utf8_bytes(text_column))
    duplicates = stage(
        _find_repeated_windows(packed.select("id", "text").dropna(), window)
    )

    @arrow_udf(_REMOVAL_SCHEMA)
    def remove_windows_udf(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        return _remove_windows(texts, hashes, window)

    result = packed.join(duplicates, "id", "left").select(
        "row",
        remove_windows_udf(utf8_bytes(in_box(text_column)), "hashes").alias("cut"),
    )
    return unpack_row(
        result.select("row", "cut.*"),
        "n_words",
        "n_removed",
        "removed_spans",
        kept_text=col("kept").cast("string"),
    )


def window_hashes(words: list[bytes], window: int) -> np.ndarray:
    """Return the rolling hash of every run of ``window`` words."""
    return _rolling_hashes(_hash_words(words), window, _BASE)


def _hash_words(words: list[bytes]) -> np.ndarray:
    """Hash each word, prepending a zero as the initial value for prefix sums."""
    return np.fromiter(
        chain([0], map(xxh3_64_intdigest, words)), np.uint64, len(words) + 1
    )


def _rolling_hashes(word_hashes: np.ndarray, window: int, base: int) -> np.ndarray:
    """Compute each window's polynomial hash in ``base`` using prefix sums."""
    n_windows = len(word_hashes) - window
    if n_windows < 1:
        return np.empty(0, np.int64)
    prefix_sums = np.cumsum(
        word_hashes * np.full(len(word_hashes), base, np.uint64).cumprod()
    )
    inverse_powers = np.full(n_windows, _INVERSES[base], np.uint64).cumprod()
    return ((prefix_sums[window:] - prefix_sums[:-window]) * inverse_powers).view(
        np.int64
    )


def _distinct_windows(words: list[bytes], window: int, n_buckets: int) -> np.ndarray:
    """Return a 2 x n array with the hash and bucket of each distinct window.

    Requires at least ``window`` words.
    """
    word_hashes = _hash_words(words)
    hashes = _rolling_hashes(word_hashes, window, _BASE)
    # The low bits of the two polynomial hashes are correlated, so bucket on the high bits only.
    buckets = (_rolling_hashes(word_hashes, window, _BUCKET_BASE) >> 32) % n_buckets
    hash_order = np.argsort(hashes)
    distinct_indices = hash_order[_run_starts(hashes[hash_order])]
    return np.array([hashes[distinct_indices], buckets[distinct_indices]])


def _find_repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return, per ``id``, the ``hashes`` of windows that also occur under a smaller id.

    Windows are shuffled as arrays, batched by chunk and partition, to avoid per-row
    overhead.
    """
    n_buckets = shuffle_partitions(texts.sparkSession)
    bucketed_windows = texts.mapInArrow(
        partial(_hash_texts, window=window, n_buckets=n_buckets),
        "bucket int, settled boolean, hashes array<bigint>, ids array<bigint>",
    )
    return (
        bucketed_windows.repartitionById(n_buckets, "bucket")
        .selectExpr(
            "bucket", "settled", "inline(arrays_zip(hashes, ids)) AS (hash, id)"
        )
        .withColumn(
            "first_holder", F.min("id").over(Window.partitionBy("hash", "bucket"))
        )
        .filter("settled OR id > first_holder")
        .groupBy("id")
        .agg(collect_set("hash").alias("hashes"))
    )


def _hash_texts(
    batches: Iterator[pa.RecordBatch], window: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    doc_ids, doc_windows, n_windows = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["id"].to_pylist(), python_values(batch["text"])):
            if len(words := text.split()) >= window:
                doc_ids.append(doc_id)
                doc_windows.append(_distinct_windows(words, window, n_buckets))
                n_windows += doc_windows[-1].shape[1]
            if n_windows >= _WINDOWS_PER_CHUNK:
                yield _bucket_windows(doc_ids, doc_windows, n_buckets)
                doc_ids, doc_windows, n_windows = [], [], 0
    if doc_ids:
        yield _bucket_windows(doc_ids, doc_windows, n_buckets)


def _bucket_windows(
    doc_ids: list[int], doc_windows: list[np.ndarray], n_buckets: int
) -> pa.RecordBatch:
    """Assign a chunk's windows to buckets, using a hash's own bucket only for its smallest id.

    Occurrences under larger ids are known duplicates. They are flagged as ``settled`` and salted by
    id, so that a very common window does not skew a single bucket.
    """
    hashes, buckets = np.hstack(doc_windows)
    ids = np.repeat(doc_ids, [windows.shape[1] for windows in doc_windows])
    hash_order = np.argsort(hashes)
    starts = _run_starts(hashes[hash_order], buckets[hash_order])
    ids_by_hash = ids[hash_order]
    min_ids = np.repeat(
        np.minimum.reduceat(ids_by_hash, starts), np.diff(starts, append=len(ids))
    )
    is_duplicate = np.empty(len(ids), bool)
    is_duplicate[hash_order] = ids_by_hash > min_ids

    group_keys = (
        np.where(is_duplicate, (ids + hashes) % n_buckets, buckets) * 2 + is_duplicate
    )
    group_order = np.argsort(
        group_keys.astype(np.min_scalar_type(2 * n_buckets)), kind="stable"
    )
    unique_keys, lengths = np.unique(group_keys, return_counts=True)
    return pa.record_batch(
        {
            "bucket": (unique_keys // 2).astype(np.int32),
            "settled": unique_keys % 2 == 1,
            "hashes": build_list_array(lengths, hashes[group_order]),
            "ids": build_list_array(lengths, ids[group_order]),
        }
    )


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    changes = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(np.concatenate([[True], changes]))


def _remove_windows(
    texts: pa.Array, duplicate_hashes: pa.ListArray, window: int
) -> pa.StructArray:
    n_words = []
    n_removed = []
    spans = []
    kept_texts = []
    for text, hashes in zip(python_values(texts), iter_numpy_arrays(duplicate_hashes)):
        words = text.split()
        removed_spans = np.empty((0, 2), np.int64)
        if len(hashes):
            starts = np.flatnonzero(np.isin(window_hashes(words, window), hashes))
            removed_spans = merge_spans(starts, starts + window)
        kept_words = list(
            chain.from_iterable(slices_outside_spans(words, removed_spans))
        )
        n_words.append(len(words))
        n_removed.append(len(words) - len(kept_words))
        spans.append(removed_spans)
        kept_texts.append(b" ".join(kept_words))
    return pa.StructArray.from_arrays(
        [
            pa.array(n_words, pa.int64()),
            pa.array(n_removed, pa.int64()),
            spans_column(spans),
            pa.array(kept_texts, pa.binary()),
        ],
        ["n_words", "n_removed", "removed_spans", "kept"],
    )
