"""Suffix-array deduplication: remove long byte substrings that occur more than once in a corpus.

The suffix array is built over phrases (see ``phrases``), which makes it about 50 times smaller
than a byte-level one. The result is still exact at the byte level:

1. Chunk each distinct text into phrases. A unique phrase cannot be inside a duplicate substring,
   so texts are split into runs of repeated phrases. A text shared by several documents is a
   duplicate in its entirety.
2. Sort the suffixes of all runs with the difference-cover algorithm.
3. A window inside the common prefix of two adjacent suffixes is a confirmed duplicate (``sure``).
4. A window that extends past that prefix into a mismatched phrase is a candidate (``doubtful``).
   If it is a duplicate, one of its copies is also a candidate: the suffixes that start with its
   complete phrases are contiguous, and each distinct context is adjacent to a different one at some
   point. Candidates therefore only need to be compared with each other. The same applies to windows
   that contain no complete phrase (``bare``).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    collect_list,
    count,
    expr,
    md5,
    monotonically_increasing_id,
    struct,
    unhex,
)

from tacticmap.llm.arrays import to_list_array, iter_numpy_arrays, python_values
from tacticmap.llm.cluster import ship_package, stage, stage_result
from tacticmap.llm.columns import pack_row, in_box, unpack_row, utf8_bytes
from tacticmap.llm.phrases import PhraseChunker, hash_slices
from tacticmap.llm.spans import (
    SPANS_TYPE,
    merge_spans,
    slices_outside_spans,
    positions_in,
    spans_column,
)
from tacticmap.llm.suffix_array import adjacent_common_prefixes, suffix_array

MIN_REPEAT_BYTES = 400


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every UTF-8 byte covered by a duplicate substring of ``length`` bytes.

    All occurrences are removed, including overlapping ones within a document. Matches never cross
    document boundaries. Phrases and windows are compared by 64-bit hash. Adds ``n_bytes``,
    ``n_removed``, ``removed_spans`` (maximal, end-exclusive byte ranges) and ``kept_bytes``, which
    is binary because a span may end inside a multi-byte character.

    Null text is treated as empty, and long text is never truncated. Rows with the same id and text
    count as one document and get the same result; all other rows are separate documents, even if
    their ids are equal or null. Empty input produces empty output. Other columns are preserved
    unless an output column overwrites them.
    """
    if length < 1:
        raise ValueError("a repeat needs at least one byte")
    ship_package(docs.sparkSession)
    phrasing = PhraseChunker(length)
    text = utf8_bytes(text_column)
    packed_df = pack_row(docs, key=unhex(md5(text)), id=struct(id_column), text=text)
    texts = packed_df.drop("row").filter(F.length("text") >= length)

    windows_df = stage_result(_find_candidate_windows, texts, phrasing)
    verified_df = stage(
        windows_df.join(_find_unique_windows(texts, windows_df, length), "doc", "left")
    )

    @arrow_udf(f"removed_spans {SPANS_TYPE}, kept_bytes binary")
    def remove_spans(
        texts: pa.Array, confirmed: pa.Array, candidates: pa.Array, unique: pa.Array
    ) -> pa.Array:
        windows = zip(
            iter_numpy_arrays(confirmed),
            iter_numpy_arrays(candidates),
            iter_numpy_arrays(unique),
        )
        spans = [_removed_spans(*doc_windows, length) for doc_windows in windows]
        kept_bytes = [
            b"".join(slices_outside_spans(text, doc_spans))
            for text, doc_spans in zip(python_values(texts), spans)
        ]
        columns = [spans_column(spans), pa.array(kept_bytes, pa.binary())]
        return pa.StructArray.from_arrays(columns, ["removed_spans", "kept_bytes"])

    text = utf8_bytes(in_box(text_column))
    result_df = packed_df.join(verified_df, "key", "left").select(
        "row",
        F.length(text).cast("bigint").alias("n_bytes"),
        remove_spans(text, "sure", "doubtful", "unique").alias("cut"),
    )
    result_df = result_df.selectExpr(
        "*", "cut.*", "n_bytes - length(cut.kept_bytes) AS n_removed"
    )
    return unpack_row(result_df, "n_bytes", "n_removed", "removed_spans", "kept_bytes")


def _find_candidate_windows(texts: DataFrame, phrasing: PhraseChunker) -> DataFrame:
    """Return ``key``, ``doc`` and the ``sure`` and ``doubtful`` windows of each text that has any.

    In this module, a set of windows is stored as a flat list of (start, end) pairs, each giving a
    range of window start offsets.
    """
    parsed_df = stage(_parse_phrases(texts, phrasing))
    runs_df = stage(_find_repeated_runs(parsed_df, phrasing))
    return (
        parsed_df.join(_compare_suffixes(runs_df, phrasing), "doc", "left")
        .selectExpr(
            "key",
            "doc",
            "if(is_copied, array(0, n_windows), sure) AS sure",
            "concat(bare, coalesce(doubtful, array())) AS doubtful",
        )
        .filter("size(sure) > 0 OR size(doubtful) > 0")
    )


def _parse_phrases(texts: DataFrame, phrasing: PhraseChunker) -> DataFrame:
    """Return ``key``, a ``doc`` id, ``symbols``, ``edges`` and ``bare`` for each distinct text."""

    @arrow_udf("symbols array<bigint>, edges array<int>, bare array<int>")
    def parse(texts: pa.Array) -> pa.Array:
        edges = [phrasing.edges(text) for text in python_values(texts)]
        symbols = map(phrasing.symbols, python_values(texts), edges)
        bare_windows = (phrasing.bare_windows(doc_edges).ravel() for doc_edges in edges)
        columns = [
            to_list_array(symbols, np.int64),
            to_list_array(edges, np.int32),
            to_list_array(bare_windows, np.int32),
        ]
        return pa.StructArray.from_arrays(columns, ["symbols", "edges", "bare"])

    return (
        texts.withColumn("n_windows", F.length("text") - phrasing.length + 1)
        .select("key", "n_windows", "id", parse("text").alias("parsed"))
        .groupBy("key", "n_windows")
        .agg(
            expr("min(id) != max(id) AS is_copied"), any_value("parsed").alias("parsed")
        )
        .selectExpr(
            "* EXCEPT (parsed)", "monotonically_increasing_id() AS doc", "parsed.*"
        )
    )


def _find_unique_positions(hashes_df: DataFrame) -> DataFrame:
    """For each ``doc``, collect into ``unique`` the positions whose ``hash`` is globally unique.

    Selecting unique hashes rather than duplicates avoids a join: frequent hashes are aggregated
    map-side and then filtered out.
    """
    return (
        hashes_df.groupBy("hash")
        .agg(
            count("*").alias("n"),
            F.min("doc").alias("doc"),
            F.min("place").alias("place"),
        )
        .filter("n = 1")
        .groupBy("doc")
        .agg(collect_list("place").alias("unique"))
    )


def _find_repeated_runs(parsed_df: DataFrame, phrasing: PhraseChunker) -> DataFrame:
    """Return each ``run`` of repeated phrases that, with its two neighbours, can contain a window.

    A run's ``edges`` extend one phrase beyond its ``symbols`` on each side.
    """
    unique_df = _find_unique_positions(
        parsed_df.selectExpr("doc", "posexplode(symbols) AS (place, hash)")
    )
    return (
        parsed_df.select("doc", "symbols", "edges")
        .join(unique_df, "doc", "left")
        .mapInArrow(
            partial(_split_at_unique_phrases, phrasing=phrasing),
            "doc bigint, symbols array<bigint>, edges array<int>",
        )
        .withColumn("run", monotonically_increasing_id())
    )


def _split_at_unique_phrases(
    batches: Iterator[pa.RecordBatch], phrasing: PhraseChunker
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids, run_symbols, run_edges = [], [], []
        list_columns = (
            iter_numpy_arrays(batch[name]) for name in ("symbols", "edges", "unique")
        )
        for doc_id, symbols, edges, unique_positions in zip(
            batch["doc"].to_pylist(), *list_columns
        ):
            split_points = np.concatenate(
                [[-1], np.sort(unique_positions), [len(symbols)]]
            )
            starts = split_points[:-1] + 1
            ends = split_points[1:]
            padded_edges = np.concatenate([edges[:1], edges, edges[-1:]])
            span_lengths = (
                padded_edges[ends + 2] + phrasing.overlap - padded_edges[starts]
            )
            is_valid = (starts < ends) & (span_lengths >= phrasing.length)
            for start, end in zip(starts[is_valid], ends[is_valid]):
                doc_ids.append(doc_id)
                run_symbols.append(symbols[start:end])
                run_edges.append(padded_edges[start : end + 3])
        yield pa.record_batch(
            {
                "doc": pa.array(doc_ids, pa.int64()),
                "symbols": to_list_array(run_symbols, np.int64),
                "edges": to_list_array(run_edges, np.int32),
            }
        )


def _compare_suffixes(runs_df: DataFrame, phrasing: PhraseChunker) -> DataFrame:
    """Compare adjacent suffixes to find the ``sure`` and ``doubtful`` windows of each ``doc``.

    Each window is assigned to the suffix that starts at the window's first complete phrase.
    """
    symbols_df = runs_df.selectExpr("run", "posexplode(symbols) AS (pos, symbol)")
    suffixes_df = stage_result(suffix_array, symbols_df, phrasing.depth)
    matches_df = adjacent_common_prefixes(symbols_df, suffixes_df, phrasing.depth)
    offset = phrasing.overlap - phrasing.length
    # Windows in [low, high) start in the phrase before the suffix. Those starting before ``inside``
    # end within the common prefix; those starting before ``near`` do not go past the next phrase.
    windows_df = matches_df.join(
        runs_df.select("run", "doc", "edges"), "run"
    ).selectExpr(
        "doc",
        "edges[pos] + 1 AS low",
        "edges[pos + 1] + 1 AS high",
        f"if(extends, greatest(low, least(high, edges[pos + shared + 1] + {offset})), low) inside",
        f"least(high, edges[pos + shared + 2] + {offset}) AS near",
    )

    def collect_spans(start: str, end: str) -> Column:
        return expr(
            f"flatten(collect_set(if({start} < {end}, array({start}, {end}), NULL)))"
        )

    return (
        windows_df.filter("low < near")
        .groupBy("doc")
        .agg(
            collect_spans("low", "inside").alias("sure"),
            collect_spans("inside", "near").alias("doubtful"),
        )
    )


def _find_unique_windows(
    texts: DataFrame, windows_df: DataFrame, length: int
) -> DataFrame:
    """For each ``doc``, collect into ``unique`` the start offsets of candidates with no match."""

    @arrow_udf("places array<int>, hashes array<bigint>")
    def hash_windows(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        positions, hashes = [], []
        for text, bounds in zip(python_values(texts), iter_numpy_arrays(candidates)):
            starts = _window_starts(bounds)
            window_hashes = hash_slices(text, starts, starts + length)
            order = np.argsort(window_hashes)
            # Two occurrences prove a duplicate. Drop the rest to shuffle less for periodic text.
            keep_mask = np.ones(len(order), bool)
            keep_mask[2:] = window_hashes[order[2:]] != window_hashes[order[:-2]]
            positions.append(starts[order[keep_mask]])
            hashes.append(window_hashes[order[keep_mask]])
        columns = [to_list_array(positions, np.int32), to_list_array(hashes, np.int64)]
        return pa.StructArray.from_arrays(columns, ["places", "hashes"])

    candidates_df = windows_df.filter("size(doubtful) > 0").select(
        "key", "doc", "doubtful"
    )
    return _find_unique_positions(
        texts.dropDuplicates(["key"])
        .join(candidates_df, "key")
        .select("doc", hash_windows("text", "doubtful").alias("own"))
        .selectExpr(
            "doc", "inline(arrays_zip(own.places, own.hashes)) AS (place, hash)"
        )
    )


def _window_starts(bounds: np.ndarray) -> np.ndarray:
    return positions_in(merge_spans(bounds[::2], bounds[1::2]))


def _removed_spans(
    confirmed: np.ndarray, candidates: np.ndarray, unique: np.ndarray, length: int
) -> np.ndarray:
    if not len(confirmed) + len(candidates):
        return np.empty((0, 2), np.int64)
    duplicate_starts = np.setdiff1d(
        _window_starts(candidates), unique, assume_unique=True
    )
    first_starts = np.concatenate([confirmed[::2], duplicate_starts])
    last_starts = np.concatenate([confirmed[1::2] - 1, duplicate_starts])
    return merge_spans(first_starts, last_starts + length)
