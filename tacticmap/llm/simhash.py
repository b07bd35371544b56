"""Near-duplicate document detection using SimHash and multi-index hashing.

The search follows Norouzi, Punjani and Fleet, "Fast Exact Search in Hamming Space with Multi-Index
Hashing" (2014). It is exact: every pair of fingerprints within the distance threshold is matched.
"""

from functools import reduce
from itertools import combinations, islice, repeat
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tacticmap.llm.arrays import python_values
from tacticmap.llm.cluster import ship_package, stage
from tacticmap.llm.columns import as_long, pack_row, unpack_row, utf8_bytes
from tacticmap.llm.components import find_connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
N_SEGMENTS = 2

_DOC_KEY_TYPE = "struct<has_no_id: boolean, id: bigint, content: bigint>"
_FINGERPRINT_BITS = 64
_SEED = 42
_HASHES_PER_VOTE = (1 << 16) - 1


class _Segment(NamedTuple):
    """A fingerprint segment: its bit positions and the Hamming radius used to probe its table."""

    bits: list[int]
    radius: int


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    distinct: bool = False,
    n_segments: int = N_SEGMENTS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents by transitively matching fingerprints within ``max_distance`` bits.

    Adds ``fingerprint`` (the 64 bits as a bigint), ``component_id`` (the cluster's smallest id)
    and ``kept``, which is true for one document per cluster: the one with that id. Only distinct
    fingerprints are searched, so exact duplicates add no search cost.

    Null, empty or blank text has fingerprint 0, and text is never truncated. Rows with the same id
    and text are treated as one document: they get identical results, or are deduplicated if
    ``distinct`` is set. Ties between different texts with the same id are broken by content hash.
    Rows with a null id are matched normally, but sort after all other ids. Empty input returns an
    empty result. Other columns pass through, unless an added column overwrites them.
    """
    ship_package(docs.sparkSession)

    @arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        values = [fingerprint(text, shingle_words) for text in python_values(texts)]
        return pa.array(values, pa.int64())

    text = utf8_bytes(text_column)
    doc_id = as_long(id_column)
    doc_key = struct(isnull(doc_id), doc_id, xxhash64(text)).cast(_DOC_KEY_TYPE)
    keyed_docs = pack_row(docs, key=doc_key, text=text)
    fingerprints = stage(
        keyed_docs.select("key", fingerprint_udf("text").alias("node")).distinct()
    )
    nodes = stage(fingerprints.groupBy("node").agg(F.min("key").alias("first")))
    components = find_connected_components(
        find_near_fingerprints(nodes, max_distance, n_segments)
    )
    members = stage(
        nodes.join(components, "node", "left").selectExpr(
            "node", "first", "coalesce(component, node) AS component"
        )
    )
    canonical_keys = stage(
        members.groupBy("component").agg(F.min("first").alias("keeper"))
    )
    assignments = stage(
        fingerprints.join(members.join(canonical_keys, "component"), "node").selectExpr(
            "key",
            "node AS fingerprint",
            "keeper.id AS component_id",
            "key = keeper AS kept",
        )
    )
    output_docs = keyed_docs.dropDuplicates(["key"]) if distinct else keyed_docs
    return unpack_row(
        output_docs.join(assignments, "key", "left"),
        "fingerprint",
        "component_id",
        "kept",
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash of ``text``.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. The text is
    ASCII-lowercased and split on ASCII whitespace. Text with fewer than ``shingle_words`` words is
    treated as a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_VOTE):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_VOTE].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def find_near_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    n_segments: int = N_SEGMENTS,
) -> DataFrame:
    """Find ``neighbours`` within ``max_distance`` bits of the distinct fingerprints in ``node``.

    Every pair appears at least once, in either direction. There are no false negatives: a pair that
    exceeds the radius in every segment must differ in more than ``max_distance`` bits.
    """
    radius, remainder = divmod(max_distance, n_segments)
    segments = [
        _Segment(bits.tolist(), radius - (index > remainder))
        for index, bits in enumerate(
            np.array_split(np.arange(_FINGERPRINT_BITS), n_segments)
        )
    ]
    nodes = fingerprints.select("node")
    matches = [
        _probe_segment(nodes, segment, max_distance)
        for segment in segments
        if segment.radius >= 0
    ]
    return reduce(DataFrame.union, matches).filter("size(neighbours) > 0")


def _probe_segment(nodes: DataFrame, segment: _Segment, max_distance: int) -> DataFrame:
    """Probe one segment's hash table with the Hamming ball around every fingerprint.

    A bucket is scanned only if it is no larger than the Hamming ball over the remaining bits. For
    skewed buckets, that ball is enumerated and looked up instead. This bounds the cost per probe
    and avoids collecting a large bucket in one task.
    """
    other_bits = sorted(set(range(_FINGERPRINT_BITS)) - set(segment.bits))
    ball_size = sum(
        comb(len(other_bits), n_flips) for n_flips in range(max_distance + 1)
    )
    mask = _to_signed_int64([sum(1 << bit for bit in segment.bits)]).item()
    entries = nodes.withColumn("bucket", col("node").bitwiseAND(mask))
    # Matching is symmetric, so only the higher-valued bucket of a pair needs to probe the other.
    probes = (
        entries.withColumn(
            "flip", explode(_hamming_ball_masks(segment.bits, segment.radius))
        )
        .filter("(bucket ^ flip) <= bucket")
        .selectExpr("node", "flip", "bucket ^ flip AS bucket")
    )
    bucket_sizes = entries.groupBy("bucket").count()
    skewed_buckets = stage(
        bucket_sizes.filter(col("count") > ball_size).select("bucket")
    )
    bucket_members = (
        entries.join(skewed_buckets, "bucket", "left_anti")
        .groupBy("bucket")
        .agg(collect_list("node").alias("members"))
    )
    scan_matches = probes.join(bucket_members, "bucket").selectExpr(
        "node",
        f"filter(members, m -> bit_count(m ^ node) BETWEEN 1 AND {max_distance}) AS neighbours",
    )
    if skewed_buckets.isEmpty():
        return scan_matches
    lookup_matches = (
        probes.join(skewed_buckets, "bucket", "left_semi")
        .repartition("node")
        .withColumn("rest", explode(_hamming_ball_masks(other_bits, max_distance)))
        .filter(f"bit_count(flip | rest) BETWEEN 1 AND {max_distance}")
        .selectExpr("node", "node ^ (flip | rest) AS target")
        .join(nodes.selectExpr("node AS target"), "target", "left_semi")
    )
    return scan_matches.union(lookup_matches.selectExpr("node", "array(target)"))


def _hamming_ball_masks(bits: list[int], radius: int) -> Column:
    """Return an array literal of all masks with at most ``radius`` of ``bits`` set."""
    subsets = (
        subset for size in range(radius + 1) for subset in combinations(bits, size)
    )
    return lit(
        _to_signed_int64([sum(1 << bit for bit in subset) for subset in subsets])
    )


def _to_signed_int64(masks: list[int]) -> np.ndarray:
    return np.array(masks, np.uint64).view(np.int64)
