"""Utilities for half-open intervals within a text, stored as arrays of ``(start, end)`` rows."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tacticmap.llm.arrays import build_list_array

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans and return them sorted. Empty spans are dropped."""
    non_empty = starts < ends
    starts = np.sort(starts[non_empty])
    ends = np.sort(ends[non_empty])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return np.column_stack([starts[is_boundary[:-1]], ends[is_boundary[1:]]]).astype(
        np.int64
    )


def positions_in(spans: np.ndarray) -> np.ndarray:
    """Return all positions covered by ``spans``."""
    lengths = spans[:, 1] - spans[:, 0]
    return np.repeat(spans[:, 1] - np.cumsum(lengths), lengths) + np.arange(
        lengths.sum()
    )


def slices_outside_spans(items: Sequence, spans: np.ndarray) -> list[Sequence]:
    """Return the slices of ``items`` before, between and after the already merged ``spans``."""
    bounds = [0, *spans.ravel().tolist(), len(items)]
    return [items[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def spans_column(spans: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert per-row spans to an Arrow column of ``SPANS_TYPE``."""
    starts, ends = np.concatenate([np.empty((0, 2), np.int64), *spans]).T
    structs = pa.StructArray.from_arrays(
        [pa.array(starts), pa.array(ends)], ["start", "end"]
    )
    return build_list_array([len(row) for row in spans], structs)
