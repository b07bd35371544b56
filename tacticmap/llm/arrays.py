"""Small conversions between Arrow columns and NumPy arrays, for use inside tasks."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def python_values(column: pa.Array) -> Iterator:
    """The values of ``column`` one at a time, so that a batch of texts is never held twice."""
    return (value.as_py() for value in column)


def iter_numpy_arrays(column: pa.ListArray) -> Iterator[np.ndarray]:
    """Each list of numbers in ``column`` as an array; an empty one for null."""
    values, end = column.flatten().to_numpy(), 0
    for length in column.value_lengths().fill_null(0).to_pylist():
        end += length
        yield values[end - length : end]


def build_list_array(
    lengths: Sequence[int], values: np.ndarray | pa.Array
) -> pa.ListArray:
    """``values`` cut into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def to_list_array(parts: Iterable[np.ndarray], dtype: type) -> pa.ListArray:
    """One list for each array in ``parts``."""
    parts = list(parts)
    values = np.concatenate([np.empty(0, dtype), *parts], dtype=dtype, casting="unsafe")
    return build_list_array([len(part) for part in parts], values)


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """One row per vector, filled up with zeros to the longest vector or to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
