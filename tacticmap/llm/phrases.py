"""Content-defined chunking of bytes into overlapping phrases.

Boundaries depend only on nearby bytes, so identical substrings are split the same way at any
offset and a text can be indexed by phrase instead of by byte (Boucher et al., "Prefix-free parsing
for building big BWTs", 2019).
"""

from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from tacticmap.llm.spans import merge_spans

_GRAM_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_slices(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each slice of ``text``."""
    slices = map(text.__getitem__, map(slice, memoryview(starts), memoryview(ends)))
    return np.fromiter(map(xxh3_64_intdigest, slices), np.uint64, len(starts)).view(
        np.int64
    )


@dataclass(frozen=True)
class PhraseChunker:
    """Split text so that a window of ``length`` bytes contains about six complete phrases.

    A boundary is placed where the hash of an 8-byte n-gram is the strict minimum within ``radius``.
    The ``overlap`` bytes that determine a boundary belong to both adjacent phrases.
    """

    length: int

    @property
    def radius(self) -> int:
        return max(1, self.length // 16)

    @property
    def overlap(self) -> int:
        return 2 * self.radius + _GRAM_BYTES

    @property
    def depth(self) -> int:
        """Maximum number of phrases needed to cover a window: complete ones plus one at each end."""
        return max(0, self.length - self.overlap) // (self.radius + 1) + 2

    def edges(self, text: bytes) -> np.ndarray:
        """Return boundaries such that phrase ``i`` spans ``edges[i]`` to ``edges[i + 1] + overlap``.

        The first and last phrases extend one byte past the text, so no window fully contains them.
        """
        return np.concatenate([[-1], self._cuts(text), [len(text) + 1 - self.overlap]])

    def symbols(self, text: bytes, boundaries: np.ndarray) -> np.ndarray:
        """Return the hash of each phrase."""
        return hash_slices(
            text, np.maximum(boundaries[:-1], 0), boundaries[1:] + self.overlap
        )

    def bare_windows(self, boundaries: np.ndarray) -> np.ndarray:
        """Return start-offset spans of windows with no complete phrase, as in short-period text."""
        step = min(2, len(boundaries) - 1)
        return merge_spans(
            boundaries[:-step] + 1, boundaries[step:] + self.overlap - self.length
        )

    def _cuts(self, text: bytes) -> np.ndarray:
        if len(text) < self.overlap:
            return np.empty(0, np.int64)
        ngrams = np.ndarray(len(text) - _GRAM_BYTES + 1, "<u8", text, strides=1)
        hashes = ((ngrams * _HASH_MULTIPLIER) >> np.uint64(32)).astype(np.uint32)
        rolling_min, width = hashes, 1
        while width < self.radius:
            step = min(width, self.radius - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        neighbour_min = np.minimum(rolling_min[: -width - 1], rolling_min[width + 1 :])
        return np.flatnonzero(hashes[width:-width] < neighbour_min)
