"""Feature extraction for the quality classifier: heuristic signals and hashed features."""

import re
from collections import Counter
from itertools import pairwise
from operator import eq
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

# Common English, German, French and Spanish function words.
STOP_WORDS = frozenset(b"""the of and to a in is that it for with as on be
    der die das und ist von mit zu den nicht
    le la les de des du et un une que pour dans
    el los las y en por con del se""".split())

# Word shapes collapse lowercase or non-ASCII runs to "a", uppercase runs to "A" and digits to "0".
_LETTERS = ascii_lowercase.encode() + bytes(range(128, 256))
_SHAPES = bytes.maketrans(
    _LETTERS + (ascii_uppercase + digits).encode(),
    b"a" * len(_LETTERS) + b"A" * 26 + b"0" * 10,
)
_is_plain_word = re.compile(rb"""[("]?(A|A?a)(['-]A?a)*[.,;:?]?[)"]?""").fullmatch
_is_all_caps = re.compile(rb"[^a]*A[^a]*").fullmatch
_has_symbol = re.compile(rb"[#$%&*<=>\\^_{|}~]").search
_has_punctuation = re.compile(rb"[^aA0]").search
_ends_sentence = re.compile(rb"""[.?][)"]?$""").search


class Signals(NamedTuple):
    """Quality signals for one text. All but the first two are fractions of the word count."""

    n_words: float
    variety: float
    plain: float
    capitals: float
    symbolic: float
    punctuated: float
    sentence_ends: float
    stop_words: float
    top_word: float
    stutter: float
    repeated_pairs: float


class TextProfile:
    """Word and word-shape counts for an entire UTF-8 text."""

    def __init__(self, text: bytes):
        words = text.lower().split()
        char_classes = np.frombuffer(b" " + text.translate(_SHAPES), np.uint8)
        self.n_words = len(words)
        self._sequence = words
        self._words = Counter(words)
        self._shapes = Counter(
            char_classes[1:][char_classes[1:] != char_classes[:-1]].tobytes().split()
        )
        self._n_stutters = sum(map(eq, words, words[1:]))

    def signals(self) -> Signals:
        """Compute the labeling function inputs. ``variety`` is the log type-token ratio."""
        total = max(self.n_words, 1)
        bigram_hashes = np.sort(
            np.fromiter(map(hash, pairwise(self._sequence)), np.int64)
        )

        def match_fraction(predicate) -> float:
            return (
                sum(count for shape, count in self._shapes.items() if predicate(shape))
                / total
            )

        return Signals(
            n_words=self.n_words,
            variety=np.log1p(len(self._words)) / np.log1p(total),
            plain=match_fraction(_is_plain_word),
            capitals=match_fraction(_is_all_caps),
            symbolic=match_fraction(_has_symbol),
            punctuated=match_fraction(_has_punctuation),
            sentence_ends=match_fraction(_ends_sentence),
            stop_words=sum(self._words.get(word, 0) for word in STOP_WORDS) / total,
            top_word=max(self._words.values(), default=0) / total,
            stutter=self._n_stutters / total,
            repeated_pairs=np.count_nonzero(bigram_hashes[1:] == bigram_hashes[:-1])
            / total,
        )

    def features(self, n_features: int) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct hashed feature indices and their values, ``sqrt(count / n_words)``.

        Each word contributes to three features: the word itself, its shape, and whether it is new,
        previously seen or a consecutive repeat.
        """
        n_distinct = len(self._words)
        counts = {b"shape " + shape: count for shape, count in self._shapes.items()}
        counts[b"new word"] = n_distinct
        counts[b"known word"] = self.n_words - n_distinct - self._n_stutters
        counts[b"same word"] = self._n_stutters
        counts.update(self._words)
        hashes = np.fromiter(map(xxh3_64_intdigest, counts), np.uint64, len(counts))
        indices, inverse = np.unique(
            hashes % np.uint64(n_features), return_inverse=True
        )
        totals = np.bincount(inverse, np.fromiter(counts.values(), float, len(counts)))
        return indices.astype(np.int32), np.sqrt(totals / max(self.n_words, 1)).astype(
            np.float32
        )
