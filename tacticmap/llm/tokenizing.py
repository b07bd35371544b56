"""Encode text as token ids using a published vocabulary file."""

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tacticmap.llm.arrays import build_list_array, python_values

VOCABULARY_FILE = "word_bpe_49k.json"
MAX_CACHED_BYTES = 24 << 20

_BYTES_PER_BATCH = 5 << 20
_WORDS_PER_BATCH = 1024

# Delimits each word's token ids, using a control character that is rare in real text.
_WORD_SEPARATOR = b" \x01 "

# Synthetic text used to detect whether whitespace affects a tokenizer's output.
_PROBE_TEXT = " One two,  Three\n\nfour\t5 's é. "


def read_tokenizer(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file, defaulting to ``VOCABULARY_FILE`` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)).read_text(
        "utf-8"
    )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return the encoder for a tokenizer's JSON, cached per process and reused across tasks."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(Tokenizer.from_str(definition))


class Encoder:
    """Encodes UTF-8 text as packed token ids: uint16 if the vocabulary fits, otherwise uint32.

    If the tokenizer ignores whitespace, a text's ids are the concatenation of its words' ids. In
    that case each distinct word in a batch is encoded once, and the first words seen, which include
    the frequent ones, are cached up to roughly ``MAX_CACHED_BYTES``.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._typecode = "H" if max(tokenizer.get_vocab().values()) < 1 << 16 else "I"
        self._words = self._ids = pa.array([], pa.binary())
        self._end_ids = np.frombuffer(self._encode(_WORD_SEPARATOR), self._typecode)
        probe = pa.array([_PROBE_TEXT.encode()])
        self._drops_space = self._whole(probe) == self._by_word(probe)

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        encode = self._by_word if self._drops_space else self._whole
        batch_size = len(texts) // (texts.nbytes // _BYTES_PER_BATCH + 1) + 1
        for start in range(0, len(texts), batch_size):
            yield from python_values(
                encode(texts[start : start + batch_size].cast(pa.binary()))
            )
            # Workers are reused across tasks, so release pooled memory that other work may need.
            pa.default_memory_pool().release_unused()

    def packed(self, ids: list[int]) -> bytes:
        return array(self._typecode, ids).tobytes()

    def _encode(self, text: bytes) -> bytes:
        texts = [text.decode(errors="replace")]
        (encoding,) = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return self.packed(encoding.ids)

    def _whole(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self._encode, python_values(texts)), pa.binary())

    def _in_one_call(self, words: pa.Array) -> pa.Array:
        """Return each word's ids using one tokenizer call, which is much cheaper than one per word.

        Falls back to encoding each word separately if the separator ids are ambiguous.
        """
        joined_words = _WORD_SEPARATOR.join([*words.tolist(), b""])
        ids = np.frombuffer(self._encode(joined_words), self._typecode)
        is_separator = np.isin(ids, self._end_ids)
        if np.count_nonzero(is_separator) != len(words):
            return self._whole(words)
        offsets = (
            np.r_[0, np.flatnonzero(is_separator) - np.arange(len(words))]
            * ids.itemsize
        )
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(ids[~is_separator]),
        ]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def _by_word(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts.view(pa.string()))
        dict_encoded = words.flatten().view(pa.binary()).dictionary_encode()
        # Build the hash table on the batch rather than the cache, which keeps it much smaller.
        batch_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        batch_to_cache = np.full(len(dict_encoded.dictionary), -1)
        batch_to_cache[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        cache_indices = pa.array(batch_to_cache, mask=batch_to_cache < 0)
        new_words = dict_encoded.dictionary.filter(cache_indices.is_null())
        starts = range(0, len(new_words) + 1, _WORDS_PER_BATCH)
        new_ids = pa.concat_arrays(
            [
                self._in_one_call(new_words.slice(start, _WORDS_PER_BATCH))
                for start in starts
            ]
        )
        ids = pc.replace_with_mask(
            self._ids.take(cache_indices), cache_indices.is_null(), new_ids
        )
        if self._words.nbytes + self._ids.nbytes < MAX_CACHED_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        ids_per_text = build_list_array(
            words.value_lengths().to_numpy(), ids.take(dict_encoded.indices)
        )
        return pc.binary_join(ids_per_text, b"")
