import os
from collections import Counter, defaultdict
from fractions import Fraction
from math import floor
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tacticmap.llm.packing import assemble_sequences, pack_documents
from tacticmap.llm.queries import mixture_packing
from tacticmap.llm.round_robin import DeficitRoundRobin
from tacticmap.llm.tokenizing import encoder_for, read_tokenizer
from tests.llm.corpus import to_multiset, documents, with_clashing_columns, words


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


def encode_text(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def sequence_lengths(pieces):
    """Return sequence lengths from (sequence_id, offset, length) pieces, asserting no gaps."""
    lengths = Counter()
    for sequence_id, offset, length in sorted(pieces):
        assert offset == lengths[sequence_id] and length > 0
        lengths[sequence_id] += length
    assert list(lengths) == list(range(len(lengths)))
    return list(lengths.values())


def test_closed_form_matches_iterative_deficit_round_robin():
    shares, window, n_rounds = [3, 1, 7, 2], 30, 52
    totals = np.array(shares) * window * n_rounds // sum(shares)
    scheduler = DeficitRoundRobin(totals, np.array(shares), window)
    deficits = [Fraction(0)] * len(shares)
    expected = defaultdict(list)
    for round_index in range(n_rounds):
        carry = offset = 0
        for queue, share in enumerate(shares):
            deficits[queue] += Fraction(window * share, sum(shares))
            n_tokens = floor(deficits[queue] + carry)
            expected[queue].append((round_index, offset, n_tokens))
            deficits[queue] -= n_tokens
            carry = carry + deficits[queue]
            offset = offset + n_tokens
        assert offset == window and max(map(abs, deficits)) < 1
    assert {
        q: list(scheduler.turns(q, 0, int(totals[q]))) for q in expected
    } == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 500), st.integers(0, 5)), max_size=5),
    st.integers(26, 70),
    st.integers(1, 90),
)
def test_windows_are_full_when_queues_are_split_or_exhausted(queues, window, step):
    totals, shares = np.array([(40, 1), *queues]).T
    scheduler = DeficitRoundRobin(totals, shares, window)
    pieces = [
        piece
        for queue, total in enumerate(totals.tolist())
        for start in range(0, total, step)
        for piece in scheduler.turns(queue, start, min(total, start + step))
    ]
    *full, last = sequence_lengths(pieces)
    assert set(full) <= {window} and last <= window and sum(full) + last == totals.sum()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(max_size=6) | st.sampled_from([" ", "\n", "'s", "\u0301", "Σ", "\x1c"])
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, parts):
    encoder = encoder_for(read_tokenizer())
    text = "".join(parts) + "<|endoftext|>"
    expected = encoder.packed(encode_text(tokenizer, text)[:-1])
    assert list(encoder(pa.array([text.encode(), b""]))) == [expected, b""]


def test_whitespace_preserving_tokenizer_encodes_full_text():
    tokenizer_json = read_tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    encoder = encoder_for(tokenizer_json)
    text = "two  words\n"
    expected = encoder.packed(
        encode_text(Tokenizer.from_str(tokenizer_json), text)[:-1]
    )
    assert list(encoder(pa.array([text.encode()]))) == [expected]


def test_sequences_match_target_shares_until_a_source_is_exhausted(spark):
    docs = [(n, words(40, n), "ab"[n % 2]) for n in range(40)]
    pieces = pack_documents(documents(spark, docs), {"a": 2, "b": 1}, 100).collect()
    tokens_from_a = Counter()
    for piece in pieces:
        tokens_from_a[piece.sequence_id] += piece.length * (piece.source == "a")
    *a_counts, _ = (tokens_from_a[n] for n in sorted(+tokens_from_a))
    assert (
        set(a_counts) == {66, 67} and abs(sum(a_counts) - len(a_counts) * 200 / 3) < 1
    )
    lengths = sequence_lengths(to_multiset(pieces, "sequence_id", "offset", "length"))
    assert set(lengths[:-1]) == {100} and len(lengths) > len(a_counts) + 1


def test_edge_case_rows_round_trip_through_packing(unkind_spark, tokenizer):
    docs = [(n, words(n * 3, n), [None, "", "a", f"rare{n}"][n % 4]) for n in range(30)]
    docs += [
        (None, "no id", "a"),
        (40, None, None),
        (41, " ", "a"),
        (42, words(30_000, 0), "a"),
    ]
    docs += [(43, "Ünï 中文 <|endoftext|>", "b")] * 2 + [(43, "same id", "b")]
    df = with_clashing_columns(documents(unkind_spark, docs), "ids", "offset")
    packed_df = pack_documents(df, sequence_tokens=100)
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 100, 7).collect()
    }

    actual = [
        (piece.doc_id, piece.doc_tokens, piece.start + n, token)
        for piece in pieces
        for n, token in enumerate(
            unpack_token_ids(sequences[piece.sequence_id].ids)[
                piece.offset : piece.offset + piece.length
            ]
        )
    ]
    encoded = [(doc_id, encode_text(tokenizer, text)) for doc_id, text, _ in docs]
    assert to_multiset(actual) == to_multiset(
        (i, len(ids), *pair) for i, ids in encoded for pair in enumerate(ids)
    )
    lengths = sequence_lengths(to_multiset(pieces, "sequence_id", "offset", "length"))
    assert lengths == [sequences[n].n_tokens for n in sorted(sequences)]
    assert set(lengths[:-1]) == {100}


@pytest.mark.parametrize(
    ("n_docs", "expected"), [(0, []), (3, [[1, 1, 1, 9, 9, 9]]), (4, [[1, 1, 1, 1]])]
)
def test_pads_short_sequence_unless_length_is_power_of_two(spark, n_docs, expected):
    packed_df = pack_documents(
        documents(spark, [(n, "") for n in range(n_docs)]), sequence_tokens=6
    )
    assert [
        unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df, 6, 9).collect()
    ] == expected


def test_query_packs_every_token_exactly_once(
    spark, sample_dir, sample_documents, tokenizer
):
    pieces = mixture_packing(spark, sample_dir).orderBy("doc_id", "start").collect()
    tokens_by_doc = {
        i: np.array(encode_text(tokenizer, text), "<u4") for i, text in sample_documents
    }
    packed_counts = Counter()
    for piece in pieces:
        tokens = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens),
        )
        assert piece.ids_crc32 == crc32(
            tokens[piece.start : piece.start + piece.length].tobytes()
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert set(
        sequence_lengths(to_multiset(pieces, "sequence_id", "offset", "length"))[:-1]
    ) == {2048}


@pytest.mark.parametrize("n_words", [1, 1023, 1024, 1025, 3000])
@pytest.mark.parametrize("odd_word", ["", "\x01", "a\x01"])
def test_batch_encoding_of_unseen_words_matches_tokenizer(tokenizer, n_words, odd_word):
    text = " ".join(
        [*(f"Wörd{n_words}x{n},{len(odd_word)}" for n in range(n_words)), odd_word]
    )
    encoder = encoder_for(read_tokenizer())
    expected = encoder.packed(encode_text(tokenizer, text)[:-1])
    assert list(encoder(pa.array([text.encode()]))) == [expected]


def test_pooled_sources_are_interleaved(spark):
    df = documents(spark, [(n, "the same words", f"s{n % 30}") for n in range(150)])
    starts_df = (
        pack_documents(df, {None: 1})
        .filter("start = 0")
        .orderBy("sequence_id", "offset")
    )
    order = [row.source for row in starts_df.collect()]
    assert [len(set(order[n : n + 30])) for n in range(0, 150, 30)] == [30] * 5
