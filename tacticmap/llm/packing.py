"""Sequence packing that fills every training sequence according to the target source mixture."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    col,
    collect_list,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tacticmap.llm.arrays import python_values
from tacticmap.llm.cluster import ship_package, stage
from tacticmap.llm.columns import utf8_bytes
from tacticmap.llm.queues import Queues, Shares, shares_by_size, with_queue_offset
from tacticmap.llm.round_robin import DeficitRoundRobin
from tacticmap.llm.tokenizing import encoder_for, read_tokenizer

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
PADDING = 0

_ID_BYTES = 4
_PIECES_PER_BATCH = 4096
_PIECE_NUMERIC_COLUMNS = ("start", "length", "doc_tokens", "sequence_id", "offset")


def pack_documents(
    docs: DataFrame,
    shares: Shares | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    *,
    tokenizer_path: str | None = None,
    end_id: int = END_OF_DOCUMENT,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Tokenize documents and split them into pieces that fill sequences of ``sequence_tokens``.

    Each source is a queue of tokenized documents, shuffled by ``seed`` and each terminated by
    ``end_id``. Deficit round-robin fills every sequence from these queues in proportion to
    ``shares``, which default to the corpus's token proportions. Only the last sequence can be short.

    Returns one row per piece: ``doc_id``, ``source``, ``start`` (token offset in the document),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence) and ``ids``, packed as
    little-endian unsigned 32-bit integers. No other input column is read or returned.

    Null or empty text yields only ``end_id``, and long text spans multiple sequences. Null and
    unlisted sources go to the ``None`` queue. Every row is packed, even with a null or duplicate
    id; identical rows are adjacent in their queue. Empty input gives empty output.
    """
    ship_package(docs.sparkSession)
    tokenizer_definition = read_tokenizer(tokenizer_path)

    @arrow_udf("size bigint, ids binary")
    def tokenize(texts: pa.Array) -> pa.Array:
        encoder = encoder_for(tokenizer_definition)
        end_token = encoder.packed([end_id])
        token_ids = [encoded + end_token for encoded in encoder(texts)]
        token_counts = pa.array(
            [len(encoded) // len(end_token) for encoded in token_ids], pa.int64()
        )
        return pa.StructArray.from_arrays(
            [token_counts, pa.array(token_ids, pa.binary())], ["size", "ids"]
        )

    tokenized = stage(
        docs.select(
            col(id_column).alias("doc_id"),
            col(source_column).cast("string").alias("source"),
            xxhash64(lit(seed), id_column, text_column).alias("ticket"),
            tokenize(utf8_bytes(text_column)).alias("tokens"),
        ).select("doc_id", "source", "ticket", "tokens.*")
    )
    if shares is None:
        # Rounding adds fewer shares than this resolution, so each gets at least one token per sequence.
        shares = shares_by_size(
            tokenized, col("source"), col("size"), sequence_tokens // 2
        )
    queues = Queues(shares)
    queued_docs = tokenized.withColumn("queue", queues.number(col("source")))
    tokens_per_queue = np.zeros_like(queues.shares)
    for queue, n_tokens in queued_docs.groupBy("queue").agg(F.sum("size")).collect():
        tokens_per_queue[queue] = n_tokens

    scheduler = DeficitRoundRobin(tokens_per_queue, queues.shares, sequence_tokens)
    numeric_exprs = (f"size AS {name}" for name in _PIECE_NUMERIC_COLUMNS)
    schema = tokenized.selectExpr("doc_id", "source", *numeric_exprs, "ids").schema
    return with_queue_offset(queued_docs).mapInArrow(
        partial(_split_into_pieces, service=scheduler), schema
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = PADDING
) -> DataFrame:
    """Concatenate pieces by ``sequence_id``, returning ``n_tokens``, ``ids`` and ``piece_offsets``.

    A short sequence is padded to ``sequence_tokens`` unless its length is a power of two.
    """
    sequences = (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
        )
        .withColumn(
            "ids", expr("aggregate(pieces.ids, X'', (head, ids) -> concat(head, ids))")
        )
    )
    pad_token = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    padded_ids = rpad("ids", sequence_tokens * _ID_BYTES, pad_token)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded_ids).alias("ids"),
        col("pieces.offset").alias("piece_offsets"),
    )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], service: DeficitRoundRobin
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs = zip(
            *map(python_values, batch.select(["queue", "queue_offset", "size", "ids"]))
        )
        piece_metadata, token_ids = [], []
        for row_index, (queue, queue_offset, n_tokens, packed_ids) in enumerate(docs):
            uint32_bytes = (
                np.frombuffer(packed_ids, f"u{len(packed_ids) // n_tokens}")
                .astype("<u4")
                .tobytes()
            )
            start = 0
            for sequence_id, offset, length in service.turns(
                queue, queue_offset, queue_offset + n_tokens
            ):
                piece_metadata.append(
                    (row_index, start, length, n_tokens, sequence_id, offset)
                )
                token_ids.append(
                    uint32_bytes[start * _ID_BYTES : (start + length) * _ID_BYTES]
                )
                start += length
                if len(token_ids) == _PIECES_PER_BATCH:
                    yield _build_piece_batch(batch, piece_metadata, token_ids)
                    piece_metadata, token_ids = [], []
        if token_ids:
            yield _build_piece_batch(batch, piece_metadata, token_ids)


def _build_piece_batch(
    docs: pa.RecordBatch, piece_metadata: list[tuple], token_ids: list[bytes]
) -> pa.RecordBatch:
    row_indices, *numeric_columns = np.array(piece_metadata, np.int64).T
    doc_columns = {name: docs[name].take(row_indices) for name in ("doc_id", "source")}
    return pa.record_batch(
        doc_columns
        | dict(zip(_PIECE_NUMERIC_COLUMNS, numeric_columns))
        | {"ids": pa.array(token_ids, pa.binary())}
    )
