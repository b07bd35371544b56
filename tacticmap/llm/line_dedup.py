"""Line deduplication against levelled sorted runs of line hashes, using only the DataFrame API."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    btrim,
    col,
    collect_set,
    expr,
    length,
    lit,
    md5,
    posexplode,
    size,
    split,
    unhex,
    xxhash64,
    zeroifnull,
)

from tacticmap.llm.cluster import stage
from tacticmap.llm.columns import (
    as_long,
    pack_row,
    in_box,
    lower_ascii,
    text_or_empty,
    unpack_row,
)
from tacticmap.llm.sorted_runs import RUNS_PER_LEVEL, SortedRuns
from tacticmap.operators.joins import prefilter_by_keys

MIN_KEY_CHARS = 20
MIN_DOCUMENTS = 3
N_BATCHES = 4

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def drop_common_lines(
    docs: DataFrame,
    min_chars: int = MIN_KEY_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    *,
    n_batches: int = N_BATCHES,
    runs_per_level: int = RUNS_PER_LEVEL,
    index_folder: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop lines found in at least ``min_documents`` documents from all but the highest-id one.

    Text is split on line feeds. Lines are compared by a 128-bit hash of their key: the line with
    ASCII whitespace trimmed and A to Z lowercased. Lines with keys shorter than ``min_chars`` are
    always kept. Documents are indexed in ``SortedRuns`` in ``n_batches`` batches by descending id,
    so a key is owned by the first batch to insert it; the number of batches does not affect the
    result. Adds ``n_lines``, ``n_dropped`` and ``kept_text``.

    If ``index_folder`` is set, the runs are persisted there for incremental loads. A key keeps the
    owner assigned by an earlier load, which also counts towards ``min_documents``. Loads are
    idempotent.

    Null or empty text is treated as one empty line, and long text is never truncated. Rows with the
    same id count as one document, so duplicate rows get identical results. Rows with a null id are
    not counted and keep all their lines. Empty input gives empty output. Other columns pass
    through, unless an added column replaces them.
    """
    text = text_or_empty(text_column)
    packed_docs = pack_row(
        docs, id=as_long(id_column), content=xxhash64(text), text=text
    )
    lines = stage(_hash_lines(packed_docs.filter("id IS NOT NULL"), min_chars))
    with SortedRuns(docs.sparkSession, index_folder, runs_per_level) as index:
        is_first_load = not index.runs
        for batch in _descending_batches(lines, n_batches):
            index.admit(batch.groupBy("hash").agg(F.max("id").alias("id")))
        line_owners = (
            index.entries()
            if is_first_load
            else prefilter_by_keys(index.entries(), lines, ["hash"])
        )
    duplicate_lines = stage(lines.join(line_owners, ["hash", "id"], "left_anti"))
    duplicate_doc_counts = (
        duplicate_lines.select("hash", "id").distinct().groupBy("hash").count()
    )
    common_hashes = stage(
        duplicate_doc_counts.filter(col("count") + 1 >= min_documents).select("hash")
    )
    dropped_lines = stage(
        duplicate_lines.join(common_hashes, "hash", "left_semi")
        .groupBy("id", "content")
        .agg(collect_set("line_no").alias("dropped"))
    )
    result = (
        packed_docs.join(dropped_lines, ["id", "content"], "left")
        .withColumn("text", text_or_empty(in_box(text_column)))
        .withColumn("lines", _split_lines())
    )
    kept_lines_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), dropped), n -> lines[n])"
    )
    return unpack_row(
        result,
        n_lines=size("lines").cast("bigint"),
        n_dropped=zeroifnull(array_size("dropped")).cast("bigint"),
        kept_text=expr(
            f"if(dropped IS NULL, text, array_join({kept_lines_sql}, chr(10)))"
        ),
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = docs.select(
        "id", "content", posexplode(_split_lines()).alias("line_no", "line")
    )
    trimmed_lines = lines.withColumn("line", btrim("line", lit(_WHITE_SPACE)))
    return trimmed_lines.filter(length("line") >= min_chars).select(
        unhex(md5(lower_ascii(col("line")))).alias("hash"), "id", "content", "line_no"
    )


def _descending_batches(lines: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Yield batches with roughly equal line counts, split by ``id`` range in descending order."""
    probabilities = [i / n_batches for i in range(1, n_batches)]
    quantiles = (
        lines.approxQuantile("id", probabilities, 0.1 / n_batches)
        if probabilities
        else []
    )
    for boundary in sorted({int(quantile) for quantile in quantiles}, reverse=True):
        yield lines.filter(f"id > {boundary}")
        lines = lines.filter(f"id <= {boundary}")
    yield lines
