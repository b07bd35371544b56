"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
but the last preserve their input columns, regardless of column names. Every stage returns an empty
DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from tacticmap.llm.cluster import stage
from tacticmap.llm.columns import pack_row, in_box, unpack_row
from tacticmap.llm.line_dedup import drop_common_lines
from tacticmap.llm.mixing import MAX_SOURCE_FRACTION, compute_capped_shares, mix_sources
from tacticmap.llm.packing import pack_documents
from tacticmap.llm.quality import classify_quality
from tacticmap.llm.queries import corpus_table
from tacticmap.llm.simhash import cluster_by_simhash

# Stages nest each row in a struct so that an operator's output cannot overwrite an input column.
_ID, _TEXT, _SOURCE = map(in_box, ("doc_id", "text", "source"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, including null, empty and blank texts.

    Long texts are classified without truncation, and duplicate rows are all kept or all dropped.
    """
    return unpack_row(
        classify_quality(pack_row(docs), text_column=_TEXT).filter("kept")
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents from all but the last; update ``n_chars``.

    No row is dropped, even if all its lines are removed. Rows with no removed lines, a null id or
    null text are unchanged. Duplicate rows count as one document.
    """
    updated_row = col("row").withField("text", col("kept_text"))
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        updated_row = updated_row.withField(
            "n_chars", length("kept_text").cast(n_chars_type)
        )
    row = when(col("n_dropped") > 0, updated_row).otherwise(col("row"))
    deduplicated = drop_common_lines(pack_row(docs), id_column=_ID, text_column=_TEXT)
    return unpack_row(deduplicated.select(row.alias("row")))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates by SimHash, keeping the row with the smallest id in each cluster.

    Long texts are hashed without truncation. Null, empty and blank texts form one cluster, and
    duplicate rows collapse to one.
    """
    clusters = cluster_by_simhash(
        pack_row(docs), distinct=True, id_column=_ID, text_column=_TEXT
    )
    return unpack_row(clusters.filter("kept"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample overrepresented sources and return the documents in mixture order.

    A source's weight is capped at the equivalent of 10% of the documents. Null and very small
    sources are pooled. Every row counts once, regardless of its text or of duplicates.
    """
    mixed = mix_sources(
        pack_row(docs),
        compute_capped_shares(docs),
        keep_fraction=MAX_SOURCE_FRACTION,
        source_column=_SOURCE,
        key_columns=[_ID, _TEXT],
    )
    return unpack_row(mixed.filter("in_mix").orderBy("position"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences, each with the mixture's source proportions.

    Each source is read in mixture order. Returns the chunks from ``pack_documents`` with their
    token ids and a checksum of those ids. Null or empty text yields only an end-of-document token.
    """
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("source_mixing", mix_to_target_weights),
    ("mixture_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``sf_dir``, staging each result as Parquet in the shared directory."""
    docs = corpus_table(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
