"""Named queries for the corpus operators, each taking a SparkSession and a data directory.

Each query applies one operator to a full table with its production settings. Text and token
outputs are returned as digests. Where the result can be expressed in SQL, the equivalent DuckDB
query follows the function.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, lower, lpad, sha2, size

from tacticmap.llm.embedding_dedup import cluster_by_embedding
from tacticmap.llm.line_dedup import drop_common_lines
from tacticmap.llm.mixing import MAX_SOURCE_FRACTION, compute_capped_shares, mix_sources
from tacticmap.llm.packing import pack_documents
from tacticmap.llm.quality import classify_quality
from tacticmap.llm.simhash import cluster_by_simhash
from tacticmap.llm.suffix_dedup import remove_repeated_bytes
from tacticmap.llm.top_products import top_inner_products
from tacticmap.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules, rule_table
from tacticmap.llm.window_dedup import remove_repeated_windows
from tacticmap.sources.stored import read_table

QUANTIZATION_STEPS = 64
QUERY_ID_DIVISOR = 20

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table with all columns present in its files."""
    return read_table(spark, data_dir, name, open_schema=True)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_table(spark, data_dir).select("doc_id", "text")


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in an interleaved order where no source dominates."""
    docs = corpus_table(spark, data_dir).select("doc_id", "source", "text")
    return mix_sources(
        docs, compute_capped_shares(docs), keep_fraction=MAX_SOURCE_FRACTION
    ).drop("text")


def mixture_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences that each match the corpus source mix."""
    chunks = pack_documents(corpus_table(spark, data_dir)).withColumn(
        "ids_crc32", crc32("ids")
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by integer inner product for every 20th embedding."""
    # Components that are non-finite or overflow a bigint become null, which excludes the vector.
    scaled_expr = f"{QUANTIZATION_STEPS} * double(x)"
    quantized = corpus_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id",
        f"transform(embedding, x -> if(abs({scaled_expr}) < 9e18, floor({scaled_expr}), NULL)) AS embedding",
    )
    return top_inner_products(
        quantized.filter(f"vec_id % {QUERY_ID_DIVISOR} = 0"), quantized
    )


EXACT_TOP_K_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM usable AS q JOIN usable AS v ON v.vec_id != q.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 20
"""


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches (cosine similarity >= 0.95), cluster and keep flag."""
    embeddings = corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    return cluster_by_embedding(embeddings).drop("embedding")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its connected component at Hamming distance <= 2."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return cluster_by_simhash(_read_texts(spark, data_dir)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows that also occur in a document with a smaller id."""
    return remove_repeated_windows(_read_texts(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           len(words) AS n_words
    FROM texts
),
windows AS (
    SELECT *, if(place + 49 <= n_words, md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)), NULL) AS run
    FROM places
),
starts AS (
    SELECT *, run IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeats
    FROM windows
),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by three or more documents from all but the one with the largest id."""
    return drop_common_lines(_read_texts(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


LINE_DEDUP_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents)
),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        '{ascii_uppercase}', '{ascii_lowercase}') AS key
    FROM lines
),
common AS (
    SELECT key, max(doc_id) AS owner FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id < owner) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place)
                       FILTER ((doc_id < owner) IS NOT TRUE), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key) GROUP BY doc_id
"""


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching rule and verdict for each page URL. Unmatched pages are allowed."""
    pages = corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rule_table(spark, URL_RULES)).drop("url")


URL_FILTER_SQL = f"""
WITH addresses AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     '{ascii_uppercase}', '{ascii_lowercase}') AS host
    FROM pages
),
rules (verdict, host, path) AS (VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)})
SELECT page_id, a.host, a.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses AS a
LEFT JOIN rules AS r ON suffix('.' || a.host, '.' || r.host) AND prefix(a.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the 400-byte substrings that occur more than once in the corpus."""
    return remove_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, learnt from heuristic labels, and keep flag."""
    return classify_quality(_read_texts(spark, data_dir)).select(
        "doc_id", "quality_score", "kept"
    )
