"""Corpus queries with a ``(spark, data_dir)`` signature that run each operator on full tables with production settings.

``data_dir`` contains the ``documents``, ``pages`` and ``benchmark`` tables, each stored as ``<name>.parquet``. Queries
expressible in plain SQL have a DuckDB reference query in a ``..._SQL`` constant, which the tests compare against.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, octet_length, sha2, size

from starmart.llm import bpe
from starmart.llm.columns import text_bytes
from starmart.llm.decontamination import find_contamination
from starmart.llm.exact_dedup import find_exact_duplicates
from starmart.llm.html_extraction import infer_templates, extract_main_text
from starmart.llm.jaccard import find_similarity_components
from starmart.llm.language import identify_languages, train_profiles
from starmart.llm.licenses import scan_licenses
from starmart.llm.repeats import remove_repeated_substrings


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_standard_tokenizer(folder: str | None = None) -> bpe.ByteLevelBpe:
    """Load the 50,000-token byte-level BPE tokenizer from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.ByteLevelBpe.from_file(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, infer_templates(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document, allowing at most one word edit per ten words."""
    return find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license notices and the most restrictive license kind among them."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "license_kind", "license_matches")


SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
),
placed AS (SELECT doc_id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM split),
members AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER in_order, lead(word, 2) OVER in_order) AS shingle
    FROM placed WINDOW in_order AS (PARTITION BY doc_id ORDER BY i) QUALIFY i <= greatest(total - 2, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN members USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS common
    FROM members a JOIN members b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT src, dst FROM shared JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * common >= 90 * (a.size + b.size - common)
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, dst FROM reached JOIN links ON src = other
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs whose 3-word shingles have Jaccard similarity >= 0.9."""
    return find_similarity_components(
        read_corpus_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    profiles = train_profiles(docs.filter(~col("held_out")))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    tokenizer = load_standard_tokenizer()
    encoded = bpe.encode(
        read_corpus_table(spark, data_dir, "documents"), tokenizer
    ).select("doc_id", "token_ids")
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(bpe.packed_ids(), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document statistics and a digest of the remaining bytes."""
    n_bytes = octet_length(text_bytes()).cast("long")
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        length=200,
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id among documents with identical text."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))
