"""Convert raw documents to token IDs for training: filter by language, deduplicate, decontaminate and tokenize.

Each stage consumes the previous stage's output. All stages except the last only filter rows and preserve every input
column. An empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from starmart.llm import bpe
from starmart.llm.decontamination import drop_contaminated
from starmart.llm.exact_dedup import drop_exact_duplicates
from starmart.llm.jaccard import drop_near_duplicates
from starmart.llm.language import filter_known_languages, train_profiles
from starmart.llm.queries import read_corpus_table, load_standard_tokenizer
from starmart.storage.scratch import IterationStateStore


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages labelled in ``lang``."""
    return filter_known_languages(docs, train_profiles(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ``doc_id``. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% Jaccard similarity on 5-word shingles), keeping the smallest ``doc_id`` per cluster.

    Rows with no words or a null ID are not clustered and are always kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into ``doc_id``, ``token_ids`` and ``n_tokens``. Null or empty text yields no tokens."""
    encoded = bpe.encode(docs, load_standard_tokenizer())
    return encoded.select(
        "doc_id", "token_ids", size("token_ids").cast("long").alias("n_tokens")
    )


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    state_store = IterationStateStore()
    for _, stage in STAGES:
        docs = state_store.advance(stage(spark, docs, sf_dir))
    return docs
