"""Prepare training batches from raw documents: toxicity filtering, deduplication, secret redaction and packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full output of
the previous stage. All but the last preserve the input columns and keep ``n_chars`` in sync with the text. Empty input
yields empty output. Duplicate rows are processed identically and retained, except that the near-duplicate stage keeps one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerline.llm import (
    jaccard_join,
    line_dedup,
    packing,
    secret_scan,
    token_counts,
    toxicity,
)
from steerline.llm.frames import store
from steerline.llm.jobs import read_corpus_table, train_toxicity_model


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels. Null and empty texts are kept."""
    return toxicity.drop_toxic(docs, train_toxicity_model(spark, docs, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents left empty. Blank and null input texts are kept."""
    return _refresh_char_counts(line_dedup.drop_similar_lines(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity on five-word shingles, keeping one row with each group's smallest id.

    Blank texts are kept.
    """
    return jaccard_join.drop_near_duplicates(docs, width=5, threshold=0.8)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact every detected secret. No documents are dropped."""
    return _refresh_char_counts(secret_scan.redact_secrets(docs))


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its bucket and batch. Null or empty text is one end-of-text token."""
    return packing.pack_batches(token_counts.count_tokens(docs))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents. Each stage's output is written to shared storage and read back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
