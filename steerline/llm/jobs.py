"""Jobs that run each operator over a full corpus table with the project's standard settings."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steerline.llm import (
    embedding_dedup,
    jaccard_join,
    line_dedup,
    neighbours,
    packing,
    piece_lattice,
    secret_scan,
    sentence_spans,
    suffix_dedup,
    token_counts,
    toxicity,
    url_filter,
    vector_codes,
)
from steerline.llm.piece_model import PieceModel
from steerline.operators.skew import salted_join

# URL allow and block rules: (action, host, path).
SITE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``: ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are excluded from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return toxicity.train(docs, labels.filter(~is_held_out(F.col("doc_id"))))


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's sequences to length buckets and batch positions."""
    return packing.pack_batches(
        token_counts.count_tokens(read_corpus_table(spark, data_dir, "documents"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, train_toxicity_model(spark, docs, data_dir))
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the site rules. If none applies, allow it unless its URL matches a junk pattern."""

    def to_dataframe(rows: list[dict[str, str]]) -> DataFrame:
        structs = (
            F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
            for row in rows
        )
        return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))

    site_rules = to_dataframe(
        [
            {"action": action, "host": host, "path": path}
            for action, host, path in SITE_RULES
        ]
    )
    junk_rules = to_dataframe(
        [
            {"action": "block", "pattern": pattern}
            for pattern in url_filter.JUNK_PATTERNS
        ]
    )
    rules = url_filter.compile_site_rules(site_rules).unionByName(
        url_filter.compile_pattern_rules(junk_rules)
    )
    verdicts = url_filter.filter_urls(
        read_corpus_table(spark, data_dir, "pages"), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "pattern")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's secrets: counts by kind, a digest of the pattern-based findings, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    pattern_kinds = ("assign", "access", "hex")
    return secret_scan.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(secret_scan.spans_as_text(filter_by_kind(*pattern_kinds)), 256).alias(
            "base_sha256"
        ),
        secret_scan.spans_as_text(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind("novel")).cast("long").alias("n_novel"),
    )


def texts_without_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report the removed spans and character count."""
    cleaned = sentence_spans.remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents")
    )
    n_chars = F.aggregate(
        "removed", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return cleaned.select(
        "doc_id",
        "text",
        "removed",
        n_chars.alias("n_removed_chars"),
        (n_chars > 0).alias("changed"),
    )


def texts_without_similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each document and report which lines were removed."""
    cleaned = line_dedup.remove_similar_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    return cleaned.select(
        "doc_id",
        "text",
        "removed_lines",
        F.size("removed_lines").alias("n_removed_lines"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.85."""
    return jaccard_join.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether they round-trip to the original text."""
    encoded = piece_lattice.encode(
        read_corpus_table(spark, data_dir, "documents"), PieceModel.load()
    )
    return encoded.select(
        "doc_id", "ids", F.size("ids").alias("n_tokens"), "round_trip"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth vector."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings),
        embeddings.filter(F.col("vec_id") % 20 == 0),
        k=20,
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's near-duplicate links and group at a cosine similarity threshold of 0.9."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's four-byte code and quantization error, its label's total error, and a codebook digest."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    # Wrap the label in a struct to make the join null-safe.
    labelled = embeddings.select(
        "vec_id", "embedding", F.struct("label").alias("labelled")
    )
    encoded, codebooks = vector_codes.quantize_embeddings(labelled)
    label_stats = encoded.groupBy("labelled").agg(
        F.try_sum("error").alias("label_error"), F.count("*").alias("count")
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel().tolist())).encode()
    ).hexdigest()
    return salted_join(
        encoded, label_stats, ["labelled"], "count", F.col("vec_id")
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def bytes_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document removal counts and a digest of the remaining bytes."""
    cleaned = suffix_dedup.remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), length=400
    )
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return cleaned.select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
