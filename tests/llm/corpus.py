"""Helpers for building synthetic texts, vectors and the edge-case DataFrames every operator must handle."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"

# Names that collide with the operators' internal or output columns, plus some that need quoting.
CLASHING_COLUMNS = (
    "value",
    "FACT",
    "key_doc_id",
    "version",
    "size",
    "set",
    "count",
    "rank",
    "gone",
    "turn",
    "a.b",
    "x y",
)


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate synthetic words with a skewed frequency distribution."""
    syllables = ("ba", "de", "ki", "lo", "mu", "na", "pé", "ri", "sa", "tu")
    ranks = (int(vocab_size ** rng.random()) for _ in range(count))
    return ["".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks]


def generate_text(
    rng: random.Random, num_sentences: int, words_per_sentence: int = 12
) -> str:
    """Generate a single line of synthetic sentences."""
    return " ".join(
        " ".join(words(rng, words_per_sentence)).capitalize() + "."
        for _ in range(num_sentences)
    )


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text with new ones."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"new{rng.randrange(10**9)}"
    return " ".join(tokens)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CLASHING_COLUMNS`` as a literal column containing its own name."""
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition (``doc_id``, ``text``) DataFrame with clashing columns."""
    return with_clashing_columns(table(spark, DOCUMENTS_SCHEMA, rows).repartition(3))


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition (``vec_id``, ``embedding``) DataFrame with clashing columns."""
    return with_clashing_columns(table(spark, EMBEDDINGS_SCHEMA, rows).repartition(3))


def assert_keeps_clashing_columns(df: DataFrame) -> None:
    """Assert that the clashing columns were passed through unchanged."""
    assert {
        tuple(row)
        for row in df.select(*(f"`{name}`" for name in CLASHING_COLUMNS)).collect()
    } == {CLASHING_COLUMNS}


def read_sample_rows(data_dir, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample corpus table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def run_duckdb_query(data_dir, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables of a sample corpus and return all rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).fetchall()


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}
