"""Tests for line deduplication, checked against a brute-force comparison of each line with all earlier lines."""

import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from steerline.llm import jobs, line_dedup
from steerline.llm.line_dedup import (
    _frequency_levels,
    drop_similar_lines,
    remove_similar_lines,
)
from tests.llm.corpus import (
    assert_keeps_clashing_columns,
    documents,
    edited,
    generate_text,
    read_sample_rows,
    words,
)
from tests.support import assert_rows, get_physical_plan, written_plans


def brute_force_line_dedup(
    rows: list[tuple[int, str]], threshold: Fraction
) -> list[tuple[int, str, list[int]]]:
    seen, deduped, (numerator, denominator) = [], [], threshold.as_integer_ratio()
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), []
        for i, line in enumerate(lines):
            if tokens := set(re.findall(r"[^ \t\r]+", line)):
                sizes = (
                    (len(tokens & other), len(tokens) + len(other)) for other in seen
                )
                if any(
                    overlap * denominator >= (total - overlap) * numerator
                    for overlap, total in sizes
                ):
                    removed.append(i)
                seen.append(tokens)
        deduped.append(
            (
                doc_id,
                "\n".join(line for i, line in enumerate(lines) if i not in removed),
                removed,
            )
        )
    return deduped


@pytest.mark.parametrize("threshold, cell_bits", [("0.8", 12), ("0.5", 2)])
def test_line_dedup_matches_brute_force(spark, threshold, cell_bits):
    rng = random.Random(0)
    base_lines = [
        " ".join(words(rng, size))
        for size in (1, 2, 4, 5, 9, 10, 20, 45, 100, 110, 130, 300, 900)
    ]

    def generate_line() -> str:
        base = rng.choice(base_lines).split(" ")
        truncated = " ".join(base[: len(base) - rng.randint(0, len(base) // 6)])
        variant = edited(rng, truncated, rng.randint(0, (len(base) + 3) // 5))
        return rng.choice(
            [
                variant,
                variant,
                " ".join(words(rng, rng.randint(0, 6), 12)),
                f"\t{variant}  \r",
            ]
        )

    rows = [
        (i - 50, "\n".join(generate_line() for _ in range(rng.randint(1, 8))))
        for i in range(300)
    ]
    deduped_df = remove_similar_lines(
        documents(spark, rows), float(threshold), cell_bits
    )
    assert_rows(
        deduped_df.select("doc_id", "text", "removed_lines"),
        brute_force_line_dedup(rows, Fraction(threshold)),
    )
    assert_keeps_clashing_columns(deduped_df)


@pytest.mark.parametrize("threshold", ["0.8", "0.5"])
def test_matches_brute_force_with_small_vocabulary_and_many_near_duplicates(
    spark, threshold
):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(60)]
    base_lines = [rng.sample(vocabulary, size) for size in range(1, 41)]
    lines = [
        rng.sample(vocabulary, rng.choice([2, 12, 12, 24, 30])) for _ in range(1200)
    ]
    for base in rng.choices(base_lines, k=600) + [base_lines[19]] * 1200:
        lines.append(
            rng.sample(base, len(base) - rng.randint(0, len(base) // 5))
            + rng.sample(vocabulary, 1)
        )
    rows = list(enumerate(map(" ".join, rng.sample(lines, len(lines)))))
    deduped_df = remove_similar_lines(
        documents(spark, rows), float(threshold), cell_bits=4
    )
    assert_rows(
        deduped_df.select("doc_id", "text", "removed_lines"),
        brute_force_line_dedup(rows, Fraction(threshold)),
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    long_line = generate_text(rng, 5000)
    many_lines = "\n".join(f"line{i}" for i in range(30_000))
    cases = [
        (-(2**63), "lowest id", "lowest id"),
        (2**63 - 1, "lowest id\nhighest id", "highest id"),
        (1, "a b c d\n\n \nx", "a b c d\n\n \nx"),
        (1, "a b c d\n\n \nx", "a b c d\n\n \nx"),
        (2, "d c b a e\n\nA B C D", "\nA B C D"),
        (2, "own\nx", "own"),
        (3, "a b c d e f", None),
        (None, "a b c d", "a b c d"),
        (4, None, None),
        (5, "", ""),
        (6, long_line, long_line),
        (7, f"new\n{edited(rng, long_line, 20)}", "new"),
        (8, f"{many_lines}\n{many_lines}", many_lines),
    ]
    docs_df = documents(spark, [case[:2] for case in cases]).withColumnRenamed(
        "rank", "removed_lines"
    )
    deduped_df = drop_similar_lines(docs_df, cell_bits=10)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(doc_id, expected) for doc_id, _, expected in cases if doc_id != 3],
    )


def test_lines_with_only_exact_duplicates_skip_similarity_search(spark, monkeypatch):
    original_with_leaders = line_dedup._with_leaders
    searched_lines = []

    def spy_with_leaders(candidates_df, jaccard):
        searched_lines.extend(
            row.line for row in candidates_df.select("line").collect()
        )
        return original_with_leaders(candidates_df, jaccard)

    monkeypatch.setattr(line_dedup, "_with_leaders", spy_with_leaders)
    text = "\n".join(
        " ".join(f"w{line}x{word}" for word in range(20)) for line in range(30)
    )
    rows = [
        (1, f"{text}\n \t\n{text}"),
        (2, f" \t\n{text}"),
        (3, "a b c d e\na b c d"),
        (4, "a b c d\na b c d e"),
    ]
    with written_plans(spark) as plans:
        deduped_df = remove_similar_lines(documents(spark, rows), cell_bits=12)
    assert_rows(
        deduped_df.select("doc_id", "text", "removed_lines"),
        brute_force_line_dedup(rows, Fraction("0.8")),
    )
    assert sorted(searched_lines) == ["a b c d", "a b c d e"]
    assert "AS levels#" not in "".join(
        plans
    ), "the word frequencies are copied into every row"


def test_words_with_hash_collisions_remain_distinct(spark):
    vocab_df = spark.range(300_000).select(F.format_string("w%d", "id").alias("word"))
    groups_df = vocab_df.groupBy(line_dedup._word_codes(F.col("word"))[0]).agg(
        F.collect_list("word").alias("words")
    )
    word_a, word_b = groups_df.where(F.size("words") == 2).first().words
    rows = list(
        enumerate(
            [
                f"{word_a} {word_b} a b",
                f"{word_a} {word_b} a b c",
                f"{word_a} x y",
                f"{word_b} x y",
            ]
        )
    )
    deduped_df = remove_similar_lines(documents(spark, rows), cell_bits=4)
    assert_rows(
        deduped_df.select("doc_id", "removed_lines"),
        [(0, []), (1, [0]), (2, []), (3, [])],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_lines(documents(spark, []), cell_bits=4).isEmpty()


def test_plans_contain_no_python_udfs(spark):
    with written_plans(spark) as plans:
        deduped_df = remove_similar_lines(
            documents(spark, [(1, "a b c d e"), (2, "a b c d")]), cell_bits=4
        )
    assert plans and not re.search(
        "Python|Pandas|Arrow", "".join([*plans, get_physical_plan(deduped_df)])
    )


def test_word_frequency_table_uses_one_byte_per_cell(spark):
    levels = _frequency_levels(
        documents(spark, [(1, " ".join(["word"] * 5000))]), cell_bits=4
    )
    levels_df = spark.range(1).select(levels.alias("levels"))
    assert levels_df.dtypes == [("levels", "array<tinyint>")]
    assert sorted(levels_df.first().levels) == [0] * 15 + [36]


def test_job_matches_brute_force(spark, archives):
    expected = brute_force_line_dedup(
        read_sample_rows(archives / "sf0.001", "documents", "doc_id", "text"),
        Fraction("0.8"),
    )
    assert_rows(
        jobs.texts_without_similar_lines(spark, str(archives / "sf0.001")).drop(
            "n_removed_lines"
        ),
        expected,
    )
