"""Test spelling variant grouping against brute-force edit enumeration. All test data is synthetic."""

import random

import pytest

from steerline.llm import spelling
from tests.llm.corpus import documents, with_clashing_columns
from tests.support import assert_rows, table

WORDS_SCHEMA = "word string, n bigint"


def brute_force_group_variants(counts: dict[str, int]) -> list[tuple]:
    """Compute the expected ``group_variants`` rows by looking up every string at edit distance 1."""
    replacements = {"", *"".join(counts)}

    def find_neighbours(word: str) -> set[str]:
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        edits = (
            left + char + right[skip:]
            for left, right in splits
            for char in replacements
            for skip in (0, 1)
        )
        return {edit for edit in edits if edit in counts} - {word}

    neighbours = {word: find_neighbours(word) for word in counts}
    parents = {}
    for word, candidates in neighbours.items():
        most_frequent = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        parents[word] = (
            most_frequent
            if candidates and counts[most_frequent] >= 2 * counts[word]
            else None
        )

    def find_root(word: str) -> str:
        return word if parents[word] is None else find_root(parents[word])

    return [
        (
            word,
            parent,
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(parent),
        )
        for word, parent in parents.items()
    ]


def random_counts(
    seed: int, alphabet: str, lengths: range, size: int
) -> dict[str, int]:
    rng = random.Random(seed)
    return {
        "".join(rng.choices(alphabet, k=rng.choice(lengths))): 2 ** rng.randrange(6)
        for _ in range(size)
    }


@pytest.mark.parametrize("filter_bytes", [1 << 20, 700])
def test_dense_vocabulary_matches_brute_force_in_single_and_multiple_passes(
    spark, filter_bytes
):
    counts = random_counts(1, "abé\n😀￮", range(7), 600)
    long_word = "ab" * 300
    counts |= {
        long_word: 9,
        long_word[1:]: 4,
        long_word[:31]: 5,
        long_word[:32]: 1,
        long_word[:33]: 2,
        f"{long_word[:-1]}é": 30,
    }
    words_df = with_clashing_columns(
        table(spark, WORDS_SCHEMA, counts.items()).repartition(3)
    )
    assert (
        spelling.plan_filter_layout(words_df, filter_bytes)[0].blocks * 8
        < filter_bytes + 300
    )
    assert_rows(
        spelling.group_variants(words_df, filter_bytes=filter_bytes),
        brute_force_group_variants(counts),
    )


def test_variants_resolve_to_root_and_ties_break_lexicographically(spark):
    rows = [
        ("colour", 3),
        ("color", 3),
        ("color", 3),
        ("colon", 12),
        ("dolor", 12),
        ("alone", 5),
    ]
    invalid_rows = [(None, 9), ("colors", None), ("colour", 0)]
    expected = [
        ("colour", "color", "colon", 3, 1, 6),
        ("color", "colon", "colon", 6, 3, 12),
        ("colon", None, "colon", 12, 1, None),
        ("dolor", None, "dolor", 12, 1, None),
        ("alone", None, "alone", 5, 0, None),
    ]
    assert_rows(
        spelling.group_variants(table(spark, WORDS_SCHEMA, rows + invalid_rows)),
        expected,
    )


def test_filter_prunes_nearly_all_edits_before_shuffle(spark):
    counts = random_counts(2, "abcdefghijklmnopqrstuvwxyz", range(7, 12), 3000)
    words_df = table(spark, WORDS_SCHEMA, counts.items())
    shards, num_passes = spelling.plan_filter_layout(words_df, 1 << 20)
    total_edits = sum(
        len(word) + sum(ord(letter) - ord("a") for letter in word) for word in counts
    )
    assert (
        num_passes == 1
        and spelling.generate_candidate_edits(words_df, words_df, shards).count()
        < total_edits / 1000
    )


def test_extracts_whole_words_and_lowercases_only_ascii(spark):
    rows = [
        (1, "ÉCOLE école2École ÉcOle;word"),
        (1, None),
        (None, "a" * 50_000),
        (None, "a" * 50_000),
        (3, ""),
    ]
    vocabulary_df = spelling.build_vocabulary(
        spelling.extract_words(documents(spark, rows)), rarest=2
    )
    assert_rows(
        spelling.group_variants(vocabulary_df).select("word", "n", "n_near"),
        [("École", 3, 0), ("a" * 50_000, 2, 0)],
    )


def test_empty_input_returns_no_variants(spark):
    assert spelling.group_variants(
        spelling.build_vocabulary(spelling.extract_words(documents(spark, [])))
    ).isEmpty()
