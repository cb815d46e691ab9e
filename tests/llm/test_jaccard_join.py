"""Tests for the grouped prefix-filter Jaccard join, checked against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest

from steerline.llm import jobs, plain_sql
from steerline.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    assert_keeps_clashing_columns,
    components,
    documents,
    edited,
    generate_text,
    run_duckdb_query,
    words,
)
from tests.support import assert_rows


def shingles(text: str, width: int) -> frozenset:
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", text.encode().lower())
    return frozenset(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    )


@pytest.mark.parametrize("width, percent", [(4, 85), (1, 60)])
def test_pairs_and_components_match_brute_force(spark, width, percent):
    rng = random.Random(width)
    texts = [" ".join(words(rng, rng.randint(0, 6), 5)) for _ in range(80)]
    for size, num_copies in ((60, 150), (100, 40), (30, 20)):
        original = " ".join(words(rng, size))
        texts += [
            edited(rng, original, rng.choice([0, 1, 1, 2, 3, size // 5]))
            for _ in range(num_copies)
        ]
    for _ in range(25):
        texts.append(
            edited(
                rng, texts[-1] if len(texts[-1]) > 700 else generate_text(rng, 12), 2
            )
        )
    rng.shuffle(texts)
    sets = [shingles(text, width) for text in texts]
    pairs = combinations(range(len(sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    first_ids = {
        doc_id: sets.index(shingle_set)
        for doc_id, shingle_set in enumerate(sets)
        if shingle_set
    }

    join = JaccardJoin(
        documents(spark, enumerate(texts)), width, percent / 100, cell_bits=12
    )
    assert_rows(
        join.membership(),
        [
            (doc_id, first_id)
            for doc_id, first_id in first_ids.items()
            if first_id != doc_id
        ],
    )
    assert_rows(
        join.pairs(),
        [(a, b) for a, b in edges if first_ids[a] == a and first_ids[b] == b],
    )
    groups = components(range(len(sets)), edges)
    assert_rows(
        join.components(),
        [
            (doc_id, len(shingle_set), groups[doc_id])
            for doc_id, shingle_set in enumerate(sets)
        ],
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(0)
    long_text = generate_text(rng, 20_000)
    tokens = [f"w{i}" for i in range(24)]
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, " \n"),
        (5, "One TWO"),
        (5, "One TWO"),
        (6, "one\x0btwo"),
    ]
    rows += [
        (9, " ".join(tokens)),
        (10, " ".join(tokens[:20])),
        (11, " ".join(tokens[5:])),
        (None, "é"),
    ]
    rows += [(7, "É"), (8, "é"), (12, long_text), (13, edited(rng, long_text, 50))]
    docs_df = documents(spark, rows)
    groups_df = find_near_duplicate_groups(docs_df, cell_bits=10)
    expected_short = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 0, 4),
        (5, 1, 5),
        (6, 1, 5),
        (7, 1, 7),
        (8, 1, 8),
    ]
    assert_rows(
        groups_df.filter("doc_id < 12"),
        [*expected_short, (9, 20, 9), (10, 16, 9), (11, 15, 11)],
    )
    deduped_df = drop_near_duplicates(docs_df, cell_bits=10)
    assert_rows(
        deduped_df.select("doc_id"), zip([1, 2, 3, 4, 5, 7, 8, 9, 11, 12, None])
    )
    assert deduped_df.columns == docs_df.columns
    assert_keeps_clashing_columns(deduped_df)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, []), cell_bits=8).isEmpty()


def test_job_matches_reference_sql(spark, archives):
    data_dir = archives / "sf0.01"
    expected = run_duckdb_query(data_dir, plain_sql.NEAR_DUPLICATE_DOCUMENTS_SQL)
    assert_rows(jobs.near_duplicate_documents(spark, str(data_dir)), expected)
