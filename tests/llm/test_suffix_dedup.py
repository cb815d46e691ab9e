"""Test the column-wise BWT against naive suffix sorting, and byte deduplication against sliding-window counts."""

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from pyspark.sql import functions as F

from steerline.llm import collection_bwt, jobs, suffix_dedup
from tests.llm.corpus import (
    assert_keeps_clashing_columns,
    documents,
    edited,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows


def brute_force_suffix_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Remove every duplicated ``length``-byte window and return (doc_id, retained bytes, removed spans) per row."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[start : start + length])
        for text in texts
        for start in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[hash(text[start : start + length])] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        results.append(
            (
                doc_id,
                bytes(
                    byte
                    for byte, is_duplicate in zip(text, duplicate_mask)
                    if not is_duplicate
                ),
                spans,
            )
        )
    return results


@pytest.mark.parametrize("alphabet, block_rows", [(1, 1000), (2, 7), (4, 1), (300, 50)])
def test_bwt_matches_naive_suffix_sort(tmp_path, alphabet, block_rows):
    rng = random.Random(alphabet)
    strings = [
        rng.choices(range(1, alphabet + 1), k=rng.randrange(12))
        for _ in range(25 if alphabet < 9 else 200)
    ]
    symbols = [
        symbol
        for string in [*strings, strings[3], []]
        for symbol in [*string, collection_bwt.END_MARKER]
    ]
    suffixes = sorted(
        (symbols[i : symbols.index(collection_bwt.END_MARKER, i)], i)
        for i in range(len(symbols))
    )

    bwt = collection_bwt.build_bwt(np.array(symbols), tmp_path.as_uri(), block_rows)
    assert bwt.suffix.tolist() == [start for _, start in suffixes]
    assert bwt.symbol.tolist() == [symbols[start - 1] for _, start in suffixes]
    assert bwt.common.tolist() == [
        0,
        *(len(commonprefix([a, b])) for (a, _), (b, _) in zip(suffixes, suffixes[1:])),
    ]
    assert not list(tmp_path.iterdir())


def test_job_matches_brute_force_on_sample(spark, archives):
    data_dir = str(archives / "sf0.01")
    expected = []
    for doc_id, retained, spans in brute_force_suffix_dedup(
        read_sample_rows(data_dir, "documents", "doc_id", "text"), 400
    ):
        num_removed = sum(span["end"] - span["start"] for span in spans)
        expected.append(
            (
                doc_id,
                len(retained) + num_removed,
                num_removed,
                len(spans),
                hashlib.sha256(retained).hexdigest(),
            )
        )
    assert_rows(jobs.bytes_without_repeats(spark, data_dir), expected)


def test_dedup_is_byte_exact_on_edge_cases(spark):
    rng = random.Random(1)
    passage, other_passage, long_text, duplicate_text = (
        generate_text(rng, count).replace("é", "e") for count in (12, 12, 2500, 9)
    )
    rows = [
        (1, f"<{passage[:400]}>"),
        (2, f"é{passage[:400]}"),
        (3, f"©{passage[:400]}|{other_passage[:399]}"),
        (4, other_passage[:399]),
        (5, other_passage[399:]),
        (6, f"{other_passage[:399]}!"),
        (7, "a" * 401),
        (8, "b" * 400),
        (9, "\0" * 399 + "xyz" * 700),
        (10, long_text),
        (11, edited(rng, long_text[50_000:90_000], 60)),
        (12, duplicate_text),
        (12, duplicate_text),
        (12, generate_text(rng, 9)),
        (13, ""),
        (14, None),
    ]
    deduped_df = suffix_dedup.remove_repeated_bytes(
        documents(spark, [*rows, (None, long_text)]).withColumn("kept", F.lit(1))
    )
    assert_rows(
        deduped_df.select("doc_id", "kept", "removed"),
        [*brute_force_suffix_dedup(rows, 400), (None, long_text.encode(), [])],
    )
    assert_keeps_clashing_columns(deduped_df)


def test_skewed_anchors_are_split_until_within_group_size_limit(spark, monkeypatch):
    rng = random.Random(2)
    original_search = suffix_dedup._search
    max_group_sizes = []

    def generate_noise() -> str:
        return "".join(rng.choices("abc", k=rng.randrange(40)))

    def search_spy(distinct_df, length):
        max_group_sizes.append(
            distinct_df.groupBy("anchor").count().agg(F.max("count")).first()[0] or 0
        )
        return original_search(distinct_df, length)

    monkeypatch.setattr(suffix_dedup, "_search", search_spy)
    rows = [
        (
            doc_id,
            f"{generate_noise()}a passage that is just too short, by itself{generate_noise()}",
        )
        for doc_id in range(300)
    ]
    deduped_df = suffix_dedup.remove_repeated_bytes(
        documents(spark, rows), length=51, crowd=5
    )
    assert_rows(
        deduped_df.select("doc_id", "kept", "removed"),
        brute_force_suffix_dedup(rows, 51),
    )
    assert len(max_group_sizes) > 2 and max(max_group_sizes) <= 5


def test_empty_input_returns_no_rows(spark):
    assert suffix_dedup.remove_repeated_bytes(documents(spark, [])).isEmpty()
