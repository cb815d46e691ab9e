"""Tests for token counting, optimal bucket bounds and batch packing."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from steerline.llm import jobs
from steerline.llm.packing import optimal_bounds, pack_batches
from steerline.llm.token_counts import (
    build_bpe_encoder,
    count_tokens,
    read_tokenizer_file,
)
from tests.llm.corpus import (
    assert_keeps_clashing_columns,
    documents,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, table


@pytest.fixture(scope="module")
def encode():
    return build_bpe_encoder(
        read_tokenizer_file("byte_bpe_50k.tiktoken")
    ).encode_ordinary


def total_padding(histogram: dict[int, int], bounds) -> int:
    return sum(
        count * (min(bound for bound in bounds if bound >= size) - size)
        for size, count in histogram.items()
    )


def test_optimal_bounds_minimize_padding():
    rng = random.Random(0)
    for _ in range(200):
        histogram = {
            size: rng.randint(1, 30)
            for size in rng.sample(range(1, 60), rng.randint(1, 9))
        }
        num_buckets = rng.randint(1, 5)
        *shorter_lengths, max_length = sorted(histogram)
        choices = combinations(
            shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
        )
        bounds = optimal_bounds(histogram, num_buckets)
        assert len(bounds) <= num_buckets
        assert total_padding(histogram, bounds) == min(
            total_padding(histogram, (*choice, max_length)) for choice in choices
        )


def test_token_counts_match_full_text_encoding(spark, encode):
    rng = random.Random(1)
    fragments = [" ", "  ", "\n", " \n ", "\t", "\u00a0", "\u3000", "\x1c"]
    fragments += ["it's", "'ll", "12", "é", "€", "梦", "😀", "a", "."]
    texts = [None, "", " ", "<|endoftext|>", "x" * 50_000, generate_text(rng, 30_000)]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(500)]
    counts_df = count_tokens(documents(spark, enumerate(texts)))
    assert_rows(
        counts_df.select("doc_id", "n_tokens"),
        enumerate(len(encode(text or "")) for text in texts),
    )
    assert_keeps_clashing_columns(counts_df)


def test_batches_contain_each_token_once_and_fill_token_budget(spark):
    rng = random.Random(2)
    rows = [(doc_id, rng.choice([63, rng.randrange(200)])) for doc_id in range(900)]
    rows += [
        (900, 100_000),
        (901, 0),
        (902, None),
        (903, -4),
        (None, 5),
        (None, 5),
        (7, 11),
        (7, 11),
    ]
    docs_df = with_clashing_columns(
        table(spark, "doc_id bigint, n_tokens bigint", rows)
    )
    packed_df = pack_batches(docs_df, max_length=64, buckets=4, token_budget=500)
    sequences = packed_df.collect()

    totals = [(doc_id, max(size or 0, 0) + 1) for doc_id, size in rows]
    expected = [
        (doc_id, start, min(total - start, 64))
        for doc_id, total in totals
        for start in range(0, total, 64)
    ]
    assert_rows(
        [(row.doc_id, row.first_token, row.length) for row in sequences], expected
    )
    bounds = optimal_bounds(Counter(length for *_, length in expected), 4)
    batches = defaultdict(list)
    for row in sequences:
        assert (
            row.padded_length
            == bounds[row.bucket]
            == min(bound for bound in bounds if bound >= row.length)
        )
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    for batch_id, batch in batches.items():
        (padded_length,) = {row.padded_length for row in batch}
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        is_last_in_bucket = (
            batch_id + 1 not in batches
            or batches[batch_id + 1][0].bucket != batch[0].bucket
        )
        assert len(batch) == 500 // padded_length or (
            is_last_in_bucket and len(batch) < 500 // padded_length
        )
    assert_rows(
        pack_batches(
            docs_df.repartition(7), max_length=64, buckets=4, token_budget=500
        ),
        sequences,
    )


def test_empty_input_returns_no_batches_and_budget_below_max_length_raises(spark):
    counts_df = count_tokens(documents(spark, []))
    assert pack_batches(counts_df).isEmpty()
    with pytest.raises(ValueError, match="token_budget"):
        pack_batches(counts_df, max_length=100, token_budget=99)


def test_job_packs_all_tokens_of_every_document(spark, archives, encode):
    packed_df = jobs.length_bucket_batches(spark, str(archives / "sf0.001"))
    texts = read_sample_rows(archives / "sf0.001", "documents", "doc_id", "text")
    assert_rows(
        packed_df.groupBy("doc_id").sum("length"),
        [(doc_id, len(encode(text)) + 1) for doc_id, text in texts],
    )
