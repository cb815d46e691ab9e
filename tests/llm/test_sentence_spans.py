"""Tests for sentence span deduplication."""

import random

import pytest

from steerline.llm import jobs
from steerline.llm.sentence_spans import SpanRule, remove_repeated_spans
from tests.llm.corpus import (
    assert_keeps_clashing_columns,
    documents,
    edited,
    generate_text,
    read_sample_rows,
    words,
)
from tests.support import assert_rows


def brute_force_span_dedup(docs: list[list[str]], rule: SpanRule) -> list[str]:
    seen, texts = set(), []
    for sentences in docs:
        duplicate_indices = set()
        for start in range(len(sentences)):
            for stop in range(start + 1, len(sentences) + 1):
                tokens = " ".join(sentences[start:stop]).lower().split()
                if len(tokens) >= rule.enough_words or (
                    len(tokens) >= rule.min_words and stop - start >= rule.sentences
                ):
                    duplicate_indices |= (
                        set(range(start, stop)) if tuple(tokens) in seen else set()
                    )
                    seen.add(tuple(tokens))
                    break
        texts.append(
            "".join(
                sentence
                for i, sentence in enumerate(sentences)
                if i not in duplicate_indices
            )
        )
    return texts


def test_span_dedup_matches_brute_force(spark):
    rng = random.Random(0)
    rule = SpanRule(sentences=3, min_words=8, enough_words=14)
    sentence_pool = [
        generate_text(rng, 1, rng.choice([1, 2, 4, 7, 15])) for _ in range(9)
    ]
    separators = [" ", "\n", "  \n"]
    docs = [
        [
            rng.choice(sentence_pool) + rng.choice(separators)
            for _ in range(rng.randrange(14))
        ]
        for _ in range(150)
    ]
    deduped_df = remove_repeated_spans(
        documents(spark, enumerate(map("".join, docs))), rule
    )
    assert_rows(
        deduped_df.select("doc_id", "text"),
        enumerate(brute_force_span_dedup(docs, rule)),
    )
    assert_keeps_clashing_columns(deduped_df)


def test_span_dedup_handles_edge_cases(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 5)
    unique_text = generate_text(rng, 4)
    long_text = generate_text(rng, 20_000)
    long_sentence = " ".join(words(rng, 55)).capitalize() + "."
    chinese_text = "".join(
        "".join(chr(0x4E00 + rng.randrange(5000)) for _ in range(25)) + "。"
        for _ in range(4)
    )
    cases = [
        (1, passage, passage),
        (1, passage, passage),
        (2, f"😀 begins {passage} and goes on", "😀 begins and goes on"),
        (2, f"{unique_text} {passage.replace(' ', '  ')}", f"{unique_text} "),
        (None, passage, passage),
        (3, None, None),
        (4, "", ""),
        (5, "Thank you. Next. Please.", "Thank you. Next. Please."),
        (6, "Thank you. Next. Please.", "Thank you. Next. Please."),
        (7, f"before {long_sentence}", f"before {long_sentence}"),
        (8, f"elsewhere {long_sentence} after", "elsewhere after"),
        (9, long_text, long_text),
        (10, f"{long_text} The end.", "The end."),
        (11, chinese_text, chinese_text),
        (12, chinese_text, ""),
    ]
    deduped_df = remove_repeated_spans(documents(spark, [case[:2] for case in cases]))
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(doc_id, expected_text) for doc_id, _, expected_text in cases],
    )
    assert [
        tuple(span) for span in deduped_df.filter("doc_id = 8").first().removed
    ] == [(10, 11 + len(long_sentence))]


def test_removes_long_duplicate_word_sequences_within_sentences(spark):
    rng, window_size = random.Random(2), 51
    source_words = words(rng, 600)
    texts = [
        " ".join(source_words),
        "la " * 90,
        " ".join(words(rng, 70) * 2),
        "  " + " ".join(source_words[7:90]),
    ]
    texts += [
        f"a{start} {' '.join(source_words[start : start + 50 + start % 3])} z{start}"
        for start in range(100)
    ]
    texts += [edited(rng, texts[0], num_edits) for num_edits in range(1, 20)]
    texts = [f"{text} end{doc_id}" for doc_id, text in enumerate(texts)]
    seen, expected = set(), []
    for text in texts:
        tokens, duplicate_indices = text.split(), set()
        for start in range(len(tokens) - window_size + 1):
            window = tuple(tokens[start : start + window_size])
            duplicate_indices |= (
                set(range(start, start + window_size)) if window in seen else set()
            )
            seen.add(window)
        expected.append(
            [word for i, word in enumerate(tokens) if i not in duplicate_indices]
        )
    deduped_df = remove_repeated_spans(documents(spark, enumerate(texts)))
    assert {row.doc_id: row.text.split() for row in deduped_df.collect()} == dict(
        enumerate(expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.1"])
def test_job_changes_only_documents_with_long_duplicate_spans(spark, archives, sample):
    def find_docs_with_duplicate_span(length: int) -> set[int]:
        first_occurrences, doc_ids = {}, set()
        for doc_id, text in sorted(
            read_sample_rows(archives / sample, "documents", "doc_id", "text")
        ):
            tokens = text.lower().split()
            for start in range(len(tokens) - length + 1):
                first_occurrence = first_occurrences.setdefault(
                    tuple(tokens[start : start + length]), (doc_id, start)
                )
                if first_occurrence[0] != doc_id or (
                    length < 50 and first_occurrence[1] != start
                ):
                    doc_ids.add(doc_id)
        return doc_ids

    deduped_df = jobs.texts_without_repeated_spans(spark, str(archives / sample))
    changed_ids = {row.doc_id for row in deduped_df.filter("changed").collect()}
    assert find_docs_with_duplicate_span(51) and find_docs_with_duplicate_span(
        51
    ) <= changed_ids <= find_docs_with_duplicate_span(SpanRule.min_words)
