"""Tests for training and scoring with the subword toxicity classifier."""

import random

import numpy as np
import pyarrow as pa
import pytest

from steerline.llm import jobs, toxicity
from steerline.llm.batches import mix_hashes
from tests.llm.corpus import (
    assert_keeps_clashing_columns,
    documents,
    read_sample_rows,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows, get_physical_plan, table

# Mild insults and their misspellings, made up for the test.
INSULTS = ("blockhead", "nincompoop", "scoundrel")
MISSPELT_INSULTS = ("blockheadd", "nincompooop", "scoundrell")
LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_text_with_insults(
    rng: random.Random, insults: tuple[str, ...], num_words: int = 100
) -> str:
    tokens = words(rng, num_words) + (
        rng.choices(insults, k=num_words // 25) if insults else []
    )
    return " ".join(rng.sample(tokens, len(tokens)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs = [
        (doc_id, generate_text_with_insults(rng, INSULTS if doc_id % 5 == 0 else ()))
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    docs += [(300, None), (301, ""), (None, "x"), docs[1]]
    labels += [(300, 0), (301, 0), (None, 1), (2, None), (3, 7)]
    return toxicity.train(
        documents(spark, docs),
        with_clashing_columns(table(spark, LABELS_SCHEMA, labels)),
    )


def test_flags_insults_and_unseen_misspellings_but_not_clean_text(spark, model):
    rng = random.Random(1)
    insult_sets = [
        INSULTS,
        MISSPELT_INSULTS,
        tuple(f"{insult.upper()}!" for insult in INSULTS),
        (),
    ] * 20
    scored_df = toxicity.score_toxicity(
        documents(
            spark,
            enumerate(
                generate_text_with_insults(rng, insults) for insults in insult_sets
            ),
        ),
        model,
    )
    assert_rows(
        scored_df.select("doc_id", "predicted"),
        enumerate(int(bool(insults)) for insults in insult_sets),
    )
    assert_keeps_clashing_columns(scored_df)


def test_scores_all_edge_case_rows(spark, model):
    rng = random.Random(2)
    text_with_toxic_suffix = (
        generate_text_with_insults(rng, (), 200_000) + " blockhead" * 20_000
    )
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "..."),
        (5, "x" * 300_000),
        (6, text_with_toxic_suffix),
        (None, "梦"),
        (3, " \n"),
    ]
    docs_df = documents(spark, rows)
    scored_rows = toxicity.score_toxicity(
        docs_df.withColumn("score", docs_df["text"]), model
    ).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert [row.doc_id for row in scored_rows if row.predicted] == [6]
    assert len({row.score for row in scored_rows if row.doc_id in (1, 2, 3)}) == 1
    non_toxic_df = toxicity.drop_toxic(docs_df, model)
    assert (
        non_toxic_df.columns == docs_df.columns
        and non_toxic_df.count() == len(rows) - 1
    )


def reference_subword_hashes(text: str) -> list[int]:
    hashes = []
    for word in text.lower().split():
        code_points = [ord(char) for char in f"<{word.strip('!,')}>"]
        position_encoded = [
            code_point + (len(code_points) - i << 32)
            for i, code_point in enumerate(code_points)
        ]
        hashes.append(sum(mix_hashes(np.array(position_encoded, np.uint64)).tolist()))
        for size in range(3, 7):
            for ngram in (
                code_points[start : start + size]
                for start in range(len(code_points) - size + 1)
            ):
                hashes.append(
                    sum(
                        code_point * 0x9E3779B97F4A7C15 ** (size - i)
                        for i, code_point in enumerate(ngram)
                    )
                )
    return [value % 2**64 >> 42 for value in hashes]


def test_score_matches_softmax_of_averaged_subword_vectors(spark, model):
    rng = random.Random(3)
    vectors = dict(zip(model.subwords.tolist(), model.vectors))
    texts = [
        "",
        "Blockhead!",
        *(
            f"{generate_text_with_insults(rng, (), length)}, scoundrell"
            for length in (30, 100, 300, 1000)
        ),
    ]
    scores = dict(
        toxicity.score_toxicity(documents(spark, enumerate(texts)), model)[
            "doc_id", "score"
        ].collect()
    )
    for doc_id, text in enumerate(texts):
        subwords = reference_subword_hashes(text)
        vector_sum = sum(
            (vectors[subword] for subword in subwords if subword in vectors),
            np.zeros(len(model.output)),
        )
        exp_non_toxic, exp_toxic = np.exp(
            vector_sum * 1000 / (len(subwords) + 200) @ model.output + model.bias
        )
        assert scores[doc_id] == pytest.approx(
            exp_toxic / (exp_non_toxic + exp_toxic), rel=1e-4
        )


def test_fit_learns_vector_for_every_subword_in_sample():
    rng, labels = random.Random(5), np.arange(60) % 2
    texts = [generate_text_with_insults(rng, INSULTS * label) for label in labels]
    fitted_model = toxicity.fit(pa.array(texts), labels)
    assert fitted_model.subwords.tolist() == sorted(
        set(reference_subword_hashes(" ".join(texts)))
    )
    assert len(fitted_model.subwords) > 5000 and fitted_model.vectors.any(axis=1).all()


def test_gradients_match_finite_differences_of_cross_entropy():
    rng = random.Random(6)
    normal = np.random.default_rng(6).normal
    texts = [
        *(generate_text_with_insults(rng, INSULTS * (i % 2), 25) for i in range(4)),
        "",
    ]
    labels = np.arange(5) % 2
    sample = toxicity.TrainingSample(pa.array(texts), labels)
    subword_bags = [
        np.searchsorted(sample.subwords, reference_subword_hashes(text))
        for text in texts
    ]
    weights = [
        normal(0, 0.02, (len(sample.subwords), 3)),
        normal(size=(3, 2)),
        normal(size=2),
    ]

    def compute_loss(
        vectors: np.ndarray, output: np.ndarray, bias: np.ndarray
    ) -> float:
        logits = np.array(
            [
                vectors[bag].sum(axis=0) * 1000 / (len(bag) + 200) @ output + bias
                for bag in subword_bags
            ]
        )
        return (
            np.logaddexp(*logits.T) - logits[np.arange(len(subword_bags)), labels]
        ).sum()

    initial_model = toxicity.ToxicityModel(sample.subwords, *weights)
    subword_gradients, *output_gradients = sample.slopes(initial_model)
    for i, gradient in enumerate(
        [np.outer(subword_gradients, initial_model.direction), *output_gradients]
    ):
        delta = normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(*weights[:i], weights[i] + step, *weights[i + 1 :])
            for step in (delta, -delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_trains_on_long_texts_within_character_budget(spark):
    rng = random.Random(4)
    docs_df = documents(
        spark,
        [
            (doc_id, generate_text_with_insults(rng, INSULTS * (doc_id % 2), 3000))
            for doc_id in range(50)
        ],
    )
    labels_df = table(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(40)]
    )
    scored_df = toxicity.score_toxicity(docs_df, toxicity.train(docs_df, labels_df))
    assert_rows(
        scored_df.select("doc_id", "predicted"),
        [(doc_id, doc_id % 2) for doc_id in range(50)],
    )
    with pytest.warns(UserWarning, match="not learned"):
        assert not len(toxicity.train(docs_df, labels_df, characters=1000).subwords)


def test_model_trained_without_labels_predicts_non_toxic(spark):
    model = toxicity.train(documents(spark, []), table(spark, LABELS_SCHEMA, []))
    assert toxicity.score_toxicity(
        documents(spark, [(1, "blockhead")]), model
    ).first().score == pytest.approx(1 / 3)
    assert toxicity.score_toxicity(documents(spark, []), model).isEmpty()


def test_job_meets_held_out_recall_and_scores_without_shuffle(spark, archives):
    scored_df = jobs.toxicity_scores(spark, str(archives / "sf0.01"))
    assert "Exchange" not in get_physical_plan(scored_df)
    labels = dict(read_sample_rows(archives / "sf0.01", "labels", "doc_id", "toxic"))
    held_out_rows = [
        row for row in scored_df.collect() if row.held_out and row.doc_id in labels
    ]
    pairs = np.array([(labels[row.doc_id], row.predicted) for row in held_out_rows])
    assert all(
        (pairs[pairs[:, 0] == label, 1] == label).mean() >= min_recall
        for label, min_recall in ((0, 0.98), (1, 0.8))
    )


def test_held_out_labels_do_not_leak_into_training(spark, archives, tmp_path):
    labels_df = jobs.read_corpus_table(spark, str(archives / "sf0.001"), "labels")
    flipped_label = (
        labels_df["toxic"] + jobs.is_held_out(labels_df["doc_id"]).cast("int")
    ) % 2
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = jobs.read_corpus_table(spark, str(archives / "sf0.001"), "documents")
    baseline_model, flipped_model = (
        jobs.train_toxicity_model(spark, docs_df, str(data_dir))
        for data_dir in (archives / "sf0.001", tmp_path)
    )
    assert np.array_equal(baseline_model.vectors, flipped_model.vectors)
