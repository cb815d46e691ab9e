"""Test lattice-based SentencePiece encoding against the SentencePiece library and brute-force segmentation."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from steerline.llm import jobs
from steerline.llm.piece_lattice import decode, encode, segment_words
from steerline.llm.piece_model import PieceModel
from tests.llm.corpus import documents, generate_text, read_sample_rows
from tests.support import assert_rows, get_physical_plan, table


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model.proto)


def test_token_ids_match_library_and_round_trip(spark, model, library):
    rng = random.Random(0)
    pieces = [piece.replace("▁", " ") for piece, _ in model.pieces.values()]
    texts = [
        None,
        "",
        " ",
        "\n\t",
        " lead",
        "trail  ",
        "<s>",
        "😀🦩 梦𒀀",
        "\0",
        generate_text(rng, 20_000),
    ]
    texts += ["".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(3000)]
    texts += [char * count + "b" for char in " a-=.*" for count in range(1, 70)]
    rows = [*enumerate(texts), (None, "no id"), (5, "again"), (5, "again")]
    encoded_df = encode(documents(spark, rows), model)
    expected = [
        (doc_id, library.encode(text or ""), text or "") for doc_id, text in rows
    ]
    assert_rows(encoded_df.select("doc_id", "ids", decode("ids", model)), expected)


def test_long_runs_round_trip_and_literal_space_marker_is_flagged(spark, model):
    texts = [
        "a" * 300_000,
        " " * 5000,
        "".join(random.Random(1).choices("ent", k=20_000)),
    ]
    encoded_df = encode(documents(spark, enumerate([*texts, "a▁b"])), model)
    assert_rows(
        encoded_df.select(decode("ids", model), "round_trip"),
        [*((text, True) for text in texts), ("a b", False)],
    )


def test_token_ids_match_library_for_long_runs(spark, model, library):
    rng = random.Random(3)
    texts = [char * count for char in "a= -" for count in (255, 256, 257, 600, 1000)]
    texts += [
        "".join(rng.choices(letters, k=size))
        for letters in ("ent", "aeinrst")
        for size in (300, 1000, 20_000)
    ]
    texts += [f"é😀 before {'the' * 400} between {'=' * 700} after"]
    encoded_df = encode(documents(spark, enumerate(texts)), model)
    assert_rows(
        encoded_df,
        [(doc_id, library.encode(text), True) for doc_id, text in enumerate(texts)],
    )


def test_unigram_model_segments_long_run_without_chunking(spark):
    scores = {"▁": -1.5, "a": -4.5, "b": -4.5, "ab": -2.5, "bab": -2.25, "bb": -9.5}
    model = PieceModel(dict(enumerate(scores.items(), 1)), unigram=True)
    assert_rows(
        encode(documents(spark, [(1, "ab" + "bab" * 333)]), model),
        [(1, [1, 4, *[5] * 333], True)],
    )


def test_unigram_model_selects_most_likely_segmentation(spark):
    rng = random.Random(2)
    pieces = sorted(
        {
            "▁",
            "a",
            "b",
            "c",
            *("".join(rng.choices("▁abc", k=rng.randint(2, 4))) for _ in range(40)),
        }
    )
    scores = {piece: -rng.uniform(1, 6) for piece in pieces}

    def compute_best_score(text: str) -> float:
        prefixes = (piece for piece in pieces if text.startswith(piece))
        return (
            max(
                scores[piece] + compute_best_score(text[len(piece) :])
                for piece in prefixes
            )
            if text
            else 0.0
        )

    texts = ["".join(rng.choices(" abc", k=rng.randint(1, 11))) for _ in range(200)]
    model = PieceModel(dict(enumerate(scores.items(), 1)), unigram=True)
    ids_by_doc = dict(
        encode(documents(spark, enumerate([*texts, "a?"])), model)
        .select("doc_id", "ids")
        .collect()
    )
    for doc_id, text in enumerate(texts):
        tokens = [pieces[token_id - 1] for token_id in ids_by_doc[doc_id]]
        normalized = f" {text}".replace(" ", "▁")
        assert "".join(tokens) == normalized and sum(
            map(scores.get, tokens)
        ) == pytest.approx(compute_best_score(normalized))
    assert ids_by_doc[len(texts)][-1] == model.unknown_id


def test_suffix_table_is_not_copied_into_rows(spark, model, library):
    words = ["▁", "▁the", "▁unbelievably"]
    segmented_df = segment_words(table(spark, "word string", zip(words)), model)
    assert "AS suffixes" not in get_physical_plan(segmented_df)
    assert_rows(
        segmented_df,
        [(word, library.encode(f"a{word.replace('▁', ' ')}")[1:]) for word in words],
    )


def test_handles_invalid_ids_and_empty_input(spark, model, library):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xE2>")
    cases = [
        (None, None),
        ([], ""),
        ([1, word_id, None, -5, 10**6, word_id, 2], "the the"),
        ([word_id, lead_byte_id], "the\ufffd"),
    ]
    assert_rows(
        table(spark, "ids array<int>", zip(ids for ids, _ in cases)).select(
            "ids", decode("ids", model)
        ),
        cases,
    )
    assert encode(documents(spark, []), model).isEmpty()


def test_job_matches_library(spark, archives, library):
    rows = read_sample_rows(archives / "sf0.001", "documents", "doc_id", "text")
    encoded_df = jobs.sentence_piece_ids(spark, str(archives / "sf0.001"))
    assert_rows(
        encoded_df.drop("n_tokens"),
        [(doc_id, library.encode(text), True) for doc_id, text in rows],
    )
