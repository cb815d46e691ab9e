"""End-to-end tests that run the corpus pipeline stages in order."""

import random

import corpus_pipeline
from steerline.llm.frames import store
from tests.llm.corpus import (
    assert_keeps_clashing_columns,
    documents,
    edited,
    generate_text,
)
from tests.support import table


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    rng = random.Random(0)
    clean = {
        doc_id: "\n".join(generate_text(rng, 3) for _ in range(4))
        for doc_id in range(100)
    }
    # The insults and the token are synthetic test data.
    toxic = {
        doc_id: generate_text(rng, 8) + " You blockhead, you utter nincompoop!"
        for doc_id in range(100, 130)
    }
    near_duplicate = edited(rng, clean[1].replace("\n", " "), 1)
    injected = {200: clean[0], 201: near_duplicate, 202: f"Fresh start\n{clean[2]}"}
    injected |= {203: "token=0123456789abcdef", 204: None, 205: ""}
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in clean | toxic]
    table(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = documents(
        spark, [*(clean | toxic | injected).items(), (3, clean[3]), (None, None)]
    )
    docs_df = docs_df.withColumn("n_chars", docs_df["doc_id"])

    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_columns, docs_df = docs_df.columns, store(
            stage(spark, docs_df, str(tmp_path)), name
        )
        assert docs_df.columns == input_columns
        outputs[name] = {row.doc_id: row.text for row in docs_df.collect()}
    assert outputs["toxicity"] == clean | injected | {None: None}
    assert outputs["toxicity"].keys() - outputs["line_dedup"].keys() == {200}
    assert outputs["line_dedup"].keys() - outputs["jaccard_join"].keys() == {201}
    assert outputs["secret_scan"] == clean | {
        202: "Fresh start",
        203: "token=<SECRET>",
        204: None,
        205: "",
        None: None,
    }
    assert docs_df.count() == len(outputs["secret_scan"])
    assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()
    assert_keeps_clashing_columns(docs_df)
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert {row.doc_id for row in packed_df.collect()} == outputs["secret_scan"].keys()


def test_empty_corpus_returns_no_batches(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, "doc_id bigint, toxic int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
