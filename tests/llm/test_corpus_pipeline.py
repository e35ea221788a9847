"""Test the corpus pipeline end to end, and each stage in isolation on edge cases."""

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    make_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_text("question", 25)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    benchmark_df = make_df(spark, [(1, QUESTION)], "item_id long, text string")
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_pipeline_packs_only_clean_documents(spark, folder, tokenizer, tmp_path):
    texts = {
        1: generate_text(1, 2000),
        2: generate_text(1, 2000) + " and one more",
        3: "too short",
        4: f"{generate_text(4, 40)} {QUESTION}",
        # This is a fake password.
        5: f"{generate_text(5, 40)} password = made-up-123",
        6: generate_text(6, 40),
    }
    rows = [(doc_id, text, "en", "site", len(text)) for doc_id, text in texts.items()]
    make_df(spark, rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")

    packed_ids = {}
    pieces_df = corpus_pipeline.run(spark, folder, str(tmp_path))
    for piece in pieces_df.orderBy("start").collect():
        packed_ids.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    expected_texts = {
        1: texts[1],
        5: f"{generate_text(5, 40)} password = [SECRET]",
        6: texts[6],
    }
    assert packed_ids == {
        doc_id: [*tokenizer.encode(text).ids, 2]
        for doc_id, text in expected_texts.items()
    }

    resumed_df = corpus_pipeline.run(spark, folder, str(tmp_path))
    assert set(resumed_df.inputFiles()) == set(pieces_df.inputFiles())


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("quality_rules", {0, 1, 2, 4}),
        ("simhash_near_dedup", {1, 2, 4, 6}),
        ("benchmark_decontamination", set()),
        ("secret_scans", set()),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, dropped):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [(*row, None, None, None) for row in make_edge_case_documents()] + [
        (1, generate_text(1, 30), "en", "a", 3)
    ]
    result_df = stage(
        spark, with_conflicting_columns(make_df(spark, rows, SCHEMA)), folder
    )
    assert result_df.dtypes == make_df(spark, [], SCHEMA).dtypes
    assert sort_rows(result_df.collect()) == sort_rows(
        row for i, row in enumerate(rows) if i not in dropped
    )
    assert stage(spark, make_df(spark, [], SCHEMA), folder).isEmpty()


def test_packing_handles_edge_cases_and_empty_input(spark, folder):
    rows = [(*row, None, None, None) for row in make_edge_case_documents()]
    docs_df = with_conflicting_columns(make_df(spark, rows, SCHEMA))
    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, folder)
    assert pieces_df.filter("start = 0").count() == len(rows)
    assert corpus_pipeline.pack_sequences(spark, docs_df.limit(0), folder).isEmpty()
