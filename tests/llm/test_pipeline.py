"""Test the corpus pipeline on a synthetic corpus with one case per stage. The password is fake."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from gridload.llm.jobs import load_table
from gridload.llm.packing import TOKEN_ID_DTYPE
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_df,
    library,
    generate_text,
)
from tests.support import collect_sorted_rows

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, kept string"
)
BENCHMARK_ITEM = generate_text(1, 30)
TEXTS = {
    1: generate_text(2, 300),
    2: f"{generate_text(3, 20)} " * 10,
    3: generate_text(2, 300),
    4: apply_random_edits(generate_text(2, 300), 2, 0),
    5: f"{generate_text(4, 100)} {BENCHMARK_ITEM}",
    6: f"{generate_text(5, 100)} password=hunter22",
    7: generate_text(6, 5000),
    **dict(enumerate(EDGE_CASE_TEXTS, start=10)),
}


def write_corpus(spark, data_dir, texts):
    rows = [
        (i, text, None, "web", text and len(text) or None, "mine")
        for i, text in texts.items()
    ]
    create_df(spark, rows + rows[:3], SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = create_df(spark, [(0, BENCHMARK_ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, TEXTS)
    docs_df, doc_ids_per_stage = load_table(spark, data_dir), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{tmp_path}/{name}.parquet")
        assert load_table(spark, data_dir, name).schema == docs_df.schema
        docs_df = load_table(spark, data_dir, name)
        doc_ids_per_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")]
        )
    assert doc_ids_per_stage == [
        [1, 1, 3, 3, 4, 5, 6, 7],
        [1, 5, 6, 7],
        [1, 6, 7],
        [1, 6, 7],
    ]
    assert all(
        len(text) == n_chars
        for text, n_chars in collect_sorted_rows(docs_df, "text", "n_chars")
    )


@pytest.mark.parametrize(("texts", "survivors"), [(TEXTS, [1, 6, 7]), ({}, [])])
def test_packed_tokens_match_cleaned_texts(spark, tmp_path, texts, survivors):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts))
    ids = np.frombuffer(
        b"".join(
            row[2] for row in collect_sorted_rows(packed_df, "doc_id", "start", "ids")
        ),
        TOKEN_ID_DTYPE,
    )
    encode = library(corpus_pipeline.TOKENIZER)
    cleaned_texts = [
        texts[doc_id].replace("hunter22", "[REDACTED]") for doc_id in survivors
    ]
    assert ids.tolist() == [
        i for text in cleaned_texts for i in (*encode(text), corpus_pipeline.END_ID)
    ]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [None, 3, 3, 4]),
        ("ngram_jaccard_join", [None, 1, 2, 3, 4]),
        ("benchmark_decontamination", [None, 1, 2, 3, 3, 4]),
        ("secret_scans", [None, 1, 2, 3, 3, 4]),
        ("packing", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, tmp_path, name, kept
):
    rows = [
        (None, TEXTS[1]),
        (1, None),
        (2, ""),
        *[(3, TEXTS[1])] * 2,
        (4, generate_text(7, 100_000)),
    ]
    colliding_columns = dict.fromkeys(
        ("n_chars", "row", "size", "count", "ids", "start"), lit("mine")
    )
    docs_df = create_df(spark, rows, "doc_id long, text string").withColumns(
        colliding_columns
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df, write_corpus(spark, tmp_path, {})
    )
    if name == "packing":
        result_df = result_df.filter("start = 0")
    else:
        assert (
            result_df.columns == docs_df.columns
            and result_df.exceptAll(docs_df).isEmpty()
        )
    assert [doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")] == kept


def test_pipeline_accepts_minimal_schema_and_preserves_uuid(spark, tmp_path):
    text = f"{generate_text(8, 80)} 123e4567-e89b-12d3-a456-426614174000"
    docs_df = create_df(spark, [(1, text)], "doc_id long, text string")
    for _, stage in corpus_pipeline.STAGES:
        docs_df = stage(
            spark, docs_df, write_corpus(spark, tmp_path / stage.__name__, {})
        ).checkpoint()
    ids = np.frombuffer(docs_df.first().ids, TOKEN_ID_DTYPE).tolist()
    assert ids == [*library(corpus_pipeline.TOKENIZER)(text), corpus_pipeline.END_ID]
