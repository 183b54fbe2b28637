"""Tests for each corpus pipeline stage on synthetic documents, some deliberately low quality."""

from collections import Counter

import pytest

import corpus_pipeline
from tallymill.workspace import stage_table
from tests.frames import make_df, rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    generate_text,
    with_conflicting_columns,
)

CLEAN_DOCUMENTS = [
    (n, generate_text(n, 120, lang), lang, f"source {n % 3}")
    for n, lang in enumerate(["ka", "ör"] * 15, 100)
]
FAULTY_DOCUMENTS = [
    (200, "12 345 " * 60, "ka", "source 0"),
    (201, " | ".join(generate_text(201, 80).split()), "ka", "source 0"),
    (202, f"{CLEAN_DOCUMENTS[0][1]} Kata.\nAll rights reserved.", "ka", "source 1"),
]


def _make_corpus(spark, values: list[tuple]):
    df = make_df(spark, DOCUMENT_SCHEMA, values).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    return with_conflicting_columns(df)


def test_each_stage_processes_previous_stage_output(spark):
    docs_df = _make_corpus(spark, CLEAN_DOCUMENTS + FAULTY_DOCUMENTS)
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == _make_corpus(spark, []).dtypes
        docs_df = stage_table(stage(spark, docs_df, ""))
        outputs[name] = rows(docs_df)
    ids = {
        name: Counter(row[0] for row in stage_rows)
        for name, stage_rows in outputs.items()
    }
    clean_ids = Counter(row[0] for row in CLEAN_DOCUMENTS)

    assert ids["language_id"] == clean_ids + Counter([201, 202])
    assert ids["quality_rules"] == clean_ids + Counter([202])
    assert all(
        "reserved" not in row[1] and len(row[1]) == row[4]
        for row in outputs["quality_rules"]
    )
    assert ids["near_duplicates"] == clean_ids
    assert Counter(row[3] for row in outputs["mixing"]) == {
        "source 0": 20,
        "source 1": 8,
        "source 2": 17,
    }
    assert ids["packing"] == ids["mixing"]


@pytest.mark.parametrize(
    ("values", "expected"), [(EDGE_CASE_DOCUMENTS, {1, 2**63 - 1}), ([], set())]
)
def test_end_to_end_on_edge_case_and_empty_input(spark, tmp_path, values, expected):
    _make_corpus(spark, values).write.parquet(f"{tmp_path}/documents.parquet")
    assert {
        row[0] for row in rows(corpus_pipeline.run_pipeline(spark, str(tmp_path)))
    } == expected
