"""Tests for line rules and document metrics on synthetic text, some deliberately low quality."""

import random

from tallymill.llm import queries, sql
from tallymill.llm.quality import assess_quality, clean_and_filter_documents, line_fault
from tallymill.llm.recipe import load_corpus_table
from tests.frames import row_multiset, evaluate_column_function, rows
from tests.llm.corpora import documents, make_edge_case_documents, generate_text
from tests.plans import get_physical_plan

BASE_QUALITY_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_line_fault_reports_first_violated_rule(spark):
    expected = {
        "The ferry leaves at nine.": None,
        "“Is it late?” she asked\r": None,
        "船は九時に出ます。": None,
        "Write a | b to join them; x == y stays true.": None,
        " \t": None,
        f"{generate_text(1, 60)} The plans were licensed under a treaty.": None,
        "Home | Boats | Contact us.": "navigation",
        "Home > Boats > Ferries": "navigation",
        "» Read more…": "navigation",
        "© 2030 Example. All Rights Reserved.": "boilerplate",
        "Timetable for the winter": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "deal### of$$$ the%%% year.": "punctuation",
    }
    assert (
        dict(
            zip(
                expected,
                evaluate_column_function(spark, line_fault, "string", expected),
            )
        )
        == expected
    )


def test_removes_bad_lines_then_drops_documents_that_lose_too_much_text(spark):
    body = generate_text(2, 200)[:598] + "."
    texts = [
        f"Home | Shop | Help\n{body}\n\n{generate_text(3, 10)}",
        f"{body}\n{'x' * 400}",
        f"{body}\n{'x' * 401}",
    ]
    cleaned_df = clean_and_filter_documents(documents(spark, texts))
    assert rows(cleaned_df.select("doc_id", "text"), "doc_id") == [
        (0, f"{body}\n\n{generate_text(3, 10)}"),
        (1, body),
    ]
    assert "Exchange" not in get_physical_plan(cleaned_df)
    assert get_physical_plan(cleaned_df).count("ArrowEvalPython") == 1


def test_quality_metrics_match_sql(spark, by_sql):
    rng, fragments = random.Random(3), [
        "a",
        "b",
        "a b ",
        "é#",
        " ",
        "\n",
        "\r",
        "\v",
        "\xa0",
        "|",
    ]
    corpus = documents(
        spark, ["".join(rng.choices(fragments, k=n)) for n in range(400)]
    )
    for df in (corpus, make_edge_case_documents(spark)):
        expected = by_sql(
            sql.BASE_QUALITY_MEASURES, documents=df.select("doc_id", "text")
        )
        assert (
            row_multiset(assess_quality(df).select("doc_id", *BASE_QUALITY_COLUMNS))
            == expected
        )


def test_edge_case_rows_keep_input_columns(spark):
    edge_case_df = make_edge_case_documents(spark)
    assert row_multiset(clean_and_filter_documents(edge_case_df)) == row_multiset(
        edge_case_df.filter("length(text) > 100")
    )
    changed_df = assess_quality(edge_case_df).filter(
        "kept IS NULL OR NOT clean_text <=> text"
    )
    assert rows(changed_df.select("doc_id", "clean_text", "kept")) == [(-7, "", False)]
    assert rows(assess_quality(documents(spark, []))) == []


def test_query_matches_sql_and_quality_labels(spark, data_dir, by_sql):
    result_df = queries.line_quality(spark, data_dir)
    corpus = load_corpus_table(spark, data_dir, "documents")
    assert row_multiset(result_df.select("doc_id", *BASE_QUALITY_COLUMNS)) == by_sql(
        sql.BASE_QUALITY_MEASURES, documents=corpus
    )
    labels = load_corpus_table(spark, data_dir, "labels")
    labelled_df = result_df.join(labels, "doc_id").filter("n_words >= 50")
    assert labelled_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] >= 0.99
