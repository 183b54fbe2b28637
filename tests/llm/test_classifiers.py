"""Tests for language ID and toxicity on held-out rows. All texts and insults are synthetic."""

import numpy as np
import pytest

from tallymill.llm import language, queries, toxicity
from tallymill.llm.ftrl import FtrlConfig, fit_weights, sample_labelled_documents
from tallymill.llm.recipe import load_corpus_table
from tests.frames import row_multiset, make_df, rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def test_sharded_training_is_sparse_and_independent_of_partitioning(spark):
    values = [(n, n % 3, [n % 3, 3 + n], [1.0, 1.0]) for n in range(300)]
    examples = make_df(
        spark, "draw long, label int, features array<int>, values array<float>", values
    )
    config = FtrlConfig(alpha=1, beta=1, l1=1, l2=0.1, epochs=2, shard_examples=80)
    weights = fit_weights(examples, 303, 3, config)
    assert weights[:3].argmax(axis=1).tolist() == [0, 1, 2] and not weights[3:].any()
    assert (fit_weights(examples.repartition(5), 303, 3, config) == weights).all()


def test_sample_is_bounded_and_keeps_rare_labels(spark):
    labels = make_df(spark, LABEL_SCHEMA, [(n, int(n < 5)) for n in range(500)])
    sample = sample_labelled_documents(
        documents(spark, [str(n) for n in range(500)]), labels, 50
    )
    assert row_multiset(sample.select("label")) == {(0,): 45, (1,): 5}


def test_duplicate_doc_ids_do_not_inflate_sample(spark):
    docs_df = make_df(
        spark, "doc_id long, text string", [(min(n, 9), str(n)) for n in range(500)]
    )
    labels = make_df(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(10)])
    sample = row_multiset(sample_labelled_documents(docs_df, labels, 10))
    assert len(sample) == 10 and sample == row_multiset(
        sample_labelled_documents(docs_df.repartition(3), labels, 10)
    )


def _make_labelled_documents(spark, count: int, mislabelled: range = range(0)):
    languages = list(SYLLABLES)
    texts = (generate_text(n, 30, languages[n % 3]) for n in range(count))
    labelled = [
        (n, text, languages[(n + (n in mislabelled)) % 3], "")
        for n, text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENT_SCHEMA, labelled)


@pytest.fixture(scope="module")
def three_languages(spark) -> language.LanguageModel:
    return language.fit_language_model(_make_labelled_documents(spark, 150))


def test_language_id_uses_full_text_and_rejects_unknown_scripts(spark, three_languages):
    mixed_text = (
        f"{generate_text('start', 300, 'ka')} {generate_text('rest', 9000, 'ду')}"
    )
    docs_df = documents(
        spark,
        [mixed_text, generate_text("new", 5, "ör").upper(), "日本語", "12 + 3", None],
    )
    predictions = rows(language.identify_languages(docs_df, three_languages), "doc_id")
    assert [row[4] for row in predictions if row[0] != 2] == ["ду", "ör", "und", "und"]
    assert rows(
        language.filter_by_language_score(docs_df, three_languages), "doc_id"
    ) == [r[:4] for r in predictions[:2]]


def test_temperature_scaling_calibrates_confidence_to_accuracy(spark):
    corpus = _make_labelled_documents(spark, 3000, mislabelled=range(1, 3000, 4))
    model = language.fit_language_model(corpus.filter("doc_id < 2000"))
    held_out = language.identify_languages(corpus.filter("doc_id >= 2000"), model)
    accuracy, confidence = held_out.selectExpr(
        "avg(int(lang = lang_pred))", "avg(score)"
    ).first()
    assert accuracy > 0.7 and confidence == pytest.approx(accuracy, abs=0.05)


def test_language_id_handles_edge_case_rows(spark):
    edge_case_df = make_edge_case_documents(spark)
    result_df = language.identify_languages(
        edge_case_df, language.fit_language_model(edge_case_df)
    )
    assert row_multiset(result_df.drop("lang_pred", "score")) == row_multiset(
        edge_case_df.drop("score")
    )
    predictions = [
        lang for _, lang in rows(result_df.select("doc_id", "lang_pred"), "doc_id")
    ]
    assert predictions == ["ka", "ör", "ka", "ka", "ka", "und", "und", "und", "ör"]


def test_language_is_undetermined_without_training_examples(spark, three_languages):
    unlabelled = documents(spark, ["some text"])
    model = language.fit_language_model(unlabelled)
    assert row_multiset(
        language.filter_by_language_score(unlabelled, model)
    ) == row_multiset(unlabelled)
    result_df = language.identify_languages(unlabelled, model)
    assert rows(result_df.select("lang_pred", "score")) == [("und", 0)]
    assert (
        rows(language.identify_languages(documents(spark, []), three_languages)) == []
    )


def test_language_filter_keeps_languages_with_one_training_example(spark):
    corpus = _make_labelled_documents(spark, 3)
    assert row_multiset(
        language.filter_by_language_score(corpus, language.fit_language_model(corpus))
    ) == row_multiset(corpus)


def test_language_filter_keeps_rare_script_among_hundreds_of_languages(spark):
    def make_text(lang: int, rotation: int) -> str:
        letters = "".join(chr(0x4E00 + 50 * lang + n) for n in range(50))
        return letters[rotation:] + letters[:rotation]

    text_specs = [
        (lang, n % 5) for lang in range(250) for n in range(15 if lang else 5)
    ]
    corpus = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(n, make_text(*spec), f"l{spec[0]}", "") for n, spec in enumerate(text_specs)],
    )
    model = language.fit_language_model(corpus)
    rare_df = documents(spark, [make_text(0, 20)])
    assert rows(language.identify_languages(rare_df, model).select("lang_pred")) == [
        ("l0",)
    ]
    assert row_multiset(
        language.filter_by_language_score(rare_df, model)
    ) == row_multiset(rare_df)


def test_language_id_accuracy_on_held_out_sample_data(spark, data_dir):
    held_out = queries.document_languages(spark, data_dir).filter("held_out")
    labelled_df = held_out.join(
        load_corpus_table(spark, data_dir, "documents"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98


def test_detects_toxic_words_and_skip_grams_regardless_of_text_length(spark):
    def make_text(n: int, prefix_words: int = 20) -> str:
        filler = generate_text(-n, 1)
        phrases = [
            "Grobnik!",
            f"you {filler} turnip",
            f"you {filler}",
            f"{filler} turnip",
            "turnip you",
        ]
        return f"{generate_text(n, prefix_words)} {phrases[n % 5]} {generate_text(n + 0.5, 10)}"

    labels = make_df(spark, LABEL_SCHEMA, [(n, int(n % 5 < 2)) for n in range(300)])
    model = toxicity.fit_toxicity_model(
        documents(spark, [*map(make_text, range(300))]), labels
    )
    assert len(model.features) < 200
    unseen = [
        *map(make_text, range(300, 350)),
        *(make_text(n, 300) for n in range(350, 355)),
    ]
    scores = rows(toxicity.score_toxicity(documents(spark, unseen), model), "doc_id")
    assert [row[-1] >= 0.7 for row in scores] == [n % 5 < 2 for n in range(55)]


def test_detects_unseen_variants_of_toxic_words(spark):
    def make_text(n: int) -> str:
        return f"{generate_text(n, 20)} {'Gröbnik' if n % 4 == 0 else 'Gränzel'}{generate_text(-n, 1)}{n}"

    labels = make_df(spark, LABEL_SCHEMA, [(n, int(n % 4 == 0)) for n in range(200)])
    model = toxicity.fit_toxicity_model(
        documents(spark, [*map(make_text, range(200))]), labels
    )
    unseen = documents(spark, [*map(make_text, range(200, 240))])
    scores = rows(toxicity.score_toxicity(unseen, model), "doc_id")
    assert [row[-1] >= 0.7 for row in scores] == [n % 4 == 0 for n in range(40)]


def test_frequent_benign_features_do_not_displace_rarer_toxic_word(spark):
    benign_text = " ".join(f"w{n}" for n in range(60_000))
    texts = [f"{benign_text} {n}" for n in range(26)]
    texts += [f"{'grobnik' if n < 38 else 'hello'} {n}" for n in range(26, 200)]
    labels = make_df(spark, LABEL_SCHEMA, [(n, int(13 <= n < 38)) for n in range(200)])
    model = toxicity.fit_toxicity_model(documents(spark, texts), labels)
    scores = rows(
        toxicity.score_toxicity(documents(spark, ["a grobnik", "a"]), model), "doc_id"
    )
    assert [row[-1] >= 0.7 for row in scores] == [True, False]


def test_toxicity_handles_edge_case_rows(spark):
    edge_case_df = make_edge_case_documents(spark)
    labels = make_df(
        spark,
        LABEL_SCHEMA,
        [(1, 1), (1, 1), (2, None), (None, 1), (4, 0), (5, 7), (6, 0), (99, 1)],
    )
    scored_df = toxicity.score_toxicity(
        edge_case_df,
        toxicity.fit_toxicity_model(edge_case_df, with_conflicting_columns(labels)),
    )
    assert row_multiset(scored_df.drop("score")) == row_multiset(
        edge_case_df.drop("score")
    )
    assert all(0 < score < 1 for (score,) in rows(scored_df.select("score")))


def test_toxicity_score_is_neutral_without_training_examples(spark):
    model = toxicity.fit_toxicity_model(
        documents(spark, []), make_df(spark, LABEL_SCHEMA, [])
    )
    assert rows(
        toxicity.score_toxicity(documents(spark, [""]), model).select("score")
    ) == [(0.5,)]
    assert rows(toxicity.score_toxicity(documents(spark, []), model)) == []


def test_toxicity_recall_and_false_positive_rate_on_held_out_sample_data(
    spark, large_data_dir
):
    held_out = queries.toxicity_scores(spark, large_data_dir).filter("held_out")
    labelled_df = held_out.join(
        load_corpus_table(spark, large_data_dir, "labels"), "doc_id"
    )
    toxic, predicted = np.array(rows(labelled_df.select("toxic", "predicted"))).T
    assert predicted[toxic == 1].mean() >= 0.8 and predicted[toxic == 0].mean() <= 0.01
