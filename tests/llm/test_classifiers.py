"""Tests for language identification and quality scoring on synthetic languages and low-quality text."""

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_dirty_documents,
    vocabulary,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_records, collect_tuples
from tillwatch.llm.language_id import identify_languages, train_language_model
from tillwatch.llm.quality import score_quality, train_quality_rules
from tillwatch.llm.rule_ensemble import fit_rule_ensemble
from tillwatch.llm.text_statistics import STATISTICS, compute_text_statistics
from tillwatch.sources.inputs import create_local_dataframe
from tillwatch.sources.scratch import materialize

LABELLED_SCHEMA = "doc_id bigint, lang string, text string"
LANGUAGES = {
    "aa": vocabulary(1, "aeiklmnstu"),
    "bb": vocabulary(2, "aeibdgorzö"),
    "cc": vocabulary(3, "абвгдежзик"),
}


def test_identifies_trained_languages_and_rejects_unknown_ones(spark):
    rng = random.Random(6)

    def generate_text(words: list[str], length: int) -> str:
        return " ".join(rng.choices(words, k=length))

    labels = rng.choices(list(LANGUAGES), k=300)
    rows = [
        (doc_id, lang, generate_text(LANGUAGES[lang], 60))
        for doc_id, lang in enumerate(labels)
    ]
    rows += [
        *rows[:3],
        (400, None, "no label"),
        (401, "dd", None),
        (None, "ee", "no id"),
    ]
    model = train_language_model(
        with_conflicting_columns(create_local_dataframe(spark, rows, LABELLED_SCHEMA))
    )
    assert model.languages == ("aa", "bb", "cc")

    cases = [
        (lang, generate_text(words, 12).upper()) for lang, words in LANGUAGES.items()
    ]
    cases += [
        (
            "bb",
            generate_text(LANGUAGES["aa"], 2000)
            + " "
            + generate_text(LANGUAGES["bb"], 60_000),
        )
    ]
    cases += [
        ("und", text) for text in (None, "", " \n", "123 !!! 🙂", "\N{COMBINING TILDE}")
    ]
    cases += [("unknown", generate_text(vocabulary(4, "αβγδεζηθικλμνξοπ"), 200))]
    docs = create_local_dataframe(
        spark, [(None, *case) for case in cases], LABELLED_SCHEMA
    )
    predictions = collect_records(
        identify_languages(with_conflicting_columns(docs), model)
    )
    assert len(predictions) == len(cases)
    for prediction in predictions:
        expected_lang = prediction["original"]["lang"]
        assert (
            prediction["rejected"] == (expected_lang not in LANGUAGES)
            and 0 <= prediction["score"] <= 1
        )
        assert prediction["lang_pred"] in (
            LANGUAGES if expected_lang == "unknown" else [expected_lang]
        )


def test_language_is_undetermined_without_training_labels(spark):
    model = train_language_model(create_local_dataframe(spark, [], LABELLED_SCHEMA))
    predictions_df = identify_languages(
        create_local_dataframe(spark, [(1, None, "words")], LABELLED_SCHEMA), model
    )
    assert collect_tuples(predictions_df, "lang_pred", "score", "rejected") == [
        ("und", 0.0, True)
    ]


def test_text_statistics_match_hand_computed_values(spark):
    rows = [(1, "Ab ab ab\nab ab 42 éééé#."), (2, None)]
    docs = create_local_dataframe(spark, rows, "doc_id int, text string")
    text_stats, null_text_stats = collect_records(
        compute_text_statistics(docs).orderBy("doc_id").drop("doc_id")
    )
    expected = (
        7,
        3.5,
        18 / 7,
        *np.divide([1, 2, 1, 1], 18),
        *np.divide([6, 1, 3, 4, 4, 1], 7),
    )
    assert text_stats == pytest.approx(dict(zip(STATISTICS, expected, strict=True)))
    assert set(null_text_stats.values()) == {0}


def test_quality_rules_classify_held_out_documents_without_python_udfs(spark):
    rng, words = random.Random(7), vocabulary(7)
    word_transforms = [
        str,
        str,
        str,
        str.upper,
        "{} |".format,
        lambda word: f"{word} " * 9,
    ]
    doc_transforms = rng.choices(word_transforms, k=400)
    texts = [
        " ".join(map(transform, rng.choices(words, k=rng.randint(20, 200))))
        for transform in doc_transforms
    ]
    docs = create_dirty_documents(
        spark, dict(enumerate(texts + EDGE_CASE_TEXTS + ["long text " * 50_000]))
    )
    label_rows = [
        (doc_id, int(transform is str))
        for doc_id, transform in enumerate(doc_transforms[:300])
    ]
    label_rows += [*label_rows[:9], (300, None), (None, 1), (9999, 0)]
    labels_df = with_conflicting_columns(
        create_local_dataframe(spark, label_rows, "doc_id bigint, quality int")
    )

    stats_df = materialize(compute_text_statistics(docs))
    scored_df = score_quality(stats_df, train_quality_rules(stats_df, labels_df))
    rows = collect_records(scored_df)
    predictions = {row["doc_id"]: row["predicted"] for row in rows}
    assert [predictions[doc_id] for doc_id in range(300, 400)] == [
        int(transform is str) for transform in doc_transforms[300:]
    ]
    assert len(rows) == docs.count() and all(0 <= row["score"] <= 1 for row in rows)
    assert "Arrow" not in get_physical_plan(
        scored_df
    ) and "Python" not in get_physical_plan(scored_df)

    default_scores_df = score_quality(
        stats_df, train_quality_rules(stats_df.limit(0), labels_df)
    )
    assert set(collect_tuples(default_scores_df, "score", "predicted")) == {(0.5, 1)}


def test_lasso_is_sparse_and_recovers_conjunction_from_noisy_labels():
    rng = np.random.default_rng(8)
    features = {
        name: rng.uniform(size=3000) for name in ("a", "b", "noise", "more_noise")
    }
    labels = ((features["a"] > 0.5) & (features["b"] < 0.6)) ^ (
        rng.uniform(size=3000) < 0.05
    )
    ensemble = fit_rule_ensemble(features, labels.astype(int), penalty=0.01)
    top_rule = max(ensemble.weights, key=lambda rule: abs(ensemble.weights[rule]))
    conditions = {
        (condition.column, condition.is_above, round(condition.limit, 1))
        for condition in top_rule
    }
    assert (
        len(ensemble.weights) < 15
        and {("a", True, 0.5), ("b", False, 0.6)} <= conditions
    )
