"""Tests that language identification is accurate on held-out texts and the model depends only on the training data."""

import random

import numpy as np
from pyspark.sql import functions as F

from coppice.llm.language import TrainingSettings, fit_language_model, identify_language
from coppice.llm.linear_svm import fit_svm
from coppice.llm.queries import predict_document_languages
from coppice.sources.tables import read_table
from tests.llm.support import with_conflicting_columns
from tests.support import get_final_plan, collect_sorted_tuples

SCHEMA = "doc_id long, text string, lang string"

# Synthetic data: three closely related languages that share most syllables, and an unrelated one with an unknown code.
SYLLABLES = {
    "da": "en er de og ej øj",
    "nb": "en er de og ei øy",
    "sv": "en er de och ä ö",
    "xx": "ка ло ми ту",
}


def generate_text(language, seed, n_words=40):
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=2)) for _ in range(n_words)
    )


def test_predicts_language_of_held_out_documents(spark, medium_data):
    predictions_df = predict_document_languages(spark, medium_data).join(
        read_table(spark, medium_data, "documents"), "doc_id"
    )
    rows = (
        predictions_df.where("held_out")
        .select(F.col("lang") == F.col("lang_pred"), "score")
        .collect()
    )
    assert np.mean([is_correct for is_correct, _ in rows]) >= 0.98
    assert all(0 <= score <= 1 for _, score in rows)


def test_distinguishes_related_languages_regardless_of_partitioning(spark):
    rows = [
        (n, generate_text(language, n), language)
        for language in SYLLABLES
        for n in range(200)
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    settings = TrainingSettings(texts_per_language=30)
    model = fit_language_model(docs, settings)
    repartitioned_model = fit_language_model(docs.repartition(3), settings)
    languages_by_family = {
        family: classifier.classes for family, classifier in model.languages.items()
    }
    assert languages_by_family == {"germanic": ["da", "nb", "sv"], "xx": ["xx"]}
    for language in SYLLABLES:
        for text in (
            generate_text(language, "new"),
            generate_text(language, "loud").upper(),
        ):
            assert model.predict(text)[0] == language and model.predict(
                text
            ) == repartitioned_model.predict(text)
    assert (
        model.predict(
            f"{generate_text('da', 0, 3000)} {generate_text('sv', 0, 100_000)}"
        )[0]
        == "sv"
    )


def test_single_language_and_untrained_models_handle_edge_case_rows(spark):
    rows = [
        (None, "word", "en"),
        (1, None, "fr"),
        (2, "", "fr"),
        (3, "12 \u0301 ?!", "fr"),
        *[(4, "漢", None)] * 2,
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "score", "draw", "_answer"
    )
    predictions_df = identify_language(docs, fit_language_model(docs))
    expected = [
        (None, "en", 1),
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (4, "en", 1),
        (4, "en", 1),
    ]
    assert (
        collect_sorted_tuples(predictions_df, "doc_id", "lang_pred", "score")
        == expected
    )
    assert "Exchange" not in get_final_plan(predictions_df)
    untrained_model = fit_language_model(docs.limit(0))
    assert set(
        collect_sorted_tuples(identify_language(docs, untrained_model), "lang_pred")
    ) == {("und",)}
    assert identify_language(docs.limit(0), untrained_model).collect() == []


def test_svm_minimizes_regularized_squared_hinge_loss():
    points = np.random.default_rng(0).standard_normal((200, 3)) / 2
    labels = np.where(np.arange(200) % 2, 1, -1)
    points[:, 0] += labels / 3
    weights = fit_svm(
        [(np.arange(3), point) for point in points], labels > 0, 3, cost=0.5, seed=0
    )

    def loss(w):
        return w @ w / 2 + 0.5 * (np.maximum(0, 1 - labels * (points @ w)) ** 2).sum()

    assert all(
        loss(weights) < loss(weights + step)
        for step in np.vstack([np.eye(3), -np.eye(3)]) / 20
    )
