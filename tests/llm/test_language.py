"""Tests for language identification on held-out texts."""

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.support import column, to_records
from tickerloom.llm.language import fit_language_model, identify_languages


def make_examples(doc_ids: range) -> list[dict]:
    languages = list(SYLLABLES)
    return [
        {
            "doc_id": n,
            "lang": languages[n % 3],
            "text": generate_text(n, 1 + n % 40, languages[n % 3]),
        }
        for n in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(table(spark, make_examples(range(600))))


def test_held_out_predictions_are_accurate_and_calibrated(spark, model):
    predictions_pdf = identify_languages(
        table(spark, make_examples(range(1000, 1600))), model
    ).toPandas()

    accuracy = (predictions_pdf.lang == predictions_pdf.lang_pred).mean()
    assert accuracy > 0.99 and abs(predictions_pdf.score.mean() - accuracy) < 0.03
    assert predictions_pdf.rejected.mean() < 0.02


def test_rejects_unknown_scripts_and_mixed_languages_and_scores_full_text(spark, model):
    texts = {
        1: "это предложение написано на другом языке",
        2: " ".join(
            generate_text(n, 1, lang) for n in range(300) for lang in SYLLABLES
        ),
        3: f"{generate_text(1, 3000, 'de')} {generate_text(2, 60_000, 'es').upper()}",
    }

    predictions_df = identify_languages(documents(spark, texts), model, min_score=0.8)

    assert column(predictions_df, "rejected", "doc_id") == [True, True, False]
    assert column(predictions_df, "lang_pred", "doc_id")[2] == "es"


def test_training_sample_keeps_rare_language_and_ignores_duplicates_and_row_order(
    spark,
):
    records = [{"text": generate_text(n, 20), "lang": "en"} for n in range(500)] + [
        {"text": generate_text(1, 90, "es"), "lang": "es"}
    ]
    with_duplicates = records[::-1] + records[:9] * 99

    models = [
        fit_language_model(table(spark, rows), max_rows=60)
        for rows in (records, with_duplicates)
    ]

    assert models[0].languages == ["en", "es"]
    np.testing.assert_array_equal(models[0].embeddings, models[1].embeddings)
    assert (
        identify_languages(documents(spark, {1: generate_text(2, 50, "es")}), models[0])
        .first()
        .lang_pred
        == "es"
    )


def test_handles_edge_cases(spark, model):
    predictions = to_records(identify_languages(make_edge_case_documents(spark), model))

    assert len(predictions) == len(EDGE_CASE_TEXTS) + 4
    for row in predictions:
        has_letters = any(character.isalpha() for character in row["text"] or "")
        assert (
            row["lang_pred"] in (SYLLABLES if has_letters else ["und"])
            and 0 <= row["score"] <= 1
        )
        assert has_letters or (row["score"], row["rejected"]) == (0, True)
        assert row["found"] == "mine"
    assert identify_languages(documents(spark, {}), model).isEmpty()


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0, False)), ("en", ("en", 1, False))]
)
def test_no_rejections_with_fewer_than_two_languages(spark, lang, expected):
    docs_df = table(spark, [{"doc_id": 1, "text": "some words", "lang": lang}])

    assert (
        identify_languages(docs_df, fit_language_model(docs_df)).first()[-3:]
        == expected
    )
