"""Tests for quality scoring on unlabelled texts. The spam examples are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import column
from tickerloom.llm import quality
from tickerloom.llm.quality import fit_quality_model, score_quality

TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(text.split()[:4] * 20),
)
TEXTS = {
    n: (
        generate_text(n, 30 + n % 50)
        if n % 2
        else TEXT_CORRUPTIONS[n % 3](generate_text(n, 30 + n % 50))
    )
    for n in range(600)
}


def labels(spark, pairs):
    return spark.createDataFrame(pairs, "doc_id long, label int")


@pytest.fixture(scope="module")
def model(spark):
    noisy_labels = [(n, n % 2 if n % 23 else 1 - n % 2) for n in range(400)]
    return fit_quality_model(
        documents(spark, TEXTS), labels(spark, noisy_labels), max_rows=300
    )


def test_classifies_unlabelled_texts_accurately(spark, model):
    scores = column(score_quality(documents(spark, TEXTS), model), "score", "doc_id")

    assert len(model.vectors) == 300
    assert np.mean([(scores[n] >= 0.7) == n % 2 for n in range(400, 600)]) > 0.97


def test_score_is_similarity_weighted_knn_vote(spark, model):
    expected = []
    for text in TEXTS.values():
        ((_, weights),) = quality._compute_term_weights(
            [pa.record_batch({"text": [text]})]
        )
        latent = weights[0] @ model.projection
        similarities = model.vectors @ latent / np.linalg.norm(latent)
        nearest_indices = np.argsort(-similarities)[:7]
        expected.append(
            np.average(
                model.labels[nearest_indices], weights=similarities[nearest_indices]
            )
        )

    scored_df = score_quality(documents(spark, TEXTS), model, neighbours=7)
    assert column(scored_df, "score", "doc_id") == pytest.approx(expected)


@pytest.mark.parametrize(
    "pairs",
    [[], [(6, 1), (6, 1), (0, 1), (2, 0), (3, None), (None, 1), (99, 0)]],
    ids=len,
)
def test_handles_edge_cases(spark, pairs):
    model = fit_quality_model(make_edge_case_documents(spark), labels(spark, pairs))

    scores = score_quality(make_edge_case_documents(spark), model).collect()

    assert len(scores) == len(EDGE_CASE_TEXTS) + 4 and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[0] == dict(scores)[-(2**62)] == 0 and (
        dict(scores)[6] > 0.7
    ) == bool(pairs)
    empty_df = documents(spark, {})
    assert score_quality(
        empty_df, fit_quality_model(empty_df, labels(spark, pairs))
    ).isEmpty()
