import random

import numpy as np
import pyarrow as pa
import pytest

from farelake.llm import quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_df,
    random_prose,
    with_conflicting_columns,
    random_words,
)


def _generate_low_quality_text(rng: random.Random) -> str:
    """Generate synthetic, deliberately low-quality text."""
    words = random_words(rng, rng.randint(20, 200))
    return rng.choice(
        [
            "!! ".join(words).upper(),
            " | ".join(words),
            "### ".join(words),
            " ".join(words[:1] * len(words)),
        ]
    )


@pytest.fixture(scope="module")
def corpus() -> tuple[list[str], list[int]]:
    rng = random.Random(1)
    labels = [int(rng.random() < 0.7) for _ in range(900)]
    return [
        (
            random_prose(rng, rng.randint(15, 300))
            if label
            else _generate_low_quality_text(rng)
        )
        for label in labels
    ], labels


@pytest.fixture(scope="module")
def model(spark, corpus) -> quality.QualityModel:
    texts, labels = corpus
    labels_df = make_df(
        spark,
        "doc_id long, quality int",
        [*enumerate(labels[:600]), (601, None), (None, 1), (602, 7), (9999, 0)],
    )
    return quality.fit_quality_model(
        with_conflicting_columns(documents(spark, texts), "fold", "capitals"), labels_df
    )


def test_classifies_held_out_documents_accurately(spark, corpus, model):
    texts, labels = corpus
    scores, predicted = zip(
        *collect_sorted_by_id(
            model.score(documents(spark, texts[600:])), "score", "predicted"
        )
    )
    assert np.mean(np.array(predicted) == labels[600:]) > 0.98
    assert np.mean((np.array(scores) - labels[600:]) ** 2) < 0.02
    assert list(predicted) == [int(score >= 0.5) for score in scores]


def test_distributed_fit_matches_closed_form_ridge_solution(spark, corpus, monkeypatch):
    monkeypatch.setattr(quality, "EXAMPLES_PER_TASK", 100)
    texts, labels = corpus
    fitted_model = quality.fit_quality_model(
        documents(spark, texts),
        make_df(spark, "doc_id long, quality int", enumerate(labels)),
    )
    features = fitted_model.features(quality.compute_text_statistics(pa.array(texts)))
    expected = np.linalg.solve(
        features.T @ features + 0.3 * np.eye(features.shape[1]), features.T @ labels
    )
    np.testing.assert_allclose(fitted_model.weights, expected, atol=1e-8)


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 5))
    features = quality.FourierFeatures(
        np.zeros(5), np.ones(5), rng.normal(size=(5, 20_000)) / 2
    )(points)[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(2) / 8)
    np.testing.assert_allclose(features @ features.T, kernel, atol=0.03)


def test_statistics_are_computed_per_document():
    rows = quality.compute_text_statistics(pa.array(["a b a b a b", "", "b b Long!"]))
    first, empty, last = (dict(zip(quality.STATISTICS, row)) for row in rows)
    assert [
        first[name] * 6
        for name in ("distinct_words", "repeated_pairs", "repeated_phrases")
    ] == pytest.approx([2, 3, 1])
    assert not any(empty.values())
    assert (
        last["echoed_words"],
        last["capitals"],
        last["short_words"],
    ) == pytest.approx((1 / 3, 1 / 3, 2 / 3))


def test_isotonic_regression_pools_adjacent_violators():
    scores, probabilities = quality.fit_isotonic_regression(
        np.array([0.0, 2, 4, 6]), np.array([0.0, 2, 0, 2]), np.full(4, 2.0)
    )
    assert (scores.tolist(), probabilities.tolist()) == ([0, 1.5, 3], [0, 0.5, 1])


def test_score_handles_edge_cases(spark, model):
    scored_df = model.score(
        with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "score")
    )
    scores = collect_sorted_by_id(scored_df, "score")
    assert all(0 <= score <= 1 for score in scores)
    assert (scores[0], scores[3]) == (scores[1], scores[4])
    assert scored_df.columns.count("score") == 1
    assert model.score(documents(spark, [])).count() == 0


def test_filter_preserves_input_columns_and_values(spark, corpus, model):
    texts, labels = corpus
    docs_df = with_conflicting_columns(
        documents(spark, texts[:50]), "score", "predicted"
    )
    filtered_df = quality.filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_by_id(filtered_df, "doc_id", "score") == [
        (doc_id, "clutter") for doc_id in range(50) if labels[doc_id]
    ]


def test_score_defaults_to_one_half_without_labels(spark):
    docs_df = documents(spark, ["some text", None])
    untrained = quality.fit_quality_model(
        docs_df, make_df(spark, "doc_id long, quality int", [])
    )
    assert (
        collect_sorted_by_id(untrained.score(docs_df), "score", "predicted")
        == [(0.5, 1)] * 2
    )
