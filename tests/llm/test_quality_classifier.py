"""Test the quality classifier's gradients, input chunking and accuracy on held-out documents."""

import numpy as np
import pytest

from airshed.llm.convnet import CHUNK_BYTES, FILTER_WIDTH, Network, chunks_of
from airshed.llm.quality_classifier import (
    QualityTrainingConfig,
    fit_quality_model,
    load_quality_model,
    save_quality_model,
    score_quality,
)
from airshed.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_prose,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, label int"
FAST_TRAINING_CONFIG = QualityTrainingConfig(per_label=60, steps=150)


def example(number: int) -> tuple[str, int]:
    """Return a (text, label) pair: prose (1), or one of three kinds of low-quality text derived from it (0)."""
    text = generate_prose(number, 30 + number % 90)
    words = text.split()
    low_quality_texts = (
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(word for word in words[:3] for _ in range(40)),
    )
    return (low_quality_texts[number % 7], 0) if number % 7 < 3 else (text, 1)


@pytest.fixture(scope="module")
def training_tables(spark):
    texts, labels = zip(*map(example, range(200)))
    edge_case_labels = [(0, 0), (None, 1), (3, None), (4, 7), (999, 0), (500, 0)]
    docs = documents(spark, [*enumerate(texts), (500, None)])
    return docs, create_small_df(
        spark, [*enumerate(labels), *edge_case_labels], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def network(training_tables):
    docs, labels = training_tables
    return fit_quality_model(
        with_conflicting_columns(docs),
        with_conflicting_columns(labels),
        FAST_TRAINING_CONFIG,
    )


@pytest.mark.parametrize(
    "length", [0, 3, CHUNK_BYTES, CHUNK_BYTES + 1, 496, 497, 5_000]
)
def test_chunks_cover_every_convolution_window(length):
    def extract_windows(data: bytes) -> set[bytes]:
        return {
            data[start : start + FILTER_WIDTH]
            for start in range(len(data) - FILTER_WIDTH + 1)
        }

    text = np.random.default_rng(length).bytes(length)
    assert extract_windows(text) <= set.union(
        *(extract_windows(chunk.tobytes()) for chunk in chunks_of(text))
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(rng.normal(0, 0.2, parameter.shape) for parameter in Network.untrained(rng))
    )
    texts = [chunks_of(rng.bytes(length)) for length in (40, 700)]
    labels = np.array([0, 1])

    def compute_loss(name: str, step: np.ndarray) -> float:
        p = network._replace(**{name: getattr(network, name) + step}).probabilities(
            texts
        )
        return -np.log(np.where(labels, p, 1 - p)).mean()

    for name, gradient in network.gradients(texts, labels)._asdict().items():
        step = rng.normal(0, 1e-7, gradient.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_held_out_accuracy(spark, network):
    texts, labels = zip(*map(example, range(1_000, 1_200)))
    confusion_matrix = to_multiset(
        score_quality(documents(spark, zip(labels, texts)), network),
        "doc_id",
        "predicted",
    )
    assert confusion_matrix[0, 0] + confusion_matrix[1, 1] >= 0.97 * len(texts)


def test_scoring_handles_edge_cases_and_uses_full_text(spark, network):
    prose = generate_prose(1, 2_000)
    low_quality_text = example(1)[0]
    rows = [
        (-1, prose + low_quality_text * 3_000),
        (-2, low_quality_text * 10 + prose * 50),
        *enumerate(EDGE_CASE_TEXTS),
        (5, "one"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    scored = (
        score_quality(docs, network).select("doc_id", "score", "predicted").collect()
    )
    assert len(scored) == len(rows)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scored
    )
    scores = {doc_id: score for doc_id, score, _ in scored}
    assert scores[-1] < 0.5 < scores[-2] and scores[0] == scores[1]


def test_training_is_deterministic(training_tables, network):
    docs, labels = training_tables
    retrained = fit_quality_model(
        docs.repartition(3), labels.repartition(2), FAST_TRAINING_CONFIG
    )
    assert all(map(np.array_equal, retrained, network))


def test_save_and_load_preserves_scores(spark, training_tables, network, tmp_path):
    docs, _ = training_tables
    save_quality_model(spark, network, str(tmp_path))
    loaded = load_quality_model(spark, str(tmp_path))
    assert (
        score_quality(docs, loaded).collect() == score_quality(docs, network).collect()
    )


def test_model_fitted_without_labels_scores_one_half(spark):
    docs = documents(spark, [(1, generate_prose(1))])
    network = fit_quality_model(docs, create_small_df(spark, [], LABEL_SCHEMA))
    assert list(to_multiset(score_quality(docs, network), "score", "predicted")) == [
        (0.5, 1)
    ]
