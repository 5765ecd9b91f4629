"""Tests for the byte-level quality classifier: training, full-text scoring and held-out recall."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedweir.llm import quality, reports
from feedweir.llm.byte_network import ByteNetwork, train
from feedweir.llm.quality import drop_low_quality, fit_quality_classifier, score_quality
from feedweir.llm.texts import TextArray
from tests.llm.samples import to_multiset, make_corpus, make_edge_case_rows, prose
from tests.support import make_df

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def junk(seed: int, words: int) -> str:
    """Generate synthetic low-quality text by intentionally corrupting prose."""
    return prose(seed, words).replace(" ", "#$% ")


def make_texts(*strings: str) -> TextArray:
    return TextArray.of(pa.array(strings, pa.string()))


@pytest.fixture(scope="module")
def network() -> ByteNetwork:
    examples = [
        make_text(seed, 5 + seed * 3)
        for make_text in (junk, prose)
        for seed in range(30)
    ]
    return train(make_texts(*examples), np.repeat([0, 1], 30), steps=80)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = vars(ByteNetwork.untrained(0.5, rng)).values()
    model = ByteNetwork(
        *(0.3 * w + rng.normal(0, 0.05, w.shape) for w in initial_weights)
    )
    texts = make_texts(prose(1, 60), junk(2, 30), "", "ab")
    labels = np.array([1, 0, 1, 0])

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - model.probabilities(texts))).sum()

    gradients = model.gradients(texts, labels, np.ones(4))
    for weights, gradient in zip(vars(model).values(), vars(gradients).values()):
        delta = rng.normal(0, 1e-7, weights.shape)
        baseline_loss = compute_loss()
        weights += delta
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * delta).sum(), rel=0.02
        )
        weights -= delta


def test_score_uses_full_text_and_is_independent_of_batch(network):
    clean = prose(77, 3_000)
    corrupted = prose(77, 3_000) + junk(78, 30_000)
    unbatched_score = network.probabilities(make_texts(clean))[0]
    corrupted_score, clean_score, empty_score = network.probabilities(
        make_texts(corrupted, clean, "")
    )
    assert (
        corrupted_score < 0.5 < clean_score == unbatched_score and 0 <= empty_score <= 1
    )


def test_scores_and_filters_edge_case_rows(spark, network):
    records = [*make_edge_case_rows(), (40, junk(40, 50)), (None, junk(41, 50))]
    scores = network.probabilities(make_texts(*(text for _, text in records))).tolist()
    docs = make_corpus(spark, records, "score")
    assert to_multiset(score_quality(docs, network)) == to_multiset(
        (*r, s) for r, s in zip(records, scores)
    )
    expected = [(*row, "score") for row, score in zip(records, scores) if score >= 0.5]
    assert max(scores[-2:]) < 0.5 <= scores[0]
    assert to_multiset(drop_low_quality(docs, network)) == to_multiset(expected)
    assert score_quality(make_corpus(spark, []), network).isEmpty()


def test_fit_limits_sample_and_handles_conflicting_or_invalid_labels(
    spark, monkeypatch
):
    monkeypatch.setattr(
        quality,
        "train",
        lambda texts, labels: {texts[i]: label for i, label in enumerate(labels)},
    )
    records = [
        (1, "a"),
        (1, "a"),
        (2, None),
        (3, "c"),
        (4, "d" * 9),
        (5, "e"),
        (None, "f"),
    ]
    votes = [
        (1, 0),
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 1),
        (5, 7),
        (None, 1),
        (6, 1),
    ]
    docs = make_corpus(spark, records, "label", "quality")
    labels = make_df(spark, LABELS_SCHEMA, votes)
    assert fit_quality_classifier(docs, labels, max_example_bytes=8) == {
        b"a": 0,
        b"": 1,
    }
    assert len(fit_quality_classifier(docs, labels, max_examples=2)) == 2


@pytest.mark.parametrize(("votes", "score"), [([], 0.5), ([(1, 1), (8, 1)], 0.75)])
def test_score_is_constant_when_a_class_is_missing(spark, votes, score):
    model = fit_quality_classifier(
        make_corpus(spark, make_edge_case_rows()), make_df(spark, LABELS_SCHEMA, votes)
    )
    assert model.probabilities(make_texts("", junk(1, 99))) == pytest.approx(
        [score, score]
    )


def test_held_out_recall_meets_thresholds(spark, data_dir):
    labels = pq.read_table(f"{data_dir}/sf0.01/labels.parquet").to_pandas()
    scores = reports.quality_scores(spark, f"{data_dir}/sf0.01").toPandas()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    holdout = scores[scores.held_out].merge(labels, on="doc_id")
    recalls = (holdout.predicted == holdout.quality).groupby(holdout.quality).mean()
    assert recalls[1] > 0.98 and recalls[0] > 0.85
