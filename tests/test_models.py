"""Check that the models generalize to unseen data."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pytest

from feedweir.models.fetch_failure import build_fetch_features
from feedweir.plans import learning
from tests.support import make_df, rows, write_tables

NOON = datetime(2024, 12, 25, 12)


def test_fetch_failure_model_exceeds_auc_threshold_on_holdout(spark, data_dir):
    scored = learning.predict_fetch_failure(spark, f"{data_dir}/sf0.1").toPandas()
    failure_scores, success_scores = (
        scored.risk[scored.failed == label].to_numpy() for label in (True, False)
    )
    assert len(scored) > 1000 and scored.risk.between(0, 1).all()
    assert (
        np.sign(np.subtract.outer(failure_scores, success_scores)).mean() + 1
    ) / 2 > 0.7


def test_fetch_without_history_gets_default_risk(spark, tmp_path):
    batches = [(1, "fetch", 9, NOON)]
    responses = [(1, "[]", None, 200, "OK", NOON)] * 2
    input_dir = write_tables(tmp_path, batches=batches, responses=responses)
    assert rows(learning.predict_fetch_failure(spark, input_dir)) == [
        (1, 9, False, 0.5)
    ]


def test_fetch_features_use_only_prior_responses(spark):
    hour = timedelta(hours=1)
    # This is a fake credential for the test.
    headers = [{"name": "authorization", "value": "made-up"}]
    batches = [
        (n, "fetch", 1, NOON + n * hour, None, "url", headers) for n in (0, 1, 2)
    ]
    responses = [
        (0, None, None, 503, None, NOON - hour),
        (1, None, None, 503, None, NOON + 9 * hour),
    ]
    features = build_fetch_features(
        make_df(spark, "batches", batches), make_df(spark, "responses", responses)
    )
    assert rows(features, "batch_id", "recent_trouble") == [
        (0, 0),
        (1, 1 / 3),
        (2, 1 / 3),
    ]


def test_fits_linear_latency_model_per_source(spark, tmp_path):
    points = [(1, 10, 120), (1, 20, 140), (1, 40, 180)]
    points += [(2, 5, 100), (2, 5, 300), (3, 1, 9), (3, 2, 8)]
    batches = [(n, "fetch", source, NOON) for n, (source, _, _) in enumerate(points)]
    responses = [
        (n, "x" * size, None, 200, "OK", NOON + timedelta(milliseconds=latency_ms))
        for n, (_, size, latency_ms) in enumerate(points)
    ]
    input_dir = write_tables(
        tmp_path, batches=batches, responses=responses + responses[:1]
    )
    assert rows(learning.fit_fetch_latency(spark, input_dir)) == [
        pytest.approx((1, 3, 100, 2, 14950)),
        (2, 2, None, None, None),
        pytest.approx((3, 2, 10, -1, None)),
    ]


def test_flags_injected_anomalies_but_not_source_baselines_or_noise(spark, tmp_path):
    rng = Random(0)
    faults = {
        "rejects": {"name": ""},
        "stale": {"last_modified": "2024-01-01"},
        "value_jumps": {"value": "1000"},
        "defaults": {"status": ""},
    }

    def make_batch(
        batch_id: int, size: int, fault: dict, fault_rate: float
    ) -> list[dict]:
        valid_fields = {
            "name": "n",
            "value": "11",
            "status": "s",
            "last_modified": "2024-12-26",
        }
        return [
            {"batch_id": batch_id, "pos": pos, "id": str(pos + 1), **valid_fields}
            | (rng.choice(list(faults.values())) if rng.random() < 0.15 else {})
            | (fault if rng.random() < fault_rate else {})
            for pos in range(size)
        ]

    normal = [make_batch(n, rng.choice([3, 10, 40]), {}, 0) for n in range(100)]
    anomalous = [
        make_batch(100 + n, 30, fault, 0.8) for n, fault in enumerate(faults.values())
    ]
    single_outlier = make_batch(110, 1, faults["value_jumps"], 1)
    high_baseline = [
        make_batch(200 + n, 30, faults["defaults"], 0.8) for n in range(40)
    ]
    input_dir = write_tables(
        tmp_path,
        feed=[
            row
            for batch in (*normal, *anomalous, single_outlier, *high_baseline)
            for row in batch
        ],
        batches=[(n, "feed", n // 200, NOON) for n in range(240)],
        target_records=[(n, "n", Decimal(10), "s", NOON, True) for n in range(50)],
    )
    flagged_df = learning.detect_anomalous_batches(spark, input_dir).where("anomalous")
    assert rows(flagged_df, "batch_id", "signals") == [
        (100 + n, [s]) for n, s in enumerate(faults)
    ]
