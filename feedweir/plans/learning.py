"""Jobs that fit models to historical calls."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from feedweir.audits.landings import compute_batch_sizes
from feedweir.distributed.scratch import materialize, scratch_scope
from feedweir.functions.times import timestamp_literal
from feedweir.models import anomalies, fetch_failure
from feedweir.models.fetch_latency import fit_latency
from feedweir.operators.updating import stage_feed
from feedweir.plans import DEFAULT_RUN_TIME
from feedweir.sources.store import OutputStore
from feedweir.sources.tables import Inputs, Tables

DEFAULT_TRAINING_CUTOFF = datetime(2024, 12, 22, tzinfo=UTC)


def predict_fetch_failure(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    cutoff: datetime = DEFAULT_TRAINING_CUTOFF,
) -> DataFrame:
    """Train on the fetches before ``cutoff`` and predict the failure risk of the rest.

    Publishes the ``model`` and reloads it for scoring. Only fetches with a response are
    returned, so that each prediction can be compared with the actual outcome.
    """
    tables = Tables(spark, inputs)
    store = OutputStore(spark, output)
    features = fetch_failure.build_fetch_features(
        tables.calls("fetch"), tables.responses
    )
    features = materialize(features.filter("failed IS NOT NULL"))
    is_before_cutoff = f"requested_at < {timestamp_literal(cutoff)}"
    model_path = store.save_files(
        "model", fetch_failure.train(features.filter(is_before_cutoff)).save
    )
    predictions = fetch_failure.score(
        PipelineModel.load(model_path), features.filter(f"NOT {is_before_cutoff}")
    )
    return predictions.select("batch_id", "source_id", "failed", "risk")


def fit_fetch_latency(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Fit latency against payload size per source and estimate the size that would time out."""
    tables = Tables(spark, inputs)
    return fit_latency(tables.batches, tables.responses)


def detect_anomalous_batches(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Flag logged feed batches that would be applied but deviate from their source's baseline.

    Publishes per-source baselines as ``norms`` and the ``scores`` of all passing batches.
    Returns the scores.
    """
    tables = Tables(spark, inputs)
    store = OutputStore(spark, output)
    staged = stage_feed(tables.feed, DEFAULT_RUN_TIME, anomalies.STAGED_FIELDS)
    metrics = anomalies.compute_batch_metrics(
        staged, compute_batch_sizes(tables.feed), tables.target
    )
    batch_sources = tables.batches.select("batch_id", "source_id")
    with scratch_scope():
        metrics = materialize(metrics.join(batch_sources, "batch_id"))
        baselines = anomalies.compute_source_baselines(metrics)
        store.publish(
            {
                "norms": baselines,
                "scores": anomalies.flag_anomalous_batches(metrics, baselines),
            }
        )
    return store.read("scores")
