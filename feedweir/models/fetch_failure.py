"""Predict fetch failures from features available at request time."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from feedweir.distributed.joins import join_lookup
from feedweir.frames import with_columns, alias_aggregates, project, union_by_name
from feedweir.operators.payloads import IS_DELIVERED
from feedweir.sources.http import CREDENTIAL_HEADERS

FEATURES = ("source", "hour", "anonymous", "recent_trouble")

# A source's recent responses are aggregated in 15-minute slots over a three-hour lookback window.
_SLOT_SECONDS = 900
_RECENT_SLOTS = 12

_CREDENTIAL_HEADER_PATTERN = f"(?i)^({'|'.join(CREDENTIAL_HEADERS)})$"


def build_fetch_features(fetches_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Build each fetch's features and its ``failed`` label, which is null if there is no response.

    ``recent_trouble`` is the source's smoothed failure rate on recent authenticated requests, a
    sign of an outage. To prevent label leakage, a response counts only from the slot after both its
    request and its arrival, so a fetch's features never include its own response or a later one.
    """
    outcomes_df = project(
        responses_df, "batch_id", "received_at", failed=f"NOT {IS_DELIVERED}"
    )
    requests_df = project(
        fetches_df.join(outcomes_df.distinct(), "batch_id", "left"),
        "batch_id",
        "source_id",
        "requested_at",
        "failed",
        source="string(source_id)",
        hour="string(pmod(unix_seconds(requested_at) DIV 3600, 24))",
        anonymous=f"exists(headers, h -> h.name RLIKE '{_CREDENTIAL_HEADER_PATTERN}') IS NOT TRUE",
        slot=f"unix_seconds(requested_at) DIV {_SLOT_SECONDS}",
        known_slot=f"unix_seconds(greatest(requested_at, received_at)) DIV {_SLOT_SECONDS}",
    )
    later_slots_expr = (
        f"explode(sequence(known_slot + 1, known_slot + {_RECENT_SLOTS})) AS slot"
    )
    failure_rates_df = (
        requests_df.filter("failed IS NOT NULL AND NOT anonymous")
        .groupBy("source_id", "known_slot")
        .agg(*alias_aggregates(failures="count_if(failed)", answers="count(*)"))
        .selectExpr("*", later_slots_expr)
        .groupBy("source_id", "slot")
        .agg(*alias_aggregates(recent_trouble="sum(failures) / (sum(answers) + 2)"))
    )
    features_df = join_lookup(
        requests_df, failure_rates_df, ["source_id", "slot"], "left"
    ).drop("slot", "known_slot")
    return with_columns(features_df, recent_trouble="coalesce(recent_trouble, 0D)")


def train(features_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the labelled fetches in ``features_df``.

    Feature hashing keeps the model size fixed and handles unseen sources. One featureless example
    per class keeps the model well defined when the training data is empty or has a single class.
    """
    labelled_df = project(
        features_df.filter("failed IS NOT NULL"), *FEATURES, label="double(failed)"
    )
    prior_df = features_df.sparkSession.sql("SELECT explode(array(0D, 1D)) AS label")
    # Aggregate duplicate examples into weighted rows so that each iteration scans less data.
    weighted_df = (
        union_by_name(labelled_df, prior_df).groupBy(*FEATURES, "label").count()
    )
    sorted_df = weighted_df.sortWithinPartitions(*FEATURES, "label")
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=2**14
    )
    regression = LogisticRegression(
        weightCol="count", regParam=3e-4, standardization=False, maxIter=30, tol=1e-4
    )
    return Pipeline(stages=[hasher, regression]).fit(sorted_df)


def score(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add ``risk``, the failure probability, rounded to remove noise from summation order."""
    scored_df = model.transform(features_df).withColumn(
        "risk", vector_to_array("probability")[1]
    )
    return project(scored_df, *features_df.columns, risk="round(risk, 6)")
