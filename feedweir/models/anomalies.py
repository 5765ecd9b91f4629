"""Detect batches that pass validation but deviate from their source's baseline.

Each signal is the rate of one data quality issue among a batch's rows. A batch is flagged when a
rate is well above its source's baseline and the excess is statistically significant for the batch
size. The first test ignores slight excesses in large batches; the second ignores sampling noise in
small ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedweir.distributed.joins import join_lookup
from feedweir.frames import with_columns, alias_aggregates, project
from feedweir.functions.expressions import all_matching_cases

SIGNALS = ("rejects", "stale", "value_jumps", "defaults")
STAGED_FIELDS = (
    "value",
    "updated_at",
    "value_defaulted",
    "status_defaulted",
    "time_defaulted",
)

# A value counts as a jump if it is at least this many times larger or smaller than the stored one.
VALUE_JUMP_FACTOR = 10

# Minimum excess over the baseline rate, and minimum score (probability e^-9, about 1 in 8,000).
MIN_EXCESS_RATE = 0.25
MIN_ANOMALY_SCORE = 9.0

# Smoothing prior: every source starts with this many pseudo-batches at this rate for each signal.
_PRIOR_BATCHES = 2
_PRIOR_RATE = 0.05


def compute_batch_metrics(
    staged_df: DataFrame, batch_sizes_df: DataFrame, target: DataFrame
) -> DataFrame:
    """Compute each valid batch's rates (``<signal>_share``) and sample sizes (``<signal>_rows``).

    A row is stale if its own timestamp is earlier than the stored record's. Rows that cannot be
    compared with a stored record are excluded from both ``stale`` and ``value_jumps``.
    """
    stored_df = project(target, "id", stored_value="abs(value)", stored_at="updated_at")
    ratio_expr = "nullif(abs(value), 0) / nullif(stored_value, 0)"
    row_flags_df = project(
        join_lookup(staged_df, stored_df, "id", "left"),
        "batch_id",
        "stage_error",
        stale="IF(time_defaulted, NULL, updated_at < stored_at)",
        value_jumps=f"abs(ln({ratio_expr})) >= ln({VALUE_JUMP_FACTOR})",
        defaults="value_defaulted OR status_defaulted",
    )
    metric_exprs = {}
    for signal in SIGNALS[1:]:
        metric_exprs[f"{signal}_rows"] = f"count({signal})"
        metric_exprs[f"{signal}_share"] = f"avg(int({signal}))"
    metrics_df = row_flags_df.groupBy("batch_id").agg(
        *alias_aggregates(
            accepted="count(*)", unfit="count(stage_error)", **metric_exprs
        )
    )
    return project(
        batch_sizes_df.join(metrics_df, "batch_id", "left").filter(
            "coalesce(unfit, 0) = 0"
        ),
        "batch_id",
        "fetched",
        *metric_exprs,
        rejects_rows="fetched",
        rejects_share="(fetched - coalesce(accepted, 0)) / fetched",
    )


def compute_source_baselines(metrics_df: DataFrame) -> DataFrame:
    """Compute each source's smoothed baseline rates as ``<signal>_usual``.

    Batches are weighted equally, so a large reload cannot dominate the baseline.
    """
    baseline_exprs = {f"{signal}_usual": f"""round(
            (coalesce(sum({signal}_share), 0) + {_PRIOR_BATCHES * _PRIOR_RATE})
            / (count({signal}_share) + {_PRIOR_BATCHES}), 9)""" for signal in SIGNALS}
    return metrics_df.groupBy("source_id").agg(
        *alias_aggregates(batches="count(*)", **baseline_exprs)
    )


def flag_anomalous_batches(metrics_df: DataFrame, baselines_df: DataFrame) -> DataFrame:
    """Score each batch against ``baselines_df`` and list the signals that make it ``anomalous``.

    A signal's score is the exponent of the Chernoff bound on its binomial tail: a rate at least
    this high occurs by chance with probability below e^-score. The ``score`` column is the maximum
    across signals.
    """
    score_exprs, anomaly_cases = {}, []
    for signal in SIGNALS:
        rate = f"{signal}_share"
        baseline = f"coalesce({signal}_usual, {_PRIOR_RATE}D)"
        kl_divergence = f"""{rate} * ln({rate} / {baseline})
            + coalesce((1 - {rate}) * ln((1 - {rate}) / (1 - {baseline})), 0)"""
        score_exprs[signal] = (
            f"IF({rate} > {baseline}, {signal}_rows * ({kl_divergence}), 0D)"
        )
        is_anomalous = f"{signal} >= {MIN_ANOMALY_SCORE} AND {rate} - {baseline} >= {MIN_EXCESS_RATE}"
        anomaly_cases.append((is_anomalous, f"'{signal}'"))
    scored_df = project(
        with_columns(
            join_lookup(metrics_df, baselines_df, "source_id", "left"), **score_exprs
        ),
        "batch_id",
        "source_id",
        "fetched",
        *(f"{signal}_share" for signal in SIGNALS),
        score=f"round(greatest({', '.join(SIGNALS)}), 3)",
        signals=all_matching_cases(anomaly_cases),
    )
    return with_columns(scored_df, anomalous="size(signals) > 0")
