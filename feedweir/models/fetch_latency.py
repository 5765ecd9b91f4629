"""Model each source's response latency as a function of payload size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedweir.frames import with_columns, alias_aggregates, project
from feedweir.functions.times import micros_between
from feedweir.operators.payloads import IS_DELIVERED
from feedweir.sources.http import TIMEOUT_SECONDS


def fit_latency(
    batches: DataFrame,
    responses_df: DataFrame,
    timeout_seconds: float = TIMEOUT_SECONDS,
) -> DataFrame:
    """Fit a linear regression of latency (ms) on payload size (bytes) for each source.

    The coefficients are null if all of a source's payloads are the same size. ``timeout_bytes`` is
    the size at which predicted latency reaches the timeout, or null unless the slope is positive.
    """
    delivered_df = responses_df.filter(f"{IS_DELIVERED} AND body IS NOT NULL")
    sizes_df = project(
        delivered_df, "batch_id", "received_at", bytes="octet_length(body)"
    ).distinct()
    latencies_df = with_columns(
        sizes_df.join(batches, "batch_id"),
        ms=f"{micros_between('requested_at', 'received_at')} / 1e3",
    )
    coefficients_df = latencies_df.groupBy("source_id").agg(
        *alias_aggregates(
            fetches="count(*)",
            base_ms="IF(min(bytes) < max(bytes), regr_intercept(ms, bytes), NULL)",
            ms_per_byte="IF(min(bytes) < max(bytes), regr_slope(ms, bytes), NULL)",
        )
    )
    timeout_bytes_expr = (
        f"IF(ms_per_byte > 0, ({1000 * timeout_seconds} - base_ms) / ms_per_byte, NULL)"
    )
    return with_columns(coefficients_df, timeout_bytes=timeout_bytes_expr)
