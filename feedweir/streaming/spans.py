"""Bucket expressions and range predicates that limit reads to what a micro-batch can affect.

Stored rows are bucketed by ranges of batch id or arrival time, and a micro-batch reads only the
buckets that its rows map to, so one very late row costs just one extra bucket. Within those buckets,
a range predicate lets the Parquet scan skip row groups. Its bounds must be literals to be pushed down.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

# Default bucket widths. Ideally a bucket holds the rows of a few dozen micro-batches.
BATCHES_PER_BUCKET = 256
BUCKET_INTERVAL = timedelta(days=1)


def batch_bucket_expr(batches: int) -> str:
    """Return a SQL expression that assigns ``batches`` consecutive batch ids to each bucket."""
    return f"batch_id DIV {batches}"


def arrival_bucket_expr(width: timedelta, time_col: str = "received_at") -> str:
    """Return a SQL expression that buckets rows by ``time_col`` into intervals of ``width``."""
    return f"unix_micros({time_col}) DIV {width // timedelta(microseconds=1)}"


def batch_span(rows: DataFrame) -> str:
    """Return a SQL predicate covering the inclusive ``batch_id`` range of ``rows``."""
    min_id, max_id = rows.selectExpr("min(batch_id)", "max(batch_id)").first()
    return (
        "false" if min_id is None else f"batch_id >= {min_id} AND batch_id <= {max_id}"
    )


def landing_span(rows: DataFrame, margin_micros: int = 0) -> str:
    """Return a SQL predicate covering the ``received_at`` range of ``rows`` plus a margin at each end."""
    micros_expr = "unix_micros(received_at)"
    min_micros, max_micros = rows.selectExpr(
        f"min({micros_expr})", f"max({micros_expr})"
    ).first()
    if min_micros is None:
        return "false"
    return f"""received_at >= timestamp_micros({min_micros - margin_micros})
        AND received_at <= timestamp_micros({max_micros + margin_micros})"""
