"""Approximate profiling and sampling jobs for feeds too large to inspect row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedweir.audits import estimates
from feedweir.distributed.scratch import materialize
from feedweir.operators.updating import build_id_bitmap, filter_open_records
from feedweir.operators.validation import get_feed_rejects
from feedweir.sources.store import OutputStore
from feedweir.sources.tables import Inputs, Tables


def approx_distinct_ids(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate each source's distinct record id count, per day and over the whole period."""
    tables = Tables(spark, inputs)
    return estimates.estimate_distinct_ids(tables.feed, tables.batches)


def approx_hot_ids(
    spark: SparkSession, inputs: Inputs, share: float = 0.002
) -> DataFrame:
    """Find the record ids that account for at least ``share`` of all feed traffic."""
    return estimates.find_hot_ids(Tables(spark, inputs).feed, share)


def approx_feed_lag_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate quantiles of ingestion lag (record age on arrival) for each source."""
    tables = Tables(spark, inputs)
    return estimates.estimate_lag_quantiles(tables.feed, tables.batches)


def screen_open_ids(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Prefilter the feed to the rows that could update a record.

    The published ``open_ids`` bitmap can filter later feeds without reading the target.
    """
    tables = Tables(spark, inputs)
    bitmap = OutputStore(spark, output).save(
        "open_ids", build_id_bitmap(filter_open_records(tables.target))
    )
    return estimates.filter_feed_ids_by_bitmap(tables.feed, bitmap)


def sample_rejects(
    spark: SparkSession, inputs: Inputs, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, uniform sample of rejects per source and reason for manual review."""
    tables = Tables(spark, inputs)
    rejects = materialize(
        get_feed_rejects(tables.feed).select("batch_id", "pos", "reason", "message")
    )
    return estimates.sample_rejects(rejects, tables.batches, size, seed)
