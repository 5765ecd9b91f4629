"""Source data quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedweir.audits import landings, quality
from feedweir.audits.history import build_record_sequences
from feedweir.operators.summaries import update_counts
from feedweir.operators.updating import stage_feed, classify_updates
from feedweir.plans import DEFAULT_RUN_TIME
from feedweir.sources.tables import Inputs, Tables

_TABLE_BY_KIND = {"fetch": "responses", "feed": "feed", "direct": "direct_records"}


def lenient_strict_disagreements(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find feed rows that lenient and strict validation would handle differently."""
    return quality.find_validation_mismatches(Tables(spark, inputs).feed)


def reject_reasons_by_source(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarize reject reasons by source and day."""
    tables = Tables(spark, inputs)
    return quality.summarize_reject_reasons(tables.feed, tables.batches)


def staging_failures_by_source(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarize staging failures by source and field, as batch failure messages omit the field."""
    tables = Tables(spark, inputs)
    staged = stage_feed(tables.feed, DEFAULT_RUN_TIME, fields=())
    return quality.summarize_staging_failures(staged, tables.batches)


def silent_defaults_by_source(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count, per source, how often a default value is applied without an error being reported."""
    tables = Tables(spark, inputs)
    return quality.count_silent_defaults(tables.feed, tables.batches, tables.target)


def duplicate_conflicts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find ids where keep-first deduplication discarded different or newer content."""
    return quality.duplicate_conflicts(Tables(spark, inputs).feed)


def reject_recovery(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report whether and when a later batch delivered each record that failed validation."""
    tables = Tables(spark, inputs)
    return quality.reject_recovery(tables.feed, build_record_sequences(tables.feed))


def feed_position_gaps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find missing positions in each batch; a missing row can change which duplicate is kept."""
    return landings.find_position_gaps(Tables(spark, inputs).feed)


def landing_reconciliation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reconcile the call log with landed data: unlogged batches, empty calls and redeliveries."""
    tables = Tables(spark, inputs)
    landed_by_kind = {
        kind: tables.read(table) for kind, table in _TABLE_BY_KIND.items()
    }
    return landings.reconcile_landings(tables.batches, landed_by_kind)


def source_scorecard(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Roll up feed sync results by source and day, by source, and overall."""
    tables = Tables(spark, inputs)
    staged = stage_feed(tables.feed, DEFAULT_RUN_TIME, fields=())
    counts = update_counts(classify_updates(staged, tables.target))
    return quality.build_scorecard(
        tables.calls("feed"), landings.compute_batch_sizes(tables.feed), counts
    )
