"""Jobs that run individual sync steps so their output can be inspected."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedweir.frames import project
from feedweir.operators import cleaning, strict, summaries, updating, validation
from feedweir.plans import DEFAULT_RUN_TIME
from feedweir.schema import FIELDS, ROW_KEY
from feedweir.sources.staging import compute_control_totals, write_records
from feedweir.sources.store import OutputStore
from feedweir.sources.tables import Inputs, Tables


def normalize_records(
    spark: SparkSession, inputs: Inputs, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Convert deduplicated feed rows to typed records, trimming text and filling in defaults."""
    deduplicated = Tables(spark, inputs).feed.dropDuplicates(ROW_KEY)
    return project(
        cleaning.normalize_records(deduplicated, run_time), *ROW_KEY, "id", *FIELDS
    )


def accepted_records(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the first valid feed row per batch and id, numbered in input order."""
    accepted = validation.accepted_records(Tables(spark, inputs).feed)
    return project(accepted, *ROW_KEY, "id", "name", "accepted_index")


def reject_report(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Return feed rejects with all reasons, and publish them with raw fields as ``quarantine``."""
    rejects = validation.get_feed_rejects(Tables(spark, inputs).feed)
    quarantine = OutputStore(spark, output).save("quarantine", rejects)
    return project(quarantine, *ROW_KEY, "reasons", "message")


def stage_records(
    spark: SparkSession, inputs: Inputs, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Cast accepted feed rows to the staging schema, flagging any field that fails conversion."""
    staged = updating.stage_feed(Tables(spark, inputs).feed, run_time)
    return staged.selectExpr(*ROW_KEY, "int(id) AS id", *FIELDS, "stage_error")


def write_staging_table(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load passing feed batches into ``staging`` and return control totals of the written data."""
    staged = updating.get_feed_updates(Tables(spark, inputs).feed, run_time)
    return compute_control_totals(write_records(staged, output))


def update_outcomes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Classify each staged row of a passing batch as updated, or skipped as closed or missing."""
    tables = Tables(spark, inputs)
    staged = updating.get_feed_updates(tables.feed, DEFAULT_RUN_TIME, fields=())
    return project(
        updating.classify_updates(staged, tables.target), *ROW_KEY, "id", "outcome"
    )


def update_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count updated and skipped rows for each passing feed batch, including empty batches."""
    tables = Tables(spark, inputs)
    staged = updating.stage_feed(tables.feed, DEFAULT_RUN_TIME, fields=())
    outcomes = updating.classify_updates(staged, tables.target)
    return (
        summaries.update_counts(outcomes, tables.calls("feed"))
        .filter("unfit = 0")
        .drop("unfit")
    )


def coerce_records(
    spark: SparkSession, inputs: Inputs, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Deduplicate direct records and apply the strict update's type coercion."""
    deduplicated = Tables(spark, inputs).direct_records.dropDuplicates(ROW_KEY)
    return project(
        cleaning.coerce_records(deduplicated, run_time), *ROW_KEY, "id", *FIELDS
    )


def first_violation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the first invalid row and error message of each direct call that would be rejected."""
    return strict.first_violation(Tables(spark, inputs).direct_records)


def check_rules(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List every field rule violation per direct record, so a caller can fix them all at once."""
    deduplicated = Tables(spark, inputs).direct_records.dropDuplicates(ROW_KEY)
    return project(
        validation.check_rules(cleaning.coerce_records(deduplicated)),
        *ROW_KEY,
        "errors",
    )
