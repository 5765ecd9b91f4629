"""Jobs that determine which direct calls can be applied or rolled back in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedweir.operators import dependencies
from feedweir.operators.cleaning import coerce_records
from feedweir.sources.tables import Inputs, Tables


def independent_batch_groups(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group direct calls so that no two groups share an open record."""
    return dependencies.group_dependent_batches(
        _load_batch_open_ids(Tables(spark, inputs))
    )


def replay_waves(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Assign direct calls to the fewest parallel waves that preserve per-record update order."""
    return dependencies.assign_replay_waves(_load_batch_open_ids(Tables(spark, inputs)))


def _load_batch_open_ids(tables: Tables) -> DataFrame:
    return dependencies.get_batch_open_ids(
        coerce_records(tables.direct_records), tables.target
    )
