"""Find dependencies between batches that write to the same open record."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedweir.distributed.graphs import (
    compute_longest_path_lengths,
    connected_components,
)
from feedweir.distributed.joins import join_lookup
from feedweir.distributed.scratch import materialize
from feedweir.distributed.sequences import KeyedSequences, previous_non_null
from feedweir.frames import alias_aggregates, project
from feedweir.operators.updating import classify_updates


def get_batch_open_ids(records_df: DataFrame, target: DataFrame) -> DataFrame:
    """Return distinct ``(batch_id, id)`` pairs, with a null id for rows matching no open record."""
    outcomes_df = classify_updates(project(records_df, "batch_id", "id"), target)
    batch_writes_df = project(
        outcomes_df, "batch_id", id="IF(outcome = 'updated', id, NULL)"
    )
    return materialize(batch_writes_df.distinct())


def group_dependent_batches(batch_writes_df: DataFrame) -> DataFrame:
    """Group batches connected by shared ids, using each group's lowest batch id as ``group_id``."""
    components_df = connected_components(
        _build_dependency_edges(batch_writes_df).toDF("a", "b")
    )
    batches_df = (
        project(batch_writes_df, node="batch_id")
        .distinct()
        .join(components_df, "node", "left")
    )
    members_df = materialize(
        project(batches_df, batch_id="node", component="coalesce(component, node)")
    )
    groups_df = members_df.groupBy("component").agg(
        *alias_aggregates(group_id="min(batch_id)", group_size="count(*)")
    )
    return join_lookup(members_df, groups_df, "component").drop("component")


def assign_replay_waves(batch_writes_df: DataFrame) -> DataFrame:
    """Assign each batch the first ``wave`` after all lower-numbered batches it shares an id with."""
    waves_df = project(
        compute_longest_path_lengths(_build_dependency_edges(batch_writes_df)),
        "length",
        batch_id="node",
    )
    batches_df = batch_writes_df.groupBy("batch_id").agg(
        *alias_aggregates(touched="count(id)")
    )
    return batches_df.join(waves_df, "batch_id", "left").selectExpr(
        "batch_id", "int(coalesce(length, 1)) AS wave", "touched"
    )


def _build_dependency_edges(batch_writes_df: DataFrame) -> DataFrame:
    """Link consecutive batches that write the same id. Other dependencies follow transitively."""
    open_writes_df = batch_writes_df.filter("id IS NOT NULL")
    lagged_df = KeyedSequences(open_writes_df, "id", "batch_id").scan(
        open_writes_df, earlier=previous_non_null("batch_id")
    )
    return lagged_df.filter("earlier IS NOT NULL").selectExpr(
        "earlier", "batch_id AS later"
    )
