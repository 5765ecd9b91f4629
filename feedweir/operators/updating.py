"""Apply staged records to the target table's open rows. Rows are never inserted or deleted."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from feedweir.distributed.joins import join_lookup
from feedweir.distributed.scratch import materialize
from feedweir.distributed.skew import is_in_batches, apply_per_batch
from feedweir.frames import with_columns, alias_aggregates, project, union_by_name
from feedweir.functions.bitmaps import (
    bitmap_bit_mask,
    bitmap_contains,
    bitmap_word_index,
)
from feedweir.functions.expressions import case_when, struct_of
from feedweir.operators.cleaning import normalize_records, stage_records
from feedweir.operators.validation import deduplicate_by_id, select_valid_records
from feedweir.schema import FIELDS


def filter_open_records(target: DataFrame) -> DataFrame:
    """Return the updatable rows. A null ``is_open`` counts as closed, and ``status`` is ignored."""
    return target.filter("is_open")


def stage_feed(
    feed: DataFrame,
    run_time: datetime,
    fields: Sequence[str] = FIELDS,
    calls: DataFrame | None = None,
) -> DataFrame:
    """Return accepted feed rows with the staged ``fields``, ``stage_error`` and ``batch_fails``.

    If given, ``calls`` (one row per batch) is inner-joined to filter batches and add its columns.
    Joining here, while rows are still partitioned by batch, avoids a shuffle.
    """

    def process_batches(candidates: DataFrame, whole_batches: bool) -> DataFrame:
        staged = mark_failing_batches(deduplicate_by_id(candidates), whole_batches)
        return staged if calls is None else join_lookup(staged, calls, "batch_id")

    return apply_per_batch(
        feed,
        process_batches,
        prepare=lambda raw: stage_valid_records(raw, run_time, fields),
    )


def stage_valid_records(
    feed: DataFrame, run_time: datetime, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return valid feed rows, including duplicates, with staged ``fields`` and ``stage_error``."""
    return select_valid_records(
        stage_records(normalize_records(feed, run_time)), *fields, "stage_error"
    )


def mark_failing_batches(
    df: DataFrame, whole_batches: bool, error_condition: str = "stage_error IS NOT NULL"
) -> DataFrame:
    """Add ``batch_fails``, which is true if any row in the batch matches ``error_condition``.

    Intended for transforms passed to :func:`feedweir.distributed.skew.apply_per_batch`. Skewed
    batches are materialized. There are at most two of them per shuffle partition, so the failing
    batch ids are inlined in a predicate instead of joined.
    """
    if whole_batches:
        return with_columns(
            df, batch_fails=f"bool_or({error_condition}) OVER (PARTITION BY batch_id)"
        )
    materialized = materialize(df)
    failing = (
        materialized.filter(error_condition).select("batch_id").distinct().collect()
    )
    return with_columns(
        materialized, batch_fails=is_in_batches([row.batch_id for row in failing])
    )


def get_feed_updates(
    feed: DataFrame,
    run_time: datetime,
    fields: Sequence[str] = FIELDS,
    calls: DataFrame | None = None,
) -> DataFrame:
    """Return the updates to apply: the :func:`stage_feed` output without failed batches."""
    passing = stage_feed(feed, run_time, fields, calls).filter("NOT batch_fails")
    return passing.drop("stage_error", "batch_fails")


def build_id_bitmap(target: DataFrame) -> DataFrame:
    """Build bitmaps of the ``known`` and ``open`` ids, with 64 consecutive ids per ``word``.

    Ids are densely allocated, so the result is a small fraction of the table's size and can still
    be broadcast when the id list itself is far too large.
    """
    bits = project(
        target, "is_open", word=bitmap_word_index("id"), bit=bitmap_bit_mask("id")
    )
    return bits.groupBy("word").agg(
        *alias_aggregates(known="bit_or(bit)", open="bit_or(IF(is_open, bit, 0))")
    )


def classify_updates(staged: DataFrame, target: DataFrame) -> DataFrame:
    """Add ``outcome``: ``updated`` if the id is open, ``missing`` if unknown, else ``closed``."""
    return classify_updates_by_bitmap(staged, build_id_bitmap(target))


def classify_updates_by_bitmap(staged: DataFrame, bitmap: DataFrame) -> DataFrame:
    """Like :func:`classify_updates`, but use a stored :func:`build_id_bitmap` result."""
    outcomes = [
        (bitmap_contains("open", "id"), "'updated'"),
        (bitmap_contains("known", "id"), "'closed'"),
    ]
    joined = join_lookup(
        with_columns(staged, word=bitmap_word_index("id")), bitmap, "word", "left"
    )
    return project(joined, *staged.columns, outcome=case_when(outcomes, "'missing'"))


def get_latest_updates(updates: DataFrame, newest_wins: bool = False) -> DataFrame:
    """Return each id's latest update by ``batch_id``, or by ``updated_at`` if ``newest_wins``."""
    order_columns = ("updated_at", "batch_id") if newest_wins else ("batch_id",)
    update_struct = struct_of(dict.fromkeys([*order_columns, *FIELDS]))
    return (
        updates.groupBy("id")
        .agg(*alias_aggregates(update=f"max({update_struct})"))
        .select("id", "update.*")
    )


def update_open_records(
    target: DataFrame, updates: DataFrame, newest_wins: bool = False
) -> DataFrame:
    """Apply ``updates`` and return the full target, with the ``last_batch_id`` that wrote each row.

    Batches apply in ``batch_id`` order and overwrite all four fields, regardless of timestamps. If
    a target row already has a ``last_batch_id``, a late-arriving lower batch does not overwrite it.
    With ``newest_wins``, timestamps determine precedence, so ``updated_at`` never decreases.
    Rows that are not open bypass the join and are never shuffled.
    """
    if "last_batch_id" not in target.columns:
        target = with_columns(target, last_batch_id="bigint(NULL)")
    latest_updates = get_latest_updates(updates, newest_wins).selectExpr(
        "id", f"{struct_of(['batch_id', *FIELDS])} AS update"
    )
    is_stale = (
        "update.updated_at < updated_at"
        if newest_wins
        else "update.batch_id < last_batch_id"
    )
    should_update = f"update IS NOT NULL AND ({is_stale}) IS NOT TRUE"
    source_fields = {**{field: field for field in FIELDS}, "last_batch_id": "batch_id"}
    columns = {
        name: (
            f"IF({should_update}, update.{source_fields[name]}, {name})"
            if name in source_fields
            else f"`{name}`"
        )
        for name in target.columns
    }
    merged = project(
        filter_open_records(target).join(latest_updates, "id", "left"), **columns
    )
    return union_by_name(merged, target.filter("is_open IS NOT TRUE"))
