"""Streaming jobs over bulk feed rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedweir.distributed.joins import join_lookup
from feedweir.distributed.scratch import materialize
from feedweir.frames import with_columns, alias_aggregates, project, union_by_name
from feedweir.functions.bitmaps import bitmap_bit_mask, bitmap_word_index
from feedweir.operators.cleaning import (
    normalize_optional_fields,
    normalize_required_fields,
    normalize_records,
    stage_records,
)
from feedweir.operators.updating import build_id_bitmap, classify_updates_by_bitmap
from feedweir.operators.validation import IS_VALID, LENIENT_RULES, check_rules
from feedweir.schema import FIELDS, RAW_FIELDS, ROW_KEY
from feedweir.sources.store import TableChange, OutputStore
from feedweir.streaming.running import start
from feedweir.streaming.spans import (
    BATCHES_PER_BUCKET,
    BUCKET_INTERVAL,
    batch_bucket_expr,
    batch_span,
    arrival_bucket_expr,
    landing_span,
)


def route_rows(
    feed: DataFrame,
    store: OutputStore,
    run_time: datetime,
    every: str | None = None,
    shelf_time: timedelta = BUCKET_INTERVAL,
) -> StreamingQuery:
    """Write each row exactly once: to ``clean``, or to ``quarantine`` with its raw fields and errors.

    Rows are validated independently, so duplicate ids are not detected here. A redelivered row is an
    exact copy, so deduplication checks only its destination table, and only the buckets covering
    the micro-batch's arrival times.
    """

    def process_micro_batch(micro_batch: DataFrame) -> None:
        arrival_filter = landing_span(micro_batch) if store.has("clean") else None

        def build_append(table_name: str, df: DataFrame, *columns: str) -> TableChange:
            new_rows = project(df, *ROW_KEY, "received_at", "id", *columns).distinct()
            if arrival_filter:
                stored = store.read(table_name, beside=micro_batch).filter(
                    arrival_filter
                )
                new_rows = new_rows.join(stored, list(ROW_KEY), "anti")
            return TableChange(
                new_rows, append=True, shelf=arrival_bucket_expr(shelf_time)
            )

        validated = check_rules(normalize_required_fields(micro_batch), LENIENT_RULES)
        valid_rows = normalize_optional_fields(validated.filter(IS_VALID), run_time)
        invalid_rows = validated.filter(f"NOT ({IS_VALID})")
        store.publish(
            {
                "clean": build_append("clean", valid_rows, *FIELDS),
                "quarantine": build_append(
                    "quarantine", invalid_rows, *RAW_FIELDS, "errors AS reasons"
                ),
            }
        )

    return start(feed, store, process_micro_batch, every)


def track_progress(
    feed: DataFrame,
    target: DataFrame,
    store: OutputStore,
    run_time: datetime,
    every: str | None = None,
    shelf_batches: int = BATCHES_PER_BUCKET,
) -> StreamingQuery:
    """Maintain the ``progress`` table: the counts each batch would have if it were synced now.

    A late row can replace the accepted row for its id, so counts are not additive. A few bytes per
    row are stored in ``claims``, and the batches affected by a micro-batch are recomputed.
    ``target`` is read only for the first micro-batch; its ids are cached in ``target_ids``.
    """

    def process_micro_batch(micro_batch: DataFrame) -> None:
        candidates = project(
            stage_records(normalize_records(micro_batch, run_time)),
            *ROW_KEY,
            "received_at",
            id=f"IF({IS_VALID}, id, NULL)",
            unfit="stage_error IS NOT NULL",
        )
        is_first_run = not store.has("target_ids")
        target_ids = (
            build_id_bitmap(target) if is_first_run else store.read("target_ids")
        )
        candidates = materialize(classify_updates_by_bitmap(candidates, target_ids))
        progress_upsert = TableChange(
            _count_progress(_union_stored_candidates(store, candidates)),
            keys=["batch_id"],
        )
        candidates_append = TableChange(
            candidates, append=True, shelf=batch_bucket_expr(shelf_batches)
        )
        changes = {"claims": candidates_append, "progress": progress_upsert}
        store.publish(
            {**changes, "target_ids": target_ids} if is_first_run else changes
        )

    return start(feed, store, process_micro_batch, every)


def _union_stored_candidates(store: OutputStore, candidates: DataFrame) -> DataFrame:
    """Union ``candidates`` with the stored candidates from the same batches."""
    if not store.has("claims"):
        return candidates
    stored = store.read("claims", beside=candidates).filter(batch_span(candidates))
    return union_by_name(
        candidates,
        join_lookup(
            stored, candidates.select("batch_id").distinct(), "batch_id", "semi"
        ),
    )


def _count_progress(candidates: DataFrame) -> DataFrame:
    """Compute the progress counts for each batch.

    Grouping sets find each id's first candidate and count the distinct positions in one aggregation.
    """
    with_word_index = with_columns(candidates, word=bitmap_word_index("pos"))
    by_id = ("batch_id", "id")
    by_word = ("batch_id", "word")
    aggregated = with_word_index.groupingSets(
        [by_id, by_word], "batch_id", "id", "word"
    ).agg(
        *alias_aggregates(
            positions=f"bit_count(bit_or({bitmap_bit_mask('pos')}))",
            unfit="min_by(unfit, pos) AND id IS NOT NULL",
            is_open="bool_or(outcome = 'updated') AND id IS NOT NULL",
            received_at="max(received_at)",
        )
    )
    return aggregated.groupBy("batch_id").agg(
        *alias_aggregates(
            fetched="sum(IF(word IS NULL, 0, positions))",
            accepted="count(id)",
            unfit="count_if(unfit)",
            updated="IF(bool_or(unfit), 0, count_if(is_open))",
            last_received_at="max(received_at)",
        )
    )
