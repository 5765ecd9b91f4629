"""Detect records that are resent by multiple batches within a short time.

An id's events form a *session* as long as consecutive events are at most one gap apart. A session
with events from enough distinct batches is a *burst*.

A late event can extend a session or merge two, so every session with a new event is recomputed.
Its stored events are found without scanning the full history: those of a short session arrived close
in time to the new events, and those of the few long sessions are indexed by id in a separate table.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedweir.distributed.joins import join_lookup
from feedweir.distributed.scratch import materialize
from feedweir.frames import with_columns, alias_aggregates, project, union_by_name
from feedweir.functions.times import micros_between
from feedweir.operators.cleaning import select_rows_with_valid_id
from feedweir.schema import ROW_KEY
from feedweir.sources.store import TableChange, OutputStore
from feedweir.streaming.running import start
from feedweir.streaming.spans import BUCKET_INTERVAL, arrival_bucket_expr, landing_span

BURST_GAP = timedelta(hours=1)
MIN_BURST_BATCHES = 3

# Minimum duration of a long session, as a multiple of the session gap.
LONG_SESSION_GAPS = 12

# Events of long sessions are bucketed by a hash of their id.
_ID_BUCKET = "pmod(hash(id), 256)"

_EVENT_COLUMNS = (*ROW_KEY, "id", "received_at")


def spot_bursts(
    feed: DataFrame,
    store: OutputStore,
    gap: timedelta = BURST_GAP,
    min_batches: int = MIN_BURST_BATCHES,
    every: str | None = None,
    shelf_time: timedelta = BUCKET_INTERVAL,
) -> StreamingQuery:
    """Maintain the ``bursts`` table: sessions with events from at least ``min_batches`` batches."""
    gap_micros = gap // timedelta(microseconds=1)
    is_long = f"{micros_between('started_at', 'ended_at')} >= {LONG_SESSION_GAPS * gap_micros}"
    shelf_time = max(shelf_time, gap)

    def process_micro_batch(micro_batch: DataFrame) -> None:
        new_events = materialize(
            select_rows_with_valid_id(micro_batch, *ROW_KEY, "received_at")
        )
        events = _union_nearby_events(store, new_events, gap_micros)
        session_filter = f"has_news AND (landed >= {min_batches} OR {is_long})"
        affected_events = materialize(_sessionize(events, gap_micros, session_filter))
        unindexed_events = affected_events.filter(f"{is_long} AND NOT is_filed").select(
            *_EVENT_COLUMNS
        )
        store.publish(
            {
                "sightings": TableChange(
                    new_events, append=True, shelf=arrival_bucket_expr(shelf_time)
                ),
                "long_sightings": TableChange(
                    unindexed_events, append=True, shelf=_ID_BUCKET
                ),
                "bursts": _recompute_bursts(
                    store, affected_events, min_batches, shelf_time
                ),
            }
        )

    return start(feed.select(*_EVENT_COLUMNS), store, process_micro_batch, every)


def _union_nearby_events(
    store: OutputStore, new_events: DataFrame, gap_micros: int
) -> DataFrame:
    """Union the new events with every stored event that could share a session with one of them.

    A session that extends beyond the lookup window occupies many time slots within it, so
    ``long_sightings`` is read only for ids that occupy enough slots.
    """
    flagged_events = with_columns(new_events, is_new="true", is_filed="false")
    if not store.has("sightings"):
        return flagged_events
    margin_slots = LONG_SESSION_GAPS + 1
    slot_expr = _time_slot_expr(gap_micros)
    slots = project(new_events, slot=slot_expr).distinct()
    nearby_slots = project(
        slots,
        slot=f"explode(sequence(slot - {margin_slots}, slot + {margin_slots + 1}))",
    )
    slot_times = project(
        nearby_slots, received_at=f"timestamp_micros(slot * {gap_micros})"
    )
    stored = store.read("sightings", beside=slot_times).filter(
        landing_span(new_events, margin_slots * gap_micros)
    )
    nearby_events = union_by_name(
        flagged_events,
        join_lookup(stored, new_events.select("id").distinct(), "id", "semi"),
    )
    slot_counts = nearby_events.groupBy("id").agg(
        *alias_aggregates(slots=f"count(DISTINCT {slot_expr})")
    )
    frequent_ids = materialize(slot_counts.filter(f"slots >= {LONG_SESSION_GAPS}"))
    indexed_events = join_lookup(
        store.read("long_sightings", beside=frequent_ids), frequent_ids, "id", "semi"
    )
    return union_by_name(nearby_events, with_columns(indexed_events, is_filed="true"))


def _time_slot_expr(gap_micros: int) -> str:
    return f"floor(unix_micros(received_at) / {gap_micros})"


def _sessionize(events: DataFrame, gap_micros: int, session_filter: str) -> DataFrame:
    """Return deduplicated events of sessions matching ``session_filter``, with session time bounds.

    Each time slot is one gap wide, so an id's events in the same slot always share a session. Events
    are therefore pre-aggregated, and the window functions see one row per slot however often an id
    is sent.
    """
    slotted_events = with_columns(events, slot=_time_slot_expr(gap_micros))
    slot_stats = slotted_events.groupBy("id", "slot").agg(
        *alias_aggregates(
            first="min(received_at)",
            last="max(received_at)",
            landed="count(*)",
            has_news="bool_or(is_new)",
        )
    )
    id_window = "OVER (PARTITION BY id ORDER BY slot)"
    idle_micros = micros_between(f"lag(last) {id_window}", "first")
    session_starts = with_columns(
        slot_stats, started_at=f"IF({idle_micros} <= {gap_micros}, NULL, first)"
    )
    session_window = "OVER (PARTITION BY id, started_at)"
    sessions = project(
        with_columns(session_starts, started_at=f"max(started_at) {id_window}"),
        "id",
        "slot",
        "started_at",
        ended_at=f"max(last) {session_window}",
        landed=f"sum(landed) {session_window}",
        has_news=f"bool_or(has_news) {session_window}",
    )
    return (
        join_lookup(slotted_events, sessions.filter(session_filter), ["id", "slot"])
        .groupBy(*_EVENT_COLUMNS, "started_at", "ended_at")
        .agg(*alias_aggregates(is_filed="bool_or(is_filed) IS TRUE"))
    )


def _recompute_bursts(
    store: OutputStore,
    affected_events: DataFrame,
    min_batches: int,
    shelf_time: timedelta,
) -> TableChange:
    """Build an upsert of the affected sessions' bursts, tombstoning stored bursts merged into them."""
    keys = ["id", "started_at"]
    count_aggs = alias_aggregates(
        sent="count(*)", batch_count="count(DISTINCT batch_id)"
    )
    bursts = (
        affected_events.groupBy(*keys, "ended_at")
        .agg(*count_aggs)
        .filter(f"batch_count >= {min_batches}")
    )
    if store.has("bursts"):
        stale_keys = project(
            affected_events.filter("received_at > started_at"),
            "id",
            started_at="received_at",
        )
        stored_keys = store.read("bursts", beside=stale_keys).select(keys)
        bursts = union_by_name(
            bursts, stored_keys.join(stale_keys.distinct(), keys, "semi")
        )
    bucket_expr = arrival_bucket_expr(shelf_time, "started_at")
    return TableChange(bursts, keys=keys, visible="sent IS NOT NULL", shelf=bucket_expr)
