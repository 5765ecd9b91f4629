"""Tests that streaming jobs produce the same tables regardless of arrival order or restarts."""

from __future__ import annotations

import re
from datetime import timedelta
from functools import partial
from itertools import chain, count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedweir.frames import with_columns, union_by_name
from feedweir.plans import streams
from feedweir.session import CLUSTER_DEFAULTS, run_concurrently
from feedweir.sources.store import MAX_PARTS, OutputStore
from feedweir.sources.tables import Tables
from feedweir.streaming import bursts, feed, responses
from feedweir.streaming.ledger import LedgeredSync, read_current_target
from feedweir.streaming.running import read_stream, replay
from tests.odd_inputs import make_edge_case_tables
from tests.support import (
    RUN_TIME,
    make_arrow_table,
    assert_results_equal,
    run_reference_sql,
    rows,
    write_tables,
)

TABLES = make_edge_case_tables(seed=5)


class FileStreamSources:
    """Per-table input directories and the file streams that read from them."""

    def __init__(self, spark, root: Path, *tables: str):
        self._root, self._numbers = root, count()
        for table in tables:
            (root / table).mkdir()
        self.streams = [
            read_stream(spark, table, str(root / table)) for table in tables
        ]

    def drop(self, table: str, records) -> None:
        temp_file = self._root / "draft"
        pq.write_table(make_arrow_table(table, records), temp_file)
        temp_file.rename(self._root / table / f"{next(self._numbers)}.parquet")


class CrashingStore(OutputStore):
    """Store that fails once right after its second commit, so Spark replays that micro-batch."""

    crashed = False

    def publish(self, changes) -> None:
        super().publish(changes)
        if self.latest().number == 2 and not self.crashed:
            self.crashed = True
            raise InterruptedError("crashed")


class SpyStore(OutputStore):
    """Store that records which ``_shelf`` partitions the latest read of each table opened."""

    def __init__(self, spark, root: Path):
        super().__init__(spark, str(root))
        self.opened: dict[str, set[int]] = {}

    def read(self, name, beside=None):
        df = super().read(name, beside)
        self.opened[name] = set(
            map(int, re.findall(r"_shelf=(\d+)", str(df.inputFiles())))
        )
        return df


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("inputs"), **TABLES)


@pytest.fixture
def store(spark, tmp_path, set_conf) -> OutputStore:
    set_conf("spark.sql.shuffle.partitions", "2")
    return CrashingStore(spark, str(tmp_path / "output"))


@pytest.fixture
def run_in_disorder(spark, tmp_path):
    def run(job, *tables: str) -> None:
        sources = FileStreamSources(spark, tmp_path, *tables)
        for micro_batch_index in range(3):
            for table in tables:
                sources.drop(table, TABLES[table][micro_batch_index::3])
            try:
                job(*sources.streams).awaitTermination()
            except StreamingQueryException as error:
                assert micro_batch_index == 1 and "crashed" in str(error)
            else:
                assert micro_batch_index != 1

    return run


@pytest.mark.parametrize("rewrite_every", [2, 16])
def test_sync_responses_keeps_target_current(
    spark, inputs, store, run_in_disorder, rewrite_every
):
    sync = LedgeredSync(store, Tables(spark, inputs).target, rewrite_every)
    run_in_disorder(
        partial(responses.sync_responses, sync=sync, run_time=RUN_TIME), "responses"
    )
    assert_results_equal(
        read_current_target(store), run_reference_sql(inputs, "stream_sync_responses")
    )
    sync.flush()
    assert_results_equal(
        store.read("target"), run_reference_sql(inputs, "stream_sync_responses")
    )
    expected_rejects = run_reference_sql(inputs, "fetch_rejects")
    assert_results_equal(
        store.read("rejects").select(expected_rejects.column_names), expected_rejects
    )
    assert rows(store.read("ledger"), "batch_id") == rows(
        run_reference_sql(inputs, "answers"), "batch_id"
    )


def test_fetch_health_matches_reference(spark, inputs, store, run_in_disorder):
    batches_df = Tables(spark, inputs).batches
    job = partial(responses.monitor_fetch_health, batches=batches_df, store=store)
    run_in_disorder(job, "responses")
    assert_results_equal(
        store.read("fetch_health"), run_reference_sql(inputs, "stream_fetch_health")
    )


@pytest.mark.parametrize("state_settings", [{}, CLUSTER_DEFAULTS], ids=["heap", "disk"])
def test_overdue_requests_match_reference(
    inputs, store, run_in_disorder, set_conf, state_settings
):
    for key, value in state_settings.items():
        set_conf(key, value)
    job = partial(responses.monitor_overdue_requests, store=store)
    run_in_disorder(job, "batches", "responses")
    assert_results_equal(
        store.read("overdue"), run_reference_sql(inputs, "stream_overdue_requests")
    )


def test_feed_progress_matches_reference(spark, inputs, store, run_in_disorder):
    target_df = Tables(spark, inputs).target
    job = partial(feed.track_progress, target=target_df, store=store, run_time=RUN_TIME)
    run_in_disorder(job, "feed")
    assert_results_equal(
        store.read("progress"), run_reference_sql(inputs, "stream_feed_progress")
    )


def test_each_row_is_routed_exactly_once(inputs, store, run_in_disorder):
    run_in_disorder(partial(feed.route_rows, store=store, run_time=RUN_TIME), "feed")
    clean_df = with_columns(store.read("clean"), route="'clean'", reasons="array()")
    routed_df = union_by_name(
        clean_df, with_columns(store.read("quarantine"), route="'quarantine'")
    )
    expected = run_reference_sql(inputs, "stream_quarantine_rows")
    assert_results_equal(routed_df.select(expected.column_names), expected)


def test_bursts_match_reference(inputs, store, run_in_disorder):
    run_in_disorder(partial(bursts.spot_bursts, store=store), "feed")
    assert_results_equal(
        store.read("bursts"), run_reference_sql(inputs, "stream_record_bursts")
    )


def test_backfill_resumes_after_failure(spark, inputs, store):
    job = partial(feed.route_rows, store=store, run_time=RUN_TIME)
    with pytest.raises(StreamingQueryException, match="crashed"):
        replay({"feed": Tables(spark, inputs).feed}, store, job)
    routed_df = streams.stream_quarantine_rows(spark, inputs, store.root)
    assert_results_equal(routed_df, run_reference_sql(inputs, "stream_quarantine_rows"))


def test_late_row_merges_two_bursts_in_running_query(spark, tmp_path):
    def make_feed_rows(*minutes: int) -> list[dict]:
        timestamps = {
            minute: RUN_TIME + timedelta(minutes=minute) for minute in minutes
        }
        return [
            {"batch_id": n, "pos": 0, "id": "1", "received_at": ts}
            for n, ts in timestamps.items()
        ]

    sources = FileStreamSources(spark, tmp_path, "feed")
    store = OutputStore(spark, str(tmp_path / "output"))
    sources.drop("feed", make_feed_rows(0, 1, 2, 122, 123, 124))
    query = bursts.spot_bursts(*sources.streams, store, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert rows(store.read("bursts"), "sent") == [(3,), (3,)]
        sources.drop("feed", make_feed_rows(62))
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(store.read("bursts")) == [
        (1, RUN_TIME, RUN_TIME + timedelta(minutes=124), 7, 7)
    ]


def test_long_bursts_spanning_micro_batches_are_fully_counted(spark, tmp_path):
    hours_by_key = {
        1: range(60),
        2: [*range(30), *range(31, 60)],
        3: [*range(9, 21), 22.5, *range(40, 43), 58, 59],
    }
    event_groups = [
        [
            (key, hour)
            for key in hours_by_key
            for hour in hours_by_key[key]
            if start <= hour < start + 20
        ]
        for start in (0, 40, 20)
    ]
    event_groups.append([(2, 30), (3, 21), (3, 21.5), (1, 30)])
    micro_batches = [
        [
            {
                "batch_id": int(hour) % 7,
                "pos": int(1000 * key + 2 * hour),
                "id": str(key),
            }
            | {"received_at": RUN_TIME + timedelta(hours=hour)}
            for key, hour in events
        ]
        for events in event_groups
    ]
    sources = FileStreamSources(spark, tmp_path, "feed")
    store = OutputStore(spark, str(tmp_path / "output"))
    for micro_batch in micro_batches:
        sources.drop("feed", micro_batch)
        bursts.spot_bursts(*sources.streams, store).awaitTermination()
    full_inputs = write_tables(tmp_path / "whole", feed=chain(*micro_batches))
    assert_results_equal(
        store.read("bursts"), run_reference_sql(full_inputs, "stream_record_bursts")
    )
    assert store.read("long_sightings").count() == 60 + 60 + 15


def test_micro_batch_reads_only_affected_partitions_even_with_late_rows(
    spark, tmp_path
):
    def make_feed_row(day: int, pos: int) -> tuple:
        received_at = RUN_TIME + timedelta(days=day, hours=12, minutes=pos)
        return 256 * day + pos % 3, pos, "1", "n", None, None, None, received_at

    micro_batches = [[make_feed_row(day, pos) for pos in range(4)] for day in range(20)]
    micro_batches[-1] += [make_feed_row(2, 0), make_feed_row(2, 9)]
    target = [{"id": 1, "is_open": True}]
    full_inputs = write_tables(
        tmp_path / "whole", feed=chain(*micro_batches), target_records=target
    )
    sources = FileStreamSources(spark, tmp_path, "feed")
    progress_store, routing_store, burst_store = stores = [
        SpyStore(spark, tmp_path / name) for name in "abc"
    ]
    trigger_interval = "10 milliseconds"
    queries = [
        feed.track_progress(
            *sources.streams,
            Tables(spark, full_inputs).target,
            progress_store,
            RUN_TIME,
            trigger_interval,
        ),
        feed.route_rows(*sources.streams, routing_store, RUN_TIME, trigger_interval),
        bursts.spot_bursts(*sources.streams, burst_store, every=trigger_interval),
    ]
    try:
        for micro_batch in micro_batches:
            sources.drop("feed", micro_batch)
            run_concurrently(spark, *(query.processAllAvailable for query in queries))
    finally:
        run_concurrently(spark, *(query.stop for query in queries))

    assert progress_store.opened["claims"] == {2}
    assert len(routing_store.opened["clean"]) == len(burst_store.opened["bursts"]) == 1
    assert len(burst_store.opened["sightings"]) == 4
    assert progress_store.changes("claims") == 20
    tables = [table for store in stores for table in store.latest().tables.values()]
    assert max(len(table.parts) for table in tables) <= MAX_PARTS
    assert_results_equal(
        progress_store.read("progress"),
        run_reference_sql(full_inputs, "stream_feed_progress"),
    )
    assert_results_equal(
        burst_store.read("bursts"),
        run_reference_sql(full_inputs, "stream_record_bursts"),
    )
    assert routing_store.read("clean").count() == 20 * 4 + 1
