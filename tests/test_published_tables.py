"""Tests for the tables that jobs publish to their output directory in addition to their result."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from feedweir.frames import with_columns
from feedweir.plans import browsing, catalog, endpoints, history, sync
from feedweir.plans.sql import build_statement
from feedweir.sources import landing
from feedweir.sources.exports import read_page
from feedweir.sources.store import OutputStore
from tests.odd_inputs import make_edge_case_tables
from tests.support import (
    RUN_TIME,
    assert_results_equal,
    run_reference_sql,
    make_df,
    rows,
    run_sql,
    write_tables,
)

TABLES = make_edge_case_tables(seed=3)


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("inputs"), **TABLES)


@pytest.fixture
def store(spark, tmp_path) -> OutputStore:
    return OutputStore(spark, str(tmp_path / "output"))


def test_sync_all_batches_summary_matches_per_kind_jobs(spark, inputs, store):
    sync.sync_all_batches(spark, inputs, store.root)
    jobs = {"fetch": "fetch_and_update", "feed": "sync_feed", "direct": "update_open"}
    columns = ["batch_id", "updated", "skipped", "failure_status", "failure_message"]
    expected_sql = " UNION ALL ".join(
        f"""SELECT {", ".join(columns)} FROM ({build_statement(f"{job}_records")})
            JOIN batches USING (batch_id) WHERE kind = '{kind}'"""
        for kind, job in jobs.items()
    )
    assert_results_equal(
        store.read("summary").select(columns), run_sql(inputs, expected_sql)
    )
    kind_by_batch_id = {batch["batch_id"]: batch["kind"] for batch in TABLES["batches"]}
    assert {
        kind_by_batch_id[batch_id]
        for (batch_id,) in rows(store.read("rejects"), "batch_id")
    } == set(jobs)


@pytest.mark.parametrize(
    ("job", "kind"),
    [
        (sync.fetch_and_update_records, "fetch"),
        (sync.sync_feed_records, "feed"),
        (sync.update_open_records, "direct"),
    ],
)
def test_published_target_uses_highest_successful_batch_id(
    spark, tmp_path, store, job, kind
):
    updates = {
        1: [(1, 1), (2, 1)],
        2: [(1, 2.005), (3, 2), (9, 2)],
        3: [(1, 3), (2, 1e9)],
    }
    records = [
        (b, n, str(i), " N ", str(v), "s")
        for b in updates
        for n, (i, v) in enumerate(updates[b])
    ]
    string_fields = {"name": " N ", "status": "s"}
    bodies = {
        b: [{"id": i, "value": v, **string_fields} for i, v in updates[b]]
        for b in updates
    }
    inputs = write_tables(
        tmp_path / "inputs",
        batches=[(batch_id, kind, 1, RUN_TIME) for batch_id in updates],
        responses=[
            (batch_id, json.dumps(body), None, 200) for batch_id, body in bodies.items()
        ],
        feed=records,
        direct_records=records,
        target_records=[
            {"id": n, "name": " Old ", "is_open": n != 3} for n in (1, 2, 3, 4)
        ],
    )
    job(spark, inputs, store.root)
    assert rows(store.read("target")) == [
        (1, "N", Decimal("2.01"), "s", RUN_TIME, True, 2),
        (2, "N", 1, "s", RUN_TIME, True, 1),
        (3, " Old ", None, None, None, False, None),
        (4, " Old ", None, None, None, True, None),
    ]


def test_resumed_sync_writes_exactly_once_and_rerun_is_noop(spark, inputs, store):
    sync.resume_sync_after_stop(spark, inputs, store.root)
    expected_target = run_reference_sql(inputs, "merge_feed_into_target")
    assert_results_equal(store.read("target").drop("last_batch_id"), expected_target)
    expected_rejects = run_reference_sql(inputs, "reject_report")
    assert_results_equal(
        store.read("rejects").select(expected_rejects.column_names), expected_rejects
    )
    last_commit = store.latest()
    assert len(list(Path(store.root, "ledger").iterdir())) == last_commit.number + 1
    sync.sync_new_batches(spark, inputs, store.root)
    assert store.latest() == last_commit


def test_skips_record_closed_between_runs(spark, tmp_path, store):
    feed = [(1, 0, "1", "First"), (2, 0, "1", "Second")]
    target = [{"id": 1, "is_open": True}]
    initial_inputs = write_tables(
        tmp_path / "early", feed=feed[:1], target_records=target
    )
    sync.sync_new_batches(spark, initial_inputs, store.root)
    store.publish({"target": with_columns(store.read("target"), is_open="false")})
    ledger_df = sync.sync_new_batches(
        spark, write_tables(tmp_path / "all", feed=feed), store.root
    )
    assert rows(ledger_df, "batch_id", "run", "updated") == [(1, 1, 1), (2, 2, 0)]
    assert rows(store.read("target"), "name") == [("First",)]


def test_accepts_per_table_paths_and_sets_updated_at_to_run_time(spark, tmp_path):
    feed_dir = write_tables(tmp_path / "here", feed=[(1, 0, "1", "Name")])
    target_dir = write_tables(
        tmp_path / "there", target_records=[{"id": 1, "is_open": True}]
    )
    inputs = {
        "feed": f"{feed_dir}/feed.parquet",
        "target_records": f"{target_dir}/target_records.parquet",
    }
    merged_df = sync.merge_feed_into_target(
        spark, inputs, run_time=datetime(2030, 5, 6, 7)
    )
    assert rows(merged_df, "updated_at") == [(datetime(2030, 5, 6, 7),)]


def test_accepts_dataframe_inputs_with_different_schemas(spark):
    feed_schema = (
        "pos INT, batch_id INT, id INT, name STRING, value DOUBLE, note STRING"
    )
    inputs = {
        "feed": make_df(spark, feed_schema, [(0, 1, 7, "Typed", 2.5, "dropped")]),
        "target_records": make_df(spark, "id INT, is_open BOOLEAN", [(7, True)]),
    }
    merged_df = sync.merge_feed_into_target(spark, inputs)
    assert rows(merged_df) == [(7, "Typed", 2.5, "Unknown", RUN_TIME, True)]


def test_batch_rollback_matches_merge_without_batch(spark, inputs, store, tmp_path):
    merge_sql = build_statement("feed_merged")
    [(last_batch_id,)] = rows(
        run_sql(inputs, f"SELECT max(last_batch_id) FROM ({merge_sql})")
    )
    assert (
        history.undo_batch(spark, inputs, store.root, batch_id=last_batch_id).count()
        > 0
    )
    remaining_rows = [row for row in TABLES["feed"] if row[0] != last_batch_id]
    inputs_without_batch = write_tables(
        tmp_path / "without", **{**TABLES, "feed": remaining_rows}
    )
    assert_results_equal(
        store.read("target"), run_reference_sql(inputs_without_batch, "feed_merged")
    )


def test_salvage_applies_valid_rows_from_failed_batches_unless_superseded(
    spark, tmp_path, store
):
    feed = [
        (1, 0, "1", "Old"),
        (2, 0, "1", "Rescued"),
        (2, 1, "2", "Superseded"),
        (2, 2, "3", "Unfit", "1e12"),
        (2, 3, "3", "Still a duplicate"),
        (3, 0, "2", "Newer"),
    ]
    target = [{"id": n, "name": "Stored", "is_open": True} for n in (1, 2, 3)]
    inputs = write_tables(tmp_path / "inputs", feed=feed, target_records=target)
    report_df = history.salvage_failed_batches(spark, inputs, store.root)
    assert rows(report_df) == [(2, 4, 1, 1, 0, 1, 1)]
    assert rows(store.read("target"), "id", "name") == [
        (1, "Rescued"),
        (2, "Newer"),
        (3, "Stored"),
    ]
    quarantine_df = store.read("quarantine")
    assert rows(quarantine_df, "pos", "raw_value", "stage_error") == [
        (2, "1e12", "value")
    ]


def test_invalid_landing_files_are_reported_and_not_applied(spark, tmp_path, store):
    # The corrupt files are synthetic.
    contents = {
        "1.json": '[\n {"id": 1, "name": "Größe"},\n {"id": 1, "name": "Twice"}\n]'.encode(),
        "0007/2.json": b"",
        "0007/deeper/02.json": b"",
        "3.json": b'[{"id": 1, "name": "Cut',
        "4.json": b'[{"id": 1, "name": "Unfit", "value": 1e12}]',
        "5.json": b'[{"id": 1, "name": "\xff"}]',
        "notes.txt": b'[{"id": 1, "name": "Stray"}]',
    }
    landing_dir = tmp_path / "landing folder"
    (landing_dir / "0007" / "deeper").mkdir(parents=True)
    for name, content in contents.items():
        (landing_dir / name).write_bytes(content)
    inputs = write_tables(
        tmp_path / "inputs", target_records=[{"id": 1, "is_open": True}]
    )
    updated_df = sync.sync_landing_folder(spark, inputs, str(landing_dir), store.root)
    assert rows(updated_df, "name", "last_batch_id") == [("Größe", 1)]
    assert rows(store.read("failed_files"), "file") == [
        (name,) for name in list(contents)[1:]
    ]
    assert rows(store.read("rejects"), "raw_name", "reason") == [("Twice", "duplicate")]


def test_landing_files_match_successful_response_bodies_byte_for_byte(
    spark, tmp_path, store
):
    bodies = {1: '[\r\n"\U0001f600"]\n', -2: "", 3: "<html>"}
    responses = [(batch_id, body, None, 200) for batch_id, body in bodies.items()] * 2
    responses += [(4, "[]", None, 503), (5, None, None, 200)]
    sync.sync_landed_files(
        spark, write_tables(tmp_path / "in", responses=responses), store.root
    )
    landed_files = {
        file.name: file.read_bytes() for file in Path(store.root, "landing").glob("*/*")
    }
    assert landed_files == {
        f"{batch_id}.json": body.encode() for batch_id, body in bodies.items()
    }


def test_sharded_directory_is_listed_in_parallel(spark, tmp_path):
    bodies_df = spark.range(400).selectExpr("id AS batch_id", "'[]' AS body")
    landing.land_bodies(bodies_df, str(tmp_path), shards=40)
    listing_df = landing.list_files(spark, str(tmp_path))
    assert rows(listing_df, "batch_id") == [(n,) for n in range(400)]
    task_counts_df = (
        listing_df.selectExpr("input_file_name() AS task").groupBy("task").count()
    )
    assert max(rows(task_counts_df, "count")) < (150,)


def read_scripts(store: OutputStore) -> dict[int, str]:
    return {
        int(partition_dir.name.removeprefix("db_id=")): "".join(
            part.read_bytes().decode() for part in sorted(partition_dir.iterdir())
        )
        for partition_dir in Path(*store.locations("scripts")).iterdir()
    }


def test_part_files_concatenate_to_full_scripts_in_name_order(
    spark, inputs, store, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    scripts = dict(
        rows(catalog.script_table_types(spark, inputs, store.root), "db_id", "script")
    )
    assert read_scripts(store) == scripts
    assert len(list(Path(*store.locations("scripts")).glob("*/*.sql"))) > len(scripts)


def test_repair_scripts_are_partitioned_by_database(spark, inputs, store):
    expected: dict[int, str] = {}
    for db_id, _, ddl, *_ in rows(
        catalog.type_repair_scripts(spark, inputs, store.root)
    ):
        if ddl:
            expected[db_id] = expected.get(db_id, "") + ddl
    assert expected and read_scripts(store) == expected


def test_refetch_queue_preserves_request_headers(spark, tmp_path, store):
    headers = [{"name": "Accept", "value": "application/json"}]
    batches = [
        (1, "fetch", 1, datetime(2024, 12, 1), None, "https://a.example", headers)
    ]
    endpoints.refetch_queue(
        spark, write_tables(tmp_path / "inputs", batches=batches), store.root
    )
    assert rows(store.read("endpoints"), "url", "headers") == [
        ("https://a.example", headers)
    ]


def test_exported_page_matches_served_page(spark, inputs, store):
    browsing.export_open_pages(spark, inputs, store.root, page_size=4)
    served_df = browsing.get_open_records(spark, inputs, page=2, page_size=4).drop(
        "page_size"
    )
    assert served_df.count() == 4
    assert_results_equal(read_page(store, 2).select(served_df.columns), served_df)
