"""Tests for the output store, intermediate tables and the staging table."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from feedweir.distributed.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_scope,
    get_shared_root,
)
from feedweir.frames import with_columns
from feedweir.sources import store as store_module
from feedweir.sources.staging import write_records
from feedweir.sources.store import TableChange, OutputStore
from feedweir.sources.text_files import write_text_files
from tests.support import make_df, rows

KEY_VALUE_SCHEMA = "k INT, v STRING"
STAGED_SCHEMA = """
    batch_id LONG, id LONG, name STRING, value DECIMAL(10,2), status STRING, updated_at TIMESTAMP"""
RECORD = (2**31 - 1, 'a "b"\n\U0001f600', Decimal("-99999999.99"), "s" * 50)
UPDATED_AT = datetime(2024, 3, 1, 10, 0, 0, 123000)


@pytest.fixture
def store(spark, tmp_path) -> OutputStore:
    return OutputStore(spark, str(tmp_path))


def test_failed_publish_leaves_all_tables_unchanged(spark, store):
    store.publish(
        {
            "a": make_df(spark, KEY_VALUE_SCHEMA, [(1, "old")]),
            "b": make_df(spark, KEY_VALUE_SCHEMA, [(1, "old")]),
        }
    )
    failing_df = spark.range(1).selectExpr("int(raise_error('stopped')) AS k")
    with pytest.raises(Exception, match="stopped"):
        store.publish(
            {"a": make_df(spark, KEY_VALUE_SCHEMA, [(1, "new")]), "b": failing_df}
        )
    reader = OutputStore(spark, store.root)
    assert rows(reader.read("a")) == rows(reader.read("b")) == [(1, "old")]


def test_table_can_be_overwritten_from_its_own_snapshot(spark, store):
    snapshot_df = store.save("t", make_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    assert rows(store.save("t", snapshot_df.selectExpr("k + 1 AS k", "v"))) == [
        (2, "a")
    ]
    assert rows(snapshot_df) == [(1, "a")]


def test_new_reader_finds_latest_commit(spark, store):
    for commit_number in range(1, 12):
        store.publish({})
        assert OutputStore(spark, store.root).latest().number == commit_number
    with pytest.raises(KeyError):
        store.read("never written")


def test_write_fails_on_concurrent_commit(spark, store):
    with pytest.raises(FileExistsError):
        store.save_files("slow", lambda _: OutputStore(spark, store.root).publish({}))


def test_upserts_and_deletes_by_key_across_compactions(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 2)
    steps = [
        ([(1, "a"), (1, "b"), (2, "c")], [(1, "a"), (1, "b"), (2, "c")]),
        ([(1, "d"), (3, "e")], [(1, "d"), (2, "c"), (3, "e")]),
        ([(2, None)], [(1, "d"), (3, "e")]),
        ([(2, "f"), (3, None)], [(1, "d"), (2, "f")]),
    ]
    for changed_rows, expected in steps:
        change = TableChange(
            make_df(spark, KEY_VALUE_SCHEMA, changed_rows),
            keys=["k"],
            visible="v IS NOT NULL",
        )
        assert rows(store.save("t", change)) == expected
        assert len(store.locations("t")) <= 2


def test_compaction_bounds_write_amplification():
    weights, total_written = [], 0
    for _ in range(10_000):
        weights = store_module._plan_compaction(weights)
        total_written += weights[-1]
        assert len(weights) <= store_module.MAX_PARTS
    assert sum(weights) == 10_000 and total_written < 15 * 10_000


def test_intermediate_tables_use_shared_root_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            urlparse(get_shared_root(spark)).path
        )
    assert not file.parent.exists()


def test_cluster_requires_shared_checkpoint_directory():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={CHECKPOINT_SETTING: "hdfs:///shared/"}, sparkContext=cluster_context
    )
    assert get_shared_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_retried_text_write_adds_missing_files_without_overwriting(spark, tmp_path):
    chunks = [("a/1.txt", "one "), ("a/1.txt", "file"), ("b/2.txt", "other")]
    for attempt in (chunks[:2], [("a/1.txt", "changed"), chunks[2]]):
        chunks_df = make_df(spark, "file STRING, text STRING", attempt)
        write_text_files(chunks_df.coalesce(1), str(tmp_path))
    written = {file.name: file.read_text() for file in tmp_path.glob("*/*")}
    assert written == {"1.txt": "one file", "2.txt": "other"}


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_batch_reload_is_idempotent(spark, tmp_path, file_format):
    for batch_ids in ([1, 2], [2, 3]):
        staged_df = make_df(
            spark,
            STAGED_SCHEMA,
            [(batch_id, *RECORD, UPDATED_AT) for batch_id in batch_ids],
        )
        loaded_df = write_records(staged_df, str(tmp_path), file_format)
    assert rows(loaded_df) == [
        (batch_id, *RECORD, UPDATED_AT) for batch_id in (1, 2, 3)
    ]
    assert loaded_df.dtypes[1:4] == [
        ("Id", "int"),
        ("Name", "string"),
        ("Value", "decimal(10,2)"),
    ]


def test_commit_schema_includes_column_declarations(spark, tmp_path):
    write_records(
        make_df(spark, STAGED_SCHEMA, [(1, *RECORD, UPDATED_AT)]), str(tmp_path)
    )
    fields = (
        OutputStore(spark, str(tmp_path)).latest().tables["staging"].schema["fields"]
    )
    assert not any(field["nullable"] for field in fields)
    assert [field["metadata"]["declaration"] for field in fields[2:4]] == [
        "[Name] nvarchar(255) NOT NULL",
        "[Value] decimal(10,2) NOT NULL",
    ]


@pytest.mark.parametrize(
    ("field", "unfit", "column"),
    [
        ("id", "NULL", "Id"),
        ("id", "2147483648", "Id"),
        ("name", "repeat('\U0001f600', 128)", "Name"),
        ("value", "NULL", "Value"),
        ("value", "1.005", "Value"),
        ("status", "repeat('s', 51)", "Status"),
        ("updated_at", "NULL", "UpdatedAt"),
    ],
)
def test_schema_violation_fails_entire_load(spark, tmp_path, field, unfit, column):
    staged_df = make_df(
        spark, STAGED_SCHEMA, [(1, *RECORD, UPDATED_AT), (2, *RECORD, UPDATED_AT)]
    )
    invalid_df = with_columns(
        staged_df, **{field: f"IF(batch_id = 2, {unfit}, {field})"}
    )
    with pytest.raises(Exception, match=rf"batch 2 does not fit \[{column}\]"):
        write_records(invalid_df, str(tmp_path))
    assert OutputStore(spark, str(tmp_path)).latest().number == 0


def test_jdbc_load_replaces_batches_and_writes_nothing_on_failure(spark):
    def load(*records: tuple) -> list[tuple]:
        url = "jdbc:derby:memory:staging;create=true"
        return rows(
            write_records(
                make_df(spark, STAGED_SCHEMA, records), "staging", "jdbc", url=url
            )
        )

    first = (1, *RECORD, UPDATED_AT)
    second = (2, *RECORD, UPDATED_AT)
    replacement = (2, 5, *RECORD[1:], UPDATED_AT)
    assert load(first, second) == [first, second]
    with pytest.raises(Exception, match="does not fit"):
        load((1, 6, *RECORD[1:], UPDATED_AT), (3, *RECORD, None))
    assert load(replacement) == [first, replacement]
