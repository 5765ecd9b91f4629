from __future__ import annotations

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from feedweir import cli
from feedweir.sources.store import OutputStore
from tests.support import rows, write_tables


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    target = [{"id": record_id, "is_open": True} for record_id in (1, 2, 3)]
    input_dir = write_tables(
        tmp_path / "inputs", feed=[(1, 0, "1", "New")], target_records=target
    )

    def run_job(job: str, *options: str) -> OutputStore:
        cli.main(
            [job, "--inputs", input_dir, "--output", str(tmp_path / "output"), *options]
        )
        return OutputStore(spark, str(tmp_path / "output"))

    return run_job


def test_report_applies_options_and_is_stored_under_job_name(run):
    store = run("get_open_records", "--page", "2", "--page-size", "2")
    assert rows(store.read("get_open_records"), "id", "total") == [(3, 3)]


def test_run_time_defaults_to_now_and_can_be_overridden(run):
    def merge_and_get_updated_at(*options: str) -> datetime:
        target = run("merge_feed_into_target", *options).read("target")
        return rows(target.filter("id = 1"), "updated_at")[0][0]

    assert datetime.now(UTC) - merge_and_get_updated_at().replace(
        tzinfo=UTC
    ) < timedelta(minutes=10)
    assert merge_and_get_updated_at("--run-time", "2030-01-01T02:00+02:00") == datetime(
        2030, 1, 1
    )


def test_table_option_overrides_input_path(run, tmp_path):
    empty_table_path = f"{write_tables(tmp_path / 'empty')}/target_records.parquet"
    store = run("open_total", "--table", f"target_records={empty_table_path}")
    assert rows(store.read("open_total")) == [(0,)]
    with pytest.raises(SystemExit):
        run("open_total", "--table", "unknown=path")


def test_target_from_option_reads_target_of_previous_run(run):
    previous_output_dir = run("merge_feed_into_target").root
    page = run("get_open_records", "--target-from", previous_output_dir).read(
        "get_open_records"
    )
    assert rows(page, "id", "name") == [(1, "New"), (2, None), (3, None)]


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in cli.JOBS if f"`{name}`" not in readme] == []
