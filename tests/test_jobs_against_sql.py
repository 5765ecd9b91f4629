"""Check that every job with a reference SQL query returns the same result as that query."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib.resources import files

import pytest

from feedweir.cli import JOBS
from feedweir.distributed import skew
from tests.odd_inputs import make_edge_case_tables
from tests.support import assert_results_equal, run_reference_sql, write_tables

JOBS_WITH_SQL = [
    name for name in JOBS if (files("feedweir.plans.sql") / f"{name}.sql").is_file()
]

SKEW_AWARE_JOBS = [
    "sync_feed_records",
    "sync_all_batches",
    "resume_sync_after_stop",
    "merge_feed_into_target",
    "reject_report",
    "trace_lost_updates",
    "update_open_records",
    "first_violation",
    "accepted_records",
    "daily_open_totals",
    "feed_position_gaps",
    "reject_reasons_by_source",
    "duplicate_conflicts",
    "reject_recovery",
    "record_versions",
    "cross_source_conflicts",
    "source_outages",
    "unchanged_payloads",
    "payload_deltas",
]


class ComparisonRunner:
    """Run the selected jobs concurrently, since a single job leaves most cores idle."""

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, folder) -> Iterator[dict[str, Future]]:
        job_names = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.cls is cls
        ]

        def run_job(name: str):
            return JOBS[name](spark, folder).toArrow()

        pool = ThreadPoolExecutor(4)
        yield {name: pool.submit(run_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


class TestOnSampleTables(ComparisonRunner):
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, data_dir) -> str:
        return f"{data_dir}/sf0.01"

    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_matches_reference_sql(self, name, results, folder):
        assert_results_equal(results[name].result(), run_reference_sql(folder, name))


class TestOnOddTables(ComparisonRunner):
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, tmp_path_factory) -> str:
        return write_tables(
            tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1)
        )

    @pytest.mark.parametrize(
        "name", [name for name in JOBS_WITH_SQL if not name.startswith("stream_")]
    )
    def test_matches_reference_sql(self, name, results, folder):
        assert_results_equal(results[name].result(), run_reference_sql(folder, name))


class TestOnEmptyTables(ComparisonRunner):
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, tmp_path_factory) -> str:
        return write_tables(tmp_path_factory.mktemp("empty"))

    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_matches_reference_sql(self, name, results, folder):
        assert_results_equal(results[name].result(), run_reference_sql(folder, name))


class TestWithHotKeys(ComparisonRunner):
    """Lower the skew thresholds so that small tables use the query plans of large ones.

    Hot keys are spread across partitions and rows are parsed without repartitioning.
    """

    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, tmp_path_factory) -> Iterator[str]:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(skew, "HOT_KEY_ROWS", 12)
            patch.setattr(skew, "MIN_ROWS_PER_READER", 0)
            yield write_tables(
                tmp_path_factory.mktemp("hot"), **make_edge_case_tables(seed=2)
            )

    @pytest.mark.parametrize("name", SKEW_AWARE_JOBS)
    def test_matches_reference_sql(self, name, results, folder):
        assert_results_equal(results[name].result(), run_reference_sql(folder, name))
