"""Tests that skew handling preserves results and that query plans keep their expected shape."""

from __future__ import annotations

import re
from collections.abc import Callable
from decimal import Decimal
from itertools import accumulate
from random import Random

import pytest

from feedweir.cli import JOBS
from feedweir.distributed import skew
from feedweir.distributed.joins import join_lookup
from feedweir.distributed.sequences import (
    KeyedSequences,
    next_non_null,
    previous_non_null,
    add_running_total,
    sum_before,
)
from feedweir.distributed.skew import estimate_key_distribution, sample_for_skew
from feedweir.frames import project
from feedweir.operators import paging
from feedweir.operators.summaries import prune_rejects
from feedweir.operators.updating import stage_feed, update_open_records
from feedweir.sources.tables import Tables
from feedweir.streaming.spans import batch_span, landing_span
from tests.odd_inputs import make_edge_case_tables
from tests.support import RUN_TIME, make_df, rows, write_tables


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def max_partition_fraction(df) -> float:
    partitions_pdf = df.selectExpr(
        "spark_partition_id() AS task", "hash(*) AS content"
    ).toPandas()
    return partitions_pdf["task"].value_counts(normalize=True).max()


@pytest.fixture
def many_tasks(set_conf):
    set_conf("spark.sql.shuffle.partitions", "32")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def executed_plans(spark) -> Callable[[], list[str]]:
    """Return a function that lists the physical plans of queries run since the test started."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return [
            executions.apply(n)
            for n in range(max(0, executions.size() - 200), executions.size())
        ]

    baseline_id = max(
        (query.executionId() for query in get_recent_executions()), default=-1
    )
    return lambda: [
        q.physicalPlanDescription()
        for q in get_recent_executions()
        if q.executionId() > baseline_id
    ]


def test_hot_keys_require_both_high_row_count_and_share(spark):
    keys_df = spark.range(300_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS k"
    )
    assert estimate_key_distribution(sample_for_skew(keys_df), "k").hot == [-1]
    assert (
        estimate_key_distribution(sample_for_skew(keys_df.limit(3_000)), "k").hot == []
    )
    assert (
        estimate_key_distribution(sample_for_skew(keys_df.where("k = 0")), "k").hot
        == []
    )


def test_skew_sampling_is_deterministic(spark):
    assert rows(sample_for_skew(spark.range(100_000))) == rows(
        sample_for_skew(spark.range(100_000))
    )


def test_splits_over_a_thousand_hot_keys_into_ranges(
    spark, set_conf, small_keys_are_hot
):
    set_conf("spark.sql.shuffle.partitions", "1200")
    df = spark.range(0, 1_200 * 20, 1, 2).selectExpr("id % 1200 AS k", "id AS o")
    assert sorted(estimate_key_distribution(sample_for_skew(df), "k").hot) == list(
        range(1_200)
    )
    ranges = (
        KeyedSequences(df, "k", "o")._with_range(df).toPandas().groupby("k")["_range"]
    )
    assert ranges.nunique().min() > 1


def test_keyed_scans_match_sequential_reference(spark, either_path):
    rng = Random(0)
    order_values = rng.sample([-(2**63), 2**63 - 1, *range(398)], 400)
    keys = ["hot"] * 8 + ["warm"] * 3 + list("abcdefghijklmnopqrst")
    records = sorted(
        (rng.choice(keys), o, rng.choice([None] * 9 + [o % 7])) for o in order_values
    )
    df = make_df(spark, "k STRING, o BIGINT, v BIGINT", records)
    scanned_df = KeyedSequences(df, "k", "o").scan(
        df,
        before=previous_non_null("v"),
        after=next_non_null("v"),
        total=sum_before("v"),
    )
    expected = []
    for key, order, value in records:
        non_null = [(o, v) for k, o, v in records if k == key and v is not None]
        preceding = [v for o, v in non_null if o < order]
        following = [v for o, v in non_null if o > order]
        expected.append(
            (
                key,
                order,
                value,
                [None, *preceding][-1],
                [*following, None][0],
                sum(preceding),
            )
        )
    assert rows(scanned_df) == expected


def test_running_total_is_exact(spark):
    amounts = [Decimal(Random(n).randrange(-(10**9), 10**9)) / 100 for n in range(300)]
    df = make_df(
        spark, "o BIGINT, v DECIMAL(10,2)", [(n**3, v) for n, v in enumerate(amounts)]
    )
    totals_df, total = add_running_total(df, "o", "v", "so_far")
    assert [running_total for *_, running_total in rows(totals_df)] == list(
        accumulate(amounts)
    )
    assert total == sum(amounts)


def test_scan_distributes_skewed_key_across_partitions(spark, many_tasks):
    df = spark.range(200_000).selectExpr("IF(id % 2 = 0, 0, id) AS k", "id * id AS o")
    assert (
        max_partition_fraction(
            KeyedSequences(df, "k", "o").scan(df, before=previous_non_null("o"))
        )
        < 0.1
    )


def test_staging_distributes_skewed_batch_across_partitions(spark, many_tasks):
    feed_df = spark.range(200_000).selectExpr(
        "IF(id % 2 = 0, 0, id DIV 50) AS batch_id",
        "id AS pos",
        "string(id) AS id",
        *(f"'1' AS {field}" for field in ("name", "value", "status")),
        "'' AS last_modified",
    )
    assert max_partition_fraction(stage_feed(feed_df, RUN_TIME)) < 0.1


def test_lookup_against_unmaterialized_aggregate_uses_skew_join(
    spark, many_tasks, set_conf, capsys
):
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16KB")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16KB")
    df = project(
        spark.range(0, 60_000, 1, 8), k="IF(id % 2 = 0, 0, id)", v="xxhash64(id)"
    )
    joined_df = join_lookup(df, df.groupBy("k").count(), "k")
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_query_plan(joined_df, capsys)


@pytest.mark.parametrize(
    "name",
    ["stage_records", "accepted_records", "duplicate_conflicts", "explode_payloads"],
)
def test_unskewed_batches_are_validated_with_one_shuffle(spark, data_dir, capsys, name):
    plan = get_query_plan(JOBS[name](spark, f"{data_dir}/sf0.001"), capsys)
    assert plan.count("Exchange ") == 1
    assert not any(keyword in plan for keyword in ("Join", "SinglePartition"))
    # The Python UDF receives only the bodies that Spark's parser rejected.
    guarded_udfs = re.findall(r"Python \[(\w+)\(if ", plan)
    assert plan.count("Python") == len(guarded_udfs) == (name == "explode_payloads")


def test_large_feed_is_parsed_before_shuffle(spark, data_dir, capsys, monkeypatch):
    monkeypatch.setattr(skew, "MIN_ROWS_PER_READER", 0)
    plan = get_query_plan(JOBS["stage_records"](spark, f"{data_dir}/sf0.001"), capsys)
    after_shuffle, before_shuffle = plan.split("Exchange ")
    assert "last_modified" in before_shuffle and "last_modified" not in after_shuffle


def test_bodies_are_parsed_once_and_unused_columns_are_pruned(spark, data_dir, capsys):
    input_dir = f"{data_dir}/sf0.001"
    assert (
        get_query_plan(JOBS["source_outages"](spark, input_dir), capsys).count(
            "parseJson"
        )
        == 1
    )
    assert "last_modified" not in get_query_plan(
        JOBS["accepted_records"](spark, input_dir), capsys
    )


@pytest.mark.parametrize(
    ("span", "column"), [(batch_span, "batch_id"), (landing_span, "received_at")]
)
def test_micro_batch_range_filter_is_pushed_down(
    spark, data_dir, capsys, set_conf, span, column
):
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    feed_df = Tables(spark, f"{data_dir}/sf0.001").feed
    pushed_filters = get_query_plan(
        feed_df.where(span(feed_df.where("pos = 7"))), capsys
    ).split("PushedFilters")[1]
    assert (
        f"GreaterThanOrEqual({column}" in pushed_filters
        and f"LessThanOrEqual({column}" in pushed_filters
    )


@pytest.mark.parametrize(
    ("name", "syncs"),
    [("sync_feed_records", 1), ("sync_all_batches", 1), ("resume_sync_after_stop", 3)],
)
def test_skewed_batch_needs_one_sample_and_at_most_two_scans(
    spark, tmp_path, set_conf, small_keys_are_hot, executed_plans, name, syncs
):
    set_conf("spark.sql.ui.explainMode", "simple")
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    JOBS[name](spark, write_tables(tmp_path, **make_edge_case_tables(seed=2)))
    plans = [plan.split("== Initial Plan ==")[-1] for plan in executed_plans()]
    feed_plans = [plan for plan in plans if "feed.parquet" in plan]
    sample_plans = [plan for plan in feed_plans if "Sample" in plan]
    assert len(sample_plans) == syncs and not any(
        "Join" in plan for plan in sample_plans
    )
    scans = re.findall(r"FileScan parquet \[(.*?)\].*feed.parquet", "".join(feed_plans))
    assert syncs < sum("last_modified" in columns for columns in scans) <= 2 * syncs
    assert len(scans) <= 3 * syncs


def test_large_batch_rejects_are_pruned_before_summary(spark):
    rejects_df = spark.range(0, 2**20, 64).selectExpr(
        "id % 128 DIV 64 AS batch_id", "id AS pos"
    )
    counts_df = prune_rejects(rejects_df, max_errors=300).groupBy("batch_id").count()
    assert rows(counts_df) == [(0, 512), (1, 512)]


def test_non_open_rows_bypass_merge(spark, data_dir, many_tasks, capsys):
    target_df = Tables(spark, f"{data_dir}/sf0.001").target
    plan = get_query_plan(
        update_open_records(target_df, target_df.selectExpr("*", "1L AS batch_id")),
        capsys,
    )
    join_branch, bypass_branch = re.split(r"\n   \+- ", plan)
    assert (
        "Join" in join_branch
        and "is_open" in bypass_branch
        and "Exchange" not in bypass_branch
    )


def test_missing_objects_job_skips_parameter_and_type_tables(spark, data_dir):
    input_files = JOBS["missing_objects"](spark, f"{data_dir}/sf0.001").inputFiles()
    tables = {file.rpartition("/")[2].removesuffix(".parquet") for file in input_files}
    assert tables == {"db_contracts", "cat_table_types", "cat_procedures"}


def test_deep_pagination_sorts_only_matching_id_ranges(
    spark, data_dir, capsys, set_conf
):
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    target_df = Tables(spark, f"{data_dir}/sf0.1").target
    ids = rows(target_df.where("is_open"), "id")
    page_df = paging.page_open_records(target_df, 400).data
    assert rows(page_df, "id") == ids[39_900:40_000]
    plan = get_query_plan(page_df, capsys)
    low, high = (
        int(re.search(rf"{op}\(id,(\d+)", plan)[1]) for op in ("GreaterThan", "OrEqual")
    )
    assert (
        "Exchange" not in plan
        and sum(low < key <= high for (key,) in ids) < len(ids) / 10
    )
