"""Check that estimates and samples stay within their error bounds of the exact results."""

from __future__ import annotations

from collections import Counter
from math import ceil, floor

import pytest

from feedweir.audits.estimates import sample_rejects, filter_feed_ids_by_bitmap
from feedweir.plans import estimates
from feedweir.plans.sql import build_statement
from feedweir.sources.store import OutputStore
from tests.odd_inputs import make_edge_case_tables
from tests.support import make_df, rows, run_sql, write_tables

CLEANED_FEED_SQL = f"({build_statement('feed_cleaned')}) c JOIN ({build_statement('calls')}) USING (batch_id)"


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, data_dir, tmp_path_factory) -> str:
    if request.param == "odd":
        return write_tables(
            tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=6)
        )
    return f"{data_dir}/sf0.1"


def test_approx_distinct_ids_are_within_tolerance(spark, folder):
    sql = f"""SELECT source_id, day, count(DISTINCT id) FROM {CLEANED_FEED_SQL} WHERE id IS NOT NULL
              GROUP BY source_id, ROLLUP (day)"""
    exact = rows(run_sql(folder, sql))
    estimated = rows(estimates.approx_distinct_ids(spark, folder))
    for (*exact_key, count), (*estimated_key, estimate) in zip(
        exact, estimated, strict=True
    ):
        assert exact_key == estimated_key
        assert abs(estimate - count) <= max(2, 0.03 * count)


def test_approx_lag_quantiles_are_within_rank_error(spark, folder):
    lag_expr = "(epoch_us(c.received_at) - epoch_us(own_time)) / 1e6"
    sql = f"""SELECT source_id, list_sort(list({lag_expr})) FROM {CLEANED_FEED_SQL}
              JOIN feed USING (batch_id, pos) WHERE own_time IS NOT NULL GROUP BY 1"""
    lags = dict(rows(run_sql(folder, sql)))
    estimated = rows(estimates.approx_feed_lag_quantiles(spark, folder))
    assert [row[:2] for row in estimated] == [
        (source, len(lags[source])) for source in lags
    ]
    for source, n, *quantiles in estimated:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            low = max(1, floor((probability - 0.002) * n))
            high = min(n, ceil((probability + 0.002) * n) + 1)
            assert lags[source][low - 1] <= estimate <= lags[source][high - 1]


def test_samples_up_to_twenty_rejects_per_stratum(spark, folder):
    sql = f"""SELECT batch_id, pos, source_id, reason, message,
                     count(*) OVER (PARTITION BY source_id, reason)
              FROM ({build_statement("sourced_reasons")}) WHERE place = 1"""
    population = rows(run_sql(folder, sql))
    sample = rows(estimates.sample_rejects(spark, folder))
    assert len(set(sample)) == len(sample) and set(sample) <= set(population)
    assert Counter(row[2:4] for row in sample) == {
        r[2:4]: min(20, r[-1]) for r in population
    }


def test_sampling_is_uniform_and_deterministic_per_seed(spark):
    rejects = spark.range(20_000).selectExpr(
        "id DIV 100 AS batch_id",
        "id % 100 AS pos",
        "'duplicate' AS reason",
        "'' AS message",
    )
    batches = spark.range(200).selectExpr("id AS batch_id", "id AS source_id")

    def draw_sample(population, seed):
        return rows(sample_rejects(population, batches, 20, seed), "batch_id", "pos")

    sample = draw_sample(rejects, seed=1)
    assert (
        sample
        == draw_sample(rejects.repartition(5), seed=1)
        != draw_sample(rejects, seed=2)
    )
    assert all(
        320 < count < 480 for count in Counter(pos // 10 for _, pos in sample).values()
    )


def test_stored_bitmap_filters_new_feed_without_target_table(spark, tmp_path):
    open_flags = {1: True, 63: True, 64: False, 65: None, 2**31 - 1: True}
    target = [
        {"id": record_id, "is_open": is_open}
        for record_id, is_open in open_flags.items()
    ]
    store = OutputStore(spark, str(tmp_path / "output"))
    estimates.screen_open_ids(
        spark, write_tables(tmp_path, target_records=target), store.root
    )
    feed_df = make_df(
        spark,
        "feed",
        [(1, n, str(key)) for n, key in enumerate([*open_flags, 2, 127, "x"])],
    )
    filtered_df = filter_feed_ids_by_bitmap(feed_df, store.read("open_ids"))
    assert rows(filtered_df, "id") == [(1,), (63,), (2**31 - 1,)]
