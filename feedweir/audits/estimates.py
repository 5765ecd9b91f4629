"""Low-cost feed statistics computed from sketches, bitmaps and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedweir.audits.quality import get_batch_source_days
from feedweir.distributed.joins import join_lookup
from feedweir.frames import with_columns, alias_aggregates, project
from feedweir.functions.times import parse_iso_timestamp, seconds_between
from feedweir.operators.cleaning import select_rows_with_valid_id
from feedweir.operators.updating import classify_updates_by_bitmap
from feedweir.session import get_shuffle_partitions

# 2^14 registers give a standard error of 0.8% in at most 16 KB per sketch.
_HLL_LG_CONFIG_K = 14

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def estimate_distinct_ids(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """Estimate distinct ids per source and day, plus a per-source total with a null ``day``.

    The totals merge the daily HyperLogLog sketches, so the feed is sketched only once.
    """
    daily_sketches = (
        join_lookup(
            select_rows_with_valid_id(feed, "batch_id"),
            get_batch_source_days(batches),
            "batch_id",
        )
        .groupBy("source_id", "day")
        .agg(*alias_aggregates(sketch=f"hll_sketch_agg(id, {_HLL_LG_CONFIG_K})"))
    )
    rollup_sketches = daily_sketches.selectExpr(
        "source_id", "explode(array(day, NULL)) AS day", "sketch"
    )
    estimate_aggs = alias_aggregates(
        distinct_ids="hll_sketch_estimate(hll_union_agg(sketch))"
    )
    return rollup_sketches.groupBy("source_id", "day").agg(*estimate_aggs)


def find_hot_ids(feed: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return ids making up at least ``min_share`` of rows with a valid id, with ``sent`` counts.

    A frequent-items sketch finds at most ``2 / min_share`` candidates with no shuffle and no false
    negatives. A second pass counts only those candidates, so the result is exact.
    """
    # A single task merges all partition sketches, so cap the partition count for large inputs.
    ids = select_rows_with_valid_id(feed).coalesce(
        get_shuffle_partitions(feed.sparkSession)
    )
    candidates_sql = (
        ", ".join(map(str, ids.freqItems(["id"], min_share / 2).first()[0])) or "NULL"
    )
    counts = (
        project(ids, id=f"IF(id IN ({candidates_sql}), id, NULL)").groupBy("id").count()
    )
    summary = counts.agg(
        *alias_aggregates(
            ids="collect_list(struct(id, count AS sent))", rows="sum(count)"
        )
    )
    hot_ids_expr = (
        f"filter(ids, it -> it.id IS NOT NULL AND it.sent >= {min_share} * rows)"
    )
    return summary.selectExpr(f"inline({hot_ids_expr})")


def estimate_lag_quantiles(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """Estimate lag quantiles per source, in seconds from ``last_modified`` to ``received_at``."""
    lag_expr = seconds_between(parse_iso_timestamp("last_modified"), "received_at")
    lags = feed.selectExpr("batch_id", f"explode(array({lag_expr})) AS lag").filter(
        "lag IS NOT NULL"
    )
    quantiles_expr = (
        f"percentile_approx(lag, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return (
        join_lookup(lags, batches.select("batch_id", "source_id"), "batch_id")
        .groupBy("source_id")
        .agg(*alias_aggregates(measured="count(*)", q=quantiles_expr))
        .selectExpr(
            "source_id", "measured", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def filter_feed_ids_by_bitmap(feed: DataFrame, bitmap: DataFrame) -> DataFrame:
    """Return ``batch_id``, ``pos`` and ``id`` for feed rows whose id is open in ``bitmap``.

    ``bitmap`` comes from ``build_id_bitmap``. For densely assigned ids a bitmap is smaller than a
    Bloom filter, and it has no false positives.
    """
    outcomes = classify_updates_by_bitmap(
        select_rows_with_valid_id(feed, "batch_id", "pos"), bitmap
    )
    return outcomes.filter("outcome = 'updated'").drop("outcome").distinct()


def sample_rejects(
    rejects: DataFrame, batches: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` rejects per source and reason, adding the ``stratum_size``.

    Rows with the lowest seeded hash are selected, so sampling is uniform and independent of row
    order. Each task keeps only its top ``sample_size`` rows per stratum before the shuffle.
    """
    stratum_cols = ["source_id", "reason"]
    population = join_lookup(
        rejects, batches.select("batch_id", "source_id"), "batch_id"
    )
    sampled = with_columns(
        population,
        draw=f"""row_number() OVER (PARTITION BY source_id, reason
                                    ORDER BY xxhash64({seed}L, batch_id, pos), batch_id, pos)""",
    ).filter(f"draw <= {sample_size}")
    stratum_sizes = population.groupBy(stratum_cols).agg(
        *alias_aggregates(stratum_size="count(*)")
    )
    return sampled.join(stratum_sizes, stratum_cols).select(
        "batch_id", "pos", *stratum_cols, "message", "stratum_size"
    )
