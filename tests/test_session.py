"""Tests for configuring an externally created SparkSession."""

from __future__ import annotations

from feedweir.session import configure, get_parallelism, get_shuffle_partitions

SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_configure_applies_defaults_without_overriding_existing_settings(
    spark, set_conf
):
    set_conf(SKEW_JOIN_KEY, "false")
    set_conf(SHUFFLE_PARTITIONS_KEY, "200")
    configure(spark)
    assert (spark.conf.get(SKEW_JOIN_KEY), get_shuffle_partitions(spark)) == (
        "false",
        200,
    )
    spark.conf.unset(SKEW_JOIN_KEY)
    spark.conf.unset(SHUFFLE_PARTITIONS_KEY)
    configure(spark)
    assert (spark.conf.get(SKEW_JOIN_KEY), get_shuffle_partitions(spark)) == (
        "true",
        get_parallelism(spark),
    )
