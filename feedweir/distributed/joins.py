"""Many-to-one lookup joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedweir.frames import with_columns_no_pushdown


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup`` so that adaptive query execution (AQE) can handle skew.

    Spark broadcasts ``lookup`` if it is small enough. Otherwise it shuffles both sides and splits
    skewed partitions, but only if each side has its own shuffle directly below the join. A table
    that was just aggregated on the join key has none, so the key is re-derived to force one.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return rows.join(
        with_columns_no_pushdown(lookup, **{key: f"`{key}`" for key in keys}), keys, how
    )


def only_batches(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Return ``rows`` whose ``batch_id`` is in ``batches``, which must be unique on that key."""
    return join_lookup(rows, batches.select("batch_id"), "batch_id", "semi")


def without_batches(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Return ``rows`` whose ``batch_id`` is not in ``batches``."""
    return join_lookup(rows, batches.select("batch_id").distinct(), "batch_id", "anti")
