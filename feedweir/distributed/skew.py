"""Hot key detection and separate processing of skewed batches.

Hot key detection only affects how work is distributed. Every row is processed either way, and the
result is the same.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from feedweir.frames import alias_aggregates, union_by_name
from feedweir.session import get_parallelism, get_shuffle_partitions

logger = logging.getLogger(__name__)

# A key is hot if it has at least this many rows and fills at least half an average partition. That
# allows at most two hot keys per shuffle partition, and all of them get skew handling.
HOT_KEY_ROWS = 50_000

# Input splits are not much smaller than this, so fewer rows per core leaves some cores idle.
MIN_ROWS_PER_READER = 100_000

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 250

Transform = Callable[[DataFrame], DataFrame]


class KeyDistribution(NamedTuple):
    """A table's estimated row count (``rows``) and its hot key values (``hot``)."""

    rows: int
    hot: list


class BatchSplit(NamedTuple):
    """Regular batches (``ordinary``), any skewed batches (``huge``) and the estimated row count."""

    ordinary: DataFrame
    huge: DataFrame | None
    rows: int


def unchanged(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged (the identity transform)."""
    return rows


def sample_for_skew(rows: DataFrame) -> DataFrame:
    """Return a deterministic sample of ``rows`` just large enough to detect hot keys."""
    return rows.sample(fraction=_get_sample_fraction(), seed=0)


def estimate_key_distribution(sample_df: DataFrame, key: str) -> KeyDistribution:
    """Estimate a table's distribution by ``key`` from the output of :func:`sample_for_skew`."""
    max_hot_keys = 2 * get_shuffle_partitions(sample_df.sparkSession)
    counts_df = sample_df.rollup(key).agg(
        *alias_aggregates(rows=f"bigint(count(*) / {_get_sample_fraction()}D)")
    )
    candidates_df = counts_df.filter(f"rows >= {HOT_KEY_ROWS}").orderBy(
        "rows", key, ascending=False
    )
    # The rollup's grand total row has the largest count.
    top_counts = candidates_df.limit(1 + max_hot_keys).collect()
    total_rows = top_counts[0].rows if top_counts else 0
    hot_keys = [
        value
        for value, count in top_counts
        if value is not None and count * max_hot_keys >= total_rows
    ]
    if hot_keys:
        logger.info(
            "Spreading %d hot values of %s among about %d rows",
            len(hot_keys),
            key,
            total_rows,
        )
    return KeyDistribution(total_rows, hot_keys)


def split_skewed_batches(rows: DataFrame, choose: Transform = unchanged) -> BatchSplit:
    """Separate batches that fit in one task from skewed ones. ``rows`` is sampled eagerly.

    ``choose`` filters batches on ``batch_id`` alone, for example by joining with a log. It runs
    after sampling and receives only the ids of skewed batches, so their rows never enter the join.
    """
    distribution = estimate_key_distribution(sample_for_skew(rows), "batch_id")
    if not distribution.hot:
        return BatchSplit(choose(rows), None, distribution.rows)
    skewed_ids_df = rows.sparkSession.sql(
        f"SELECT explode(array({_format_batch_ids(distribution.hot)})) AS batch_id"
    )
    selected_ids = [row.batch_id for row in choose(skewed_ids_df).collect()]
    skewed_df = rows.filter(is_in_batches(selected_ids)) if selected_ids else None
    return BatchSplit(
        choose(rows.filter(f"NOT {is_in_batches(distribution.hot)}")),
        skewed_df,
        distribution.rows,
    )


def apply_per_batch(
    rows: DataFrame,
    transform: Callable[[DataFrame, bool], DataFrame],
    prepare: Transform = unchanged,
    choose: Transform = unchanged,
) -> DataFrame:
    """Apply ``transform(rows, whole_batches)``, which handles each batch independently.

    Regular batches are repartitioned once by ``batch_id`` and passed with ``whole_batches`` true,
    so aggregations, windows and joins within a batch need no further shuffle. Skewed batches are
    passed separately with ``whole_batches`` false, and the transform must distribute them across
    tasks. See :func:`split_skewed_batches` for the split and for ``choose``.

    ``prepare`` does row-level preprocessing, such as parsing. It runs before the repartition so
    that only its output is shuffled, unless the input is too small to be read by all cores.
    """
    regular_df, skewed_df, estimated_rows = split_skewed_batches(rows, choose)
    if estimated_rows < MIN_ROWS_PER_READER * get_parallelism(rows.sparkSession):
        result_df = transform(prepare(regular_df.repartition("batch_id")), True)
    else:
        result_df = transform(prepare(regular_df).repartition("batch_id"), True)
    return (
        result_df
        if skewed_df is None
        else union_by_name(result_df, transform(prepare(skewed_df), False))
    )


def is_in_batches(batch_ids: Sequence[int]) -> str:
    """Return a SQL predicate that matches rows against a short list of ``batch_ids``."""
    return f"batch_id IN ({_format_batch_ids(batch_ids)})" if batch_ids else "false"


def _format_batch_ids(batch_ids: Sequence[int]) -> str:
    return ", ".join(f"{batch_id}L" for batch_id in batch_ids)


def _get_sample_fraction() -> float:
    return min(1.0, _SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS)
