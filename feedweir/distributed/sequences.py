"""Ordered window functions that stay parallel when the partition key is skewed.

A plain window sends all rows of a key to one task. Here, hot keys are range-partitioned on the
order column. Each range is windowed independently, then joined to a table with one row per range
that holds the carry-over from the other ranges. Range bounds only affect load balancing, never the
result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from itertools import accumulate
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from feedweir.distributed.joins import join_lookup
from feedweir.distributed.scratch import materialize
from feedweir.distributed.skew import estimate_key_distribution, sample_for_skew
from feedweir.frames import with_columns, alias_aggregates, project
from feedweir.session import get_shuffle_partitions

# Use more ranges than tasks so that hash partitioning balances the load.
_RANGES_PER_TASK = 4

# Range bounds are estimated from a sample: rows per range, and the minimum total sample size.
_SAMPLES_PER_RANGE = 16
_MIN_SAMPLE_SIZE = 4_096


class WindowScan(Protocol):
    """A window computation of ``value`` over the preceding or following rows of the same key."""

    value: str

    def gathered(self, value: str, window: str) -> str:
        """Return the SQL expression that scans ``value`` over an ordered ``window``."""

    def handed_on(self, order_col: str) -> str:
        """Return the partial aggregate of one range, used to compute other ranges' carry-over."""

    def combined(self, local: str, carry: str) -> str:
        """Return the SQL expression that merges the range-local result with the carry-over."""


@dataclass(frozen=True)
class _NearestNonNullScan:
    value: str
    shift: str
    edge: str

    def gathered(self, value: str, window: str) -> str:
        return f"{self.shift}({value}) IGNORE NULLS OVER ({window})"

    def handed_on(self, order_col: str) -> str:
        ordered_value = f"IF(({self.value}) IS NULL, NULL, struct({order_col}, {self.value} AS value))"
        return f"{self.edge}({ordered_value}).value"

    def combined(self, local: str, carry: str) -> str:
        return f"coalesce({local}, {carry})"


@dataclass(frozen=True)
class _PrefixSumScan:
    value: str

    def gathered(self, value: str, window: str) -> str:
        preceding_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"coalesce(sum({value}) OVER ({preceding_window}), 0)"

    def handed_on(self, order_col: str) -> str:
        return f"sum({self.value})"

    def combined(self, local: str, carry: str) -> str:
        return f"{local} + coalesce({carry}, 0)"


def previous_non_null(value: str) -> WindowScan:
    """Return a scan for the nearest preceding non-null ``value``."""
    return _NearestNonNullScan(value, shift="lag", edge="max")


def next_non_null(value: str) -> WindowScan:
    """Return a scan for the nearest following non-null ``value``."""
    return _NearestNonNullScan(value, shift="lead", edge="min")


def sum_before(value: str) -> WindowScan:
    """Return a scan that sums ``value`` over all preceding rows (0 for the first row)."""
    return _PrefixSumScan(value)


class KeyedSequences:
    """Skew-aware windows partitioned by ``key`` and ordered by ``order_col``.

    ``order_col`` must be an integer column that is unique within each key. Nulls sort first.

    ``reference_df`` is any DataFrame with these two columns and roughly the same key distribution
    as the data to be scanned. It is sampled eagerly to detect hot keys, so it should be cheap to
    read, such as two columns of the raw input. If the key needs parsing, ``derive`` does that on
    the sampled rows only.
    """

    def __init__(
        self,
        reference_df: DataFrame,
        key: str,
        order_col: str,
        derive: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._key = key
        self._order = order_col
        self._cuts = _compute_hot_key_bounds(
            derive(sample_for_skew(reference_df)).select(key, order_col), key, order_col
        )

    def scan(self, df: DataFrame, **scans: WindowScan) -> DataFrame:
        """Add one column per scan to ``df``."""
        if not self._cuts:
            return self._scan_within(self._key, df, scans)
        ranged_df = materialize(self._with_range(df))
        local_df = self._scan_within(f"{self._key}, _range", ranged_df, scans)
        return project(
            local_df.join(
                self._carried(ranged_df, scans), [self._key, "_range"], "left"
            ),
            *df.columns,
            **{
                name: scan.combined(name, f"_carried_{name}")
                for name, scan in scans.items()
            },
        )

    def _scan_within(
        self, partition_by: str, df: DataFrame, scans: dict[str, WindowScan]
    ) -> DataFrame:
        window = f"PARTITION BY {partition_by} ORDER BY {self._order}"
        return with_columns(
            df,
            **{name: scan.gathered(scan.value, window) for name, scan in scans.items()},
        )

    def _with_range(self, df: DataFrame) -> DataFrame:
        """Add the ``_range`` index column, which is -1 for keys that are not hot."""
        bound_counts = [len(bounds) for bounds in self._cuts.values()]
        slice_cols = {
            "_first": [0, *accumulate(bound_counts)][:-1],
            "_count": bound_counts,
        }
        hot_keys_df = df.sparkSession.createDataFrame(
            pa.table({self._key: list(self._cuts), **slice_cols})
        )
        all_bounds = _array_literal(
            [bound for bounds in self._cuts.values() for bound in bounds], "BIGINT"
        )
        range_index = _binary_search_sql(
            self._order, all_bounds, max(bound_counts), "_first", "_count"
        )
        joined_df = join_lookup(df, hot_keys_df, self._key, "left")
        return with_columns(
            joined_df, _range=f"IF(_first IS NULL, -1, {range_index})"
        ).drop(*slice_cols)

    def _carried(self, ranged_df: DataFrame, scans: dict[str, WindowScan]) -> DataFrame:
        """Return one row per hot-key range with each scan's carry-over from that key's other ranges."""
        carry_scans = {f"_carried_{name}": scan for name, scan in scans.items()}
        partials_df = (
            ranged_df.filter("_range >= 0")
            .groupBy(self._key, "_range")
            .agg(
                *alias_aggregates(
                    **{
                        name: scan.handed_on(self._order)
                        for name, scan in carry_scans.items()
                    }
                )
            )
        )
        window = f"PARTITION BY {self._key} ORDER BY _range"
        return with_columns(
            partials_df,
            **{name: scan.gathered(name, window) for name, scan in carry_scans.items()},
        )


def add_running_total(
    df: DataFrame, order_col: str, value: str, output_col: str
) -> tuple[DataFrame, int | Decimal]:
    """Return ``df`` with the inclusive running sum of ``value`` as ``output_col``, and the total.

    ``order_col`` must be a unique integer column and ``value`` a non-null integer or decimal.
    ``df`` is read several times, so it should be materialized.
    """
    num_ranges = _get_range_count(df)
    ranged_df = with_columns(
        df,
        _range=range_index_sql(
            order_col, compute_range_bounds(df, order_col, num_ranges)
        ),
    )
    totals_df = ranged_df.groupBy("_range").agg(
        *alias_aggregates(total=f"sum({value})")
    )
    totals = dict(totals_df.collect())
    offsets = [0, *accumulate(totals.get(index, 0) for index in range(num_ranges))]
    offset = f"{_array_literal(offsets, totals_df.schema['total'].dataType.simpleString())}[_range]"
    local_sum = f"sum({value}) OVER (PARTITION BY _range ORDER BY {order_col} ROWS UNBOUNDED PRECEDING)"
    return (
        with_columns(ranged_df, **{output_col: f"{offset} + {local_sum}"}).drop(
            "_range"
        ),
        offsets[-1],
    )


def prune_to_row_range(
    df: DataFrame, order_col: str, first_row: int, last_row: int
) -> tuple[DataFrame, int]:
    """Return the ranges covering ``first_row`` to ``last_row``, and the row count before them.

    Row numbers are 1-based, ordered by the unique integer ``order_col``. Rows are only counted,
    never sorted.
    """
    bounds = compute_range_bounds(df, order_col, _get_range_count(df))
    row_counts = dict(
        df.groupBy(expr(range_index_sql(order_col, bounds))).count().collect()
    )
    end_rows = list(
        accumulate(row_counts.get(index, 0) for index in range(len(bounds)))
    )
    low = bisect_left(end_rows, first_row)
    high = bisect_left(end_rows, last_row)
    if high < len(bounds):
        df = df.filter(f"{order_col} <= {bounds[high]}L")
    return (
        (df.filter(f"{order_col} > {bounds[low - 1]}L"), end_rows[low - 1])
        if low
        else (df, 0)
    )


def compute_range_bounds(df: DataFrame, order_col: str, num_ranges: int) -> list[int]:
    """Estimate bounds that split the integer ``order_col`` into ``num_ranges`` equal-sized ranges.

    Empty input returns no bounds.
    """
    if num_ranges <= 1:
        return []
    values = np.sort(
        _sample_rows(project(df, value=order_col).dropna(), num_ranges)["value"]
    )
    return (
        values[np.arange(1, num_ranges) * len(values) // num_ranges].tolist()
        if len(values)
        else []
    )


def range_index_sql(value: str, bounds: Sequence[int]) -> str:
    """Return SQL for the range index of ``value``: the number of ascending ``bounds`` below it."""
    return _binary_search_sql(
        value, _array_literal(bounds, "BIGINT"), len(bounds), "0", str(len(bounds))
    )


def _binary_search_sql(
    value: str, bounds: str, max_count: int, start: str, count: str
) -> str:
    """Return SQL that counts the entries of ``bounds[start:start + count]`` below ``value``."""
    steps = ", ".join(
        str(2**power) for power in reversed(range(max(1, max_count.bit_length())))
    )
    return f"""aggregate(array({steps}), 0, (passed, step) -> IF(
        passed + step <= {count} AND get({bounds}, int({start} + passed + step - 1)) < {value},
        passed + step, passed))"""


def _array_literal(numbers: Sequence[int | Decimal], element_type: str) -> str:
    """Return SQL for a constant array, encoded as a single literal regardless of length."""
    return f"from_json('[{','.join(map(str, numbers))}]', 'ARRAY<{element_type}>')"


def _get_range_count(df: DataFrame) -> int:
    return _RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession)


def _sample_rows(df: DataFrame, num_ranges: int) -> pa.Table:
    """Collect a sample sized for ``num_ranges`` ranges, regardless of the size of ``df``."""
    fraction = max(_MIN_SAMPLE_SIZE, _SAMPLES_PER_RANGE * num_ranges) / max(
        1, df.count()
    )
    return df.sample(fraction=min(1.0, fraction), seed=0).toArrow()


def _compute_hot_key_bounds(
    sample_df: DataFrame, key: str, order_col: str
) -> dict[object, list[int]]:
    """Compute range bounds per hot key, allocating a fixed number of ranges by row count."""
    hot_keys = estimate_key_distribution(sample_df, key).hot
    num_ranges = _get_range_count(sample_df)
    if not hot_keys:
        return {}
    hot_sample = _sample_rows(
        sample_df.filter(col(key).isin(hot_keys)).dropna().distinct(), num_ranges
    )
    step = max(1, len(hot_sample) // num_ranges)
    samples_by_key = (
        hot_sample.group_by(key).aggregate([(order_col, "list")]).to_pylist()
    )
    return {
        row[key]: sorted(row[f"{order_col}_list"])[step::step] for row in samples_by_key
    }
