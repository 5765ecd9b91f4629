"""Completeness audits for landed data: batch sizes, position gaps and duplicate deliveries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from feedweir.distributed.sequences import KeyedSequences, previous_non_null
from feedweir.frames import with_columns, alias_aggregates, project, union_by_name
from feedweir.functions.bitmaps import (
    bitmap_bit_mask,
    bitmap_contains,
    bitmap_word_index,
)
from feedweir.functions.expressions import case_when


def build_position_bitmaps(df: DataFrame) -> DataFrame:
    """Build a bitmap of each batch's landed positions, with 64 ``bits`` per ``word``.

    Adjacent positions are colocated in the files, so this shuffles far fewer rows than a
    distinct would. ``landed`` is the row count per word, including duplicates.
    """
    return (
        project(
            df, "batch_id", word=bitmap_word_index("pos"), bit=bitmap_bit_mask("pos")
        )
        .groupBy("batch_id", "word")
        .agg(*alias_aggregates(bits="bit_or(bit)", landed="count(*)"))
    )


def compute_batch_sizes(df: DataFrame) -> DataFrame:
    """Count distinct rows (``fetched``) and rows including duplicates (``landed``) per batch."""
    size_aggs = alias_aggregates(fetched="sum(bit_count(bits))", landed="sum(landed)")
    return build_position_bitmaps(df).groupBy("batch_id").agg(*size_aggs)


def find_position_gaps(feed: DataFrame) -> DataFrame:
    """Find ranges of missing positions between 0 and each batch's highest position.

    Each bitmap word yields the gap before its lowest position and any gaps within the word.
    """
    valid_positions = feed.filter("pos >= 0")
    words = with_columns(
        build_position_bitmaps(valid_positions),
        lowest="64 * word + instr(reverse(bin(bits)), '1') - 1",
        highest="64 * word + (length(bin(bits)) - 1)",
    )
    batch_sequences = KeyedSequences(
        project(valid_positions, "batch_id", word=bitmap_word_index("pos")),
        "batch_id",
        "word",
    )
    words = batch_sequences.scan(words, landed_before=previous_non_null("highest"))

    def build_gap_bounds_expr(neighbour: str) -> str:
        return f"""IF(bit_count(bits) > highest - lowest, array(),
            filter(sequence(lowest + 1, highest - 1),
                   p -> NOT {bitmap_contains("bits", "p")} AND {bitmap_contains("bits", neighbour)}))"""

    gaps = project(
        words,
        "batch_id",
        first_missing=f"array_prepend({build_gap_bounds_expr('p - 1')}, coalesce(landed_before + 1, 0))",
        last_missing=f"array_prepend({build_gap_bounds_expr('p + 1')}, lowest - 1)",
    ).selectExpr("batch_id", "inline(arrays_zip(first_missing, last_missing))")
    return with_columns(gaps, missing="last_missing - first_missing + 1").filter(
        "missing > 0"
    )


def reconcile_landings(
    batches: DataFrame, landing_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Reconcile the call log against the landing table for each call kind.

    ``finding`` is ``unlogged``, ``nothing_landed``, ``wrong_table``, ``redelivered`` or ``ok``. A
    table without a ``pos`` column is expected to hold one row per batch.
    """
    batch_sizes = (
        with_columns(
            compute_batch_sizes(
                df if "pos" in df.columns else with_columns(df, pos="0L")
            ),
            home=f"'{kind}'",
        )
        for kind, df in landing_tables.items()
    )
    totals = (
        union_by_name(project(batches, "batch_id", "kind", logged="true"), *batch_sizes)
        .groupBy("batch_id")
        .agg(
            *alias_aggregates(
                kind="max(kind)",
                landed="coalesce(sum(landed), 0)",
                repeats="coalesce(sum(landed - fetched), 0)",
                logged="count(logged) > 0",
                at_home="min(home) = max(kind) AND max(home) = max(kind)",
            )
        )
    )
    finding_cases = [
        ("NOT logged", "'unlogged'"),
        ("landed = 0", "'nothing_landed'"),
        ("at_home IS NOT TRUE", "'wrong_table'"),
        ("repeats > 0", "'redelivered'"),
    ]
    return with_columns(totals, finding=case_when(finding_cases, "'ok'")).drop(
        "logged", "at_home"
    )
