"""Helpers for document keys, row filtering and row numbering within very large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from feedweir.distributed.scratch import materialize
from feedweir.distributed.sequences import compute_range_bounds
from feedweir.frames import with_columns, alias_aggregates, project
from feedweir.functions.bitmaps import (
    bitmap_bit_mask,
    bitmap_contains,
    bitmap_word_index,
)
from feedweir.session import get_shuffle_partitions

TEXT_SQL = "coalesce(string(text), '')"

# Non-null composite key that differs between rows unless both their ids and their texts are equal.
# Rows with a null id use the text hash instead, so that they do not form one hot key.
DOCUMENT_KEY = {
    "doc": f"coalesce(bigint(doc_id), xxhash64({TEXT_SQL}))",
    "variant": f"xxhash64({TEXT_SQL})",
}

# Size of the prefilter bitmap. Ids are taken modulo this size, capping the broadcast at 2^21 words.
PREFILTER_BITS = 1 << 27


def select_keyed_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, non-null ``text`` and the :data:`DOCUMENT_KEY` columns of each document."""
    return project(docs, doc_id="bigint(doc_id)", text=TEXT_SQL, **DOCUMENT_KEY)


def split_by_id_range(docs: DataFrame, num_ranges: int) -> list[DataFrame]:
    """Split ``docs`` into up to ``num_ranges`` balanced, ascending id ranges, with null ids first.

    The range predicates are pushed down to the scan, so each range skips files with no matching ids.
    """
    ranges, remaining = [], docs
    for bound in sorted(set(compute_range_bounds(docs, "doc_id", num_ranges))):
        ranges.append(remaining.filter(f"doc_id <= {bound}L OR doc_id IS NULL"))
        remaining = docs.filter(f"doc_id > {bound}L")
    return [*ranges, remaining]


def select_retained_rows(
    docs: DataFrame, decisions: DataFrame, keep_condition: str
) -> DataFrame:
    """Return one full row of ``docs`` per :data:`DOCUMENT_KEY` that satisfies ``keep_condition``.

    ``keep_condition`` is evaluated on ``decisions``, which must contain the key of every row of
    ``docs``. Ties between rows with the same id and text go to the lowest string representation.

    Most rows are retained, and their texts need no shuffle. A bounded-size bitmap prefilters the
    ids, so only rows that may be duplicated or rejected are shuffled and joined to their decisions.
    """
    keys = list(DOCUMENT_KEY)
    bit_index = f"pmod(doc, {PREFILTER_BITS})"
    decisions_by_key = decisions.groupBy(keys).agg(
        *alias_aggregates(rows="count(*)", stays=f"bool_or({keep_condition})")
    )
    flagged_keys = materialize(decisions_by_key.filter("rows > 1 OR NOT stays"))
    bits = project(
        flagged_keys, word=bitmap_word_index(bit_index), bit=bitmap_bit_mask(bit_index)
    )
    bitmap = broadcast(bits.groupBy("word").agg(*alias_aggregates(marks="bit_or(bit)")))

    tiebreak_cols = ", ".join(
        _quote_identifier(name) for name in docs.columns if name.lower() != "text"
    )
    packed = project(
        docs, whole="struct(*)", tie=f"string(struct({tiebreak_cols}))", **DOCUMENT_KEY
    )
    joined = with_columns(packed, word=bitmap_word_index(bit_index)).join(
        bitmap, "word", "left"
    )
    is_candidate = f"coalesce({bitmap_contains('marks', bit_index)}, false)"
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY tie)"
    deduplicated = with_columns(
        joined.filter(is_candidate), place=row_number_sql
    ).filter("place = 1")
    retained = deduplicated.join(flagged_keys.filter("NOT stays"), keys, "anti")
    return (
        joined.filter(f"NOT {is_candidate}")
        .select("whole.*")
        .union(retained.select("whole.*"))
    )


def add_group_row_number(df: DataFrame, group_col: str, output_col: str) -> DataFrame:
    """Add ``output_col``, a consecutive zero-based row number within each ``group_col`` group.

    Rows are ordered by their hash, which is deterministic, well mixed and the same on any cluster.
    The leading hash bits split each group into buckets that are numbered separately and then offset,
    so no task processes a whole group. ``df`` is read twice and should be materialized.
    """
    columns = ", ".join(map(_quote_identifier, df.columns))
    bucket_bits = (4 * get_shuffle_partitions(df.sparkSession)).bit_length()
    bucketed = with_columns(
        df, _lane=f"shiftright(xxhash64({columns}), {64 - bucket_bits})"
    )
    bucket_sizes = bucketed.groupBy(group_col, "_lane").agg(
        *alias_aggregates(_size="count(*)")
    )
    offset_sql = f"sum(_size) OVER (PARTITION BY {group_col} ORDER BY _lane) - _size"
    offsets = project(bucket_sizes, group_col, "_lane", _before=offset_sql)
    window_spec = (
        f"PARTITION BY {group_col}, _lane ORDER BY xxhash64({columns}), {columns}"
    )
    return project(
        bucketed.join(offsets, [group_col, "_lane"]),
        *map(_quote_identifier, df.columns),
        **{output_col: f"_before + row_number() OVER ({window_spec}) - 1"},
    )


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"
