"""SimHash fingerprinting and near-duplicate search using only built-in Spark functions.

Each fingerprint bit is the weighted majority vote of that bit across the text's term hashes
(Charikar, 2002). Near-duplicate fingerprints are found using permuted block tables
(Manku, Jain and Das Sarma, 2007).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import DataFrame

from feedweir.distributed.joins import join_lookup
from feedweir.distributed.scratch import materialize
from feedweir.frames import (
    with_columns,
    with_columns_no_pushdown,
    alias_aggregates,
    project,
)
from feedweir.llm.rows import TEXT_SQL

FINGERPRINT_BITS = 64

# Target fingerprints per tile. Larger buckets are split to limit the comparisons per join key.
TILE_SIZE = 256

# SQL regex literal matching a run of characters other than ASCII whitespace.
WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"

# Longer terms are rarer and more informative, but the weight is capped so no single term dominates.
_MAX_WEIGHT = 24


def fingerprint_documents(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), shingle_size: int = 2
) -> DataFrame:
    """Return ``keys`` and a 64-bit ``fingerprint`` of the full ``text`` for each row of ``docs``.

    Terms are lowercased shingles of ``shingle_size`` words, and each occurrence is weighted by its
    byte length, capped at 24. A text with fewer words is a single term. Identical texts have
    identical fingerprints, and null, empty or blank text maps to 0. Tied bits are 0. Duplicate rows
    are preserved, and columns other than ``keys`` and ``text`` are ignored.
    """
    weight_sql = f"least(octet_length(term), {_MAX_WEIGHT})"
    return simhash(docs, keys, f"lower({TEXT_SQL})", shingle_size, weight_sql)


def simhash(
    docs: DataFrame,
    keys: Sequence[str],
    text_sql: str,
    shingle_size: int,
    weight_sql: str,
) -> DataFrame:
    """Return each row's ``keys`` and ``fingerprint``, given SQL for the text and ``term`` weight.

    Terms are aggregated map-side, so only one row per document is shuffled. The weight in favour of
    each bit is summed in one half of a long, and the weight against it is the rest of the total.
    Duplicate rows within a partition are aggregated together, which does not change any majority.
    """
    tokenized = project(
        docs,
        keys=f"struct({', '.join(keys)})",
        variant=f"xxhash64({TEXT_SQL}, spark_partition_id())",
        words=f"regexp_extract_all({text_sql}, {WORD_PATTERN}, 0)",
    )
    positions_sql = (
        f"explode_outer(sequence(0, greatest(size(words) - {shingle_size}, 0)))"
    )
    words_sql = ", ".join(
        f"get(words, place + {offset})" for offset in range(shingle_size)
    )
    terms = with_columns(
        with_columns(tokenized, place=positions_sql),
        term=f"concat_ws(' ', {words_sql})",
    )
    flat_keys = {f"key_{i}": f"keys.{key}" for i, key in enumerate(keys)}
    weighted_hashes = project(
        terms, "variant", "place", **flat_keys, hash="xxhash64(term)", weight=weight_sql
    )
    half_bits = FINGERPRINT_BITS // 2
    bit_sums = {
        f"votes_{bit}": f"sum((shiftright(hash, {bit}) & {1 << half_bits | 1}L) * weight)"
        for bit in range(half_bits)
    }
    aggregated = weighted_hashes.groupBy("variant", *flat_keys).agg(
        *alias_aggregates(
            repeats="count_if(place = 0)", total="sum(weight)", **bit_sums
        )
    )
    bit_weight_sql = f"shiftright(votes[bit % {half_bits}], bit - bit % {half_bits}) & {(1 << half_bits) - 1}L"
    fingerprint_sql = f"""aggregate(sequence(0, {FINGERPRINT_BITS - 1}), 0L,
        (bits, bit) -> IF(2 * ({bit_weight_sql}) > total, bits | shiftleft(1L, bit), bits))"""
    with_votes = with_columns_no_pushdown(
        aggregated, votes=f"array({', '.join(bit_sums)})"
    )
    fingerprints = project(
        with_votes, *flat_keys, "repeats", fingerprint=fingerprint_sql
    )
    exploded = with_columns(fingerprints, repeat="explode(sequence(1L, repeats))")
    return exploded.select(*flat_keys, "fingerprint").toDF(*keys, "fingerprint")


def as_hex(fingerprint: str) -> str:
    """Return SQL that formats a fingerprint as 16 lowercase hexadecimal digits."""
    return f"lower(lpad(hex({fingerprint}), {FINGERPRINT_BITS // 4}, '0'))"


def hamming_similarity(left: str, right: str) -> str:
    """Return SQL for the fraction of matching fingerprint bits (about 0.5 for unrelated texts)."""
    return f"1D - bit_count({left} ^ {right}) / {FINGERPRINT_BITS}D"


def find_near_fingerprint_pairs(
    fingerprints: DataFrame,
    radius: int = 3,
    blocks: int = 6,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find all ``fingerprint`` pairs (``low`` < ``high``) within Hamming distance ``radius``.

    The bits are split into ``blocks`` blocks, and such a pair matches on at least
    ``blocks - radius`` of them. Each combination of that many blocks has a table keyed by their
    bits, so only fingerprints in the same bucket are compared. The defaults give 20 tables with
    keys of about 32 bits, which suits a few billion fingerprints. Each pair is emitted only by the
    first table in which it collides.

    Fingerprints are deduplicated and nulls are dropped. Buckets larger than ``tile_size`` are split
    into tiles, and each tile pair gets its own join key to spread the work across tasks.
    """
    if not 0 <= radius < blocks <= FINGERPRINT_BITS:
        raise ValueError("There must be more blocks than bits that may differ")
    masks_sql = ", ".join(f"{mask}L" for mask in build_table_masks(radius, blocks))
    distinct = materialize(fingerprints.select("fingerprint").dropna().distinct())
    tables = distinct.selectExpr(
        "fingerprint", f"posexplode(array({masks_sql})) AS (table, mask)"
    )
    entries = project(tables, "fingerprint", "table", bucket="fingerprint & mask")
    bucket_sizes = (
        entries.groupBy("table", "bucket")
        .agg(*alias_aggregates(size="count(*)"))
        .filter("size > 1")
    )
    candidates = project(
        join_lookup(entries, bucket_sizes, ["table", "bucket"]),
        *entries.columns,
        own=f"pmod(xxhash64(fingerprint), ceil(size / {tile_size}))",
        tiles=f"ceil(size / {tile_size})",
    )
    candidates = materialize(candidates)
    column_tiles_sql = "explode(sequence(own, tiles - 1))"
    row_tiles_sql = "explode(sequence(0L, own))"
    left = project(
        candidates,
        "table",
        "bucket",
        one="fingerprint",
        row="own",
        column=column_tiles_sql,
    )
    right = project(
        candidates,
        "table",
        "bucket",
        other="fingerprint",
        row=row_tiles_sql,
        column="own",
    )
    first_table_sql = f"array_position(transform(array({masks_sql}), mask -> (one ^ other) & mask), 0L) - 1"
    pairs = left.join(right, ["table", "bucket", "row", "column"]).filter(
        f"IF(bit_count(one ^ other) <= {radius}, table = {first_table_sql}, false)"
        " AND (row < column OR one < other)"
    )
    return project(pairs, low="least(one, other)", high="greatest(one, other)")


def count_neighbours(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Add neighbour statistics to a materialized table of ``doc_id`` and ``fingerprint``.

    ``n_near`` counts the other rows within Hamming distance ``radius``, and ``first_near_id`` is
    the smallest id among the row and its neighbours. Both replace existing columns and are null if
    the fingerprint is null. Rows with identical fingerprints are grouped before the search.
    """
    groups = materialize(
        fingerprints.groupBy("fingerprint").agg(
            *alias_aggregates(size="count(*)", first_id="min(doc_id)")
        )
    )
    symmetric_pairs = find_near_fingerprint_pairs(groups, radius, blocks).selectExpr(
        "stack(2, low, high, high, low) AS (centre, fingerprint)"
    )
    neighbours = join_lookup(symmetric_pairs, groups, "fingerprint").unionByName(
        with_columns(groups, centre="fingerprint")
    )
    totals = neighbours.groupBy("centre").agg(
        *alias_aggregates(n="sum(size) - 1", first="min(first_id)")
    )
    neighbour_stats = totals.toDF("fingerprint", "n_near", "first_near_id")
    return join_lookup(
        fingerprints.drop("n_near", "first_near_id"),
        neighbour_stats,
        "fingerprint",
        "left",
    )


def build_block_masks(blocks: int) -> list[int]:
    """Build signed 64-bit masks that split a fingerprint into ``blocks`` near-equal bit ranges."""
    boundaries = [FINGERPRINT_BITS * block // blocks for block in range(blocks + 1)]
    return [
        (1 << high) % (1 << FINGERPRINT_BITS) - (1 << low)
        for low, high in pairwise(boundaries)
    ]


def build_table_masks(radius: int, blocks: int) -> list[int]:
    """Build masks such that fingerprints within ``radius`` bits match under at least one mask."""
    return [
        sum(masks) for masks in combinations(build_block_masks(blocks), blocks - radius)
    ]
