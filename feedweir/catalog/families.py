"""Cluster table types into families by exact Jaccard similarity of their column declarations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedweir.catalog.table_types import TYPE_KEY
from feedweir.distributed.graphs import connected_components
from feedweir.distributed.joins import join_lookup
from feedweir.distributed.scratch import materialize
from feedweir.frames import with_columns, alias_aggregates, project, union_by_name

# Sets sharing a declaration are salted into tiles of about this size to compare them in parallel.
SETS_PER_TILE = 1_000

_BUCKET_KEY = ["db_id", "token"]


def cluster_table_types(layouts: DataFrame, min_percent: int = 70) -> DataFrame:
    """Assign each table type the ``family_id`` and ``family_size`` of its connected component.

    Two types in the same database are connected if the Jaccard similarity of their declarations is
    at least ``min_percent``. Identical sets are deduplicated first, so copies add no comparisons.
    """
    if not 0 < min_percent <= 100:
        raise ValueError(f"min_percent must be from 1 to 100, not {min_percent}")
    types = project(
        layouts, *TYPE_KEY, tokens="sort_array(array_distinct(declarations))"
    )
    aggregates = alias_aggregates(first="min(type_table_object_id)", copies="count(*)")
    # Node ids only need to be unique. Materialize them so they stay stable in downstream steps.
    sets = materialize(
        with_columns(
            types.groupBy("db_id", "tokens").agg(*aggregates),
            node="monotonically_increasing_id()",
        )
    )
    labels = connected_components(_build_similarity_edges(sets, min_percent))
    labelled = materialize(
        with_columns(
            sets.join(labels, "node", "left"), component="coalesce(component, node)"
        )
    )
    families = labelled.groupBy("component")
    families = families.agg(
        *alias_aggregates(family_id="min(first)", family_size="sum(copies)")
    )
    members = join_lookup(
        types, join_lookup(labelled, families, "component"), ["db_id", "tokens"]
    )
    return members.select(*TYPE_KEY, "family_id", "family_size")


def _build_similarity_edges(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the full similarity graph.

    Similar sets always share a bucket. Each set is first compared with a few pivots in its bucket,
    and the pivot with the most matches becomes the ``leader``. Sets matching the leader are already
    connected through it and skip pairwise comparison, keeping the cost linear for a large family.
    """
    entries = materialize(
        _add_pivot_matches(
            materialize(_build_prefix_index(sets, min_percent)), min_percent
        )
    )
    pivot_edges = project(entries, *_BUCKET_KEY, a="node", b="explode(matches)")
    match_counts = pivot_edges.groupBy(*_BUCKET_KEY, "b").count()
    leaders = match_counts.groupBy(_BUCKET_KEY).agg(
        *alias_aggregates(leader="max(struct(count, b)).b")
    )
    unmatched = join_lookup(entries, leaders, _BUCKET_KEY).filter(
        "NOT array_contains(matches, leader)"
    )
    return union_by_name(
        pivot_edges.select("a", "b"),
        _find_residual_pairs(unmatched, entries, min_percent),
    )


def _add_pivot_matches(entries: DataFrame, min_percent: int) -> DataFrame:
    """Add each entry's similar pivots as ``matches``, dropping buckets with only one set.

    A bucket's pivots are its most duplicated set, which others tend to derive from, and two
    pseudorandom sets, which are likely to belong to its largest family.
    """
    ranks = ("-copies", "xxhash64(node, 1)", "xxhash64(node, 2)")
    pivots_sql = ", ".join(
        f"min(struct({rank} AS rank, node, tokens))" for rank in ranks
    )
    buckets = entries.groupBy(_BUCKET_KEY).agg(
        *alias_aggregates(nominees=f"array({pivots_sql})", sets="count(*)")
    )
    matches_sql = f"filter(nominees, nominee -> {_is_similar('tokens', 'nominee.tokens', min_percent)})"
    return project(
        join_lookup(entries, buckets.filter("sets > 1"), _BUCKET_KEY),
        *entries.columns,
        matches=f"array_distinct({matches_sql}.node)",
        tiles=f"ceil(sets / {SETS_PER_TILE})",
    )


def _find_residual_pairs(
    unmatched: DataFrame, entries: DataFrame, min_percent: int
) -> DataFrame:
    """Return similar pairs in which at least one set does not match its bucket's leader.

    At their rarest common token, two sets overlap by at most the smaller suffix length (``rest``),
    so that token must be ``early`` in the smaller set. The join therefore excludes pairs in which
    neither entry is early.
    """
    is_early = _meets_similarity_threshold("rest", "size + size", min_percent)
    candidates = project(
        entries,
        *_BUCKET_KEY,
        tile="pmod(xxhash64(node), tiles) + 1",
        early=f"explode(IF({is_early}, array(true, false), array(true)))",
        other="struct(node, tokens, size, rest, matches)",
    )
    similar_pairs = (
        with_columns(unmatched, early=is_early, tile="explode(sequence(1L, tiles))")
        .join(candidates, [*_BUCKET_KEY, "tile", "early"])
        .filter("node <> other.node AND NOT arrays_overlap(matches, other.matches)")
        .filter(
            _meets_similarity_threshold(
                "least(rest, other.rest)", "size + other.size", min_percent
            )
        )
        .filter(_is_similar("tokens", "other.tokens", min_percent))
    )
    return project(similar_pairs, a="node", b="other.node")


def _build_prefix_index(sets: DataFrame, min_percent: int) -> DataFrame:
    """Index each set by enough of its rarest tokens that any similar set shares at least one.

    This is prefix filtering (Xiao, Wang, Lin and Yu, 2008). ``rest`` is the suffix length: the
    number of tokens from the indexed token through the set's most frequent one.
    """
    tokens = sets.selectExpr("db_id", "node", "copies", "explode(tokens) AS token")
    sorted_sets = (
        join_lookup(tokens, tokens.groupBy(_BUCKET_KEY).count(), _BUCKET_KEY)
        .groupBy("db_id", "node", "copies")
        .agg(
            *alias_aggregates(
                tokens="sort_array(collect_list(struct(count, token))).token",
                size="count(*)",
            )
        )
    )
    entries = sorted_sets.selectExpr("*", "posexplode(tokens) AS (place, token)")
    return with_columns(entries, rest="size - place").filter(
        f"100 * rest >= {min_percent} * size"
    )


def _is_similar(tokens: str, other: str, min_percent: int) -> str:
    overlap = f"size(array_intersect({tokens}, {other}))"
    return _meets_similarity_threshold(
        overlap, f"size({tokens}) + size({other})", min_percent
    )


def _meets_similarity_threshold(overlap: str, total_size: str, min_percent: int) -> str:
    """Build the Jaccard threshold SQL predicate from two sets' overlap and summed sizes."""
    return f"((100 + {min_percent}) * {overlap} >= {min_percent} * ({total_size}))"
