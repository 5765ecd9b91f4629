"""Compare connected components, longest paths and table type clustering with brute-force results."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest

from feedweir.catalog import families
from feedweir.distributed import graphs
from feedweir.distributed.graphs import (
    compute_longest_path_lengths,
    connected_components,
)
from feedweir.plans import replays
from feedweir.plans.sql import build_statement
from tests.odd_inputs import make_edge_case_tables
from tests.support import make_df, rows, run_sql, write_tables

LAYOUTS_SCHEMA = "db_id LONG, type_table_object_id LONG, declarations ARRAY<STRING>"


def reference_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_longest_paths(edges) -> dict[int, int]:
    lengths: dict[int, int] = {}
    for src, dst in sorted(edges):
        lengths[dst] = max(lengths.get(dst, 1), lengths.get(src, 1) + 1)
    return lengths


@pytest.mark.parametrize("edges_per_task", [10_000, 20])
def test_connected_components_of_long_path_star_and_random_edges(spark, edges_per_task):
    rng = Random(0)
    edges = list(pairwise(rng.sample(range(2**62, 2**62 + 300), 300)))
    edges += [(-5, leaf) for leaf in range(1000, 1100)] * 2
    edges += [tuple(rng.sample(range(200), 2)) for _ in range(90)]
    labels = rows(
        connected_components(make_df(spark, "a LONG, b LONG", edges), edges_per_task)
    )
    min_nodes = {component: node for node, component in reversed(labels)}
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert [(node, min_nodes[component]) for node, component in labels] == sorted(
        expected.items()
    )


@pytest.mark.parametrize("edges_per_task", [10_000, 120])
def test_longest_path_lengths_in_random_dag(spark, edges_per_task):
    rng = Random(0)
    edges = [
        tuple(sorted(rng.sample(range(2**62, 2**62 + 150), 2))) for _ in range(500)
    ]
    lengths = compute_longest_path_lengths(
        make_df(spark, "earlier LONG, later LONG", edges), edges_per_task
    )
    assert dict(rows(lengths)) == reference_longest_paths(edges)


def test_longest_path_spans_many_blocks(spark):
    edges = list(pairwise(range(400)))
    lengths = compute_longest_path_lengths(
        make_df(spark, "earlier LONG, later LONG", edges), edges_per_task=20
    )
    assert rows(lengths) == [(node, node + 1) for node in range(1, 400)]


def test_deep_dag_with_64_blocks_needs_few_passes_over_edges(spark, monkeypatch):
    rng = Random(0)
    edge_counts = []
    original_sweep = graphs._sweep
    edges = sorted({tuple(sorted(rng.sample(range(1_100), 2))) for _ in range(15_000)})
    monkeypatch.setattr(
        graphs,
        "_sweep",
        lambda df: edge_counts.append(df.count()) or original_sweep(df),
    )
    lengths = compute_longest_path_lengths(
        make_df(spark, "earlier LONG, later LONG", edges), len(edges) // 64 + 1
    )
    expected = reference_longest_paths(edges)
    assert dict(rows(lengths)) == expected and max(expected.values()) > 50
    assert edge_counts[-1] < edge_counts[0] and sum(edge_counts) < 8 * len(edges)


def test_clustering_matches_all_pairs_jaccard_comparison(spark, monkeypatch):
    monkeypatch.setattr(families, "SETS_PER_TILE", 7)
    rng = Random(0)
    token_sets = {
        (db_id, table_id): set(
            rng.choices("abcdefghijklmnopqr", k=rng.randrange(1, 16))
        )
        for db_id in (1, 2)
        for table_id in range(200)
    }
    token_sets |= {
        (3, 1): set("abcdefg"),
        (3, 2): set("abcdefghij"),
        (3, 3): set("abcdefxy"),
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(token_sets, 2)
        if a[0] == b[0]
        and 10 * len(token_sets[a] & token_sets[b])
        >= 7 * len(token_sets[a] | token_sets[b])
    ]
    labels = reference_components(token_sets, similar_pairs)
    sizes = Counter(labels.values())
    layouts = make_df(
        spark,
        LAYOUTS_SCHEMA,
        [(*key, [*tokens, *tokens]) for key, tokens in token_sets.items()],
    )
    assert rows(families.cluster_table_types(layouts)) == [
        (*key, labels[key][1], sizes[labels[key]]) for key in token_sets
    ]


def test_outlier_types_do_not_cause_pair_explosion_in_large_cluster(spark, monkeypatch):
    common_tokens = list("abcdefghij")
    variants = [(1, n, [*common_tokens, f"own {n}"]) for n in range(500)]
    outliers = [(1, -n, [token]) for n, token in enumerate(common_tokens * 2, 1)]
    pair_counts = []

    def spy_connected_components(pairs):
        pair_counts.append(pairs.count())
        return connected_components(pairs)

    monkeypatch.setattr(families, "connected_components", spy_connected_components)
    clusters_df = families.cluster_table_types(
        make_df(spark, LAYOUTS_SCHEMA, variants + outliers)
    )
    assert Counter(rows(clusters_df, "family_size")) == {(500,): 500, (2,): 20}
    assert max(pair_counts) < 10 * len(variants)


@pytest.mark.parametrize("source", ["sample", "odd"])
def test_direct_batch_groups_and_replay_waves_match_reference(
    spark, data_dir, tmp_path, source
):
    use_edge_cases = source == "odd"
    input_dir = (
        write_tables(tmp_path, **make_edge_case_tables(seed=4))
        if use_edge_cases
        else f"{data_dir}/sf0.01"
    )
    ids_by_batch = defaultdict(set)
    sql = f"""SELECT batch_id, t.id FROM ({build_statement("coerce_records")}) r
                LEFT JOIN target_records t ON t.id = r.id AND t.is_open"""
    for batch_id, record_id in rows(run_sql(input_dir, sql)):
        ids_by_batch[batch_id] |= {record_id} - {None}
    edges = [
        (a, b)
        for a, b in combinations(ids_by_batch, 2)
        if ids_by_batch[a] & ids_by_batch[b]
    ]
    groups = reference_components(ids_by_batch, edges)
    waves = reference_longest_paths(edges)
    sizes = Counter(groups.values())
    assert rows(replays.independent_batch_groups(spark, input_dir)) == [
        (batch_id, groups[batch_id], sizes[groups[batch_id]])
        for batch_id in ids_by_batch
    ]
    assert rows(replays.replay_waves(spark, input_dir)) == [
        (batch_id, waves.get(batch_id, 1), len(ids))
        for batch_id, ids in ids_by_batch.items()
    ]
