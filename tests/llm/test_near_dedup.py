"""Tests that BK-tree search and near-duplicate grouping match an all-pairs comparison."""

from __future__ import annotations

import numpy as np
import pytest

from feedweir.distributed.graphs import find_local_components
from feedweir.llm import bk_tree, near_dedup, reports
from feedweir.llm.bk_tree import BKTree
from feedweir.llm.fingerprints import build_block_masks
from feedweir.llm.near_dedup import (
    TREE_SIZE,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
    shard_masks,
)
from tests.llm import brute_force
from tests.llm.brute_force import make_clustered_fingerprints, hamming_distance
from tests.llm.samples import (
    Row,
    to_multiset,
    make_corpus,
    make_edge_case_rows,
    prose,
    load_sample_rows,
)
from tests.support import make_df, rows


def brute_force_near_duplicates(records: list[Row]) -> list[tuple]:
    """Return the expected (doc_id, fingerprint, component) for each document."""
    lowercase_texts = ((text or "").encode().lower().decode() for _, text in records)
    fingerprints = [
        brute_force.simhash(text, 3, lambda _: 1) for text in lowercase_texts
    ]
    docs = [
        (doc_id, fingerprint) for (doc_id, _), fingerprint in zip(records, fingerprints)
    ]
    groups = brute_force.find_connected_components(fingerprints, 2)
    return [
        (
            doc_id,
            fingerprint,
            min(
                (i for i, f in docs if f in groups[fingerprint] and i is not None),
                default=None,
            ),
        )
        for doc_id, fingerprint in docs
    ]


@pytest.mark.parametrize("radius", [0, 2, 5, 64])
def test_bk_tree_returns_exactly_the_values_within_radius(radius):
    values = [*make_clustered_fingerprints(seed=1, centres=5, members=40), 0, -1]
    tree = BKTree.from_bytes(BKTree.build(np.array(values[::2])).to_bytes())
    actual = np.concatenate(list(tree.search(np.array(values), radius)))
    expected = [
        (a, b) for a in values for b in values[::2] if hamming_distance(a, b) <= radius
    ]
    assert to_multiset(actual.tolist()) == to_multiset(expected)


def test_bk_tree_search_prunes_most_nodes(monkeypatch):
    values = np.random.default_rng(0).integers(-(2**63), 2**63, 2_000)
    tree = BKTree.build(values)
    visit_counts = []
    hamming = bk_tree.hamming
    monkeypatch.setattr(
        bk_tree, "hamming", lambda a, b: visit_counts.append(len(a)) or hamming(a, b)
    )
    assert sum(map(len, tree.search(values, 2))) == len(values)
    assert sum(visit_counts) < len(values) ** 2 / 10


@pytest.mark.parametrize(("tree_size", "broadcast_bytes"), [(1_024, 1 << 20), (9, 0)])
def test_connected_components_match_brute_force(
    spark, set_conf, tree_size, broadcast_bytes
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    values = make_clustered_fingerprints(seed=2, centres=3, members=120)
    df = make_df(spark, "fingerprint BIGINT", [(value,) for value in values])
    edges = rows(link_fingerprints(df, 2, tree_size, broadcast_bytes))
    component_ids = dict(
        zip(*(array.tolist() for array in find_local_components(np.array(edges))))
    )
    groups = brute_force.find_connected_components(values, 2)
    assert component_ids == {
        value: min(group) for value, group in groups.items() if len(group) > 1
    }


def test_shard_keys_widen_with_corpus_size_to_bound_lookups():
    assert shard_masks(0, 2) == shard_masks(10**9, 2) == build_block_masks(3)
    for corpus_size in (10**10, 10**11, 10**12):
        key_bits = [(mask % 2**64).bit_count() for mask in shard_masks(corpus_size, 2)]
        assert len(key_bits) == 6 and corpus_size / 2 ** min(key_bits) < TREE_SIZE


@pytest.mark.parametrize("radius", [2, 3])
def test_large_corpus_shard_keys_preserve_connected_components(
    spark, monkeypatch, radius
):
    monkeypatch.setattr(
        near_dedup, "shard_masks", lambda *_: shard_masks(10**12, radius)
    )
    values = make_clustered_fingerprints(seed=3, centres=3, members=120)
    df = make_df(spark, "fingerprint BIGINT", [(value,) for value in values])
    edges = rows(link_fingerprints(df, radius, tree_size=40))
    component_ids = dict(
        zip(*(array.tolist() for array in find_local_components(np.array(edges))))
    )
    groups = brute_force.find_connected_components(values, radius)
    assert component_ids == {
        value: min(group) for value, group in groups.items() if len(group) > 1
    }


def test_groups_and_drops_near_duplicates_with_edge_case_rows(spark):
    text = prose(30, 3_000)
    records = [
        *make_edge_case_rows(),
        (31, text),
        (30, text + " appended"),
        (32, text.encode().upper().decode().replace(" ", "\t\n")),
        (33, "ÉA ÑU"),
        (34, "éa ñu"),
        (35, "Éa Ñu"),
    ]
    conflicting_cols = (
        "fingerprint",
        "first",
        "component",
        "doc",
        "variant",
        "whole",
        "tie",
    )
    docs = make_corpus(spark, records, *conflicting_cols)
    expected = brute_force_near_duplicates(records)
    assert [component for *_, component in expected[-6:]] == [30, 30, 30, 33, 34, 33]
    assert to_multiset(find_near_duplicate_groups(docs)) == to_multiset(expected)

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected_ids = [1, 2, 5, 6, 6, None, 8, -9, 2**62, 30, 33, 34]
    assert to_multiset(deduped_df, "doc_id", *conflicting_cols) == to_multiset(
        (doc_id, *conflicting_cols) for doc_id in expected_ids
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_corpus(spark, [])).isEmpty()


def test_near_copies_report_matches_brute_force(spark, data_dir):
    expected = [
        (i, f"{f % 2**64:016x}", c)
        for i, f, c in brute_force_near_duplicates(load_sample_rows(data_dir))
    ]
    assert to_multiset(
        reports.near_copies(spark, f"{data_dir}/sf0.001")
    ) == to_multiset(expected)
