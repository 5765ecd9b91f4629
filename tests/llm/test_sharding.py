"""Tests that shards are balanced and rebalancing keeps data movement low."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from feedweir.llm import reports
from feedweir.llm.sharding import ShardMap, assign_shards, rebalance, write_shards
from tests.llm.samples import (
    to_multiset,
    make_corpus,
    make_edge_case_rows,
    load_sample_rows,
)
from tests.support import rows

SLOT_BYTES = np.random.default_rng(0).lognormal(8, 1, 4_096).astype(np.int64)
INITIAL_SHARD_MAP = rebalance(np.full(4_096, -1), SLOT_BYTES, 24, 0.01)


def imbalance(slot_to_shard: np.ndarray, slot_bytes: np.ndarray) -> float:
    shard_bytes = np.bincount(slot_to_shard, slot_bytes)
    return np.abs(shard_bytes / shard_bytes.mean() - 1).max()


def test_rebalance_is_noop_for_balanced_map():
    assert imbalance(INITIAL_SHARD_MAP, SLOT_BYTES) < 0.001
    assert (
        rebalance(INITIAL_SHARD_MAP, SLOT_BYTES, 24, 0.01) == INITIAL_SHARD_MAP
    ).all()


@pytest.mark.parametrize("shards", [23, 25])
def test_adding_or_removing_shard_moves_about_one_shard_of_data(shards):
    slot_to_shard = rebalance(INITIAL_SHARD_MAP, SLOT_BYTES, shards, 0.01)
    assert (
        set(slot_to_shard) == set(range(shards))
        and imbalance(slot_to_shard, SLOT_BYTES) < 0.02
    )
    assert (
        SLOT_BYTES[slot_to_shard != INITIAL_SHARD_MAP].sum()
        < 1.05 * SLOT_BYTES.sum() / 24
    )


def test_rebalance_moves_slots_only_from_overloaded_shard():
    skewed_bytes = np.where(INITIAL_SHARD_MAP == 3, 2 * SLOT_BYTES, SLOT_BYTES)
    slot_to_shard = rebalance(INITIAL_SHARD_MAP, skewed_bytes, 24, 0.01)
    assert imbalance(slot_to_shard, skewed_bytes) < 0.03 and set(
        INITIAL_SHARD_MAP[slot_to_shard != INITIAL_SHARD_MAP]
    ) == {3}


def test_persisted_shard_map_versions_reproduce_assignments(spark, tmp_path):
    docs = spark.range(2_000).selectExpr(
        "id AS doc_id", "repeat(string(id), id % 9 + 1) AS text"
    )
    shard_map_path = str(tmp_path / "map")
    before = rows(
        assign_shards(docs, 4, shard_map_path, virtual_slots=1_000), "doc_id", "shard"
    )
    after = rows(assign_shards(docs, 5, shard_map_path), "doc_id", "shard")
    assert {new for (_, old), (_, new) in zip(before, after) if old != new} == {4}
    assert (
        rows(
            ShardMap.load(spark, shard_map_path, version=1).route(docs),
            "doc_id",
            "shard",
        )
        == before
    )

    latest_map = ShardMap.load(spark, shard_map_path)
    assert (latest_map.version, latest_map.shards, len(latest_map.owners)) == (
        2,
        5,
        1_000,
    )
    write_shards(docs, latest_map, str(tmp_path / "shards"))
    assert (
        rows(spark.read.parquet(str(tmp_path / "shards")), "doc_id", "shard") == after
    )


def test_duplicates_exceeding_shard_size_are_spread_across_shards(spark):
    text_expr = "IF(id % 3 = 0, 'same', string(id)) AS text"
    docs = spark.range(6_000).selectExpr("id AS doc_id", text_expr)
    shard_bytes = assign_shards(docs, 12).toPandas().groupby("shard")["size"].sum()
    assert len(shard_bytes) == 12 and shard_bytes.max() < 1.01 * shard_bytes.min()


@pytest.mark.parametrize("records", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_rows_get_unique_shard_positions(spark, records):
    docs = make_corpus(spark, records, "size", "shard", "position", "text_hash")
    assignments = assign_shards(docs, 3).toArrow()
    texts = [(doc_id, (text or "").encode()) for doc_id, text in records]
    expected = [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts]
    assert to_multiset(assignments, "doc_id", "size", "text_crc32") == to_multiset(
        expected
    )
    assert len(to_multiset(assignments, "shard", "position")) == len(records)


def test_shard_assignment_report_is_balanced_and_colocates_duplicates(spark, data_dir):
    result = reports.shard_assignment(spark, f"{data_dir}/sf0.01").toPandas()
    result["text"] = result.doc_id.map(dict(load_sample_rows(data_dir, "sf0.01")))
    shard_bytes = result.groupby("shard")["size"].sum()
    assert (
        list(shard_bytes.index) == list(range(24))
        and shard_bytes.max() < 1.01 * shard_bytes.min()
    )
    assert all(
        sorted(s.slot) == list(range(len(s))) for _, s in result.groupby("shard")
    )
    assert result.groupby("text").shard.nunique().max() == 1
    assert set(result.law) == {"bytes"} and result.grown_shard.isna().all()
