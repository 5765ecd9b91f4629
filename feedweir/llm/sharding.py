"""Size-balanced sharding using fixed virtual slots and a versioned slot-to-shard map.

A record's slot never depends on the number of shards, so rebalancing or adding a shard only updates
the map and moves the records of the few reassigned slots.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from feedweir.distributed.scratch import materialize, new_scratch_path
from feedweir.frames import with_columns, alias_aggregates, project
from feedweir.llm.rows import TEXT_SQL, add_group_row_number
from feedweir.llm.storage import VersionLog

VIRTUAL_SLOTS = 8_192

# Bytes added to each record's text size to account for its id.
RECORD_OVERHEAD = 8

_TEXT_HASH_SQL = f"xxhash64({TEXT_SQL})"


@dataclass(frozen=True)
class ShardMap:
    """One version of the shard map: virtual slot ``i`` is assigned to shard ``owners[i]``.

    Records are hashed by text, which co-locates duplicates in one shard. ``scattered`` lists the
    text hashes with more duplicates than a shard can hold; these are salted with the document id.
    """

    version: int
    shards: int
    owners: Sequence[int]
    scattered: Sequence[int] = ()

    @classmethod
    def load(
        cls, spark: SparkSession, root: str, version: int | None = None
    ) -> ShardMap | None:
        """Load ``version`` (default: latest) from ``root``, or ``None`` if there is no latest."""
        log = VersionLog(spark, root)
        version = version or log.latest()
        return cls(**log.read(version)) if version else None

    def route(self, docs: DataFrame, text_hash: str = _TEXT_HASH_SQL) -> DataFrame:
        """Add ``virtual_slot`` and ``shard``, replacing existing columns with those names."""
        slot_sql = _virtual_slot(text_hash, len(self.owners), self.scattered)
        owners_sql = f"from_json('{list(self.owners)}', 'array<int>')"
        return with_columns(
            docs, virtual_slot=slot_sql, shard=f"{owners_sql}[{slot_sql}]"
        )


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    root: str | None = None,
    virtual_slots: int = VIRTUAL_SLOTS,
    tolerance: float = 0.01,
) -> DataFrame:
    """Assign ``docs`` to ``num_shards`` size-balanced shards and commit a new map version to ``root``.

    An existing map in ``root`` is updated and keeps its number of ``virtual_slots``: slots are not
    reassigned unless their shard was removed or is more than ``tolerance`` above the mean size.
    Without a ``root``, the map is temporary.

    Returns one row per input row: ``doc_id``, ``size`` (text bytes plus 8, counting null text as
    empty), ``text_crc32``, ``virtual_slot``, ``shard`` and ``position`` (zero-based row number
    within the shard). Duplicate rows get consecutive positions.
    """
    if not 1 <= num_shards <= virtual_slots:
        raise ValueError(
            "There must be at least one shard, and a virtual slot for each"
        )
    spark = docs.sparkSession
    root = root or new_scratch_path(spark)
    old_map = ShardMap.load(spark, root) or ShardMap(0, 0, [-1] * virtual_slots)
    records = materialize(
        project(
            docs,
            doc_id="bigint(doc_id)",
            size=f"octet_length({TEXT_SQL}) + {RECORD_OVERHEAD}L",
            text_crc32=f"crc32({TEXT_SQL})",
            text_hash=_TEXT_HASH_SQL,
        )
    )
    hot_keys = sorted(
        {*old_map.scattered, *_find_oversized_text_hashes(records, num_shards)}
    )
    slot_sql = _virtual_slot("text_hash", len(old_map.owners), hot_keys)
    sizes = dict(
        project(records, "size", slot=slot_sql).groupBy("slot").sum("size").collect()
    )
    slot_bytes = np.array(
        [sizes.get(slot_id, 0) for slot_id in range(len(old_map.owners))]
    )
    owners = rebalance(np.array(old_map.owners), slot_bytes, num_shards, tolerance)
    new_map = ShardMap(old_map.version + 1, num_shards, owners.tolist(), hot_keys)
    VersionLog(spark, root).commit(new_map.version, asdict(new_map))
    return add_group_row_number(
        new_map.route(records, "text_hash").drop("text_hash"), "shard", "position"
    )


def rebalance(
    owners: np.ndarray, slot_bytes: np.ndarray, num_shards: int, tolerance: float
) -> np.ndarray:
    """Return updated slot ``owners`` that balance shard sizes with little data movement.

    Unassigned slots go to the least-loaded shard, largest first. Slots then move from overloaded
    shards to the least-loaded one, if the source stays at or above the mean and the target has room.
    """
    owners = np.where(owners < num_shards, owners, -1)
    mean = slot_bytes.sum() / num_shards
    nonempty_slots = np.argsort(-slot_bytes, kind="stable")[
        : np.count_nonzero(slot_bytes)
    ]
    loads = _assign_slots_greedily(
        owners, nonempty_slots[owners[nonempty_slots] < 0], slot_bytes, num_shards
    )
    # Ignore the tolerance if a shard is empty, so that even shards with a small surplus help fill it.
    is_overloaded = loads > mean * (1 + (tolerance if loads.all() else 0))
    for slot in nonempty_slots[is_overloaded[owners[nonempty_slots]]]:
        size = slot_bytes[slot]
        source = owners[slot]
        target = loads.argmin()
        if size <= min(loads[source] - mean, mean * (1 + tolerance) - loads[target]):
            loads[source] -= size
            loads[target] += size
            owners[slot] = target
    # Use empty slots to balance the slot count per shard, so that future records spread evenly too.
    _assign_slots_greedily(
        owners, np.flatnonzero(owners < 0), np.ones_like(slot_bytes), num_shards
    )
    return owners


def write_shards(docs: DataFrame, shard_map: ShardMap, path: str) -> None:
    """Write ``docs`` to a new Parquet table partitioned by shard. Many tasks can write one shard."""
    shard_map.route(docs).hint("rebalance", "shard").write.partitionBy("shard").parquet(
        path
    )


def _assign_slots_greedily(
    owners: np.ndarray, slots: np.ndarray, weights: np.ndarray, num_shards: int
) -> np.ndarray:
    """Assign each slot to the least-loaded shard, updating ``owners``, and return the shard loads."""
    loads = np.bincount(owners + 1, weights, num_shards + 1)[1:]
    for slot in slots:
        owners[slot] = loads.argmin()
        loads[owners[slot]] += weights[slot]
    return loads


def _find_oversized_text_hashes(records: DataFrame, num_shards: int) -> list[int]:
    """Return the text hashes (fewer than ``num_shards``) whose duplicates exceed the mean shard size."""
    total_bytes = records.selectExpr("sum(size)").first()[0] or 0
    groups = records.groupBy("text_hash").agg(
        *alias_aggregates(size="sum(size)", copies="count(*)")
    )
    oversized = groups.filter(f"copies > 1 AND size * {num_shards} > {total_bytes}")
    return [row.text_hash for row in oversized.collect()]


def _virtual_slot(text_hash: str, num_slots: int, hot_keys: Sequence[int]) -> str:
    key = text_hash
    if hot_keys:
        hot_keys_sql = ", ".join(f"{value}L" for value in hot_keys)
        key = f"IF({text_hash} IN ({hot_keys_sql}), xxhash64({text_hash}, bigint(doc_id)), {text_hash})"
    return f"int(pmod({key}, {num_slots}))"
