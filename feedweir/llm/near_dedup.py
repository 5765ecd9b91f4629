"""Near-duplicate detection using SimHash fingerprints and BK-trees for Hamming distance search.

When fingerprints are split into blocks, two that differ in at most r bits match in all but at most
r blocks. Each fingerprint is therefore assigned to one shard per combination of matching blocks,
keyed by their bits, and only those shards are searched. Larger corpora use more blocks and thus
longer keys. Each shard is split into trees of bounded size, even when skewed by near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil, comb
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from feedweir.distributed.graphs import connected_components, find_local_components
from feedweir.distributed.joins import join_lookup
from feedweir.distributed.scratch import materialize
from feedweir.frames import with_columns, alias_aggregates, project
from feedweir.llm.bk_tree import BKTree
from feedweir.llm.fingerprints import FINGERPRINT_BITS, simhash, build_table_masks
from feedweir.llm.rows import DOCUMENT_KEY, select_keyed_documents, select_retained_rows
from feedweir.llm.texts import nondeterministic_arrow_udf

# Approximate maximum number of fingerprints per tree.
TREE_SIZE = 1_024

# Trees are broadcast if their total size is within this threshold, and shuffled otherwise.
BROADCAST_BYTES = 1 << 20

_TREE_BYTES_PER_NODE = 16

# Lowercase only A-Z so that fingerprints do not depend on the Unicode version.
_LOWERCASE_TEXT_SQL = f"""IF(octet_length(text) = length(text), lower(text),
    translate(text, '{ascii_uppercase}', '{ascii_lowercase}'))"""


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row of ``docs``.

    A fingerprint bit is set if it is set in more than half of the text's shingle hashes. Shingles
    have ``shingle_words`` words; a shorter text is one shingle. Documents are linked if their
    fingerprints differ in at most ``radius`` bits, and ``component_id`` is the smallest id in the
    connected component. Null, empty and blank texts have fingerprint 0 and so form one group. A
    group with only null ids has a null ``component_id``. Duplicate input rows are preserved.
    """
    return _assign_groups(docs, shingle_words, radius).selectExpr(
        "doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row, with all columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is retained. Null ids sort last, and ties are broken by a hash of
    the text.
    """
    groups = _assign_groups(docs, shingle_words, radius)
    return select_retained_rows(
        docs, groups, " AND ".join(f"{key} = first.{key}" for key in DOCUMENT_KEY)
    )


def link_fingerprints(
    fingerprints: DataFrame,
    radius: int,
    tree_size: int = TREE_SIZE,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return edges ``a``, ``b`` connecting distinct ``fingerprint`` values within ``radius`` bits.

    Each search emits only a spanning forest of its matches, which preserves connectivity with far
    fewer edges. ``fingerprints`` should already be materialized.
    """
    count = fingerprints.count()
    masks = shard_masks(count, radius, tree_size)
    num_shards = max(1, ceil(2 * count / tree_size))
    shard_ids_sql = ", ".join(
        f"{table * num_shards}L + pmod(xxhash64(fingerprint & {mask}L), {num_shards}L)"
        for table, mask in enumerate(masks)
    )
    sharded = project(
        fingerprints, "fingerprint", shard=f"explode(array({shard_ids_sql}))"
    )
    tree_counts = sharded.groupBy("shard").agg(
        *alias_aggregates(trees=f"ceil(count(*) / {tree_size})")
    )
    members = (
        with_columns(
            join_lookup(sharded, tree_counts, "shard"),
            number="pmod(hash(fingerprint), trees)",
        )
        .groupBy("shard", "number")
        .agg(*alias_aggregates(members="collect_list(fingerprint)"))
    )
    indexed = members.withColumn(
        "tree", nondeterministic_arrow_udf(_build_bk_trees, "binary")("members")
    )
    indexed = materialize(indexed)
    trees = indexed.select("shard", "number", "tree")
    if count * len(masks) * _TREE_BYTES_PER_NODE <= broadcast_bytes:
        trees = broadcast(trees)
    probes = project(
        indexed, "shard", "members", number="explode(sequence(0L, number))"
    )
    searches = probes.repartition("shard", "number").join(trees, ["shard", "number"])
    search_trees = partial(_search_bk_trees, radius)
    return searches.select("members", "tree").mapInArrow(
        search_trees, "a BIGINT, b BIGINT"
    )


def shard_masks(count: int, radius: int, tree_size: int = TREE_SIZE) -> list[int]:
    """Return the shard key bitmasks that minimize expected tree lookups for ``count`` fingerprints.

    Using more blocks replicates each fingerprint to more shards but reduces key collisions.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"The radius must be from 0 to {FINGERPRINT_BITS - 1} bits")

    def estimate_lookups(num_blocks: int) -> float:
        fingerprints_per_key = count / 2 ** (
            FINGERPRINT_BITS * (num_blocks - radius) / num_blocks
        )
        return comb(num_blocks, radius) * (1 + fingerprints_per_key / tree_size / 2)

    return build_table_masks(
        radius, min(range(radius + 1, FINGERPRINT_BITS + 1), key=estimate_lookups)
    )


def _assign_groups(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's keys and fingerprint, with its group representative's keys in ``first``."""
    keys = ["doc_id", *DOCUMENT_KEY]
    weight_sql = "int(term <> '')"
    fingerprinted = materialize(
        simhash(
            select_keyed_documents(docs),
            keys,
            _LOWERCASE_TEXT_SQL,
            shingle_words,
            weight_sql,
        )
    )
    representative_sql = f"min(struct(doc_id IS NULL AS nameless, {', '.join(keys)}))"
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            *alias_aggregates(first=representative_sql)
        )
    )
    components = connected_components(link_fingerprints(distinct, radius))
    labelled = join_lookup(
        distinct, components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    labelled = materialize(
        with_columns(labelled, component="coalesce(component, fingerprint)")
    )
    representatives = labelled.groupBy("component").agg(
        *alias_aggregates(first="min(first)")
    )
    return join_lookup(
        fingerprinted,
        join_lookup(labelled.drop("first"), representatives, "component"),
        "fingerprint",
    )


def _build_bk_trees(members: pa.Array) -> pa.Array:
    trees = (BKTree.build(fingerprints.values.to_numpy()) for fingerprints in members)
    return pa.array([tree.to_bytes() for tree in trees], pa.binary())


def _search_bk_trees(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for probes, tree in zip(batch["members"], batch["tree"]):
            matches_by_level = BKTree.from_bytes(tree.as_py()).search(
                probes.values.to_numpy(), radius
            )
            nodes, roots = find_local_components(np.concatenate(list(matches_by_level)))
            yield pa.record_batch({"a": nodes, "b": roots}).filter(nodes != roots)
