"""A persistent, leveled index of sparse suffix arrays, maintained with the logarithmic method.

Every window of ``min_match`` bytes selects one suffix that starts inside it, its minimizer, based
only on the window's own bytes. Identical windows therefore select suffixes with the same
``depth``-byte prefix, so only the minimizers need indexing: about one suffix in eighty by default.
A suffix's *passage* is the text covered by the windows that selected it.

Each new batch gets its own suffix array, which is merge-joined against every level of the index.
Levels with the same number of batches are then compacted, like the carries of a binary counter
(Bentley and Saxe, 1980). After n batches there are at most log2(n) + 1 levels, and each suffix has
been rewritten at most log2(n) times. Sorting, joining and compaction run in a single pass over
each bucket, so a batch costs one shuffle and writes only its destination level.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedweir.filesystem import FileSystem
from feedweir.frames import with_columns, project, union_by_name
from feedweir.llm.rows import DOCUMENT_KEY, TEXT_SQL
from feedweir.llm.storage import SortedRuns, VersionLog
from feedweir.llm.texts import TextArray, lengths_to_offsets
from feedweir.session import get_shuffle_partitions

# Document key. `variant` only has to distinguish texts that share an id, so 32 bits are enough.
OWNER_KEY = {"doc": DOCUMENT_KEY["doc"], "variant": f"hash({TEXT_SQL})"}

# A suffix's location: the run of `windows` consecutive windows from `start` that selected it. The
# suffix begins `lead` bytes into the first window.
_LOCATION_COLUMNS = ("doc", "variant", "start", "windows", "lead")
_LOCATION_DDL = "doc BIGINT, variant INT, start INT, windows INT, lead INT"
_LEVEL_DDL = f"prefix BINARY, copies BIGINT, {_LOCATION_DDL}"

# Suffixes are hashed by multiplying their first eight bytes by this odd constant,
# 2^64 / golden ratio (Fibonacci hashing).
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Minimizers are computed in blocks of windows that fit in the CPU cache.
_BLOCK_SIZE = 1 << 15

# Duplicate prefixes are pre-aggregated in chunks of this many suffixes before the shuffle.
_NEIGHBOURS = 16_384


class SuffixIndex:
    """A suffix index stored in the directory ``root``, which the first :meth:`add` creates.

    Each suffix array is a table sorted by ``depth``-byte prefix within each of ``buckets`` buckets.
    Suffixes with the same prefix share one entry, so even a very common passage takes one row.
    An existing index keeps the settings it was created with. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        min_match: int = 200,
        depth: int = 32,
        buckets: int | None = None,
    ):
        self._spark, self._root = spark, root
        self._log = VersionLog(spark, root)
        self._version = self._log.latest()
        self._state = {
            "min_match": min_match,
            "depth": min(depth, min_match),
            "buckets": buckets or get_shuffle_partitions(spark),
            "levels": [],
            "matches": {},
        } | (self._log.read(self._version) if self._version else {})
        self.min_match, self.depth = self._state["min_match"], self._state["depth"]
        if self.depth < 8:
            raise ValueError("Suffixes must be compared by at least 8 bytes")
        self._arrays = SortedRuns(
            spark, root, _LEVEL_DDL, "prefix", self._state["buckets"]
        )
        self._written: set[str] = set()

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest and largest first."""
        return [size for _, size in self._state["levels"]]

    def add(self, batch_name: str, docs_df: DataFrame) -> None:
        """Index a batch and record its matches, unless ``batch_name`` is already indexed.

        The commit is atomic, so an interrupted run can safely be retried.
        """
        if batch_name in self._state["matches"]:
            return
        levels = list(self._state["levels"])
        levels_to_merge = []
        while levels and levels[-1][1] == 2 ** len(levels_to_merge):
            levels_to_merge.append(levels.pop()[0])

        generate_suffixes = partial(_generate_suffix_rows, self.min_match, self.depth)
        # Sort deterministically so that a retried task pre-aggregates the same chunks.
        texts_df = project(docs_df, **OWNER_KEY, text=TEXT_SQL).sortWithinPartitions(
            *OWNER_KEY
        )
        suffixes_df = texts_df.mapInArrow(generate_suffixes, _LEVEL_DDL)
        # Spark loses the bucketing after a full outer join, so use it only for the largest level.
        if levels_to_merge[:-1]:
            suffixes_df = union_by_name(
                suffixes_df, self._arrays.read_all(levels_to_merge[:-1])
            )
        entries_df = self._build(suffixes_df)
        for level, _ in levels:
            entries_df = self._merge_scan(entries_df, level, "left").drop("old")
        if levels_to_merge:
            entries_df = self._merge(entries_df, levels_to_merge[-1])

        array_name, matches_name = self._write(entries_df)
        levels.append((array_name, 2 ** len(levels_to_merge)))
        self._commit(levels, self._state["matches"] | {batch_name: matches_name})

    def matches(self) -> DataFrame:
        """Return every indexed suffix that shares its prefix with another. May contain duplicates.

        Rows with a null ``lead`` are runs of windows that are already known to be repeated.
        """
        paths = [f"{self._root}/{subdir}" for subdir in self._state["matches"].values()]
        return self._spark.read.schema(_LOCATION_DDL).parquet(*paths)

    def _build(self, suffixes_df: DataFrame) -> DataFrame:
        """Sort suffixes into a suffix array, with each prefix's ``entry`` on its ``rank`` 1 row.

        Suffixes that share a prefix need no location in the entry, as each is listed in its own
        row's ``found``. Rows with a null prefix are distributed by a hash of their location and do
        not contribute to the counts.
        """
        location_cols = ", ".join(_LOCATION_COLUMNS)
        salted_df = with_columns(
            suffixes_df,
            prefix=f"coalesce(prefix, unhex(hex(xxhash64({location_cols}))))",
        )
        window_spec = "PARTITION BY prefix ORDER BY copies DESC"
        window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        ranked_df = with_columns(
            salted_df.repartition(self._arrays.buckets, "prefix"),
            total=f"sum(copies) OVER ({window_spec} {window_frame})",
            rank=f"row_number() OVER ({window_spec})",
        )
        location_expr = f"struct({location_cols})"
        return project(
            ranked_df,
            "prefix",
            "rank",
            entry=f"IF(rank = 1 AND total > 0, struct(total AS copies, {location_expr} AS place), NULL)",
            found=f"array(IF(copies = 0 OR copies = 1 AND total > 1, {location_expr}, NULL))",
        )

    def _merge_scan(self, entries_df: DataFrame, level: str, how: str) -> DataFrame:
        """Merge-join a level's entries as ``old`` and add both sides of new matches to ``found``."""
        entry_expr = f"struct(copies, struct({', '.join(_LOCATION_COLUMNS)}) AS place)"
        level_df = project(self._arrays.read(level), "prefix", old=entry_expr)
        match_locations = "IF(entry.copies = 1, entry.place, NULL), IF(old.copies = 1, old.place, NULL)"
        found_expr = f"IF(entry IS NULL OR old IS NULL, found, concat(found, array({match_locations})))"
        return with_columns(
            entries_df.join(level_df.hint("merge"), "prefix", how), found=found_expr
        )

    def _merge(self, entries_df: DataFrame, level: str) -> DataFrame:
        """Full outer join a level, recording new matches and merging in its entries."""
        combined_expr = "struct(entry.copies + old.copies AS copies, old.place)"
        entry_expr = f"""CASE WHEN rank > 1 THEN NULL
            WHEN entry IS NULL OR old IS NULL THEN coalesce(entry, old) ELSE {combined_expr} END"""
        return with_columns(
            self._merge_scan(entries_df, level, "full"), entry=entry_expr
        )

    def _write(self, entries_df: DataFrame) -> tuple[str, str]:
        """Write the suffix array and its matches, and return the names of both outputs."""
        exploded_df = entries_df.selectExpr(
            "*", "posexplode(concat(array(entry.place), nvl(found, array())))"
        )
        location_exprs = {
            name: f"IF(pos > 0 OR entry.copies = 1, col.{name}, NULL)"
            for name in _LOCATION_COLUMNS
        }
        output_df = project(
            exploded_df.filter("col IS NOT NULL"),
            prefix="IF(pos = 0, prefix, NULL)",
            copies="IF(pos = 0, entry.copies, NULL)",
            **location_exprs,
        )
        array_name, matches_name = self._arrays.write_split(output_df)
        self._written.add(array_name)
        return array_name, matches_name

    def _commit(self, levels: list[tuple[str, int]], matches: dict[str, str]) -> None:
        """Commit a new state and delete any arrays written by this instance that it supersedes."""
        state = self._state | {"levels": levels, "matches": matches}
        self._log.commit(self._version + 1, state)
        self._version, self._state = self._version + 1, state
        for name in self._written - {level for level, _ in levels}:
            FileSystem(self._spark, self._root).remove(self._arrays.location(name))
            self._written.remove(name)


def select_minimizers(
    texts: TextArray, min_match: int, depth: int
) -> tuple[np.ndarray, ...]:
    """Return the start, length and minimizer position of each run of windows sharing a minimizer.

    A window's minimizer is the suffix with the lowest hash among those with ``depth`` bytes inside
    the window. Ties go to the leftmost. Positions are offsets into ``texts.data``.
    """
    num_windows = len(texts.data) - min_match + 1
    num_candidates = min_match - depth + 1
    if num_windows <= 0:
        return (np.empty(0, np.int64),) * 3
    prefixes = np.ndarray(len(texts.data) - 7, "<u8", texts.data, strides=(1,))
    minimizers = np.empty(num_windows, np.uint32)
    for block_start in range(0, num_windows, _BLOCK_SIZE):
        block_end = min(block_start + _BLOCK_SIZE, num_windows) + num_candidates - 1
        min_keys = prefixes[block_start:block_end] * _HASH_MULTIPLIER >> 32 << 32
        min_keys |= np.arange(block_start, block_end, dtype=np.uint64)
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            width = width + step
        minimizers[block_start : block_start + _BLOCK_SIZE] = min_keys.astype(np.uint32)

    is_run_start = np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
    is_run_start[texts.offsets[texts.offsets < num_windows]] = True
    starts = np.flatnonzero(is_run_start)
    max_lengths = texts.offsets[texts.owners(starts) + 1] - min_match + 1 - starts
    lengths = np.minimum(np.diff(starts, append=num_windows), max_lengths)
    return (
        starts[lengths > 0],
        lengths[lengths > 0],
        minimizers[starts[lengths > 0]].astype(np.int64),
    )


def _generate_suffix_rows(
    min_match: int, depth: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first_row, texts in TextArray.of(batch["text"]).slices():
            doc_keys = batch.select(list(OWNER_KEY)).slice(first_row)
            runs = np.array(select_minimizers(texts, min_match, depth))
            for start in range(0, runs.shape[1], _NEIGHBOURS):
                chunk = runs[:, start : start + _NEIGHBOURS]
                yield from _aggregate_local_prefixes(
                    texts, doc_keys, chunk, min_match, depth
                )


def _aggregate_local_prefixes(
    texts: TextArray,
    doc_keys: pa.RecordBatch,
    runs: np.ndarray,
    min_match: int,
    depth: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one entry per distinct prefix in ``runs``, followed by the matches within ``runs``.

    Match rows have a null prefix and zero copies. They hold one suffix per distinct passage with a
    duplicate prefix, and the spans of repeated passages. Without this pre-aggregation, periodic
    text would bloat the index with one suffix per period, and common phrases would skew buckets.
    """

    def build_batch(
        starts: np.ndarray, window_counts: np.ndarray, **overrides: pa.Array
    ) -> pa.RecordBatch:
        doc_indices = texts.owners(starts)
        nulls = pa.nulls(len(starts))
        columns = {
            "prefix": overrides.get("prefix", nulls).cast(pa.binary()),
            "copies": overrides.get("copies", np.zeros(len(starts), np.int64)),
            **{name: doc_keys[name].take(doc_indices) for name in OWNER_KEY},
            "start": (starts - texts.offsets[doc_indices]).astype(np.int32),
            "windows": window_counts.astype(np.int32),
            "lead": overrides.get("lead", nulls).cast(pa.int32()),
        }
        return pa.record_batch(columns)

    prefixes = texts.grams(runs[2], depth).to_arrow().dictionary_encode()
    _, first_indices, prefix_counts = np.unique(
        prefixes.indices, return_index=True, return_counts=True
    )
    starts, window_counts, suffixes = runs[:, first_indices]
    suffix_offsets = pa.array(suffixes - starts)
    yield build_batch(
        starts,
        window_counts,
        prefix=prefixes.dictionary,
        copies=pa.array(prefix_counts),
        lead=suffix_offsets,
    )

    starts, window_counts, suffixes = matched_runs = runs[
        :, prefix_counts[prefixes.indices] > 1
    ]
    passage_ids = texts.excerpts(starts, window_counts + min_match - 1).numbers()
    _, first_indices, passage_counts = np.unique(
        passage_ids, return_index=True, return_counts=True
    )
    yield build_batch(
        starts[first_indices],
        window_counts[first_indices],
        lead=pa.array((suffixes - starts)[first_indices]),
    )
    starts, window_counts = matched_runs[:2, passage_counts[passage_ids] > 1]
    span_indices = np.flatnonzero(starts != np.append(-1, starts + window_counts)[:-1])
    yield build_batch(
        starts[span_indices],
        np.diff(
            lengths_to_offsets(window_counts)[
                np.append(span_indices, len(window_counts))
            ]
        ),
    )
