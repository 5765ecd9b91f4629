"""An output directory with atomic multi-table commits.

Every write goes to a new subdirectory, ``<root>/<table>/<run>``. Once all tables of a run are
written, a numbered manifest in ``<root>/_commits`` lists the subdirectories that make up each table.
Readers use the latest commit, so a partial run is never visible and earlier output is never modified.
Only one job at a time may write to an output directory.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedweir.distributed.joins import join_lookup
from feedweir.distributed.scratch import new_shared_path
from feedweir.filesystem import FileSystem
from feedweir.frames import with_columns, alias_aggregates
from feedweir.session import run_concurrently

logger = logging.getLogger(__name__)

# A table's newest parts are compacted when a write would exceed this many parts.
MAX_PARTS = 8

# Bucket ids are taken modulo this value, which limits the number of subdirectories per part.
MAX_BUCKETS = 4_096

_VERSION = "_version"
_BUCKET = "_shelf"


@dataclass(frozen=True)
class TableChange:
    """Rows to write to a table, and how to combine them with its existing rows.

    By default the table is overwritten. With ``append`` the rows are appended, and with ``keys``
    they are upserted. Rows that fail the ``visible`` predicate are hidden from readers, so they
    act as tombstones for their keys.

    ``shelf`` is an integer expression that buckets rows into subdirectories, so readers can prune
    the buckets they don't need. If ``keys`` is set, it must depend only on the key columns. Appends
    and upserts reuse the table's original bucket expression.
    """

    rows: DataFrame
    append: bool = False
    keys: Sequence[str] = ()
    visible: str | None = None
    partition_by: Sequence[str] = ()
    format: str = "parquet"
    shelf: str | None = None


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: the paths of its parts, relative to the root, and how to read them.

    ``weights`` holds the number of changes compacted into each part.
    """

    parts: list[str]
    schema: dict | None = None
    keys: Sequence[str] = ()
    visible: str | None = None
    format: str | None = None
    shelf: str | None = None
    weights: Sequence[int] = ()


@dataclass(frozen=True)
class Commit:
    """A numbered snapshot of the tables in an output directory."""

    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)


class OutputStore:
    """Reads and writes tables in ``root``, by default a new directory under the shared root."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_shared_path(spark, "output")
        self._files = FileSystem(spark, self.root)
        self._known = Commit()

    def latest(self) -> Commit:
        """Return the latest commit. Numbers are contiguous, so no directory listing is needed."""

        def is_missing(number: int) -> bool:
            return not self._files.exists(self._commit_path(number))

        cached_number, step = self._known.number, 1
        while not is_missing(cached_number + step):
            step *= 2
        if step > 1:
            latest_number = cached_number + bisect_left(
                range(cached_number + 1, cached_number + step), True, key=is_missing
            )
            manifest = json.loads(
                self._files.read_text(self._commit_path(latest_number))
            )
            tables = {
                name: StoredTable(**table) for name, table in manifest["tables"].items()
            }
            self._known = Commit(latest_number, tables)
        return self._known

    def has(self, name: str) -> bool:
        """Return whether table ``name`` has been published."""
        return name in self.latest().tables

    def locations(self, name: str) -> list[str]:
        """The folders that make up table ``name``; none if it was never written."""
        table = self.latest().tables.get(name)
        return [f"{self.root}/{part}" for part in table.parts] if table else []

    def changes(self, name: str) -> int:
        """Return the number of writes to table ``name``, counting from its last overwrite."""
        table = self.latest().tables.get(name)
        return sum(_get_part_weights(table)) if table else 0

    def read(self, name: str, beside: DataFrame | None = None) -> DataFrame:
        """Read the committed rows of table ``name``.

        If ``beside`` is given, only the buckets that its rows map to are scanned.
        """
        table = self.latest().tables.get(name)
        if table is None or table.schema is None:
            raise KeyError(f"{self.root} has no table {name!r}")
        paths = self.locations(name)
        if table.shelf and beside is not None:
            bucket_ids = (
                beside.selectExpr(_bucket_id_expr(table.shelf)).distinct().collect()
            )
            bucket_paths = (
                f"{part}/{_BUCKET}={bucket_id}"
                for part in paths
                for (bucket_id,) in bucket_ids
            )
            paths = list(filter(self._files.exists, bucket_paths))
        df = self._load(table, paths)
        if table.keys and len(table.parts) > 1:
            df = _filter_latest_versions(df, table.keys)
        if table.visible:
            df = df.filter(table.visible)
        return df.drop(_VERSION) if table.keys else df

    def publish(self, changes: Mapping[str, DataFrame | TableChange | None]) -> None:
        """Write the given tables concurrently, then commit them atomically.

        A plain DataFrame overwrites its table and ``None`` removes it from the manifest. Other
        tables are unchanged.
        """
        base_commit = self.latest()
        run = _new_run_id(base_commit)
        writes = {
            name: partial(self._write, base_commit, run, name, change)
            for name, change in changes.items()
            if change is not None
        }
        tables = {
            name: table
            for name, table in base_commit.tables.items()
            if name not in changes
        }
        tables.update(
            zip(writes, run_concurrently(self.spark, *writes.values()), strict=True)
        )
        self._commit(Commit(base_commit.number + 1, tables))

    def save(self, name: str, change: DataFrame | TableChange) -> DataFrame:
        """Publish one table and read it back."""
        self.publish({name: change})
        return self.read(name)

    def save_files(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` with a new directory path, publish its output, and return the path."""
        base_commit = self.latest()
        run = _new_run_id(base_commit)
        write_fn(f"{self.root}/{name}/{run}")
        self._commit(
            Commit(
                base_commit.number + 1,
                {**base_commit.tables, name: StoredTable([f"{name}/{run}"])},
            )
        )
        return f"{self.root}/{name}/{run}"

    def _load(self, table: StoredTable, paths: list[str]) -> DataFrame:
        return self.spark.read.load(
            paths,
            format=table.format,
            schema=StructType.fromJson(table.schema),
            recursiveFileLookup=bool(table.shelf),
        )

    def _write(
        self, base_commit: Commit, run: str, name: str, change: DataFrame | TableChange
    ) -> StoredTable:
        change = change if isinstance(change, TableChange) else TableChange(change)
        df, keys = change.rows, list(change.keys)
        is_incremental = name in base_commit.tables and (change.append or keys)
        base_table = (
            base_commit.tables[name]
            if is_incremental
            else StoredTable([], shelf=change.shelf)
        )
        if keys:
            df = with_columns(df, **{_VERSION: f"{base_commit.number + 1}L"})
        schema = df.schema.jsonValue()
        weights = _plan_compaction(_get_part_weights(base_table))
        retained_parts = base_table.parts[: len(weights) - 1]
        parts_to_compact = base_table.parts[len(weights) - 1 :]
        if parts_to_compact:
            df = df.unionByName(
                self._load(
                    base_table, [f"{self.root}/{part}" for part in parts_to_compact]
                )
            )
            df = _filter_latest_versions(df, keys) if keys else df
        if parts_to_compact and change.visible and not retained_parts:
            df = df.filter(change.visible)
        partition_by = change.partition_by or None
        if base_table.shelf:
            df = with_columns(df, **{_BUCKET: _bucket_id_expr(base_table.shelf)}).hint(
                "rebalance", _BUCKET
            )
            partition_by = [_BUCKET]
        parts = [*retained_parts, f"{name}/{run}"]
        df.write.save(
            f"{self.root}/{parts[-1]}", format=change.format, partitionBy=partition_by
        )
        return StoredTable(
            parts,
            schema,
            keys,
            change.visible,
            change.format,
            base_table.shelf,
            weights,
        )

    def _commit(self, commit: Commit) -> None:
        temp_path = f"{self.root}/_commits/{uuid.uuid4().hex}.draft"
        self._files.write_text(temp_path, json.dumps(asdict(commit)))
        self._files.rename(temp_path, self._commit_path(commit.number))
        self._known = commit
        logger.info(
            "Commit %d in %s has %s", commit.number, self.root, ", ".join(commit.tables)
        )

    def _commit_path(self, number: int) -> str:
        return f"{self.root}/_commits/{number:08d}.json"


def _new_run_id(base_commit: Commit) -> str:
    return f"{base_commit.number + 1:08d}-{uuid.uuid4().hex[:12]}"


def _get_part_weights(table: StoredTable) -> list[int]:
    return list(table.weights or [1] * len(table.parts))


def _plan_compaction(weights: Sequence[int]) -> list[int]:
    """Return the weights of a table's parts after one more write.

    At ``MAX_PARTS``, the write is merged with the newest part, then with each preceding part whose
    weight does not exceed the merged total. High-weight old parts are thus rarely rewritten, which
    keeps write amplification low.
    """
    retained, merged_weight = list(weights), 1
    while len(retained) >= MAX_PARTS or (
        merged_weight > 1 and retained and retained[-1] <= merged_weight
    ):
        merged_weight += retained.pop()
    return [*retained, merged_weight]


def _filter_latest_versions(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    latest_versions = rows.groupBy(*keys).agg(
        *alias_aggregates(**{_VERSION: f"max({_VERSION})"})
    )
    return join_lookup(rows, latest_versions, [*keys, _VERSION], "semi").select(
        rows.columns
    )


def _bucket_id_expr(shelf: str) -> str:
    return f"pmod(coalesce({shelf}, 0), {MAX_BUCKETS})"
