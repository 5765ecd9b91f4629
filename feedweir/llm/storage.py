"""Storage for the persistent indexes: versioned manifests and bucketed, sorted tables."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedweir.filesystem import FileSystem
from feedweir.session import get_shuffle_partitions

# High-cardinality data gains little from dictionary encoding or higher compression levels.
_HIGH_CARDINALITY_WRITE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.compression.codec.zstd.level": 1,
}


class VersionLog:
    """Immutable JSON manifests in ``<root>/versions``, numbered from 1."""

    def __init__(self, spark: SparkSession, root: str):
        self._folder = f"{root}/versions"
        self._files = FileSystem(spark, root)

    def latest(self) -> int:
        """Return the latest version number, or 0 if the log is empty."""
        upper_bound = 1
        while not self._absent(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=self._absent)

    def read(self, version: int) -> dict:
        return json.loads(self._files.read_text(self._path(version)))

    def commit(self, version: int, manifest: dict) -> None:
        """Commit a version atomically. Fails if another writer has already committed that version."""
        temp_path = f"{self._folder}/{uuid.uuid4().hex}.draft"
        self._files.write_text(temp_path, json.dumps(manifest))
        self._files.rename(temp_path, self._path(version))

    def _absent(self, version: int) -> bool:
        return not self._files.exists(self._path(version))

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:08d}.json"


@dataclass(frozen=True)
class SortedRuns:
    """Parquet tables under ``root``, all identically bucketed and sorted by ``key``.

    Spark can join two runs bucket by bucket, without a shuffle. It reads bucketing metadata only
    from the catalog, so a run is registered there temporarily while it is written or opened.
    """

    spark: SparkSession
    root: str
    schema: str
    key: str
    buckets: int

    def write(self, df: DataFrame) -> str:
        """Write ``df`` as a new run and return its name. Assumes ``df`` was just grouped by the key."""
        if self.buckets != get_shuffle_partitions(self.spark):
            df = df.repartition(self.buckets, self.key)
        name = f"run-{uuid.uuid4().hex}"
        writer = df.write.bucketBy(self.buckets, self.key).sortBy(self.key)
        with self._table_name() as table:
            writer.saveAsTable(
                table, "parquet", path=self.location(name), compression="zstd"
            )
        return name

    def write_split(self, df: DataFrame) -> tuple[str, str]:
        """Write ``df``, which is already partitioned by bucket, as two tables in one pass.

        Returns the name of the run and the name of a plain table containing the null-key rows.
        """
        name = f"run-{uuid.uuid4().hex}"
        flagged = df.selectExpr("*", f"{self.key} IS NOT NULL AS keyed")
        writer = flagged.write.partitionBy("keyed").options(
            **_HIGH_CARDINALITY_WRITE_OPTIONS
        )
        writer = writer.bucketBy(self.buckets, self.key).sortBy(self.key)
        with self._table_name() as table:
            writer.saveAsTable(
                table, "parquet", path=self.location(name), compression="zstd"
            )
        partitions = f"{name}/keyed=true", f"{name}/keyed=false"
        for partition in partitions:
            FileSystem(self.spark, self.root).make_folder(self.location(partition))
        return partitions

    def read(self, name: str) -> DataFrame:
        with self._table_name() as table:
            self.spark.sql(
                f"""CREATE TABLE {table} ({self.schema}) USING parquet
                CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS
                LOCATION :location""",
                {"location": self.location(name)},
            )
            return self.spark.table(table)

    def read_all(self, names: Sequence[str]) -> DataFrame:
        """Read several runs as one unbucketed DataFrame.

        Never union runs returned by :meth:`read`. Spark 4.1 plans as if the union preserved the key
        partitioning, but it does not for columnar scans.
        """
        return self.spark.read.schema(self.schema).parquet(*map(self.location, names))

    def location(self, name: str) -> str:
        return FileSystem(self.spark, self.root).absolute(f"{self.root}/{name}")

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        table = f"feedweir_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
