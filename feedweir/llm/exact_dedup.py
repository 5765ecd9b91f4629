"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from feedweir.distributed.joins import join_lookup
from feedweir.distributed.scratch import materialize, new_scratch_path
from feedweir.frames import with_columns, alias_aggregates, project
from feedweir.llm.rows import (
    DOCUMENT_KEY,
    split_by_id_range,
    select_keyed_documents,
    select_retained_rows,
)
from feedweir.llm.storage import SortedRuns, VersionLog
from feedweir.session import get_shuffle_partitions

# The index is compacted into a single run when it would exceed this many runs.
MAX_RUNS = 8

_ENTRY_DDL = "digest BINARY, keep_id BIGINT"


class DigestIndex:
    """An index from each seen text's SHA-256 ``digest`` to its retained document's ``keep_id``.

    It is stored under ``root`` as a few runs that are bucketed and sorted by digest, so new data
    can be joined against it without shuffling the index. An existing index keeps its number of
    ``buckets``. Concurrent appends are not supported.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self._spark = spark
        self._log = VersionLog(spark, root)
        self._version = self._log.latest()
        self._state = {"buckets": buckets or get_shuffle_partitions(spark), "runs": []}
        self._state |= self._log.read(self._version) if self._version else {}
        self._runs = SortedRuns(
            spark, root, _ENTRY_DDL, "digest", self._state["buckets"]
        )

    def entries(self) -> DataFrame:
        """Return one row per indexed digest."""
        return self._runs.read_all(self._state["runs"])

    def with_keepers(self, groups: DataFrame) -> DataFrame:
        """Add ``keep_id`` to rows with a unique ``digest``; null if the digest is not indexed."""
        result = with_columns(groups, keep_id="bigint(NULL)")
        for name in self._state["runs"]:
            run = (
                self._runs.read(name)
                .withColumnRenamed("keep_id", "in_run")
                .hint("merge")
            )
            result = with_columns(
                result.join(run, "digest", "left"), keep_id="coalesce(keep_id, in_run)"
            )
            result = result.drop("in_run")
        return result

    def unknown(self, digests: DataFrame) -> DataFrame:
        """Return new entries for ``digests`` (``digest``, ``doc_id``), keeping the largest id."""
        entries = digests.groupBy("digest").agg(
            *alias_aggregates(keep_id="max(doc_id)")
        )
        runs = (self._runs.read(name).hint("merge") for name in self._state["runs"])
        return reduce(lambda acc, run: acc.join(run, "digest", "anti"), runs, entries)

    def append(self, digests: DataFrame) -> None:
        """Append the :meth:`unknown` entries atomically. This operation is idempotent."""
        runs = [*self._state["runs"], self._runs.write(self.unknown(digests))]
        if len(runs) > MAX_RUNS:
            grouped = self._runs.read_all(runs).groupBy("digest")
            runs = [
                self._runs.write(grouped.agg(*alias_aggregates(keep_id="max(keep_id)")))
            ]
        self._log.commit(self._version + 1, self._state | {"runs": runs})
        self._version, self._state = self._version + 1, self._state | {"runs": runs}


def mark_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None, loads: int = 2
) -> DataFrame:
    """Add the texts of ``docs`` to ``index`` and flag which rows to keep.

    Texts are compared byte for byte, with null treated as empty. An already indexed text keeps its
    original ``keep_id``, so marking the same rows again is idempotent. Among other duplicates, the
    largest ``doc_id`` is kept (nulls last); if several rows share that id, exactly one is kept.
    If no index is given, a temporary one is used.

    Rows are indexed in ``loads`` equal id ranges, highest first, and each batch is checked against
    all previous ones. An interrupted backfill retains the batches it has already committed.

    The result has one row per input row: ``doc_id``, ``keep_id``, ``group_size`` (the number of
    rows in ``docs`` with this text), ``kept`` and the text's ``digest``.
    """
    digests = _compute_digests(docs)
    row_id_bounds = digests.groupBy(*DOCUMENT_KEY).agg(
        *alias_aggregates(first="min(number)", last="max(number)")
    )
    duplicate_keys = materialize(row_id_bounds.filter("first < last"))
    joined = join_lookup(
        _join_keep_ids(digests, index, loads),
        duplicate_keys,
        list(DOCUMENT_KEY),
        "left",
    )
    kept_sql = "doc_id <=> keep_id AND number = coalesce(first, number) AS kept"
    return project(joined, "doc_id", "keep_id", "group_size", kept_sql, "digest")


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None, loads: int = 2
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`mark_exact_duplicates` keeps, with all columns."""
    return select_retained_rows(
        docs, _join_keep_ids(_compute_digests(docs), index, loads), "doc_id <=> keep_id"
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    """Compute each row's digest and row id (``number``).

    The result is materialized before any shuffle so that task retries cannot change the ids.
    """
    columns = {
        "digest": "unhex(sha2(text, 256))",
        "number": "monotonically_increasing_id()",
    }
    return materialize(
        project(select_keyed_documents(docs), "doc_id", *DOCUMENT_KEY, **columns)
    )


def _join_keep_ids(
    digests: DataFrame, index: DigestIndex | None, loads: int
) -> DataFrame:
    index = index or DigestIndex(
        digests.sparkSession, new_scratch_path(digests.sparkSession)
    )
    for batch in reversed(split_by_id_range(digests, loads)):
        index.append(batch)
    group_sizes = digests.groupBy("digest").agg(
        *alias_aggregates(group_size="count(*)")
    )
    return join_lookup(digests, index.with_keepers(group_sizes), "digest")
