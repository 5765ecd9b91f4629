"""Stage batches in a database and apply them with its stored update procedure."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from feedweir.sources.staging import to_staging_rows

_RESULT_DDL = "batch_id BIGINT, updated BIGINT, skipped BIGINT, database_error STRING"
_RESULT_ARROW = pa.schema(
    {
        "batch_id": pa.int64(),
        "updated": pa.int64(),
        "skipped": pa.int64(),
        "database_error": pa.string(),
    }
)


@dataclass(frozen=True)
class Database:
    """An executor-side database client that works with any DB-API driver.

    ``connect`` opens a connection. ``stage_statement`` writes one row given its batch ID and the
    five staging columns; Spark may retry a task, so it should be an upsert. ``update_statement``
    applies the staged batch with the given ID and returns one row with the updated and skipped
    counts. At most ``connections`` tasks access the database concurrently.
    """

    connect: Callable[[], Any]
    stage_statement: str
    update_statement: str
    connections: int = 8

    def stage(self, staged_df: DataFrame) -> None:
        """Load staged rows in parallel across all connections, regardless of batch boundaries."""
        df = to_staging_rows(staged_df).repartition(self.connections, "batch_id", "Id")
        df.mapInArrow(self._stage, "batch_id BIGINT").write.save(
            format="noop", mode="append"
        )

    def update(self, batches: DataFrame) -> DataFrame:
        """Apply each batch and return its counts, or the ``database_error`` that rolled it back.

        Every evaluation of the result calls the procedure, so write it out before reading it.
        """
        batch_ids = batches.select("batch_id").repartition(self.connections, "batch_id")
        return batch_ids.mapInArrow(self._update, _RESULT_DDL)

    def _stage(
        self, record_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        with closing(self.connect()) as connection:
            for record_batch in record_batches:
                *columns, timestamps = record_batch.to_pydict().values()
                utc_timestamps = (
                    ts.astimezone(UTC).replace(tzinfo=None) for ts in timestamps
                )
                rows = list(zip(*columns, utc_timestamps, strict=True))
                connection.cursor().executemany(self.stage_statement, rows)
                connection.commit()
        yield from ()

    def _update(
        self, record_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        with closing(self.connect()) as connection:
            for record_batch in record_batches:
                results = [
                    row | self._call(connection, **row)
                    for row in record_batch.to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(results, _RESULT_ARROW)

    def _call(self, connection: Any, batch_id: int) -> dict:
        try:
            cursor = connection.cursor()
            cursor.execute(self.update_statement, (batch_id,))
            counts = cursor.fetchone()
            if counts is None:
                raise LookupError("The update procedure returned no counts")
            connection.commit()
        except Exception as error:
            connection.rollback()
            return {"database_error": str(error)}
        return {"updated": int(counts[0] or 0), "skipped": int(counts[1] or 0)}
