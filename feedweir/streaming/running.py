"""Helpers to read a directory as a stream, start streaming jobs, and replay stored tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedweir.distributed.scratch import scratch_scope
from feedweir.distributed.sequences import compute_range_bounds
from feedweir.filesystem import FileSystem
from feedweir.schema import SCHEMAS
from feedweir.session import configure, get_parallelism, run_concurrently
from feedweir.sources.store import OutputStore

DEFAULT_INCREMENTS = 3

_MIN_FILE_ROWS = 10_000
_ARRIVAL_TIME_COLUMNS = {
    "batches": "requested_at",
    "responses": "received_at",
    "feed": "received_at",
}


def read_stream(
    spark: SparkSession, table: str, path: str, max_bytes_per_trigger: int = 64 << 30
) -> DataFrame:
    """Stream the Parquet files that appear under ``path``, using the schema of ``table``."""
    return configure(spark).readStream.load(
        path,
        format="parquet",
        schema=SCHEMAS[table],
        recursiveFileLookup=True,
        maxBytesPerTrigger=max_bytes_per_trigger,
        # By default Spark ignores files more than a week older than the newest one.
        maxFileAge="36500d",
    )


def start(
    stream: DataFrame,
    store: OutputStore,
    process_micro_batch: Callable[[DataFrame], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``process_micro_batch``.

    The checkpoint is kept in the output directory. With a ``trigger_interval`` such as ``"1 minute"``
    the query runs until it is stopped. With ``None`` it processes the available data and terminates.
    """

    def run_in_scratch_scope(micro_batch: DataFrame, _epoch_id: int) -> None:
        with scratch_scope():
            process_micro_batch(micro_batch)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(run_in_scratch_scope).trigger(**trigger)
    return writer.start(
        outputMode="update", checkpointLocation=f"{store.root}/_checkpoint"
    )


def replay(
    tables: Mapping[str, DataFrame],
    store: OutputStore,
    job: Callable[..., StreamingQuery],
    num_increments: int = DEFAULT_INCREMENTS,
) -> None:
    """Replay stored tables through a streaming job in arrival order, as in a backfill.

    ``job`` takes one stream per table and must terminate once it has caught up. It is restarted from
    its checkpoint for each increment. An interrupted replay resumes where it left off when rerun
    with the same output directory.
    """
    spark, root = store.spark, f"{store.root}/_replay"
    filesystem = FileSystem(spark, root)
    for name, df in tables.items():
        filesystem.make_folder(f"{root}/{name}/arrived")
        if not filesystem.exists(f"{root}/{name}/waiting"):
            temp_path = f"{root}/{name}/{uuid.uuid4().hex}"
            _write_by_arrival(
                df, _ARRIVAL_TIME_COLUMNS[name], num_increments, temp_path
            )
            filesystem.rename(temp_path, f"{root}/{name}/waiting")
    streams = [read_stream(spark, name, f"{root}/{name}/arrived") for name in tables]
    for increment in range(num_increments):
        for name in tables:
            staged_path = f"{root}/{name}/waiting/{increment}"
            if filesystem.exists(staged_path):
                filesystem.rename(staged_path, f"{root}/{name}/arrived/{increment}")
        job(*streams).awaitTermination()


def _write_by_arrival(
    df: DataFrame, time_col: str, num_increments: int, path: str
) -> None:
    """Write one subdirectory per increment, with enough files in each to use every core."""
    spark = df.sparkSession
    bounds = compute_range_bounds(df, f"unix_micros({time_col})", num_increments)
    lower_filters = [
        "true",
        *(f"{time_col} > timestamp_micros({bound})" for bound in bounds),
    ]
    upper_filters = [
        *(f"{time_col} <= timestamp_micros({bound})" for bound in bounds),
        "true",
    ]
    rows_per_file = max(
        _MIN_FILE_ROWS, ceil(df.count() / (num_increments * get_parallelism(spark)))
    )

    def write_increment(increment: int) -> None:
        increment_rows = df.filter(
            f"{lower_filters[increment]} AND {upper_filters[increment]}"
        )
        increment_rows.write.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{path}/{increment}"
        )

    run_concurrently(
        spark,
        *(
            partial(write_increment, increment)
            for increment in range(len(lower_filters))
        ),
    )
