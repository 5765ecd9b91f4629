"""A landing folder: each batch's JSON array in a UTF-8 file named ``<batch_id>.json``.

Files may lie in subfolders of any depth. Each subfolder is listed by a task of its own, so a large
landing folder should be sharded, as :func:`land_bodies` does.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from posixpath import join

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from feedweir.distributed.scratch import materialize
from feedweir.filesystem import FileSystem
from feedweir.frames import with_columns, project, union_by_name
from feedweir.session import get_shuffle_partitions
from feedweir.sources.text_files import open_folder, write_text_files

DEFAULT_SHARDS = 256

_BATCH_ID_FROM_PATH = (
    r"try_cast(regexp_extract(file, r'(?:^|/)(0|-?[1-9][0-9]*)\.json\z') AS BIGINT)"
)

# Buffered files are flushed to Spark once they total this many bytes.
_CHUNK_BYTES = 16 << 20


def land_bodies(
    responses: DataFrame, folder: str, shards: int = DEFAULT_SHARDS
) -> None:
    """Write each batch's ``body`` byte for byte to a file in one of ``shards`` subfolders.

    Existing files are not overwritten.
    """
    bodies = responses.filter("body IS NOT NULL").dropDuplicates(["batch_id"])
    path_expr = (
        f"format_string('%04d/%d.json', pmod(hash(batch_id), {shards}), batch_id)"
    )
    write_text_files(project(bodies, file=path_expr, text="body"), folder)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each non-hidden ``file`` under ``folder``, with the ``batch_id`` in its name, if any.

    The listing is computed once, breadth-first, and materialized. Unlike Spark's built-in file scan
    it includes empty files and is never collected on a single machine.
    """
    list_folders = partial(_list_folders, FileSystem(spark, folder).qualified(folder))
    files_by_level = []
    folders = spark.sql("SELECT '' AS file")
    while not folders.isEmpty():
        entries = materialize(
            folders.mapInArrow(list_folders, "file STRING, is_folder BOOLEAN")
        )
        files_by_level.append(entries.filter("NOT is_folder").select("file"))
        folders = entries.filter("is_folder").repartition(
            get_shuffle_partitions(spark), "file"
        )
    return with_columns(union_by_name(*files_by_level), batch_id=_BATCH_ID_FROM_PATH)


def read_batches(listing: DataFrame, folder: str) -> DataFrame:
    """Read each listed batch as a successful response, with a null ``body`` for invalid UTF-8."""
    spark = listing.sparkSession
    batch_files = listing.filter("batch_id IS NOT NULL").repartition(
        get_shuffle_partitions(spark), "file"
    )
    read_files = partial(_read_files, FileSystem(spark, folder).qualified(folder))
    return project(
        batch_files.mapInArrow(read_files, "batch_id BIGINT, content BINARY"),
        "batch_id",
        body="try_validate_utf8(CAST(content AS STRING))",
        error_code="string(NULL)",
        http_status="200",
        status_text="string(NULL)",
    )


def _list_folders(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = open_folder(folder)
    schema = pa.schema({"file": pa.string(), "is_folder": pa.bool_()})
    for parent in (name for batch in batches for name in batch["file"].to_pylist()):
        entries = [
            {"file": join(parent, entry.base_name), "is_folder": not entry.is_file}
            for entry in filesystem.get_file_info(fs.FileSelector(join(root, parent)))
            if not entry.base_name.startswith((".", "_"))
        ]
        yield from pa.Table.from_pylist(entries, schema).to_batches(
            max_chunksize=10_000
        )


def _read_files(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = open_folder(folder)
    schema = pa.schema({"batch_id": pa.int64(), "content": pa.binary()})
    buffer, buffered_bytes = [], 0
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with filesystem.open_input_stream(join(root, entry["file"])) as stream:
            buffer.append({"batch_id": entry["batch_id"], "content": stream.readall()})
        buffered_bytes += len(buffer[-1]["content"])
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
