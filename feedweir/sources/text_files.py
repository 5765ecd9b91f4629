"""Write many small text files from the executors, with explicit names and exact contents.

Spark's built-in text writer cannot set file names or omit line separators, and it commits one
directory per key from a single thread.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import groupby
from operator import itemgetter
from posixpath import dirname

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from feedweir.filesystem import FileSystem


def write_text_files(chunks: DataFrame, folder: str) -> None:
    """Write each row's ``text`` as UTF-8 to its ``file``, a path relative to ``folder``.

    The chunks of a file must be contiguous within one partition. Each file is written under a hidden
    temporary name and then renamed, so readers never see partial files and task retries are
    idempotent. Existing files are never overwritten.
    """
    filesystem = FileSystem(chunks.sparkSession, folder)
    filesystem.make_folder(folder)
    write_fn = partial(_write_partition, filesystem.qualified(folder))
    result = chunks.select("file", "text").mapInArrow(write_fn, "file STRING")
    result.write.save(format="noop", mode="append")


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path, for use inside a task."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_partition(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = open_folder(folder)
    ensure_dir = cache(filesystem.create_dir)
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    for name, file_chunks in groupby(chunks, itemgetter("file")):
        path = f"{root}/{name}"
        if filesystem.get_file_info(path).type != fs.FileType.NotFound:
            continue
        ensure_dir(dirname(path))
        temp_path = f"{dirname(path)}/.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path, buffer_size=1 << 16) as stream:
            for chunk in file_chunks:
                stream.write(chunk["text"].encode())
        filesystem.move(temp_path, path)
    yield from ()
