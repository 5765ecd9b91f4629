"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Materialized tables survive executor loss and give Spark exact sizes for join planning.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from feedweir.filesystem import FileSystem
from feedweir.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_local_root()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/feedweir/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared root for temporary data.

    The data is deleted when the enclosing :func:`scratch_scope` exits, or at application exit if
    no scope is active.
    """
    scratch_dir = new_shared_path(spark, "scratch")
    fs = FileSystem(spark, scratch_dir)
    scope = _cleanup_stack.get()
    if scope:
        scope.callback(fs.remove, scratch_dir)
    else:
        fs.make_folder(scratch_dir)
        fs.remove_at_exit(scratch_dir)
    return f"{scratch_dir}/content"


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch directory as Parquet and read it back to truncate its lineage."""
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories and tables created within this context."""
    with ExitStack() as scope:
        scope.callback(_cleanup_stack.reset, _cleanup_stack.set(scope))
        yield


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="feedweir-")
