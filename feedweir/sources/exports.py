"""Exports partitioned for efficient lookups: scripts by database and records by page."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedweir.frames import with_columns, project
from feedweir.sources.store import TableChange, OutputStore
from feedweir.sources.text_files import write_text_files

PAGES_PER_PARTITION = 10_000


def write_scripts(statements: DataFrame, order: Sequence[str], folder: str) -> None:
    """Write the ``ddl`` of ``statements`` as UTF-8 text in one ``db_id=<id>`` folder per database.

    A large database's script is split across several files; concatenate them in filename order.
    """
    sorted_df = statements.repartitionByRange("db_id", *order).sortWithinPartitions(
        "db_id", *order
    )
    path_expr = "format_string('db_id=%d/part-%06d.sql', db_id, spark_partition_id())"
    write_text_files(project(sorted_df, file=path_expr, text="ddl"), folder)


def partition_pages(pages: DataFrame) -> TableChange:
    """Return a table change that groups pages into ``volume=<n>`` partitions of 10,000 pages."""
    df = with_columns(pages, volume=f"int(page DIV {PAGES_PER_PARTITION})")
    return TableChange(
        df.sortWithinPartitions("volume", "page", "place"), partition_by=["volume"]
    )


def read_page(store: OutputStore, page: int) -> DataFrame:
    """Read one page of the exported ``pages`` table, scanning only its ``volume`` partition."""
    predicate = f"volume = {page // PAGES_PER_PARTITION} AND page = {page}"
    return store.read("pages").filter(predicate).drop("volume").orderBy("place")
