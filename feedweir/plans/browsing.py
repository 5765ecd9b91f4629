"""Jobs that read open records from the target table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from feedweir.frames import with_columns
from feedweir.operators import paging
from feedweir.operators.paging import DEFAULT_PAGE_SIZE
from feedweir.sources.exports import partition_pages
from feedweir.sources.store import OutputStore
from feedweir.sources.tables import Inputs, Tables

logger = logging.getLogger(__name__)


def get_open_records(
    spark: SparkSession,
    inputs: Inputs,
    page: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return one page of open records, with ``total``, ``page`` and ``page_size`` on each row.

    The total is also logged because a page past the end has no rows. To get it programmatically,
    use :func:`open_total` or the ``Page`` from :func:`feedweir.operators.paging.page_open_records`.
    """
    result = paging.page_open_records(Tables(spark, inputs).target, page, page_size)
    logger.info("Page %d is taken from %d open records", page, result.total)
    return with_columns(
        result.data, total=f"{result.total}L", page=f"{page}", page_size=f"{page_size}"
    )


def open_total(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the number of open records."""
    return paging.open_total(Tables(spark, inputs).target)


def export_open_pages(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Paginate all open records and write them to ``pages`` for efficient single-page reads."""
    pages = paging.paginate(Tables(spark, inputs).target, page_size)
    return (
        OutputStore(spark, output).save("pages", partition_pages(pages)).drop("volume")
    )
