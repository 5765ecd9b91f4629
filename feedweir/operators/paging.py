"""Paginate open records in ``id`` order. Page numbers and positions within a page are 1-based."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedweir.distributed.sequences import prune_to_row_range, add_running_total
from feedweir.operators.updating import filter_open_records
from feedweir.schema import FIELDS

DEFAULT_PAGE_SIZE = 100

# A top-k query pulls every row up to the end of the page into one task, so it only suits early
# pages. For deeper pages, the table is first pruned to the id ranges that contain the page.
MAX_TOP_K_ROWS = 10_000


@dataclass(frozen=True)
class Page:
    """One page of open records, with the total record count across all pages."""

    data: DataFrame
    total: int
    page: int
    page_size: int


def open_total(target: DataFrame) -> DataFrame:
    """Return a single row with the ``total`` number of open records."""
    return filter_open_records(target).selectExpr("count(*) AS total")


def page_open_records(
    target: DataFrame, page: int = 1, page_size: int = DEFAULT_PAGE_SIZE
) -> Page:
    """Return one page of open records. A page past the end is empty but still reports the total."""
    _require_positive(page=page, page_size=page_size)
    first_row = (page - 1) * page_size + 1
    last_row = page * page_size
    records_df = filter_open_records(target)
    row_offset = 0
    if last_row > MAX_TOP_K_ROWS:
        records_df, row_offset = prune_to_row_range(
            records_df, "id", first_row, last_row
        )
    if last_row - row_offset <= MAX_TOP_K_ROWS:
        records_df = (
            records_df.orderBy("id").offset(first_row - row_offset - 1).limit(page_size)
        )
    else:
        numbered_df, _ = add_running_total(records_df, "id", "1", "number")
        records_df = numbered_df.filter(
            f"number + {row_offset} BETWEEN {first_row} AND {last_row}"
        ).orderBy("id")
    return Page(
        records_df.select("id", *FIELDS),
        open_total(target).first()["total"],
        page,
        page_size,
    )


def paginate(target: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Return every open record with its ``page``, position on it (``place``) and the ``total``."""
    _require_positive(page_size=page_size)
    numbered_df, total = add_running_total(
        filter_open_records(target), "id", "1", "number"
    )
    return numbered_df.selectExpr(
        "id",
        f"int((number - 1) DIV {page_size} + 1) AS page",
        f"int((number - 1) % {page_size} + 1) AS place",
        *FIELDS,
        f"{total}L AS total",
    )


def _require_positive(**params: int) -> None:
    for name, value in params.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")
