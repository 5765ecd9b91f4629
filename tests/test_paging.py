from __future__ import annotations

import pytest

from feedweir.operators import paging
from tests.support import make_df, rows

OPEN_FLAGS = {5: True, -1: True, 3: False, 0: True, 4: None, 9: True, 2: True}


@pytest.fixture
def target(spark):
    return make_df(
        spark,
        "target_records",
        [{"id": n, "is_open": is_open} for n, is_open in OPEN_FLAGS.items()],
    )


@pytest.mark.parametrize("top_k_rows", [100, 0])
def test_pagination_returns_each_open_record_once_with_total_count(
    target, monkeypatch, top_k_rows
):
    monkeypatch.setattr(paging, "MAX_TOP_K_ROWS", top_k_rows)
    pages = [
        paging.page_open_records(target, page_number, 2) for page_number in (1, 2, 3, 4)
    ]
    assert [[row.id for row in page.data.collect()] for page in pages] == [
        [-1, 0],
        [2, 5],
        [9],
        [],
    ]
    assert {page.total for page in pages} == {5}


@pytest.mark.parametrize("page, page_size", [(0, 1), (1, 0), (-1, -1)])
def test_rejects_page_or_page_size_below_one(target, page, page_size):
    with pytest.raises(ValueError, match="at least 1"):
        paging.page_open_records(target, page, page_size)


def test_paginate_returns_no_pages_without_open_records(target):
    assert rows(paging.paginate(target.filter("id = 3"))) == []
