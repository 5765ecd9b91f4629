"""Tests for the helpers shared by all operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from feedweir.llm.rows import (
    PREFILTER_BITS,
    select_keyed_documents,
    select_retained_rows,
    add_group_row_number,
)
from feedweir.llm.storage import VersionLog
from feedweir.llm.texts import TextArray, concat_ranges
from tests.llm.samples import to_multiset
from tests.support import make_df, rows


def test_text_array_flattens_sliced_column_with_nulls():
    texts = TextArray.of(pa.array(["skipped", "é", None, "", "abc"]).slice(1))
    assert [texts[row] for row in range(len(texts))] == ["é".encode(), b"", b"", b"abc"]
    assert texts.owners(np.array([0, 1, 2, 4])).tolist() == [0, 0, 3, 3]


def test_slices_are_bounded_and_never_split_a_text():
    texts = TextArray.of(pa.array(["aa", "bb", "c" * 9, "", "d", ""]))
    actual = [
        (start_row, chunk.lengths.tolist()) for start_row, chunk in texts.slices(4)
    ]
    assert actual == [(0, [2, 2]), (2, [9]), (3, [0, 1, 0])]


def test_concat_ranges_preserves_input_order():
    assert concat_ranges(np.array([5, 9, 2]), np.array([2, 0, 3])).tolist() == [
        5,
        6,
        2,
        3,
        4,
    ]


def test_group_row_numbers_are_contiguous_and_independent_of_partition_count(
    spark, set_conf
):
    df = spark.range(900).selectExpr(
        "id % 800 AS id", "IF(id % 3 = 0, id % 2, 7) AS part"
    )
    numbered = rows(add_group_row_number(df, "part", "place"), "part", "place", "id")
    for group, size in ((0, 150), (1, 150), (7, 600)):
        assert [row_number for key, row_number, _ in numbered if key == group] == list(
            range(size)
        )
    set_conf("spark.sql.shuffle.partitions", "3")
    assert (
        rows(add_group_row_number(df, "part", "place"), "part", "place", "id")
        == numbered
    )


def test_deduplicates_rows_that_differ_only_in_non_key_columns(spark):
    records = [(1, "a", "y"), (1, "a", "x"), (1, "b", "z"), (None, None, None)]
    docs = make_df(spark, "doc_id BIGINT, text STRING, `odd.name` STRING", records)
    retained_df = select_retained_rows(
        docs, select_keyed_documents(docs), "text <> 'b'"
    )
    assert to_multiset(retained_df) == to_multiset([(1, "a", "x"), (None, None, None)])


def test_prefilter_id_collisions_do_not_drop_retained_rows(spark):
    ids = [-PREFILTER_BITS + 5, 4, 5, PREFILTER_BITS + 5]
    docs = make_df(
        spark, "doc_id BIGINT, text STRING", [(doc_id, "same") for doc_id in ids]
    )
    retained_df = select_retained_rows(
        docs, select_keyed_documents(docs), "doc_id <> 5"
    )
    assert rows(retained_df, "doc_id") == [(doc_id,) for doc_id in ids if doc_id != 5]


def test_version_log_rejects_duplicate_commit(spark, tmp_path):
    log = VersionLog(spark, str(tmp_path))
    for version in range(1, 7):
        assert log.latest() == version - 1
        log.commit(version, {"number": version})
    with pytest.raises(FileExistsError):
        log.commit(6, {})
    assert log.read(6) == {"number": 6}
