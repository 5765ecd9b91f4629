"""Tests for exact deduplication: the digest index persists across runs and is not shuffled in joins."""

from __future__ import annotations

import duckdb
import pyarrow.parquet as pq
import pytest

from feedweir.llm import exact_dedup, reports
from feedweir.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    to_multiset,
    make_corpus,
    make_edge_case_rows,
    load_sample_rows,
)
from tests.support import make_arrow_table, rows


@pytest.mark.parametrize("table", ["sample", "odd", "empty"])
def test_exact_copies_report_matches_reference_sql(
    spark, data_dir, tmp_path, set_conf, table
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    records = {
        "sample": load_sample_rows(data_dir, "sf0.01"),
        "odd": make_edge_case_rows(),
        "empty": [],
    }[table]
    documents = make_arrow_table(DOCUMENTS_SCHEMA, records)
    pq.write_table(documents, tmp_path / "documents.parquet")
    with duckdb.connect() as conn:
        conn.register("documents", documents)
        expected = conn.sql(reports.EXACT_COPIES_SQL).to_arrow_table()
    result = reports.exact_copies(spark, str(tmp_path))
    assert result.columns == expected.column_names
    assert to_multiset(result) == to_multiset(expected)


def test_deduplication_keeps_one_row_per_text_with_all_columns(spark):
    conflicting_cols = ("digest", "keep_id", "kept", "repeats", "doc", "variant")
    deduped_df = drop_exact_duplicates(
        make_corpus(spark, make_edge_case_rows(), *conflicting_cols)
    )
    expected_ids = [1, 3, 4, 5, 6, 6, None, 8, -9, 2**62]
    assert to_multiset(deduped_df, "doc_id", *conflicting_cols) == to_multiset(
        (doc_id, *conflicting_cols) for doc_id in expected_ids
    )


def test_incremental_loads_are_deduplicated_against_earlier_loads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "MAX_RUNS", 2)

    def load_batch(*records: tuple[int, str]) -> list[tuple]:
        index = DigestIndex(spark, str(tmp_path), buckets=3)
        marked_df = mark_exact_duplicates(make_corpus(spark, records), index, loads=1)
        return rows(marked_df, "doc_id", "keep_id", "kept")

    assert load_batch((1, "a"), (2, "a"), (3, "b")) == [
        (1, 2, False),
        (2, 2, True),
        (3, 3, True),
    ]
    for _ in range(2):
        assert load_batch((4, "a"), (5, "A"), (6, "a ")) == [
            (4, 2, False),
            (5, 5, True),
            (6, 6, True),
        ]
    assert load_batch((7, "b"), (8, "A")) == [(7, 3, False), (8, 5, False)]
    assert rows(DigestIndex(spark, str(tmp_path)).entries(), "keep_id") == [
        (2,),
        (3,),
        (5,),
        (6,),
    ]


def test_index_is_bucketed_and_sorted_and_join_shuffles_only_new_data(
    spark, tmp_path, capsys
):
    digests = spark.range(500).selectExpr(
        "id AS doc_id", "unhex(sha2(string(id), 256)) AS digest"
    )
    index = DigestIndex(spark, str(tmp_path))
    index.append(digests.filter("doc_id < 300"))
    files = list(tmp_path.glob("run-*/*.parquet"))
    assert len(files) == 8
    for bucket_digests in (pq.read_table(file)["digest"].to_pylist() for file in files):
        assert bucket_digests == sorted(bucket_digests)

    index.unknown(digests).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
    assert index.unknown(digests).count() == 200
    assert not spark.catalog.listTables(pattern="feedweir*")
