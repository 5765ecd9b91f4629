"""Tests that bucket boundaries minimize padding and batches contain every token exactly once."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedweir.llm.packing import (
    compute_bucket_boundaries,
    pack_documents,
    build_padded_batches,
    plan_batches,
)
from tests.llm.samples import to_multiset, make_corpus, make_edge_case_rows
from tests.support import rows


def padded_size(histogram: dict[int, int], boundaries) -> int:
    return sum(
        count * min(b for b in boundaries if b >= n) for n, count in histogram.items()
    )


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=10),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, num_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(
        shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
    )
    boundaries = compute_bucket_boundaries(histogram, num_buckets)
    assert len(boundaries) <= num_buckets
    assert padded_size(histogram, boundaries) == min(
        padded_size(histogram, [*candidate, max_length]) for candidate in candidates
    )


def test_batches_fit_token_budget_and_only_last_per_bucket_is_partial(spark):
    sizes = spark.range(3_000).selectExpr(
        "id AS doc_id",
        "id AS text_hash",
        "IF(id % 3 = 0, 17, id * id % 150 + 1) AS n_tokens",
    )
    plan = plan_batches(sizes, max_length=64, buckets=5, batch_tokens=640).toPandas()
    boundaries = compute_bucket_boundaries(Counter(plan.n_tokens), 5)
    assert sorted(set(plan.padded_length)) == boundaries
    assert plan.padded_length.sum() == padded_size(Counter(plan.n_tokens), boundaries)
    tokens_per_doc = plan.groupby("doc_id").n_tokens.sum()
    assert sorted(tokens_per_doc.items()) == rows(sizes, "doc_id", "n_tokens")
    assert set(plan.batch_id) == set(range(plan.batch_id.nunique()))
    for length, bucket in plan.groupby("padded_length"):
        *full_batches, last_batch = [
            sorted(batch.batch_row) for _, batch in bucket.groupby("batch_id")
        ]
        assert all(
            row_indices == list(range(640 // length)) for row_indices in full_batches
        )
        assert (
            last_batch == list(range(len(last_batch)))
            and len(last_batch) * length <= 640
        )


@pytest.mark.parametrize("records", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_batches_preserve_all_tokens_of_edge_case_rows(
    spark, vocabulary, tokenizer, records
):
    docs = make_corpus(
        spark, records, "n_tokens", "bucket", "place", "_lane", "cuts", "whole"
    )
    plan = pack_documents(
        docs, vocabulary, max_length=256, buckets=4, batch_tokens=4_096
    )
    encodings = [tokenizer.encode(text or "").ids for _, text in records]
    empty_docs = [
        (doc_id, None) for (doc_id, _), ids in zip(records, encodings) if not ids
    ]
    assert to_multiset(plan.where("n_tokens = 0"), "doc_id", "batch_id") == to_multiset(
        empty_docs
    )

    sequences = []
    for batch in build_padded_batches(plan, docs, vocabulary, pad_id=-1).collect():
        assert len({len(row) for row in batch.input_ids}) == 1
        assert all(
            set(row[n:]) <= {-1} for row, n in zip(batch.input_ids, batch.lengths)
        )
        sequences += [row[:n] for row, n in zip(batch.input_ids, batch.lengths)]
    expected = (
        ids[start : start + 256]
        for ids in encodings
        for start in range(0, len(ids), 256)
    )
    assert to_multiset(sequences) == to_multiset(expected)


def test_rejects_token_budget_below_max_length(spark, vocabulary):
    with pytest.raises(ValueError, match="longest sequence"):
        pack_documents(
            make_corpus(spark, []), vocabulary, max_length=512, batch_tokens=256
        )
