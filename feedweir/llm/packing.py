"""Bucket sequences by length to minimize padding, then batch each bucket within a token budget."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame

from feedweir.distributed.joins import join_lookup
from feedweir.distributed.scratch import materialize
from feedweir.frames import with_columns, alias_aggregates, project
from feedweir.llm.bpe import count_tokens, encode_texts
from feedweir.llm.rows import DOCUMENT_KEY, select_keyed_documents, add_group_row_number
from feedweir.llm.vocabulary import Vocabulary


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = 4096,
    buckets: int = 32,
    batch_tokens: int = 65_536,
) -> DataFrame:
    """Tokenize ``docs`` and assign all their tokens to batches; see :func:`plan_batches`."""
    token_counts = count_tokens(select_keyed_documents(docs), vocabulary)
    doc_lengths = project(token_counts, "doc_id", "n_tokens", text_hash="variant")
    return plan_batches(doc_lengths, max_length, buckets, batch_tokens)


def plan_batches(
    doc_lengths: DataFrame, max_length: int, buckets: int, batch_tokens: int
) -> DataFrame:
    """Plan batches for all tokens in ``doc_lengths`` (``doc_id``, ``text_hash``, ``n_tokens``).

    Documents are split into sequences of at most ``max_length`` tokens. Each sequence is padded to
    the next of up to ``buckets`` lengths, which :func:`compute_bucket_boundaries` selects from the
    corpus-wide histogram. Each bucket is shuffled deterministically and split into batches of at
    most ``batch_tokens`` tokens, including padding; only its last batch can be partial.

    The result has one row per sequence: ``doc_id``, ``text_hash``, ``first_token``, ``n_tokens``,
    ``bucket``, ``padded_length``, and consecutive ``batch_id`` and ``batch_row`` values. A document
    without tokens has one row whose last four columns are null. Duplicate rows and rows with a
    null id are packed like any other row.
    """
    if buckets < 1 or not 1 <= max_length <= batch_tokens:
        raise ValueError(
            "Packing needs a bucket, and room in a batch for the longest sequence"
        )
    offsets_sql = f"explode(sequence(0L, greatest(n_tokens - 1, 0L), {max_length}L))"
    chunks = project(
        doc_lengths, "doc_id", "text_hash", "n_tokens", first_token=offsets_sql
    )
    length_sql = f"least(coalesce(n_tokens, 0) - first_token, {max_length}L)"
    sequences = materialize(with_columns(chunks, n_tokens=length_sql))
    non_empty = sequences.filter("n_tokens > 0")

    # Safe to collect: the histogram has at most `max_length` rows, regardless of corpus size.
    histogram = dict(non_empty.groupBy("n_tokens").count().collect())
    boundaries = compute_bucket_boundaries(histogram, buckets) or [max_length]
    sequence_counts = np.zeros(len(boundaries), np.int64)
    np.add.at(
        sequence_counts,
        np.searchsorted(boundaries, list(histogram)),
        list(histogram.values()),
    )
    batch_sizes = batch_tokens // np.array(boundaries)
    batch_counts = -(-sequence_counts // batch_sizes)

    def index_by_bucket(values: np.ndarray | list[int]) -> str:
        return f"array({', '.join(f'{value}L' for value in values)})[bucket]"

    when_clauses = " ".join(
        f"WHEN n_tokens <= {boundary} THEN {i}" for i, boundary in enumerate(boundaries)
    )
    assignments = project(
        add_group_row_number(
            with_columns(non_empty, bucket=f"CASE {when_clauses} END"),
            "bucket",
            "place",
        ),
        *sequences.columns,
        "bucket",
        padded_length=index_by_bucket(boundaries),
        batch_id=f"{index_by_bucket(batch_counts.cumsum() - batch_counts)} + place DIV {index_by_bucket(batch_sizes)}",
        batch_row=f"place % {index_by_bucket(batch_sizes)}",
    )
    return assignments.unionByName(
        sequences.filter("n_tokens = 0"), allowMissingColumns=True
    )


def compute_bucket_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to ``buckets`` padded lengths, in ascending order, that minimize total padding.

    ``cost[j]`` is the minimum padded size of the ``j`` shortest lengths using the buckets so far.
    """
    lengths = np.array([0, *sorted(histogram)], np.int64)
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths[1:])])
    cost = lengths * cumulative_counts
    backpointers = []
    for _ in range(min(buckets, len(histogram)) - 1):
        cost, starts = _compute_next_dp_row(cost, lengths, cumulative_counts)
        backpointers.append(starts)
    ends = [len(histogram)]
    for starts in reversed(backpointers):
        ends.append(starts[ends[-1]])
    return sorted({int(lengths[end]) for end in ends if end})


def build_padded_batches(
    plan: DataFrame, docs: DataFrame, vocabulary: Vocabulary, pad_id: int
) -> DataFrame:
    """Build padded token batches from ``docs`` and their ``plan`` from :func:`pack_documents`.

    The result has one row per batch, with ``batch_id``, the ``lengths`` of its sequences and
    ``input_ids``, a 2D array of token ids padded with ``pad_id``.
    """
    sequences = with_columns(
        plan, doc="coalesce(doc_id, text_hash)", variant="text_hash"
    )
    sequences = sequences.filter("n_tokens > 0")
    spans = sequences.groupBy(*DOCUMENT_KEY).agg(
        *alias_aggregates(cuts="collect_set(struct(first_token, n_tokens))")
    )
    texts = (
        select_keyed_documents(docs)
        .dropDuplicates(list(DOCUMENT_KEY))
        .join(spans, list(DOCUMENT_KEY))
    )
    slice_sql = """inline(transform(cuts, cut -> struct(
        cut.first_token, slice(token_ids, int(cut.first_token) + 1, int(cut.n_tokens)) AS ids)))"""
    token_slices = encode_texts(texts, vocabulary).selectExpr(*DOCUMENT_KEY, slice_sql)
    padded_ids_sql = (
        f"concat(ids, array_repeat({pad_id}, int(padded_length - n_tokens))) AS ids"
    )
    batches = (
        join_lookup(sequences, token_slices, [*DOCUMENT_KEY, "first_token"])
        .groupBy("batch_id")
        .agg(
            *alias_aggregates(
                rows=f"sort_array(collect_list(struct(batch_row, n_tokens, {padded_ids_sql})))"
            )
        )
    )
    return project(batches, "batch_id", lengths="rows.n_tokens", input_ids="rows.ids")


def _compute_next_dp_row(
    cost: np.ndarray, lengths: np.ndarray, cumulative_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the next dynamic programming row and the last bucket's start for each end index.

    The optimal start is non-decreasing in the end index, which allows a divide-and-conquer search.
    """
    next_cost = np.zeros_like(cost)
    starts = np.zeros_like(cost)
    stack = [(1, len(cost) - 1, 0, len(cost) - 1)]
    while stack:
        min_end, max_end, min_start, max_start = stack.pop()
        if min_end > max_end:
            continue
        end = (min_end + max_end) // 2
        candidates = np.arange(min_start, min(max_start, end - 1) + 1)
        totals = cost[candidates] + lengths[end] * (
            cumulative_counts[end] - cumulative_counts[candidates]
        )
        next_cost[end], starts[end] = totals.min(), candidates[totals.argmin()]
        stack.append((min_end, end - 1, min_start, starts[end]))
        stack.append((end + 1, max_end, starts[end], max_start))
    return next_cost, starts
