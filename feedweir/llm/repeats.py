"""Exact substring deduplication of a corpus using a suffix-array index.

The index reports suffixes that share a prefix with another suffix. The passages around matching
suffixes are shuffled to the same partition and their windows are compared byte for byte, so the
result is exact: hashes are only used for partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from feedweir.distributed.scratch import materialize, new_scratch_path, scratch_scope
from feedweir.frames import with_columns, alias_aggregates, project, union_by_name
from feedweir.functions.bitmaps import (
    bitmap_bit_mask,
    bitmap_contains,
    bitmap_word_index,
)
from feedweir.llm.rows import PREFILTER_BITS, TEXT_SQL, split_by_id_range
from feedweir.llm.suffix_index import OWNER_KEY, SuffixIndex
from feedweir.llm.texts import TextArray, lengths_to_offsets, concat_ranges
from feedweir.session import shuffle_files_released

# Maximum number of passages compared as one group. Larger ("crowded") groups are split first.
MAX_GROUP_PASSAGES = 256

# Each refinement round divides the number of windows per passage by this factor.
_REFINEMENT_FACTOR = 13

# Chunk size and per-chunk group size limit for the pre-shuffle filter. A group over the limit is
# flagged as crowded immediately, so no task receives much more than that fraction of all passages.
_NEIGHBOURS, _FEW = 16_384, 16

_PASSAGES_PER_CHUNK = 1_024

# A row is a passage or, when `lead` and `bytes` are null, a confirmed repeated span.
_PASSAGE_DDL = "doc BIGINT, variant INT, start INT, end INT, lead INT, bytes BINARY"
_SCREENED_DDL = f"{_PASSAGE_DDL}, crowded BOOLEAN, home BOOLEAN"
_RESULT_DDL = "doc_id BIGINT, n_bytes BIGINT, spans ARRAY<STRUCT<start INT, end INT>>, kept BINARY"
_ARROW_PASSAGE_SCHEMA = pa.schema(
    {"doc": pa.int64()}
    | dict.fromkeys(["variant", "start", "end", "lead"], pa.int32())
    | {"bytes": pa.binary()}
)
_ARROW_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def remove_repeats(
    docs: DataFrame, min_match: int = 200, batches: int = 4
) -> DataFrame:
    """Index ``docs`` in ``batches`` sequential batches, then run :func:`remove_indexed_repeats`."""
    spark = docs.sparkSession
    with shuffle_files_released(spark):
        index = SuffixIndex(spark, new_scratch_path(spark), min_match)
        for batch_id, batch_df in enumerate(split_by_id_range(docs, batches)):
            index.add(str(batch_id), batch_df)
        return remove_indexed_repeats(docs, index)


def remove_indexed_repeats(
    docs: DataFrame, index: SuffixIndex, group_passages: int = MAX_GROUP_PASSAGES
) -> DataFrame:
    """Remove every byte covered by a repeated substring of ``index.min_match`` bytes.

    ``docs`` must be the full set of documents in ``index``. All occurrences are removed, within or
    across documents, including overlapping ones; a match never crosses a document boundary.
    Duplicate rows count as occurrences, so both lose their text. Nothing is removed from null,
    empty or short texts.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8 length of the text), ``spans``
    (maximal removed ranges as byte offsets) and ``kept`` (the remaining bytes). A span may end
    inside a character; use ``make_valid_utf8(kept)`` to get readable text.
    """
    spark = docs.sparkSession
    join_keys = list(OWNER_KEY)
    texts = project(docs, doc_id="bigint(doc_id)", text=TEXT_SQL, **OWNER_KEY)
    scratch_path = new_scratch_path(spark)
    with scratch_scope():
        spans = _find_repeated_spans(texts, index, group_passages)
        spans_by_doc = _collect_by_document(
            spans, "spans", "shiftleft(bigint(start), 32) + end"
        )
        spans_by_doc.write.parquet(scratch_path)
    spans_by_doc = spark.read.schema(spans_by_doc.schema).parquet(scratch_path)
    candidates, unmatched = _split_candidate_texts(texts, spans_by_doc)
    annotated = union_by_name(
        candidates.join(spans_by_doc, join_keys, "left"), unmatched
    )
    return annotated.select("doc_id", "text", "spans").mapInArrow(
        _remove_spans_from_batches, _RESULT_DDL
    )


def _split_candidate_texts(
    texts: DataFrame, rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``texts`` into candidates that may match ``rows`` and the rest, which skip the shuffle."""
    bit_index = f"pmod(doc, {PREFILTER_BITS})"
    bits = project(
        rows, word=bitmap_word_index(bit_index), bit=bitmap_bit_mask(bit_index)
    )
    bitmap = broadcast(bits.groupBy("word").agg(*alias_aggregates(marks="bit_or(bit)")))
    joined = with_columns(texts, word=bitmap_word_index(bit_index)).join(
        bitmap, "word", "left"
    )
    is_candidate = expr(f"coalesce({bitmap_contains('marks', bit_index)}, false)")
    return joined.filter(is_candidate).select(texts.columns), joined.filter(
        ~is_candidate
    ).select(texts.columns)


def _collect_by_document(rows: DataFrame, output_col: str, item_sql: str) -> DataFrame:
    """Collect each document's distinct ``item_sql`` values into a sorted array.

    Repartitions first because a document's items are spread across all tasks: in a large corpus,
    map-side partial aggregation would only build single-item arrays.
    """
    aggregates = alias_aggregates(
        **{output_col: f"sort_array(collect_set({item_sql}))"}
    )
    return rows.repartition(*OWNER_KEY).groupBy(*OWNER_KEY).agg(*aggregates)


def _find_repeated_spans(
    texts: DataFrame, index: SuffixIndex, group_passages: int
) -> DataFrame:
    """Return the span covered by repeated windows in each matched suffix's passage.

    A duplicate passage is repeated in full and needs no window comparison. Crowded groups are
    deduplicated and split into shorter passages, whose windows share more bytes and therefore form
    smaller groups. The final round leaves single windows, where equality implies a repeat.
    Each round shuffles once and materializes only its spans and the unresolved passages.
    """
    length = index.min_match
    width = index.min_match - index.depth + 1
    span_dfs = []
    runs_by_doc = _collect_by_document(
        index.matches(), "runs", "struct(start, windows, lead)"
    )
    candidates, _ = _split_candidate_texts(texts, index.matches())
    # Sort so that a retried task builds the same chunks.
    matched = (
        candidates.join(runs_by_doc, list(OWNER_KEY))
        .drop("doc_id")
        .sortWithinPartitions(*OWNER_KEY)
    )
    source = matched
    read = partial(_extract_passages, length)
    while True:
        prefilter_limit, group_limit = (
            (_FEW, group_passages) if width > 1 else (inf, inf)
        )
        prefilter = partial(_prefilter_passages, read, length, width, prefilter_limit)
        grouped = _repartition_by_core(
            source.mapInArrow(prefilter, _SCREENED_DDL), length, width
        )
        compared = grouped.mapInArrow(
            partial(_compare_passages, length, group_limit), _PASSAGE_DDL
        )
        compared = materialize(compared, compression="zstd")
        span_dfs.append(
            compared.filter("lead IS NULL").select(*OWNER_KEY, "start", "end")
        )
        unresolved = compared.filter("lead IS NOT NULL")
        if width == 1 or unresolved.isEmpty():
            return union_by_name(*span_dfs)
        width = -(-width // _REFINEMENT_FACTOR)
        source = _split_passages(unresolved, length, width)
        read = iter


def _split_passages(passages: DataFrame, length: int, width: int) -> DataFrame:
    """Split passages so that each part's window leads fall into one cell of ``width`` values."""
    last_lead = f"lead - length(bytes) + {length}"
    cells = (
        f"explode(sequence(int(({last_lead}) DIV {width}) * {width}, lead, {width}))"
    )
    max_lead = f"least(lead, cell + {width - 1})"
    min_lead = f"greatest({last_lead}, cell)"
    return project(
        with_columns(passages, cell=cells),
        *OWNER_KEY,
        start=f"start + lead - {max_lead}",
        end=f"start + lead - {min_lead} + {length}",
        lead=max_lead,
        bytes=f"substring(bytes, lead - {max_lead} + 1, {max_lead} - {min_lead} + {length})",
    )


def _repartition_by_core(prefiltered: DataFrame, length: int, width: int) -> DataFrame:
    """Co-locate passages flagged ``home`` by group, and spread other rows across partitions.

    Equal windows have equal leads. ``core`` hashes the bytes shared by all windows of a cell,
    so two windows can only be equal if their passages have the same core.
    """
    shared_bytes = f"substring(bytes, lead % {width} + 1, {length - width + 1})"
    core = f"""CASE WHEN lead IS NULL THEN xxhash64(doc, variant, start)
        WHEN home THEN xxhash64(lead DIV {width}, {shared_bytes}) ELSE xxhash64(bytes) END"""
    return (
        with_columns(prefiltered, core=core)
        .drop("home")
        .repartition("core")
        .sortWithinPartitions("core")
    )


def _extract_passages(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the passage for each run of windows, or only its span if it is a confirmed repeat."""
    for batch in batches:
        texts = TextArray.of(batch["text"])
        all_runs = batch["runs"].flatten()
        all_row_indices = batch["runs"].value_parent_indices().to_numpy()
        for offset in range(0, len(all_runs), _NEIGHBOURS):
            chunk = slice(offset, offset + _NEIGHBOURS)
            runs, row_indices = all_runs[chunk], all_row_indices[chunk]
            starts = runs.field("start").to_numpy()
            leads = runs.field("lead")
            sizes = runs.field("windows").to_numpy() + length - 1
            excerpt_sizes = np.where(leads.is_valid(), sizes, 0)
            excerpts = texts.excerpts(
                texts.offsets[row_indices] + starts, excerpt_sizes
            )
            yield pa.record_batch(
                {
                    **{key: batch[key].take(row_indices) for key in OWNER_KEY},
                    "start": starts,
                    "end": starts + sizes,
                    "lead": leads,
                    "bytes": excerpts.to_arrow().cast(pa.binary()),
                }
            )


def _prefilter_passages(
    read: Callable,
    length: int,
    width: int,
    most: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate passages within each chunk and flag groups larger than ``most`` as crowded.

    Duplicates are emitted as spans. Only one passage of a crowded group is flagged ``home``; it
    propagates the ``crowded`` flag to the rest of the group after the shuffle.
    """

    def with_flags(
        rows: pa.RecordBatch, is_crowded: np.ndarray, is_home: np.ndarray
    ) -> pa.RecordBatch:
        return (
            _to_passage_batch(rows)
            .append_column("crowded", is_crowded)
            .append_column("home", is_home)
        )

    for chunk in read(batches):
        passages = chunk.filter(chunk["lead"].is_valid())
        first_indices, is_duplicate = _find_duplicate_keys(
            TextArray.of(passages["bytes"]).numbers()
        )
        for repeats in (
            chunk.filter(chunk["lead"].is_null()),
            passages.filter(is_duplicate),
        ):
            yield with_flags(
                _to_span_batch(repeats), *np.zeros((2, len(repeats)), bool)
            )

        distinct = passages.take(first_indices)
        texts, (cells, shifts) = TextArray.of(distinct["bytes"]), divmod(
            distinct["lead"].to_numpy(), width
        )
        core_ids = texts.grams(
            texts.offsets[:-1] + shifts, length - width + 1
        ).numbers()
        _, first_in_group, group_ids, group_sizes = np.unique_all(
            core_ids * np.int64(length) + cells
        )
        is_crowded = group_sizes[group_ids] > most
        yield with_flags(
            distinct,
            is_crowded,
            ~is_crowded | (first_in_group[group_ids] == np.arange(len(distinct))),
        )


def _compare_passages(
    length: int, most: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield repeated spans and the distinct passages of crowded groups, given rows sorted by ``core``.

    Buffers only the distinct passages of an incomplete group, or a single passage if it is crowded.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        yield _to_span_batch(batch.filter(batch["lead"].is_null()))
        passages = batch.filter(batch["lead"].is_valid())
        for offset in range(0, len(passages), _PASSAGES_PER_CHUNK):
            chunk = pa.concat_batches(
                [*pending, passages.slice(offset, _PASSAGES_PER_CHUNK)]
            )
            group_ids = np.unique_inverse(chunk["core"].to_numpy()).inverse_indices
            first_indices, is_duplicate = _find_duplicate_keys(
                group_ids * len(chunk) + TextArray.of(chunk["bytes"]).numbers()
            )
            group_sizes = np.bincount(group_ids[first_indices])
            is_crowded = (group_sizes > most) | (
                np.bincount(group_ids, np.asarray(chunk["crowded"])) > 0
            )
            distinct = chunk.take(first_indices)
            col_index = distinct.schema.get_field_index("crowded")
            distinct = distinct.set_column(
                col_index,
                distinct.field(col_index),
                is_crowded[group_ids[first_indices]],
            )
            num_ready = len(distinct) - (1 if is_crowded[-1] else group_sizes[-1])
            pending = [distinct.slice(num_ready)]
            results = _judge(distinct.slice(0, num_ready), length)
            yield pa.concat_batches(
                [_to_span_batch(chunk.filter(is_duplicate)), *results]
            )
    for distinct in pending:
        yield from _judge(distinct, length)


def _judge(passages: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Yield the crowded passages, then one span per remaining passage with a repeated window.

    A passage's windows overlap, so there are no gaps between its first and last repeated window.
    """
    yield _to_passage_batch(passages.filter(passages["crowded"]))
    _, shares_core = _find_duplicate_keys(passages["core"].to_numpy())
    candidates = passages.filter(shares_core & ~np.asarray(passages["crowded"]))
    if not len(candidates):
        return
    texts = TextArray.of(candidates["bytes"])
    window_counts = texts.lengths - length + 1
    window_ids = texts.grams(
        concat_ranges(texts.offsets[:-1], window_counts), length
    ).numbers()
    is_repeated = np.bincount(window_ids)[window_ids] > 1

    positions = concat_ranges(np.zeros_like(window_counts), window_counts)
    offsets = lengths_to_offsets(window_counts)[:-1]
    first = np.minimum.reduceat(np.where(is_repeated, positions, length), offsets)
    last = np.maximum.reduceat(np.where(is_repeated, positions, -1), offsets)
    starts = candidates["start"].to_numpy()
    yield _to_span_batch(
        candidates, start=starts + first, end=starts + last + length
    ).filter(last >= 0)


def _find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct key's first index, in key order, and a mask of all non-unique keys."""
    _, first_indices, inverse_indices, counts = np.unique_all(keys)
    return first_indices, counts[inverse_indices] > 1


def _to_passage_batch(
    rows: pa.RecordBatch, **changed: np.ndarray | pa.Array
) -> pa.RecordBatch:
    columns = {
        name: changed.get(name, rows[name]) for name in _ARROW_PASSAGE_SCHEMA.names
    }
    return pa.record_batch(columns).cast(_ARROW_PASSAGE_SCHEMA)


def _to_span_batch(rows: pa.RecordBatch, **bounds: np.ndarray) -> pa.RecordBatch:
    return _to_passage_batch(
        rows, **bounds, lead=pa.nulls(len(rows)), bytes=pa.nulls(len(rows))
    )


def _remove_spans_from_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = TextArray.of(batch["text"])
        bounds = np.column_stack(divmod(batch["spans"].flatten().to_numpy(), 1 << 32))
        offsets = lengths_to_offsets(
            batch["spans"].value_lengths().fill_null(0).to_numpy()
        )
        for first_row, chunk in texts.slices():
            rows = range(first_row, first_row + len(chunk))
            spans = [
                _merge_spans(bounds[offsets[row] : offsets[row + 1]].tolist())
                for row in rows
            ]
            deduplicated = [
                _remove_spans(chunk[row], row_spans)
                for row, row_spans in enumerate(spans)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].slice(first_row, len(chunk)),
                    "n_bytes": chunk.lengths,
                    "spans": pa.array(spans, _ARROW_SPANS_TYPE),
                    "kept": pa.array(deduplicated, pa.binary()),
                }
            )


def _merge_spans(spans: Iterable[list[int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ``spans``. The input must be sorted."""
    merged: list[tuple[int, int]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
