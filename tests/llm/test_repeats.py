"""Tests that suffix-array deduplication matches a brute-force sliding-window count."""

from __future__ import annotations

import json
import random
import re
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedweir.llm import reports
from feedweir.llm.repeats import remove_indexed_repeats, remove_repeats
from feedweir.llm.suffix_index import SuffixIndex, select_minimizers
from feedweir.llm.texts import TextArray
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    Row,
    to_multiset,
    make_corpus,
    make_edge_case_rows,
    prose,
    load_sample_rows,
)
from tests.support import make_df


def brute_force_remove_repeats(records: list[Row], min_match: int) -> list[tuple]:
    """Return the ID, size in bytes, removed spans and remaining bytes for each document."""
    texts = [(text or "").encode() for _, text in records]
    counts = Counter(
        t[i : i + min_match] for t in texts for i in range(len(t) - min_match + 1)
    )
    results = []
    for (doc_id, _), text in zip(records, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - min_match + 1):
            if counts[text[start : start + min_match]] > 1:
                removal_mask[start : start + min_match] = b"\1" * min_match
        spans = [run.span() for run in re.finditer(b"\1+", removal_mask)]
        remaining = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append((doc_id, len(text), spans, remaining))
    return results


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text("ab", max_size=90), min_size=1, max_size=5))
def test_each_window_has_one_minimizer_determined_by_its_content(strings):
    texts = TextArray.of(pa.array(strings))
    offset_by_content = {}
    window_starts = []
    for start, num_windows, suffix_start in zip(
        *select_minimizers(texts, min_match=14, depth=8)
    ):
        for window_start in range(start, start + num_windows):
            content = texts.data[window_start : window_start + 14].tobytes()
            offset = suffix_start - window_start
            assert (
                0 <= offset <= 6
                and offset_by_content.setdefault(content, offset) == offset
            )
            window_starts.append(window_start)
    assert window_starts == [
        i for start, end in pairwise(texts.offsets) for i in range(start, end - 13)
    ]


def test_handles_edge_case_rows_and_min_match_boundary(spark):
    shared = prose(20, 99).replace("é", "e").replace("ß", "s").replace("ñ", "n")
    short = "x7" * 99
    records = [
        *make_edge_case_rows(),
        (20, f"A{shared[:200]}A"),
        (21, f"B{shared[:200]}B"),
        (22, f"C{shared[250:449]}C"),
        (23, f"D{shared[250:449]}D"),
        (24, "z" * 200),
        (25, "y" * 201),
        (26, short + short),
        (27, prose(27, 60) + "|" + prose(28, 30) + "|" + prose(27, 60)),
        (28, "é" + prose(29, 50) + "é"),
        (29, "ũ" + prose(29, 50) + "ß"),
    ]
    docs = make_corpus(
        spark, records, "doc", "variant", "spans", "kept", "start", "runs"
    )
    assert to_multiset(remove_repeats(docs, batches=2)) == to_multiset(
        brute_force_remove_repeats(records, 200)
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_repeats(make_corpus(spark, []), batches=1).isEmpty()


def test_index_merges_equal_size_levels_and_persists_across_instances(spark, tmp_path):
    index_path = str(tmp_path / "an index")
    records = []
    level_sizes = []
    for day in range(5):
        batch = [(day, prose(day, 30)), (10 + day, f"{day}{prose(day // 2, 9)}")]
        index = SuffixIndex(spark, index_path, min_match=24, depth=10, buckets=3)
        index.add(f"day {day}", make_corpus(spark, batch))
        index.add(f"day {day}", make_corpus(spark, batch))
        records += batch
        level_sizes.append(index.level_sizes)
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    merged_level, _ = json.loads(
        Path(index_path, "versions", "00000005.json").read_text()
    )["levels"][0]
    prefixes = pq.read_table(Path(index_path, merged_level))["prefix"]
    assert len(prefixes) == len(prefixes.unique())
    result = remove_indexed_repeats(
        make_corpus(spark, records), SuffixIndex(spark, index_path)
    )
    assert to_multiset(result) == to_multiset(brute_force_remove_repeats(records, 24))


def test_splitting_skewed_groups_does_not_change_result(spark, tmp_path):
    rng, shared = random.Random(0), prose(3, 12)

    def make_noise() -> str:
        return "".join(rng.choices("ab", k=rng.randint(0, 25)))

    records = [
        (n, make_noise() + shared[: rng.choice([20, 35, 70])] + make_noise())
        for n in range(300)
    ]
    docs = make_corpus(spark, records)
    index = SuffixIndex(spark, str(tmp_path), min_match=40, depth=8)
    index.add("all", docs)
    assert to_multiset(
        remove_indexed_repeats(docs, index, group_passages=3)
    ) == to_multiset(brute_force_remove_repeats(records, 40))


def test_adding_batch_runs_one_shuffle_and_one_write_regardless_of_levels_merged(
    spark, tmp_path
):
    index = SuffixIndex(spark, str(tmp_path), min_match=24, depth=10)
    sc = spark.sparkContext
    records = [(doc_id, f"{prose(doc_id, 30)} {prose(9, 9)}") for doc_id in range(4)]
    for doc_id, text in records:
        job_group = f"{tmp_path} {doc_id}"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            index.add(str(doc_id), make_df(spark, DOCUMENTS_SCHEMA, [(doc_id, text)]))
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert len(sc.statusTracker().getJobIdsForGroup(job_group)) == 2
    assert to_multiset(
        remove_indexed_repeats(make_corpus(spark, records), index)
    ) == to_multiset(brute_force_remove_repeats(records, 24))


def test_finds_all_matches_when_only_some_tasks_detect_skew(spark, tmp_path, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng = random.Random(1)
    phrases = [prose(seed, 12)[:26] for seed in range(3)]

    def make_noise() -> str:
        return "".join(rng.choices("abc", k=rng.randint(0, 20)))

    records = [
        (n, make_noise() + rng.choice(phrases) + make_noise()) for n in range(1_500)
    ]
    docs = make_corpus(spark, records)
    index = SuffixIndex(spark, str(tmp_path), min_match=40, depth=8)
    index.add("all", docs)
    assert to_multiset(remove_indexed_repeats(docs, index)) == to_multiset(
        brute_force_remove_repeats(records, 40)
    )


def test_rejects_min_match_below_8_bytes(spark, tmp_path):
    with pytest.raises(ValueError, match="8 bytes"):
        SuffixIndex(spark, str(tmp_path), min_match=7)


def test_repeated_passages_report_matches_brute_force(spark, data_dir):
    expected = [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, size, spans, remaining in brute_force_remove_repeats(
            load_sample_rows(data_dir), 200
        )
    ]
    assert any(0 < removed < size for _, size, removed, _, _ in expected)
    assert to_multiset(
        reports.repeated_passages(spark, f"{data_dir}/sf0.001")
    ) == to_multiset(expected)
