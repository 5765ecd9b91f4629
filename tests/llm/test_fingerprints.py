"""Tests that SimHash fingerprints and block-based pair search match a brute-force reference."""

from __future__ import annotations

import re
from itertools import combinations

import pytest

from feedweir.llm.fingerprints import (
    count_neighbours,
    fingerprint_documents,
    find_near_fingerprint_pairs,
)
from tests.llm import brute_force
from tests.llm.brute_force import make_clustered_fingerprints, hamming_distance
from tests.llm.samples import to_multiset, make_corpus, make_edge_case_rows, prose
from tests.support import make_df, rows


def fingerprint(text: str | None) -> int:
    return brute_force.simhash((text or "").lower(), 2, lambda term: min(len(term), 24))


@pytest.mark.parametrize("records", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_fingerprints_match_brute_force_on_edge_cases(spark, records):
    docs = make_corpus(
        spark, records, "fingerprint", "words", "keys", "variant", "weight", "place"
    )
    expected = [(doc_id, fingerprint(text)) for doc_id, text in records]
    assert to_multiset(fingerprint_documents(docs)) == to_multiset(expected)


def test_edited_text_has_smaller_hamming_distance_than_unrelated_text(spark):
    text = prose(1, 500)
    records = [(0, text), (1, f"{text} {prose(2, 10)}"), (2, prose(3, 500))]
    (_, original), (_, edited), (_, unrelated) = rows(
        fingerprint_documents(make_corpus(spark, records))
    )
    assert (
        hamming_distance(original, edited)
        < 10
        < 20
        < hamming_distance(original, unrelated)
    )


@pytest.mark.parametrize(
    ("radius", "blocks", "tile"), [(3, 6, 256), (3, 4, 7), (1, 2, 16)]
)
def test_finds_each_pair_within_radius_exactly_once(spark, radius, blocks, tile):
    values = make_clustered_fingerprints(seed=radius, centres=4, members=90)
    df = make_df(
        spark, "fingerprint BIGINT", [(value,) for value in [*values, *values, None]]
    )
    expected = [
        pair for pair in combinations(values, 2) if hamming_distance(*pair) <= radius
    ]
    assert (
        expected
        and rows(find_near_fingerprint_pairs(df, radius, blocks, tile)) == expected
    )


def test_counts_neighbours_per_row(spark):
    records = [
        (5, 0, "x"),
        (5, 0, "x"),
        (None, 7, "x"),
        (2, 63, "x"),
        (1, -1, "x"),
        (9, None, "x"),
    ]
    df = make_df(spark, "doc_id BIGINT, fingerprint BIGINT, n_near STRING", records)
    expected = [
        (5, 2, 5),
        (5, 2, 5),
        (None, 3, 2),
        (2, 1, 2),
        (1, 0, 1),
        (9, None, None),
    ]
    assert to_multiset(
        count_neighbours(df), "doc_id", "n_near", "first_near_id"
    ) == to_multiset(expected)
    assert count_neighbours(df.limit(0)).isEmpty()


def test_fingerprint_plan_has_no_python_udfs_and_one_shuffle(spark, data_dir, capsys):
    fingerprint_documents(
        spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Pandas", plan) and plan.count("Exchange") == 1


def test_rejects_too_few_blocks_for_radius(spark):
    with pytest.raises(ValueError, match="more blocks"):
        find_near_fingerprint_pairs(
            make_df(spark, "fingerprint BIGINT", []), radius=3, blocks=3
        )
