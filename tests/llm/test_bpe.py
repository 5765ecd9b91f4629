"""Tests that byte-level BPE matches the tokenizers library and the standard merge algorithm."""

from __future__ import annotations

import os
import sys
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedweir.llm import bpe, reports
from feedweir.llm.texts import TextArray
from feedweir.llm.vocabulary import Vocabulary
from tests.llm.samples import (
    to_multiset,
    make_corpus,
    make_edge_case_rows,
    prose,
    load_sample_rows,
)

FRAGMENTS = [
    *"' 's 't 're 've 'm 'll 'd 'S r l a aa the ing 0 123 ! ... <| |> é 漢 😀 ² ٣".split(),
    *[
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\x1c",
        "\0",
        chr(0x85),
        chr(0xA0),
        chr(0x2003),
        chr(0x3000),
    ],
    "<|endoftext|>",
    "endoftext",
]


def encode_texts(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    return bpe.encode(
        vocabulary, TextArray.of(pa.array(texts, pa.string()))
    ).to_pylist()


def reference_token_ids(tokenizer, texts: list[str | None]) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_encode_matches_reference_for_arbitrary_text(vocabulary, tokenizer, texts):
    assert encode_texts(vocabulary, texts) == reference_token_ids(tokenizer, texts)


def test_character_classes_match_reference_across_unicode_planes(vocabulary, tokenizer):
    code_points = [*range(1, 0xD800, 7), *range(0xE000, sys.maxunicode, 61)]
    texts = [f"a{chr(cp)}1{chr(cp)}!{chr(cp)}'s" for cp in code_points]
    assert encode_texts(vocabulary, texts) == reference_token_ids(tokenizer, texts)


def test_encode_matches_reference_for_very_long_words(vocabulary, tokenizer):
    texts = [
        "a" * 20_001,
        "=" * 3_333,
        " " * 500 + "x",
        prose(1, 3_000).replace(" ", ""),
        "7" * 99,
    ]
    assert encode_texts(vocabulary, texts) == reference_token_ids(tokenizer, texts)


def test_special_tokens_do_not_span_text_boundaries(vocabulary, tokenizer):
    texts = ["a<|endof", "text|> <|endoftext|> b'", "s"]
    assert encode_texts(vocabulary, texts) == reference_token_ids(tokenizer, texts)


def test_verification_flags_exactly_the_words_where_greedy_differs_from_bpe(vocabulary):
    words = TextArray.of(pa.array(sorted(set(prose(2, 4_000).split()))))
    greedy = bpe.tokenize_greedily(vocabulary, words)
    exact = bpe.apply_bpe_merges(vocabulary, words)
    spans = enumerate(pairwise(words.offsets))
    mismatches = [
        i for i, (start, end) in spans if (greedy[start:end] != exact[start:end]).any()
    ]
    assert 0 < len(mismatches) < len(words)
    assert bpe.find_incompatible_words(vocabulary, words, greedy).tolist() == mismatches


def test_encode_skips_tokens_unreachable_by_merges():
    tokens = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"abc": 258,
    }
    small_vocabulary = Vocabulary(
        tokens, [(b"b", b"c"), (b"a", b"b"), (b"ab", b"c")], {}
    )
    assert encode_texts(small_vocabulary, ["abc", "abd"]) == [[97, 256], [257, 100]]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)), min_size=1)
)
def test_decode_matches_reference_for_arbitrary_ids(vocabulary, tokenizer, token_ids):
    decoded = bpe.decode(
        vocabulary, pa.array(token_ids, pa.list_(pa.int32()))
    ).to_pylist()
    assert decoded == tokenizer.decode_batch(token_ids, skip_special_tokens=False)


def test_nulls_and_invalid_ids_decode_to_empty_strings(vocabulary):
    token_ids = pa.array([None, [64, None, -5, 65]], pa.list_(pa.int32()))
    assert bpe.decode(vocabulary, token_ids).to_pylist() == ["", "ab"]


@pytest.mark.parametrize("records", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_rows_round_trip(spark, vocabulary, tokenizer, records):
    docs = make_corpus(spark, records, "token_ids", "decoded")
    result = bpe.decode_tokens(bpe.encode_texts(docs, vocabulary), vocabulary)
    expected_ids = reference_token_ids(tokenizer, [text for _, text in records])
    assert to_multiset(result) == to_multiset(
        (*row, ids, row[1] or "") for row, ids in zip(records, expected_ids)
    )


def test_invalid_utf8_is_encoded_as_replacement_characters(
    spark, vocabulary, tokenizer
):
    # Synthetic input containing intentionally invalid UTF-8.
    docs = spark.sql("SELECT CAST(X'61E262' AS STRING) AS text")
    actual = bpe.encode_texts(docs, vocabulary).select("token_ids").first()[0]
    assert [actual] == reference_token_ids(tokenizer, ["a\N{REPLACEMENT CHARACTER}b"])


def test_round_trip_report_hashes_token_ids_and_text(spark, data_dir, tokenizer):
    records = load_sample_rows(data_dir)
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), ids in zip(
            records, reference_token_ids(tokenizer, [text for _, text in records])
        )
    ]
    assert to_multiset(
        reports.token_round_trip(spark, f"{data_dir}/sf0.001")
    ) == to_multiset(expected)
