"""Speculative byte-level BPE: tokenize greedily, verify, and fall back to merging on failure.

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair is the encoding
of its own bytes (Berglund and van der Merwe, 2023). Greedy longest-match therefore proposes tokens
for all distinct words in a batch, every pair is checked in bulk, and only words with an invalid
pair are re-encoded with BPE merges. No shuffle is required.
"""

from __future__ import annotations

import heapq
import re
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from feedweir.llm.texts import (
    TextArray,
    nondeterministic_arrow_udf,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)
from feedweir.llm.vocabulary import NO_MERGE, Vocabulary
from feedweir.llm.words import find_word_boundaries

# Vectorised loops take up to one iteration per byte, so words longer than this would stall a batch.
_LONG_WORD_BYTES = 48

# Encodings have one entry per byte: the id of the token starting there, or else this marker.
_CONTINUATION_MARKER = -1


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Add ``output_col`` with the token ids of ``text_col``; null or empty text has no tokens.

    Special token strings are encoded as those tokens. No special tokens are added, and there is no
    truncation or padding. Malformed UTF-8 is encoded as U+FFFD. Rows are encoded independently,
    including duplicates, and an existing ``output_col`` is replaced.
    """
    token_ids = map_texts(
        make_valid_utf8(text_col), partial(encode, vocabulary), "array<int>"
    )
    return docs.withColumn(output_col, token_ids)


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output_col: str = "n_tokens",
) -> DataFrame:
    """Like :func:`encode_texts`, but return only the token count from the Python worker."""

    def count_batch(texts: TextArray) -> pa.Array:
        return encode(vocabulary, texts).value_lengths().cast(pa.int64())

    return docs.withColumn(
        output_col, map_texts(make_valid_utf8(text_col), count_batch, "bigint")
    )


def decode_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add ``output_col`` with the text decoded from ``ids_col``, including special tokens.

    A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 becomes
    U+FFFD. An existing ``output_col`` is replaced.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return decode(vocabulary, id_lists)

    return docs.withColumn(
        output_col, nondeterministic_arrow_udf(decode_batch, "string")(ids_col)
    )


def encode(vocabulary: Vocabulary, texts: TextArray) -> pa.Array:
    """Encode each text as a list of token ids."""
    words = _pretokenize(vocabulary, texts)
    dict_array = words.to_arrow().dictionary_encode()
    unique_words = TextArray.of(dict_array.dictionary)
    word_indices = dict_array.indices.to_numpy()

    tokens = tokenize_greedily(vocabulary, unique_words)
    incompatible = find_incompatible_words(vocabulary, unique_words, tokens)
    fallback_positions = concat_ranges(
        unique_words.offsets[incompatible], unique_words.lengths[incompatible]
    )
    tokens[fallback_positions] = apply_bpe_merges(
        vocabulary, unique_words.take(incompatible)
    )
    for special_token, token_id in vocabulary.specials.items():
        if (word_index := dict_array.dictionary.index(special_token).as_py()) >= 0:
            tokens[
                unique_words.offsets[word_index] : unique_words.offsets[word_index + 1]
            ] = _CONTINUATION_MARKER
            tokens[unique_words.offsets[word_index]] = token_id

    token_offsets = lengths_to_offsets(tokens != _CONTINUATION_MARKER)[
        unique_words.offsets
    ]
    word_tokens = pa.ListArray.from_arrays(
        token_offsets, tokens[tokens != _CONTINUATION_MARKER]
    ).take(word_indices)
    word_offsets = np.searchsorted(words.offsets, texts.offsets)
    return pa.ListArray.from_arrays(
        word_tokens.offsets.take(word_offsets), word_tokens.values
    )


def decode(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    """Decode each list of token ids to text."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= vocabulary.size))
    pieces = vocabulary.spellings.take(valid_ids)
    token_offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    texts = TextArray(pieces.data, pieces.offsets[token_offsets])
    return pa.array(
        [texts[row].decode(errors="replace") for row in range(len(texts))], pa.string()
    )


def tokenize_greedily(vocabulary: Vocabulary, words: TextArray) -> np.ndarray:
    """Tokenize each word from left to right by greedy longest match."""
    starts = words.offsets[:-1]
    ends = words.offsets[1:]
    tokens, longest_matches = np.full(
        (2, len(words.data)), _CONTINUATION_MARKER, np.int32
    )
    # Precompute matches at every position of long words, which would otherwise need many small lookups.
    is_long = words.lengths > _LONG_WORD_BYTES
    positions = concat_ranges(starts[is_long], words.lengths[is_long])
    longest_matches[positions] = vocabulary.longest_matches(
        words.data, positions, ends[words.owners(positions)]
    )
    token_lengths = vocabulary.spellings.lengths
    while len(starts):
        if (missing := longest_matches[starts] == _CONTINUATION_MARKER).any():
            longest_matches[starts[missing]] = vocabulary.longest_matches(
                words.data, starts[missing], ends[missing]
            )
        tokens[starts] = longest_matches[starts]
        starts = starts + token_lengths[longest_matches[starts]]
        starts, ends = starts[starts < ends], ends[starts < ends]
    return tokens


def find_incompatible_words(
    vocabulary: Vocabulary, words: TextArray, tokens: np.ndarray
) -> np.ndarray:
    """Return the indices of words that contain an incompatible pair of adjacent ``tokens``."""
    starts = np.flatnonzero(tokens != _CONTINUATION_MARKER)
    word_indices = words.owners(starts)
    ids = tokens[starts]
    pairs = np.flatnonzero(word_indices[:-1] == word_indices[1:])
    return np.unique(
        word_indices[pairs[~vocabulary.compatible(ids[pairs], ids[pairs + 1])]]
    )


def apply_bpe_merges(vocabulary: Vocabulary, words: TextArray) -> np.ndarray:
    """Starting from bytes, repeatedly apply each word's lowest-rank merge, leftmost on ties."""
    tokens = vocabulary.byte_ids[words.data]
    is_short = words.lengths <= _LONG_WORD_BYTES
    _merge_vectorised(
        vocabulary, tokens, words.offsets[:-1][is_short], words.lengths[is_short]
    )
    for word_index in np.flatnonzero(~is_short):
        span = slice(words.offsets[word_index], words.offsets[word_index + 1])
        tokens[span] = _merge_by_heap(vocabulary, tokens[span].tolist())
    return tokens


def _pretokenize(vocabulary: Vocabulary, texts: TextArray) -> TextArray:
    """Split texts into words. A special token is a single word and splits the surrounding text."""
    starts, ends = _find_special_token_spans(vocabulary, texts)
    segments = TextArray(
        texts.data, np.sort(np.concatenate([texts.offsets, starts, ends]))
    )
    is_boundary = find_word_boundaries(segments, vocabulary.classes)
    is_boundary[concat_ranges(starts + 1, ends - starts - 1)] = False
    return TextArray(texts.data, np.flatnonzero(is_boundary))


def _find_special_token_spans(vocabulary: Vocabulary, texts: TextArray) -> np.ndarray:
    longest_first = sorted(vocabulary.specials, key=len, reverse=True)
    pattern = re.compile(b"|".join(map(re.escape, longest_first)))
    data = texts.data.data
    spans = []
    if longest_first and pattern.search(data):
        text_bounds = pairwise(texts.offsets.tolist())
        spans = [
            match.span()
            for bounds in text_bounds
            for match in pattern.finditer(data, *bounds)
        ]
    return np.array(spans, np.int64).reshape(-1, 2).T


def _merge_vectorised(
    vocabulary: Vocabulary, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> None:
    """Merge the ``tokens`` of the given words in place, one merge per word per iteration."""
    positions = concat_ranges(starts, lengths)
    ranks, stale = np.empty(len(positions), np.int64), np.ones(len(positions), bool)
    while len(lengths):
        offsets = lengths_to_offsets(lengths)
        ranks[offsets[1:] - 1], stale[offsets[1:] - 1] = NO_MERGE, False
        pairs = np.flatnonzero(stale)
        ranks[pairs] = vocabulary.ranks(
            tokens[positions[pairs]], tokens[positions[pairs + 1]]
        )
        best_merges = np.minimum.reduceat(
            ranks << 32 | np.arange(len(positions)), offsets[:-1]
        )
        has_merge = best_merges >> 32 != NO_MERGE
        left = best_merges[has_merge] & 0xFFFFFFFF
        tokens[positions[left]], tokens[positions[left + 1]] = (
            vocabulary.merged[ranks[left]],
            _CONTINUATION_MARKER,
        )
        stale[pairs], stale[left - 1], stale[left] = False, True, True
        is_active = np.repeat(has_merge, lengths)
        is_active[left + 1] = False
        positions, ranks, stale = (
            array.compress(is_active) for array in (positions, ranks, stale)
        )
        lengths = lengths[has_merge] - 1


def _merge_by_heap(vocabulary: Vocabulary, tokens: list[int]) -> list[int]:
    """Merge one word of any length in O(n log n), using a heap and a linked list of tokens."""
    end = len(tokens)
    next_pos = list(range(1, end + 1))
    prev_pos = list(range(-1, end))
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(position: int) -> None:
        if position >= 0 and next_pos[position] < end:
            pair = tokens[position], tokens[next_pos[position]]
            if (rank := vocabulary.rank(*pair)) != NO_MERGE:
                heapq.heappush(heap, (rank, position, *pair))

    for position in range(end):
        push_candidate(position)
    while heap:
        rank, position, left, right = heapq.heappop(heap)
        right_pos = next_pos[position]
        if tokens[position] == left and right_pos < end and tokens[right_pos] == right:
            tokens[position], tokens[right_pos] = (
                int(vocabulary.merged[rank]),
                _CONTINUATION_MARKER,
            )
            next_pos[position] = next_pos[right_pos]
            prev_pos[next_pos[position]] = position
            push_candidate(prev_pos[position])
            push_candidate(position)
    return tokens
