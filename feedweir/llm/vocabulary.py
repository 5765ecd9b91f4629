"""An array-backed byte-level BPE vocabulary with vectorised lookups."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from feedweir.llm.texts import TextArray
from feedweir.llm.words import character_classes

NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """BPE token ids, merge rules in priority order, and special tokens that are never split."""

    def __init__(
        self,
        tokens: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[bytes, int],
    ):
        id_to_token = {
            token_id: token
            for token, token_id in [*tokens.items(), *special_tokens.items()]
        }
        self.size = max(id_to_token) + 1
        self.spellings = TextArray.of(
            pa.array(map(id_to_token.get, range(self.size)), pa.binary())
        )
        self.specials = dict(special_tokens)
        self.classes = character_classes()
        self.byte_ids = np.array(
            [tokens[bytes([byte])] for byte in range(256)], np.int32
        )

        merge_table = [
            (tokens[left], tokens[right], tokens[left + right])
            for left, right in merges
        ]
        self._left, self._right, self.merged = (
            np.array(merge_table, np.int32).reshape(-1, 3).T
        )
        self._merges = pd.Index(self._pair_keys(self._left, self._right))
        ranks = np.arange(len(merges))
        self._rank_of = np.full(self.size, -1)
        self._rank_of[self.merged] = ranks
        max_input_rank = np.maximum(
            self._rank_of[self._left], self._rank_of[self._right]
        )
        if (self._rank_of[self.merged] != ranks).any() or (
            max_input_rank >= ranks
        ).any():
            raise ValueError(
                "Each merge must make a new token out of tokens made before it"
            )
        self._build_trie(
            {id_to_token[token_id]: token_id for token_id in self._reachable()}
        )

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a byte-level BPE file in the JSON format of the ``tokenizers`` library."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        _require_byte_level(config)
        model = config["model"]
        byte_decoder = _unicode_to_bytes()

        def to_bytes(token: str) -> bytes:
            return token.translate(byte_decoder).encode("latin-1")

        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            {
                to_bytes(token): token_id
                for token, token_id in model["vocab"].items()
                if token not in added_tokens
            },
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            {token.encode(): token_id for token, token_id in added_tokens.items()},
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each token pair's merge rank (0 merges first), or ``NO_MERGE`` if it has none."""
        indices = self._merges.get_indexer(self._pair_keys(left, right))
        return np.where(indices < 0, NO_MERGE, indices)

    def rank(self, left: int, right: int) -> int:
        """Return the merge rank of a single pair. See :meth:`ranks`."""
        key = left * self.size + right
        return self._merges.get_loc(key) if key in self._merges else NO_MERGE

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = NO_MERGE,
    ) -> np.ndarray:
        """Check whether BPE-encoding each token pair's concatenated bytes yields the same pair.

        The merges that produced the two tokens are undone in reverse order. A pair is incompatible
        if the tokens at its boundary could have merged before the step that was just undone or,
        initially, at a rank below ``rank_limit``.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        while len(pair_indices):
            merges_earlier = self.ranks(left, right) < rank_limit
            is_compatible[pair_indices[merges_earlier]] = False
            active = ~merges_earlier & (
                np.maximum(self._rank_of[left], self._rank_of[right]) >= 0
            )
            pair_indices = pair_indices[active]
            left = left[active]
            right = right[active]
            left_rank = self._rank_of[left]
            right_rank = self._rank_of[right]
            undo_left = left_rank > right_rank
            # Equal ranks merge left to right: the left token, the boundary, then the right token.
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left_rank], left)
            right = np.where(undo_left, right, self._left[right_rank])
        return is_compatible

    def longest_matches(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the id of the longest token that is a prefix of each ``data[start:end]``."""
        longest_ids = self.byte_ids[data[starts]]
        indices = np.arange(len(starts))
        nodes = data[starts].astype(np.int64)
        positions = starts + 1
        while len(active := np.flatnonzero((nodes >= 0) & (positions < ends))):
            indices = indices[active]
            positions = positions[active]
            ends = ends[active]
            nodes = self._trie.get_indexer(nodes[active] * 256 + data[positions])
            matched = np.flatnonzero((nodes >= 0) & (self._token_at[nodes] >= 0))
            longest_ids[indices[matched]] = self._token_at[nodes[matched]]
            positions += 1
        return longest_ids

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * self.size + right

    def _reachable(self) -> set[int]:
        """Return the ids of tokens that encode to themselves, the only ones BPE can produce."""
        reachable = set(self.byte_ids.tolist())
        is_compatible = self.compatible(
            self._left, self._right, np.arange(len(self.merged))
        )
        for left, right, merged in np.c_[self._left, self._right, self.merged][
            is_compatible
        ].tolist():
            if left in reachable and right in reachable:
                reachable.add(merged)
        return reachable

    def _build_trie(self, tokens: Mapping[bytes, int]) -> None:
        """Build the trie, numbering shorter prefixes first so that a byte's node id is its value."""
        prefixes = {token[:end] for token in tokens for end in range(1, len(token) + 1)}
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {
            prefix: node for node, prefix in enumerate([b"", *sorted_prefixes], -1)
        }
        self._trie = pd.Index(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in sorted_prefixes]
        )
        self._token_at = np.array(
            [tokens.get(prefix, -1) for prefix in sorted_prefixes], np.int32
        )


def _require_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("Only plain byte-level BPE without normalisation is supported")


def _unicode_to_bytes() -> dict[int, int]:
    """Map code points from U+0100 up to the unprintable bytes they encode in vocabulary files."""
    unprintable = (
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    )
    return dict(enumerate(unprintable, 0x100))
