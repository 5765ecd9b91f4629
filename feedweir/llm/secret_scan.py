"""Credential detection and redaction using one combined DFA for all rules.

The combined DFA makes a single backward pass over the bytes to find every position where a match
of any rule starts. Each rule's own small DFA then runs forward from only those positions to find
the end of the match. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, make_valid_utf8, struct, when

from feedweir.llm.automata import SEPARATOR, compile_anchored_dfa, compile_reverse_dfa
from feedweir.llm.texts import TextArray, map_texts


@dataclass(frozen=True)
class Rule:
    """A ``secret`` pattern, and the ``context`` that must precede it but is not itself secret.

    Matches are leftmost-longest and non-overlapping within a rule. A match whose secret is
    shorter than ``min_length`` bytes consumes its input but is not reported.
    """

    kind: str
    secret: str
    min_length: int = 1
    context: str = ""


# Values assigned to sensitive key names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        min_length=8,
        context=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# The base rules, followed by the published formats of widely used credentials.
RULES = (
    *BASE_RULES,
    Rule("github", r"(gh[pousr]|github_pat)_[A-Za-z0-9_]+", min_length=40),
    Rule("slack", r"xox[abprs]-[0-9][A-Za-z0-9-]+", min_length=24),
    Rule("stripe", r"[sr]k_(live|test)_[A-Za-z0-9]+", min_length=28),
    Rule("google", r"AIza[A-Za-z0-9_-]+", min_length=39),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*", min_length=30),
    Rule(
        "bearer",
        r"[A-Za-z0-9+/_.=-]+",
        16,
        context=r"(?i:authorization:\x20*bearer)\x20+",
    ),
    Rule("url_login", r"[A-Za-z0-9_.%-]+:[A-Za-z0-9_.%!$*+=~-]+@", context="://"),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
)

_SPANS_DDL = "array<struct<kind: string, start: bigint, end: bigint>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    text_col: str = "text",
    output_col: str = "secrets",
    with_context: Collection[str] = (),
) -> DataFrame:
    """Add ``output_col`` with the ``kind``, ``start`` and ``end`` of every secret in ``text_col``.

    Positions are zero-based code point offsets with an exclusive end. Spans are sorted by start,
    then by rule order; spans of different rules may overlap. Null or empty texts have no spans.
    Each row is scanned independently, and an existing ``output_col`` is replaced.

    For the kinds listed in ``with_context``, the span covers the whole match, not just the secret.
    """
    find = SecretScanner(rules, with_context).find
    return docs.withColumn(
        output_col, map_texts(make_valid_utf8(text_col), find, _SPANS_DDL)
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    text_col: str = "text",
    length_col: str = "n_chars",
    mark: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret, or run of overlapping secrets, in ``text_col`` with ``mark``.

    If ``length_col`` exists, it is recomputed for redacted rows. All rows and columns are preserved,
    and rows without secrets, including those with null text, are unchanged.
    """
    redact = partial(SecretScanner(rules).redact, mark=mark)
    redacted = map_texts(make_valid_utf8(text_col), redact, "string")
    scanned = docs.select(struct("*").alias("old"), redacted.alias("redacted"))
    updated = scanned.old.withField(text_col, scanned.redacted)
    if length_col in docs.columns:
        updated = updated.withField(
            length_col, length(scanned.redacted).cast(docs.schema[length_col].dataType)
        )
    row = when(scanned.redacted.isNull(), scanned.old).otherwise(updated)
    return scanned.select(row.alias("row")).select("row.*")


class SecretScanner:
    """Scanner compiled from ``rules``. Spans include the context for kinds in ``with_context``."""

    def __init__(self, rules: Sequence[Rule], with_context: Collection[str] = ()):
        self._rules = tuple(rules)
        self._whole = [rule.kind in with_context for rule in rules]
        self._starts = compile_reverse_dfa(
            [f"({rule.context})({rule.secret})" for rule in rules]
        )
        self._parts = [
            (compile_anchored_dfa(rule.context), compile_anchored_dfa(rule.secret))
            for rule in rules
        ]
        if any(secret_dfa.accepts[0] for _, secret_dfa in self._parts):
            raise ValueError("A secret pattern must not match the empty string")

    def find(self, texts: TextArray) -> pa.Array:
        """Return the list of secret spans for each text."""
        findings: list[Sequence[tuple]] = [()] * len(texts)
        for row, spans in self._byte_spans(texts).items():
            continuation_offsets = np.flatnonzero(
                np.frombuffer(texts[row], np.uint8) & 0xC0 == 0x80
            )
            bounds = np.array([(start, end) for start, _, end in spans])
            bounds -= np.searchsorted(continuation_offsets, bounds)
            kinds = (self._rules[rule_index].kind for _, rule_index, _ in spans)
            findings[row] = [
                (kind, *span) for kind, span in zip(kinds, bounds.tolist())
            ]
        return pa.array(findings, _ARROW_SPANS_TYPE)

    def redact(self, texts: TextArray, mark: str) -> pa.Array:
        """Return each text with its secrets replaced by ``mark``, or null if it has none."""
        redacted: list[bytes | None] = [None] * len(texts)
        for row, spans in self._byte_spans(texts).items():
            text, segments, cursor = texts[row], [], 0
            for start, _, end in spans:
                if start >= cursor:
                    segments.append(text[cursor:start])
                cursor = max(cursor, end)
            redacted[row] = mark.encode().join([*segments, text[cursor:]])
        return pa.array(redacted, pa.string())

    def _byte_spans(self, texts: TextArray) -> dict[int, list[tuple[int, int, int]]]:
        """Map each row with secrets to its sorted ``(start, rule_index, end)`` byte spans."""
        data = np.insert(texts.data, texts.offsets[1:], SEPARATOR)
        delimited = TextArray(data, texts.offsets + np.arange(len(texts) + 1))
        states = self._starts.scan(data[::-1])[::-1]
        starts = np.flatnonzero((self._starts.accepts != 0)[states])
        rule_masks = self._starts.accepts[states[starts]]
        content = data.tobytes()
        spans = [
            (start, rule_index, end)
            for rule_index in range(len(self._rules))
            for start, end in self._matches(
                rule_index, content, starts[rule_masks >> rule_index & 1 == 1]
            )
        ]
        spans_by_row: dict[int, list[tuple[int, int, int]]] = {}
        for start, rule_index, end in sorted(spans):
            row = int(delimited.owners(start))
            offset = int(delimited.offsets[row])
            spans_by_row.setdefault(row, []).append(
                (start - offset, rule_index, end - offset)
            )
        return spans_by_row

    def _matches(
        self, rule_index: int, content: bytes, starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the secret spans for one rule, given all of its match start positions."""
        context_dfa, secret_dfa = self._parts[rule_index]
        index = 0
        while index < len(starts):
            start = int(starts[index])
            context_ends = context_dfa.match_ends(content, start)
            end, secret_start = max(
                (end, pos)
                for pos in context_ends
                for end in secret_dfa.match_ends(content, pos)
            )
            if end - secret_start >= self._rules[rule_index].min_length:
                yield start if self._whole[rule_index] else secret_start, end
            index = np.searchsorted(starts, end)
