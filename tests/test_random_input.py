"""Fuzz tests comparing the cleaning rules with plain Python references on synthetic strings."""

from __future__ import annotations

import json
import re
from datetime import UTC, datetime
from random import Random

from feedweir.operators.cleaning import coerce_records, normalize_records
from feedweir.operators.payloads import get_response_statuses
from tests.support import RUN_TIME, make_df, rows

WHITESPACE_CHARS = " \t\n\xa0\ufeff"
NUMBERS = [
    "12",
    "007",
    "2147483647",
    "-1.5e3",
    ".5",
    "0x1F",
    "0b11",
    "+Infinity",
    "1.005",
]
TIMES = [
    "2024-02-29",
    "2024-11-03T01:30:00.123Z",
    "2024-12-31 23:59+05:30",
    "2024-03-10T02:30:15",
]
HOUR_MINUTE_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"
ISO_TIMESTAMP_PATTERN = re.compile(
    rf"\d{{4}}-\d\d-\d\d([T ]{HOUR_MINUTE_PATTERN}(:\d\d(\.\d+)?)?(Z|[+-]{HOUR_MINUTE_PATTERN})?)?"
)


def mutate_strings(texts: list[str], alphabet: str, count: int) -> list[str]:
    """Return variants of ``texts`` with up to three characters inserted, replaced or removed."""
    rng, variants = Random(0), set()
    for text in rng.choices(texts, k=count):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        variants.add(text)
    return sorted(variants)


def reference_decimal(text: str) -> float | None:
    try:
        return (
            float(text)
            if set(text.replace("Infinity", "")) <= set("0123456789+-.eE")
            else None
        )
    except ValueError:
        return None


def reference_number(text: str) -> float:
    if re.fullmatch("0(x[0-9a-f]+|o[0-7]+|b[01]+)", text.lower()):
        return int(text, 0)
    return reference_decimal(text) or 0


def reference_id(digits: str) -> int | None:
    number = int(digits, 16 if "x" in digits else 10) if digits not in ("", "0x") else 0
    return number if 0 < number < 2**31 else None


def reference_timestamp(text: str) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(
            text if ISO_TIMESTAMP_PATTERN.fullmatch(text) else ""
        )
    except ValueError:
        return None
    timestamp = timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp
    return timestamp.replace(
        microsecond=timestamp.microsecond // 1000 * 1000, tzinfo=None
    )


def reference_element_count(body: str) -> int | None:
    try:
        elements = json.loads(body)
    except ValueError:
        return None
    if not isinstance(elements, list) or None in elements:
        return None
    records = [element for element in elements if isinstance(element, dict)]
    values = [record.get(key) for record in records for key in ("name", "status")]
    return (
        len(elements)
        if all(isinstance(value, str | None) for value in values)
        else None
    )


def test_lenient_number_parsing_matches_reference(spark):
    texts = mutate_strings(NUMBERS, f"0189+-.,_eExXobdfp{WHITESPACE_CHARS}", 20_000)
    feed_df = make_df(spark, "feed", [{"id": text, "value": text} for text in texts])
    for text, record_id, value in rows(
        normalize_records(feed_df), "raw_id", "id", "value"
    ):
        trimmed = text.strip(WHITESPACE_CHARS)
        assert (record_id, value) == (
            reference_id(trimmed if trimmed.isdigit() else ""),
            reference_number(trimmed),
        ), text


def test_strict_number_parsing_matches_reference(spark):
    texts = mutate_strings(NUMBERS, f"0189+-.,_eExXobdfp{WHITESPACE_CHARS}", 20_000)
    records_df = make_df(
        spark, "direct_records", [{"id": text, "value": text} for text in texts]
    )
    for text, record_id, value in rows(
        coerce_records(records_df), "raw_id", "id", "value"
    ):
        trimmed = text.strip(WHITESPACE_CHARS)
        prefix_values = (
            reference_decimal(trimmed[:end]) for end in range(len(trimmed), 0, -1)
        )
        assert value == next(
            (n for n in prefix_values if n is not None), None if text else 0
        ), text
        assert record_id == reference_id(
            re.match(r"\+?(0x[0-9a-f]*|\d*)", trimmed.lower())[1]
        ), text


def test_timestamp_parsing_matches_reference(spark):
    texts = mutate_strings(TIMES, "012369+-:.TZz \n", 20_000)
    feed_df = make_df(spark, "feed", [{"last_modified": text} for text in texts])
    cleaned = rows(
        normalize_records(feed_df, RUN_TIME), "raw_last_modified", "updated_at"
    )
    assert cleaned == [(text, reference_timestamp(text)) for text in texts]


def test_body_validation_matches_reference(spark):
    valid_bodies = [
        '[{"id":1,"name":"a\\n","status":null},7]',
        '[{"name":"1","name":"x"}]',
        "[[],0.5]",
    ]
    bodies = mutate_strings(valid_bodies, "[]{}\",:\\01.e-/' \n\x00", 10_000)
    responses_df = make_df(
        spark, "responses", [(n, body, None, 200) for n, body in enumerate(bodies)]
    )
    element_counts = rows(
        get_response_statuses(responses_df, "body"), "body", "elements"
    )
    assert element_counts == [(body, reference_element_count(body)) for body in bodies]
