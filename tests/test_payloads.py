"""Tests for response payload parsing. The malformed bodies are synthetic."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedweir.functions.json_values import json_type
from feedweir.functions.unbounded_json import parse_shallow_elements
from feedweir.operators.payloads import (
    explode_payloads,
    explode_object_fields,
    get_response_statuses,
)
from feedweir.operators.sync import sync_records
from tests.support import RUN_TIME, make_df, rows

GENERIC_FAILURE = (500, "Failed to fetch and update records", None)

DEEPLY_NESTED_JSON = "[" * 1_100 + "1e3" + "]" * 1_100

# Valid JSON fields that exceed the limits of Spark's parser.
FIELDS_OVER_PARSER_LIMITS = [
    f'"extra":{DEEPLY_NESTED_JSON}',
    f'"extra":{"7" * 1_200}',
    f'"{"k" * 60_000}":1',
]


def make_ok_responses(spark, *bodies):
    return make_df(
        spark, "responses", [(n, body, None, 200) for n, body in enumerate(bodies)]
    )


def test_reports_first_matching_failure_type(spark):
    cases = [
        (("ECONNABORTED", 503, "Busy"), (408, "API request timeout", None)),
        (
            ("ERR_BAD_RESPONSE", 503, "Busy"),
            (502, "External API error: 503 - Busy", None),
        ),
        ((None, 304, None), (502, "External API error: 304 - ", None)),
        (("econnaborted", None, None), GENERIC_FAILURE),
        (("ECONNRESET", 200, "OK"), GENERIC_FAILURE),
        ((None, 0, None), GENERIC_FAILURE),
        ((None, None, None), GENERIC_FAILURE),
        ((None, 299, None), (None, None, 0)),
    ]
    responses = [(n, "[]", *outcome) for n, (outcome, _) in enumerate(cases)]
    statuses = rows(get_response_statuses(make_df(spark, "responses", responses * 2)))
    assert statuses == [(n, *expected) for n, (_, expected) in enumerate(cases)]


def test_body_must_be_single_array_of_valid_elements(spark):
    malformed = [
        None,
        "",
        "[1,",
        "[1,]",
        "[NaN]",
        "['a']",
        "[1] x",
        "[1][2]",
        "[1],[2]",
        "[1]]",
    ]
    not_arrays = ['{"id":1}', '"[1]"', "null", "7"]
    invalid_elements = [
        "[1,null]",
        '[{"name":5}]',
        '[{"status":false}]',
        '[{"name":"a","name":[]}]',
    ]
    statuses = rows(
        get_response_statuses(
            make_ok_responses(spark, *malformed, *not_arrays, *invalid_elements)
        )
    )
    assert {status[1:] for status in statuses} == {GENERIC_FAILURE}


def test_accepts_bodies_with_edge_case_elements(spark):
    bodies = [
        ' [7,"a",[],true]\n',
        '[{"name":5,"name":"a"}]',
        '[{"Name":5,"meta":{"name":5}}]',
    ]
    statuses_df = get_response_statuses(
        make_ok_responses(spark, *bodies, '[{"name":null}]')
    )
    assert rows(statuses_df, "batch_id", "elements") == [(0, 4), (1, 1), (2, 1), (3, 1)]


@pytest.mark.parametrize("last", ["8", DEEPLY_NESTED_JSON], ids=["parsed", "reread"])
def test_converts_fields_to_strings(spark, last):
    null_fields = (None,) * 5
    cases = {
        r'{"id":12.0,"name":" a\n\"","value":2.50,"status":"s"}': (
            "12",
            ' a\n"',
            "2.5",
            "s",
            None,
        ),
        '{"id":1e3,"value":true,"lastModified":false}': ("1000", None, "1", None, None),
        '{"id":null,"value":null,"lastModified":0}': ("null", None, None, None, None),
        '{"id":true,"value":"true","lastModified":"false"}': (
            "true",
            None,
            "true",
            None,
            "false",
        ),
        '{"id":"12.0","value":[5, "a"],"lastModified":""}': (
            "12.0",
            None,
            '[5,"a"]',
            None,
            None,
        ),
        '{"id":1,"id":2,"value":{"a": 1}}': ("2", None, '{"a":1}', None, None),
        '{"id":9007199254740993,"value":0.0000001}': (
            "9007199254740992",
            None,
            "1e-7",
            None,
            None,
        ),
        '{"lastModified":1709287200123.9}': (
            *null_fields[:4],
            "2024-03-01T10:00:00.123Z",
        ),
        '{"ID":1,"lastmodified":"x","meta":{"id":1}}': null_fields,
        r'"{\"id\":1}"': null_fields,
        '{"id":[1e3,"1.0E3"],"value":[1e21]}': (
            '[1000,"1.0E3"]',
            None,
            "[1e+21]",
            None,
            None,
        ),
        r'{"value":{"a\"1.0":[1e-7,-2.50]}}': (
            None,
            None,
            r'{"a\"1.0":[1e-7,-2.5]}',
            None,
            None,
        ),
        '{"lastModified":1e15}': (*null_fields[:4], "1000000000000000"),
        '{"lastModified":{"at":1e3}}': (*null_fields[:4], '{"at":1000}'),
        '{"id":-0.0,"value":-1e999}': ("0", None, "-Infinity", None, None),
        "7": null_fields,
        last: null_fields,
    }
    exploded_df = explode_payloads(
        make_ok_responses(spark, f"[{','.join(cases)}]", "[]", "[null]")
    )
    assert rows(exploded_df) == [
        (0, pos, *fields) for pos, fields in enumerate(cases.values())
    ]


def test_parses_large_body_without_truncation(spark):
    body = (
        "["
        + ",".join(f'{{"id":{n},"name":"{"n" * 200}"}}' for n in range(25_000))
        + "]"
    )
    exploded_df = explode_payloads(make_ok_responses(spark, body)).filter(
        "id = string(pos)"
    )
    assert exploded_df.count() == 25_000


def test_ignored_field_over_parser_limits_does_not_fail_batch(spark):
    bodies = [
        f'[{{"id":{n},"name":"x",{field}}}]'
        for n, field in enumerate(FIELDS_OVER_PARSER_LIMITS, 1)
    ]
    target_df = make_df(
        spark, "target_records", [{"id": n, "is_open": True} for n in (1, 2, 3)]
    )
    result = sync_records(make_ok_responses(spark, *bodies), target_df, RUN_TIME)
    assert (
        rows(result.summary, "fetched", "updated", "failure_status")
        == [(1, 1, None)] * 3
    )
    assert rows(result.target, "name") == [("x",)] * 3
    fields_df = explode_object_fields(make_ok_responses(spark, *bodies)).filter(
        "field NOT IN ('id', 'name')"
    )
    actual_df = fields_df.selectExpr("length(field)", json_type("member"))
    assert rows(actual_df) == [(5, "array"), (5, "number"), (60_000, "number")]


def test_bodies_over_parser_limits_use_same_validation_rules(spark):
    invalid_bodies = [
        f"[{DEEPLY_NESTED_JSON},null]",
        f"[{DEEPLY_NESTED_JSON},]",
        f'[{{"name":{DEEPLY_NESTED_JSON}}}]',
        f"[{DEEPLY_NESTED_JSON}",
        f"{DEEPLY_NESTED_JSON}[]",
    ]
    statuses = rows(get_response_statuses(make_ok_responses(spark, *invalid_bodies)))
    assert {status[1:] for status in statuses} == {GENERIC_FAILURE}
    deepest_json = "[" * 100_000 + "]" * 100_000
    exploded_df = explode_payloads(
        make_ok_responses(
            spark, f'[{{"id":{DEEPLY_NESTED_JSON},"value":{deepest_json}}}]'
        )
    )
    assert rows(exploded_df, "id", "value") == [
        (DEEPLY_NESTED_JSON.replace("1e3", "1000"), deepest_json)
    ]


@settings(max_examples=2_000, deadline=None)
@given(
    st.lists(
        st.sampled_from([*'[]{},: "', '"a"', '"a":', "1", "-0.5e1", "null", "[]", "{}"])
    )
)
def test_fallback_parser_accepts_same_arrays_as_json_loads(tokens):
    body = f"[{''.join(tokens)}]"
    try:
        expected = [element is None for element in json.loads(body)]
    except ValueError:
        assert parse_shallow_elements(body, ()) is None
    else:
        assert [
            fields is None for fields in parse_shallow_elements(body, ())
        ] == expected
