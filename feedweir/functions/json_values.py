"""JSON parsing with Spark's variant type, which preserves each value's JSON type.

A variant also distinguishes a missing key (SQL null) from an explicit JSON null.
"""

from __future__ import annotations

from feedweir.functions.times import iso_text

# Epoch millisecond bounds for the four-digit ISO 8601 years, 0000 to 9999.
_MIN_EPOCH_MILLIS = -62_167_219_200_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999

# Decimals with up to this many digits round-trip through a double exactly.
_EXACT_DIGITS = 15

# Splits compact JSON into strings, numbers and the text between them.
_JSON_FRAGMENT_PATTERN = r""""(?:[^"\\]++|\\.)*+"|-?[0-9][0-9.E+-]*+|[^"0-9-]++"""


def parse_json_body(body: str) -> str:
    """Parse ``body`` for :func:`array_elements`, returning null unless it is exactly one JSON value.

    Spark stops parsing after the first value and ignores trailing text. To detect that, the body
    is wrapped in an array with its checksum, which must parse as the second element.
    """
    checksum = f"xxhash64({body})"
    return _let(
        "pair",
        f"try_parse_json(concat('[', {body}, ',', string({checksum}), ']'))",
        f"IF(try_variant_get(pair, '$[1]', 'BIGINT') = {checksum}, pair, NULL)",
    )


def array_elements(document: str, element_type: str = "VARIANT") -> str:
    """Extract the elements of an array parsed by :func:`parse_json_body`.

    Elements that cannot be cast to ``element_type`` become null.
    """
    return f"try_variant_get({document}, '$[0]', 'ARRAY<{element_type}>')"


def parse_shallow_value(encoded: str) -> str:
    """Parse a member value encoded by :mod:`feedweir.functions.unbounded_json` into a variant.

    Arrays and objects that still exceed Spark's limits remain strings, which render identically.
    """
    return f"""IF(startswith({encoded}, '"'), CAST(substr({encoded}, 2) AS VARIANT),
        coalesce(from_json({encoded}, 'VARIANT'), CAST({encoded} AS VARIANT)))"""


def is_text_or_null(value: str) -> str:
    """Check whether ``value`` is a JSON string, a JSON null or missing."""
    return f"(schema_of_variant({value}) IN ('STRING', 'VOID')) IS NOT FALSE"


def json_type(value: str) -> str:
    """Return the JSON type of ``value``: string, number, boolean, null, array or object."""
    type_names = """map('STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number',
                   'BOO', 'boolean', 'VOI', 'null', 'ARR', 'array', 'OBJ', 'object')"""
    return f"{type_names}[substr(schema_of_variant({value}), 1, 3)]"


def field_text(value: str, text: str) -> str:
    """Format ``value`` as text: strings unescaped, numbers in shortest form, else compact JSON.

    ``text`` is Spark's string cast of ``value``, which is correct except for some numbers.
    """
    may_need_reformat = f"""length({text}) > {_EXACT_DIGITS} OR endswith({text}, '.0')
        OR contains({text}, 'E') OR contains({text}, '0.000000')
        OR startswith({text}, '[') OR startswith({text}, '{{')"""
    split_expr = f"regexp_extract_all({text}, r'{_JSON_FRAGMENT_PATTERN}', 0)"
    fragments = f"IF({json_type(value)} = 'number', array({text}), {split_expr})"
    number_or_fragment = f"IF(number IS NULL, piece, {number_text('number')})"
    reformatted = _let("number", "try_cast(piece AS DOUBLE)", number_or_fragment)
    joined = f"array_join(transform({fragments}, piece -> {reformatted}), '')"
    return f"IF(({may_need_reformat}) AND {json_type(value)} <> 'string', {joined}, {text})"


def amount_text(value: str, text: str) -> str:
    """Like :func:`field_text`, but coerce booleans to ``1`` or ``0``."""
    is_boolean = f"{text} IN ('true', 'false') AND {json_type(value)} = 'boolean'"
    return f"IF({is_boolean}, IF({text} = 'true', '1', '0'), {field_text(value, text)})"


def time_text(value: str, text: str) -> str:
    """Format a JSON modification time as text. ``text`` is Spark's string cast of ``value``.

    ``false``, ``0`` and ``""`` become null. Other numbers are epoch milliseconds; out-of-range
    values stay numeric and are treated as unparseable downstream. As a fast path, text that starts
    like a date and contains a colon skips the type check, which covers most timestamps.
    """
    millis = f"double({text})"
    in_range = f"{millis} BETWEEN {_MIN_EPOCH_MILLIS} AND {_MAX_EPOCH_MILLIS}"
    formatted = _let(
        "moment", f"timestamp_millis(bigint({millis}))", iso_text("moment")
    )
    return f"""CASE
        WHEN {text} IS NULL OR (contains({text}, ':') AND {text} < '[') THEN {text}
        WHEN {text} = '' OR ({text} = 'false' AND {json_type(value)} = 'boolean') THEN NULL
        WHEN IF({json_type(value)} = 'number', NOT {in_range}, true)
            THEN {field_text(value, text)}
        WHEN {millis} <> 0 THEN {formatted}
    END"""


def number_text(number: str) -> str:
    """Format a double as ECMAScript does: fewest digits, with exponents only at extreme magnitudes."""
    shortest = f"""get(filter(
        transform(array('%.14e', '%.15e', '%.16e'), form -> format_string(form, abs({number}))),
        candidate -> double(candidate) = abs({number})), 0)"""
    parts = """struct(
        trim(TRAILING '0' FROM replace(substring_index(scientific, 'e', 1), '.')) AS digits,
        int(substring_index(scientific, 'e', -1)) AS power)"""
    formatted = """CASE
        WHEN n.power >= 21 OR n.power < -6 THEN concat(
            trim(TRAILING '.' FROM overlay(n.digits PLACING '.' FROM 2 FOR 0)),
            format_string('e%+d', n.power))
        WHEN n.power < 0 THEN concat('0.', repeat('0', -n.power - 1), n.digits)
        WHEN length(n.digits) <= n.power + 1 THEN rpad(n.digits, n.power + 1, '0')
        ELSE overlay(n.digits PLACING '.' FROM n.power + 2 FOR 0)
    END"""
    magnitude = f"""CASE abs({number})
        WHEN 0 THEN '0'
        WHEN double('Infinity') THEN 'Infinity'
        ELSE {_let("n", _let("scientific", shortest, parts), formatted)}
    END"""
    return f"concat(IF({number} < 0, '-', ''), {magnitude})"


def _let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
