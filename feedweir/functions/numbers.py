"""Parse ids and amounts from strings. All inputs must already be trimmed.

The ``parse_strict_*`` functions require the entire string to be a number. The ``parse_leading_*``
functions parse a numeric prefix and ignore the rest. Both return null if there is no match.
"""

from __future__ import annotations

MAX_RECORD_ID = 2**31 - 1

# ECMAScript number literals. Spark's cast differs: it accepts '1d' and 'inf' but not '0x10'.
_DECIMAL_PATTERN = (
    r"[+-]?(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|Infinity)"
)
_RADIX_INTEGER_PATTERN = r"0(?:[xX][0-9a-fA-F]+|[oO][0-7]+|[bB][01]+)"


def parse_strict_id(text: str) -> str:
    """Parse a string of ASCII digits as a record id, which must be a positive 32-bit integer."""
    record_id = _null_if_above_max_id(f"try_cast({text} AS BIGINT)")
    return rf"IF({text} RLIKE r'^0*+[1-9][0-9]{{0,9}}\z', {record_id}, NULL)"


def parse_leading_id(text: str) -> str:
    """Parse a positive 32-bit integer from the start of ``text``, as hex if prefixed with ``0x``."""
    decimal_pattern = r"r'^\+?0*+([1-9][0-9]{0,9})(?![0-9])'"
    hex_pattern = r"r'^\+?0[xX]0*+([0-9a-fA-F]{1,8})(?![0-9a-fA-F])'"
    digits = f"""CASE
        WHEN {text} RLIKE {decimal_pattern} THEN regexp_extract({text}, {decimal_pattern})
        WHEN {text} RLIKE {hex_pattern} THEN conv(regexp_extract({text}, {hex_pattern}), 16, 10)
    END"""
    return _null_if_above_max_id(f"try_cast({digits} AS BIGINT)")


def parse_strict_number(text: str) -> str:
    """Parse a decimal, ``Infinity``, or a ``0x``, ``0o`` or ``0b`` integer as a double."""
    return rf"""CASE
        WHEN {text} RLIKE r'^{_DECIMAL_PATTERN}\z' THEN try_cast({text} AS DOUBLE)
        WHEN {text} RLIKE r'^{_RADIX_INTEGER_PATTERN}\z' THEN {_parse_radix_integer(text)}
    END"""


def parse_leading_number(text: str) -> str:
    """Parse the longest decimal or ``Infinity`` prefix of ``text`` as a double."""
    return f"try_cast(regexp_substr({text}, r'^{_DECIMAL_PATTERN}') AS DOUBLE)"


def _null_if_above_max_id(number: str) -> str:
    return f"IF({number} <= {MAX_RECORD_ID}, {number}, NULL)"


def _parse_radix_integer(text: str) -> str:
    """Parse a radix-prefixed integer of any length, rounding to the nearest double.

    The first 60 bits fit in a BIGINT and exceed a double's precision. The remaining digits only
    scale the result and act as a sticky bit: if any is nonzero, ties round up.
    """
    bits_per_digit = (
        f"map('b', 1, 'B', 1, 'o', 3, 'O', 3, 'x', 4, 'X', 4)[substr({text}, 2, 1)]"
    )
    digits = f"trim(LEADING '0' FROM substr({text}, 3))"
    head = f"conv('0' || substr({digits}, 1, int(60 / {bits_per_digit})), shiftleft(1, {bits_per_digit}), 10)"
    tail = f"substr({digits}, int(60 / {bits_per_digit}) + 1)"
    return f"(bigint({head}) | int({tail} RLIKE '[^0]')) * pow(2, {bits_per_digit} * length({tail}))"
