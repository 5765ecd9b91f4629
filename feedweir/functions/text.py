"""String trimming and length checks that match the upstream systems and the database."""

from __future__ import annotations

# ECMAScript whitespace and line terminator code points.
_WHITE_SPACE_CODES = (
    *range(0x0009, 0x000D + 1),
    0x0020,
    0x00A0,
    0x1680,
    *range(0x2000, 0x200A + 1),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
    0xFEFF,
)
_WHITE_SPACE = "".join(rf"\U{code:08X}" for code in _WHITE_SPACE_CODES)

_NON_BMP_PATTERN = r"[\x{10000}-\x{10FFFF}]"


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing whitespace from ``text``. Null becomes the empty string.

    Most strings start and end with visible ASCII, and checking for that is much cheaper than a trim.
    """
    starts_visible = f"{text} >= '!' AND {text} <= '~'"
    ends_visible = f"substr(binary({text}), -1) BETWEEN binary('!') AND binary('~')"
    trimmed = f"coalesce(btrim({text}, '{_WHITE_SPACE}'), '')"
    return f"IF({starts_visible} AND {ends_visible}, {text}, {trimmed})"


def exceeds_utf16_length(text: str, max_length: int) -> str:
    """Check whether ``text`` exceeds ``max_length`` UTF-16 code units (two per non-BMP character).

    No character has more code units than UTF-8 bytes, so short strings skip the scan.
    """
    utf16_length = f"length({text}) + regexp_count({text}, r'{_NON_BMP_PATTERN}')"
    return (
        f"IF(octet_length({text}) > {max_length}, {utf16_length} > {max_length}, false)"
    )
