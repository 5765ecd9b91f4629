"""Parse, truncate and format timestamps, always in UTC."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MILLIS_PER_HOUR = 3_600_000
_MILLIS_PER_DAY = 24 * _MILLIS_PER_HOUR

_DATE_PATTERN = r"\d\d\d\d-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = rf"^{_DATE_PATTERN}(?:[T ]{_HOUR_MINUTE_PATTERN}(?::[0-5]\d(?:\.\d+)?)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?)?\z"
_FULL_UTC_TIMESTAMP_PATTERN = rf"^{_DATE_PATTERN}T\d\d:\d\d:\d\d\.\d\d\dZ\z"


def timestamp_literal(dt: datetime) -> str:
    """Convert ``dt`` to a timestamp literal, truncated to milliseconds. Naive values are UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return f"timestamp_millis({(aware_dt - _EPOCH) // timedelta(milliseconds=1)})"


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO 8601 date or datetime, truncated to milliseconds. Invalid input returns null.

    The common full UTC format is cast directly. For other formats, the local datetime is padded
    from a template and parsed as UTC. Any offset is then subtracted manually, because Spark rejects
    offsets that follow a bare ``HH:MM`` or exceed 18 hours.
    """
    local_datetime = f"regexp_extract({text}, '^.{{10}}[T 0-9:.]{{0,13}}', 0)"
    padded = f"overlay('0000-00-00T00:00:00.000Z' PLACING {local_datetime} FROM 1)"
    sign = f"CASE substr({text}, -6, 1) WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END"
    offset_minutes = f"60 * int(substr({text}, -5, 2)) + int(substr({text}, -2))"
    offset_millis = (
        f"IF(substr({text}, -3, 1) = ':', 60000 * {sign} * ({offset_minutes}), 0)"
    )
    epoch_millis = f"unix_millis(try_cast({padded} AS TIMESTAMP)) - {offset_millis}"
    return f"""CASE
        WHEN {text} RLIKE r'{_FULL_UTC_TIMESTAMP_PATTERN}' THEN try_cast({text} AS TIMESTAMP)
        WHEN {text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}' THEN timestamp_millis({epoch_millis})
    END"""


def iso_text(timestamp: str) -> str:
    """Format ``timestamp`` as ``YYYY-MM-DDTHH:MM:SS.mmmZ``."""
    millis = f"pmod(unix_millis({timestamp}), {_MILLIS_PER_DAY})"
    return f"""concat(
        string({utc_day(timestamp)}),
        'T', lpad(string({millis} DIV {_MILLIS_PER_HOUR}), 2, '0'),
        ':', lpad(string({millis} DIV 60000 % 60), 2, '0'),
        ':', lpad(string({millis} DIV 1000 % 60), 2, '0'),
        '.', lpad(string({millis} % 1000), 3, '0'), 'Z')"""


def truncate_to_millis(timestamp: str) -> str:
    """Truncate ``timestamp`` to millisecond precision."""
    return f"timestamp_millis(unix_millis({timestamp}))"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of ``timestamp``."""
    return (
        f"date_from_unix_date(int(floor(unix_millis({timestamp}) / {_MILLIS_PER_DAY})))"
    )


def utc_hour(timestamp: str) -> str:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    epoch_hours = f"floor(unix_millis({timestamp}) / {_MILLIS_PER_HOUR})"
    return f"timestamp_millis({epoch_hours} * {_MILLIS_PER_HOUR})"


def micros_between(start: str, end: str) -> str:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def seconds_between(start: str, end: str) -> str:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return f"({micros_between(start, end)} / 1e6)"
