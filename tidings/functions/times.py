"""Post creation times: ISO-8601 text with an offset, to UTC milliseconds.

A valid time, once upper-cased, is exactly ``yyyy-MM-ddTHH:mm:ss.f`` with 1 to 9
fraction digits and an offset ``Z``, ``+hh``, ``+hhmm`` or ``+hh:mm`` (or ``-``);
nothing may come before or after it, not even a newline. Digits past the
millisecond are cut, not rounded. The date and time must exist.

Everything is a built-in expression: a regular expression checks the exact
shape, then one strict datetime pattern with a variable-width fraction and
optional offset forms parses the text (``try_to_timestamp`` gives null for hour
25 or 30 February), and the instant is cut to the millisecond. The pattern knows
offsets up to 18 hours; a text with a larger one is parsed without it and moved by it. The
result does not depend on the session time zone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Shape of a valid creation time after upper-casing; \z forbids a trailing newline.
VALID_TIME_SHAPE = (r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,9}"
                    r"(?:Z|[+-]\d\d(?::?\d\d)?)\z")

# Strict pattern for the upper-cased text: 1 to 9 fraction digits, and an offset
# written as Z, +hh:mm, +hhmm or +hh.
_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSSSS[XXX][XX][X]"
_OFFSET = r"([+-]\d\d(?::?\d\d)?)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_event_time(text) -> Column:
    """True when the text has the valid shape and denotes an existing instant."""
    return event_time(text).isNotNull()


def event_time(text) -> Column:
    """The UTC instant of a creation-time text, in whole milliseconds; null if invalid."""
    s = F.upper(_col(text))
    parsed = F.coalesce(F.try_to_timestamp(s, F.lit(_PATTERN)), _with_large_offset(s))
    return F.when(s.rlike(VALID_TIME_SHAPE), F.date_trunc("MILLISECOND", parsed))


def _with_large_offset(s: Column) -> Column:
    local = F.try_to_timestamp(F.regexp_replace(s, _OFFSET, "Z"), F.lit(_PATTERN))
    # +hhmm as a number; its sign holds for hours and minutes.
    offset = F.rpad(F.regexp_replace(F.regexp_extract(s, _OFFSET, 1), ":", ""), 5, "0").cast("int")
    minutes = (offset - offset % 100) / 100 * 60 + offset % 100
    return F.timestamp_millis(F.unix_millis(local) - (minutes * 60_000).cast("bigint"))


def with_event_time(df: DataFrame, column: str = "created_at", out: str = "timestamp") -> DataFrame:
    """``df`` with column ``out``: the instant of the text column ``column``
    (null where the text is not a valid creation time)."""
    return df.withColumn(out, event_time(column))
