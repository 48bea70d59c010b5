"""Parsing of delivered text: wall-clock times and load values.

Feeds deliver times as ``YYYY-MM-DD HH:MM:SS``, sometimes with ``T`` as the
separator and sometimes with a trailing UTC offset. The offset is dropped and
the printed clock kept, so a reading belongs to the local hour it names. No
zone conversion happens, which keeps results independent of the session zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, separator, clock, then an optional offset such as -05:00, +0530 or Z.
WALL_CLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(?:[+-]\d{2}:?\d{2}|Z)?\z"

# A plain decimal number, optionally signed and with an exponent.
NUMBER_PATTERN = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$"


# Characters treated as surrounding white space.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_text(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def wall_clock(c: Column | str) -> Column:
    """Text to ``timestamp_ntz`` on the printed wall clock; null where it does not parse.

    The text must match ``WALL_CLOCK_PATTERN``, which costs much less than
    mapping its characters one by one. The date and clock are then cut out by
    position; impossible dates (``2018-02-30``) and zero dates fail the cast and
    give null. Nothing raises, whatever the session's ANSI setting.
    """
    c = F.col(c) if isinstance(c, str) else c
    text = strip_text(c)
    clock = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8))
    return F.when(text.rlike(WALL_CLOCK_PATTERN), clock.try_cast("timestamp_ntz"))


def text_dated_within(c: Column | str, start: dt.date, end: dt.date) -> Column:
    """A test on the raw time text that every time dated ``start`` through ``end`` passes.

    A time that :func:`wall_clock` parses begins, after any white space, with
    its date as ``YYYY-MM-DD``. Text without leading white space therefore sorts
    from the start date up to the day after the end date, and white space sorts
    below ``'0'``. The test compares the plain column with constants, so Parquet
    skips row groups whose time text lies wholly outside the days; it keeps some
    rows outside them, and the exact test on the parsed time still follows.
    """
    c = F.col(c) if isinstance(c, str) else c
    within = c >= F.lit(start.isoformat())
    if end < dt.date.max:
        within = within & (c < F.lit((end + dt.timedelta(days=1)).isoformat()))
    return (c < F.lit("0")) | within


# Characters of a plain decimal number with optional sign and exponent.
NUMBER_CHARS = "0123456789+-.eE"


def load_value(c: Column | str) -> Column:
    """Load text to double: white space ignored, ``NaN`` kept as NaN, other text null.

    A value parses when it consists only of digits, sign, point and exponent
    characters and the cast succeeds; that is the set ``NUMBER_PATTERN``
    describes, checked without a regular expression. Words such as ``inf``, hex
    and type suffixes (``1d``) are rejected.
    """
    c = F.col(c) if isinstance(c, str) else c
    text = strip_text(c)
    return (
        F.when(text == "NaN", F.lit(float("nan")))
        .when(F.translate(text, NUMBER_CHARS, "") == "", text.try_cast("double"))
    )
