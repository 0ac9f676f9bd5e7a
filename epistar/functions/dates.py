"""Date handling for text dates as the raw feeds deliver them.

The feeds carry dates as text that is meant to be ``yyyy-mm-dd`` but also
holds header words, ``n/a``, ``15/05/2020``, impossible days such as
``2020-02-30`` and values padded with spaces.  Everything here is a built-in
expression (no Python UDF) and never raises, whatever the session's ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-digit year, two-digit month and day; the calendar check is done by
# the strict parser.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: str | Column) -> Column:
    """Remove white space around a text value (inner spaces are kept)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def iso_date(c: str | Column) -> Column:
    """Text that is ``yyyy-mm-dd`` naming a real day, after trimming, as DATE.

    Anything else -- NULL, empty text, header words, other layouts, days that
    do not exist, year 0000 -- gives NULL.  A DATE input passes through unchanged.
    """
    text = strip_edges(_col(c).cast("string"))
    readable = text.rlike(ISO_DAY_PATTERN) & ~text.startswith("0000")
    return F.when(readable, F.try_to_date(text, "yyyy-MM-dd"))


def is_iso_date(c: str | Column) -> Column:
    """True when :func:`iso_date` reads the value as a day, else false (never NULL)."""
    return iso_date(c).isNotNull()


def strict_timestamp_ntz(c: str | Column, what: str = "date") -> Column:
    """Text to a zoneless timestamp at midnight; blank or NULL give NULL.

    Any other text that is not a real ``yyyy-mm-dd`` day raises an error when
    the row is evaluated, so malformed input is never loaded silently.
    """
    text = strip_edges(_col(c).cast("string"))
    day = iso_date(c)
    return (
        F.when(text.isNull() | (text == ""), F.lit(None).cast("timestamp_ntz"))
        .when(day.isNotNull(), F.to_timestamp_ntz(F.date_format(day, "yyyy-MM-dd")))
        .otherwise(F.raise_error(F.concat(F.lit(f"malformed {what}: "), _col(c).cast("string"))))
        .cast("timestamp_ntz")
    )


def weekday_name(c: str | Column) -> Column:
    """English three-letter day name with a capital initial, e.g. ``Sun``."""
    return F.date_format(_col(c), "E")


def month_text(c: str | Column) -> Column:
    """``yyyy-mm`` of a DATE column."""
    return F.date_format(_col(c), "yyyy-MM")
