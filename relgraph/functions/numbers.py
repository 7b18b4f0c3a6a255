"""Column expressions that read numbers out of free text.

Source columns are exported text.  Casting them directly would either throw
(ANSI mode) or accept forms the data contract rejects, so each reader first
extracts the exact shape it accepts with a regular expression and then uses
``try_cast``, which turns an out-of-range value into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from relgraph.functions.phones import WHITESPACE

# An optional sign and digits, optionally followed by a dot and more digits.
# Group 1 is the integer part that is kept; the fraction is dropped.
INTEGER_TEXT = r"^([+-]?[0-9]+)(\.[0-9]*)?\z"
# A decimal number, optionally surrounded by white space.  Group 1 is the number.
DECIMAL_TEXT = r"^" + WHITESPACE + r"*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))" + WHITESPACE + r"*\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_integer(c: str | Column, type_name: str = "bigint") -> Column:
    """Integer part of a signed decimal text, NULL for anything else or on overflow."""
    return F.regexp_extract(_col(c), INTEGER_TEXT, 1).try_cast(type_name)


def read_decimal_number(c: str | Column) -> Column:
    """A decimal number read as double; surrounding white space allowed, junk gives NULL."""
    return F.regexp_extract(_col(c), DECIMAL_TEXT, 1).try_cast("double")


def read_amount(c: str | Column, precision: int = 18) -> Column:
    """Money text trimmed of spaces and read as a two-place decimal; junk gives NULL."""
    return F.trim(_col(c)).try_cast(f"decimal({precision},2)")


def year_month(c: str | Column) -> Column:
    """Integer year-month joined from characters 1-4 and 6-7 of a start text.

    ``2023-02-01 10:00:00`` and ``2023/02/01`` both give 202302.  Nothing is
    validated as a date; text that does not read as an integer gives NULL.
    """
    text = _col(c)
    return read_integer(F.concat(F.substring(text, 1, 4), F.substring(text, 6, 2)), "int")


# Start-time layouts found in call logs, tried in this order.
CALL_START_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ssXXX", "yyyy/MM/dd")


def call_start_time(c: str | Column) -> Column:
    """The start text as a timestamp, trying each known layout; NULL when none fits.

    Used only as event time for bounding streaming state; months are still
    read from characters by ``year_month``.
    """
    text = _col(c)
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in CALL_START_FORMATS])


# A start time in China, written plainly or with its offset: the date, then the time of day.
CHINA_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?: |T(?=[0-9:]{8}\+))([0-9]{2}:[0-9]{2}:[0-9]{2})(?:(?<=T[0-9:]{8})\+08:00)?\z"


def china_seconds(c: str | Column) -> Column:
    """Epoch seconds of a start text in China time (UTC+8); NULL for other layouts and for dates that do not exist.

    ``2024-03-01 08:00:00`` and ``2024-03-01T08:00:00+08:00`` are the same moment, whatever the session's time zone.
    """
    text = _col(c)
    moment = F.concat(F.regexp_extract(text, CHINA_TIME, 1), F.lit(" "), F.regexp_extract(text, CHINA_TIME, 2), F.lit("+08:00"))
    return moment.try_cast("timestamp").cast("bigint")
