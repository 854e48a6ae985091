"""Strict parsers for the text fields of the export and the messages.

Bad values become NULL instead of failing the job (Spark runs with ANSI
mode, where a plain cast would throw).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_FORMAT = "yyyy-MM-dd"
US_DATE_FORMAT = "M/d/yyyy"
# Every Unicode white-space character.
_SPACE = r"[\t-\r\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]*+"


def parse_bigint(text: Column) -> Column:
    """Optional sign and ASCII digits within the bigint range, surrounding whitespace ignored."""
    digits = F.regexp_extract(text, rf"\A{_SPACE}([+-]?[0-9]+){_SPACE}\z", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def parse_count(text: Column) -> Column:
    """One or more ASCII digits within the int range; '1.3K', '' or ' 12' give NULL."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("int"))


def parse_iso_date(text: Column) -> Column:
    """Exactly yyyy-MM-dd naming a real day, else NULL."""
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                  F.try_to_date(text, ISO_DATE_FORMAT))


def parse_us_date(text: Column) -> Column:
    """M/d/yyyy (one or two digit month and day, four digit year) naming a real day, else NULL."""
    return F.when(text.rlike(r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"),
                  F.try_to_date(text, US_DATE_FORMAT))


def parse_date(text: Column, date_format: str = ISO_DATE_FORMAT) -> Column:
    """Parse a date under the default or the month-first format."""
    if date_format == ISO_DATE_FORMAT:
        return parse_iso_date(text)
    if date_format == US_DATE_FORMAT:
        return parse_us_date(text)
    return F.try_to_date(text, date_format)


def date_to_timestamp(date: Column) -> Column:
    """Midnight at the start of the day, as a timestamp without time zone."""
    return date.cast("timestamp_ntz")
