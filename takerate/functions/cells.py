"""Parse spreadsheet text into numbers, dates and timestamps. Invalid input yields null, not errors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts are too lenient for sheet data (they accept "12d", "nan", "2024-1"), so each cast
# is guarded by a regex. Year 0000 is not a valid calendar year.
NON_NUMERIC_PATTERN = r"[^0-9,.eE +-]"
ISO_DATE_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d(?![^T ])"
UTC_TIMESTAMP_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"

SECONDS_PER_DAY = 86_400


def parse_number(cell: Column) -> Column:
    """Parse a finite double, allowing a decimal comma or dot and surrounding spaces.

    Values with thousands separators, currency signs or percent signs yield null.
    """
    value = F.replace(cell, F.lit(","), F.lit(".")).try_cast("double")
    # Modulo infinity leaves finite values unchanged and turns an overflow such as 1e999 into NaN.
    # A comparison would also work, but would make Spark parse the cell twice.
    finite_value = F.nanvl(value % math.inf, F.lit(None))
    return F.when(~cell.rlike(NON_NUMERIC_PATTERN), finite_value)


def parse_day(cell: Column) -> Column:
    """Parse ``YYYY-MM-DD`` text as a date. A trailing time or offset never shifts the date."""
    return F.when(cell.rlike(ISO_DATE_PATTERN), cell.try_cast("date"))


def strip_time(cell: Column) -> Column:
    """Truncate a date string after the time separator. ``parse_day`` gives the same result."""
    return F.substring(cell, 1, len("YYYY-MM-DDT"))


def parse_formatted_date(cell: Column, day_format: str) -> Column:
    """Parse a date that exactly matches a Spark datetime pattern, such as ``dd.MM.yyyy``."""
    parsed_date = F.try_to_date(cell, day_format)
    return F.when(F.year(parsed_date).between(1, 9999), parsed_date)


def parse_utc_time(cell: Column) -> Column:
    """Parse a timestamp that exactly matches ``YYYY-MM-DDTHH:MM:SSZ``."""
    return F.when(cell.rlike(UTC_TIMESTAMP_PATTERN), cell.try_cast("timestamp"))


def day_fault(cell: Column) -> Column:
    """Return the date parse error, ``undated`` or ``malformed_date``, or null for a valid date."""
    return F.when(is_blank(cell), "undated").when(
        parse_day(cell).isNull(), "malformed_date"
    )


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def is_blank(cell: Column) -> Column:
    """Return whether a cell is null or empty. Sheets do not distinguish between the two."""
    return cell.isNull() | (cell == "")


def normalize_text(cell: Column) -> Column:
    """Trim and lowercase text, for finding likely matches for mistyped keys."""
    return F.lower(F.trim(cell))
