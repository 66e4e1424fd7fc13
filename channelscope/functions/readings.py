"""Readings of exported text: counts, decimals and dates.

Every value of an export line is text exactly as exported: numbers come as
``12``, ``12.0``, blank, ``n/a`` or ``1,012``; dates as ISO, ``M/d/yyyy`` or
``MMM d, yyyy`` depending on the file.  These expressions turn that text into
typed values without raising, so they stay inside whole-stage codegen and
never abort a job on one bad value (ANSI casts would).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of a value before it is read.
SPACE_CHARS = " \t\n\r\f\u000b"
# A count: optional sign, digits, optionally a point followed only by zeros.
COUNT_PATTERN = r"^-?[0-9]+(\.0*)?$"
# A decimal: optional sign, digits, optionally a point and more digits.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"

# Date formats a daily export file may use, in the order they are tried.
ISO_FORMAT = "yyyy-MM-dd"
MDY_FORMAT = "M/d/yyyy"
MONTH_NAME_FORMAT = "MMM d, yyyy"
DATE_FORMATS = (ISO_FORMAT, MDY_FORMAT, MONTH_NAME_FORMAT)

# English month abbreviations, January to December.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Shapes a date text must have in full before it is parsed; the parser alone
# would also take wider fields (``003/4/2025``) or other letter case.
_ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_MONTH_NAME_PATTERN = r"^(" + "|".join(MONTH_ABBREVIATIONS) + r") [0-9]{1,2}, [0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and newlines too)."""
    return F.trim(_col(c), F.lit(SPACE_CHARS))


def count_reading(c: Column | str) -> Column:
    """Whole-number reading of a text as bigint; anything else is NULL.

    ``' 12 '`` and ``'12.0'`` give 12; ``''``, ``'n/a'``, ``'1,012'``,
    ``'2.5'`` and ``'—'`` give NULL.  Values outside bigint give NULL.
    """
    text = strip_space(c)
    return F.when(text.rlike(COUNT_PATTERN), F.substring_index(text, ".", 1).try_cast("bigint"))


def decimal_reading(c: Column | str) -> Column:
    """Decimal reading of a text as double; anything else is NULL."""
    text = strip_space(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def iso_date(c: Column | str, stripped: bool = False) -> Column:
    """``yyyy-MM-dd`` in full, naming a real day; else NULL."""
    text = _col(c) if stripped else strip_space(c)
    return F.when(text.rlike(_ISO_PATTERN), text.try_cast("date"))


def mdy_date(c: Column | str, stripped: bool = False) -> Column:
    """``M/d/yyyy`` (month and day of one or two digits); else NULL."""
    text = _col(c) if stripped else strip_space(c)
    return F.when(text.rlike(_MDY_PATTERN), F.try_to_date(text, MDY_FORMAT))


def month_name_date(c: Column | str, stripped: bool = False) -> Column:
    """``MMM d, yyyy`` with an English month abbreviation; else NULL."""
    text = _col(c) if stripped else strip_space(c)
    return F.when(text.rlike(_MONTH_NAME_PATTERN), F.try_to_date(text, MONTH_NAME_FORMAT))


def date_in_format(c: Column | str, fmt: str) -> Column:
    """Read a date text in one of :data:`DATE_FORMATS`, or in any Spark
    datetime pattern (then the trimmed text must parse in full)."""
    if fmt == ISO_FORMAT:
        return iso_date(c)
    if fmt == MDY_FORMAT:
        return mdy_date(c)
    if fmt == MONTH_NAME_FORMAT:
        return month_name_date(c)
    return F.try_to_date(strip_space(c), fmt)
