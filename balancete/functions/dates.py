"""Reference dates: parsing, rendering and calendar arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from balancete.functions._cols import ColumnOrName, to_col

# Day-first with one or two digits for day and month and a four-digit year,
# or ISO year-month-day. Year 0000 is not a calendar year.
DAY_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}$"
ISO_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_date_dayfirst(col: ColumnOrName) -> Column:
    """Parse ``d/M/yyyy`` (read day first, always) or ``yyyy-MM-dd`` text.

    The patterns fix the accepted shapes; Spark's strict parser then
    rejects dates missing from the calendar (31/11, 29/02 outside leap
    years). Anything else gives null: two-digit years, a time part,
    surrounding text, empty text.
    """
    c = to_col(col)
    return F.when(c.rlike(DAY_FIRST_PATTERN), F.try_to_date(c, "d/M/yyyy")).when(
        c.rlike(ISO_PATTERN), F.try_to_date(c, "yyyy-MM-dd")
    )


def format_date_iso(col: ColumnOrName) -> Column:
    """Render a date as ``yyyy-MM-dd``; null stays null."""
    return F.date_format(to_col(col), "yyyy-MM-dd")


def months_back(as_of: Column | dt.date | str, months: int) -> Column:
    """``as_of`` minus ``months`` calendar months, clamped to the end of the
    month (31 May less 3 months is 29 February in a leap year).

    ``as_of`` is a date Column, a ``date`` or ISO date text."""
    base = as_of if isinstance(as_of, Column) else F.lit(as_date(as_of))
    return F.add_months(base, -int(months))


def quarter_start(col: ColumnOrName) -> Column:
    """First day of the calendar quarter of a date."""
    return F.trunc(to_col(col), "quarter")


def quarter_index(col: ColumnOrName, origin: dt.date = dt.date(2023, 1, 1)) -> Column:
    """Whole quarters between ``origin``'s quarter and the date's quarter."""
    c = to_col(col)
    return (F.year(c) - origin.year) * 4 + (F.quarter(c) - ((origin.month - 1) // 3 + 1))


def as_date(value: dt.date | str | None) -> dt.date:
    """Normalise an ``as_of`` argument; None means today."""
    if value is None:
        return dt.date.today()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
