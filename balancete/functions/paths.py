"""File names, links and operator ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from balancete.functions._cols import ColumnOrName, to_col
from balancete.functions.text import strip_whitespace

# <quarter 1-4>T<four-digit year>. at the start of a file name, case-sensitive.
PERIOD_PATTERN = r"^([1-4])T([0-9]{4})\."


def base_name(col: ColumnOrName) -> Column:
    """Text after the last ``/`` (the whole text when there is none; the
    empty string when it ends in ``/``). No decoding or case change."""
    return F.substring_index(to_col(col), "/", -1)


def period_quarter(file_name: ColumnOrName) -> Column:
    """Quarter (1-4) of a ``<q>T<yyyy>.`` file name, else null."""
    c = to_col(file_name)
    return F.when(c.rlike(PERIOD_PATTERN), F.regexp_extract(c, PERIOD_PATTERN, 1).cast("int"))


def period_year(file_name: ColumnOrName) -> Column:
    """Year of a ``<q>T<yyyy>.`` file name, else null."""
    c = to_col(file_name)
    return F.when(c.rlike(PERIOD_PATTERN), F.regexp_extract(c, PERIOD_PATTERN, 2).cast("int"))


def period_start(file_name: ColumnOrName) -> Column:
    """First day of the quarter named by a ``<q>T<yyyy>.`` file name."""
    q, y = period_quarter(file_name), period_year(file_name)
    return F.make_date(y, (q - 1) * 3 + 1, F.lit(1))


def clean_operator_id(col: ColumnOrName) -> Column:
    """Operator id as an integer: surrounding white space removed, then only
    ASCII digits (leading zeros allowed) that fit ``int``; anything else,
    such as ``.0`` suffixes, letters or empty text, gives null. Plain digits
    need no trimming."""
    c = to_col(col)
    text = strip_whitespace(c)
    digits = r"^[0-9]+\z"
    return F.when(c.rlike(digits), c.try_cast("int")).when(text.rlike(digits), text.try_cast("int"))
