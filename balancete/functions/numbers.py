"""Money parsing and rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from balancete.functions._cols import ColumnOrName, to_col
from balancete.functions.text import strip_whitespace

MONEY_TYPE = "decimal(30,2)"

# An optional sign, digits with at most one decimal point, an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# How nearly all balances are written.
COMMON_PATTERN = r"^-?[0-9]+(,[0-9]+)?\z"


def parse_decimal_comma(col: ColumnOrName) -> Column:
    """Parse balance text written with a decimal comma into ``decimal(30,2)``.

    Surrounding white space is dropped and each comma becomes a point. Text
    that is not a plain number (thousands dots, ``NaN``, ``-``, empty) gives
    null. The exact value is rounded half away from zero to two places by
    the decimal cast; a magnitude of 1e28 or more does not fit and gives
    null. No binary floating point is involved.

    Text in the common form needs no trimming, which costs more than the rest.
    """
    c = to_col(col)
    text = F.translate(strip_whitespace(c), ",", ".")
    common = F.replace(c, F.lit(","), F.lit(".")).try_cast(MONEY_TYPE)
    return F.when(c.rlike(COMMON_PATTERN), common).when(text.rlike(NUMBER_PATTERN), text.try_cast(MONEY_TYPE))


def format_money_br(col: ColumnOrName) -> Column:
    """Render an amount with two decimals in Brazilian notation:
    ``1234567.50`` gives ``1.234.567,50``, ``-0.50`` gives ``-0,50``.

    Inputs are rounded half up to two places first, because
    ``format_number`` alone rounds half to even.
    """
    return F.translate(F.format_number(F.round(to_col(col), 2), 2), ",.", ".,")
