"""Column-to-Column functions, built from Spark's built-in expressions but for
``normalize_repeated``."""

from balancete.functions.dates import (
    format_date_iso,
    months_back,
    parse_date_dayfirst,
    quarter_index,
    quarter_start,
)
from balancete.functions.numbers import MONEY_TYPE, format_money_br, parse_decimal_comma
from balancete.functions.paths import (
    base_name,
    clean_operator_id,
    period_quarter,
    period_start,
    period_year,
)
from balancete.functions.text import (
    fold_accents,
    name_key,
    normalize_description,
    normalize_repeated,
    strip_special,
    strip_whitespace,
)

__all__ = [
    "MONEY_TYPE",
    "base_name",
    "clean_operator_id",
    "fold_accents",
    "format_date_iso",
    "format_money_br",
    "months_back",
    "name_key",
    "normalize_description",
    "normalize_repeated",
    "parse_date_dayfirst",
    "parse_decimal_comma",
    "period_quarter",
    "period_start",
    "period_year",
    "quarter_index",
    "quarter_start",
    "strip_special",
    "strip_whitespace",
]
