"""Text-to-number parsing for dirty feed values.

Every parser is a native Column expression, so it runs inside whole-stage
codegen and behaves the same whether or not the session runs in ANSI mode:
text that does not have the expected shape becomes NULL instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeline.functions._util import as_col

# An integer with optional surrounding spaces and sign, optionally followed by a
# '.' and digits that are dropped: '2.0' -> 2, ' 7 ' -> 7, '.5' and 'two' -> NULL.
INTEGER_TEXT = r"^\s*([+-]?\d+)(\.\d*)?\s*$"

# A plain decimal number, optionally with an exponent. Words such as 'NaN' or
# 'Infinity' and type suffixes such as '1.5d' are rejected.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

INT_MIN = -(2**31)


def parse_int(c) -> Column:
    """Parse integer text, truncating a decimal part; NULL when the text does not fit."""
    return F.regexp_extract(as_col(c), INTEGER_TEXT, 1).try_cast("int")


def parse_decimal(c, type_name: str = "double") -> Column:
    """Parse plain decimal text as a double (or float); NULL on failure."""
    c = as_col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(type_name))


def parse_weight(c) -> Column:
    """Grams from text such as '305g' or '305 g': every lower-case 'g' is removed,
    then the rest is parsed as an integer ('12.5g' -> 12, '2kg' and '305G' -> NULL)."""
    return parse_int(F.translate(as_col(c), "g", ""))


def parse_decimal_comma(c) -> Column:
    """A float written with a decimal comma or point ('22,5' -> 22.5);
    several commas give NULL ('1,022,5')."""
    return parse_decimal(F.translate(as_col(c), ",", "."), "float")


def parse_quantity(c) -> Column:
    """Line quantity: exactly 'Two' is 2, anything else is parsed as an integer."""
    c = as_col(c)
    return F.when(c == F.lit("Two"), F.lit(2)).otherwise(parse_int(c))


def parse_price(c) -> Column:
    """A price that may carry a '$' sign (removed whatever the currency).
    Thousands separators are not understood: '1,234.50' -> NULL."""
    return parse_decimal(F.translate(as_col(c), "$", ""))


def parse_percent(c) -> Column:
    """A percentage on the 0-100 scale with or without '%'; '%' alone is NULL."""
    return parse_decimal(F.translate(as_col(c), "%", ""))


def parse_noisy_amount(c) -> Column:
    """An amount buried in noise: everything but digits, '.' and '-' is removed
    before parsing. This silently changes some values: 'T 3.25' -> 3.25,
    '1,50' -> 150 and 'Rs. 12' -> 0.12 (the '.' of 'Rs.' survives)."""
    return parse_decimal(F.regexp_replace(as_col(c), r"[^0-9.\-]", ""))


def abs_or_zero(c) -> Column:
    """Absolute value of an integer with NULL mapped to 0; the smallest integer,
    whose absolute value does not fit, is treated as missing."""
    c = as_col(c)
    return F.coalesce(F.abs(F.when(c != F.lit(INT_MIN), c)), F.lit(0))


def abs_value(c) -> Column:
    """Absolute value of an integer; NULL stays NULL and the smallest integer becomes NULL."""
    c = as_col(c)
    return F.abs(F.when(c != F.lit(INT_MIN), c))
