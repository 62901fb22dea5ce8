"""Order line pricing in binary floating point, in a fixed order of operations.

Money is kept as doubles on purpose: the published amounts follow double
arithmetic, so 7% of 100 is 7.000000000000001 and its ceiling is 8.
Any NULL operand makes the result NULL.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeline.functions._util import as_col
from storeline.functions.lookups import INR_PER_UNIT, inr_rate


def gross_amount(price, quantity) -> Column:
    """Price times quantity, rounded to a whole unit, halves away from zero."""
    return F.round(as_col(price) * as_col(quantity), 0)


def discount_amount(gross, pct) -> Column:
    """Ceiling of gross * (pct / 100), as a long."""
    return F.ceil(as_col(gross) * (as_col(pct) / F.lit(100)))


def net_amount(gross, discount, tax) -> Column:
    """Gross minus discount plus tax, unrounded."""
    return as_col(gross) - as_col(discount) + as_col(tax)


def convert_to_inr(amount, rate) -> Column:
    """Ceiling of amount * rupee rate, as a long."""
    return F.ceil(as_col(amount) * as_col(rate))


def price_columns(price="unit_price", quantity="quantity", pct="discount_pct", tax="tax_amount",
                  currency="unit_price_currency",
                  rates: Mapping[str, float] = INR_PER_UNIT) -> dict[str, Column]:
    """The four priced amounts of a cleaned order line, ready for ``withColumns``."""
    gross = gross_amount(price, quantity)
    discount = discount_amount(gross, pct)
    net = net_amount(gross, discount, tax)
    return {
        "gross_amount": gross,
        "discount_amount": discount,
        "net_amount": net,
        "net_amount_inr": convert_to_inr(net, inr_rate(currency, rates)),
    }
