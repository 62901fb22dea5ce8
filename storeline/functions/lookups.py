"""Fixed business lookups: exchange rates, sales regions and home currencies.

They are tiny and fixed, so they are applied as literal expressions (a map or a
CASE chain) rather than joined: the lookup costs no shuffle and no broadcast and
stays inside the scan's codegen stage. Callers may pass their own mappings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeline.functions._util import as_col
from storeline.functions.text import normalize_currency

# Rupees per unit of each billing currency.
INR_PER_UNIT = {
    "INR": 1.00,
    "USD": 91.80,
    "GBP": 125.94,
    "CAD": 67.67,
    "AUD": 64.16,
    "SGD": 72.24,
    "AED": 25.03,
}

# Sales regions: country -> region -> state codes.
REGIONS = {
    "India": {"West": ["MH", "GJ", "RJ"], "South": ["KA", "TN", "TS", "AP", "KL"], "North": ["UP", "WB", "DL"]},
    "Australia": {"SouthEast": ["VIC"], "West": ["WA"], "East": ["NSW"], "NorthEast": ["QLD"]},
    "United Kingdom": {"England": ["ENG"], "Scotland": ["SCO"], "Wales": ["WAL"], "Northern Ireland": ["NI"]},
    "United States": {"NorthEast": ["MA", "NJ", "NY"], "South": ["FL", "TX"], "West": ["CA"]},
    "United Arab Emirates": {"Abu Dhabi": ["AUH"], "Dubai": ["DU"], "Sharjah": ["SHJ"]},
    "Singapore": {"Singapore": ["SG"]},
    "Canada": {"East": ["ON", "QC", "NS"], "West": ["BC", "AB"], "Other": ["IL"]},
}
OTHER_REGION = "Other"

# Home billing currency of each customer country.
HOME_CURRENCY = {
    "India": "INR",
    "United States": "USD",
    "United Kingdom": "GBP",
    "Canada": "CAD",
    "Australia": "AUD",
    "United Arab Emirates": "AED",
    "Singapore": "SGD",
}


def literal_map(mapping: Mapping) -> Column:
    """A literal MAP column built from a Python mapping."""
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def inr_rate(currency, rates: Mapping[str, float] = INR_PER_UNIT) -> Column:
    """Rupees per unit of the billing currency after trimming and upper-casing;
    NULL for currencies without a rate."""
    return F.try_element_at(literal_map(rates), normalize_currency(currency))


def has_rate(currency_code, rates: Mapping[str, float] = INR_PER_UNIT) -> Column:
    """True when an already normalised currency code has a rupee rate."""
    return F.coalesce(as_col(currency_code).isin(*rates.keys()), F.lit(False))


def region_of(country, state, regions: Mapping[str, Mapping[str, Sequence[str]]] = REGIONS,
              default: str = OTHER_REGION) -> Column:
    """Region by exact, case-sensitive (country, state); any other pair gives ``default``."""
    country, state = as_col(country), as_col(state)
    expr = None
    for ctry, by_region in regions.items():
        for region, states in by_region.items():
            cond = (country == F.lit(ctry)) & state.isin(*states)
            expr = F.when(cond, F.lit(region)) if expr is None else expr.when(cond, F.lit(region))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def home_currency(country, mapping: Mapping[str, str] = HOME_CURRENCY) -> Column:
    """Home billing currency of an exact country name; NULL for other countries."""
    return F.try_element_at(literal_map(mapping), as_col(country))
