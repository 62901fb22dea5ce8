"""String cleaning and recoding expressions for codes, names and labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeline.functions._util import as_col

NOT_AVAILABLE = "Not Available"

# Long category names that brands deliver, and the short codes used by the category feed.
CATEGORY_RECODES = {"BOOKS": "BKS", "GROCERY": "GRCY", "TOYS": "TOY"}

# Known misspellings of product materials and their corrections (case-sensitive).
MATERIAL_SPELLINGS = {"Coton": "Cotton", "Alumium": "Aluminum", "Ruber": "Rubber"}

# Raw sales channel codes and their published names (case-sensitive).
CHANNEL_NAMES = {"web": "Website", "app": "Mobile"}


def strip_symbols(c) -> Column:
    """Keep only ASCII letters, digits and spaces; case and spaces are kept."""
    return F.regexp_replace(as_col(c), "[^A-Za-z0-9 ]", "")


def upper_code(c) -> Column:
    """Upper-case a code without trimming it."""
    return F.upper(as_col(c))


def normalize_coupon(c) -> Column:
    """Trim spaces and lower-case; a code of only spaces becomes ''."""
    return F.lower(F.trim(as_col(c)))


def normalize_currency(c) -> Column:
    """Trim spaces and upper-case a currency code (' usd ' -> 'USD')."""
    return F.upper(F.trim(as_col(c)))


def title_case(c) -> Column:
    """First letter of each word upper-cased, the rest lower-cased, spaces kept."""
    return F.initcap(as_col(c))


def recode_exact(c, mapping: Mapping[str, str]) -> Column:
    """Replace whole values that match a key exactly; anything else is unchanged."""
    c = as_col(c)
    expr = None
    for raw, fixed in mapping.items():
        expr = (F.when(c == F.lit(raw), F.lit(fixed)) if expr is None
                else expr.when(c == F.lit(raw), F.lit(fixed)))
    return c if expr is None else expr.otherwise(c)


def fix_spelling(c, mapping: Mapping[str, str] = MATERIAL_SPELLINGS) -> Column:
    """Correct known misspellings of a material; other values are unchanged."""
    return recode_exact(c, mapping)


def recode_channel(c, mapping: Mapping[str, str] = CHANNEL_NAMES) -> Column:
    """Publish channel names: 'web' -> 'Website', 'app' -> 'Mobile', others unchanged."""
    return recode_exact(c, mapping)


def recode_category(c, mapping: Mapping[str, str] = CATEGORY_RECODES) -> Column:
    """Recode a brand's long category name to the short category code."""
    return recode_exact(c, mapping)


def default_label(c, default: str = NOT_AVAILABLE) -> Column:
    """Replace NULL with a default label."""
    return F.coalesce(as_col(c), F.lit(default))


def coupon_flag(c) -> Column:
    """1 when a coupon code is present (the empty code included), else 0."""
    return as_col(c).isNotNull().cast("int")
