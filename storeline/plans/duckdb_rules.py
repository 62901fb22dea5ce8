"""The cleaning and pricing rules spelled in DuckDB SQL.

The reference SQL statements beside each plan restate what a query returns
over the raw feed tables (registered as views under their feed names), so that
tests can compare the Spark plans with an independent engine. These helpers
produce the shared SQL pieces; the patterns are the same ones the Spark
expressions use.
"""

from __future__ import annotations

from storeline.functions.dates import format_shape
from storeline.functions.lookups import INR_PER_UNIT, REGIONS
from storeline.functions.numbers import DECIMAL_TEXT, INTEGER_TEXT
from storeline.functions.text import CATEGORY_RECODES, CHANNEL_NAMES, MATERIAL_SPELLINGS

_STRFTIME = {"yyyy": "%Y", "MM": "%m", "dd": "%d", "HH": "%H", "mm": "%M", "ss": "%S"}


def _strptime_format(fmt: str) -> str:
    out = fmt
    for k, v in _STRFTIME.items():
        out = out.replace(k, v)
    return out


def parse_int(x: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({x}, '{INTEGER_TEXT}', 1), '') AS INTEGER)"


def parse_decimal(x: str, type_name: str = "DOUBLE") -> str:
    return f"(CASE WHEN regexp_matches({x}, '{DECIMAL_TEXT}') THEN TRY_CAST({x} AS {type_name}) END)"


def parse_date(x: str, fmt: str) -> str:
    return (f"(CASE WHEN regexp_matches({x}, '{format_shape(fmt)}') "
            f"THEN CAST(try_strptime({x}, '{_strptime_format(fmt)}') AS DATE) END)")


def parse_timestamp(x: str, fmt: str) -> str:
    return (f"(CASE WHEN regexp_matches({x}, '{format_shape(fmt)}') "
            f"THEN try_strptime({x}, '{_strptime_format(fmt)}') END)")


def recode(x: str, mapping: dict[str, str]) -> str:
    whens = " ".join(f"WHEN {x} = '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"(CASE {whens} ELSE {x} END)"


def inr_rate(currency: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN CAST({v!r} AS DOUBLE)" for k, v in INR_PER_UNIT.items())
    return f"(CASE upper(trim({currency})) {whens} END)"


def region(country: str, state: str) -> str:
    whens = []
    for ctry, by_region in REGIONS.items():
        for name, states in by_region.items():
            listed = ", ".join(f"'{s}'" for s in states)
            whens.append(f"WHEN {country} = '{ctry}' AND {state} IN ({listed}) THEN '{name}'")
    return f"(CASE {' '.join(whens)} ELSE 'Other' END)"


def title_case(x: str) -> str:
    return (f"array_to_string(list_transform(string_split(lower({x}), ' '), "
            f"lambda w: upper(w[1]) || w[2:]), ' ')")


def month_start(x: str) -> str:
    return f"CAST(date_trunc('month', {x}) AS DATE)"


# Parsed order line fields, by the silver rules.
ORDER_FIELDS = {
    "dt": parse_date("dt", "yyyy-MM-dd"),
    "order_ts": (f"COALESCE({parse_timestamp('order_ts', 'yyyy-MM-dd HH:mm:ss')}, "
                 f"{parse_timestamp('order_ts', 'dd-MM-yyyy HH:mm')})"),
    "item_seq": parse_int("item_seq"),
    "quantity": f"(CASE WHEN quantity = 'Two' THEN 2 ELSE {parse_int('quantity')} END)",
    "unit_price": parse_decimal("replace(unit_price, '$', '')"),
    "discount_pct": parse_decimal("replace(discount_pct, '%', '')"),
    "tax_amount": parse_decimal(r"regexp_replace(tax_amount, '[^0-9.\-]', '', 'g')"),
    "coupon_code": "lower(trim(coupon_code))",
    "channel": recode("channel", CHANNEL_NAMES),
}

PRODUCT_FIELDS = {
    "weight_grams": parse_int("replace(weight_grams, 'g', '')"),
    "length_cm": parse_decimal("replace(length_cm, ',', '.')", "FLOAT"),
    "category_code": "upper(category_code)",
    "brand_code": "upper(brand_code)",
    "material": recode("material", MATERIAL_SPELLINGS),
    "rating_count": "COALESCE(abs(rating_count), 0)",
}

BRAND_FIELDS = {
    "brand_code": r"regexp_replace(brand_code, '[^A-Za-z0-9 ]', '', 'g')",
    "category_code": recode("category_code", CATEGORY_RECODES),
}

CALENDAR_DATE = parse_date("date", "dd-MM-yyyy")

PRICE_COLUMNS = """
    round(unit_price * quantity, 0) AS gross_amount,
    CAST(ceil(round(unit_price * quantity, 0) * (discount_pct / 100)) AS BIGINT) AS discount_amount,
    round(unit_price * quantity, 0) - CAST(ceil(round(unit_price * quantity, 0) * (discount_pct / 100)) AS BIGINT)
        + tax_amount AS net_amount"""


def priced(source: str) -> str:
    """SELECT over ``source`` adding the four priced amounts."""
    return f"""
SELECT *, CAST(ceil(net_amount * {inr_rate('unit_price_currency')}) AS BIGINT) AS net_amount_inr
FROM (SELECT *, {PRICE_COLUMNS} FROM {source})"""


def select_fields(fields: dict[str, str], source: str, keep: list[str]) -> str:
    """SELECT of ``keep`` columns, parsed ones replaced by their rule."""
    cols = ", ".join(f"{fields[c]} AS {c}" if c in fields else c for c in keep)
    return f"SELECT {cols} FROM {source}"


CURRENT_LINE_COLUMNS = ["order_id", "item_seq", "dt", "order_ts", "customer_id", "product_id", "quantity",
                        "unit_price_currency", "unit_price", "discount_pct", "tax_amount", "channel",
                        "coupon_code", "source_file", "landed_at"]

# Digest of a raw order line, which settles exact ties between deliveries.
_ROW_DIGEST = "md5(concat_ws(chr(31), " + ", ".join(
    f"COALESCE(order_line_feed.{c}, chr(30))" for c in [
        "dt", "order_ts", "customer_id", "order_id", "item_seq", "product_id", "quantity", "unit_price_currency",
        "unit_price", "discount_pct", "tax_amount", "channel", "coupon_code"]) + "))"

# Current order lines: latest delivery per (order_id, parsed item_seq).
CURRENT_LINES_CTE = f"""
cleaned_lines AS (
    {select_fields({**ORDER_FIELDS, 'source_file': 'landing_file', 'row_digest': _ROW_DIGEST},
                   'order_line_feed', [*CURRENT_LINE_COLUMNS, 'row_digest'])}
),
current_lines AS (
    SELECT * EXCLUDE (_rn, row_digest) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id, item_seq
            ORDER BY landed_at DESC, source_file DESC, row_digest DESC) AS _rn
        FROM cleaned_lines)
    WHERE _rn = 1
),
priced_current AS ({priced('current_lines')})"""

# Latest customer row per id, NULL phone shown as 'Not Available'.
LATEST_CUSTOMERS_CTE = """
latest_customers AS (
    SELECT customer_id, COALESCE(phone, 'Not Available') AS phone, country_code, country, state, source_file
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id
            ORDER BY source_file DESC NULLS LAST, phone DESC NULLS LAST, country_code DESC NULLS LAST,
                     country DESC NULLS LAST, state DESC NULLS LAST) AS _rn
        FROM customer_feed WHERE customer_id IS NOT NULL)
    WHERE _rn = 1
)"""

# Latest product row per id with upper-cased codes.
LATEST_PRODUCTS_CTE = """
latest_products AS (
    SELECT product_id, source_file, rating_count, brand_code, category_code FROM (
        SELECT product_id, source_file, rating_count, upper(brand_code) AS brand_code,
               upper(category_code) AS category_code,
               row_number() OVER (
                   PARTITION BY product_id
                   ORDER BY source_file DESC NULLS LAST, rating_count DESC NULLS LAST,
                            upper(brand_code) DESC NULLS LAST, upper(category_code) DESC NULLS LAST) AS _rn
        FROM product_feed WHERE product_id IS NOT NULL)
    WHERE _rn = 1
)"""

SALES_WIDE_CTE = f"""
sales_wide_full AS (
    SELECT l.order_id, l.item_seq, l.dt, l.customer_id,
           COALESCE({region('c.country', 'c.state')}, 'Other') AS region,
           l.product_id, p.brand_code, p.category_code, l.channel, l.quantity, l.net_amount, l.net_amount_inr,
           l.discount_pct, l.discount_amount, l.unit_price_currency
    FROM priced_current l
    LEFT JOIN latest_customers c ON l.customer_id = c.customer_id
    LEFT JOIN latest_products p ON l.product_id = p.product_id
)"""


def with_current(body: str, *extra_ctes: str, recursive: bool = False) -> str:
    """A statement over the priced current lines (and optional extra CTEs)."""
    ctes = ",".join([CURRENT_LINES_CTE, *extra_ctes])
    return f"WITH {'RECURSIVE ' if recursive else ''}{ctes}\n{body}"


def with_sales_wide(body: str) -> str:
    return with_current(body, LATEST_CUSTOMERS_CTE, LATEST_PRODUCTS_CTE, SALES_WIDE_CTE)
