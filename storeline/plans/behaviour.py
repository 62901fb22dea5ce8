"""How customers and sales behave: repurchases, price response and unusual days.

Order lines are first summed to buying days, to days of a product in a currency, or to
days of a channel. All windows run over these.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeline.functions import dates, text
from storeline.session import materialize

MIN_PRICE_SPREAD = 1e-9


def repurchase_curves(current: DataFrame) -> DataFrame:
    """Per number of purchases so far, the chance to buy again within n days, by the
    Kaplan-Meier estimate: customers who are still waiting when the data ends count as
    waiting for as long as they have been seen to."""
    bought = current.where("customer_id IS NOT NULL AND dt IS NOT NULL AND quantity > 0")
    days = materialize(bought.select("customer_id", "dt").distinct())
    end = days.select(F.max("dt")).scalar()
    own = Window.partitionBy("customer_id").orderBy("dt")
    waits = days.select(F.row_number().over(own).alias("purchase_no"), "dt", F.lead("dt").over(own).alias("next")) \
        .groupBy("purchase_no", F.datediff(F.coalesce("next", end), "dt").alias("days")) \
        .agg(F.count("next").alias("bought"), F.count(F.lit(1)).alias("waits"))
    longer = Window.partitionBy("purchase_no").orderBy(F.desc("days"))
    so_far = Window.partitionBy("purchase_no").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return waits.withColumn("at_risk", F.sum("waits").over(longer)).where("bought > 0").select(
        "purchase_no", "days", "at_risk", "bought",
        (1 - F.product(1 - F.col("bought") / F.col("at_risk")).over(so_far)).alias("chance"))


def price_response(current: DataFrame, latest_products: DataFrame, prior: float = 1.0) -> DataFrame:
    """How the units of each product change with its price: the slope of log units over log
    prices of its selling days. A product whose prices hardly vary follows its category, as if
    ``prior`` more of the squared spread of log prices had been seen there."""
    sold = current.where("product_id IS NOT NULL AND dt IS NOT NULL AND quantity > 0 AND unit_price > 0") \
        .where(F.col("unit_price") < float("inf"))
    days = sold.groupBy("product_id", text.normalize_currency("unit_price_currency").alias("currency"), "dt") \
        .agg(F.log(F.avg("unit_price")).alias("x"), F.log(F.sum("quantity").cast("double")).alias("y"))
    n = F.count(F.lit(1))
    spread = days.groupBy("product_id", "currency").agg(
        n.alias("n"), (F.var_pop("x") * n).alias("sxx"), (F.covar_pop("x", "y") * n).alias("sxy"))
    products = spread.groupBy("product_id").agg(
        F.sum("n").alias("observations"), F.sum("sxx").alias("sxx"), F.sum("sxy").alias("sxy"))
    coded = materialize(products.join(latest_products.select("product_id", "category_code"), "product_id", "left"))
    slopes = coded.groupBy(F.col("category_code").alias("category")).agg(
        F.when(F.sum("sxx") < MIN_PRICE_SPREAD, 0.0).otherwise(F.sum("sxy") / F.sum("sxx")).alias("category_slope"))
    return coded.join(slopes, F.col("category_code").eqNullSafe(F.col("category"))).select(
        "product_id", "category_code", "observations",
        ((F.col("sxy") + prior * F.col("category_slope")) / (F.col("sxx") + prior)).alias("slope"), "category_slope")


@F.pandas_udf(T.DoubleType())
def two_sided_p(score: pd.Series) -> pd.Series:
    """Chance of a standard normal value at least as far from 0."""
    return score.map(lambda z: math.erfc(abs(z) / math.sqrt(2)))


def sales_anomalies(daily: DataFrame, calendar: DataFrame, rate: float = 0.05) -> DataFrame:
    """Days on which a channel's revenue stands out from the same weekday in the four weeks before
    and after. Days without sales count as zero. Of all days reported as anomalies, a share
    of about ``rate`` is expected to be false (Benjamini and Hochberg's rule)."""
    daily = materialize(daily.select("channel", "dt", "revenue_inr"))
    first, last = (daily.select(end("dt")).scalar() for end in (F.min, F.max))
    dates = calendar.where(F.col("date").between(first, last)).select(F.collect_set("date")).scalar()
    # Each channel gets the whole calendar as an array, so nothing is joined without a key.
    channels = daily.select("channel").distinct().withColumn("dates", dates).select("channel", F.explode("dates").alias("dt"))
    known = daily.select(F.col("channel").alias("c"), F.col("dt").alias("d"), "revenue_inr")
    grid = channels.join(known, F.col("channel").eqNullSafe(F.col("c")) & (F.col("dt") == F.col("d")), "left").select(
        "channel", "dt", F.coalesce("revenue_inr", F.lit(0)).alias("revenue_inr"))
    grid = materialize(grid.withColumn("v", F.sqrt(F.greatest("revenue_inr", F.lit(0)).cast("double"))))
    weeks = F.explode(F.array(*[F.lit(7 * w) for w in (-4, -3, -2, -1, 1, 2, 3, 4)]))
    around = grid.select("channel", "dt", "v", weeks.alias("shift")).groupBy(
        F.col("channel").alias("c"), F.date_add("dt", F.col("shift")).alias("d")) \
        .agg(F.median("v").alias("baseline"), F.count(F.lit(1)).alias("seen")).where("seen >= 4")
    judged = grid.join(around, F.col("channel").eqNullSafe(F.col("c")) & (F.col("dt") == F.col("d")))
    spread = judged.groupBy(F.col("channel").alias("s")).agg(
        (1.4826 * F.median(F.abs(F.col("v") - F.col("baseline")))).alias("spread")).where("spread > 0")
    scored = materialize(judged.join(spread, F.col("channel").eqNullSafe(F.col("s"))).select(
        "channel", "dt", "revenue_inr", (F.col("baseline") * F.col("baseline")).alias("expected_inr"),
        ((F.col("v") - F.col("baseline")) / F.col("spread")).alias("score"))
        .withColumn("p", two_sided_p("score")))
    # One row per channel and day, so a single window over them stays small.
    at_most = F.count(F.lit(1)).over(Window.orderBy("p"))
    total = F.count(F.lit(1)).over(Window.partitionBy())
    passing = scored.select("p", (F.lit(rate) * at_most / total).alias("allowed")).where("p <= allowed")
    limit = passing.select(F.max("p")).scalar()
    return scored.select("channel", "dt", "revenue_inr", "expected_inr", "score",
                         F.coalesce(F.col("p") <= limit, F.lit(False)).alias("is_anomaly"))


def revenue_bridge(priced_current: DataFrame) -> DataFrame:
    """Each month's revenue beside the month before, and what explains the change: products sold in one
    of them only, more or fewer units at the old price, new prices, and returns. Lines are first
    summed per month and product, and every sum also stands in the month after as its past."""
    lines = priced_current.where("dt IS NOT NULL AND product_id IS NOT NULL AND net_amount_inr IS NOT NULL")
    sold, inr = F.col("quantity") > 0, F.col("net_amount_inr")
    sums = lines.groupBy(dates.month_start("dt").alias("month"), "product_id").agg(
        F.sum(F.when(sold, F.col("quantity"))).alias("q"), F.sum(F.when(sold, inr)).alias("r"),
        F.coalesce(F.sum(F.when(~sold, inr)), F.lit(0)).alias("back"))
    none = [F.lit(None).cast("long").alias(c) for c in ("nq", "nr", "nback")]
    now, past = ([F.col(c).alias(f"{c}{n}") for c in ("q", "r", "back")] for n in (1, 0))
    empty = lambda n: [c.alias(f"{name}{n}") for c, name in zip(none, ("q", "r", "back"))]
    both = sums.select("month", "product_id", *now, *empty(0)).unionByName(
        sums.select(F.add_months("month", 1).alias("month"), "product_id", *past, *empty(1)))
    pair = both.groupBy("month", "product_id").agg(*[F.sum(c).alias(c) for c in ("q1", "r1", "back1", "q0", "r0", "back0")])
    old_price = F.col("r0") / F.col("q0")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    r1, r0, back1, back0 = (F.coalesce(c, F.lit(0)) for c in ("r1", "r0", "back1", "back0"))
    return pair.groupBy("month").agg(
        total(r0 + back0).alias("previous_inr"), total(F.when(F.col("q0").isNull(), F.col("r1"))).alias("gained_inr"),
        (-total(F.when(F.col("q1").isNull(), F.col("r0")))).alias("lost_inr"),
        total((F.col("q1") - F.col("q0")) * old_price).cast("double").alias("volume_inr"),
        total(F.col("r1") - F.col("q1") * old_price).cast("double").alias("price_inr"),
        total(back1 - back0).alias("returns_inr"), total(r1 + back1).alias("current_inr"),
        F.count("back1").alias("lines")).where("lines > 0").drop("lines")
