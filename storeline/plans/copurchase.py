"""Co-purchase analytics over current order lines: frequent pairs, bundles, centrality."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.operators import graph
from storeline.session import materialize, store

DEFAULT_MIN_ORDERS = 20


def frequently_bought_pairs(current: DataFrame, min_orders: int = DEFAULT_MIN_ORDERS) -> DataFrame:
    """Product pairs on lines of at least ``min_orders`` common orders, with support
    (share of orders with any product) and confidence (share of product_a's orders)."""
    counts = graph.co_occurrence_counts(current.select("order_id", "product_id"), "order_id", "product_id",
                                        min_orders)
    return counts.select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
        F.col("baskets").alias("orders"),
        (F.col("baskets") / F.col("total_baskets")).alias("support"),
        (F.col("baskets") / F.col("baskets_a")).alias("confidence"))


def basket_itemsets(current: DataFrame, min_orders: int = 3, least: int = 3, tree_items: int = 50_000) -> DataFrame:
    """Sets of at least ``least`` products that at least ``min_orders`` orders contain, mined with
    frequent-pattern trees. A set is left out if one more product can join it in just as many orders.

    A task holds the trees of its share of the products, grown from about ``tree_items`` products in
    orders; there are more shares for longer feeds, so that memory does not grow with them."""
    baskets = store(current.where("order_id IS NOT NULL AND product_id IS NOT NULL")
                          .groupBy("order_id").agg(F.collect_set("product_id").alias("items")))
    total, items = baskets.agg(F.count(F.lit(1)), F.sum(F.size("items"))).first()
    if not total:
        return baskets.sparkSession.createDataFrame(
            [], "products array<string>, set_size int, orders bigint, support double, lift double")
    shares = max(8, -(-items // tree_items))
    found = FPGrowth(minSupport=(min_orders - 0.5) / total, numPartitions=shares).fit(baskets).freqItemsets
    sets = materialize(found.select(F.array_sort("items").alias("products"), F.size("items").alias("set_size"),
                                    F.col("freq").alias("orders")))
    parts = F.explode(F.transform("products", lambda p: F.array_remove("products", p)))
    explained = sets.where(F.col("set_size") > least).select(parts.alias("products"), "orders").distinct()
    closed = sets.where(F.col("set_size") >= least).join(explained, ["products", "orders"], "left_anti")
    single = sets.where("set_size = 1").select(F.col("products")[0].alias("product"), (F.col("orders") / total).alias("share"))
    return closed.withColumn("product", F.explode("products")).join(single, "product") \
        .groupBy("products", "set_size", "orders").agg(F.product("share").alias("expected")).select(
            "products", "set_size", "orders", (F.col("orders") / total).alias("support"),
            (F.col("orders") / total / F.col("expected")).alias("lift"))


def product_bundle_components(pairs: DataFrame) -> DataFrame:
    """Connected groups of products linked by frequent pairs; each group is named
    by its smallest product id."""
    comp = graph.connected_components(pairs, "product_a", "product_b")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("product_id"), F.col("component").alias("component_id"), "component_size")


def product_copurchase_rank(pairs: DataFrame) -> DataFrame:
    """Weighted PageRank of products in the co-purchase graph, with rank
    1 + number of products scoring strictly higher."""
    scores = graph.weighted_pagerank(pairs, "product_a", "product_b", "orders")
    ranked = graph.rank_desc(scores, "score")
    return ranked.select(F.col("node").alias("product_id"), "score", "rank")
