"""Products that are bought together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import materialize


def cart_suggestions(lines: DataFrame, least_orders: int = 2, one_in: int = 1000) -> DataFrame:
    """What to suggest for a cart: ``in_cart, suggested, orders, confidence, lift``, from order lines ``order_id, product_slug``.

    A set of two or more products counts if ``least_orders`` orders and one in ``one_in`` of all orders contain it.
    Each of its members is suggested to carts with the others. ``orders`` have bought the whole set, ``confidence`` is their
    share of the orders with ``in_cart``, and ``lift`` compares that with the share of all orders.
    """
    orders = materialize(lines.groupBy("order_id").agg(F.collect_set("product_slug").alias("items")))
    total = orders.count()
    least = max(least_orders, -(-total // one_in))
    # The miner rounds the share up to whole orders.
    mined = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(total, 1))).fit(orders).freqItemsets
    sets = materialize(mined.select(F.array_sort("items").alias("items"), F.col("freq").alias("orders")))
    members = sets.where(F.size("items") > 1).select("items", "orders", F.explode("items").alias("suggested")).withColumn(
        "in_cart", F.array_remove("items", F.col("suggested")))
    # All parts of a frequent set are frequent, so their orders are known too.
    with_others = sets.select(F.col("items").alias("in_cart"), F.col("orders").alias("with_others"))
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("suggested"), F.col("orders").alias("alone"))
    confidence = F.col("orders") / F.col("with_others")
    return members.join(with_others, "in_cart").join(alone, "suggested").select(
        "in_cart", "suggested", "orders", confidence.alias("confidence"), (confidence / (F.col("alone") / F.lit(max(total, 1)))).alias("lift"))
