"""What is bought together, and how demand answers to prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import ratio
from salesmart.operators.star import Star


def products_bought_together(star: Star) -> DataFrame:
    """Every pair of products that share an order, with support, confidence both ways and lift.

    An order's products are gathered once, in one shuffle by order; its pairs are written out one
    product at a time and summed before the next shuffle, so that popular pairs stay cheap.
    The counts of orders and of single products read the same baskets.
    """
    baskets = star.eligible.groupBy("order_id").agg(F.array_sort(F.collect_set("product_key")).alias("products"))
    pairs = (
        baskets.select("products", F.posexplode("products").alias("at", "product_key_a"))
        .select("product_key_a", F.explode(F.expr("slice(products, at + 2, size(products))")).alias("product_key_b"))
        .groupBy("product_key_a", "product_key_b").agg(F.count("*").alias("orders_together")))
    held = baskets.select(F.explode("products").alias("product_key")).groupBy("product_key").agg(F.count("*").alias("held"))
    # Looks at the products, though every order has some: so Spark sees the same baskets as above and reuses them.
    orders = baskets.agg(F.count_if(F.size("products") > 0)).scalar()
    for side in "ab":
        pairs = pairs.join(held.withColumnsRenamed({"product_key": f"product_key_{side}", "held": f"held_{side}"}), f"product_key_{side}")
    together = F.col("orders_together").cast("double")
    return pairs.withColumn("orders", orders).select(
        "product_key_a", "product_key_b", "orders_together",
        ratio("orders_together", "orders").alias("support"),
        ratio("orders_together", "held_a").alias("confidence_a_b"),
        ratio("orders_together", "held_b").alias("confidence_b_a"),
        (together * F.col("orders") / (F.col("held_a").cast("double") * F.col("held_b"))).alias("lift"))


def price_sensitivity(star: Star) -> DataFrame:
    """Price elasticity of each product: the slope of log quantity on log price paid over its lines.

    The slope comes from running means and products that add up over partitions, so a popular
    product costs no more than one row per task.
    """
    paid = F.col("unit_price") * (1 - F.col("discount_pct"))
    lines = star.eligible.select("product_key", "quantity", paid.alias("paid")).filter("quantity > 0 AND paid > 0")
    lines = lines.withColumns({"x": F.log(F.col("paid").cast("double")), "y": F.log(F.col("quantity").cast("double"))})
    per_product = lines.groupBy("product_key").agg(
        F.count("*").alias("lines"), F.regr_slope("y", "x").alias("slope"), F.regr_r2("y", "x").alias("fit"),
        ((F.min("paid") < F.max("paid")) & (F.min("quantity") < F.max("quantity"))).alias("varies"))
    return per_product.select("product_key", "lines", F.when(F.col("varies"), F.col("slope")).alias("elasticity"),
                              F.when(F.col("varies"), F.col("fit")).alias("r_squared"))
