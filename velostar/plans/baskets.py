"""Products that customers buy in the same order.

Every pair of products in an order is counted, so an order with thousands of products makes millions of
pairs. Such an order is cut: its products are dealt to blocks, and each two blocks are paired in a task of
their own. Orders of usual size are one block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.functions import join_key
from velostar.plans.silver import SILVER_SALES_SQL

BLOCK_SIZE = 200
"""Products of one order that are paired in one task."""


def order_products(sales: DataFrame) -> DataFrame:
    """The different `products` of each order that has any, in one sorted array."""
    lines = sales.select(F.col("sls_ord_num").alias("order_number"), join_key("sls_prd_key").alias("product")).filter("order_number IS NOT NULL")
    orders = lines.groupBy("order_number").agg(F.sort_array(F.collect_set("product")).alias("products"))
    return orders.filter(F.size("products") > 0)


def product_pairs(orders: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """`product_a`, `product_b` for every order that holds both, a before b."""
    size = F.size("products")
    usual = orders.filter(size <= block_size).select(F.col("products").alias("ones"), F.col("products").alias("others"), F.lit(True).alias("same"))
    # Each block meets itself and those after it.
    starts = orders.filter(size > block_size).withColumn("one", F.explode(F.sequence(F.lit(1), size, F.lit(block_size))))
    met = starts.withColumn("other", F.explode(F.sequence("one", size, F.lit(block_size)))).select(
        "order_number",
        "one",
        "other",
        F.slice("products", F.col("one"), block_size).alias("ones"),
        F.slice("products", F.col("other"), block_size).alias("others"),
    )
    cut = met.repartition("order_number", "one", "other").select("ones", "others", (F.col("one") == F.col("other")).alias("same"))
    firsts = usual.unionByName(cut).select("others", "same", F.posexplode("ones").alias("place", "product_a"))
    # Within a block only later products are paired with one; of another block, all are later.
    later = F.slice("others", F.when(F.col("same"), F.col("place") + 2).otherwise(1), F.size("others"))
    return firsts.select("product_a", F.explode(later).alias("product_b"))


def products_bought_together(sales: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Pairs of products that share an order, how often, and how much more often than by chance.

    `lift` compares the orders with both products to what their separate frequencies predict; above 1 they
    attract each other. Repeated lines, quantities and amounts do not matter.
    """
    baskets = order_products(sales)
    together = product_pairs(baskets, block_size).groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    placed = baskets.select(F.posexplode("products").alias("place", "product")).withColumn("leads", F.col("place") == 0)
    counts = placed.groupBy("product", "leads").agg(F.count("*").alias("orders"))
    orders = counts.groupBy("product").agg(F.sum("orders").alias("orders"))
    for side in ("a", "b"):
        together = together.join(orders.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    # Every order has one leading product, so these add up to the number of orders without another pass over them.
    total = counts.select(F.sum(F.when(F.col("leads"), F.col("orders")))).scalar()
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = F.col("orders_together").cast("double") * total / expected
    return together.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH items AS (
    SELECT DISTINCT sls_ord_num AS o, upper(rtrim(sls_prd_key)) AS p FROM ({SILVER_SALES_SQL}) s
    WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
), orders AS (SELECT p, count(*) AS n FROM items GROUP BY p),
pairs AS (SELECT a.p AS pa, b.p AS pb, count(*) AS n FROM items a JOIN items b ON a.o = b.o AND a.p < b.p GROUP BY 1, 2)
SELECT pa AS product_a, pb AS product_b, pairs.n AS orders_together, x.n AS orders_a, y.n AS orders_b,
       CAST(pairs.n AS DOUBLE) * (SELECT count(DISTINCT o) FROM items) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs JOIN orders x ON x.p = pa JOIN orders y ON y.p = pb
"""
