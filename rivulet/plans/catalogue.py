"""Joins of the product catalogue with order items: inner, left, right and full
outer, and the inner join under each strategy hint. Also products bought together.

Left side: products (product_id, name); right side: order items
(product_id, order_item_id). A missing product name reads as the text ``NULL``.
Product 7 is hot (a tenth of the items); the catalogue side is the small one,
so the planner broadcasts it when small and adaptive skew handling splits the
hot partition otherwise; products without items are added separately, which keeps
that possible in the left and full joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.joins import join_hinted, join_with_fill
from rivulet.sources.tables import read_table

MISSING = "NULL"
COLUMNS = ["product_id", "name", "order_item_id"]


def _sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    products = read_table(spark, tables_dir, "products").select("product_id", "name")
    items = read_table(spark, tables_dir, "order_items").select("product_id", "order_item_id")
    return products, items


def items_products(products: DataFrame, items: DataFrame, how: str) -> DataFrame:
    fill = {"name": MISSING} if how in ("right", "full") else None
    return join_with_fill(products, items, "product_id", how, fill).select(*COLUMNS)


def bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with their orders and their lift: how much
    more often they occur together than by chance.

    An order holds each of its products once. Only pairs within an order are formed."""
    held = items.select("order_id", "product_id").distinct()
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    first, second = (held.select("order_id", F.col("product_id").alias(name)) for name in ("product_a", "product_b"))
    both = first.join(second, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_both"))
    for side in "ab":
        both = both.join(orders.withColumnsRenamed({"product_id": f"product_{side}", "orders": f"orders_{side}"}), f"product_{side}")
    every = items.agg(F.count_distinct("order_id").cast("double")).scalar()
    lift = F.col("orders_both") * every / (F.col("orders_a") * F.col("orders_b"))
    return both.select("product_a", "product_b", "orders_a", "orders_b", "orders_both", lift.alias("lift"))


def bought_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products bought in the same order, and how much more often than by chance."""
    return bought_together(read_table(spark, tables_dir, "order_items"))


def items_products_inner_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products joined to their order items."""
    return items_products(*_sides(spark, tables_dir), "inner")


def items_products_left_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product with its order items, or none."""
    return items_products(*_sides(spark, tables_dir), "left")


def items_products_right_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order item with its product name, or the text NULL."""
    return items_products(*_sides(spark, tables_dir), "right")


def items_products_full_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products and order items matched where they can be, each side kept."""
    return items_products(*_sides(spark, tables_dir), "full")


def join_hinted_job(
    spark: SparkSession, tables_dir: str, strategy: str = "shuffle_hash", side: str = "left"
) -> DataFrame:
    """The inner product/item join under one strategy hint (default: hash the catalogue)."""
    products, items = _sides(spark, tables_dir)
    return join_hinted(products, items, "product_id", strategy, side).select(*COLUMNS)


ITEMS_PRODUCTS_INNER_SQL = """
SELECT p.product_id, p.name, i.order_item_id FROM products p JOIN order_items i ON p.product_id = i.product_id
"""

ITEMS_PRODUCTS_LEFT_SQL = """
SELECT p.product_id, p.name, i.order_item_id FROM products p LEFT JOIN order_items i ON p.product_id = i.product_id
"""

ITEMS_PRODUCTS_RIGHT_SQL = """
SELECT i.product_id, coalesce(p.name, 'NULL') AS name, i.order_item_id
FROM products p RIGHT JOIN order_items i ON p.product_id = i.product_id
"""

ITEMS_PRODUCTS_FULL_SQL = """
SELECT coalesce(p.product_id, i.product_id) AS product_id, coalesce(p.name, 'NULL') AS name, i.order_item_id
FROM products p FULL JOIN order_items i ON p.product_id = i.product_id
"""

JOIN_HINTED_SQL = ITEMS_PRODUCTS_INNER_SQL

BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT order_id, product_id FROM order_items),
o AS (SELECT product_id, count(*) AS n FROM h GROUP BY ALL),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both
      FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, x.n AS orders_a, y.n AS orders_b, orders_both,
       orders_both * (SELECT count(DISTINCT order_id) FROM h)::DOUBLE / (x.n * y.n) AS lift
FROM p JOIN o x ON x.product_id = product_a JOIN o y ON y.product_id = product_b
"""
