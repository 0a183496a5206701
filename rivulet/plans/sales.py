"""Batch sales report over order items and the product catalogue.

Order items join their product on ``product_id``; a line's amount is the
quantity times the unit price paid on the item, computed in exact decimals.
Totals are summed per product category and ranked.

Scale notes: the catalogue is small next to the order lines but nothing bounds
its size, so the join is left to the planner (AQE turns it into a
broadcast when the measured side is small) instead of forcing a broadcast. The
aggregate is partial (map-side) before the shuffle, so a hot product costs one
partial row per task, not a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.columns import decimal_product
from rivulet.operators.ordered import number_rows
from rivulet.session import use_utc
from rivulet.sources.tables import read_table


def line_totals(items: DataFrame, price: str = "price_per_unit", quantity: str = "quantity") -> DataFrame:
    """Add ``line_total`` = quantity × unit price, exact, null when either is null."""
    return items.withColumn("line_total", decimal_product(F.col(quantity), F.col(price)))


def enrich_order_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Order items with their product's name and category and a line total at the item's price.

    Items without a product are dropped (inner join)."""
    catalogue = products.select("product_id", "name", "category")
    return (
        line_totals(items)
        .join(catalogue, "product_id", "inner")
        .select("order_item_id", "product_id", "name", "price_per_unit", "quantity", "line_total", "category")
    )


def category_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: sum of line totals and number of lines, ranked by sales.

    Items with a null quantity or price are left out; a null category is its own
    group. ``rank`` numbers the rows by (total_sales desc, category asc nulls
    last) over balanced blocks, so no single task holds every category."""
    kept = items.where(F.col("quantity").isNotNull() & F.col("price_per_unit").isNotNull())
    enriched = enrich_order_items(kept, products)
    report = enriched.groupBy("category").agg(
        F.sum("line_total").cast("decimal(18,2)").alias("total_sales"),
        F.count(F.lit(1)).alias("line_count"),
    )
    # Rank by sales descending, then category ascending with a null category last;
    # the numbering never gathers all categories into one task.
    order = [-F.col("total_sales"), F.col("category").isNull(), F.col("category")]
    return number_rows(report, order, "rank").orderBy("rank")


def line_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order item with its line total."""
    items = read_table(spark, tables_dir, "order_items")
    return line_totals(items).select(
        "order_item_id", "order_id", "product_id", "quantity", "price_per_unit", "line_total"
    )


def enrich_order_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order items joined to their products."""
    return enrich_order_items(read_table(spark, tables_dir, "order_items"), read_table(spark, tables_dir, "products"))


def category_sales_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stand-alone sales report: read both inputs, report in rank order."""
    use_utc(spark)
    return category_sales(read_table(spark, tables_dir, "order_items"), read_table(spark, tables_dir, "products"))


def main(argv: list[str] | None = None) -> None:
    """Run the report as a stand-alone job: ``python -m rivulet.plans.sales TABLES_DIR``."""
    import sys

    from rivulet.session import build_session

    args = argv if argv is not None else sys.argv[1:]
    spark = build_session()
    category_sales_report_job(spark, args[0]).show(truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()


# Reference SQL (DuckDB dialect) over the tables registered as views.

LINE_TOTALS_SQL = """
SELECT order_item_id, order_id, product_id, quantity, price_per_unit,
       (quantity * price_per_unit)::DECIMAL(18,2) AS line_total
FROM order_items
"""

ENRICH_ORDER_ITEMS_SQL = """
SELECT i.order_item_id, i.product_id, p.name, i.price_per_unit, i.quantity,
       (i.quantity * i.price_per_unit)::DECIMAL(18,2) AS line_total, p.category
FROM order_items i JOIN products p ON i.product_id = p.product_id
"""

CATEGORY_SALES_REPORT_SQL = """
WITH r AS (
  SELECT p.category, sum(i.quantity * i.price_per_unit)::DECIMAL(18,2) AS total_sales, count(*) AS line_count
  FROM order_items i JOIN products p ON i.product_id = p.product_id
  WHERE i.quantity IS NOT NULL AND i.price_per_unit IS NOT NULL
  GROUP BY p.category)
SELECT category, total_sales, line_count,
       row_number() OVER (ORDER BY total_sales DESC, category ASC NULLS LAST)::INTEGER AS rank
FROM r
"""
