"""Reference checks on the loyalty feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def purchase_reference_check(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases of dishes missing from the menu, and menu dishes without a price, with purchase counts."""
    per_product = purchases.groupBy("product_id").agg(F.count("*").alias("purchases"))
    known = menu.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    unknown = per_product.join(known, "product_id", "left_anti").select(
        F.lit("unknown_product").alias("problem"), "product_id", "purchases"
    )
    unpriced = menu.where(F.col("product_id").isNotNull() & F.col("price").isNull()).select("product_id").distinct()
    no_price = unpriced.join(per_product, "product_id", "left").select(
        F.lit("no_price").alias("problem"), "product_id", F.coalesce("purchases", F.lit(0)).alias("purchases")
    )
    return unknown.unionByName(no_price)


# Reference SQL (DuckDB) for the purchase check, over views named after the feeds.
PURCHASE_REFERENCE_CHECK_SQL = """
SELECT 'unknown_product' AS problem, product_id, count(*) AS purchases FROM purchases p
WHERE NOT EXISTS (SELECT 1 FROM menu m WHERE m.product_id = p.product_id)
   OR p.product_id IS NULL
GROUP BY product_id
UNION ALL
SELECT 'no_price', u.product_id, (SELECT count(*) FROM purchases p WHERE p.product_id = u.product_id)
FROM (SELECT DISTINCT product_id FROM menu WHERE price IS NULL AND product_id IS NOT NULL) u
"""
