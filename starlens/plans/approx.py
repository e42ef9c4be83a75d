"""Approximate distinct counts for cheap dashboards at scale.

Exact distinct counts shuffle every (group, value) pair; a HyperLogLog++
sketch (``approx_count_distinct``) keeps a fixed-size register array per
group instead, merged map-side, so the shuffle carries one sketch per group
and partition.  The relative standard deviation ``rsd`` sets the sketch size:
the error stays within about three standard deviations.  Where most groups are
small (buyers per product), a DataSketches HLL sketch is used: it lists its few
values and grows to full registers only for groups with many.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.trends import dated, period_start
from starlens.sources import Star

# Relative standard deviation of the sketches; 0.01 keeps errors within about 3%.
ORDER_RSD = 0.01
BUYER_RSD = 0.01


def approx_order_count(star: Star, rsd: float = ORDER_RSD) -> DataFrame:
    """Exact number of lines with an order number and an estimate of distinct orders."""
    return star.sales.agg(
        F.count("order_number").alias("exact_lines"),
        F.approx_count_distinct("order_number", rsd).alias("approx_total_orders"))


def approx_buyers_by_month(star: Star, rsd: float = BUYER_RSD) -> DataFrame:
    """Exact monthly sales and an estimate of distinct buying customers per month."""
    return (dated(star.sales).groupBy(period_start("order_date", "month").alias("order_date"))
            .agg(F.sum("sales_amount").alias("total_sales"),
                 F.approx_count_distinct("customer_key", rsd).alias("approx_customers"))
            .orderBy("order_date"))


APPROX_BUYERS_BY_MONTH_EXACT_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_date,
       CAST(SUM(sales_amount) AS BIGINT) AS total_sales,
       COUNT(DISTINCT customer_key) AS exact_customers
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
"""


def approx_customers_per_product(star: Star, rsd: float = BUYER_RSD) -> DataFrame:
    """Per product key: exact dated sales and lines, and an estimate of distinct customers."""
    lines = dated(star.sales).where(F.col("product_key").isNotNull())
    registers = math.ceil(2 * math.log2(1.04 / rsd))   # as a power of two
    buyers = F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", registers))
    return lines.groupBy("product_key").agg(
        F.sum("sales_amount").alias("total_sales"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(buyers, F.lit(0)).alias("approx_customers"))


APPROX_CUSTOMERS_PER_PRODUCT_EXACT_SQL = """
SELECT product_key, CAST(SUM(sales_amount) AS BIGINT) AS total_sales, COUNT(*) AS lines,
       COUNT(DISTINCT customer_key) AS exact_customers
FROM fact_sales WHERE order_date IS NOT NULL AND product_key IS NOT NULL GROUP BY product_key
"""
