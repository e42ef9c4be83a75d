"""Order and customer behaviour: order value bands, shipping punctuality and cohorts.

These extend the measures and segmentation analyses along the same lines:
orders are summed from their lines, lines are classified by their ship and
due dates, and customers are grouped by the month of their first dated
order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions import band, int_div, month_diff, share_percent
from starlens.operators.trends import dated, period_start
from starlens.sources import Star

# Upper bounds (exclusive) of the order value bands, in whole currency units.
ORDER_VALUE_BANDS = ((100, "Below 100"), (1000, "100-999"), (5000, "1000-4999"))
TOP_ORDER_BAND = "5000 and above"
UNKNOWN_VALUE = "Unknown"


def order_value_bands(star: Star) -> DataFrame:
    """Orders per value band: an order's value is the sum of its lines' amounts.

    Lines without an order number belong to no order.  An order whose
    amounts are all NULL has an unknown value.  Per band: number of orders,
    their total sales and the mean order value truncated toward zero.
    """
    orders = (star.sales.where(F.col("order_number").isNotNull())
              .groupBy("order_number").agg(F.sum("sales_amount").alias("order_value")))
    value = F.col("order_value")
    rules = [(value.isNull(), UNKNOWN_VALUE)] + [(value < bound, label) for bound, label in ORDER_VALUE_BANDS]
    banded = orders.select(band(rules, TOP_ORDER_BAND).alias("value_band"), "order_value")
    return (banded.groupBy("value_band")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_value").alias("total_sales"),
                 F.when(F.count("order_value") > 0,
                        int_div(F.sum("order_value"), F.count("order_value"))).alias("avg_order_value"))
            .orderBy(F.desc("orders")))


ORDER_VALUE_BANDS_SQL = """
SELECT value_band, COUNT(*) AS orders, CAST(SUM(order_value) AS BIGINT) AS total_sales,
       CAST(SUM(order_value) // NULLIF(COUNT(order_value), 0) AS BIGINT) AS avg_order_value
FROM (
    SELECT order_value,
           CASE WHEN order_value IS NULL THEN 'Unknown'
                WHEN order_value < 100 THEN 'Below 100'
                WHEN order_value < 1000 THEN '100-999'
                WHEN order_value < 5000 THEN '1000-4999'
                ELSE '5000 and above' END AS value_band
    FROM (SELECT order_number, SUM(sales_amount) AS order_value FROM fact_sales
          WHERE order_number IS NOT NULL GROUP BY order_number)
)
GROUP BY value_band
"""


def shipping_delay_profile(star: Star) -> DataFrame:
    """Per order year, how dated lines shipped against their order and due dates.

    unshipped: no shipping date; before_order: shipped before the order
    date; late: shipped after the due date (a line without a due date is
    never late); on_time: the other shipped lines.  late_percentage is the
    share of late lines among shipped ones, 2 decimals.
    """
    ship, order, due = F.col("shipping_date"), F.col("order_date"), F.col("due_date")
    per_year = dated(star.sales).groupBy(F.year("order_date").alias("order_year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(ship.isNull()).alias("unshipped"),
        F.count_if(ship < order).alias("before_order"),
        F.count_if((ship >= order) & (ship > due)).alias("late"),
        F.count_if((ship >= order) & ((ship <= due) | due.isNull())).alias("on_time"),
    )
    shipped = F.col("lines") - F.col("unshipped")
    return (per_year.withColumn("late_percentage", share_percent("late", shipped))
            .orderBy("order_year"))


SHIPPING_DELAY_PROFILE_SQL = """
SELECT order_year, lines, unshipped, before_order, late, on_time,
       ROUND(CAST(late AS DOUBLE) / NULLIF(lines - unshipped, 0) * 100, 2) AS late_percentage
FROM (
    SELECT CAST(year(order_date) AS INTEGER) AS order_year, COUNT(*) AS lines,
           COUNT(*) FILTER (WHERE shipping_date IS NULL) AS unshipped,
           COUNT(*) FILTER (WHERE shipping_date < order_date) AS before_order,
           COUNT(*) FILTER (WHERE shipping_date >= order_date AND shipping_date > due_date) AS late,
           COUNT(*) FILTER (WHERE shipping_date >= order_date
                            AND (shipping_date <= due_date OR due_date IS NULL)) AS on_time
    FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
)
"""


def customer_cohort_retention(star: Star) -> DataFrame:
    """Customers by the month of their first dated order, and how many buy again later.

    Customers are the fact's non-NULL customer keys.  For each cohort month
    and each later month in which any of its customers ordered:
    months_since_first, active_customers (distinct customers of the cohort
    ordering that month), cohort_size and retention_percentage (2 decimals).
    Lines are first reduced to distinct (customer, month) pairs, so the
    per-customer window holds at most one row per calendar month.
    """
    pairs = (dated(star.sales).where(F.col("customer_key").isNotNull())
             .select("customer_key", period_start("order_date", "month").alias("order_month")).distinct())
    first = pairs.withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("customer_key")))
    active = (first.groupBy("cohort_month", month_diff("cohort_month", "order_month").alias("months_since_first"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    size = Window.partitionBy("cohort_month")
    cohort_size = F.sum(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(size)
    return (active.withColumn("cohort_size", cohort_size)
            .withColumn("retention_percentage", share_percent("active_customers", "cohort_size"))
            .orderBy("cohort_month", "months_since_first"))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH pairs AS (
    SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS order_month
    FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL
), firsts AS (
    SELECT customer_key, MIN(order_month) AS cohort_month FROM pairs GROUP BY customer_key
), active AS (
    SELECT f.cohort_month,
           CAST((year(p.order_month) - year(f.cohort_month)) * 12
                + month(p.order_month) - month(f.cohort_month) AS INTEGER) AS months_since_first,
           COUNT(*) AS active_customers
    FROM pairs p JOIN firsts f USING (customer_key)
    GROUP BY 1, 2
)
SELECT cohort_month, months_since_first, active_customers,
       CAST(SUM(CASE WHEN months_since_first = 0 THEN active_customers END)
            OVER (PARTITION BY cohort_month) AS BIGINT) AS cohort_size,
       ROUND(CAST(active_customers AS DOUBLE)
             / NULLIF(SUM(CASE WHEN months_since_first = 0 THEN active_customers END)
                      OVER (PARTITION BY cohort_month), 0) * 100, 2) AS retention_percentage
FROM active
"""
