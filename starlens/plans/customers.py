"""Scores of single customers: recency, frequency and value, and the chance that they return."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions import month_diff
from starlens.operators.ranking import number_rows
from starlens.operators.trends import dated
from starlens.plans.part_to_whole import REPORT_DATE
from starlens.sources import Star


def fifth(rows: DataFrame, value: str, count: int) -> Column:
    """Score 1 to 5: one more than the fifths of all ``count`` rows that have a strictly smaller ``value``.

    Equal values score the same and NULL is the smallest.  The four values that
    part the scores are read off the rows numbered in order, a distributed sort
    of one column.
    """
    places = [-(-count * i // 5) for i in range(1, 5)]
    numbered = number_rows(rows.select(value), [F.col(value).asc_nulls_first()], "place")
    found = {r.place: r[value] for r in numbered.where(F.col("place").isin(places)).collect()}
    score = F.lit(1)
    for cut in (found[p] for p in places if p in found):
        above = F.col(value).isNotNull() if cut is None else F.coalesce(F.col(value) > F.lit(cut), F.lit(False))
        score = score + above.cast("int")
    return score


def customer_rfm_scores(star: Star, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Every buying customer's last order, orders and sales, each scored from 1 to 5 among all customers."""
    lines = dated(star.sales).where(F.col("customer_key").isNotNull())
    customers = lines.groupBy("customer_key").agg(
        F.max("order_date").alias("last_order_date"), F.count_distinct("order_number").alias("total_orders"),
        F.sum("sales_amount").alias("total_sales")).checkpoint()
    count = customers.count()
    return customers.select(
        "customer_key", "last_order_date", month_diff("last_order_date", F.lit(as_of)).alias("recency"), "total_orders",
        "total_sales", fifth(customers, "last_order_date", count).alias("recency_score"),
        fifth(customers, "total_orders", count).alias("frequency_score"),
        fifth(customers, "total_sales", count).alias("monetary_score"))


CUSTOMER_RFM_SCORES_SQL = f"""
WITH c AS (SELECT customer_key, MAX(order_date) AS last_order_date, COUNT(DISTINCT order_number) AS total_orders,
                  CAST(SUM(sales_amount) AS BIGINT) AS total_sales
           FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL GROUP BY customer_key)
SELECT customer_key, last_order_date,
       CAST((YEAR(DATE '{REPORT_DATE}') - YEAR(last_order_date)) * 12 + MONTH(DATE '{REPORT_DATE}') - MONTH(last_order_date)
            AS INTEGER) AS recency, total_orders, total_sales,
       {", ".join(f"CAST(1 + 5 * (RANK() OVER (ORDER BY {v} NULLS FIRST) - 1) // COUNT(*) OVER () AS INTEGER) AS {s}"
                  for v, s in (("last_order_date", "recency_score"), ("total_orders", "frequency_score"),
                               ("total_sales", "monetary_score")))}
FROM c
"""

START = dt.date(2026, 7, 1)

# Customers of a group of this size count as much as the mean of all.
PRIOR = 20


def _histories(star: Star, start: dt.date) -> DataFrame:
    """Customers with a line before ``start``: last order date, orders, and the group they are compared with."""
    lines = star.sales.where((F.col("order_date") < F.lit(start)) & F.col("customer_key").isNotNull())
    rows = lines.groupBy("customer_key").agg(F.max("order_date").alias("last_order_date"),
                                             F.count_distinct("order_number").alias("total_orders"))
    # Groups grow with the age of the last order and the number of orders, by halves of a doubling.
    age = F.least(F.floor(2 * F.log2(F.datediff(F.lit(start), "last_order_date") / 30 + 1)), F.lit(12))
    orders = F.least(F.floor(2 * F.log2(F.greatest("total_orders", F.lit(1)))), F.lit(12))
    return rows.withColumn("like", F.struct(age.alias("age"), orders.alias("orders")))


def _months_before(date: dt.date, months: int) -> dt.date:
    month = date.year * 12 + date.month - 1 - months
    return dt.date(month // 12, month % 12 + 1, 1)


def customer_return_forecast(star: Star, start: dt.date = START, months: int = 6, periods: int = 4) -> DataFrame:
    """How likely each customer is to buy in the ``months`` months from ``start``, the first day of a month.

    The estimate is how many customers with a similar history bought in each of
    the ``periods`` equally long periods before ``start``, drawn towards the mean of all
    where few are alike.  Lines dated on or after ``start`` are not read.
    """
    past = None
    for period in range(periods):
        first, end = _months_before(start, months * (period + 1)), _months_before(start, months * period)
        lines = star.sales.where((F.col("order_date") >= F.lit(first)) & (F.col("order_date") < F.lit(end)))
        buyers = lines.where("customer_key is not null").select("customer_key").distinct().withColumn("back", F.lit(1))
        rows = _histories(star, first).join(buyers, "customer_key", "left").select("like", "back")
        past = rows if past is None else past.unionByName(rows)
    groups = past.groupBy("like").agg(F.count(F.lit(1)).alias("n"), F.count("back").alias("returned")).checkpoint()
    mean = F.coalesce(groups.agg(F.sum("returned") / F.sum("n")).scalar(), F.lit(0.5))
    chance = (F.coalesce("returned", F.lit(0)) + PRIOR * mean) / (F.coalesce("n", F.lit(0)) + PRIOR)
    return _histories(star, start).join(groups, "like", "left").select(
        "customer_key", "last_order_date", "total_orders", chance.alias("return_probability"))
