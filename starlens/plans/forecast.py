"""Forecast of each product category's monthly sales for the twelve months from a given day on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions import month_diff
from starlens.operators.lookup import aggregate_by_dimension, measure
from starlens.sources import Star

START = dt.date(2026, 1, 1)

# Weight of a year's sales relative to the year after it.
YEAR_WEIGHT = 0.4


def _monthly_sales(star: Star, start: dt.date) -> DataFrame:
    """Sales per category and month before ``start``: ``years_ago`` (0: the last twelve months) and ``place`` in the year."""
    past = star.sales.where(F.col("order_date") < F.lit(start))
    months = aggregate_by_dimension(past, star.products, "product_key", ["category"],
                                    [measure("sales", "sum", "sales_amount")],
                                    fact_groups={"month": F.trunc("order_date", "month")})
    ago = month_diff("month", F.lit(start)) - 1
    return months.select("category", F.coalesce("sales", F.lit(0)).alias("sales"),
                         F.floor(ago / 12).alias("years_ago"), (11 - ago % 12).alias("place"))


def _growth_and_season(months: DataFrame) -> DataFrame:
    """One row for all categories: yearly ``growth`` factor and the share of each month in a year's sales.

    Growth is the slope of the logarithms of yearly totals.  An incomplete first
    year is left out if there are others.
    """
    whole = Window.partitionBy()
    year = Window.partitionBy("years_ago")
    total = months.groupBy("years_ago", "place").agg(F.sum("sales").alias("sales"))
    oldest = F.max(F.struct("years_ago", (-F.col("place")).alias("place"))).over(whole)
    complete = F.when(oldest["place"] == 0, oldest["years_ago"] + 1).otherwise(F.greatest(oldest["years_ago"], F.lit(1)))
    total = total.withColumn("complete", complete).where(F.col("years_ago") < F.col("complete"))
    total = total.withColumn("year_sales", F.sum("sales").over(year)).where("year_sales > 0")
    share = F.col("sales") / F.col("year_sales")
    slope = F.coalesce(F.regr_slope(F.log("year_sales"), -F.col("years_ago")), F.lit(0.0))
    return total.agg(F.struct(
        F.exp(F.greatest(F.lit(-0.5), F.least(F.lit(0.5), F.nanvl(slope, F.lit(0.0))))).alias("growth"),
        F.array(*[F.coalesce(F.sum(F.when(F.col("place") == i, share)) / F.count_distinct("years_ago"), F.lit(0.0))
                  for i in range(12)]).alias("season")).alias("common"))


def sales_forecast(star: Star, start: dt.date = START) -> DataFrame:
    """Expected sales per category for twelve months from ``start``, next to those of the year before.

    The expectation is halfway between last year's month and a smoothed value: the
    category's yearly sales, recent years weighing more, brought forward by the
    growth of all categories and spread over months like all sales.  Months
    without sales count as 0.  Lines dated on or after ``start`` are not read.
    Past the first step there is one row per category and month.
    """
    months = _monthly_sales(star, start)
    common = _growth_and_season(months).scalar()
    months = months.withColumn("growth", common["growth"])
    weight = F.pow(F.lit(YEAR_WEIGHT), F.col("years_ago"))
    weights = (1 - F.pow(F.lit(YEAR_WEIGHT), F.max("years_ago") + 1)) / (1 - YEAR_WEIGHT)
    last_year = F.array(*[F.coalesce(F.sum(F.when((F.col("years_ago") == 0) & (F.col("place") == i), F.col("sales"))), F.lit(0))
                          for i in range(12)])
    categories = months.groupBy("category").agg(
        (F.sum(weight * F.col("sales") * F.pow("growth", F.col("years_ago") + 1)) / weights).alias("level"),
        last_year.alias("last_year"))
    rows = categories.select("category", "level", F.posexplode("last_year").alias("place", "last_year_sales"))
    smoothed = F.col("level") * F.element_at(common["season"], F.col("place") + 1)
    return rows.select(F.add_months(F.lit(start), F.col("place")).alias("order_month"), "category",
                       F.col("last_year_sales").cast("bigint").alias("last_year_sales"),
                       ((F.col("last_year_sales") + smoothed) / 2).alias("forecast_sales"))
