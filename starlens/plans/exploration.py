"""Exploration of the star: dimension members and date ranges.

These are data-quality views: distinct members exactly as stored (case and
spaces distinguish values, NULL is a member) and the span of the order and
birth dates.  Object and column listings live in ``starlens.plans.warehouse``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions import month_diff, year_diff
from starlens.sources import Star

# Reporting date used for ages unless another is given.
AGE_DATE = dt.date(2027, 1, 15)


def distinct_countries(star: Star) -> DataFrame:
    """Each distinct customer country as stored, ascending with NULL first."""
    return star.customers.select("country").distinct().orderBy(F.col("country").asc_nulls_first())


DISTINCT_COUNTRIES_SQL = "SELECT DISTINCT country FROM dim_customers"


def product_hierarchy(star: Star) -> DataFrame:
    """Each distinct category > subcategory > product name path, sorted on all three."""
    cols = ["category", "subcategory", "product_name"]
    return (star.products.select(*cols).distinct()
            .orderBy(*[F.col(c).asc_nulls_first() for c in cols]))


PRODUCT_HIERARCHY_SQL = "SELECT DISTINCT category, subcategory, product_name FROM dim_products"


def order_date_range(star: Star) -> DataFrame:
    """First and last order date and the month boundaries between them."""
    span = star.sales.agg(F.min("order_date").alias("first_order_date"),
                          F.max("order_date").alias("last_order_date"))
    return span.select("first_order_date", "last_order_date",
                       month_diff("first_order_date", "last_order_date").alias("order_range_months"))


ORDER_DATE_RANGE_SQL = """
SELECT MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date,
       CAST((year(MAX(order_date)) - year(MIN(order_date))) * 12
            + month(MAX(order_date)) - month(MIN(order_date)) AS INTEGER) AS order_range_months
FROM fact_sales
"""


def customer_age_range(star: Star, as_of: dt.date | None = AGE_DATE) -> DataFrame:
    """Oldest and youngest birthdate and their ages in calendar years at ``as_of``."""
    today = F.lit(as_of) if as_of is not None else F.current_date()
    span = star.customers.agg(F.min("birthdate").alias("oldest_birthdate"),
                              F.max("birthdate").alias("youngest_birthdate"))
    return span.select("oldest_birthdate", year_diff("oldest_birthdate", today).alias("oldest_age"),
                       "youngest_birthdate", year_diff("youngest_birthdate", today).alias("youngest_age"))


CUSTOMER_AGE_RANGE_SQL = """
SELECT MIN(birthdate) AS oldest_birthdate, CAST(2027 - year(MIN(birthdate)) AS INTEGER) AS oldest_age,
       MAX(birthdate) AS youngest_birthdate, CAST(2027 - year(MAX(birthdate)) AS INTEGER) AS youngest_age
FROM dim_customers
"""
