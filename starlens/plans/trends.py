"""Change-over-time analyses: monthly trends, running totals and period comparisons.

All of them read dated order lines only.  Monthly trends group the fact by a
month key; running totals aggregate to periods first and then run a window
over the handful of periods; comparisons aggregate per (period, entity) and
compare within each entity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators import aggregate_by_dimension, compare_periods, measure, period_sales, running_sales
from starlens.operators.trends import dated, month_label, period_start
from starlens.sources import Star

_MONTHLY_MEASURES = """
    CAST(SUM(sales_amount) AS BIGINT) AS total_sales,
    COUNT(DISTINCT customer_key) AS total_customers,
    CAST(SUM(quantity) AS BIGINT) AS total_quantity
"""


def sales_by_year_month(star: Star) -> DataFrame:
    """Monthly sales, distinct buyers and units keyed by year and month number."""
    keys = {"order_year": F.year("order_date"), "order_month": F.month("order_date")}
    return period_sales(star.sales, keys).orderBy("order_year", "order_month")


SALES_BY_YEAR_MONTH_SQL = f"""
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
{_MONTHLY_MEASURES}
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2
"""


def sales_by_month_start(star: Star) -> DataFrame:
    """Monthly sales, distinct buyers and units keyed by the month's first day."""
    keys = {"order_date": period_start("order_date", "month")}
    return period_sales(star.sales, keys).orderBy("order_date")


SALES_BY_MONTH_START_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_date,
{_MONTHLY_MEASURES}
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
"""


def sales_by_month_label(star: Star) -> DataFrame:
    """Monthly sales, distinct buyers and units keyed by a label like ``2024-Sep``, sorted as text."""
    keys = {"order_date": month_label("order_date")}
    return period_sales(star.sales, keys).orderBy("order_date")


SALES_BY_MONTH_LABEL_SQL = f"""
SELECT strftime(order_date, '%Y-%b') AS order_date,
{_MONTHLY_MEASURES}
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
"""


def cumulative_sales(star: Star, grain: str = "year") -> DataFrame:
    """Sales per period, their running total and a running mean of the period mean price."""
    return running_sales(star.sales, grain).orderBy("order_date")


def _cumulative_sql(grain: str) -> str:
    return f"""
SELECT order_date, total_sales,
       CAST(SUM(total_sales) OVER (ORDER BY order_date) AS BIGINT) AS running_total_sales,
       CAST(SUM(avg_price) OVER (ORDER BY order_date)
            // NULLIF(COUNT(avg_price) OVER (ORDER BY order_date), 0) AS BIGINT) AS moving_average_price
FROM (
    SELECT CAST(date_trunc('{grain}', order_date) AS DATE) AS order_date,
           CAST(SUM(sales_amount) AS BIGINT) AS total_sales,
           CAST(SUM(price) // NULLIF(COUNT(price), 0) AS BIGINT) AS avg_price
    FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
)
"""


CUMULATIVE_SALES_SQL = _cumulative_sql("year")


def cumulative_sales_monthly(star: Star) -> DataFrame:
    """As ``cumulative_sales`` at month grain; the running total never resets."""
    return cumulative_sales(star, "month")


CUMULATIVE_SALES_MONTHLY_SQL = _cumulative_sql("month")


def product_sales_by_period(star: Star, period: str, grain: str) -> DataFrame:
    """Dated sales per (period, product name); unknown products form the NULL name."""
    key = F.year("order_date") if grain == "year" else period_start("order_date", grain)
    return aggregate_by_dimension(
        dated(star.sales), star.products, "product_key", ["product_name"],
        [measure("current_sales", "sum", "sales_amount")], fact_groups={period: key})


def product_yoy(star: Star) -> DataFrame:
    """Yearly sales per product name against the name's mean year and its previous year with sales."""
    yearly = product_sales_by_period(star, "order_year", "year")
    out = compare_periods(yearly, "product_name", "order_year", "current_sales", previous="py")
    return (out.select("order_year", "product_name", "current_sales", "avg_sales", "diff_avg",
                       "avg_change", "py_sales", "diff_py", "py_change")
            .orderBy(F.col("product_name").asc_nulls_first(), "order_year"))


def _compare_sql(period_expr: str, period: str, prev: str, entity: str = "product_name",
                 dim: str = "dim_products", key: str = "product_key") -> str:
    return f"""
WITH s AS (
    SELECT {period_expr} AS {period}, d.{entity}, CAST(SUM(f.sales_amount) AS BIGINT) AS current_sales
    FROM fact_sales f LEFT JOIN {dim} d ON d.{key} = f.{key}
    WHERE f.order_date IS NOT NULL
    GROUP BY 1, 2
), a AS (
    SELECT *,
           CAST(SUM(current_sales) OVER (PARTITION BY {entity})
                // NULLIF(COUNT(current_sales) OVER (PARTITION BY {entity}), 0) AS BIGINT) AS avg_sales,
           LAG(current_sales) OVER (PARTITION BY {entity} ORDER BY {period}) AS {prev}_sales
    FROM s
)
SELECT {period}, {entity}, current_sales, avg_sales,
       current_sales - avg_sales AS diff_avg,
       CASE WHEN current_sales - avg_sales > 0 THEN 'Above Avg'
            WHEN current_sales - avg_sales < 0 THEN 'Below Avg' ELSE 'Avg' END AS avg_change,
       {prev}_sales,
       current_sales - {prev}_sales AS diff_{prev},
       CASE WHEN current_sales - {prev}_sales > 0 THEN 'Increase'
            WHEN current_sales - {prev}_sales < 0 THEN 'Decrease' ELSE 'No Change' END AS {prev}_change
FROM a
"""


PRODUCT_YOY_SQL = _compare_sql("CAST(year(f.order_date) AS INTEGER)", "order_year", "py")


def product_mom(star: Star) -> DataFrame:
    """Monthly sales per product name against the name's mean month and its previous month with sales."""
    monthly = product_sales_by_period(star, "order_month", "month")
    out = compare_periods(monthly, "product_name", "order_month", "current_sales", previous="pm")
    return (out.select("order_month", "product_name", "current_sales", "avg_sales", "diff_avg",
                       "avg_change", "pm_sales", "diff_pm", "pm_change")
            .orderBy(F.col("product_name").asc_nulls_first(), "order_month"))


PRODUCT_MOM_SQL = _compare_sql("CAST(date_trunc('month', f.order_date) AS DATE)", "order_month", "pm")


def customer_yoy(star: Star) -> DataFrame:
    """Yearly sales per customer key against the customer's previous year with purchases."""
    yearly = aggregate_by_dimension(
        dated(star.sales), star.customers, "customer_key", ["customer_key"],
        [measure("current_sales", "sum", "sales_amount")],
        fact_groups={"order_year": F.year("order_date")})
    out = compare_periods(yearly, "customer_key", "order_year", "current_sales", previous="py",
                          with_average=False)
    return (out.select("order_year", "customer_key", "current_sales", "py_sales", "diff_py", "py_change")
            .orderBy(F.col("customer_key").asc_nulls_first(), "order_year"))


CUSTOMER_YOY_SQL = """
WITH s AS (
    SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, c.customer_key,
           CAST(SUM(f.sales_amount) AS BIGINT) AS current_sales
    FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
    WHERE f.order_date IS NOT NULL
    GROUP BY 1, 2
), a AS (
    SELECT *, LAG(current_sales) OVER (PARTITION BY customer_key ORDER BY order_year) AS py_sales FROM s
)
SELECT order_year, customer_key, current_sales, py_sales, current_sales - py_sales AS diff_py,
       CASE WHEN current_sales - py_sales > 0 THEN 'Increase'
            WHEN current_sales - py_sales < 0 THEN 'Decrease' ELSE 'No Change' END AS py_change
FROM a
"""


def _dimension_yoy(star: Star, dim: str, attribute: str) -> DataFrame:
    """Yearly dated sales per dimension attribute against its previous year with sales."""
    table, key = (star.products, "product_key") if dim == "products" else (star.customers, "customer_key")
    yearly = aggregate_by_dimension(
        dated(star.sales), table, key, [attribute], [measure("current_sales", "sum", "sales_amount")],
        fact_groups={"order_year": F.year("order_date")})
    out = compare_periods(yearly, attribute, "order_year", "current_sales", previous="py")
    return (out.select("order_year", attribute, "current_sales", "avg_sales", "diff_avg", "avg_change",
                       "py_sales", "diff_py", "py_change")
            .orderBy(F.col(attribute).asc_nulls_first(), "order_year"))


def category_yoy(star: Star) -> DataFrame:
    """Yearly sales per product category against the category's mean year and previous year with sales."""
    return _dimension_yoy(star, "products", "category")


def country_yoy(star: Star) -> DataFrame:
    """Yearly sales per customer country against the country's mean year and previous year with sales."""
    return _dimension_yoy(star, "customers", "country")


_YEAR = "CAST(year(f.order_date) AS INTEGER)"
CATEGORY_YOY_SQL = _compare_sql(_YEAR, "order_year", "py", "category")
COUNTRY_YOY_SQL = _compare_sql(_YEAR, "order_year", "py", "country", "dim_customers", "customer_key")
