"""Whole analysis suites as scheduled jobs.

A run evaluates a list of named analyses over one star and stores each
result as a table in a results namespace (replacing the previous run's),
then returns one row per step with the table written and its row count.
Each step is its own Spark job reading only the columns it needs, or the
stored result of an earlier step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators.trends import month_label
from starlens.plans import exploration, measures, part_to_whole, performance, trends, warehouse
from starlens.sources import Star

RESULTS_DB = "analytics"


def run_steps(spark: SparkSession, steps: dict[str, Callable[[], DataFrame]],
              db: str = RESULTS_DB, prefix: str = "") -> DataFrame:
    """Store each step's result as ``<db>.<prefix><step>``; one (step, table, rows) row per step."""
    warehouse.ensure_database(spark, db)
    manifest = []
    for step, build in steps.items():
        table = f"{db}.{prefix}{step}"
        warehouse.refresh_table(build(), table)
        manifest.append(spark.table(table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(step).alias("step"), F.lit(table).alias("table_name"), "row_count"))
    out = manifest[0]
    for m in manifest[1:]:
        out = out.unionByName(m)
    return out


def exploration_run(star: Star, db: str = "gold", results_db: str = RESULTS_DB) -> DataFrame:
    """Object listing of the warehouse namespace, column listing, distinct members and date ranges.

    Exploration only reads: the object listing describes ``db`` as it stands
    (empty if it does not exist yet), the other steps read ``star``.
    """
    spark = star.sales.sparkSession
    steps: dict[str, Callable[[], DataFrame]] = {
        "table_inventory": lambda: warehouse.table_inventory(spark, db),
        "column_profile": lambda: warehouse.column_profile(star),
        "distinct_countries": lambda: exploration.distinct_countries(star),
        "product_hierarchy": lambda: exploration.product_hierarchy(star),
        "order_date_range": lambda: exploration.order_date_range(star),
        "customer_age_range": lambda: exploration.customer_age_range(star),
    }
    return run_steps(spark, steps, results_db, "exploration_")


def measures_run(star: Star, results_db: str = RESULTS_DB) -> DataFrame:
    """Single measures, the KPI report, magnitude breakdowns, rankings and monthly trends.

    The lines are scanned once for all single measures and once per revenue
    breakdown; rankings, and the other two monthly trends, read the stored
    results of earlier steps.
    """
    spark = star.sales.sparkSession

    def stored(step: str) -> DataFrame:
        return spark.table(f"{results_db}.measures_{step}")

    def single(column: str, name: str) -> Callable[[], DataFrame]:
        return lambda: stored("fact_measures").select(F.col(column).alias(name))

    def months(key: Column) -> DataFrame:
        by_month = stored("sales_by_year_month").withColumn(
            "order_date", F.make_date("order_year", "order_month", F.lit(1)))
        return by_month.select(key.alias("order_date"), "total_sales", "total_customers",
                               "total_quantity").orderBy("order_date")

    steps: dict[str, Callable[[], DataFrame]] = {
        "fact_measures": lambda: measures.fact_measures(star),
        "total_sales": single("total_sales", "total_sales"),
        "total_quantity": single("total_quantity", "total_quantity"),
        "avg_price": single("avg_price", "avg_price"),
        "order_line_count": single("order_lines", "total_orders"),
        "order_count": single("orders", "total_orders"),
        "buying_customer_count": single("buying_customers", "total_customers"),
        "product_count": lambda: measures.product_count(star),
        "customer_count": lambda: measures.customer_count(star),
        "kpi_report": lambda: measures.kpi_report(star, stored("fact_measures")),
        "customers_by_country": lambda: measures.customers_by_country(star),
        "customers_by_gender": lambda: measures.customers_by_gender(star),
        "products_by_category": lambda: measures.products_by_category(star),
        "avg_cost_by_category": lambda: measures.avg_cost_by_category(star),
        "revenue_by_category": lambda: measures.revenue_by_category(star),
        "revenue_by_customer": lambda: measures.revenue_by_customer(star),
        "items_by_country": lambda: measures.items_by_country(star),
        "product_revenue": lambda: measures.product_revenue(star),
        "top_products": lambda: measures.top_products(star, revenue=stored("product_revenue")),
        "ranked_products": lambda: measures.ranked_products(star, revenue=stored("product_revenue")),
        "bottom_products": lambda: measures.bottom_products(star, revenue=stored("product_revenue")),
        "top_customers": lambda: measures.top_customers(star, revenue=stored("revenue_by_customer")),
        "fewest_order_customers": lambda: measures.fewest_order_customers(star),
        "sales_by_year_month": lambda: trends.sales_by_year_month(star),
        "sales_by_month_start": lambda: months(F.col("order_date")),
        "sales_by_month_label": lambda: months(month_label("order_date")),
    }
    return run_steps(spark, steps, results_db, "measures_")


def performance_run(star: Star, results_db: str = RESULTS_DB) -> DataFrame:
    """Cumulative yearly sales, product year-over-year, cost bands and customer segments."""
    spark = star.sales.sparkSession
    return run_steps(spark, {
        "cumulative_sales": lambda: trends.cumulative_sales(star),
        "product_yoy": lambda: trends.product_yoy(star),
        "product_cost_segments": lambda: performance.product_cost_segments(star),
        "customer_segments": lambda: performance.customer_segments(star),
    }, results_db, "performance_")


def part_to_whole_run(star: Star, db: str = "gold", results_db: str = RESULTS_DB,
                      folder: str | None = None) -> DataFrame:
    """Category share of sales, then the customer and product report views.

    The views read the Parquet tables in ``folder`` when it is given, else
    the star tables of namespace ``db``.
    """
    spark = star.sales.sparkSession
    share = run_steps(spark, {"category_share": lambda: part_to_whole.category_share(star)},
                      results_db, "part_to_whole_")
    views = part_to_whole.publish_report_views(spark, db, folder=folder).select(
        F.col("view_name").alias("step"), F.concat(F.lit(f"{db}."), "view_name").alias("table_name"),
        "row_count")
    return share.unionByName(views)
