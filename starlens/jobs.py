"""One entry point per analysis: ``job(spark, folder) -> DataFrame``.

``folder`` holds the tables as Parquet (``fact_sales.parquet``,
``dim_customers.parquet``, ``dim_products.parquet``, ``load_lines.parquet``).
Jobs that write (loads, refreshes, views) store their tables in the session
catalog: the star in namespace ``gold``, rejected feed lines in
``quarantine.<table>_rejects`` and the results of whole-suite runs in
``analytics``.
Reports are computed as of ``REPORT_DATE`` so that reruns are reproducible;
call the functions in ``starlens.plans`` to choose another date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlens.plans import (approx, baskets, behaviour, customers, deliveries, drivers, exploration, forecast, marts,
                            measures, part_to_whole, performance, runs, trends, warehouse)
from starlens.sources import read_feed, read_star

REPORT_DATE = part_to_whole.REPORT_DATE
WAREHOUSE_DB = "gold"


# Exploration ---------------------------------------------------------------

def distinct_countries(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.distinct_countries(read_star(spark, folder))


def product_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.product_hierarchy(read_star(spark, folder))


def order_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.order_date_range(read_star(spark, folder))


def customer_age_range(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.customer_age_range(read_star(spark, folder), REPORT_DATE)


def table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Store the star and its report views in ``gold``, then list them; tables built from them are left out."""
    star = read_star(spark, folder)
    warehouse.write_star(star, WAREHOUSE_DB)
    part_to_whole.publish_report_views(spark, WAREHOUSE_DB, REPORT_DATE)
    return warehouse.table_inventory(spark, WAREHOUSE_DB, [*star.tables(), "report_customers", "report_products"])


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.column_profile(read_star(spark, folder))


def star_readiness_check(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.star_readiness_check(read_star(spark, folder))


def exploration_run(spark: SparkSession, folder: str) -> DataFrame:
    return runs.exploration_run(read_star(spark, folder), WAREHOUSE_DB)


# Loading -------------------------------------------------------------------

def csv_load_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted fact_sales lines; the rejected ones replace that table's quarantine."""
    return warehouse.load_csv(read_feed(spark, folder), "fact_sales", max_errors=None,
                              quarantine_db=warehouse.QUARANTINE_DB)


def csv_load_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted dim_customers lines; the rejected ones replace that table's quarantine."""
    return warehouse.load_csv(read_feed(spark, folder), "dim_customers", max_errors=None,
                              quarantine_db=warehouse.QUARANTINE_DB)


def csv_load_products(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted dim_products lines; the rejected ones replace that table's quarantine."""
    return warehouse.load_csv(read_feed(spark, folder), "dim_products", max_errors=None,
                              quarantine_db=warehouse.QUARANTINE_DB)


def load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected feed lines of all three tables, as stored in their quarantine tables."""
    return warehouse.quarantine(warehouse.load_rejects(read_feed(spark, folder)))


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.warehouse_build(read_feed(spark, folder), WAREHOUSE_DB, max_errors=None)


def fact_sales_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.fact_sales_refresh(read_star(spark, folder).sales, WAREHOUSE_DB)


# Measures ------------------------------------------------------------------

def total_sales(spark: SparkSession, folder: str) -> DataFrame:
    return measures.total_sales(read_star(spark, folder))


def total_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return measures.total_quantity(read_star(spark, folder))


def avg_price(spark: SparkSession, folder: str) -> DataFrame:
    return measures.avg_price(read_star(spark, folder))


def order_line_count(spark: SparkSession, folder: str) -> DataFrame:
    return measures.order_line_count(read_star(spark, folder))


def order_count(spark: SparkSession, folder: str) -> DataFrame:
    return measures.order_count(read_star(spark, folder))


def buying_customer_count(spark: SparkSession, folder: str) -> DataFrame:
    return measures.buying_customer_count(read_star(spark, folder))


def product_count(spark: SparkSession, folder: str) -> DataFrame:
    return measures.product_count(read_star(spark, folder))


def customer_count(spark: SparkSession, folder: str) -> DataFrame:
    return measures.customer_count(read_star(spark, folder))


def kpi_report(spark: SparkSession, folder: str) -> DataFrame:
    return measures.kpi_report(read_star(spark, folder))


def customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return measures.customers_by_country(read_star(spark, folder))


def customers_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return measures.customers_by_gender(read_star(spark, folder))


def products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return measures.products_by_category(read_star(spark, folder))


def avg_cost_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return measures.avg_cost_by_category(read_star(spark, folder))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return measures.revenue_by_category(read_star(spark, folder))


def revenue_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    return measures.revenue_by_customer(read_star(spark, folder))


def items_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return measures.items_by_country(read_star(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return measures.top_products(read_star(spark, folder))


def ranked_products(spark: SparkSession, folder: str) -> DataFrame:
    return measures.ranked_products(read_star(spark, folder))


def bottom_products(spark: SparkSession, folder: str) -> DataFrame:
    return measures.bottom_products(read_star(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return measures.top_customers(read_star(spark, folder))


def fewest_order_customers(spark: SparkSession, folder: str) -> DataFrame:
    return measures.fewest_order_customers(read_star(spark, folder))


def product_revenue_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return measures.product_revenue_ranks(read_star(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return measures.top_products_per_category(read_star(spark, folder))


def measures_run(spark: SparkSession, folder: str) -> DataFrame:
    return runs.measures_run(read_star(spark, folder))


# Trends --------------------------------------------------------------------

def sales_by_year_month(spark: SparkSession, folder: str) -> DataFrame:
    return trends.sales_by_year_month(read_star(spark, folder))


def sales_by_month_start(spark: SparkSession, folder: str) -> DataFrame:
    return trends.sales_by_month_start(read_star(spark, folder))


def sales_by_month_label(spark: SparkSession, folder: str) -> DataFrame:
    return trends.sales_by_month_label(read_star(spark, folder))


def cumulative_sales(spark: SparkSession, folder: str) -> DataFrame:
    return trends.cumulative_sales(read_star(spark, folder))


def cumulative_sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return trends.cumulative_sales_monthly(read_star(spark, folder))


def product_yoy(spark: SparkSession, folder: str) -> DataFrame:
    return trends.product_yoy(read_star(spark, folder))


def product_mom(spark: SparkSession, folder: str) -> DataFrame:
    return trends.product_mom(read_star(spark, folder))


def customer_yoy(spark: SparkSession, folder: str) -> DataFrame:
    return trends.customer_yoy(read_star(spark, folder))


def category_yoy(spark: SparkSession, folder: str) -> DataFrame:
    return trends.category_yoy(read_star(spark, folder))


def country_yoy(spark: SparkSession, folder: str) -> DataFrame:
    return trends.country_yoy(read_star(spark, folder))


# Performance ---------------------------------------------------------------

def product_cost_segments(spark: SparkSession, folder: str) -> DataFrame:
    return performance.product_cost_segments(read_star(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return performance.customer_segments(read_star(spark, folder))


def repeat_purchase_interval(spark: SparkSession, folder: str) -> DataFrame:
    return performance.repeat_purchase_interval(read_star(spark, folder))


def performance_run(spark: SparkSession, folder: str) -> DataFrame:
    return runs.performance_run(read_star(spark, folder))


# Part to whole -------------------------------------------------------------

def category_share(spark: SparkSession, folder: str) -> DataFrame:
    return part_to_whole.category_share(read_star(spark, folder))


def country_sales_share(spark: SparkSession, folder: str) -> DataFrame:
    return part_to_whole.country_sales_share(read_star(spark, folder))


def category_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return part_to_whole.category_share_by_year(read_star(spark, folder))


def report_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The customer report; also published as the view ``gold.report_customers`` over ``folder``."""
    part_to_whole.publish_report_view(spark, "report_customers", WAREHOUSE_DB, REPORT_DATE, folder=folder)
    return part_to_whole.report_customers(read_star(spark, folder), REPORT_DATE)


def report_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product report; also published as the view ``gold.report_products`` over ``folder``."""
    part_to_whole.publish_report_view(spark, "report_products", WAREHOUSE_DB, REPORT_DATE, folder=folder)
    return part_to_whole.report_products(read_star(spark, folder), REPORT_DATE)


def report_views_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish both report views in ``gold`` over the tables in ``folder``, without copying them."""
    return part_to_whole.publish_report_views(spark, WAREHOUSE_DB, REPORT_DATE, folder=folder)


def customer_segment_age_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return part_to_whole.customer_segment_age_matrix(read_star(spark, folder), REPORT_DATE)


def product_segment_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return part_to_whole.product_segment_by_category(read_star(spark, folder), REPORT_DATE)


def category_mix_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return part_to_whole.category_mix_by_country(read_star(spark, folder))


def part_to_whole_run(spark: SparkSession, folder: str) -> DataFrame:
    return runs.part_to_whole_run(read_star(spark, folder), WAREHOUSE_DB, folder=folder)


# Approximate ---------------------------------------------------------------

def approx_order_count(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_order_count(read_star(spark, folder))


def approx_buyers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_buyers_by_month(read_star(spark, folder))


def approx_customers_per_product(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_customers_per_product(read_star(spark, folder))


# Order and customer behaviour -------------------------------------------------

def order_value_bands(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.order_value_bands(read_star(spark, folder))


def shipping_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.shipping_delay_profile(read_star(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.customer_cohort_retention(read_star(spark, folder))


# Deliveries into an existing warehouse ----------------------------------------

def feed_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.feed_delivery_audit(read_feed(spark, folder))


def sales_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed's sales files into the folder's order lines; stored as ``gold.fact_sales``."""
    return deliveries.sales_incremental_merge(read_star(spark, folder), read_feed(spark, folder), WAREHOUSE_DB)


def warehouse_delivery_run(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed into the folder's star, stored in ``gold`` with both reports over it."""
    return deliveries.warehouse_delivery_run(read_star(spark, folder), read_feed(spark, folder), WAREHOUSE_DB, REPORT_DATE)


def warehouse_guarded_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Store the folder's star in ``gold``, then reload from the feed each table whose files are clean enough."""
    warehouse.write_star(read_star(spark, folder), WAREHOUSE_DB)
    return deliveries.warehouse_guarded_reload(read_feed(spark, folder), WAREHOUSE_DB)


def customer_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """All versions of the customer records, stored as ``gold.customer_history``."""
    return deliveries.customer_history_merge(read_star(spark, folder).customers, read_feed(spark, folder), WAREHOUSE_DB)


# Tables for dashboards ----------------------------------------------------------

def sales_mart_build(spark: SparkSession, folder: str) -> DataFrame:
    """One wide table of order lines with customer and product attributes, stored as ``gold.sales_mart``."""
    return marts.sales_mart_build(read_star(spark, folder), WAREHOUSE_DB)


def sales_cube_build(spark: SparkSession, folder: str) -> DataFrame:
    """Totals for all combinations of year, country and category, stored as ``gold.sales_cube``."""
    return marts.sales_cube_build(read_star(spark, folder), WAREHOUSE_DB)


# Baskets and forecasts ----------------------------------------------------------

def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.products_bought_together(read_star(spark, folder))


def sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.sales_forecast(read_star(spark, folder))


# Causes and customers -------------------------------------------------------------

def product_margin(spark: SparkSession, folder: str) -> DataFrame:
    return drivers.product_margin(read_star(spark, folder))


def sales_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return drivers.sales_change_drivers(read_star(spark, folder))


def sales_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return drivers.sales_anomalies(read_star(spark, folder))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_rfm_scores(read_star(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.product_recommendations(read_star(spark, folder))


def customer_return_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_return_forecast(read_star(spark, folder))
