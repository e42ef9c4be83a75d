"""A hand-made star whose answers are worked out by hand from the analysis rules.

The rows are made up for the test.  They pin integer truncation, calendar
month counting, NULL handling in bands, the unknown member of lookups, ties
and month-label ordering.  Reports use as_of 2025-01-15 and the default
thresholds.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starlens import schemas
from starlens.plans import exploration, measures, trends
from starlens.sources import Star, conform, read_star

AS_OF = dt.date(2025, 1, 15)
D = dt.date.fromisoformat

CUSTOMERS = [
    # customer_key, customer_number, first_name, last_name, country, gender, birthdate
    (1, "C1", "Ada", "Lane", "Germany", "Female", D("2005-12-31")),
    (2, "C2", "Bo", None, "Germany", "Male", D("2006-01-01")),
    (3, "C3", "Cy", "Moss", "France", "n/a", None),
    (4, "C4", "Di", "Park", None, "Female", D("1976-06-01")),
    (5, "C5", "Ed", "Ross", "France", "Male", D("1975-06-01")),
]

PRODUCTS = [
    # product_key, product_name, category, subcategory, cost
    (10, "Bike", "Bikes", "Road", 1000),
    (11, "Bike", "Bikes", "Road", 1001),
    (12, "Helmet", "Gear", "Safety", 500),
    (13, "Cap", "Gear", "Wear", 100),
    (14, "Sock", None, None, 99),
    (15, None, "Gear", "Wear", None),
]

SALES = [
    # order_number, product_key, customer_key, order_date, sales_amount, quantity, price
    ("SO1", 13, 1, D("2023-01-31"), 2500, 1, 2500),
    ("SO2", 13, 1, D("2024-01-01"), 2500, 2, 1250),
    ("SO3", 12, 2, D("2022-03-15"), 5000, 200, 25),
    ("SO4", 14, 2, D("2024-03-15"), 1, 0, 1),
    ("SO5", 10, 3, D("2023-02-10"), 50000, 1, 50000),
    ("SO5", 12, 3, D("2023-02-10"), 5000, 3, 1666),
    ("SO6", 11, 4, D("2023-04-01"), 50001, 1, 50001),
    ("SO7", 99, 98, D("2023-04-20"), 7, 1, 7),
    ("SO8", 99, 97, D("2024-04-20"), 8, 1, 8),
    ("SO9", 13, 1, None, 100, 1, 100),
]


@pytest.fixture(scope="module")
def star(spark):
    customers = spark.createDataFrame(
        CUSTOMERS, "customer_key long, customer_number string, first_name string, last_name string, "
                   "country string, gender string, birthdate date")
    products = spark.createDataFrame(
        PRODUCTS, "product_key long, product_name string, category string, subcategory string, cost int")
    sales = spark.createDataFrame(
        SALES, "order_number string, product_key long, customer_key long, order_date date, "
               "sales_amount int, quantity int, price int")

    def widen(df, schema):
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields if f.name not in df.columns]
        return conform(df.select("*", *missing), schema)

    folder = tempfile.mkdtemp(prefix="run-")
    for name, df, schema in (("dim_customers", customers, schemas.CUSTOMERS),
                             ("dim_products", products, schemas.PRODUCTS),
                             ("fact_sales", sales, schemas.SALES)):
        widen(df, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return read_star(spark, folder)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_order_date_range(star: Star):
    assert rows(exploration.order_date_range(star)) == [(D("2022-03-15"), D("2024-04-20"), 25)]


def test_customer_age_range_ignores_birthdays(star):
    assert rows(exploration.customer_age_range(star, AS_OF)) == [(D("1975-06-01"), 50, D("2006-01-01"), 19)]


def test_single_measures(star):
    got = [rows(f(star))[0][0] for f in (
        measures.total_sales, measures.total_quantity, measures.avg_price, measures.order_line_count,
        measures.order_count, measures.product_count, measures.customer_count, measures.buying_customer_count)]
    assert got == [115117, 211, 10555, 10, 9, 5, 5, 6]


def test_kpi_report_counts_distinct_names(star):
    assert dict(rows(measures.kpi_report(star))) == {
        "Total Sales": 115117, "Total Quantity": 211, "Average Price": 10555,
        "Total Orders": 9, "Total Products": 4, "Total Customers": 5}


def test_avg_cost_truncates(star):
    assert rows(measures.avg_cost_by_category(star)) == [("Bikes", 1000), ("Gear", 300), (None, 99)]


def test_top_products_merge_names_and_rank_unknown(star):
    assert rows(measures.top_products(star)) == [
        ("Bike", 100001), ("Helmet", 10000), ("Cap", 5100), (None, 15), ("Sock", 1)]


def test_fewest_orders_breaks_ties_null_first(star):
    got = rows(measures.fewest_order_customers(star))
    assert [(r[0], r[3]) for r in got] == [(3, 1), (4, 1), (None, 2)]


def test_month_labels_sort_as_text(star):
    assert [r[0] for r in rows(trends.sales_by_month_label(star))] == [
        "2022-Mar", "2023-Apr", "2023-Feb", "2023-Jan", "2024-Apr", "2024-Jan", "2024-Mar"]


def test_cumulative_mean_of_means(star):
    assert rows(trends.cumulative_sales(star)) == [
        (D("2022-01-01"), 5000, 5000, 25),
        (D("2023-01-01"), 107508, 112508, 10429),
        (D("2024-01-01"), 2509, 115017, 7092)]


def test_yoy_of_unknown_product(star):
    got = [r for r in rows(trends.product_yoy(star)) if r[1] is None]
    assert got == [(2023, None, 7, 7, 0, "Avg", None, None, "No Change"),
                   (2024, None, 8, 7, 1, "Above Avg", 7, 1, "Increase")]
