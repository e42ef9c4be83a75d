"""Cross-checks between analyses that must agree on the same tables.

Breakdowns add up to the totals only when every dimension key is on one
row (a repeated key counts its lines once per row), so those checks use
the dimensions with one row per key.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starlens.plans import measures, trends
from starlens.sources import Star, read_star
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def star(spark, request):
    return read_star(spark, data_dir(request.param))


@pytest.fixture
def unique_star(star):
    return Star(star.sales, star.customers.dropDuplicates(["customer_key"]),
                star.products.dropDuplicates(["product_key"]))


def total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_items_by_country_add_up_to_total_quantity(unique_star):
    star = unique_star
    assert total(measures.items_by_country(star), "total_sold_items") == measures.total_quantity(star).first()[0]


def test_monthly_trends_agree(star):
    by_number = {(r.order_year, r.order_month): tuple(r)[2:] for r in trends.sales_by_year_month(star).collect()}
    by_start = {(r.order_date.year, r.order_date.month): tuple(r)[1:]
                for r in trends.sales_by_month_start(star).collect()}
    assert by_number == by_start
    labels = sorted(tuple(r)[1:] for r in trends.sales_by_month_label(star).collect())
    assert labels == sorted(by_number.values())


def test_top_products_are_within_ranked_products(star):
    top = {r.product_name for r in measures.top_products(star).collect()}
    ranked = {r.product_name for r in measures.ranked_products(star).collect()}
    assert top <= ranked
