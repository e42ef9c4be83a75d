"""Results that are presented in an order come in that order."""

from __future__ import annotations

import pytest

from starlens import jobs
from tests.conftest import data_dir

DESCENDING = {
    "customers_by_country": "total_customers",
    "customers_by_gender": "total_customers",
    "products_by_category": "total_products",
    "avg_cost_by_category": "avg_cost",
    "revenue_by_category": "total_revenue",
    "revenue_by_customer": "total_revenue",
    "items_by_country": "total_sold_items",
    "top_products": "total_revenue",
    "top_customers": "total_revenue",
}
ASCENDING = {
    "bottom_products": ["total_revenue"],
    "fewest_order_customers": ["total_orders"],
    "sales_by_year_month": ["order_year", "order_month"],
    "sales_by_month_start": ["order_date"],
    "sales_by_month_label": ["order_date"],
    "cumulative_sales": ["order_date"],
}


def _keys(spark, name, columns):
    """Sort keys of the result's rows; NULL is less than every value."""
    rows = getattr(jobs, name)(spark, data_dir("sf0.001")).collect()
    return [[(row[c] is not None, row[c]) if row[c] is not None else (False,) for c in columns] for row in rows]


@pytest.mark.parametrize("name", sorted(DESCENDING))
def test_largest_first(spark, name):
    keys = _keys(spark, name, [DESCENDING[name]])
    assert len(keys) > 1 and keys == sorted(keys, reverse=True)


@pytest.mark.parametrize("name", sorted(ASCENDING))
def test_smallest_first(spark, name):
    keys = _keys(spark, name, ASCENDING[name])
    assert len(keys) > 1 and keys == sorted(keys)
