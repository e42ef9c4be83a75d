"""The forecast against what happened, and on made-up histories."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from starlens.plans.forecast import START, sales_forecast
from starlens.sources import Star, read_star
from tests.conftest import data_dir, duck
from tests.test_small_cases import make_star

ACTUAL_SQL = """
SELECT date_trunc('month', order_date)::DATE, category, COALESCE(SUM(sales_amount), 0)
FROM fact_sales LEFT JOIN dim_products USING (product_key) WHERE order_date >= '2026-01-01' GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_forecast_is_closer_than_last_year_and_ignores_later_lines(spark, folder):
    star = read_star(spark, data_dir(folder))
    rows = {(r.order_month, r.category): r for r in sales_forecast(star).collect()}
    actual = {r[:2]: r[2] for r in duck(data_dir(folder)).execute(ACTUAL_SQL).fetchall()}
    errors = [(abs(r.forecast_sales - actual.get(k, 0)), abs(r.last_year_sales - actual.get(k, 0))) for k, r in rows.items()]
    assert sum(e for e, _ in errors) < sum(e for _, e in errors)
    past = Star(star.sales.where(f"order_date < '{START}'"), star.customers, star.products)
    for r in sales_forecast(past).collect():
        known = rows.pop((r.order_month, r.category))
        assert r.last_year_sales == known.last_year_sales and r.forecast_sales == pytest.approx(known.forecast_sales)
    assert not rows


def test_steady_growth_gaps_and_short_histories(spark):
    sales = [{"order_date": dt.date(y, m, 3), "product_key": 1, "sales_amount": 100 * 2 ** (y - 2022) * m}
             for y in (2022, 2023, 2024) for m in (2, 4, 12)]
    star = make_star(spark, sales, products=[{"product_key": 1, "category": "Toys"}])
    rows = {r.order_month.month: r for r in sales_forecast(star, dt.date(2025, 1, 1)).collect()}
    assert sorted(rows) == list(range(1, 13)) and rows[1].forecast_sales == 0
    # The yearly factor is held to e ** 0.5, between last year's sales and their doubling.
    assert rows[4].last_year_sales == 1600 < rows[4].forecast_sales < 3200
    odd = [{"order_date": dt.date(2024, 12, 31), "product_key": 8, "sales_amount": a} for a in (None, -5)]
    rows = sales_forecast(make_star(spark, odd), dt.date(2025, 1, 1)).collect()
    assert len(rows) == 12 and all(math.isfinite(r.forecast_sales) for r in rows)
    assert sales_forecast(make_star(spark), dt.date(2025, 1, 1)).count() == 0
