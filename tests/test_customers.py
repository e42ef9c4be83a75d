"""Customer scores on made-up histories, and the return forecast against what happened."""

from __future__ import annotations

import datetime as dt

import pytest

from starlens.plans import customers, drivers
from starlens.sources import Star, read_star
from tests.conftest import data_dir
from tests.test_small_cases import make_star

RETURNED = "order_date BETWEEN '2026-07-01' AND '2026-12-31'"


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_return_forecast_beats_the_mean_and_ignores_later_lines(spark, folder):
    star = read_star(spark, data_dir(folder))
    rows = {r.customer_key: r for r in customers.customer_return_forecast(star).collect()}
    back = {r.customer_key for r in star.sales.where(RETURNED).select("customer_key").distinct().collect()}
    outcome = {k: float(k in back) for k in rows}
    mean = sum(outcome.values()) / len(rows)
    error = sum((r.return_probability - outcome[k]) ** 2 for k, r in rows.items())
    assert error <= 0.9 * sum((mean - o) ** 2 for o in outcome.values())
    past = Star(star.sales.where(f"order_date < '{customers.START}'"), star.customers, star.products)
    again = {r.customer_key: r.return_probability for r in customers.customer_return_forecast(past).collect()}
    assert again == pytest.approx({k: r.return_probability for k, r in rows.items()})


def test_forecast_without_earlier_periods_and_without_lines(spark):
    sales = [{"customer_key": k, "order_number": str(k), "order_date": dt.date(2026, 6, 30)} for k in (1, 2, 2)]
    rows = customers.customer_return_forecast(make_star(spark, sales)).collect()
    assert sorted((r.customer_key, r.total_orders) for r in rows) == [(1, 1), (2, 1)]
    assert all(0 <= r.return_probability <= 1 for r in rows)
    assert customers.customer_return_forecast(make_star(spark)).count() == 0
    assert customers.customer_rfm_scores(make_star(spark)).count() == 0


def test_equal_customers_score_the_same_and_null_is_least(spark):
    day = dt.date(2026, 1, 1)
    amounts = [None, None, 5, 5, 5, 5, 5, 9, 9, 10]
    sales = [{"customer_key": k, "order_number": "A", "order_date": day, "sales_amount": a} for k, a in enumerate(amounts)]
    rows = customers.customer_rfm_scores(make_star(spark, sales)).orderBy("customer_key").collect()
    assert {(r.recency_score, r.frequency_score) for r in rows} == {(1, 1)}
    assert [r.monetary_score for r in rows] == [1 + 5 * sum((b or 0) < (a or 0) for b in amounts) // 10 for a in amounts]


def test_a_day_without_lines_is_reported(spark):
    start = dt.date(2024, 1, 1)
    sales = [{"order_date": start + dt.timedelta(d), "product_key": 1, "sales_amount": 100 + d % 3 + 900 * (d == 35)}
             for d in range(40) if d != 30]
    rows = drivers.sales_anomalies(make_star(spark, sales)).orderBy("order_date").collect()
    assert [((r.order_date - start).days, r.anomaly) for r in rows] == [(30, "No Sales"), (35, "High")]
