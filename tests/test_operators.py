"""Operators checked against brute force, error bounds and their physical plans."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starlens import jobs
from starlens.operators import global_ranks
from starlens.plans import approx
from starlens.sources import read_star
from tests.conftest import data_dir, duck


def test_global_ranks_equal_single_window_ranks(spark):
    rnd = random.Random(7)
    rows = [(f"n{i:04d}", rnd.choice([None, *range(40)])) for i in range(900)]
    df = spark.createDataFrame(rows, "name string, value long")
    got = global_ranks(df, "value", [F.col("name").asc_nulls_first()], partitions=7)
    order = F.col("value").desc_nulls_last()
    w = Window.orderBy(order)
    expected = df.select("name", "value", F.rank().over(w).alias("rank"), F.dense_rank().over(w).alias("dense_rank"),
                         F.row_number().over(Window.orderBy(order, "name")).alias("row_number"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_global_ranks_single_partition_and_empty(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", None)], "name string, value long")
    got = {r.name: (r.rank, r.dense_rank, r.row_number)
           for r in global_ranks(df, "value", [F.col("name")], partitions=1).collect()}
    assert got == {"a": (1, 1, 1), "b": (1, 1, 2), "c": (3, 2, 3)}
    empty = spark.createDataFrame([], "name string, value long")
    assert global_ranks(empty, "value", [F.col("name")]).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_approx_order_count_within_three_percent(spark, folder):
    path = data_dir(folder)
    row = approx.approx_order_count(read_star(spark, path)).first()
    exact_lines, exact = duck(path).execute(
        "SELECT COUNT(order_number), COUNT(DISTINCT order_number) FROM fact_sales").fetchall()[0]
    assert row.exact_lines == exact_lines
    assert abs(row.approx_total_orders - exact) <= 0.03 * exact


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_approx_buyers_by_month_within_five_percent(spark, folder):
    path = data_dir(folder)
    got = {r.order_date: (r.total_sales, r.approx_customers)
           for r in approx.approx_buyers_by_month(read_star(spark, path)).collect()}
    exact = {r[0]: (r[1], r[2]) for r in duck(path).execute(approx.APPROX_BUYERS_BY_MONTH_EXACT_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for month, (sales, customers) in exact.items():
        assert got[month][0] == sales
        assert abs(got[month][1] - customers) <= 0.05 * customers


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_approx_customers_per_product_within_bound(spark, folder):
    path = data_dir(folder)
    got = {r.product_key: (r.total_sales, r.lines, r.approx_customers)
           for r in approx.approx_customers_per_product(read_star(spark, path)).collect()}
    exact = {r[0]: r[1:] for r in duck(path).execute(approx.APPROX_CUSTOMERS_PER_PRODUCT_EXACT_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for key, (sales, lines, customers) in exact.items():
        assert got[key][:2] == (sales, lines)
        assert abs(got[key][2] - customers) <= max(0.05 * customers, 1)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["revenue_by_category", "report_customers", "report_products", "product_yoy",
                                  "top_products_per_category", "customer_segments", "kpi_report",
                                  "sales_by_month_label", "csv_load_sales", "category_mix_by_country",
                                  "customer_cohort_retention", "order_value_bands"])
def test_plans_stay_in_the_jvm(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_kpi_report_scans_the_fact_once(spark):
    df = jobs.kpi_report(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    fact_scans = [line for line in plan.splitlines() if "Relation" in line and "sales_amount" in line]
    assert len(fact_scans) == 1


def test_fact_scan_reads_only_needed_columns(spark):
    df = jobs.revenue_by_category(spark, data_dir("sf0.001"))
    plan = _plan(df)
    fact_scan = [line for line in plan.splitlines() if "fact_sales.parquet" in line][0]
    assert "product_key" in fact_scan and "sales_amount" in fact_scan
    assert "order_number" not in fact_scan and "customer_key" not in fact_scan


def test_dated_filter_reaches_the_scan(spark):
    plan = _plan(jobs.sales_by_month_start(spark, data_dir("sf0.001")))
    assert "IsNotNull(order_date)" in plan


def _same(a, b):
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def _steps_before_pairs_are_dealt(df) -> str:
    """The plan from the exchange that deals pairs of member and value down to the scan of the order lines."""
    plan = _plan(df)
    dealt = plan.index("REPARTITION_BY_NUM")
    return plan[dealt:plan.index("sales_amount", plan.index("FileScan", dealt))]


def test_only_used_tables_are_opened(spark, tmp_path):
    star = read_star(spark, data_dir("sf0.001"))
    star.customers.limit(5).write.parquet(str(tmp_path / "dim_customers.parquet"))
    assert jobs.distinct_countries(spark, str(tmp_path)).count() > 0
