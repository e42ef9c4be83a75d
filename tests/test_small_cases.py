"""Small made-up inputs that pin single rules: arithmetic, ties, gaps, NULLs, empty input."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens import schemas
from starlens.functions import int_avg, int_div, month_diff, year_diff
from starlens.plans import measures, trends, warehouse
from starlens.sources import Star, conform

D = dt.date.fromisoformat


def make_star(spark, sales=(), customers=(), products=()):
    """A star from partial rows; columns not given are NULL."""
    def frame(rows, schema):
        names = list(rows[0].keys()) if rows else []
        fields = [f for f in schema.fields if f.name in names]
        df = spark.createDataFrame([tuple(r[n] for n in (f.name for f in fields)) for r in rows],
                                   T.StructType(fields))
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields if f.name not in names]
        return conform(df.select("*", *missing), schema)
    return Star(frame(list(sales), schemas.SALES), frame(list(customers), schemas.CUSTOMERS),
                frame(list(products), schemas.PRODUCTS))


def test_integer_mean_and_division_truncate_toward_zero(spark):
    df = spark.createDataFrame([(-3,), (-4,)], "x int")
    assert df.agg(int_avg("x")).first()[0] == -3
    assert spark.range(1).select(int_div(F.lit(-7), F.lit(2))).first()[0] == -3


def test_calendar_boundaries(spark):
    row = spark.range(1).select(
        month_diff(F.lit(D("2023-01-31")), F.lit(D("2024-01-01"))),
        year_diff(F.lit(D("2023-12-31")), F.lit(D("2024-01-01")))).first()
    assert tuple(row) == (12, 1)


def test_sums_do_not_overflow(spark):
    star = make_star(spark, sales=[{"sales_amount": 2_000_000_000}, {"sales_amount": 2_000_000_000}])
    assert measures.total_sales(star).first()[0] == 4_000_000_000


def _named_revenues(spark, revenues):
    products = [{"product_key": i, "product_name": f"p{i}"} for i in range(len(revenues))]
    sales = [{"product_key": i, "sales_amount": r} for i, r in enumerate(revenues)]
    return make_star(spark, sales=sales, products=products)


def test_top_cuts_ties_rank_keeps_them(spark):
    star = _named_revenues(spark, [9, 8, 7, 6, 5, 5, 4])
    assert len(measures.top_products(star).collect()) == 5
    ranked = measures.ranked_products(star).orderBy("rank_products", "product_name").collect()
    assert [r.rank_products for r in ranked] == [1, 2, 3, 4, 5, 5]


def test_previous_year_skips_gaps(spark):
    star = make_star(
        spark,
        sales=[{"product_key": 1, "order_date": D("2021-05-01"), "sales_amount": 30},
               {"product_key": 1, "order_date": D("2023-05-01"), "sales_amount": 10}],
        products=[{"product_key": 1, "product_name": "p"}])
    last = trends.product_yoy(star).where("order_year = 2023").first()
    assert (last.py_sales, last.py_change, last.avg_change) == (30, "Decrease", "Below Avg")


def test_text_is_compared_exactly(spark):
    star = make_star(spark, customers=[{"customer_key": 1, "country": "France"},
                                       {"customer_key": 2, "country": "france"}])
    assert len(measures.customers_by_country(star).collect()) == 2


def test_repeated_dimension_key_counts_twice(spark):
    star = make_star(spark, sales=[{"product_key": 1, "sales_amount": 10}],
                     products=[{"product_key": 1, "category": "a"}, {"product_key": 1, "category": "a"}])
    assert measures.revenue_by_category(star).collect()[0].total_revenue == 20


# The CSV feed -------------------------------------------------------------------

HEADER = "order_number,product_key,customer_key,order_date,shipping_date,due_date,sales_amount,quantity,price"


def feed(spark, lines, name="fact_sales_000001.csv"):
    rows = [(name, i + 1, dt.datetime(2024, 1, 1), line) for i, line in enumerate([HEADER, *lines])]
    return spark.createDataFrame(rows, schemas.FEED)


def test_quotes_are_kept_and_empty_fields_are_null(spark):
    df = warehouse.load_csv(feed(spark, ['"SO1",1,2,2024-01-01,,2024-01-08,5,1,5']), "fact_sales")
    row = df.first()
    assert row.order_number == '"SO1"' and row.shipping_date is None and row.line_number == 2


@pytest.mark.parametrize("line,reason,column", [
    ("SO1,1,2,2023-02-31,,,5,1,5", "bad_value", "order_date"),
    ("SO1,1,2,31/12/2023,,,5,1,5", "bad_value", "order_date"),
    ("S" * 51 + ",1,2,2024-01-01,,,5,1,5", "bad_value", "order_number"),
    ("SO1,1,2,2024-01-01,,,5,256,5", "bad_value", "quantity"),
    ("SO1,1,2,2024-01-01,,,5,-1,5", "bad_value", "quantity"),
    ('SO1,1,2,2024-01-01,,,"1,234",1,5', "field_count", None),
    ("SO1,1,2,2024-01-01,,,N/A,1,5", "bad_value", "sales_amount"),
    ("SO1,1,2,2024-01-01,,,5,1", "field_count", None),
    ("", "field_count", None),
    ("SO1,+1,2,2024-01-01,,,5,1,5", "bad_value", "product_key"),
    ("SO1,1,2,2024-01-01,,,99999999999,1,5", "bad_value", "sales_amount"),
])
def test_bad_lines_are_rejected_with_reason(spark, line, reason, column):
    rejects = warehouse.load_rejects(feed(spark, [line]))["fact_sales"].collect()
    assert [(r.reason, r.bad_column, r.line) for r in rejects] == [(reason, column, line)]
    assert warehouse.load_csv(feed(spark, [line]), "fact_sales").count() == 0


def test_reject_limit_fails_the_load(spark):
    bad = ["SO1,1,2,2024-13-01,,,5,1,5"] * 11
    with pytest.raises(warehouse.LoadError):
        warehouse.load_csv(feed(spark, bad), "fact_sales", max_errors=10)
    assert warehouse.load_csv(feed(spark, bad[:10]), "fact_sales", max_errors=10).count() == 0


def test_refresh_twice_keeps_one_copy(spark):
    star = make_star(spark, sales=[{"order_number": "SO1"}, {"order_number": "SO1"}])
    out = warehouse.fact_sales_refresh(star.sales, db="refresh_check")
    assert out.count() == 2


def test_refresh_checks_schema_before_replacing(spark):
    star = make_star(spark, sales=[{"order_number": "SO1"}])
    warehouse.fact_sales_refresh(star.sales, db="refresh_guard")
    with pytest.raises(warehouse.LoadError):
        warehouse.refresh_table(star.sales.drop("price"), "refresh_guard.fact_sales", schemas.SALES)
    assert spark.table("refresh_guard.fact_sales").count() == 1


def test_loads_quarantine_their_own_rejects(spark):
    lines = feed(spark, ["SO1,1,2,2024-01-01,,,5,1,5", "SO2,1,2,2024-02-30,,,5,1,5"])
    assert warehouse.load_csv(lines, "fact_sales", quarantine_db="quarantine_check").count() == 1
    stored = spark.table(warehouse.quarantine_table("fact_sales", "quarantine_check")).collect()
    assert [(r.line_number, r.bad_column) for r in stored] == [(3, "order_date")]


def test_failed_refreshes_leave_the_table_as_it_was(spark):
    sales = spark.createDataFrame([("SO1", 1, 1, None, None, None, 5, 1, 5)], schemas.SALES)
    warehouse.fact_sales_refresh(sales, db="refresh_fail", runs=1)
    table = "refresh_fail.fact_sales"
    with pytest.raises(warehouse.LoadError, match="other types"):
        warehouse.refresh_table(sales.withColumn("price", F.lit("five")), table, schemas.SALES)
    broken = sales.withColumn("price", F.raise_error(F.lit("disk full")).cast("int"))
    with pytest.raises(Exception, match="disk full"):
        warehouse.refresh_table(broken, table, schemas.SALES)
    assert spark.table(table).count() == 1


def test_warehouse_keeps_all_tables_if_one_file_is_too_dirty(spark):
    warehouse.warehouse_build(feed(spark, ["SO1,1,2,2024-01-01,,2024-01-08,5,1,5"]), db="guarded", quarantine_db="guarded_q")
    with pytest.raises(warehouse.LoadError, match="over the limit"):
        warehouse.warehouse_build(feed(spark, ["bad"] * 11), db="guarded", quarantine_db="guarded_q")
    assert spark.table("guarded.fact_sales").count() == 1


def test_a_file_with_only_a_header_counts_as_a_file(spark):
    out = warehouse.warehouse_build(feed(spark, []), db="header_only", quarantine_db="header_only_q")
    assert {r.table_name: (r.files, r.lines_read) for r in out.collect()}["fact_sales"] == (1, 0)


def test_column_profile_reports_the_stored_type(spark):
    empty = make_star(spark)
    star = Star(empty.sales.withColumn("price", F.col("price").cast("bigint")), empty.customers, empty.products)
    types = {(r.table_name, r.column_name): r.data_type for r in warehouse.column_profile(star).collect()}
    assert types["fact_sales", "price"] == "bigint"


def test_exploration_run_has_six_steps_without_a_warehouse(spark):
    from starlens.plans import runs

    out = runs.exploration_run(make_star(spark), db="never_built", results_db="exploration_check").collect()
    assert len(out) == 6 and {r.step: r.row_count for r in out}["table_inventory"] == 0
