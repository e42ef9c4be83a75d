"""Merging made-up deliveries: corrections, files sent again, failed runs, versions of records."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starlens import schemas
from starlens.plans import deliveries, warehouse
from starlens.sources import csv_feed, read_catalog_star
from tests.test_small_cases import make_star

DAY = dt.datetime(2024, 5, 1)
HEADER = ",".join(f.name for f in schemas.SALES.fields)


def line(order, amount, product=1):
    return f"{order},{product},7,2024-05-01,,,{amount},1,{amount}"


def make_feed(spark, files):
    """``files``: name -> (day received, lines after the header)."""
    rows = [(name, n, DAY + dt.timedelta(day), text) for name, (day, lines) in files.items()
            for n, text in enumerate([HEADER, *lines], 1)]
    return spark.createDataFrame(rows, schemas.FEED)


def amounts(df):
    return sorted(((r.order_number, r.sales_amount) for r in df.collect()), key=str)


GIVEN = [("A", 1), ("A", 1), ("B", 2), (None, 3)]
FILES = {"fact_sales_1.csv": (2, [line("A", 10), line("A", 11), line("C", 5), line("", 9)]),
         "fact_sales_2.csv": (1, [line("A", 99), line("D", 6), "bad"]),
         "fact_sales_3.csv": (3, [line("C", 5)] * 2),
         "fact_sales_4.csv": (3, [line("C", 7)])}


def test_last_file_of_an_order_wins_and_merging_again_changes_nothing(spark):
    star = make_star(spark, sales=[{"order_number": o, "sales_amount": a} for o, a in GIVEN])
    feed = make_feed(spark, FILES)
    merged = deliveries.sales_incremental_merge(star, feed, "merge_check")
    expected = sorted([("A", 10), ("A", 11), ("B", 2), ("C", 7), ("D", 6), (None, 3)], key=str)
    assert amounts(merged) == expected
    rejects = spark.table("quarantine.fact_sales_rejects").select("line", "reason").collect()
    assert sorted(map(tuple, rejects)) == [(line("", 9), "no_key"), ("bad", "field_count")]
    # The stored table is now the given one; one of the files also arrives under a new name.
    again = make_feed(spark, {**FILES, "fact_sales_9.csv": (40, FILES["fact_sales_4.csv"][1])})
    assert amounts(deliveries.sales_incremental_merge(read_catalog_star(spark, "merge_check"), again,
                                                      "merge_check")) == expected


@pytest.mark.parametrize("limit, join", [(deliveries.BROADCAST_ORDERS, "BroadcastHashJoin"), (0, "SortMergeJoin")])
def test_given_lines_are_shuffled_only_if_many_orders_are_replaced(spark, monkeypatch, limit, join):
    given = make_star(spark, sales=[{"order_number": o, "sales_amount": a} for o, a in GIVEN]).sales
    feed = make_feed(spark, FILES)
    new = csv_feed.accepted(csv_feed.classify(feed, "fact_sales"), "fact_sales")
    monkeypatch.setattr(deliveries, "BROADCAST_ORDERS", limit)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = deliveries.merge_orders(given, new, csv_feed.file_arrivals(feed))
        plan = merged._jdf.queryExecution().executedPlan().toString()
        assert amounts(merged) == sorted([("A", 10), ("A", 11), ("B", 2), ("C", 7), ("D", 6), (None, 3)], key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert [row for row in plan.splitlines() if join in row and "LeftAnti" in row]


def test_failed_merge_leaves_the_table(spark, monkeypatch):
    star = make_star(spark, sales=[{"order_number": o, "sales_amount": a} for o, a in GIVEN])
    warehouse.ensure_database(spark, "failed_merge")
    warehouse.refresh_table(star.sales, "failed_merge.fact_sales", schemas.SALES)

    def fail(*_):
        raise OSError("storage is gone")

    monkeypatch.setattr(warehouse, "quarantine", fail)
    with pytest.raises(OSError):
        deliveries.sales_incremental_merge(star, make_feed(spark, FILES), "failed_merge")
    assert amounts(spark.table("failed_merge.fact_sales")) == sorted(GIVEN, key=str)


def test_newest_row_of_a_key_replaces_its_given_rows(spark):
    given = make_star(spark, products=[{"product_key": k, "cost": c} for k, c in ((1, 1), (1, 2), (2, 3), (None, 4))])
    new = spark.createDataFrame([("f1", 2, 1, 10), ("f1", 3, 1, 11), ("f0", 9, 1, 12), ("f0", 3, 5, 13), ("f1", 4, None, 14)],
                                "source_file string, line_number long, product_key long, cost int")
    new = new.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.PRODUCTS.fields
                            if f.name not in new.columns])
    arrivals = spark.createDataFrame([("f0", DAY), ("f1", DAY)], "source_file string, arrived timestamp")
    merged = deliveries.merge_members(given.products, new, arrivals, "product_key")
    assert sorted(((r.product_key, r.cost) for r in merged.collect()), key=str) == sorted(
        [(1, 11), (2, 3), (5, 13), (None, 4)], key=str)


def test_sending_the_current_record_again_adds_no_version(spark):
    given = make_star(spark, customers=[{"customer_key": 1, "country": "France", "create_date": DAY.date()},
                                        {"customer_key": 1, "country": "France", "create_date": DAY.date()}])

    def record(country):
        return f"1,,,,,{country},,,,2024-05-01"

    feed = make_feed(spark, {"dim_customers_1.csv": (1, [record("France"), record("Spain")]),
                             "dim_customers_2.csv": (2, [record("Spain")]),
                             "dim_customers_3.csv": (3, [record("France")])})
    rows = deliveries.customer_history_merge(given.customers, feed, "history_check").orderBy("version").collect()
    assert [(r.country, r.version, r.valid_from, r.valid_to, r.is_current) for r in rows] == [
        ("France", 1, None, DAY + dt.timedelta(1), False),
        ("Spain", 2, DAY + dt.timedelta(1), DAY + dt.timedelta(3), False),
        ("France", 3, DAY + dt.timedelta(3), None, True)]


def test_audit_tells_copies_from_files_with_one_more_space(spark):
    lines = [line("A", 1), line("B", 2)]
    feed = make_feed(spark, {"fact_sales_b.csv": (1, lines), "fact_sales_a.csv": (1, lines), "fact_sales_c.csv": (0, lines[::-1]),
                             "fact_sales_d.csv": (2, [lines[0], lines[1] + " "]), "fact_sales_e.csv": (9, lines),
                             "dim_products_e.csv": (9, lines), "other.csv": (0, lines), "fact_sales_f.csv": (3, [])})
    rows = {r.source_file: r for r in deliveries.feed_delivery_audit(feed, max_errors=1).collect()}
    assert {f: r.copy_of for f, r in rows.items() if r.copy_of} == {"fact_sales_b.csv": "fact_sales_a.csv",
                                                                     "fact_sales_e.csv": "fact_sales_a.csv"}
    assert "other.csv" not in rows and rows["fact_sales_f.csv"].lines_read == 0
    assert (rows["dim_products_e.csv"].rows_rejected, rows["dim_products_e.csv"].over_limit) == (2, True)
    assert rows["fact_sales_d.csv"].rows_rejected == 1 and not rows["fact_sales_d.csv"].over_limit


def test_a_table_is_reloaded_only_from_clean_files(spark):
    star = make_star(spark, sales=[{"order_number": "A"}], customers=[{"customer_key": 1}])
    warehouse.write_star(star, "guard_check")
    feed = make_feed(spark, {"fact_sales_1.csv": (1, ["bad"] * 3), "fact_sales_2.csv": (1, [line("B", 1)]),
                             "dim_products_1.csv": (1, ["bad"])})
    rows = deliveries.warehouse_guarded_reload(feed, "guard_check", max_errors=2).orderBy("table_name").collect()
    assert [tuple(r) for r in rows] == [("dim_customers", 0, False, 1, 1), ("dim_products", 0, True, 0, 0),
                                        ("fact_sales", 1, False, 1, 1)]
    assert [r.source_file for r in spark.table("quarantine.failed_files").collect()] == ["fact_sales_1.csv"]
    assert csv_feed.file_arrivals(feed).count() == 3
