"""Wide table, cube and baskets on made-up stars: tie rules, repeated keys, hot orders and products, empty tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import product

from starlens.plans import marts
from tests.test_small_cases import make_star

D = dt.date.fromisoformat


def test_newest_row_and_common_spelling_serve_all_lines(spark):
    customers = [{"customer_key": 1, "country": "France", "create_date": D("2020-01-01"), "gender": "old"},
                 {"customer_key": 1, "country": " FRANCE ", "create_date": D("2021-01-01"), "gender": "b"},
                 {"customer_key": 1, "country": "france", "create_date": D("2021-01-01"), "gender": "a", "customer_id": 9},
                 {"customer_key": 2, "country": "spain", "create_date": None}, {"customer_key": 2, "country": None},
                 {"customer_key": 3, "country": "Spain"}, {"customer_key": None, "country": "france "},
                 {"customer_key": None, "gender": "nobody"}]
    keys = ("customer_key", "country", "create_date", "gender", "customer_id")
    customers = [{k: c.get(k) for k in keys} for c in customers]
    products = [{"product_key": 5, "category": "Toys", "start_date": D("2020-01-01"), "cost": 2},
                {"product_key": 5, "category": "Toys", "start_date": D("2020-01-01"), "cost": 1}]
    sales = [{"customer_key": c, "product_key": p, "sales_amount": 1} for c, p in ((1, 5), (1, 5), (2, 6), (3, None), (None, 5), (4, 5))]
    star = make_star(spark, sales, customers, products)
    got = Counter((r.customer_key, r.country, r.gender, r.category, r.cost) for r in marts.sales_mart(star).collect())
    # France, FRANCE and two spellings of france are one country; the row without customer_id comes first.
    assert got == Counter({(1, "france", "b", "Toys", 1): 2, (2, None, None, None, None): 1,
                           (3, "Spain", None, None, None): 1, (None, None, None, "Toys", 1): 1,
                           (4, None, None, "Toys", 1): 1})


def test_cube_equals_counting_every_subset(spark):
    sales = [{"order_number": o, "customer_key": c, "product_key": p, "order_date": d, "sales_amount": a, "quantity": 1}
             for o, c, p, d, a in [("A", 1, 1, D("2020-05-01"), 5), ("A", 1, 2, D("2020-05-01"), None),
                                   ("B", 1, 1, D("2021-05-01"), 7), ("B", 2, 1, D("2021-05-01"), 7),
                                   (None, None, 3, D("2021-01-01"), 1), ("C", 9, 1, None, 100)]]
    customers = [{"customer_key": 1, "country": "France"}, {"customer_key": 2, "country": None}]
    products = [{"product_key": 1, "category": "Toys"}, {"product_key": 1, "category": "Games"}, {"product_key": 2, "category": "Toys"}]
    lines = [(s["order_date"].year, next((c["country"] for c in customers if c["customer_key"] == s["customer_key"]), None), k, s)
             for s in sales if s["order_date"]
             for k in [p["category"] for p in products if p["product_key"] == s["product_key"]] or [None]]
    expected = {}
    for alls in product((False, True), repeat=3):
        for *cell, line in lines:
            key = (*[None if a else c for a, c in zip(alls, cell)], *alls)
            expected.setdefault(key, []).append(line)
    got = {tuple(r)[:6]: tuple(r)[6:] for r in marts.sales_cube(make_star(spark, sales, customers, products)).collect()}
    assert got == {key: (sum(s["sales_amount"] or 0 for s in found) if any(s["sales_amount"] for s in found) else None,
                         len(found), len({s["order_number"] for s in found} - {None}),
                         len({s["customer_key"] for s in found} - {None})) for key, found in expected.items()}
    assert marts.sales_cube(make_star(spark)).count() == 0


def test_order_lines_pass_a_large_customer_table_unsorted(spark, capsys):
    star = make_star(spark, [{"customer_key": 1, "order_date": D("2020-05-01")}], [{"customer_key": 1, "country": "France"}])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for lines in (marts.sales_mart(star), marts.cube_lines(star)):
            lines.explain()
            joins = [line for line in capsys.readouterr().out.splitlines() if "Join [customer_key" in line]
            assert len(joins) == 1 and "ShuffledHashJoin" in joins[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
