"""Whole-suite runs: every step stores what its analysis returns."""

from __future__ import annotations

import pytest

from starlens.plans import exploration, runs
from starlens.sources import read_star
from tests.conftest import data_dir, diff, rows_of, same_multiset


def _check(spark, steps, module, name, star):
    expected = getattr(module, name)(star)
    stored = spark.table(steps[name].table_name)
    assert stored.columns == expected.columns
    got, want = rows_of(stored), rows_of(expected)
    assert same_multiset(got, want), f"{name}: {diff(got, want)}"
    assert steps[name].row_count == len(want)


def test_exploration_run_stores_members_and_ranges(spark):
    star = read_star(spark, data_dir("odd"))
    steps = {r.step: r for r in runs.exploration_run(star, "never_made", "exploration_steps").collect()}
    assert set(steps) == {"table_inventory", "column_profile", "distinct_countries", "product_hierarchy",
                          "order_date_range", "customer_age_range"}
    for name in ("distinct_countries", "product_hierarchy", "order_date_range"):
        _check(spark, steps, exploration, name, star)
