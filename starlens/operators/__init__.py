"""Reusable DataFrame -> DataFrame building blocks of the analyses."""

from starlens.operators.lookup import (
    Measure,
    aggregate_by_dimension,
    attach,
    measure,
)
from starlens.operators.ranking import global_ranks, rank_at_most, top_n
from starlens.operators.shares import share_of_total
from starlens.operators.trends import compare_periods, period_sales, period_start, running_sales

__all__ = [
    "Measure",
    "aggregate_by_dimension",
    "attach",
    "compare_periods",
    "global_ranks",
    "measure",
    "period_sales",
    "period_start",
    "rank_at_most",
    "running_sales",
    "share_of_total",
    "top_n",
]
