"""Column expressions with the warehouse's integer and calendar arithmetic."""

from starlens.functions.exprs import (
    band,
    full_name,
    int_avg,
    int_div,
    month_diff,
    safe_int_div,
    share_percent,
    year_diff,
)

__all__ = [
    "band",
    "full_name",
    "int_avg",
    "int_div",
    "month_diff",
    "safe_int_div",
    "share_percent",
    "year_diff",
]
