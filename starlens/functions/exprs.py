"""Scalar and aggregate Column expressions.

The analyses follow warehouse arithmetic, which differs from Spark's defaults:

* the mean of integers is an integer, truncated toward zero (``int_avg``);
* integer division truncates toward zero (``int_div``), never floors;
* month and year differences count calendar boundaries, so 2023-01-31 to
  2024-01-01 is 12 months and an age ignores whether the birthday has passed;
* joining first and last name reads a missing part as empty text.

All helpers build plain Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Integer quotient truncated toward zero (-7 / 2 is -3).  NULL in, NULL out."""
    return F.call_function("div", _col(a), _col(b))


def safe_int_div(a: ColumnOrName, b: ColumnOrName, when_zero: ColumnOrName) -> Column:
    """``int_div`` that returns ``when_zero`` instead of failing on a zero divisor."""
    b = _col(b)
    return F.when(b == 0, _col(when_zero)).otherwise(int_div(a, b))


def int_avg(c: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Mean of the non-NULL values, truncated toward zero; NULL when there are none.

    With ``window`` the sum and count are taken over that window, so the
    result is a truncated running or partitioned mean.
    """
    total, count = F.sum(_col(c)), F.count(_col(c))
    if window is not None:
        total, count = total.over(window), count.over(window)
    return F.when(count > 0, int_div(total, count))


def month_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Number of month boundaries between two dates: 2023-01-31 to 2024-01-01 is 12."""
    start, end = _col(start), _col(end)
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def year_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Number of year boundaries between two dates (an age that ignores birthdays)."""
    return F.year(_col(end)) - F.year(_col(start))


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First name, one space, last name; a NULL part reads as empty text."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit("")))


def band(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """Label of the first rule whose condition holds, else ``default``.

    A condition that evaluates to NULL does not hold, so NULL inputs fall
    through to ``default``.
    """
    if not rules:
        return F.lit(default)
    cond, label = rules[0]
    expr = F.when(cond, F.lit(label))
    for cond, label in rules[1:]:
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def share_percent(part: ColumnOrName, whole: ColumnOrName, scale: int = 2) -> Column:
    """``part / whole * 100`` as a double, rounded half away from zero.

    NULL when the whole is zero or NULL, or when the part is NULL.
    """
    part, whole = _col(part), _col(whole)
    ratio = F.when(whole != 0, part.cast("double") / whole.cast("double") * 100)
    return F.round(ratio, scale)
