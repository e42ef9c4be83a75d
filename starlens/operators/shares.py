"""Part-to-whole: each group's share of a total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions import share_percent


def share_of_total(df: DataFrame, value: str, total: str, percent: str,
                   within: Sequence[str] = (), scale: int = 2) -> DataFrame:
    """Add the total of ``value`` (over all rows, or within ``within``) and each row's percentage.

    ``df`` is already aggregated (one row per group), so the window holds as
    many rows as there are groups, not order lines.  The percentage is NULL
    when the total is zero or NULL.
    """
    whole = Window.partitionBy(*within)
    return (df.withColumn(total, F.sum(value).over(whole))
              .withColumn(percent, share_percent(value, total, scale)))
