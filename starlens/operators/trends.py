"""Change over time: period buckets, running totals and period-over-period comparison.

Periods are calendar years or months of ``order_date``; lines without an
order date are left out and empty periods are not filled in.  Running
windows are taken over the aggregated periods, whose number is bounded by the
calendar span rather than by the data volume.  Comparisons are partitioned by
the compared entity (a product name, a customer), one small window
partition per entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions import band, int_avg

GRAINS = ("year", "month")


def period_start(date: Column | str, grain: str) -> Column:
    """First day of the calendar year or month holding ``date`` (a date, not a timestamp)."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    return F.trunc(F.col(date) if isinstance(date, str) else date, grain)


def month_label(date: Column | str) -> Column:
    """Text label of a month such as ``2024-Sep`` (English month abbreviation)."""
    return F.date_format(F.col(date) if isinstance(date, str) else date, "yyyy-MMM")


def dated(sales: DataFrame) -> DataFrame:
    """Order lines that carry an order date."""
    return sales.where(F.col("order_date").isNotNull())


def period_sales(sales: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Sales, distinct buyers and units per period of the dated lines.

    ``keys`` names the period columns, e.g. ``{"order_year": F.year(...),
    "order_month": F.month(...)}``.  Sums ignore NULLs and are NULL for a
    period without values; buyers are distinct non-NULL customer keys.
    """
    return dated(sales).groupBy(*[c.alias(n) for n, c in keys.items()]).agg(
        F.sum("sales_amount").alias("total_sales"),
        F.count_distinct("customer_key").alias("total_customers"),
        F.sum("quantity").alias("total_quantity"),
    )


def running_sales(sales: DataFrame, grain: str = "year") -> DataFrame:
    """Sales per period with their running total and a running mean of the period mean price.

    The period mean price is truncated toward zero; the running mean is the
    unweighted mean of the period means so far, truncated again.  The frame
    runs from the first period to the current one.
    """
    per_period = dated(sales).groupBy(period_start("order_date", grain).alias("order_date")).agg(
        F.sum("sales_amount").alias("total_sales"),
        int_avg("price").alias("avg_price"),
    )
    so_far = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_period.select(
        "order_date",
        "total_sales",
        F.sum("total_sales").over(so_far).alias("running_total_sales"),
        int_avg("avg_price", so_far).alias("moving_average_price"),
    )


def compare_periods(df: DataFrame, entity: str, period: str, value: str,
                    previous: str = "py", with_average: bool = True) -> DataFrame:
    """Compare each (period, entity) value with the entity's mean and its previous period.

    Adds ``avg_sales`` (truncated mean of ``value`` over the entity's rows),
    ``diff_avg`` and ``avg_change`` (Above Avg / Below Avg / Avg) when
    ``with_average``, then ``<previous>_sales`` (the value of the entity's
    latest earlier row, gaps skipped), ``diff_<previous>`` and
    ``<previous>_change`` (Increase / Decrease / No Change).
    """
    cur = F.col(value)
    out = df
    if with_average:
        whole = Window.partitionBy(entity)
        out = out.withColumn("avg_sales", int_avg(cur, whole))
        out = out.withColumn("diff_avg", cur - F.col("avg_sales"))
        out = out.withColumn("avg_change", band(
            [(F.col("diff_avg") > 0, "Above Avg"), (F.col("diff_avg") < 0, "Below Avg")], "Avg"))
    prev_name, diff_name, change_name = f"{previous}_sales", f"diff_{previous}", f"{previous}_change"
    ordered = Window.partitionBy(entity).orderBy(period)
    out = out.withColumn(prev_name, F.lag(cur).over(ordered))
    out = out.withColumn(diff_name, cur - F.col(prev_name))
    out = out.withColumn(change_name, band(
        [(F.col(diff_name) > 0, "Increase"), (F.col(diff_name) < 0, "Decrease")], "No Change"))
    return out


__all__ = ["GRAINS", "compare_periods", "dated", "month_label", "period_sales", "period_start",
           "running_sales"]
