"""Top-k selection and rankings.

* ``top_n``: the first ``n`` rows of a total order.  Spark plans this as a
  per-partition top-k followed by a merge of ``n`` rows per partition.
* ``rank_at_most``: rows whose rank (with gaps) is within ``n``, ties kept,
  optionally within groups.  Spark inserts a partial group limit before the
  shuffle, so only the leading rows of each group move.
* ``global_ranks``: rank, dense rank and row number of every row of a large
  relation without funnelling it through a single task: rows are range
  partitioned in their total order, so ties may spread over partitions, and
  numbered by the row counts of the partitions before; both ranks of a value
  follow from its first row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.session import ensure_checkpoint_dir


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` (make the order total to fix ties)."""
    return df.orderBy(*order).limit(n)


def rank_at_most(df: DataFrame, order: Sequence[Column], n: int, name: str,
                 partition_by: Sequence[str | Column] = ()) -> DataFrame:
    """Rows whose ``rank()`` in ``order`` is at most ``n``, all ties at the cut kept."""
    window = Window.partitionBy(*partition_by).orderBy(*order)
    ranked = df.withColumn(name, F.rank().over(window))
    return ranked.where(F.col(name) <= n)


def number_rows(df: DataFrame, order: Sequence[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Add each row's place in ``order``, from 1, with one shuffle.

    The sorted rows are checkpointed, so that the counts per partition and the
    rows they are applied to come from the same materialisation.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
            .withColumn("__id", F.monotonically_increasing_id()).checkpoint())
    # The upper bits of the id are the partition, the lower 33 the row in it.
    part = F.shiftright("__id", 33)
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, a bounded size.
    offsets = (rows.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__rows"))
               .select("__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__before")))
    place = F.col("__before") + F.col("__id").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return rows.join(F.broadcast(offsets), part == F.col("__part")).select(*df.columns, place.alias(name))


def global_ranks(df: DataFrame, value: str, tie_break: Sequence[Column],
                 descending: bool = True, partitions: int | None = None,
                 names: tuple[str, str, str] = ("rank", "dense_rank", "row_number")) -> DataFrame:
    """Add rank, dense rank and row number of ``value`` over the whole of ``df``.

    NULL values rank after all numbers and equal each other.  ``tie_break``
    orders rows with equal values for the row number only.  Sorted rows are
    stored in the shared checkpoint folder.
    """
    rank_name, dense_name, row_name = names
    key = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()

    rows = number_rows(df, [key, *tie_break], row_name, partitions)
    firsts = rows.groupBy(F.col(value).alias("__value")).agg(F.min(row_name).alias(rank_name))
    values = number_rows(firsts, [F.col(rank_name).asc()], dense_name, partitions)
    return (rows.join(values, F.col(value).eqNullSafe(F.col("__value")))
            .select(*df.columns, *[F.col(n).cast("int").alias(n) for n in names]))
