"""Parsing and validating the raw comma-separated feed.

The feed holds one row per physical line of a delivered file (``source_file``,
``line_number``, ``received_at``, ``line``).  A file's table is given by its
name prefix and line 1 of every file is a header.  Other lines are split at
every comma, by position: double quotes are ordinary characters, nothing is
trimmed and an empty field is NULL.  A line loads only if it has exactly the
table's number of fields and every non-empty field converts:

* text: at most 50 characters (code points);
* integers: an optional ``-`` then ASCII digits, within the column's range;
  quantity must also lie in 0-255;
* dates: ``YYYY-MM-DD`` naming a real calendar day.

Every other line is rejected with a reason (``field_count`` or
``bad_value``) and, for bad values, the first offending column.  All checks
are Spark expressions evaluated where the lines are, with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens import schemas

# File name prefix of each table's files in the feed.
FILE_PREFIX = {
    "dim_customers": "dim_customers_",
    "dim_products": "dim_products_",
    "fact_sales": "fact_sales_",
}

_INTEGER = r"^-?[0-9]+\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

REASON = "reject_reason"
BAD_COLUMN = "bad_column"
PARSED = "parsed"


def table_lines(feed: DataFrame, table: str) -> DataFrame:
    """The feed's non-header lines of ``table``'s files."""
    return feed.where(F.col("source_file").startswith(FILE_PREFIX[table]) & (F.col("line_number") != 1))


def _value(raw: Column, field: T.StructField) -> Column:
    """The typed value of a raw text field, NULL when it is empty or does not convert."""
    dtype = field.dataType
    empty = raw.isNull() | (raw == "")
    if isinstance(dtype, T.StringType):
        return F.when(~empty, raw)
    if isinstance(dtype, T.DateType):
        return F.when(~empty & raw.rlike(_DATE), F.try_to_date(raw, "yyyy-MM-dd"))
    if isinstance(dtype, T.ShortType):
        number = raw.try_cast("int")
        in_range = number.between(*schemas.QUANTITY_RANGE)
        return F.when(~empty & raw.rlike(_INTEGER) & in_range, number.cast("smallint"))
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return F.when(~empty & raw.rlike(_INTEGER), raw.try_cast(dtype.simpleString()))
    raise TypeError(f"no CSV conversion for {dtype.simpleString()}")


def _acceptable(raw: Column, value: Column, field: T.StructField) -> Column:
    """True when a raw field is empty (NULL) or converted into ``value``."""
    empty = raw.isNull() | (raw == "")
    if isinstance(field.dataType, T.StringType):
        return empty | (F.char_length(raw) <= schemas.TEXT_LIMIT)
    return empty | value.isNotNull()


def classify(feed: DataFrame, table: str) -> DataFrame:
    """Parse ``table``'s lines: ``source_file``, ``line_number``, ``line`` and a ``parsed`` struct.

    ``parsed`` holds the table's columns in declared order (NULL on rejected
    lines), ``bad_column`` and ``reject_reason`` (NULL for loaded lines).

    The work is staged in small projections (split, raw fields, typed
    values, verdict) whose intermediate columns are each computed once, so
    every stage compiles to compact generated code.
    """
    schema = schemas.STAR[table]
    names = [f.name for f in schema.fields]
    keep = ["source_file", "line_number", "line"]
    split = table_lines(feed, table).select(*keep, F.split(F.col("line"), ",", -1).alias("__parts"))
    width_ok = F.size("__parts") == len(names)
    raw = split.select(*keep, width_ok.alias("__width_ok"), *[
        F.when(width_ok, F.try_element_at(F.col("__parts"), F.lit(i + 1))).alias(f"__raw_{n}")
        for i, n in enumerate(names)])
    typed = raw.select(*keep, "__width_ok", *[f"__raw_{n}" for n in names], *[
        _value(F.col(f"__raw_{f.name}"), f).alias(f.name) for f in schema.fields])
    first_bad = F.coalesce(*[
        F.when(~_acceptable(F.col(f"__raw_{f.name}"), F.col(f.name), f), F.lit(f.name))
        for f in schema.fields])
    judged = typed.select(*keep, "__width_ok", *names, F.when(F.col("__width_ok"), first_bad).alias(BAD_COLUMN))
    reason = (F.when(~F.col("__width_ok"), F.lit("field_count"))
              .when(F.col(BAD_COLUMN).isNotNull(), F.lit("bad_value")))
    return judged.select(*keep, F.struct(*names, BAD_COLUMN, reason.alias(REASON)).alias(PARSED))


def _keep(classified: DataFrame, loaded: bool) -> DataFrame:
    """Rows whose parse was (or was not) accepted, with the parse expanded into columns.

    The selection is a generator over a zero- or one-element array rather
    than a filter, so the optimizer cannot push it below the parse and
    evaluate the parse twice.
    """
    def wanted(p: Column) -> Column:
        return p[REASON].isNull() if loaded else p[REASON].isNotNull()

    return classified.select("source_file", "line_number", "line",
                             F.inline(F.filter(F.array(PARSED), wanted)))


def accepted(classified: DataFrame, table: str) -> DataFrame:
    """Loaded lines: ``source_file``, ``line_number`` and the typed columns."""
    names = [f.name for f in schemas.STAR[table].fields]
    return _keep(classified, loaded=True).select("source_file", "line_number", *names)


def rejected(classified: DataFrame, table: str) -> DataFrame:
    """Rejected lines with their text, reason and first bad column."""
    return _keep(classified, loaded=False).select(
        "source_file", "line_number", F.lit(table).alias("table_name"), "line",
        F.col(REASON).alias("reason"), BAD_COLUMN)


def rejects_per_file(classified: DataFrame) -> DataFrame:
    """Number of rejected lines per source file (files without rejects are absent)."""
    return _keep(classified, loaded=False).groupBy("source_file").agg(F.count(F.lit(1)).alias("rejects"))


def without_key(classified: DataFrame, table: str, key: str) -> DataFrame:
    """Lines that convert but have no ``key``, so cannot be merged; in the form of rejected lines."""
    return _keep(classified, loaded=True).where(F.col(key).isNull()).select(
        "source_file", "line_number", F.lit(table).alias("table_name"), "line",
        F.lit("no_key").alias("reason"), F.lit(key).alias(BAD_COLUMN))


def file_arrivals(feed: DataFrame) -> DataFrame:
    """Every ``source_file`` of the feed with the time it ``arrived``, the earliest of its lines."""
    return feed.groupBy("source_file").agg(F.min("received_at").alias("arrived"))
