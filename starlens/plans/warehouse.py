"""Building and checking the warehouse: CSV loads, full refreshes, views and profiles.

Tables live in a catalog namespace (``gold`` by default).  Every load is a
full refresh: the input is validated, written in full beside the table's
files, and only then takes their place by a change in the catalog.  A load that
fails at any point leaves the previous table intact, and files of earlier
contents are never deleted here.
Rejected feed lines go to one quarantine table per loaded table in a
separate namespace, so that the warehouse namespace holds only the star and
its report views.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens import schemas
from starlens.sources import Star, conform
from starlens.sources import csv_feed

QUARANTINE_DB = "quarantine"


class LoadError(RuntimeError):
    """A load was refused; the target tables were not touched."""


def ensure_database(spark: SparkSession, db: str, location: str | None = None) -> None:
    """Create the namespace ``db`` if the catalog does not know it.

    Without an explicit ``location`` a new namespace is placed in the
    warehouse folder under a name unique to this application, so that files
    left there by an earlier session whose catalog did not persist (Spark's
    in-memory catalog) never collide with the tables written now.  A
    namespace the catalog already knows keeps its location.
    """
    if spark.catalog.databaseExists(db):
        return
    if location is None:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        location = f"{warehouse}/{db}-{spark.sparkContext.applicationId}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")


_WIDENS = {"tinyint": 1, "smallint": 2, "int": 3, "bigint": 4}


def _fits(given: T.DataType, declared: T.DataType) -> bool:
    """True when every value of the given type is a value of the declared one."""
    given, declared = given.simpleString(), declared.simpleString()
    return given == declared or _WIDENS.get(given, 9) < _WIDENS.get(declared, 0)


def stage_table(df: DataFrame, table: str, schema: T.StructType | None = None) -> str:
    """Check ``df`` for ``table`` and write it to a new folder beside the table's files; return the folder.

    With ``schema`` every declared column must be there with a type that fits
    the declared one.  The table itself is not touched.
    """
    spark = df.sparkSession
    if schema is not None:
        given = {f.name: f.dataType for f in df.schema.fields}
        missing = [f.name for f in schema.fields if f.name not in given]
        if missing:
            raise LoadError(f"input for {table} lacks columns {missing}; table left unchanged")
        wrong = [f"{f.name} is {given[f.name].simpleString()}, not {f.dataType.simpleString()}"
                 for f in schema.fields if not _fits(given[f.name], f.dataType)]
        if wrong:
            raise LoadError(f"input for {table} has other types: {', '.join(wrong)}; table left unchanged")
        df = conform(df, schema)
        if spark.catalog.tableExists(table) and _columns(spark.table(table).schema) != _columns(schema):
            raise LoadError(f"{table} exists with another schema; table left unchanged")
    db, _, name = table.rpartition(".")
    location = spark.catalog.getDatabase(db or spark.catalog.currentDatabase()).locationUri
    folder = f"{location}/{name}-{uuid4().hex}"
    df.write.parquet(folder)
    return folder


def _columns(schema: T.StructType) -> list[tuple[str, T.DataType]]:
    return [(f.name, f.dataType) for f in schema.fields]


def switch_table(spark: SparkSession, table: str, folder: str) -> DataFrame:
    """Let catalog table ``table`` show the contents of a folder that ``stage_table`` wrote."""
    if spark.catalog.tableExists(table):
        if _columns(spark.table(table).schema) == _columns(spark.read.parquet(folder).schema):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(table)
            return spark.table(table)
        spark.sql(f"DROP TABLE {table}")     # its files stay: tables made here only point to them
    # Batches that are appended later lie in folders of their own.
    spark.catalog.createTable(table, path=folder, source="parquet", recursiveFileLookup="true")
    return spark.table(table)


def append_batch(batch: DataFrame, table: str, name: str) -> None:
    """Add a named batch of rows to catalog table ``table``; adding it again replaces its earlier rows.

    The batch's files lie in a folder of that name beside the table's own, so a
    batch that was cut off can be repeated without loss or doubled rows.  They may
    hold more columns than the table shows.
    """
    spark = batch.sparkSession
    batch.write.mode("overwrite").parquet(f"{table_folder(spark, table)}/{name}")
    spark.catalog.refreshTable(table)


def table_folder(spark: SparkSession, table: str) -> str:
    """Where the current contents of a catalog table lie."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
    return rows.first().data_type


def refresh_table(df: DataFrame, table: str, schema: T.StructType | None = None) -> DataFrame:
    """Replace the contents of catalog table ``table`` with ``df``; return the table.

    The new rows are complete before the table changes.  Running twice with the
    same input leaves one copy of the rows.
    """
    return switch_table(df.sparkSession, table, stage_table(df, table, schema))


def publish_view(spark: SparkSession, name: str, sql: str) -> None:
    """Create or replace the persistent view ``name`` defined by ``sql``."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")


def write_star(star: Star, db: str = "gold") -> None:
    """Store the three star tables in namespace ``db`` (full refresh of each)."""
    spark = star.sales.sparkSession
    ensure_database(spark, db)
    for name, df in star.tables().items():
        refresh_table(df, f"{db}.{name}", schemas.STAR[name])


# ---------------------------------------------------------------------------
# Loading the CSV feed


def load_csv(feed: DataFrame, table: str, max_errors: int | None = 10,
             quarantine_db: str | None = None) -> DataFrame:
    """Typed rows of ``table`` parsed from the feed, with ``source_file`` and ``line_number``.

    With ``max_errors``, raise ``LoadError`` if any file has more rejected
    lines than that; ``None`` allows any number.  With ``quarantine_db``
    the rejected lines replace the table's quarantine in that namespace.
    Lines are parsed once; what is read again comes from a checkpoint.
    """
    classified = csv_feed.classify(feed, table)
    if max_errors is not None or quarantine_db is not None:
        classified = classified.checkpoint()
    if max_errors is not None:
        check_reject_limit(classified, max_errors)
    if quarantine_db is not None:
        quarantine({table: csv_feed.rejected(classified, table)}, quarantine_db)
    return csv_feed.accepted(classified, table)


def check_reject_limit(classified: DataFrame, max_errors: int) -> None:
    """Raise ``LoadError`` naming the files with more than ``max_errors`` rejects."""
    over = csv_feed.rejects_per_file(classified).where(F.col("rejects") > max_errors)
    first = over.orderBy("source_file").limit(10).collect()
    if first:
        files = ", ".join(f"{r.source_file} ({r.rejects})" for r in first)
        more = over.count() - len(first)
        raise LoadError(f"files over the limit of {max_errors} rejected lines: {files}"
                        + (f" and {more} more" if more else ""))


def load_rejects(feed: DataFrame) -> dict[str, DataFrame]:
    """Every non-header feed line that its table's load rejects, with reason and column, per table."""
    return {t: csv_feed.rejected(csv_feed.classify(feed, t), t) for t in csv_feed.FILE_PREFIX}


def quarantine_table(table: str, db: str = QUARANTINE_DB) -> str:
    """Name of the quarantine table holding the rejected lines of ``table``'s loads."""
    return f"{db}.{table}_rejects"


def quarantine(rejects: dict[str, DataFrame], db: str = QUARANTINE_DB) -> DataFrame:
    """Replace each table's quarantine with its rejected lines; return them all as stored.

    Every loaded table has its own quarantine table, so loading one table
    never touches another table's rejects.
    """
    ensure_database(next(iter(rejects.values())).sparkSession, db)
    stored = [refresh_table(df, quarantine_table(table, db)) for table, df in rejects.items()]
    out = stored[0]
    for df in stored[1:]:
        out = out.unionByName(df)
    return out


def table_of_file(source_file: str) -> F.Column:
    """Star table a feed file belongs to, from its name prefix (NULL for other files)."""
    col = F.col(source_file)
    out = None
    for table, prefix in csv_feed.FILE_PREFIX.items():
        out = (F.when(col.startswith(prefix), F.lit(table)) if out is None
               else out.when(col.startswith(prefix), F.lit(table)))
    return out


def warehouse_build(feed: DataFrame, db: str = "gold", max_errors: int | None = 10,
                    quarantine_db: str = QUARANTINE_DB) -> DataFrame:
    """Load the three star tables from the feed, quarantine bad lines, report per table.

    Each table's lines are parsed once into a checkpoint, from which they are
    checked, quarantined and loaded.  All three tables are checked against
    ``max_errors`` and written in full before any is replaced.  The report is
    read back from what was written: one row per table with files, lines
    read, rows loaded and rows rejected.
    """
    spark = feed.sparkSession
    classified = {t: csv_feed.classify(feed, t).checkpoint() for t in csv_feed.FILE_PREFIX}
    if max_errors is not None:
        for df in classified.values():
            check_reject_limit(df, max_errors)
    ensure_database(spark, db)
    staged = {t: stage_table(csv_feed.accepted(df, t).drop("source_file", "line_number"), f"{db}.{t}", schemas.STAR[t])
              for t, df in classified.items()}
    quarantined = quarantine({t: csv_feed.rejected(df, t) for t, df in classified.items()}, quarantine_db)
    for table, folder in staged.items():
        switch_table(spark, f"{db}.{table}", folder)

    # A file that has only a header line is a file too.
    read = (feed.select(table_of_file("source_file").alias("table_name"), "source_file", "line_number")
            .groupBy("table_name").agg(F.count_distinct("source_file").alias("files"),
                                       F.count_if(F.col("line_number") != 1).alias("lines_read")))
    rejected = quarantined.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_rejected"))
    loaded = [spark.table(f"{db}.{t}").agg(F.count(F.lit(1)).alias("rows_loaded"))
              .select(F.lit(t).alias("table_name"), "rows_loaded") for t in csv_feed.FILE_PREFIX]
    out = loaded[0].unionByName(loaded[1]).unionByName(loaded[2])
    # Both sides of each join hold at most one row per table.
    out = out.join(F.broadcast(read), "table_name", "left").join(F.broadcast(rejected), "table_name", "left")
    return out.select("table_name",
                      F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
                      F.coalesce("lines_read", F.lit(0)).cast("bigint").alias("lines_read"),
                      F.col("rows_loaded").cast("bigint"),
                      F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected"))


def fact_sales_refresh(sales: DataFrame, db: str = "gold", runs: int = 2) -> DataFrame:
    """Replace ``<db>.fact_sales`` with ``sales`` ``runs`` times; return the table as stored.

    Repeating the refresh shows it is idempotent: one copy of the rows remains.
    """
    ensure_database(sales.sparkSession, db)
    table = None
    for _ in range(runs):
        table = refresh_table(sales, f"{db}.fact_sales", schemas.SALES)
    return table


FACT_SALES_REFRESH_SQL = "SELECT * FROM fact_sales"

# ---------------------------------------------------------------------------
# Profiling


def table_inventory(spark: SparkSession, db: str = "gold", names: Sequence[str] | None = None) -> DataFrame:
    """Tables and views of namespace ``db`` with their type and current row count; none if it does not exist.

    With ``names`` only objects so named are listed.
    """
    catalog = spark.catalog.currentCatalog()
    known = spark.catalog.databaseExists(db)
    objects = [t for t in spark.catalog.listTables(db)
               if not t.isTemporary and (names is None or t.name in names)] if known else []
    if not objects:
        schema = "table_catalog string, table_schema string, table_name string, table_type string, row_count bigint"
        return spark.createDataFrame([], schema)
    parts = [spark.table(f"{db}.{t.name}").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(catalog).alias("table_catalog"), F.lit(db).alias("table_schema"),
        F.lit(t.name).alias("table_name"),
        F.lit("VIEW" if t.tableType == "VIEW" else "BASE TABLE").alias("table_type"),
        "row_count") for t in sorted(objects, key=lambda t: t.name)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(star: Star) -> DataFrame:
    """One row per column of the three star tables: stored type, declared length, nulls, longest text.

    Each table is scanned once; the per-column results are reshaped into rows.
    """
    out = None
    for table, df in star.tables().items():
        schema = schemas.STAR[table]
        stored = star.stored_types(table)
        aggs = []
        for f in schema.fields:
            aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n_{f.name}"))
            if isinstance(f.dataType, T.StringType):
                aggs.append(F.max(F.char_length(f.name)).alias(f"l_{f.name}"))
        wide = df.agg(*aggs)
        rows = F.array(*[F.struct(
            F.lit(table).alias("table_name"),
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("ordinal_position"),
            F.lit(stored[f.name].simpleString()).alias("data_type"),
            F.lit("YES").alias("is_nullable"),
            F.lit(schemas.max_length(f)).cast("int").alias("character_maximum_length"),
            F.col(f"n_{f.name}").alias("null_count"),
            (F.col(f"l_{f.name}") if isinstance(f.dataType, T.StringType) else F.lit(None))
            .cast("int").alias("observed_max_length"),
        ) for i, f in enumerate(schema.fields)])
        part = wide.select(F.inline(rows))
        out = part if out is None else out.unionByName(part)
    return out


def star_readiness_check(star: Star) -> DataFrame:
    """Counts of rows that break the star's expectations, with each table's row count.

    Each table is reduced once to its distinct rows with their number of
    copies; every check is then an aggregate over that reduction (Spark
    reuses the one shuffle for all of them).  Orphan checks sum the copies
    per key and look the keys up among the dimension's keys, a join of
    key-sized relations.
    """
    copies = {name: df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
              for name, df in star.tables().items()}
    n = F.col("__n")

    def check(name: str, table: str, df: DataFrame, bad: F.Column) -> DataFrame:
        return df.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("bigint").alias("bad_rows"),
                      F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("total_rows")).select(
            F.lit(name).alias("check_name"), F.lit(table).alias("table_name"), "bad_rows", "total_rows")

    fact = copies["fact_sales"]
    rows = [check("undated_lines", "fact_sales", fact, F.when(F.col("order_date").isNull(), n))]
    for name, dim_table, key in (("orphan_customer_lines", "dim_customers", "customer_key"),
                                 ("orphan_product_lines", "dim_products", "product_key")):
        per_key = fact.groupBy(key).agg(F.sum(n).alias("__n"))
        known = (copies[dim_table].where(F.col(key).isNotNull()).select(F.col(key).alias("__known")).distinct()
                 .withColumn("__found", F.lit(True)))
        looked_up = per_key.join(known, per_key[key] == known["__known"], "left")
        rows.append(check(name, "fact_sales", looked_up, F.when(F.col("__found").isNull(), n)))
    for table, key in (("dim_customers", "customer_key"), ("dim_products", "product_key")):
        per_key = copies[table].groupBy(key).agg(F.sum(n).alias("__n"))
        rows.append(check("null_keys", table, per_key, F.when(F.col(key).isNull(), n)))
        rows.append(check("duplicate_keys", table, per_key, F.when(F.col(key).isNotNull() & (n > 1), n)))
    for table, df in copies.items():
        rows.append(check("repeated_rows", table, df, n - 1))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


STAR_READINESS_CHECK_SQL = """
SELECT 'undated_lines' AS check_name, 'fact_sales' AS table_name,
       COUNT(*) FILTER (WHERE order_date IS NULL) AS bad_rows, COUNT(*) AS total_rows FROM fact_sales
UNION ALL
SELECT 'orphan_customer_lines', 'fact_sales',
       COUNT(*) FILTER (WHERE customer_key IS NULL OR customer_key NOT IN
           (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL)), COUNT(*) FROM fact_sales
UNION ALL
SELECT 'orphan_product_lines', 'fact_sales',
       COUNT(*) FILTER (WHERE product_key IS NULL OR product_key NOT IN
           (SELECT product_key FROM dim_products WHERE product_key IS NOT NULL)), COUNT(*) FROM fact_sales
UNION ALL
SELECT 'null_keys', 'dim_customers', COUNT(*) FILTER (WHERE customer_key IS NULL), COUNT(*) FROM dim_customers
UNION ALL
SELECT 'null_keys', 'dim_products', COUNT(*) FILTER (WHERE product_key IS NULL), COUNT(*) FROM dim_products
UNION ALL
SELECT 'duplicate_keys', 'dim_customers',
       COUNT(*) FILTER (WHERE customer_key IN
           (SELECT customer_key FROM dim_customers GROUP BY customer_key HAVING COUNT(*) > 1)),
       COUNT(*) FROM dim_customers
UNION ALL
SELECT 'duplicate_keys', 'dim_products',
       COUNT(*) FILTER (WHERE product_key IN
           (SELECT product_key FROM dim_products GROUP BY product_key HAVING COUNT(*) > 1)),
       COUNT(*) FROM dim_products
UNION ALL
SELECT 'repeated_rows', 'fact_sales', COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM fact_sales)),
       COUNT(*) FROM fact_sales
UNION ALL
SELECT 'repeated_rows', 'dim_customers',
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM dim_customers)), COUNT(*) FROM dim_customers
UNION ALL
SELECT 'repeated_rows', 'dim_products',
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM dim_products)), COUNT(*) FROM dim_products
"""


# ---------------------------------------------------------------------------
# The CSV rules in DuckDB SQL, generated from the declared schemas.

def _duck_field_check(i: int, field: T.StructField) -> tuple[str, str]:
    """(typed value, field acceptable) over p[i] for DuckDB."""
    raw = f"p[{i}]"
    dtype = field.dataType
    if isinstance(dtype, T.StringType):
        return (f"NULLIF({raw}, '')", f"({raw} = '' OR length({raw}) <= {schemas.TEXT_LIMIT})")
    if isinstance(dtype, T.DateType):
        ok = f"(regexp_full_match({raw}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST({raw} AS DATE) IS NOT NULL)"
        return (f"CASE WHEN {ok} THEN CAST({raw} AS DATE) END", f"({raw} = '' OR {ok})")
    if isinstance(dtype, T.ShortType):
        low, high = schemas.QUANTITY_RANGE
        ok = (f"(regexp_full_match({raw}, '-?[0-9]+') AND "
              f"TRY_CAST({raw} AS INTEGER) BETWEEN {low} AND {high})")
        return (f"CASE WHEN {ok} THEN CAST({raw} AS SMALLINT) END", f"({raw} = '' OR {ok})")
    sql_type = "BIGINT" if isinstance(dtype, T.LongType) else "INTEGER"
    ok = f"(regexp_full_match({raw}, '-?[0-9]+') AND TRY_CAST({raw} AS {sql_type}) IS NOT NULL)"
    return (f"CASE WHEN {ok} THEN CAST({raw} AS {sql_type}) END", f"({raw} = '' OR {ok})")


def _duck_classified(table: str) -> str:
    fields = schemas.STAR[table].fields
    checks = [_duck_field_check(i + 1, f) for i, f in enumerate(fields)]
    values = ",\n           ".join(f"CASE WHEN len(p) = {len(fields)} THEN {v} END AS {f.name}"
                                   for (v, _), f in zip(checks, fields))
    first_bad = " ".join(f"WHEN NOT {ok} THEN '{f.name}'" for (_, ok), f in zip(checks, fields))
    return f"""
    SELECT source_file, line_number, line, '{table}' AS table_name,
           {values},
           CASE WHEN len(p) <> {len(fields)} THEN 'field_count'
                WHEN CASE {first_bad} END IS NOT NULL THEN 'bad_value' END AS reason,
           CASE WHEN len(p) = {len(fields)} THEN CASE {first_bad} END END AS bad_column
    FROM (SELECT *, string_split(line, ',') AS p FROM load_lines
          WHERE starts_with(source_file, '{table}_') AND line_number <> 1)
"""


def _duck_load(table: str) -> str:
    names = ", ".join(f.name for f in schemas.STAR[table].fields)
    return f"SELECT source_file, line_number, {names} FROM ({_duck_classified(table)}) WHERE reason IS NULL"


CSV_LOAD_SALES_SQL = _duck_load("fact_sales")
CSV_LOAD_CUSTOMERS_SQL = _duck_load("dim_customers")
CSV_LOAD_PRODUCTS_SQL = _duck_load("dim_products")

LOAD_REJECTS_SQL = "\nUNION ALL\n".join(
    f"SELECT source_file, line_number, table_name, line, reason, bad_column FROM ({_duck_classified(t)}) "
    f"WHERE reason IS NOT NULL" for t in csv_feed.FILE_PREFIX)

WAREHOUSE_BUILD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(DISTINCT source_file) FROM load_lines "
    f"WHERE starts_with(source_file, '{t}_')) AS files, COUNT(*) AS lines_read, "
    f"COUNT(*) FILTER (WHERE reason IS NULL) AS rows_loaded, "
    f"COUNT(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected FROM ({_duck_classified(t)})"
    for t in csv_feed.FILE_PREFIX)


def _duck_profile(table: str) -> str:
    parts = []
    for i, f in enumerate(schemas.STAR[table].fields):
        text = isinstance(f.dataType, T.StringType)
        parts.append(
            f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, {i + 1} AS ordinal_position, "
            f"'{f.dataType.simpleString()}' AS data_type, 'YES' AS is_nullable, "
            f"CAST({schemas.TEXT_LIMIT if text else 'NULL'} AS INTEGER) AS character_maximum_length, "
            f"COUNT(*) FILTER (WHERE {f.name} IS NULL) AS null_count, "
            f"CAST({f'MAX(length({f.name}))' if text else 'NULL'} AS INTEGER) AS observed_max_length "
            f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_duck_profile(t) for t in schemas.STAR)
