"""Taking newly delivered files into a warehouse that already holds data.

A delivery may correct earlier rows or repeat an earlier delivery, so new rows
replace those of the same order or the same dimension key instead of being
added to them; merging the same files again changes nothing.  All tables of a
run are written in full before any of them is switched to its new contents.
Lines that do not convert, or lack the key they would be merged by, go to the
table's quarantine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens import schemas
from starlens.plans import part_to_whole, warehouse
from starlens.sources import Star, csv_feed

# What new rows of a table are merged by.
MERGE_KEY = {"dim_customers": "customer_key", "dim_products": "product_key", "fact_sales": "order_number"}

# Up to this many replaced orders are sent to every task; for more, order lines are shuffled.
BROADCAST_ORDERS = 500_000


def _replaced_orders(given: DataFrame, valid: DataFrame) -> DataFrame:
    """Order numbers of ``given`` that are also in ``valid``, stored in a checkpoint and marked for broadcast if few.

    Deliveries bring mostly new orders, so shuffling order numbers alone first
    usually spares shuffling all given lines.
    """
    orders = valid.select("order_number").hint("shuffle_hash")
    replaced = given.select("order_number").join(orders, "order_number", "left_semi").distinct().checkpoint()
    return F.broadcast(replaced) if replaced.count() <= BROADCAST_ORDERS else replaced


def merge_orders(given: DataFrame, new: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Order lines after the files that ``new`` was read from are taken in.

    Of the files that have an order, the last to arrive (then the last by name)
    holds its valid lines, and they replace the order's given lines.  Given lines
    without an order number stay, new ones are left out.  Only order numbers and
    file names are compared, so an order of any size is merged by many tasks.
    """
    names = [f.name for f in schemas.SALES.fields]
    seen = new.where(F.col("order_number").isNotNull()).select("order_number", "source_file").distinct()
    valid = (seen.join(arrivals, "source_file").groupBy("order_number")
             .agg(F.max(F.struct("arrived", "source_file")).alias("last"))
             .select("order_number", "last.source_file"))
    taken = new.join(valid, ["order_number", "source_file"], "left_semi")
    kept = given.join(_replaced_orders(given, valid), "order_number", "left_anti")
    return kept.select(*names).unionByName(taken.select(*names))


def merge_members(given: DataFrame, new: DataFrame, arrivals: DataFrame, key: str) -> DataFrame:
    """Dimension rows after new ones are taken in: the last received row of a key replaces its given rows."""
    order = ["arrived", "source_file", "line_number"]
    last = (new.where(F.col(key).isNotNull()).join(arrivals, "source_file").groupBy(key)
            .agg(F.max(F.struct(*order, *[c for c in given.columns if c != key])).alias("last"))
            .select(key, "last.*").select(*given.columns))
    return given.join(last, key, "left_anti").select(*given.columns).unionByName(last)


def _merged(given: DataFrame, classified: DataFrame, arrivals: DataFrame, table: str) -> DataFrame:
    new = csv_feed.accepted(classified, table)
    if table == "fact_sales":
        return merge_orders(given, new, arrivals)
    return merge_members(given, new, arrivals, MERGE_KEY[table])


def take_in(star: Star, feed: DataFrame, tables: list[str], db: str = "gold",
            quarantine_db: str = warehouse.QUARANTINE_DB) -> None:
    """Merge the feed's files into ``tables`` of ``star`` and store the results in namespace ``db``.

    ``star`` may be the tables of ``db`` themselves.  A run that fails can be
    repeated: until all new contents are complete, the tables stay as they were.
    """
    spark = feed.sparkSession
    arrivals = csv_feed.file_arrivals(feed)
    classified = {t: csv_feed.classify(feed, t).checkpoint() for t in tables}
    warehouse.ensure_database(spark, db)
    staged = {t: warehouse.stage_table(_merged(star.table(t), rows, arrivals, t), f"{db}.{t}", schemas.STAR[t])
              for t, rows in classified.items()}
    warehouse.quarantine({t: csv_feed.rejected(rows, t).unionByName(csv_feed.without_key(rows, t, MERGE_KEY[t]))
                          for t, rows in classified.items()}, quarantine_db)
    for table, folder in staged.items():
        warehouse.switch_table(spark, f"{db}.{table}", folder)


def sales_incremental_merge(star: Star, feed: DataFrame, db: str = "gold") -> DataFrame:
    """Merge delivered sales files into the star's order lines; return ``<db>.fact_sales`` as stored."""
    take_in(star, feed, ["fact_sales"], db)
    return feed.sparkSession.table(f"{db}.fact_sales")


def warehouse_delivery_run(star: Star, feed: DataFrame, db: str = "gold",
                           as_of: dt.date | None = part_to_whole.REPORT_DATE) -> DataFrame:
    """Merge delivered files into all three tables and publish both reports over them.

    One row per table and report: its rows before and after, and the sales it
    adds up to (NULL for dimensions).
    """
    spark = feed.sparkSession
    rows = F.count(F.lit(1))

    def reports(of: Star) -> dict[str, DataFrame]:
        return {"report_customers": part_to_whole.report_customers(of, as_of, leave_out=("total_orders", "total_products")),
                "report_products": part_to_whole.report_products(of, as_of, leave_out=("total_orders", "total_customers"))}

    # Counted first: the given tables may be the ones that are about to change.
    before = {name: df.agg(rows).first()[0] for name, df in {**star.tables(), **reports(star)}.items()}
    take_in(star, feed, list(schemas.STAR), db)
    part_to_whole.publish_report_views(spark, db, as_of)
    out = None
    for name, count in before.items():
        sales = {"fact_sales": F.sum("sales_amount"), "report_customers": F.sum("total_sales"),
                 "report_products": F.sum("total_sales")}.get(name, F.lit(None))
        part = spark.table(f"{db}.{name}").agg(rows.alias("rows_after"), sales.cast("bigint").alias("total_sales"))
        part = part.select(F.lit(name).alias("object_name"), F.lit(count).cast("bigint").alias("rows_before"),
                           "rows_after", "total_sales")
        out = part if out is None else out.unionByName(part)
    return out


def warehouse_guarded_reload(feed: DataFrame, db: str = "gold", max_errors: int = 10,
                             quarantine_db: str = warehouse.QUARANTINE_DB) -> DataFrame:
    """Reload each table of ``db`` from the feed unless one of its files has more than ``max_errors`` bad lines.

    A table without files, or with a file over the limit, keeps its rows.  The
    files over the limit are listed in ``<quarantine_db>.failed_files``.  One row
    per table says how many failed, whether it was replaced, and its row counts.
    """
    spark = feed.sparkSession
    classified = {t: csv_feed.classify(feed, t).checkpoint() for t in schemas.STAR}
    failed = None
    for table, rows in classified.items():
        over = csv_feed.rejects_per_file(rows).where(F.col("rejects") > max_errors).select(
            F.lit(table).alias("table_name"), "source_file", "rejects")
        failed = over if failed is None else failed.unionByName(over)
    warehouse.ensure_database(spark, quarantine_db)
    failed = warehouse.refresh_table(failed, f"{quarantine_db}.failed_files")
    warehouse.quarantine({t: csv_feed.rejected(rows, t) for t, rows in classified.items()}, quarantine_db)

    report = []
    for table, rows in classified.items():
        name = f"{db}.{table}"
        before = spark.table(name).count()
        delivered = not feed.where(F.col("source_file").startswith(csv_feed.FILE_PREFIX[table])).isEmpty()
        bad = failed.where(F.col("table_name") == table).count()
        replaced = delivered and not bad
        if replaced:
            loaded = csv_feed.accepted(rows, table).drop("source_file", "line_number")
            warehouse.refresh_table(loaded, name, schemas.STAR[table])
        report.append((table, bad, replaced, before, spark.table(name).count() if replaced else before))
    return spark.createDataFrame(report, "table_name string, failed_files bigint, replaced boolean, "
                                         "rows_before bigint, rows_after bigint")


def customer_versions(given: DataFrame, new: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Every version of each customer's record in time order, with the time it was valid.

    Given rows of a key come first, by creation date; new ones follow as they
    were received.  A record that equals the one before it is no new version.
    ``valid_from`` is NULL for given rows, ``valid_to`` for the current version.
    """
    names = [f.name for f in schemas.CUSTOMERS.fields]
    new = new.join(arrivals, "source_file").select(*names, F.col("arrived").alias("valid_from"), "source_file",
                                                   "line_number")
    rows = given.select(*names).unionByName(new, allowMissingColumns=True).where("customer_key is not null")
    old = F.col("source_file").isNull()
    order = [old.desc(), F.when(old, F.col("create_date")).asc_nulls_first(),
             *[F.when(old, F.col(n)).desc_nulls_last() for n in names], "valid_from", "source_file", "line_number"]
    by_age = Window.partitionBy("customer_key").orderBy(*order)
    record = F.struct(*names)
    rows = rows.select("*", F.row_number().over(by_age).alias("__place"), F.lag(record).over(by_age).alias("__before"))
    rows = rows.where(~record.eqNullSafe(F.col("__before")))
    versions = Window.partitionBy("customer_key").orderBy("__place")
    following = F.lead("__place").over(versions)
    return rows.select(*names, F.row_number().over(versions).alias("version"), "valid_from",
                       F.lead("valid_from").over(versions).alias("valid_to"), following.isNull().alias("is_current"))


def customer_history_merge(customers: DataFrame, feed: DataFrame, db: str = "gold",
                           quarantine_db: str = warehouse.QUARANTINE_DB) -> DataFrame:
    """Store all versions of the customer records as ``<db>.customer_history``; return the table."""
    classified = csv_feed.classify(feed, "dim_customers").checkpoint()
    warehouse.ensure_database(feed.sparkSession, db)
    versions = customer_versions(customers, csv_feed.accepted(classified, "dim_customers"), csv_feed.file_arrivals(feed))
    folder = warehouse.stage_table(versions, f"{db}.customer_history")
    warehouse.quarantine({"dim_customers": csv_feed.rejected(classified, "dim_customers")}, quarantine_db)
    return warehouse.switch_table(feed.sparkSession, f"{db}.customer_history", folder)


def feed_delivery_audit(feed: DataFrame, max_errors: int = 10) -> DataFrame:
    """One row per delivered file: lines read, accepted and rejected, and the earlier file it repeats.

    Files with equal lines are found by a fingerprint, the sums of two hashes over
    their numbered lines, which tasks add up independently: a file never has to
    be in one task.
    """
    table = warehouse.table_of_file("source_file")
    numbered = F.struct("line_number", "line")
    sums = [F.sum(F.xxhash64(F.lit(seed), numbered).cast("decimal(20,0)")).alias(f"sum_{seed}") for seed in (1, 2)]
    files = (feed.withColumn("table_name", table).where("table_name is not null").groupBy("source_file", "table_name")
             .agg(F.min("received_at").alias("received_at"), F.count_if(F.col("line_number") != 1).alias("lines_read"),
                  F.count(F.lit(1)).alias("lines"), *sums))
    content = F.struct("table_name", "lines", "sum_1", "sum_2")
    first = (files.groupBy(content.alias("content")).agg(F.min(F.struct("received_at", "source_file")).alias("first"))
             .select("content", F.col("first.source_file").alias("first_file")))
    rejects = None
    for name in csv_feed.FILE_PREFIX:
        part = csv_feed.rejects_per_file(csv_feed.classify(feed, name))
        rejects = part if rejects is None else rejects.unionByName(part)
    out = files.withColumn("content", content).join(first, "content").join(rejects, "source_file", "left")
    rejected = F.coalesce("rejects", F.lit(0))
    return out.select("source_file", "table_name", "received_at", "lines_read",
                      (F.col("lines_read") - rejected).alias("rows_accepted"), rejected.alias("rows_rejected"),
                      (rejected > max_errors).alias("over_limit"),
                      F.when(F.col("first_file") != F.col("source_file"), F.col("first_file")).alias("copy_of"))


# ---------------------------------------------------------------------------
# The same questions in DuckDB SQL.

_ARRIVALS = "SELECT source_file, MIN(received_at) AS arrived FROM load_lines GROUP BY source_file"

SALES_INCREMENTAL_MERGE_SQL = f"""
WITH new AS ({warehouse.CSV_LOAD_SALES_SQL}), arrivals AS ({_ARRIVALS}),
valid AS (
    SELECT DISTINCT order_number, source_file FROM new JOIN arrivals USING (source_file)
    WHERE order_number IS NOT NULL
    QUALIFY DENSE_RANK() OVER (PARTITION BY order_number ORDER BY arrived DESC, source_file DESC) = 1
)
SELECT * FROM fact_sales WHERE order_number IS NULL OR order_number NOT IN (SELECT order_number FROM valid)
UNION ALL
SELECT new.* EXCLUDE (source_file, line_number) FROM new SEMI JOIN valid USING (order_number, source_file)
"""

CUSTOMER_HISTORY_MERGE_SQL = f"""
WITH arrivals AS ({_ARRIVALS}), records AS (
    SELECT *, NULL::TIMESTAMP AS valid_from, NULL AS source_file, NULL AS line_number,
           ROW_NUMBER() OVER (ORDER BY create_date NULLS FIRST, {", ".join(
               f"{f.name} DESC NULLS LAST" for f in schemas.CUSTOMERS.fields)}) AS given
    FROM dim_customers
    UNION ALL
    SELECT new.* EXCLUDE (source_file, line_number), arrived, source_file, line_number, NULL
    FROM ({warehouse.CSV_LOAD_CUSTOMERS_SQL}) new JOIN arrivals USING (source_file)
), placed AS (
    SELECT *, ROW_NUMBER() OVER w AS place,
           {" AND ".join(f"{f.name} IS NOT DISTINCT FROM LAG({f.name}) OVER w" for f in schemas.CUSTOMERS.fields)}
               AND ROW_NUMBER() OVER w > 1 AS same
    FROM records WHERE customer_key IS NOT NULL
    WINDOW w AS (PARTITION BY customer_key ORDER BY given NULLS LAST, valid_from, source_file, line_number)
)
SELECT {", ".join(f.name for f in schemas.CUSTOMERS.fields)}, CAST(ROW_NUMBER() OVER v AS INTEGER) AS version, valid_from,
       LEAD(valid_from) OVER v AS valid_to, LEAD(place) OVER v IS NULL AS is_current
FROM placed WHERE NOT same WINDOW v AS (PARTITION BY customer_key ORDER BY place)
"""

FEED_DELIVERY_AUDIT_SQL = f"""
WITH files AS (
    SELECT source_file, regexp_extract(source_file, '^(dim_customers|dim_products|fact_sales)_', 1) AS table_name,
           MIN(received_at) AS received_at, COUNT(*) FILTER (WHERE line_number <> 1) AS lines_read,
           LIST({{'n': line_number, 'line': line}} ORDER BY line_number) AS content
    FROM load_lines WHERE regexp_matches(source_file, '^(dim_customers|dim_products|fact_sales)_') GROUP BY source_file
), rejects AS (SELECT source_file, COUNT(*) AS rejected FROM ({warehouse.LOAD_REJECTS_SQL}) GROUP BY source_file)
SELECT source_file, table_name, received_at, lines_read, lines_read - COALESCE(rejected, 0) AS rows_accepted,
       COALESCE(rejected, 0) AS rows_rejected, COALESCE(rejected, 0) > 10 AS over_limit,
       NULLIF(FIRST_VALUE(source_file) OVER (PARTITION BY table_name, content ORDER BY received_at, source_file),
              source_file) AS copy_of
FROM files LEFT JOIN rejects USING (source_file)
"""

WAREHOUSE_GUARDED_RELOAD_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, failed AS failed_files, files > 0 AND failed = 0 AS replaced, given AS rows_before,
       CASE WHEN files > 0 AND failed = 0 THEN loaded ELSE given END AS rows_after
FROM (SELECT COUNT(*) AS given FROM {t}), (SELECT COUNT(*) AS loaded FROM ({load})),
     (SELECT COUNT(DISTINCT source_file) AS files FROM load_lines WHERE starts_with(source_file, '{t}_')),
     (SELECT COUNT(*) AS failed FROM (SELECT source_file FROM ({warehouse.LOAD_REJECTS_SQL}) WHERE table_name = '{t}'
                                      GROUP BY source_file HAVING COUNT(*) > 10))"""
    for t, load in (("dim_customers", warehouse.CSV_LOAD_CUSTOMERS_SQL), ("dim_products", warehouse.CSV_LOAD_PRODUCTS_SQL),
                    ("fact_sales", warehouse.CSV_LOAD_SALES_SQL)))


def _merged_members_sql(table: str, key: str, load: str) -> str:
    return f"""
    SELECT * FROM {table} WHERE {key} IS NULL OR {key} NOT IN (SELECT {key} FROM ({load}) WHERE {key} IS NOT NULL)
    UNION ALL
    SELECT new.* EXCLUDE (source_file, line_number) FROM ({load}) new JOIN ({_ARRIVALS}) USING (source_file)
    WHERE {key} IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY {key} ORDER BY arrived DESC, source_file DESC, line_number DESC) = 1"""


_MERGED = {"fact": "merged_sales", "customers": "merged_customers", "products": "merged_products"}

WAREHOUSE_DELIVERY_RUN_SQL = f"""
WITH merged_sales AS ({SALES_INCREMENTAL_MERGE_SQL}),
merged_customers AS ({_merged_members_sql("dim_customers", "customer_key", warehouse.CSV_LOAD_CUSTOMERS_SQL)}),
merged_products AS ({_merged_members_sql("dim_products", "product_key", warehouse.CSV_LOAD_PRODUCTS_SQL)})
SELECT 'dim_customers' AS object_name, (SELECT COUNT(*) FROM dim_customers) AS rows_before, COUNT(*) AS rows_after,
       NULL::BIGINT AS total_sales FROM merged_customers
UNION ALL SELECT 'dim_products', (SELECT COUNT(*) FROM dim_products), COUNT(*), NULL FROM merged_products
UNION ALL SELECT 'fact_sales', (SELECT COUNT(*) FROM fact_sales), COUNT(*), SUM(sales_amount) FROM merged_sales
UNION ALL SELECT 'report_customers', (SELECT COUNT(*) FROM ({part_to_whole.REPORT_CUSTOMERS_SQL})), COUNT(*),
                 SUM(total_sales) FROM ({part_to_whole.customer_report_sql("duckdb", _MERGED)})
UNION ALL SELECT 'report_products', (SELECT COUNT(*) FROM ({part_to_whole.REPORT_PRODUCTS_SQL})), COUNT(*),
                 SUM(total_sales) FROM ({part_to_whole.product_report_sql("duckdb", _MERGED)})
"""
