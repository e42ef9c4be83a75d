"""Continuous ingest of the CSV feed into the warehouse's sales table.

New feed files (rows of ``source_file``, ``line_number``, ``received_at``,
``line``) are picked up from a landing folder in arrival order.  Each
micro-batch is split and validated with the same rules as the batch loader:
accepted order lines are appended to the catalog's ``fact_sales`` and rejected
lines to its quarantine.  Progress is kept in the checkpoint, so a stopped
stream resumes with the next unseen file, and a replayed batch replaces its own
rows in both tables instead of adding a second copy.  Nothing is dropped as
late: there is no watermark.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starlens import schemas
from starlens.plans import warehouse
from starlens.sources import csv_feed

# What the files of a batch hold; the table shows the columns of an order line.
INGESTED = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("line_number", T.LongType()),
                         *schemas.SALES.fields])
REJECTS_SCHEMA = "source_file string, line_number long, table_name string, line string, reason string, bad_column string"


def read_feed_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of feed rows from the Parquet files arriving in ``landing``."""
    reader = spark.readStream.schema(schemas.FEED)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def batch_name(checkpoint: str, epoch_id: int | str) -> str:
    """Folder of a stream's batch: the same after a restart, another for every other stream."""
    return f"stream-{sha256(checkpoint.encode()).hexdigest()[:16]}-{epoch_id}"


def start_sales_ingest(feed: DataFrame, checkpoint: str, db: str = "gold",
                       quarantine_db: str = warehouse.QUARANTINE_DB, available_now: bool = True,
                       query_name: str | None = None) -> StreamingQuery:
    """Start appending validated sales lines from the feed stream to ``<db>.fact_sales``.

    Tables that do not exist are created.  With ``available_now`` the query
    processes what has arrived and stops; otherwise it keeps running and picks up
    files as they land.
    """
    spark = feed.sparkSession
    fact, rejects = f"{db}.fact_sales", warehouse.quarantine_table("fact_sales", quarantine_db)
    for table, schema in ((fact, schemas.SALES), (rejects, REJECTS_SCHEMA)):
        warehouse.ensure_database(spark, table.split(".")[0])
        if not spark.catalog.tableExists(table):
            warehouse.refresh_table(spark.createDataFrame([], schema), table)

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        name = batch_name(checkpoint, epoch_id)
        classified = csv_feed.classify(batch, "fact_sales").persist()
        try:
            warehouse.append_batch(csv_feed.accepted(classified, "fact_sales"), fact, name)
            warehouse.append_batch(csv_feed.rejected(classified, "fact_sales"), rejects, name)
        finally:
            classified.unpersist()

    writer = feed.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, checkpoint: str, db: str = "gold") -> DataFrame:
    """The order lines that the stream of ``checkpoint`` has added to the table, with their file and line number."""
    folder = warehouse.table_folder(spark, f"{db}.fact_sales")
    try:
        return spark.read.schema(INGESTED).parquet(f"{folder}/{batch_name(checkpoint, '*')}")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], INGESTED)
