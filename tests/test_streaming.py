"""Streaming jobs: results after a stop and a restart equal the batch answers."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starlens import schemas
from starlens.plans import  warehouse
from starlens.sources import read_feed, read_star
from starlens.streaming import  ingest
from tests.conftest import data_dir, diff, rows_of, same_multiset

AS_OF = dt.date(2027, 1, 15)


def _chunks(df, n, folder):
    """Write ``df`` as ``n`` Parquet files in row order; return their paths in order."""
    staged = os.path.join(folder, "staged")
    (df.withColumn("__pos", F.monotonically_increasing_id()).repartitionByRange(n, "__pos")
       .sortWithinPartitions("__pos").write.parquet(staged))
    return sorted(os.path.join(staged, f) for f in os.listdir(staged) if f.endswith(".parquet"))


def _arrive(paths, landing, first):
    for i, path in enumerate(paths):
        target = os.path.join(landing, f"{first + i:05d}.parquet")
        shutil.copy(path, target)
        os.utime(target, (1_000_000 + first + i,) * 2)


def _two_waves(files, landing, run):
    half = len(files) // 2
    _arrive(files[:half], landing, 0)
    run()
    _arrive(files[half:], landing, half)
    run()


def _wait(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def test_feed_ingest_matches_the_batch_load(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    feed = read_feed(spark, data_dir("sf0.001"))
    files = _chunks(feed.orderBy("received_at", "source_file", "line_number"), 4, base)
    warehouse.ensure_database(spark, "live")
    warehouse.refresh_table(read_star(spark, data_dir("odd")).sales, "live.fact_sales", schemas.SALES)
    before = spark.table("live.fact_sales").count()

    def run():
        stream = ingest.read_feed_stream(spark, landing, files_per_batch=1)
        _wait(ingest.start_sales_ingest(stream, f"{base}/cp", "live", "live_quarantine"))

    # The first run stops in the middle of a batch: its lines are stored, its rejects are not.
    append = warehouse.append_batch

    def stop(batch, table, name):
        if "rejects" in table:
            raise OSError("stopped")
        append(batch, table, name)

    _arrive(files[:1], landing, 0)
    monkeypatch.setattr(warehouse, "append_batch", stop)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.setattr(warehouse, "append_batch", append)
    _arrive(files[1:2], landing, 1)
    run()
    _arrive(files[2:], landing, 2)
    run()
    got = rows_of(ingest.read_ingested(spark, f"{base}/cp", "live"))
    expected = rows_of(warehouse.load_csv(feed, "fact_sales"))
    assert same_multiset(got, expected), diff(got, expected)
    spark.catalog.refreshTable("live.fact_sales")
    spark.catalog.refreshTable("live_quarantine.fact_sales_rejects")
    table = spark.table("live.fact_sales")
    assert table.count() == before + len(expected) and table.columns == [f.name for f in schemas.SALES.fields]
    got = rows_of(spark.table("live_quarantine.fact_sales_rejects"))
    expected = rows_of(warehouse.load_rejects(feed)["fact_sales"])
    assert same_multiset(got, expected), diff(got, expected)
