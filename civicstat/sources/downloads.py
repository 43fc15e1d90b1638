"""Download many resources politely, and never the same one twice.

Every request leaves a file of its own in the ledger as soon as it ends: what
was asked, the answer and its content. A run asks only for resources without a
successful request, so one that was stopped half-way goes on where it was. A
task that runs again after a lost executor finds its finished requests and
skips them. All resources of a host are one task's queue, which it works off
one request at a time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.sources.storage import open_folder, put_file
from civicstat.streaming.refresh import path_exists

# (url) -> HTTP status, error and content; an exception counts as an error without a status.
Fetcher = Callable[[str], tuple[int | None, str | None, bytes | None]]

LEDGER = "resource_id string, url string, request long, requested_at timestamp, http_status int, error string, content binary"
ANSWER = pa.schema(
    [
        ("resource_id", pa.string()), ("url", pa.string()), ("request", pa.int64()), ("requested_at", pa.timestamp("us", "UTC")),
        ("http_status", pa.int32()), ("error", pa.string()), ("content", pa.binary()),
    ]
)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Every request made so far, with its answer."""
    if not path_exists(spark, ledger):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(ledger)


def fetch_pending(resources: DataFrame, fetcher: Fetcher, ledger: str) -> int:
    """Ask once for every resource (resource_id, url) that was not fetched yet; returns the number of requests.

    A request succeeds with HTTP status 200. Whatever else happens to one, the
    others go on, and the next run asks again. Rows that repeat a resource_id
    count once.
    """
    spark = resources.sparkSession
    before = read_ledger(spark, ledger).groupBy("resource_id").agg(
        F.count("*").alias("requests"), F.max(F.coalesce(F.col("http_status") == 200, F.lit(False))).alias("fetched")
    )
    pending = (
        resources.groupBy("resource_id").agg(F.min("url").alias("url")).dropna()
        .join(before, "resource_id", "left")
        .where("fetched is null or not fetched")
        .select("resource_id", "url", (F.coalesce("requests", F.lit(0)) + 1).alias("request"))
    )

    def work_off(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = open_folder(ledger)
        made = 0
        for batch in batches:
            for row in batch.to_pylist():
                file = f"{folder}/{sha256(row['resource_id'].encode()).hexdigest()}-{row['request']}.parquet"
                if system.get_file_info(file).type != fs.FileType.NotFound:
                    continue  # answered before this task was started again
                asked = dt.datetime.now(dt.timezone.utc)
                try:
                    status, error, content = fetcher(row["url"])
                except Exception as problem:
                    status, error, content = None, f"{type(problem).__name__}: {problem}", None
                answer = {**row, "requested_at": asked, "http_status": status, "error": error, "content": content}
                sink = pa.BufferOutputStream()
                pq.write_table(pa.Table.from_pylist([answer], ANSWER), sink)
                put_file(system, file, sink.getvalue())
                made += 1
        yield pa.RecordBatch.from_arrays([pa.array([made], pa.int64())], names=["made"])

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\s*[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    queues = pending.repartition(host).select("resource_id", "url", "request")
    return queues.mapInArrow(work_off, "made long").agg(F.coalesce(F.sum("made"), F.lit(0))).first()[0]


def fetch_outcomes(resources: DataFrame, ledger: str) -> DataFrame:
    """Per resource: whether it was fetched, its number of requests, the last status and the bytes stored."""
    good = F.coalesce(F.col("http_status") == 200, F.lit(False))
    made = read_ledger(resources.sparkSession, ledger).groupBy("resource_id").agg(
        F.max(good).alias("fetched"),
        F.count("*").alias("requests"),
        F.max_by("http_status", "request").alias("http_status"),
        F.max(F.when(good, F.octet_length("content"))).cast("long").alias("bytes"),
    )
    return resources.select("resource_id").distinct().join(made, "resource_id", "left").select(
        "resource_id",
        F.coalesce("fetched", F.lit(False)).alias("fetched"),
        F.coalesce("requests", F.lit(0).cast("long")).alias("requests"),
        "http_status",
        F.coalesce("bytes", F.lit(0).cast("long")).alias("bytes"),
    )
