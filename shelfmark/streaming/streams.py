"""Streaming jobs over landed volume files and stored result pages.

Each job reads its source with Structured Streaming, keeps its progress in a
checkpoint folder (so a restart re-reads nothing twice and loses nothing),
and writes its result to a table the caller names.  ``run`` drives a job
until every file present has been processed (``availableNow``); a service
would start the same queries with a processing-time trigger instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.operators.normalize import flatten
from shelfmark.operators.reject import accepted, reject_reason, rejected
from shelfmark.operators.upsert import fold_landed, merge_folded
from shelfmark.schema import OFFSET_LIMIT, RESULT_PAGES_SCHEMA, VOLUMES_SCHEMA
from shelfmark.session import join_path, read_if_present
from shelfmark.sources.catalog import catalog_scan
from shelfmark.sources.pages import PAGE_KEYS, kept_ids, page_ids


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder, a file or a glob)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path.rstrip("/") + "*")


def run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- hourly page counts
def page_status_by_hour(spark: SparkSession, pages_path: str, out: str, state: str) -> DataFrame:
    """Hourly (UTC) counts of distinct fetched pages per status; late pages are never dropped.

    Copies are removed by page key; the counts are a complete-mode aggregate
    whose whole (small) result replaces the output table each micro-batch.
    """
    pages = read_stream(spark, pages_path, RESULT_PAGES_SCHEMA).dropDuplicates(PAGE_KEYS)
    hour = F.timestamp_micros(F.floor(F.unix_micros("fetched_at") / 3_600_000_000) * 3_600_000_000)
    counts = pages.groupBy(hour.alias("window_start"), "status").agg(F.count(F.lit(1)).alias("pages"))

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    q = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", state)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    run(q)
    return spark.read.schema("window_start timestamp, status int, pages bigint").parquet(out)


# ---------------------------------------------------------------- latest fetch per term
def stream_latest_term_fetch(spark: SparkSession, pages_path: str, out: str, state: str) -> DataFrame:
    """Per search term, the latest fetched page (ties: larger page_id, then larger offset)."""
    pages = read_stream(spark, pages_path, RESULT_PAGES_SCHEMA)
    order = F.struct("fetched_at", "page_id", "start_index")
    latest = pages.groupBy("search_key").agg(
        F.max_by(F.struct("fetched_at", "batch_id", "start_index", "status"), order).alias("r")
    )
    shaped = latest.select(
        "search_key",
        F.col("r.fetched_at").alias("last_fetched_at"),
        F.col("r.batch_id").alias("batch_id"),
        F.col("r.start_index").alias("start_index"),
        F.col("r.status").alias("status"),
    )

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    q = (
        shaped.writeStream.outputMode("complete")
        .option("checkpointLocation", state)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    run(q)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- kept items as pages arrive
def stream_page_items(
    spark: SparkSession, pages_path: str, out: str, state: str, offset_limit: int = OFFSET_LIMIT
) -> DataFrame:
    """Kept items of result pages by the stop rules, however late or out of order the pages arrive.

    Each page's outcome and item ids are stored as it arrives.  The stop rules
    then run over all stored pages, so a page that arrives after a restart still
    counts, and can lengthen or end its term's walk.
    """
    pages = page_ids(read_stream(spark, pages_path, RESULT_PAGES_SCHEMA)).select(*PAGE_KEYS, "max_results", "kind", "items")
    q = (
        pages.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", state)
        .trigger(availableNow=True)
        .start()
    )
    run(q)
    return kept_ids(spark.read.schema(pages.schema).parquet(out), offset_limit)


# ---------------------------------------------------------------- catalog upsert as files land
def _latest_snapshot(spark: SparkSession, folder: str, before: int | None = None) -> str | None:
    """The snapshot of the latest micro-batch, or of the latest one before ``before``."""
    marks = read_if_present(spark, join_path(folder, "progress", "*"), "epoch bigint, snapshot string")
    if marks is None:
        return None
    if before is not None:
        marks = marks.filter(F.col("epoch") < before)
    return marks.agg(F.max_by("snapshot", "epoch")).first()[0]


def stream_volume_upsert(
    spark: SparkSession, books: DataFrame, volumes_path: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Upsert landed volume files into the catalog as they arrive, surviving restarts.

    Two queries share the source.  One appends refused rows to the
    quarantine table.  The other keeps, per id, the first accepted row and the
    last row's updated columns in its aggregation state (``min_by``/``max_by``
    on arrival order, so a late row of an earlier load still counts as
    earlier); each micro-batch the ids it changed are folded into a new
    catalog snapshot, written whole before a progress marker names it.
    """
    flat = flatten(read_stream(spark, volumes_path, VOLUMES_SCHEMA, files_per_batch))
    tagged = flat.withColumn("reason", reject_reason(F.col("bad_identifier")))
    quarantine = (
        rejected(tagged)
        .writeStream.format("parquet")
        .option("path", join_path(folder, "quarantine"))
        .option("checkpointLocation", join_path(folder, "state", "quarantine"))
        .trigger(availableNow=True)
        .start()
    )
    folded = fold_landed(accepted(tagged))

    def merge(batch: DataFrame, epoch: int) -> None:
        # A micro-batch that a stop cut short runs again: from the snapshot before it, into new folders.
        attempt = f"{epoch:08d}-{uuid.uuid4().hex}"
        prev_path = _latest_snapshot(spark, folder, before=epoch)
        prev = catalog_scan(spark, prev_path) if prev_path else books
        batch = batch.persist()
        changed = batch.select(F.col("_vid").alias("book_id"))
        fresh = merge_folded(books.join(changed, "book_id", "left_semi"), batch)
        snap = join_path(folder, "snapshots", attempt)
        prev.join(changed, "book_id", "left_anti").unionByName(fresh).write.parquet(snap)
        marker = spark.createDataFrame([(epoch, snap)], "epoch bigint, snapshot string").coalesce(1)
        marker.write.parquet(join_path(folder, "progress", attempt))
        batch.unpersist()

    upserts = (
        folded.writeStream.outputMode("update")
        .option("checkpointLocation", join_path(folder, "state", "catalog"))
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    run(quarantine)
    run(upserts)
    latest = _latest_snapshot(spark, folder)
    return catalog_scan(spark, latest) if latest else books


PAGE_STATUS_BY_HOUR_SQL = """
SELECT make_timestamptz(epoch_us(fetched_at) // 3600000000 * 3600000000) AS window_start, status,
       count(*) AS pages
FROM (SELECT DISTINCT ON (batch_id, search_key, start_index) * FROM result_pages)
GROUP BY 1, 2
"""

STREAM_LATEST_TERM_FETCH_SQL = """
SELECT search_key, fetched_at AS last_fetched_at, batch_id, start_index, status
FROM result_pages
QUALIFY row_number() OVER (PARTITION BY search_key ORDER BY fetched_at DESC, page_id DESC, start_index DESC) = 1
"""
