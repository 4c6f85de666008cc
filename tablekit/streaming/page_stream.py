"""Streaming indicator ETL: fetched pages arrive as a stream; a cleaned table is kept current.

Each micro-batch (``foreachBatch``) does, as ordinary batch Spark jobs:

1. keep per URL the newest good fetch (status 200, newest ``fetched_at`` then
   largest ``page_id``) within the batch;
2. drop fetches that are not newer than the version already stored for their
   URL (an anti-join against the small ``versions`` log: three columns per
   page), so an old fetch arriving late changes nothing;
3. parse, clean and enrich only the surviving pages, exactly as the batch job
   does, and write them with their version row.

Both writes go to ``.../batch=<id>`` folders, the rows first and the versions
last. A batch counts once its versions are complete, so readers never see half of one.
The stream's checkpoint fixes the input of every batch id before it runs, so a batch
replayed after a crash or a lost executor writes the same rows again, or is left
alone if it was complete: a restart neither loses nor repeats rows.

The current table is a view: per URL, the rows of its newest stored version.
A newer fetch of a URL replaces that URL's rows even when the new page yields
no rows (the version row records it).

So that reads do not grow with the whole history of the stream, every
``snapshot_every``-th batch also writes a snapshot under
``snapshots/upto=<id>``: the newest version per URL and only its rows, as of
that batch. A marker under ``snapshot_index/upto=<id>`` is written last, so
only complete snapshots are used. Reads take the newest complete snapshot
plus the batch folders after it, each by its path.
A replayed batch whose snapshot is already marked leaves it alone; one whose
snapshot was cut short writes it again from the same input.

With ``remove_folded``, the batch folders that a complete snapshot holds are
removed, and so are all older snapshots but one. Only folders written since the
stream was started go; those of an earlier run are no longer read, and whoever runs the stream may delete them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablekit.plans import indicators as I
from tablekit.sources.catalog import fresh_path, parquet_stream, path_exists, read_table, stream_location
from tablekit.sources.region_lookup import region_lookup
from tablekit.streaming.batch_log import BatchLog, WrittenFolders

VERSION_COLUMNS = ["url", "page_id", "fetched_at"]
SNAPSHOT_EVERY = 16
ROW_SCHEMA = "release STRING, page_id BIGINT, Country STRING, GDP DOUBLE, Year BIGINT, Region STRING"


def _page_log(spark: SparkSession, root: str) -> BatchLog:
    return BatchLog(spark, root, ("rows", "versions"))


def _newest_good_versions(batch: DataFrame) -> DataFrame:
    """Per URL in the batch, ``url, page_id, fetched_at`` of its newest good fetch (no HTML)."""
    good = batch.where(F.col("http_status") == 200)
    order = F.struct("fetched_at", "page_id")
    best = good.groupBy("url").agg(F.max_by(F.struct("page_id", "fetched_at"), order).alias("v"))
    return best.select("url", "v.page_id", "v.fetched_at")


def _newest_versions(versions: DataFrame) -> DataFrame:
    """Per URL, ``url, page_id, fetched_at`` of its newest stored version."""
    best = versions.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("best"))
    return best.select("url", "best.page_id", "best.fetched_at")


def _newer_than_stored(candidates: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Candidates whose (fetched_at, page_id) beats the newest stored version of their URL."""
    if stored is None:
        return candidates
    best = stored.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("best"))
    cand_key = F.struct(F.col("c.fetched_at"), F.col("c.page_id"))
    return candidates.alias("c").join(
        best.alias("b"), (F.col("c.url") == F.col("b.url")) & (F.col("b.best") >= cand_key), "left_anti"
    )


def _state(spark: SparkSession, root: str, before: int | None = None) -> tuple[DataFrame, DataFrame] | None:
    """(newest version per URL, its rows) as of batches < ``before``; None before any batch."""
    log = _page_log(spark, root)
    versions, rows = log.read("versions", before), log.read("rows", before)
    if versions is None or rows is None:
        return None
    winners = _newest_versions(versions)
    return winners, rows.join(winners.select("page_id"), "page_id", "left_semi").select(*I.CLEAN_COLUMNS)


def process_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    root: str,
    lookup: DataFrame,
    snapshot_every: int = SNAPSHOT_EVERY,
    written: WrittenFolders | None = None,
) -> None:
    """Upsert one micro-batch of page fetches into the stored log under ``root``.

    The version choice reads only fetch metadata; the HTML is parsed where
    the batch is read and only the rows of new versions are kept. Every
    ``snapshot_every``-th batch also folds the log into a snapshot; with
    ``written``, the folders that it replaces are then removed.
    """
    log = _page_log(spark, root)
    if not log.holds(batch_id):
        stored = log.read("versions", before=batch_id)
        newer = _newer_than_stored(_newest_good_versions(batch), stored).persist()
        try:
            text = I.page_table_text(I.good_pages(batch)).join(newer.select("page_id"), "page_id", "left_semi")
            rows = I.enrich_with_region(I.clean_rows(text), lookup).select(*I.CLEAN_COLUMNS)
            rows.write.mode("overwrite").parquet(log.folder("rows", batch_id))
            newer.select(*VERSION_COLUMNS).write.mode("overwrite").parquet(log.folder("versions", batch_id))
        finally:
            newer.unpersist()
        if written is not None:
            written.batches.add(batch_id)
    if (batch_id + 1) % snapshot_every == 0:
        fold(spark, root, batch_id, written)


def fold(spark: SparkSession, root: str, batch_id: int, written: WrittenFolders | None = None) -> None:
    """Fold the log up to ``batch_id`` into a snapshot, then remove what ``written`` may remove."""
    log = _page_log(spark, root)
    newest = log.newest_snapshot()
    if newest is None or newest < batch_id:
        winners, rows = _state(spark, root, before=batch_id + 1)
        log.write_snapshot(batch_id, {"versions": winners, "rows": rows})
        if written is not None:
            written.snapshots.add(batch_id)
    if written is not None:
        written.remove_folded(log)


def start_ingest(
    spark: SparkSession,
    pages_dir: str,
    payloads: DataFrame,
    root: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    snapshot_every: int = SNAPSHOT_EVERY,
    written: WrittenFolders | None = None,
) -> StreamingQuery:
    """Start the stream over the Parquet files arriving in folder ``pages_dir``.

    ``file_glob`` keeps only matching file names (e.g. one table's file in a
    folder of several). ``root`` keeps the stream checkpoint, the region
    lookup and the stored log; starting again with the same ``root`` resumes
    from saved progress. ``snapshot_every`` sets how many batches pass
    between snapshots of the log. With ``written``, folders that a snapshot
    replaces are removed.
    """
    lookup_path = f"{root}/lookup"
    if not path_exists(spark, f"{lookup_path}/_SUCCESS"):  # absent, or cut short
        region_lookup(payloads).write.mode("overwrite").parquet(lookup_path)
    lookup = spark.read.parquet(lookup_path)

    stream = parquet_stream(spark, pages_dir, file_glob, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(spark, df, batch_id, root, lookup, snapshot_every, written)
    ).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_rows(spark: SparkSession, root: str) -> DataFrame:
    """The kept table: per URL, the rows of its newest stored version."""
    state = _state(spark, root)
    if state is None:
        return spark.createDataFrame([], ROW_SCHEMA)
    return state[1]


def last_batch(spark: SparkSession, root: str) -> int | None:
    """The newest complete batch, folded or not; None before the first."""
    return _page_log(spark, root).last_batch()


def newest_snapshot_pages(spark: SparkSession, root: str) -> DataFrame:
    """Per URL of the newest snapshot, the fetch it keeps and the number of its rows."""
    log = _page_log(spark, root)
    upto = log.newest_snapshot()
    if upto is None:
        return spark.createDataFrame([], "url STRING, page_id BIGINT, fetched_at TIMESTAMP, row_count BIGINT")
    versions, rows = (spark.read.parquet(log.snapshot_folder(part, upto)) for part in ("versions", "rows"))
    counts = rows.groupBy("page_id").agg(F.count("*").alias("row_count"))
    return versions.join(counts, "page_id", "left").select("url", "page_id", "fetched_at", F.coalesce("row_count", F.lit(0)).alias("row_count"))


def _stream_table(spark: SparkSession, base_dir: str, root: str, written: WrittenFolders | None = None) -> None:
    """Stream the whole page table through the ETL into ``root``."""
    payloads = read_table(spark, base_dir, "region_payloads")
    folder, file_glob = stream_location(spark, base_dir, "gdp_pages")
    query = start_ingest(spark, folder, payloads, root, file_glob=file_glob, written=written)
    query.awaitTermination()


def page_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the page table through the ETL until all of it is read; return the kept table."""
    root = fresh_path(spark, "page_stream")
    _stream_table(spark, base_dir, root)
    return current_rows(spark, root)


def page_stream_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the page table, keep its store small on the way, and return what the last snapshot keeps per URL."""
    root, written = fresh_path(spark, "page_stream"), WrittenFolders()
    _stream_table(spark, base_dir, root, written)
    last = last_batch(spark, root)
    if last is not None:
        fold(spark, root, last, written)
    return newest_snapshot_pages(spark, root)
