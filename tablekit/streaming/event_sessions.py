"""Sessions of each user, kept current while their events arrive as a stream.

In the order of time, an event belongs to the session of the same user's event
before it if it is at most ``gap`` later; otherwise it begins a new session.

- Events equal in every column count once, however far apart they arrive. Spark's
  streaming state remembers all events for this, in RocksDB on the executors'
  disks with its changes saved in the stream's checkpoint. It has no watermark, as no
  event is too late to count, so it grows with the number of different events.
- Each batch stores the sessions among its own events. Joined with the stored ones
  they give the sessions of all events so far, in whatever order these came: a late
  event extends a session, joins two or begins its own.
- Every ``snapshot_every``-th batch folds the stored sessions into one snapshot.
- After a stop, the stream replays its last batch from saved progress. A batch that
  was stored before is left alone, so no event is lost or counted twice.

Events without a user or a time are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablekit.sources.catalog import fresh_path, parquet_stream, stream_location
from tablekit.streaming.batch_log import BatchLog, WrittenFolders

GAP = "30 minutes"
SNAPSHOT_EVERY = 16
SESSION_SCHEMA = "user_id BIGINT, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, events BIGINT"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

EVENT_SESSIONS_SQL = """
WITH counted AS (
    SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), marked AS (
    SELECT event_id, user_id, ts,
           coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, TRUE) AS begins
    FROM counted
), numbered AS (
    SELECT user_id, ts, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY ts) AS number FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events
FROM numbered GROUP BY user_id, number
"""


def as_sessions(events: DataFrame) -> DataFrame:
    """Each event as a session of its own."""
    return events.select("user_id", F.col("ts").alias("session_start"), F.col("ts").alias("session_end"), F.lit(1).cast("bigint").alias("events"))


def merged(sessions: DataFrame, gap: str = GAP) -> DataFrame:
    """Sessions of the same user that lie at most ``gap`` apart or overlap, joined into one.

    Those that start in the same slice of time of length ``gap`` always belong
    together. They are added up first, before the shuffle where possible, so a
    user has at most one row for each slice afterwards, however many events.
    """
    together = F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("events").alias("events")
    slices = sessions.groupBy("user_id", F.window("session_start", gap).alias("slice")).agg(*together)
    in_time = Window.partitionBy("user_id").orderBy("session_start")
    last_end = F.max("session_end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("session_start") > last_end + F.expr(f"INTERVAL {gap}"), F.lit(True))
    numbered = slices.withColumn("begins", begins.cast("int")).withColumn(
        "number", F.sum("begins").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("user_id", "number").agg(*together).drop("number")


def _session_log(spark: SparkSession, root: str) -> BatchLog:
    return BatchLog(spark, root, ("sessions",))


def process_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    root: str,
    gap: str = GAP,
    snapshot_every: int = SNAPSHOT_EVERY,
    written: WrittenFolders | None = None,
) -> None:
    """Store the sessions among the events of one batch, none of which came before."""
    log = _session_log(spark, root)
    sessions = merged(as_sessions(batch), gap)
    if log.holds(batch_id):
        # Stored before a stop. The batch is still read once, as that saves which events have been seen.
        sessions.write.format("noop").mode("overwrite").save()
    else:
        sessions.write.mode("overwrite").parquet(log.folder("sessions", batch_id))
        if written is not None:
            written.batches.add(batch_id)
    if (batch_id + 1) % snapshot_every == 0:
        newest = log.newest_snapshot()
        if newest is None or newest < batch_id:
            log.write_snapshot(batch_id, {"sessions": merged(log.read("sessions", before=batch_id + 1), gap)})
            if written is not None:
                written.snapshots.add(batch_id)
        if written is not None:
            written.remove_folded(log)


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB; the session's own setting comes back afterwards."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def start_sessions(
    spark: SparkSession,
    events: DataFrame,
    root: str,
    gap: str = GAP,
    snapshot_every: int = SNAPSHOT_EVERY,
    available_now: bool = True,
    written: WrittenFolders | None = None,
) -> StreamingQuery:
    """Start keeping sessions of the stream ``events`` (``user_id``, ``ts`` and any other columns) under ``root``.

    Starting again with the same ``root`` and ``gap`` resumes from saved
    progress. The number of shuffle partitions at the first start stays with the
    stream, so set it for the events to come. With ``written``, folders that a
    snapshot replaces are removed.
    """
    different = events.where("user_id IS NOT NULL AND ts IS NOT NULL").dropDuplicates()
    writer = different.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(spark, df, batch_id, root, gap, snapshot_every, written)
    ).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with _state_on_disk(spark):
        return writer.start()


def current_sessions(spark: SparkSession, root: str, gap: str = GAP) -> DataFrame:
    """The sessions of all events stored so far."""
    stored = _session_log(spark, root).read("sessions")
    return spark.createDataFrame([], SESSION_SCHEMA) if stored is None else merged(stored, gap)


def event_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the table of events until all of it is read; return the sessions."""
    root = fresh_path(spark, "event_sessions")
    folder, file_glob = stream_location(spark, base_dir, "events")
    start_sessions(spark, parquet_stream(spark, folder, file_glob), root, written=WrittenFolders()).awaitTermination()
    return current_sessions(spark, root)
