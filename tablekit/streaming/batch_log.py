"""What a stream has stored so far: one folder per batch, folded into snapshots from time to time.

A batch writes its ``parts`` one after the other to ``<part>/batch=<id>`` and
counts once the last of them is complete, so readers never see half a batch. A
snapshot under ``snapshots/upto=<id>`` holds everything up to a batch. Its
marker under ``snapshot_index/upto=<id>`` is written last, so only complete
snapshots are used. Reads take the newest one and the batch folders after it,
each by its path, and don't grow with the age of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.sources.catalog import folder_names, path_exists, remove_written


class BatchLog:
    """The log under ``root``; ``parts`` are named in the order in which a batch writes them."""

    def __init__(self, spark: SparkSession, root: str, parts: tuple[str, ...]):
        self.spark, self.root, self.parts = spark, root, parts

    def folder(self, part: str, batch_id: int) -> str:
        return f"{self.root}/{part}/batch={batch_id}"

    def newest_snapshot(self, before: int | None = None) -> int | None:
        """The largest batch id < ``before`` with a complete snapshot, from the names of the markers."""
        marked = [int(name.removeprefix("upto=")) for name in folder_names(self.spark, f"{self.root}/snapshot_index")
                  if name.startswith("upto=")]
        return max((k for k in marked if before is None or k < before), default=None)

    def is_complete(self, batch_id: int) -> bool:
        return path_exists(self.spark, f"{self.folder(self.parts[-1], batch_id)}/_SUCCESS")

    def holds(self, batch_id: int) -> bool:
        """Whether the batch is stored already, by itself or in a snapshot."""
        folded = self.newest_snapshot()
        return (folded is not None and folded >= batch_id) or self.is_complete(batch_id)

    def last_batch(self) -> int | None:
        """The newest complete batch, folded or not; None before the first."""
        batch_id = self.newest_snapshot()
        following = 0 if batch_id is None else batch_id + 1
        while self.is_complete(following):
            batch_id, following = following, following + 1
        return batch_id

    def read(self, part: str, before: int | None = None) -> DataFrame | None:
        """Stored ``part`` as of batches < ``before``; None if there are none.

        Batch ids follow one another, so the folders are found by name, and
        those that the snapshot covers are never listed.
        """
        upto = self.newest_snapshot(before)
        folders = [] if upto is None else [self.snapshot_folder(part, upto)]
        batch_id = 0 if upto is None else upto + 1
        while (before is None or batch_id < before) and self.is_complete(batch_id):
            folders.append(self.folder(part, batch_id))
            batch_id += 1
        return self.spark.read.parquet(*folders) if folders else None

    def snapshot_folder(self, part: str, batch_id: int) -> str:
        return f"{self.root}/snapshots/upto={batch_id}/{part}"

    def write_snapshot(self, batch_id: int, contents: dict[str, DataFrame]) -> None:
        """Store ``contents``, one DataFrame per part, as everything up to ``batch_id``; then mark it complete."""
        for part, rows in contents.items():
            rows.write.mode("overwrite").parquet(self.snapshot_folder(part, batch_id))
        self.spark.range(1).select(F.lit(True).alias("complete")).write.mode("overwrite").parquet(
            f"{self.root}/snapshot_index/upto={batch_id}"
        )


class WrittenFolders:
    """The batches and snapshots that one run of a stream has written, which it may remove."""

    def __init__(self):
        self.batches: set[int] = set()
        self.snapshots: set[int] = set()

    def remove_folded(self, log: BatchLog) -> None:
        """Remove batches that the newest complete snapshot holds, and all snapshots before the one preceding it."""
        upto = log.newest_snapshot()
        if upto is None:
            return
        for batch_id in sorted(k for k in self.batches if k <= upto):
            for part in reversed(log.parts):
                remove_written(log.spark, log.folder(part, batch_id))
            self.batches.remove(batch_id)
        for old in sorted(k for k in self.snapshots if k < upto)[:-1]:
            for folder in ("snapshot_index", "snapshots"):  # unmarked first, so that it is never read half removed
                remove_written(log.spark, f"{log.root}/{folder}/upto={old}")
            self.snapshots.remove(old)
