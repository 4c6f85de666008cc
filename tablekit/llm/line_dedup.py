"""Removal of lines that repeat across documents, with an index that grows batch by batch.

A line's key is the line without outer ASCII white space and with A-Z in lower
case. All keys are kept as 128-bit hashes in sorted runs, each with the number of
documents that hold it and the largest of their ids. A new batch adds a run of its own; once
``fanout`` runs of one size stand side by side, they are merged into one. So each key
is rewritten only a few times however many batches arrive. The runs then tell which
lines are common, and which document keeps each of them.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.storage import saved
from tablekit.sources.catalog import folder_names, fresh_path, path_exists, read_table


def _key(line: bytes, min_chars: int) -> bytes | None:
    key = line.strip().lower()  # bytes methods: ASCII white space and letters only
    if len(key) < min_chars or len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def line_keys(min_chars: int):
    """Column function: the distinct keys of a text's lines of at least ``min_chars`` characters."""

    @F.pandas_udf("array<binary>")
    def keys(texts: pd.Series) -> pd.Series:
        def of(text):
            found = {_key(line, min_chars) for line in (text or "").encode().split(b"\n")}
            return list(found - {None})

        return texts.map(of)

    return keys


class LineRuns:
    """Sorted runs of ``(key, n, doc_id)`` in a folder: how many documents hold a line, and the largest id of them.

    A run is named for the batches it covers, and counts once it is complete. A
    merged run takes the place of those within its range, so a stop at any point
    neither loses nor repeats a batch, and a later session opens the same folder and goes on.
    """

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 4):
        self.spark, self.folder, self.fanout = spark, folder, fanout

    def ranges(self) -> list[tuple[int, int]]:
        """First and last batch of each run in force."""
        names = [n for n in folder_names(self.spark, self.folder) if path_exists(self.spark, f"{self.folder}/{n}/_SUCCESS")]
        found = [tuple(map(int, n.removeprefix("batches-").split("-"))) for n in names]
        return sorted((a, b) for a, b in found if not any(c <= a and b <= d and (a, b) != (c, d) for c, d in found))

    def _path(self, first: int, last: int) -> str:
        return f"{self.folder}/batches-{first:08d}-{last:08d}"

    def read(self, ranges: list[tuple[int, int]] | None = None) -> DataFrame | None:
        """Every key with its ``n`` and ``doc_id`` over all batches, or None before the first."""
        paths = [self._path(*r) for r in ranges or self.ranges()]
        return self.spark.read.parquet(*paths).groupBy("key").agg(F.sum("n").alias("n"), F.max("doc_id").alias("doc_id")) if paths else None

    def add(self, lines: DataFrame) -> None:
        """Add a batch with one row for each document (``doc_id``) and each ``key`` in it."""
        taken = [int(n.rsplit("-", 1)[1]) for n in folder_names(self.spark, self.folder)]  # those cut short included
        number = max(taken, default=-1) + 1
        batch = lines.groupBy("key").agg(F.count("*").alias("n"), F.max("doc_id").alias("doc_id"))
        batch.sortWithinPartitions("key").write.parquet(self._path(number, number))
        level = 1
        while True:
            last = self.ranges()[-self.fanout :]
            if len(last) < self.fanout or any(self._level(r) != level for r in last):
                return
            merged = self._path(last[0][0], last[-1][1])
            if folder_names(self.spark, merged):
                return  # a merge that was cut short; the runs stay as they are until the next one
            self.read(last).sortWithinPartitions("key").write.parquet(merged)
            level *= self.fanout

    def _level(self, covered: tuple[int, int]) -> int:
        """How many batches fit in a run of this size: a power of ``fanout``."""
        level = 1
        while level * self.fanout <= covered[1] - covered[0] + 1:
            level *= self.fanout
        return level


def lines_to_drop(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4) -> DataFrame:
    """``doc_id`` and the array ``keys`` of the lines it loses.

    A key found in ``min_docs`` documents stays only in the largest ``doc_id``
    holding it. A row counts as one document, also if its id
    repeats; rows that tie for the largest id all keep the line. Rows without
    an id count towards ``min_docs`` and lose no line. Ids may be of any type that has an order.
    """
    spark = docs.sparkSession
    held = saved(docs.select("doc_id", F.explode(line_keys(min_chars)("text")).alias("key")), "line-keys")
    runs = LineRuns(spark, fresh_path(spark, "line-runs"))
    for k in range(batches):
        runs.add(held.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == k))
    # saved first, so that the join may split the rows of a very common line over several tasks
    common = saved(runs.read().filter(F.col("n") >= min_docs).select("key", F.col("doc_id").alias("last")), "common-lines")
    lost = held.join(common, "key").filter("doc_id != last")
    return lost.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def without_lines(min_chars: int):
    """Column function of (text, keys): the text without lines of those keys, and line counts."""

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def cut(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        out = []
        for text, keys in zip(texts, dropped):
            lines = (text or "").encode().split(b"\n")
            if keys is None or not len(keys):
                out.append((text or "", len(lines), 0))
                continue
            gone = {bytes(k) for k in keys}
            kept = [x for x in lines if _key(x, min_chars) not in gone]
            out.append((b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    return cut


def drop_common_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``row`` (all columns of ``docs`` as a struct) and ``cut`` (new text, n_lines, n_dropped).

    A null text reads as one empty line. Texts cross one shuffle, on ``doc_id``.
    """
    lost = lines_to_drop(docs, min_chars, min_docs)
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"))
    joined = rows.join(lost.withColumnRenamed("doc_id", "id"), "id", "left")
    return joined.select("row", without_lines(min_chars)("row.text", "keys").alias("cut"))


def deduplicated(docs: DataFrame) -> DataFrame:
    """``docs`` with the shortened text in place of the old one (and ``n_chars``, where there is one)."""
    new = {"text": F.col("cut.text"), "n_chars": F.length("cut.text").cast("long")}
    cut = drop_common_lines(docs)
    return cut.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped, and the SHA-256 of what is left."""
    return drop_common_lines(read_table(spark, base_dir, "documents")).select(
        "row.doc_id", "cut.n_lines", "cut.n_dropped", F.sha2("cut.text", 256).alias("kept_sha256"))
