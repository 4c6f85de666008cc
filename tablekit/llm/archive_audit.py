"""Fixity audit of web archives: finds where two replicas of an archive differ.

Each replica's records are hashed, and hashes of ordered offset ranges are built
on them, up to one root for each archive. Only roots are compared in full; below
a mismatch, the audit descends level by level into the ranges that differ, and
reads record hashes in those alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.storage import saved


def _digest_of(parts: str):
    return F.sha2(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", parts))), lambda x: F.concat_ws(":", x["at"], x[parts])), ","), 256)


class MerkleTree:
    """Hashes of one replica: ``records`` and, per level, ``nodes`` of ``fanout`` nodes below each.

    ``records`` needs ``archive``, ``offset`` and ``record`` (text or binary). A
    node of level 0 covers ``range_bytes`` of offsets, so no node gathers more
    records than fit there. A null record hashes as an empty one; rows without
    an archive or offset can't be located and are left out. A repeated row
    counts, so it shows up as a difference.
    """

    def __init__(self, records: DataFrame, range_bytes: int, fanout: int):
        self.fanout = fanout
        self.records = saved(
            records.filter("archive IS NOT NULL AND offset IS NOT NULL").select(
                "archive", "offset", F.floor(F.col("offset") / range_bytes).cast("long").alias("node"),
                F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256).alias("digest")),
            "record-hashes")
        self.levels = [self._level(self.records.withColumnRenamed("offset", "at"))]

    def _level(self, below: DataFrame) -> DataFrame:
        return saved(below.groupBy("archive", "node").agg(_digest_of("digest").alias("digest")), "range-hashes")

    def height(self) -> int:
        """Levels above the lowest until every archive has a single node."""
        last, levels = self.levels[0].agg(F.max("node")).first()[0] or 0, 0
        while last > 0:
            last, levels = last // self.fanout, levels + 1
        return levels

    def grow(self, height: int) -> None:
        while len(self.levels) <= height:
            below = self.levels[-1].select("archive", F.col("node").alias("at"), F.floor(F.col("node") / self.fanout).alias("node"), "digest")
            self.levels.append(self._level(below))


def _differing(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose digest differs or that only one side has."""
    return a.withColumnRenamed("digest", "left_digest").join(b.withColumnRenamed("digest", "right_digest"), keys, "full").filter(
        ~F.col("left_digest").eqNullSafe(F.col("right_digest")))


def audit(left: DataFrame, right: DataFrame, range_bytes: int = 1 << 26, fanout: int = 16) -> DataFrame:
    """Every differing record: ``archive``, ``offset``, ``status`` and both digests.

    ``status`` is changed, missing (only ``left`` has it) or added (only
    ``right`` has it). A record that a replica holds several times is compared
    by all its digests. Equal replicas give no rows.
    """
    trees = [MerkleTree(x, range_bytes, fanout) for x in (left, right)]
    top = max(t.height() for t in trees)
    for tree in trees:
        tree.grow(top)
    suspects = None
    for level in range(top, -1, -1):
        sides = [t.levels[level] for t in trees]
        if suspects is not None:
            parent = F.floor(F.col("node") / fanout).alias("parent")
            sides = [s.select("*", parent).join(suspects, ["archive", "parent"], "left_semi").drop("parent") for s in sides]
        differing = _differing(*sides, ["archive", "node"])
        suspects = saved(differing.select("archive", F.col("node").alias("parent")), "differing-ranges")
    records = [
        t.records.join(suspects.withColumnRenamed("parent", "node"), ["archive", "node"], "left_semi")
        .groupBy("archive", "offset").agg(F.array_join(F.sort_array(F.collect_list("digest")), ",").alias("digest"))
        for t in trees
    ]
    status = F.when(F.col("right_digest").isNull(), "missing").when(F.col("left_digest").isNull(), "added").otherwise("changed")
    return _differing(*records, ["archive", "offset"]).select("archive", "offset", status.alias("status"), "left_digest", "right_digest")
