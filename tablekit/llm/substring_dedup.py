"""Removes long byte strings that occur more than once in a corpus.

All suffixes of a corpus don't fit one machine, so strings that could be equal
are first brought together. Every string of ``length`` bytes has an anchor: the
piece of ``PIECE`` bytes in it with the least hash. Equal strings have equal
anchors. Around each anchor lies a segment, all strings that share it; segments
of the same anchor are sorted together as a suffix array, and neighbours in it
with a common prefix of ``length`` bytes are repeats. Segments that have no other
of the same anchor are never looked at again, and equal segments are sorted once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.storage import saved
from tablekit.llm.suffix_array import repeated_starts
from tablekit.sources.catalog import read_table

LENGTH = 200
PIECE = 32
STEP = 1 << 22  # bytes of a text looked at together
SORTED_TOGETHER = 1 << 21  # bytes in one suffix array, unless a single anchor has more
MOST_KINDS = 20_000  # different segments of one anchor that one task sorts

#: A random odd multiplier and a random number for each byte, for the hash of a piece.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64)


class Segment(NamedTuple):
    anchor: int  # hash of the anchor's piece
    first: int  # first and last position of the strings that share it
    last: int
    kind: int  # hash of the segment's bytes


def _piece_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``PIECE`` bytes from each position on, doubling the span at each step."""
    out, span, base = _BYTES[data], 1, _BASE
    with np.errstate(over="ignore"):
        while span < PIECE:
            out = out[:-span] * base + out[span:]
            out ^= out >> np.uint64(29)
            span, base = 2 * span, base * base
    return out * _BASE


def segments(text: bytes, length: int = LENGTH) -> Iterator[Segment]:
    """The segments of a text in order; they cover each start of ``length`` bytes once."""
    places = np.uint64((1 << 24) - 1)
    for begin in range(0, len(text) - length + 1, STEP):
        part = text[begin : begin + STEP + length - 1]
        hashes = _piece_hashes(np.frombuffer(part, np.uint8))
        least = hashes & ~places | np.arange(len(hashes), dtype=np.uint64)  # of equal pieces, the first
        width, span = length - PIECE + 1, 1
        while 2 * span <= width:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        if span < width:
            least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
        anchors = (least & places).astype(np.int64)
        firsts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        lasts = np.append(firsts[1:], len(anchors)) - 1
        for a, f, e in zip(hashes[anchors[firsts]].view(np.int64).tolist(), firsts.tolist(), lasts.tolist()):
            kind = xxhash.xxh3_64_intdigest(part[f : e + length], a & 0xFFFF) - (1 << 63)
            yield Segment(a, begin + f, begin + e, kind)


def _anchor_rows(texts: DataFrame) -> DataFrame:
    """``text_id``, ``anchor``, ``kind`` and how often (``n``) each segment occurs in the text."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), 500):
                ids, found = [], []
                for text_id, text in zip(batch["text_id"][begin : begin + 500], batch["text"][begin : begin + 500]):
                    own = [(s.anchor, s.kind) for s in segments(text.encode())]
                    found += own
                    ids += [text_id] * len(own)
                frame = pd.DataFrame(found, columns=["anchor", "kind"], dtype="int64")
                frame.insert(0, "text_id", np.array(ids, dtype="int64"))
                yield frame.groupby(["text_id", "anchor", "kind"], sort=False).size().reset_index(name="n")

    return texts.mapInPandas(rows, "text_id long, anchor long, kind long, n long")


def _runs(marks: np.ndarray) -> list[int]:
    """First and last positions of the runs of True, one after the other."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.astype(np.int8), [0]])))
    edges[1::2] -= 1
    return edges.tolist()


def _sort_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``kind`` and the ``runs`` of starts in it that repeat, from rows ordered by anchor."""

    def solve(rows: list[tuple[int, int, bytes]]) -> pd.DataFrame:
        lengths = np.array([len(r[2]) for r in rows])
        begins = np.cumsum(lengths) - lengths
        starts = np.ones(lengths.sum(), bool)
        for b, n in zip(begins, lengths):
            starts[b + n - LENGTH + 1 : b + n] = False
        marks = repeated_starts(np.frombuffer(b"".join(r[2] for r in rows), np.uint8), starts, LENGTH)
        return pd.DataFrame({"kind": [r[1] for r in rows], "runs": [_runs(marks[b : b + n]) for b, n in zip(begins, lengths)]})

    rows, size = [], 0
    for batch in batches:
        for row in zip(batch["anchor"], batch["kind"], batch["segment"]):
            if size >= SORTED_TOGETHER and row[0] != rows[-1][0]:
                yield solve(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row[2])
    if rows:
        yield solve(rows)


def _compare_windows(wide: DataFrame) -> DataFrame:
    """The same result as ``_sort_segments`` for anchors with too many different segments for one task.

    Each string is hashed by itself and counted across tasks.
    """

    @F.pandas_udf("array<binary>")
    def windows(parts: pd.Series) -> pd.Series:
        return parts.map(lambda s: [xxhash.xxh3_128_digest(s[i : i + LENGTH]) for i in range(len(s) - LENGTH + 1)])

    each = wide.select("kind", F.posexplode(windows("segment")).alias("at", "window"))
    repeated = each.groupBy("window").agg(F.count("*").alias("n")).filter("n > 1").select("window")
    return each.join(repeated, "window").groupBy("kind").agg(F.flatten(F.collect_list(F.array("at", "at"))).alias("runs"))


def repeats(texts: DataFrame) -> DataFrame:
    """Per ``text_id``, the segments (``kinds``) that hold repeats and the ``runs`` of starts in each; null runs mean all."""
    rows = saved(_anchor_rows(texts), "anchors")
    counts = rows.groupBy("anchor").agg(F.sum("n").alias("total"), F.min("kind").alias("a"), F.max("kind").alias("b"))
    common = counts.filter("total > 1").select("anchor", (F.col("a") != F.col("b")).alias("mixed"))
    shared = saved(rows.join(common, "anchor"), "shared-anchors")
    # of segments that differ around the same anchor, one text of each kind shows the bytes
    kinds = shared.filter("mixed").groupBy("anchor", "kind").agg(F.sum("n").alias("n"), F.min("text_id").alias("text_id"))
    kinds = saved(kinds, "segment-kinds")
    wanted = kinds.groupBy("text_id").agg(F.collect_list("kind").alias("kinds"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, kinds in zip(batch["text"], batch["kinds"]):
                data, left, out = text.encode(), set(kinds), []
                for s in segments(data):
                    if s.kind in left:
                        left.remove(s.kind)
                        out.append((s.anchor, s.kind, data[s.first : s.last + LENGTH]))
                yield pd.DataFrame(out, columns=["anchor", "kind", "segment"])

    pieces = texts.join(wanted, "text_id").select("text", "kinds").mapInPandas(cut, "anchor long, kind long, segment binary")
    pieces = saved(pieces.dropDuplicates(["anchor", "kind"]), "segments")
    wide = pieces.groupBy("anchor").agg(F.count("*").alias("kinds")).filter(F.col("kinds") > MOST_KINDS).select("anchor")
    wide = saved(wide, "wide-anchors")
    narrow = pieces.join(wide, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    partial = narrow.mapInPandas(_sort_segments, "kind long, runs array<int>").union(
        _compare_windows(pieces.join(wide, "anchor", "left_semi")))
    several = kinds.select("kind", (F.col("n") > 1).alias("whole"))
    runs = several.join(partial, "kind", "left").filter("whole OR size(runs) > 0").select("kind", F.when(~F.col("whole"), F.col("runs")).alias("runs"))
    found = shared.filter("NOT mixed").select("text_id", "kind", F.lit(None).cast("array<int>").alias("runs")).union(
        shared.filter("mixed").join(runs, "kind").select("text_id", "kind", "runs"))
    return found.groupBy("text_id").agg(F.collect_list(F.struct("kind", "runs")).alias("found")).select(
        "text_id", F.col("found.kind").alias("kinds"), F.col("found.runs").alias("runs"))


def _removed(data: bytes, found: dict[int, list[int] | None]) -> np.ndarray:
    """A mask of the bytes that repeated strings cover."""
    edges = np.zeros(len(data) + 1, np.int64)
    for s in segments(data) if found else ():
        if s.kind in found:
            runs = found[s.kind]
            runs = [0, s.last - s.first] if runs is None else runs
            for a, b in zip(runs[::2], runs[1::2]):
                edges[s.first + a] += 1
                edges[s.first + b + LENGTH] -= 1
    return np.cumsum(edges[:-1]) > 0


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept``.

    Every byte covered by a string of 200 bytes that also starts anywhere else
    goes, first occurrences included. Texts count as UTF-8, a null one as
    empty. Rows may lack an id; a repeated row counts as another document.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_id", F.xxhash64("doc_id", "text"))
    found = saved(repeats(texts.select("text_id", "text")), "repeats")

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, kinds: pd.Series, runs: pd.Series) -> pd.DataFrame:
        out = []
        for text, names, where in zip(texts, kinds, runs):
            data = text.encode()
            gone = _removed(data, {} if names is None else dict(zip(names, where)))
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            out.append((len(data), int(gone.sum()), len(_runs(gone)) // 2, kept))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(found, "text_id", "left").select("doc_id", cut("text", "kinds", "runs").alias("of")).select("doc_id", "of.*")


def deduplicated_substrings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes removed from every document, and the SHA-256 of the rest."""
    return without_repeats(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
