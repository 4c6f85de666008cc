"""Near-duplicate documents by SimHash, searched with unequal pigeonhole thresholds.

A fingerprint has 64 bits, each the majority vote of that bit over the hashes of
a text's word shingles. Two fingerprints link if at most ``max_bits`` differ.

To find links without comparing all pairs, the bits are dealt into parts, bits
that tend to agree into the same part, and each part gets its own threshold. By
the generalised pigeonhole principle, thresholds that add up to
``max_bits - parts + 1`` suffice: of two linked fingerprints, at least one
part differs by no more than its threshold. Dynamic programming picks the
thresholds with the fewest expected candidates and probes. Candidates are then
checked on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.components import components
from tablekit.sources.catalog import checkpointed, read_table

BITS = 64


def fingerprint_of(text: str | None, size: int = 3) -> int:
    """The signed 64-bit fingerprint of one text; zero if it has no words."""
    words = (text or "").encode().lower().split()  # bytes methods: ASCII white space and letters only
    if not words:
        return 0
    if len(words) <= size:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):  # bounds memory for very long texts
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(size: int):
    """Column function: the fingerprint of each text over shingles of ``size`` words."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, size) for t in texts], dtype="int64")

    return of


def bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and how many have bits i and j both set (64 x 64)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch["fp"].to_numpy("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
            n += len(bits)
        if n:
            yield pd.DataFrame({"cell": np.arange(BITS * BITS + 1), "n": np.append(both.ravel(), n).astype("int64")})

    sums = prints.mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    flat = np.zeros(BITS * BITS + 1)
    for row in sums:
        flat[row.cell] = row.n
    return int(flat[-1]), flat[:-1].reshape(BITS, BITS)


def deal_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into equal parts, adding to each the bit that correlates most with those it has."""
    share = np.diag(both) / max(1, n)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    likeness = np.abs(both / max(1, n) - np.outer(share, share)) / np.outer(spread, spread)
    left, dealt = list(range(BITS)), []
    for k in range(parts):
        part = [left.pop(0)]
        while len(part) < BITS // parts + (k < BITS % parts):
            part.append(left.pop(int(np.argmax(likeness[np.ix_(left, part)].sum(axis=1)))))
        dealt.append(sorted(part))
    return dealt


def thresholds(n: int, share: np.ndarray, parts: list[list[int]], max_bits: int) -> list[int]:
    """A threshold per part (-1: not searched), adding up to ``max_bits - len(parts) + 1``, of least expected work.

    Work is the number of probes plus the number of pairs expected to come within the threshold.
    """

    def work(part: list[int], most: int) -> float:
        if most < 0:
            return 0.0
        within = np.zeros(most + 1)  # chance of so many differing bits
        within[0] = 1
        for p in share[part]:
            differ = 2 * p * (1 - p)
            within = within * (1 - differ) + np.append(0, within[:-1]) * differ
        return n * sum(comb(len(part), k) for k in range(most + 1)) + n * n / 2 * within.sum()

    # thresholds plus one add up to max_bits + 1
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in parts:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t in range(-1, min(len(part), max_bits - used) + 1):
                total = cost + work(part, t)
                if used + t + 1 <= max_bits + 1 and total < step.get(used + t + 1, (float("inf"),))[0]:
                    step[used + t + 1] = (total, [*chosen, t])
        best = step
    return best[max_bits + 1][1]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >= 1 << (BITS - 1) else mask


def _probes(part: list[int], most: int, number: int) -> Column:
    """The part's bits with up to ``most`` set bits cleared: two values that differ in ``most`` bits meet in one of these."""
    masks = [_signed(sum(1 << b for b in bits)) for k in range(most + 1) for bits in combinations(part, k)]
    whole = F.col("fp").bitwiseAND(F.lit(_signed(sum(1 << b for b in part))))
    set_here = F.filter(F.array(*map(F.lit, masks)), lambda m: F.col("fp").bitwiseAND(m) == m)
    return F.transform(set_here, lambda m: F.struct(
        F.lit(number).alias("part"), whole.bitwiseXOR(m).alias("value"), F.bit_count(m).alias("cleared")))


def near_pairs(prints: DataFrame, max_bits: int = 3, parts: int = 2) -> DataFrame:
    """All pairs (a, b) of the distinct fingerprints ``fp`` that differ in 1 to ``max_bits`` bits."""
    n, both = bit_counts(prints)
    dealt = deal_bits(n, both, parts)
    allowed = thresholds(n, np.diag(both) / max(1, n), dealt, max_bits)
    probes = F.flatten(F.array(*[_probes(part, t, k) for k, (part, t) in enumerate(zip(dealt, allowed)) if t >= 0]))
    most = F.element_at(F.array(*map(F.lit, allowed)), F.col("part") + 1)
    table = prints.select("fp", F.inline(probes)).withColumn("most", most)
    other = table.select(F.col("fp").alias("b"), "part", "value", F.col("cleared").alias("also")).drop("most")
    return (
        table.withColumnRenamed("fp", "a").join(other, ["part", "value"])
        .filter((F.col("a") < F.col("b")) & (F.col("cleared") + F.col("also") <= F.col("most")))
        .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
        .select("a", "b").distinct()
    )


def groups(docs: DataFrame, size: int = 3, max_bits: int = 3) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``fp`` and ``component_id``, the smallest doc_id it is linked to.

    Exact copies share a fingerprint and are linked through it, never in pairs.
    Texts without words have fingerprint zero and link like any other. Rows
    without an id take part and never name a group.
    """
    prints = checkpointed(docs.select("doc_id", fingerprint(size)("text").alias("fp")))
    firsts = checkpointed(prints.groupBy("fp").agg(F.min("doc_id").alias("first")))
    linked = components(near_pairs(firsts.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    rooted = firsts.join(linked, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(named, "root").select("fp", "component_id"), "fp")


def one_of_each(docs: DataFrame, size: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Rows that repeat that id count as the same document, and any one of them stays.
    Rows without an id always stay, as they can't be told apart.
    """
    first = groups(docs, size, max_bits).filter("doc_id = component_id").select(F.col("doc_id").alias("id")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"))
    copies = Window.partitionBy("id").orderBy("id")  # the order that the join leaves, so nothing is sorted again
    kept = rows.filter("id IS NOT NULL").join(first, "id", "left_semi").withColumn("copy", F.row_number().over(copies)).filter("copy = 1")
    return kept.select("row.*").union(rows.filter("id IS NULL").select("row.*"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return groups(read_table(spark, base_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
