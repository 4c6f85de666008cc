"""Groups of documents that share most of their five-word shingles, found with parity sketches.

A document is the set of its distinct shingles, known by their 64-bit hashes. Two
documents link if the sets' Jaccard similarity is at least ``SIMILAR`` per cent.

**Sketch.** Hashing deals the shingles into parts, and a part's bits are the XOR
of its shingles' hashes. One shingle that only one of two sets has changes one
part, so the number of differing parts is a lower bound of the sets' symmetric
difference. Similar sets of a and b shingles differ in at most (a + b) / 9, and as
neither is more than a quarter larger, in at most a quarter of either.

**Search.** Documents are compared within bands of sizes that double. If more
parts exist than may differ, some are equal. Each document offers the parts that
hold most shingles, ``spare`` more than may differ: linked documents then have at
least ``spare`` of the offered parts in common. A document with fewer offers
that anybody else makes is done with. The others may also do without their
``spare - 1`` most common offers, so passages that many documents share make no
candidates. What is left meets by part and is verified on the full sets.

**Large groups.** Equal sets are one node from the start. In each group that
shares a part, documents are first compared with one of them only, which connects
most near copies. Those still in different components afterwards are compared by
short sketches of a few bits for each shingle, block by block where they are stored,
and only pairs whose sketches differ in few enough bits become rows. A pair that
shares several parts becomes a row under the first of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.components import components
from tablekit.llm.hashing import WordHashes, mixed, run_hashes
from tablekit.llm.key_filter import KeyFilter
from tablekit.llm.storage import saved
from tablekit.sources.catalog import read_table

SIZE = 5
SIMILAR = 80  # per cent
ROUNDS = 2
KEYS_KNOWN = 16  # of a node, by which pairs are known that meet under several keys

_known = WordHashes()


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted distinct shingle hashes of one text; fewer words than five are one shingle."""
    words = (text or "").encode().lower().split()  # bytes methods: ASCII white space and letters only
    if len(words) < SIZE:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), 1)] if words else [], dtype=np.uint64)
    return np.unique(run_hashes(_known.of(words), SIZE))


def _digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def bands(n: int) -> list[int]:
    """The bands in which a set of ``n`` shingles may have partners: its own and, near the edge, the one below.

    A band is the power of two up to its least size. Sets of fewer than four shingles link with equal sets only.
    """
    own = n.bit_length() - 1
    return [] if n < 4 else [own, own - 1] if -(-4 * n // 5) < 1 << own else [own]


@lru_cache(maxsize=None)
def part_edges(band: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the parts of a band begin and end among all hashes, and a number for each part that tells it from others."""
    parts = (1 << band) // 2 + spare_offers(band)
    starts = np.arange(parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
    return np.append(starts, np.uint64(2**64 - 1)), mixed(np.arange(1, parts + 1, dtype=np.uint64))


def offers(shingles: np.ndarray) -> np.ndarray:
    """Keys of the parts that a set offers in each of its bands. The key's last bits tell the band."""
    n, out = len(shingles), []
    running = np.append(np.uint64(0), np.bitwise_xor.accumulate(shingles))
    for band in bands(n):
        edges, salts = part_edges(band)
        cuts = np.searchsorted(shingles, edges)
        held, ends = np.diff(cuts), running[cuts]
        value = ends[1:] ^ ends[:-1]
        order = np.lexsort((value, -held))[: n // 4 + spare_offers(band)]
        out.append(mixed(value[order] + salts[order]) & ~np.uint64(63) | np.uint64(band))
    return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)


def spare_offers(band: int) -> int:
    return (1 << band) // 8 + 3


def sketches():
    """Column function: of each text ``n`` shingles, ``node`` (a 128-bit digest of the set, null if empty) and ``offers``."""

    @F.pandas_udf("n long, node binary, offers binary")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = [(len(s), _digest(s) if len(s) else None, offers(s).tobytes()) for s in map(shingle_set, texts)]
        return pd.DataFrame(rows, columns=["n", "node", "offers"])

    return of


def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches cut into parts of 1000 rows, as each row may turn into hundreds of offers or shingles."""
    for batch in batches:
        for begin in range(0, len(batch), 1000):
            yield batch.iloc[begin : begin + 1000]


def exploded(prints: DataFrame, keep: KeyFilter | None = None) -> DataFrame:
    """``key`` and ``n`` of all offers, or ``key`` and ``node`` of those that a filter lets pass."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in parts(batches):
            lists = [np.frombuffer(x, dtype=np.uint64) for x in batch["offers"]]
            keys = np.concatenate([np.zeros(0, dtype=np.uint64), *lists])
            if keep is None:
                kinds, times = np.unique(keys, return_counts=True)
                yield pd.DataFrame({"key": kinds.view(np.int64), "n": times})
            else:
                passed = keep.holds(keys)
                nodes = np.repeat(batch["node"].to_numpy(), list(map(len, lists)))
                yield pd.DataFrame({"key": keys[passed].view(np.int64), "node": nodes[passed]})

    return prints.select("node", "offers").mapInPandas(of, "key long, n long" if keep is None else "key long, node binary")


def meetings(prints: DataFrame) -> DataFrame:
    """The offers (``key``, ``node``) by which linked nodes are sure to meet."""
    repeated = exploded(prints).groupBy("key").agg(F.sum("n").alias("n")).filter("n > 1").select("key")
    rows = saved(exploded(prints, KeyFilter(repeated)).distinct(), "offers")
    common = rows.groupBy("key").agg(F.count("*").alias("held")).filter("held > 1")
    band = F.col("key").bitwiseAND(F.lit(63)).cast("int")
    of_band = F.element_at(F.array(*[F.lit(spare_offers(b)) for b in range(50)]), F.col("band") + 1)
    of_node = Window.partitionBy("node", "band")
    ranked = rows.join(common, "key").withColumn("band", band).withColumns({
        "place": F.row_number().over(of_node.orderBy("held", "key")), "offered": F.count("*").over(of_node)})
    return saved(ranked.filter(F.col("place") <= F.col("offered") - of_band + 1).select("key", "node"), "meetings")


def shingle_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and its ``shingles`` for the nodes asked for, each once."""
    asked = KeyFilter(nodes.select(F.xxhash64("node").alias("key")))

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()
        for batch in parts(batches):
            found = []
            for text in batch["text"]:
                shingles = shingle_set(text)
                node = _digest(shingles)
                if node not in seen and asked.holds(np.array([xxhash.xxh64_intdigest(node, 42)], dtype=np.uint64))[0]:
                    seen.add(node)
                    found.append((node, shingles.view(np.int64)))
            yield pd.DataFrame(found, columns=["node", "shingles"])

    return saved(docs.select("text").mapInPandas(of, "node binary, shingles array<long>").dropDuplicates(["node"]), "shingle-sets")


def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (``a``, ``b``) of nodes whose sets are similar enough."""
    both = pairs.distinct().join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return saved(both.filter(100 * shared >= SIMILAR * (F.size("x") + F.size("y") - shared)).select("a", "b"), "links")


def still_apart(met: DataFrame, links: DataFrame) -> DataFrame:
    """The rows of ``met`` under keys where several components meet, with the component as ``root`` and the rows under the key as ``held``."""
    rooted = met.select("key", "node").join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    rooted = saved(rooted, "rooted")
    several = rooted.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.count("*").alias("held"))
    return saved(rooted.join(several.filter("least != most").select("key", "held"), "key"), "apart")


def short_sketches(sets: DataFrame) -> DataFrame:
    """``node``, ``band``, ``size`` and ``bits`` for each band of each node: two to four bits for a shingle, 4096 at most.

    Every shingle flips one bit, so the bits in which two sketches differ are no more than the shingles in which the sets do.
    """

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in parts(batches):
            rows = []
            for node, shingles in zip(batch["node"], batch["shingles"]):
                for band in bands(len(shingles)):
                    width = min(4096, max(64, 4 << band))
                    flips = np.bincount(np.asarray(shingles).view(np.uint64) % np.uint64(width), minlength=width)
                    rows.append((node, band, len(shingles), np.packbits(flips % 2 == 1).tobytes()))
            yield pd.DataFrame(rows, columns=["node", "band", "size", "bits"])

    return sets.mapInPandas(of, "node binary, band int, size long, bits binary")


def _close(key: int, within: bool, own: np.ndarray, node: np.ndarray, root: np.ndarray, sizes: np.ndarray, bits: np.ndarray, known: np.ndarray) -> Iterator[tuple[bytes, bytes]]:
    """Pairs of one cell from different components whose sketches allow a link and that share no known key before this one.

    Pairs are looked for ``within`` a block or else between the cell's two blocks.
    """
    number: dict[bytes, int] = {}
    of = np.array([number.setdefault(r, len(number)) for r in root])
    if len(number) == 1:
        return
    table = np.frombuffer(b"".join(bits), dtype=np.uint64).reshape(len(node), -1)
    before = [{k for k in keys.tolist() if k < key} for keys in known]
    for i in range(len(node) - 1):
        apart = (of[i + 1 :] != of[i]) & (within | (own[i + 1 :] != own[i]))
        others = np.flatnonzero(apart) + i + 1
        differing = np.bitwise_count(table[others] ^ table[i]).sum(axis=1, dtype=np.int64)
        for j in others[9 * differing <= sizes[others] + sizes[i]].tolist():
            if before[i].isdisjoint(before[j]):
                yield node[i], node[j]


def close_pairs(apart: DataFrame, sketches: DataFrame, block: int = 1000) -> DataFrame:
    """Pairs (``a``, ``b``) that share a key, are in different components and may link by their sketches.

    The rows of a key are dealt into blocks and every two blocks are a cell of
    their own, so a task never holds more than two blocks of a key. Near copies
    share many keys. Each row brings the least keys of its node, so that a pair
    is left to the least key that both are known to have.
    """
    blocks = F.ceil(F.col("held") / block).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    known = apart.groupBy("node").agg(F.slice(F.sort_array(F.collect_list("key")), 1, KEYS_KNOWN).alias("known"))
    rows = (
        apart.withColumn("band", F.col("key").bitwiseAND(F.lit(63)).cast("int")).join(sketches.join(known, "node"), ["node", "band"])
        .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "node", "root", "size", "bits", "known")
    )

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        begun = None
        for batch in chain(batches, [None]):  # None: no more to come
            whole = begun if batch is None else batch if begun is None else pd.concat([begun, batch], ignore_index=True)
            if whole is None:
                return
            cell = whole[["key", "i", "j"]].to_numpy()
            edges = [0, *(np.flatnonzero((cell[1:] != cell[:-1]).any(axis=1)) + 1).tolist()]
            if batch is None:
                edges.append(len(whole))
            columns = [whole[c].to_numpy() for c in ("own", "node", "root", "size", "bits", "known")]
            found = [
                pair for a, b in zip(edges, edges[1:])
                for pair in _close(int(cell[a, 0]), cell[a, 1] == cell[a, 2], *(c[a:b] for c in columns))
            ]
            begun = whole.iloc[edges[-1] :]  # the last cell may go on in the next batch
            yield pd.DataFrame(found, columns=["a", "b"], dtype=object)

    cells = rows.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
    return cells.mapInPandas(of, "a binary, b binary").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def all_links(docs: DataFrame, met: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect whatever is connected."""
    sets = shingle_sets(docs, met.select("node"))
    links = None
    for turn in range(ROUNDS):
        first = met.groupBy("key").agg(F.min_by("node", F.xxhash64("node", F.lit(turn))).alias("first"))
        found = similar(met.join(first, "key").filter("node != first").select(F.least("node", "first").alias("a"), F.greatest("node", "first").alias("b")), sets)
        links = found if links is None else links.union(found)
        met = still_apart(met, links)
    return links.union(similar(close_pairs(met, short_sketches(sets)), sets))


def groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id that links lead to.

    Null texts and texts without words have no shingles and link with nothing.
    Rows without an id take part and never name a group; a repeated row is a
    copy like any other.
    """
    prints = saved(docs.select("doc_id", sketches()("text").alias("s")).select("doc_id", "s.*"), "sketches")
    roots = components(all_links(docs, meetings(prints)))
    rooted = prints.select("doc_id", F.col("n").alias("n_shingles"), "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = rooted.filter("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(named, "root", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shingle count and group of every document."""
    return groups(read_table(spark, base_dir, "documents"))
