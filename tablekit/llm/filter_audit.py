"""How the filters of a corpus act on each other, in every order in which they could run.

Each document gets a mask with one bit for each filter that it fails. What any order
of filters keeps, removes or removes in vain follows from how often each mask
occurs, so texts are read once however many orders there are.

The last filter removes repeated texts, all but the one with the smallest id. Texts
meet in compressed tries: a task first enters its own texts in one, which settles copies that lie
together; what is left is dealt out by ranges of beginnings, just long enough to
tell the ranges apart, and entered in one trie for each range. A text's end in the trie
holds the smallest id so far, and every other document that ends there is a copy.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice, permutations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.storage import saved
from tablekit.llm.text_trie import TextTrie, common_length
from tablekit.sources.catalog import read_table

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
RANGE_BYTES = 32 << 20  # text in the trie of one range


def failures(text: str) -> int:
    """The mask of the filters that look at one text alone.

    A: under 200 words. B: less than half of the words are different. C: more
    than 3 % capitals. D: holds a symbol of markup or formulas.
    """
    data = text.encode()
    words = data.split()
    without = lambda letters: len(data) - len(data.translate(None, letters))
    failed = len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * without(CAPITALS) > 3 * len(text), without(SYMBOLS) > 0
    return sum(1 << i for i, f in enumerate(failed) if f)


class Firsts:
    """Enters documents in a trie and tells copies from the first of each text.

    ``add`` returns the documents now known to be copies; ``rest`` those that hold
    the smallest id of their text, with the text. Rows that repeat id and text are counted together.
    """

    def __init__(self):
        self.trie = TextTrie()

    def add(self, text: bytes, doc_id, part: str, mask: int, n: int) -> list[tuple]:
        end = self.trie.end_of(text)
        if end.held is None or doc_id < end.held[0]:
            copies = [] if end.held is None else [(end.held[0], p, m | REPEATED, times) for (p, m), times in end.held[1].items()]
            end.held = (doc_id, {(part, mask): n})
            return copies
        if doc_id > end.held[0]:
            return [(doc_id, part, mask | REPEATED, n)]
        end.held[1][part, mask] = end.held[1].get((part, mask), 0) + n
        return []

    def rest(self) -> Iterator[tuple]:
        for text, (doc_id, kinds) in self.trie:
            for kind, times in kinds.items():
                yield (doc_id, *kind, times, text)


def range_starts(texts: DataFrame, ranges: int) -> list[bytes]:
    """Beginnings that cut the texts into about equal ranges, each no longer than it must be.

    They come from a sample of different texts. Where many texts begin alike, longer beginnings are read.
    """
    share = 16 * ranges / max(1, texts.count())
    drawn = texts if share >= 1 else texts.filter(F.xxhash64("text") < int(share * 2**64) - 2**63)
    drawn = saved(drawn.distinct(), "range-sample")
    longest = drawn.agg(F.max(F.length("text"))).first()[0] or 0
    length = 32
    while True:
        starts = sorted(r[0].encode() for r in drawn.select(F.substring("text", 1, length)).collect())
        places = range(len(starts) // ranges, len(starts), max(1, len(starts) // ranges))
        cuts = [(starts[i - 1], starts[i]) for i in places if i]
        if length >= longest or all(a != b for a, b in cuts):
            return sorted({b[: common_length(a, b) + 1] for a, b in cuts})
        length *= 4


def _table(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    types = [id_type, pa.string(), pa.int32(), pa.int64(), pa.binary(), pa.int32()]
    columns = zip(*rows) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "part", "mask", "n", "text", "range"])


def masks(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (its language), ``mask`` of failed filters and ``n`` rows, for all rows of ``docs``.

    Null texts read as empty, a null language as an empty part. A row without an
    id is no copy of another, nor another of it. Rows that repeat an id and its text are
    one document, counted as often as it stands there.
    """
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = total // RANGE_BYTES + 1
    starts = range_starts(texts.select("text"), ranges)

    def here(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, id_type, turn = Firsts(), None, 0
        left = lambda: _in_batches(((*row, bisect_right(starts, row[-1])) for row in firsts.rest()), id_type)
        for batch in batches:
            id_type = batch.column("doc_id").type
            settled = []
            for doc_id, part, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "part", "text"))):
                if doc_id is None:
                    settled.append((None, part, failures(text), 1))
                else:
                    settled += firsts.add(text.encode(), doc_id, part, failures(text), 1)
            turn += 1
            yield _table([(*row, None, turn % ranges) for row in settled], id_type)
            if firsts.trie.size > RANGE_BYTES:
                yield from left()
                firsts = Firsts()
        if id_type is not None:
            yield from left()

    def there(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, id_type = Firsts(), None
        for batch in batches:
            id_type = batch.column("doc_id").type
            settled = []
            for doc_id, part, mask, n, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "part", "mask", "n", "text"))):
                settled += [(doc_id, part, mask, n)] if text is None else firsts.add(text, doc_id, part, mask, n)
            yield _table([(*row, None, 0) for row in settled], id_type)
        if id_type is not None:
            yield from _in_batches(((*row[:-1], None, 0) for row in firsts.rest()), id_type)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, part string, mask int, n long, text binary, range int"
    dealt = texts.mapInArrow(here, schema).repartitionById(ranges, "range")
    return dealt.mapInArrow(there, schema).select("doc_id", "part", "mask", "n")


def _in_batches(rows: Iterator[tuple], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 2000)):
        yield _table(some, id_type)


def interactions(found: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part, order of the filters and step in it, what the filter of that step does after those before it.

    ``kept`` documents pass all filters so far; ``removed`` fail this one first;
    ``redundant`` fail it but were gone; ``unique_fails`` fail no other filter.
    ``good_lost`` and ``toxic_lost`` are removed documents with those labels,
    ``shapley`` is all that the filter removes in the part, added up over all orders.
    """
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    counts = saved(
        found.join(known, "doc_id", "left").groupBy("part", "mask").agg(
            F.sum("n").alias("n"), F.sum(F.when(F.col("quality") == 1, F.col("n")).otherwise(0)).alias("good"),
            F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic")), "mask-counts")
    bit = lambda name: 1 << FILTERS.index(name)
    steps = [
        {"filter_order": "".join(order), "step": i + 1, "this": bit(name), "before": sum(map(bit, order[:i]))}
        for order in permutations(FILTERS) for i, name in enumerate(order)]
    each = counts.select("*", F.inline(F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, this: int, before: int>>")))
    fails, gone = F.col("mask").bitwiseAND(F.col("this")) != 0, F.col("mask").bitwiseAND(F.col("before")) != 0
    total = lambda condition, column="n": F.sum(F.when(condition, F.col(column)).otherwise(0))
    report = each.groupBy("part", "filter_order", "step", "this").agg(
        total(~gone & ~fails).alias("kept"), total(~gone & fails).alias("removed"), total(gone & fails).alias("redundant"),
        total(F.col("mask") == F.col("this")).alias("unique_fails"),
        total(~gone & fails, "good").alias("good_lost"), total(~gone & fails, "toxic").alias("toxic_lost"))
    return report.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "this"))).drop("this")


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five filters over all documents, for every language and order."""
    return interactions(masks(read_table(spark, base_dir, "documents")), read_table(spark, base_dir, "labels"))
