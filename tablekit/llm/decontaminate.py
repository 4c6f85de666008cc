"""Finds benchmark items that leaked into documents.

An item counts as leaked if a document, however long, holds at least ``share``
of the item's distinct five-word shingles. Similarity between a short item and a
long text says little, so the search is for containment: items are partitioned
by size, and each item keeps a MinHash sketch, its k smallest shingle hashes.
With k = (1 - share) * largest size of the partition + 1, a text that lacks the whole sketch lacks
too many shingles to contain the item, so the search misses nothing. Candidates
are then verified by counting the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.storage import saved
from tablekit.llm.words import plain_words, shingle_rows
from tablekit.sources.catalog import read_table

SIZE = 5
SHINGLE = [f"w{i}" for i in range(SIZE)]


def row_key(identifier: str) -> Column:
    """Tells rows apart by a 64-bit hash of id and text, so that rows without an id are judged as well."""
    return F.xxhash64(F.col(identifier).cast("string"), "text")


def item_shingles(items: DataFrame) -> DataFrame:
    """``item``, ``item_id``, the distinct shingles, their hash ``h`` and the item's number ``n`` of them.

    Items of fewer than five words, and null ones, have no shingle: they are too
    short to prove a leak.
    """
    tokens = items.select(row_key("item_id").alias("item"), "item_id", plain_words(F.col("text")).alias("tokens"))
    rows = shingle_rows(tokens, "tokens", SIZE, ["item", "item_id"]).distinct().withColumn("h", F.xxhash64(*SHINGLE))
    return rows.join(rows.groupBy("item").agg(F.count("*").alias("n")), "item")


def sketches(shingles: DataFrame, share: float) -> DataFrame:
    """The hashes ``h`` of each item's sketch. Partition p holds items of 2^p to 2^(p+1)-1 shingles."""
    largest = F.pow(F.lit(2), F.floor(F.log2("n")) + 1) - 1
    kept = (F.floor((1 - share) * largest + 1e-9) + 1).cast("int")
    return (
        shingles.groupBy("item", "n").agg(F.sort_array(F.collect_set("h")).alias("hashes"))
        .select("item", F.explode(F.slice("hashes", F.lit(1), kept)).alias("h"))
    )


def found_leaks(docs: DataFrame, items: DataFrame, share: float) -> DataFrame:
    """``row`` and ``doc_id`` of each text, ``item_id``, and how many of the item's ``n`` shingles were ``n_found``."""
    shingles = saved(item_shingles(items), "item-shingles")
    sketch = saved(sketches(shingles, share), "sketches")
    texts = docs.select(row_key("doc_id").alias("row"), "doc_id", "text")
    tokens = texts.select("row", plain_words(F.col("text")).alias("tokens"))
    hashed = shingle_rows(tokens, "tokens", SIZE, ["row"]).select("row", F.xxhash64(*SHINGLE).alias("h"))
    candidates = saved(hashed.join(sketch, "h").select("row", "item").distinct(), "candidates")
    suspects = saved(candidates.select("row").distinct(), "suspects")  # of known size, so texts stay in place while it is small
    read_again = texts.join(suspects, "row", "left_semi").select("row", "doc_id", plain_words(F.col("text")).alias("tokens"))
    found = (
        shingle_rows(read_again, "tokens", SIZE, ["row", "doc_id"])
        .join(shingles, SHINGLE).join(candidates, ["row", "item"], "left_semi")
        .select("row", "doc_id", "item", "item_id", "n", "h").distinct()
        .groupBy("row", "doc_id", "item", "item_id", "n").agg(F.count("*").alias("n_found"))
    )
    return found.filter(F.col("n_found") >= share * F.col("n") - 1e-9)


def leaks(docs: DataFrame, items: DataFrame, share: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id``, ``n_shingles``, ``n_found`` and ``containment`` of every leaked item.

    Case and ASCII punctuation don't matter. A repeated row counts once; null
    texts hold nothing. Documents and items without an id are found like others, with a null in its place.
    """
    return found_leaks(docs, items, share).select(
        "doc_id", "item_id", F.col("n").alias("n_shingles"), "n_found", (F.col("n_found") / F.col("n")).alias("containment"))


def without_leaks(docs: DataFrame, items: DataFrame, share: float = 0.8) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaked = saved(found_leaks(docs, items, share).select("row").distinct(), "leaked")
    rows = docs.select(F.struct("*").alias("all"), row_key("doc_id").alias("row"))
    return rows.join(leaked, "row", "left_anti").select("all.*")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
