"""The stored stream: no half batches for readers, folding, removal of folded batches, stops at every step."""

import os

import pytest
from pyspark.sql import functions as F

from tablekit.plans import indicators as I
from tablekit.sources.catalog import folder_names, fresh_path, read_table
from tablekit.sources.region_lookup import region_lookup
from tablekit.streaming import page_stream as S


def bag(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    pages, payloads = I.load_inputs(spark, base)
    dealt = pages.withColumn("part", F.pmod(F.xxhash64("page_id"), F.lit(5))).persist()
    return [dealt.where(F.col("part") == k).drop("part") for k in range(5)], region_lookup(payloads).persist(), bag(I.clean_and_enrich(pages, payloads))


def expected(spark, parts, lookup, upto):
    root = fresh_path(spark, "plain-stream")
    for k in range(upto + 1):
        S.process_batch(spark, parts[k], k, root, lookup)
    return bag(S.current_rows(spark, root))


def test_readers_see_whole_batches_only(spark, inputs):
    parts, lookup, _ = inputs
    root = fresh_path(spark, "stream")
    S.process_batch(spark, parts[0], 0, root, lookup)
    before = bag(S.current_rows(spark, root))
    # Made up for the test: the second batch stops after its first write.
    rows = spark.read.parquet(f"{root}/rows/batch=0")
    rows.limit(3).write.parquet(f"{root}/rows/batch=1")
    assert bag(S.current_rows(spark, root)) == before
    S.process_batch(spark, parts[1], 1, root, lookup)
    assert bag(S.current_rows(spark, root)) == expected(spark, parts, lookup, 1) != before


@pytest.mark.parametrize("stop", ["after the batch", "after the snapshot", "before the marker", "after the removal"])
def test_folding_survives_a_stop(spark, inputs, monkeypatch, stop):
    parts, lookup, want = inputs
    root, written = fresh_path(spark, "stream"), S.WrittenFolders()
    S.process_batch(spark, parts[0], 0, root, lookup, 2, written)
    S.process_batch(spark, parts[1], 1, root, lookup, 3 if stop == "after the batch" else 2, None if stop == "after the snapshot" else written)
    if stop == "before the marker":
        # Made up for the test: a later snapshot without its marker.
        spark.read.parquet(f"{root}/snapshots/upto=1/rows").limit(1).write.parquet(f"{root}/snapshots/upto=3/rows")
    again = S.WrittenFolders()  # a new run replays the last batch and goes on
    for k in range(1, 5):
        S.process_batch(spark, parts[k], k, root, lookup, 2, again)
    assert bag(S.current_rows(spark, root)) == want
    S.fold(spark, root, S.last_batch(spark, root), again)
    assert bag(S.current_rows(spark, root)) == want
    left = {int(n.split("=")[1]) for n in folder_names(spark, f"{root}/rows")}
    assert left <= {0, 1}  # only what the first run wrote and did not remove itself
    kept = S.newest_snapshot_pages(spark, root)
    assert kept.agg(F.sum("row_count")).first()[0] == len(want)
    assert kept.count() == kept.select("url").distinct().count()


def test_compaction_of_the_whole_table(spark, data_root):
    base = os.path.join(data_root, "odd")
    got = S.page_stream_compaction(spark, base)
    good = read_table(spark, base, "gdp_pages").where("http_status = 200")
    newest = {r.url: (r.m.page_id, r.m.fetched_at) for r in good.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("m")).collect()}
    rows = {r.page_id: r["count"] for r in I.cleaned_from(spark, base).groupBy("page_id").count().collect()}
    assert {r.url: (r.page_id, r.fetched_at, r.row_count) for r in got.collect()} == {u: (p, t, rows.get(p, 0)) for u, (p, t) in newest.items()}
