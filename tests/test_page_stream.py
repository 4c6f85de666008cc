"""Streaming page ingest: arrival order, late old fetches, and restart from saved progress."""

import os
from collections import Counter
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq

from tablekit.plans import indicators as I
from tablekit.streaming import page_stream as S


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_equals_batch_after_restart(spark, data_root):
    base = os.path.join(data_root, "odd")
    table = pq.read_table(f"{base}/gdp_pages.parquet")
    # Split the page table into arrival files, newest fetches first so that
    # older fetches of the same url arrive later and must change nothing.
    order = pc.sort_indices(table, sort_keys=[("fetched_at", "descending"), ("page_id", "descending")])
    table = table.take(order)
    n = table.num_rows
    incoming = tempfile.mkdtemp(prefix="pages-in-")
    cuts = [0, n // 3, 2 * n // 3, n]
    files = []
    for i in range(3):
        path = os.path.join(incoming, f"part-{i}.parquet")
        files.append((path, table.slice(cuts[i], cuts[i + 1] - cuts[i])))
    payloads = spark.read.parquet(f"{base}/region_payloads.parquet")
    root = tempfile.mkdtemp(prefix="stream-root-")

    # First run sees two files, one per micro-batch, then stops.
    for path, part in files[:2]:
        pq.write_table(part, path)
    S.start_ingest(spark, incoming, payloads, root, max_files_per_trigger=1).awaitTermination()
    first = _bag(S.current_rows(spark, root))

    # Restart from the saved progress with a third file; then again with nothing new.
    pq.write_table(files[2][1], files[2][0])
    S.start_ingest(spark, incoming, payloads, root, max_files_per_trigger=1).awaitTermination()
    after = _bag(S.current_rows(spark, root))
    S.start_ingest(spark, incoming, payloads, root, max_files_per_trigger=1).awaitTermination()
    again = _bag(S.current_rows(spark, root))

    want = _bag(I.cleaned_from(spark, base))
    assert after == want
    assert again == want
    # Newest fetches came first, so every row kept after the first run is final.
    assert not (Counter(first) - Counter(want))
    versions = spark.read.parquet(f"{root}/versions")
    assert versions.select("batch").distinct().count() == 3


def test_snapshots_keep_the_same_table(spark, data_root):
    base = os.path.join(data_root, "odd")
    table = pq.read_table(f"{base}/gdp_pages.parquet")
    # Oldest fetches first this time, so later batches replace stored versions.
    order = pc.sort_indices(table, sort_keys=[("fetched_at", "ascending"), ("page_id", "ascending")])
    table = table.take(order)
    n = table.num_rows
    incoming = tempfile.mkdtemp(prefix="pages-in-")
    cuts = [0, n // 4, n // 2, 3 * n // 4, n]
    parts = [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(4)]
    payloads = spark.read.parquet(f"{base}/region_payloads.parquet")
    root = tempfile.mkdtemp(prefix="stream-root-")

    for i in range(2):
        pq.write_table(parts[i], os.path.join(incoming, f"part-{i}.parquet"))
    S.start_ingest(spark, incoming, payloads, root, max_files_per_trigger=1, snapshot_every=2).awaitTermination()
    assert S._page_log(spark, root).newest_snapshot() == 1
    for i in range(2, 4):
        pq.write_table(parts[i], os.path.join(incoming, f"part-{i}.parquet"))
    S.start_ingest(spark, incoming, payloads, root, max_files_per_trigger=1, snapshot_every=2).awaitTermination()
    assert S._page_log(spark, root).newest_snapshot() == 3
    assert S._page_log(spark, root).newest_snapshot(before=3) == 1

    want = _bag(I.cleaned_from(spark, base))
    assert _bag(S.current_rows(spark, root)) == want
    # The newest snapshot alone already holds the whole table.
    assert _bag(spark.read.parquet(f"{root}/snapshots/upto=3/rows")) == want
    # A snapshot is one version row per url.
    snap = spark.read.parquet(f"{root}/snapshots/upto=3/versions")
    assert snap.count() == snap.select("url").distinct().count()
    # Asking again for a marked snapshot keeps it as it is.
    S.fold(spark, root, 3)
    assert _bag(S.current_rows(spark, root)) == want
    # The snapshot before the last batch matches a fold of batches 0..2 alone.
    unfolded = spark.read.parquet(f"{root}/rows").where("batch <= 2").drop("batch")
    versions = spark.read.parquet(f"{root}/versions").where("batch <= 2").drop("batch")
    winners = S._newest_versions(versions).select("page_id")
    two = unfolded.join(winners, "page_id", "left_semi").select(*I.CLEAN_COLUMNS)
    _, folded = S._state(spark, root, before=3)
    assert _bag(folded) == _bag(two)
    # A snapshot cut short (folders written, no completion marker) is never read.
    spark.createDataFrame([], S.ROW_SCHEMA).select(*I.CLEAN_COLUMNS).write.parquet(
        f"{root}/snapshots/upto=5/rows"
    )
    assert S._page_log(spark, root).newest_snapshot() == 3
    assert _bag(S.current_rows(spark, root)) == want


def test_newer_fetch_without_table_replaces_rows(spark):
    # Made-up pages for the test: the same url fetched twice; the newer fetch
    # is a moved page with no table, so the url keeps no rows.
    good = (
        '<table class="wikitable"><tr><th rowspan="2">Country/Territory</th>'
        '<th colspan="2">IMF[1][13]</th></tr><tr><th>Forecast</th><th>Year</th></tr>'
        "<tr><td>Alpha</td><td>2,000</td><td>2024</td></tr></table>"
    )
    schema = "page_id BIGINT, url STRING, fetched_at TIMESTAMP, http_status INT, html STRING"
    import datetime as dt

    t0 = dt.datetime(2024, 1, 1)
    rows = [
        (1, "https://example.org/list?release=2024-04&section=a", t0, 200, good),
        (2, "https://example.org/list?release=2024-04&section=a", t0 + dt.timedelta(days=1), 200, "<p>moved</p>"),
        (3, "https://example.org/list?release=2024-04&section=b", t0, 200, good),
        (4, "https://example.org/list?release=2024-04&section=b", t0 + dt.timedelta(days=2), 503, ""),
    ]
    incoming = tempfile.mkdtemp(prefix="pages-in-")
    root = tempfile.mkdtemp(prefix="stream-root-")
    frame = spark.createDataFrame(rows, schema)
    frame.where("page_id IN (1, 3)").write.parquet(os.path.join(incoming, "a"))
    payloads = spark.createDataFrame(
        [(1, "u", t0, '[{"name": {"common": "Alpha"}, "region": "Asia"}]')],
        "payload_id BIGINT, source_url STRING, fetched_at TIMESTAMP, body STRING",
    )
    S.start_ingest(spark, os.path.join(incoming, "*"), payloads, root).awaitTermination()
    assert sorted(r.page_id for r in S.current_rows(spark, root).collect()) == [1, 3]
    frame.where("page_id IN (2, 4)").write.parquet(os.path.join(incoming, "b"))
    S.start_ingest(spark, os.path.join(incoming, "*"), payloads, root).awaitTermination()
    assert [r.page_id for r in S.current_rows(spark, root).collect()] == [3]
    assert _bag(S.current_rows(spark, root)) == _bag(I.clean_and_enrich(frame, payloads))
