"""Jobs over tables with superseded bad fetches, stored as folders, or stopped half-way."""

import os

import pytest
from pyspark.sql import functions as F

from tablekit.plans import indicator_jobs as J
from tablekit.plans import indicator_steps as S
from tablekit.plans import indicators as I
from tablekit.sources.catalog import fresh_path, path_exists, read_table
from tablekit.streaming import page_stream


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_bad_text_in_a_superseded_fetch_fails_no_report(spark, base):
    pages, payloads = I.load_inputs(spark, base)
    good = I.newest_good_fetch_ids(pages).orderBy("page_id").limit(3)
    # Made up for the test: older fetches of three pages, with a GDP that is no number.
    old = pages.join(good, "page_id", "left_semi").withColumns({
        "page_id": -1 - F.col("page_id"),
        "fetched_at": F.expr("fetched_at - INTERVAL 900 DAYS"),
        "html": F.regexp_replace("html", r"\d{1,3}(,\d{3})+", "n/a"),
    })
    before, after = (I.clean_and_enrich(p, payloads) for p in (pages, pages.unionByName(old)))
    for report in (I.threshold_report, I.release_revisions):
        assert sorted(map(str, report(after).collect())) == sorted(map(str, report(before).collect()))


def test_stream_reads_a_table_stored_as_a_folder(spark, base, tmp_path):
    folder = str(tmp_path / "tables")
    for name in ("gdp_pages", "region_payloads"):
        read_table(spark, base, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    got = page_stream.page_stream_ingest(spark, folder)
    assert got.count() == I.cleaned_from(spark, base).count() > 0


def test_jobs_store_their_reports(spark, base):
    pages, payloads = I.load_inputs(spark, base)
    path = fresh_path(spark, "job")
    result = J.etl_to_json(pages, payloads, path)
    stored = J.read_json_records(spark, f"{path}-reports/threshold", result.threshold.schema)
    assert stored.count() == I.threshold_report(result.records).count() > 0
    assert path_exists(spark, f"{path}-reports/top_means/_SUCCESS")


def test_a_period_without_its_mark_is_loaded_again(spark):
    rows = spark.createDataFrame([("A", 2023, 2, "R", 1.0), ("B", 2023, 2, "R", 2.0)], "country STRING, year INT, quarter INT, region STRING, gdp DOUBLE")
    path = fresh_path(spark, "history")
    # Made up for the test: a load that stopped after half of the period.
    rows.where("country = 'A'").write.partitionBy("year", "quarter").parquet(path)
    assert J.load_history(rows, path).count() == 2
    assert J.load_history(rows.where("country = 'A'"), path).count() == 2


def test_header_paths_are_picked_in_one_parse(spark, base):
    picked = S.select_by_header_path(spark, base)
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInPandas") == 1
    want = I.page_table_text(read_table(spark, base, "gdp_pages").withColumn("release", F.lit("")))
    key = lambda r: (r.page_id, r.row_idx, r.Country, r.GDP_text, r.Year_text)
    assert sorted(map(key, picked.collect()), key=str) == sorted(map(key, want.collect()), key=str)


def test_steps_without_sql(spark, base):
    assert S.rename_positional_query(spark, base).columns == S.POSITIONAL_NAMES
    records = S.lookup_enrich(spark, base).count()
    assert S.bulk_append(spark, base).count() == 2 * records
