"""End-to-end indicator jobs that write: JSON records, an id-keyed table, a history.

* :func:`etl_to_json` overwrites a folder of JSON records (NULL fields kept),
  reads it back with an explicit schema and runs both reports on it.
* :func:`etl_to_table` appends to a typed catalog table page by page: each
  page's cleaned rows are a batch, a batch with a NULL in a required column
  is refused whole, and accepted rows get dense ids after the stored maximum.
* :func:`load_history` keeps one row per (country, year, quarter) in a table
  partitioned by period and skips periods already loaded, so a rerun or a
  restart after a stop adds nothing twice.

Cleaned rows are checkpointed once when several writes and reports consume
them, so the HTML is parsed once per run and lineage stays short.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tablekit.operators.changes import dense_ids
from tablekit.plans import indicators as I
from tablekit.sources.catalog import checkpointed, fresh_name, fresh_path, path_exists

RECORD_SCHEMA = StructType(
    [
        StructField("release", StringType()),
        StructField("page_id", LongType()),
        StructField("Country", StringType()),
        StructField("GDP", DoubleType()),
        StructField("Year", LongType()),
        StructField("Region", StringType()),
    ]
)

TABLE_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("Country", StringType()),
        StructField("GDP_USD_billion", DoubleType()),
        StructField("Region", StringType()),
        StructField("Year", LongType()),
        StructField("release", StringType()),
    ]
)


@dataclass
class JsonEtlResult:
    records: DataFrame
    threshold: DataFrame
    top_means: DataFrame


def write_json_records(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with JSON Lines records; NULL fields written as ``null``."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_json_records(spark: SparkSession, path: str, schema: StructType = RECORD_SCHEMA,
                      multi_line: bool = False) -> DataFrame:
    """Read JSON records with an explicit schema.

    The layout is an explicit choice: ``multi_line=False`` for JSON Lines,
    ``True`` for one array per file (never guessed, since reading JSON Lines
    as multi-line keeps only the first record of each file).
    """
    return spark.read.schema(schema).option("multiLine", multi_line).json(path)


def _stored_report(report: DataFrame, path: str) -> DataFrame:
    """A report computed now, kept as JSON records beside the job's output, and read back."""
    write_json_records(report, path)
    return read_json_records(report.sparkSession, path, report.schema)


def etl_to_json(pages: DataFrame, payloads: DataFrame, out_path: str,
                threshold: float = 100.0, n: int = 5) -> JsonEtlResult:
    """Extract, clean and enrich; overwrite JSON records; read back; report."""
    spark = pages.sparkSession
    write_json_records(I.clean_and_enrich(pages, payloads), out_path)
    records = read_json_records(spark, out_path)
    return JsonEtlResult(
        records=records,
        threshold=_stored_report(I.threshold_report(records, threshold), f"{out_path}-reports/threshold"),
        top_means=_stored_report(I.top_n_mean_exact(records, n), f"{out_path}-reports/top_means"),
    )


@dataclass
class TableEtlResult:
    table: DataFrame
    violations: DataFrame
    threshold: DataFrame
    top_means: DataFrame


def create_table_if_absent(spark: SparkSession, table: str, path: str,
                           schema: StructType = TABLE_SCHEMA) -> None:
    """Create an empty external Parquet table unless it already exists."""
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=path, source="parquet", schema=schema)


def etl_to_table(pages: DataFrame, payloads: DataFrame, table: str, path: str,
                 threshold: float = 100.0, n: int = 5) -> TableEtlResult:
    """Append cleaned rows to ``table`` page by page, refusing pages with NULLs.

    Steps: create the table if absent; clean once (checkpointed); report the
    per-page NULL counts of the required columns; keep the pages with none;
    number their rows ``max_id + 1 ..``; append. A rerun appends the same
    rows again under new ids.
    """
    spark = pages.sparkSession
    create_table_if_absent(spark, table, path)
    cleaned = checkpointed(I.clean_and_enrich(pages, payloads))
    violations = I.not_null_gate(cleaned)
    accepted = I.passing_batches(cleaned)
    # One scalar: the largest id stored before this run.
    last_id = spark.table(table).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    numbered = dense_ids(
        accepted,
        "id",
        [F.col(c) for c in ["page_id", "Country", "GDP", "Year", "Region", "release"]],
        last_id,
    )
    rows = numbered.select(
        "id", "Country", F.col("GDP").alias("GDP_USD_billion"), "Region", "Year", "release"
    )
    rows.write.mode("append").insertInto(table)
    stored = spark.table(table)
    reports = f"{path}-reports"
    return TableEtlResult(
        table=stored,
        violations=_stored_report(violations, f"{reports}/violations"),
        threshold=_stored_report(I.threshold_report(stored, threshold, value_col="GDP_USD_billion"), f"{reports}/threshold"),
        top_means=_stored_report(
            I.top_n_mean_with_ties(stored.withColumnRenamed("GDP_USD_billion", "GDP"), n), f"{reports}/top_means"
        ),
    )


def surrogate_ids(cleaned: DataFrame, last_id: int = 1000) -> DataFrame:
    """Dense ids after ``last_id`` for the rows of pages passing the NULL gate.

    Insertion order: GDP descending, then release, Country, page_id (the
    remaining columns only separate rows that are otherwise equal). The
    cleaned rows are saved once, since the gate and the range sort read them
    several times.
    """
    accepted = I.passing_batches(checkpointed(cleaned))
    order = [
        F.col("GDP").desc(), F.col("release"), F.col("Country"), F.col("page_id"),
        F.col("Year"), F.col("Region"),
    ]
    return dense_ids(accepted, "id", order, last_id).select("id", *I.CLEAN_COLUMNS)


# --- history of period snapshots -------------------------------------------------------


def period_snapshots(cleaned: DataFrame) -> DataFrame:
    """One row per (country, year, quarter) from cleaned rows.

    year and quarter come from the release (``2024-10`` is 2024, quarter 4);
    gdp is the key's largest GDP and region its greatest non-null Region.
    """
    month = F.substring("release", 6, 2).cast("int")
    keyed = cleaned.select(
        F.col("Country").alias("country"),
        F.substring("release", 1, 4).cast("int").alias("year"),
        F.ceil(month / 3).cast("int").alias("quarter"),
        "Region",
        "GDP",
    )
    return keyed.groupBy("country", "year", "quarter").agg(
        F.max("Region").alias("region"), F.max("GDP").alias("gdp")
    ).select("country", "year", "quarter", "region", "gdp")


def loaded_periods(spark: SparkSession, path: str) -> list[tuple[int, int]]:
    """Periods marked as loaded. A period is marked only after all its rows are written."""
    if not path_exists(spark, f"{path}-loaded"):
        return []
    marked = spark.read.schema("year INT, quarter INT").parquet(f"{path}-loaded")
    return [(r[0], r[1]) for r in marked.distinct().collect()]


def load_history(snapshots: DataFrame, path: str) -> DataFrame:
    """Add the snapshots of periods not yet in the history at ``path``.

    The history is partitioned by (year, quarter). Periods marked as loaded are
    skipped; the others are written with dynamic partition overwrite and then
    marked. A rerun after a stop finds no mark and replaces the interrupted
    period as a whole, also where renaming a folder is not atomic.
    """
    spark = snapshots.sparkSession
    done = loaded_periods(spark, path)
    fresh = snapshots = checkpointed(snapshots)
    if done:
        key = F.concat_ws("-", F.col("year").cast("string"), F.col("quarter").cast("string"))
        fresh = fresh.where(~key.isin([f"{y}-{q}" for y, q in done]))
    (
        # Rows stay spread over the tasks of the key aggregation; sorting within
        # each task keeps one open file per task, and no period lands on one task.
        fresh.sortWithinPartitions("year", "quarter")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "quarter")
        .parquet(path)
    )
    fresh.select("year", "quarter").distinct().write.mode("append").parquet(f"{path}-loaded")
    return read_history(spark, path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history with the period columns typed as integers."""
    return spark.read.parquet(path).select(
        "country", F.col("year").cast("int"), F.col("quarter").cast("int"), "region", "gdp"
    )


def read_period(spark: SparkSession, path: str, year: int, quarter: int) -> DataFrame:
    """One past period of the history; the filter prunes partitions."""
    return read_history(spark, path).where((F.col("year") == year) & (F.col("quarter") == quarter))


# --- entry points over a folder of input tables -----------------------------------------


def gdp_etl_to_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the JSON job into a new folder; return the records read back."""
    pages, payloads = I.load_inputs(spark, base_dir)
    return etl_to_json(pages, payloads, fresh_path(spark, "gdp_json")).records


def gdp_etl_to_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the table job once into a new table; return the table."""
    pages, payloads = I.load_inputs(spark, base_dir)
    return etl_to_table(pages, payloads, fresh_name("gdp_by_country"), fresh_path(spark, "gdp_table")).table


def surrogate_ids_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense ids 1001.. for the rows of pages that pass the NULL gate."""
    return surrogate_ids(I.cleaned_from(spark, base_dir), 1000)


def gdp_history_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all pages into a new, empty history; return the history."""
    return load_history(period_snapshots(I.cleaned_from(spark, base_dir)), fresh_path(spark, "gdp_history"))


def history_period_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the history, then read period (2023, 2) from it."""
    path = fresh_path(spark, "gdp_history")
    load_history(period_snapshots(I.cleaned_from(spark, base_dir)), path)
    return read_period(spark, path, 2023, 2)
