"""Profiling of the vehicle spec table.

Counts per category pair, contingency tables, summaries, histograms and
correlations of the numeric measures, plus the end-to-end profiling job that
reads a spec sheet CSV and reports the most correlated measure pairs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.text import pair_label as pair_label_text
from tablekit.operators import profiling as P
from tablekit.sources.catalog import read_table
from tablekit.sources.spec_sheet import NUMERIC_COLUMNS, read_spec_csv

PAIR_KEYS = ["gear", "am"]


def _cars(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "car_specs")


PAIR_COUNTS_SQL = """
SELECT gear, am, count(*) AS count FROM car_specs WHERE gear IS NOT NULL AND am IS NOT NULL GROUP BY gear, am
"""


def pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles per observed (gear, am) pair."""
    return P.pair_counts(_cars(spark, base_dir), PAIR_KEYS)


VALUE_COUNTS_SQL = PAIR_COUNTS_SQL + " ORDER BY count DESC, gear, am"


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """(gear, am) frequencies, most frequent first."""
    return P.value_counts(_cars(spark, base_dir), PAIR_KEYS)


PAIR_LABEL_SQL = """
SELECT gear, am, count(*) AS count, '(' || gear || ', ' || am || ')' AS gear_am
FROM car_specs WHERE gear IS NOT NULL AND am IS NOT NULL GROUP BY gear, am
"""


def pair_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """(gear, am) counts with a '(g, a)' text label for charting."""
    return pair_counts(spark, base_dir).withColumn("gear_am", pair_label_text(F.col("gear"), F.col("am")))


CROSSTAB_SQL = """
SELECT gear, count(*) FILTER (WHERE am = 0) AS am_0, count(*) FILTER (WHERE am = 1) AS am_1
FROM car_specs WHERE gear IS NOT NULL AND am IS NOT NULL GROUP BY gear
"""


def crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gear by transmission contingency table, 0 in empty cells."""
    return P.crosstab(_cars(spark, base_dir), "gear", "am")


RENAME_BY_NAME_SQL = """
SELECT model AS vehicle, mpg, cyl, disp, hp, drat, wt, qsec, vs, am AS manual, gear, carb FROM car_specs
"""


def rename_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """car_specs with model renamed vehicle and am renamed manual."""
    return _cars(spark, base_dir).withColumnsRenamed({"model": "vehicle", "am": "manual"})


DROP_COLUMNS_SQL = "SELECT mpg, cyl, disp, hp, drat, wt, qsec, vs, am, gear, carb FROM car_specs"


def drop_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """car_specs without its label column."""
    return _cars(spark, base_dir).drop("model")


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, name, type and non-null count of every car_specs column."""
    return P.column_profile(_cars(spark, base_dir))


def _describe_sql(quartiles: bool) -> str:
    parts = []
    for c in NUMERIC_COLUMNS:
        q = (
            f"quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75"
            if quartiles
            else "NULL AS q25, NULL AS q50, NULL AS q75"
        )
        parts.append(
            f"SELECT '{c}' AS column, count({c}) AS count, avg({c})::DOUBLE AS mean, "
            f"stddev_samp({c})::DOUBLE AS std, min({c})::DOUBLE AS min, {q}, max({c})::DOUBLE AS max "
            "FROM car_specs"
        )
    return "\nUNION ALL\n".join(parts)


DESCRIBE_NUMERIC_SQL = _describe_sql(True)


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of each measure."""
    return P.describe_numeric(_cars(spark, base_dir), NUMERIC_COLUMNS, exact=True)


def describe_numeric_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same summary with bounded-memory approximate quartiles."""
    return P.describe_numeric(_cars(spark, base_dir), NUMERIC_COLUMNS, exact=False)


def _histogram_sql() -> str:
    parts = []
    for c in NUMERIC_COLUMNS:
        parts.append(
            f"""SELECT '{c}' AS column, b.i::INTEGER AS bin, r.lo + b.i * ((r.hi - r.lo) / 10) AS lower,
       r.lo + (b.i + 1) * ((r.hi - r.lo) / 10) AS upper,
       (SELECT count(*) FROM car_specs v WHERE v.{c} IS NOT NULL
          AND v.{c}::DOUBLE >= r.lo + b.i * ((r.hi - r.lo) / 10)
          AND (b.i = 9 OR v.{c}::DOUBLE < r.lo + (b.i + 1) * ((r.hi - r.lo) / 10))) AS count
FROM (SELECT CASE WHEN min({c}) = max({c}) THEN min({c})::DOUBLE - 0.5 ELSE min({c})::DOUBLE END AS lo,
             CASE WHEN min({c}) = max({c}) THEN max({c})::DOUBLE + 0.5 ELSE max({c})::DOUBLE END AS hi
      FROM car_specs) r, range(10) b(i)
WHERE r.lo IS NOT NULL"""
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_HISTOGRAMS_SQL = _histogram_sql()


def column_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten equal-width bins per measure, empty bins included."""
    return P.column_histograms(_cars(spark, base_dir), NUMERIC_COLUMNS, 10)


def _corr_expr(a: str, b: str) -> str:
    if a == b:
        return f"CASE WHEN regr_sxx({a}, {a}) > 0 THEN 1.0 END"
    return (
        f"CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
        f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END"
    )


CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, ({_corr_expr(a, b)})::DOUBLE AS r FROM car_specs"
    for a in NUMERIC_COLUMNS
    for b in NUMERIC_COLUMNS
)
CORRELATION_RANKING_SQL = f"""
SELECT col_a, col_b, abs(r) AS abs_r FROM ({CORRELATION_MATRIX_SQL})
WHERE r IS NOT NULL AND round(abs(r), 12) <> 1 ORDER BY abs_r DESC
"""
TOP_CORRELATED_PAIRS_SQL = f"""
SELECT col_a, col_b, r, abs(r) AS abs_r FROM ({CORRELATION_MATRIX_SQL})
WHERE r IS NOT NULL AND round(abs(r), 12) <> 1 AND col_a < col_b
ORDER BY abs_r DESC, col_a, col_b LIMIT 4
"""


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r for every ordered pair of measures (121 rows)."""
    return P.correlation_matrix(_cars(spark, base_dir), NUMERIC_COLUMNS)


def correlation_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Off-diagonal correlations by |r|, both orders, perfect ones dropped."""
    return P.correlation_ranking(correlation_matrix(spark, base_dir))


def top_correlated_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four most correlated measure pairs."""
    return P.top_correlated_pairs(correlation_matrix(spark, base_dir), 4)


def mpg_linear_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each measure adds to fuel economy while the others stay the same."""
    return P.linear_model(_cars(spark, base_dir), "mpg", [c for c in NUMERIC_COLUMNS if c != "mpg"])


def top_pair_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """The (x, y) points behind the scatter plot of each top pair.

    The k pair names (a result of fixed size k) are read on the driver; the
    points are then emitted row by row without a join.
    """
    cars = _cars(spark, base_dir)
    top = P.top_correlated_pairs(P.correlation_matrix(cars, NUMERIC_COLUMNS), 4).collect()
    return P.pair_points(cars, [(r["col_a"], r["col_b"]) for r in top])


@dataclass
class ProfileReport:
    """Everything the profiling job produces over one spec sheet."""

    specs: DataFrame
    matrix: DataFrame
    profile: DataFrame
    summary: DataFrame
    gear_by_transmission: DataFrame
    histograms: DataFrame
    ranking: DataFrame
    top_pairs: DataFrame

    def run_all(self, parallel: int = 6) -> dict[str, list]:
        """Compute every part of the report; each is bounded by the column count.

        The profile, summary, contingency table, histograms and ranking hold
        at most a few rows per numeric column, so they are collected as the
        report's printed sections. The cached spec table and correlation
        matrix are filled once first; the sections are independent jobs over
        them and are submitted together, so their fixed costs overlap.
        """
        self.specs.count()
        self.matrix.count()
        parts = {
            "profile": self.profile,
            "summary": self.summary,
            "gear_by_transmission": self.gear_by_transmission,
            "histograms": self.histograms,
            "ranking": self.ranking,
            "top_pairs": self.top_pairs,
        }
        try:
            with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
                futures = {name: pool.submit(df.collect) for name, df in parts.items()}
                return {name: f.result() for name, f in futures.items()}
        finally:
            self.matrix.unpersist()
            self.specs.unpersist()


def profile_spec_sheet(spark: SparkSession, csv_path: str, k: int = 4) -> ProfileReport:
    """End-to-end profiling job: read the CSV sheet, profile it, rank correlations.

    The spec table is read once and cached for the several profile passes;
    the correlation matrix is computed once and shared by the ranking and
    the top pairs.
    """
    specs = read_spec_csv(spark, csv_path).persist()
    matrix = P.correlation_matrix(specs, NUMERIC_COLUMNS).persist()
    return ProfileReport(
        specs=specs,
        matrix=matrix,
        profile=P.column_profile(specs),
        summary=P.describe_numeric(specs, NUMERIC_COLUMNS, exact=True),
        gear_by_transmission=P.crosstab(specs, "gear", "am"),
        histograms=P.column_histograms(specs, NUMERIC_COLUMNS, 10),
        ranking=P.correlation_ranking(matrix),
        top_pairs=P.top_correlated_pairs(matrix, k),
    )
