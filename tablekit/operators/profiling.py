"""Dataset profiling: column summaries, histograms and correlations.

Each profile is one distributed aggregation over the data with all columns in
the same pass (map-side partial aggregates, one small final row), reshaped to
long form with ``stack``. Only results of a size fixed by the number of
columns or by ``k`` ever reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.sources.catalog import checkpointed

QUARTILES = [0.25, 0.5, 0.75]


def measure(name: str) -> Column:
    """A numeric column as a double, with NaN read as a missing value (NULL)."""
    x = F.col(name).cast("double")
    return F.when(~F.isnan(x), x)


def _stack(pairs: Sequence[tuple[str, str]], out_cols: str) -> Column:
    """``stack`` of (label, expression-string) pairs to rows of ``out_cols``."""
    body = ", ".join(f"'{label}', {expr}" for label, expr in pairs)
    return F.expr(f"stack({len(pairs)}, {body}) AS ({out_cols})")


def column_profile(df: DataFrame) -> DataFrame:
    """Position, name, Spark type name and non-null count of every column."""
    fields = df.schema.fields
    counts = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = ", ".join(
        f"{i}, '{f.name}', '{f.dataType.simpleString().lower()}', c{i}" for i, f in enumerate(fields)
    )
    return counts.select(
        F.expr(f"stack({len(fields)}, {rows}) AS (position, column, dtype, non_null)")
    ).select(F.col("position").cast("int"), "column", "dtype", F.col("non_null").cast("long"))


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = QUARTILES) -> DataFrame:
    """Exact quantiles of every column, ``(column, p, value)``, linear interpolation.

    For ``n`` non-null values sorted ascending, quantile ``p`` sits at rank
    ``h = (n - 1) * p`` and is ``x[floor h] + (h - floor h) * (x[ceil h] - x[floor h])``.
    Equal values are counted first, so a value that most rows share is one
    row from then on. Running counts over the range-partitioned distinct values
    give each value the ranks it holds, and the two ranks per quantile and
    column are looked up by a join with a table of ``len(columns) * len(probs)
    * 2`` rows (broadcast; its size is fixed by the arguments).
    """
    counted = _long_values(df, columns).groupBy("column", "x").agg(F.count(F.lit(1)).alias("n"))
    placed = checkpointed(
        counted.orderBy("column", "x")
        .withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id())
    )
    # One row per partition and column; few enough for a single ordered window.
    parts = placed.groupBy("column", "part").agg(F.sum("n").alias("n"))
    before = Window.partitionBy("column").orderBy("part")
    offsets = parts.select("column", "part", (F.sum("n").over(before) - F.col("n")).alias("offset"))
    within = Window.partitionBy("column", "part").orderBy("at")
    ranked = placed.withColumn("upto", F.sum("n").over(within)).join(F.broadcast(offsets), ["column", "part"]).select(
        "column", "x", (F.col("offset") + F.col("upto") - F.col("n")).alias("first"), (F.col("offset") + F.col("upto")).alias("end"))
    h = (F.col("total") - 1) * F.col("p")
    targets = (
        parts.groupBy("column").agg(F.sum("n").alias("total"))
        .withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
        .select("column", "p", (h - F.floor(h)).alias("frac"), F.floor(h).alias("lo"), F.ceil(h).alias("hi"))
    )
    ranks = targets.select("column", "p", "frac", "lo", F.explode(F.array("lo", "hi")).alias("rank"))
    picked = ranked.join(F.broadcast(ranks), "column").where((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end")))
    lo, hi = F.min("x"), F.max("x")
    return picked.groupBy("column", "p", "frac").agg(lo.alias("a"), hi.alias("b")).select(
        "column", "p", (F.col("a") + F.col("frac") * (F.col("b") - F.col("a"))).alias("value"))


def describe_numeric(df: DataFrame, columns: Sequence[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each column.

    ``exact=True`` interpolates linearly between neighbouring ranks
    (:func:`exact_quantiles`). ``exact=False`` uses the bounded
    ``percentile_approx`` sketch in the moments pass; it returns values present
    in the column within ``1/accuracy`` rank error.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = measure(c)
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
        if not exact:
            aggs.append(F.percentile_approx(x, QUARTILES, accuracy).alias(f"q{i}"))
    one = df.agg(*aggs)
    q = (lambda i: f"q{i}[0], q{i}[1], q{i}[2]") if not exact else (lambda i: "NULL, NULL, NULL")
    rows = ", ".join(
        f"'{c}', n{i}, mean{i}, std{i}, min{i}, {q(i)}, max{i}" for i, c in enumerate(columns)
    )
    out = one.select(
        F.expr(f"stack({len(columns)}, {rows}) AS (column, count, mean, std, min, q25, q50, q75, max)")
    )
    if exact:
        qs = exact_quantiles(df, columns, QUARTILES).groupBy("column").agg(
            *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(name)
              for p, name in zip(QUARTILES, ["q25", "q50", "q75"])]
        )
        # Both sides hold one row per column.
        out = out.drop("q25", "q50", "q75").join(F.broadcast(qs), "column", "left")
    return out.select(
        "column",
        F.col("count").cast("long"),
        *[F.col(c).cast("double") for c in ["mean", "std", "min", "q25", "q50", "q75", "max"]],
    )


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, x)`` for every non-null value, by ``unpivot`` (no shuffle)."""
    casted = df.select(*[measure(c).alias(c) for c in columns])
    return casted.unpivot([], list(columns), "column", "x").where(F.col("x").isNotNull())


def column_histograms(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width histograms of every column, empty bins included.

    Edges are ``lo + i * ((hi - lo) / bins)``; bin ``i`` holds
    ``e_i <= x < e_(i+1)`` and the last bin also holds ``hi``. A constant
    column spans ``lo - 0.5 .. hi + 0.5``. The per-column range comes from one
    aggregate (one row per column, broadcast by construction); values are
    binned in place and counted with a partial aggregate, then joined to the
    full ``column x bin`` grid so empty bins show 0.
    """
    values = _long_values(df, columns)
    stats = values.groupBy("column").agg(F.min("x").alias("lo0"), F.max("x").alias("hi0"))
    same = F.col("lo0") == F.col("hi0")
    ranges = stats.select(
        "column",
        F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)

    def edge(i: Column) -> Column:
        return F.col("lo") + i * F.col("w")

    guess = F.least(F.greatest(F.floor((F.col("x") - F.col("lo")) / F.col("w")), F.lit(0)), F.lit(bins - 1))
    # Correct the float guess against the edges themselves, so binning follows e_i exactly.
    fixed = (
        F.when((guess > 0) & (F.col("x") < edge(guess)), guess - 1)
        .when((guess < bins - 1) & (F.col("x") >= edge(guess + 1)), guess + 1)
        .otherwise(guess)
    )
    binned = values.join(F.broadcast(ranges), "column").select("column", fixed.cast("int").alias("bin"))
    counts = binned.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("column", "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    grid = grid.select(
        "column",
        F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin")).alias("lower"),
        edge(F.col("bin") + 1).alias("upper"),
    )
    return grid.join(counts, ["column", "bin"], "left").select(
        "column", "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns, diagonal included.

    Pairwise-complete rows; NULL (never an error) when fewer than two rows
    or a constant column: ``corr`` would raise a division by zero under ANSI
    mode, so r is ``try_divide`` of the co-moments ``regr_sxy`` and
    ``sqrt(regr_sxx * regr_syy)``. All pairs come from one global aggregation
    pass (partial co-moments per task, one small final merge), then ``stack``.
    """
    x = {c: measure(c) for c in columns}
    aggs = []
    for i, a in enumerate(columns):
        aggs.append(F.when(F.regr_sxx(x[a], x[a]) > 0, F.lit(1.0)).alias(f"d{i}"))
    for i, j in combinations(range(len(columns)), 2):
        a, b = columns[i], columns[j]
        sxy = F.regr_sxy(x[b], x[a])
        denom = F.sqrt(F.regr_sxx(x[b], x[a]) * F.regr_syy(x[b], x[a]))
        aggs.append(F.try_divide(sxy, denom).alias(f"p{i}_{j}"))
    one = df.agg(*aggs)
    rows = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            ref = f"d{i}" if i == j else (f"p{i}_{j}" if i < j else f"p{j}_{i}")
            rows.append(f"'{a}', '{b}', CAST({ref} AS DOUBLE)")
    return one.select(F.expr(f"stack({len(rows)}, {', '.join(rows)}) AS (col_a, col_b, r)"))


def correlation_ranking(matrix: DataFrame, keep_perfect: bool = False) -> DataFrame:
    """Off-diagonal pairs by ``|r|`` descending, each pair in both orders.

    Pairs whose ``|r|`` rounds (12 places) to 1 are dropped, which drops the
    diagonal; ``keep_perfect`` keeps perfectly correlated distinct pairs.
    """
    ranked = matrix.where(F.col("r").isNotNull()).withColumn("abs_r", F.abs("r"))
    if keep_perfect:
        ranked = ranked.where(F.col("col_a") != F.col("col_b"))
    else:
        ranked = ranked.where(F.round("abs_r", 12) != 1)
    return ranked.select("col_a", "col_b", "abs_r").orderBy(F.col("abs_r").desc())


def top_correlated_pairs(matrix: DataFrame, k: int = 4) -> DataFrame:
    """The ``k`` strongest pairs, one order per pair (``col_a < col_b``)."""
    ranked = matrix.where(F.col("r").isNotNull() & (F.col("col_a") < F.col("col_b")))
    ranked = ranked.withColumn("abs_r", F.abs("r")).where(F.round("abs_r", 12) != 1)
    return ranked.orderBy(F.col("abs_r").desc(), "col_a", "col_b").limit(k).select(
        "col_a", "col_b", "r", "abs_r"
    )


def pair_points(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """``(col_a, col_b, x, y)`` for each pair and each row where both are present.

    Narrow: every row emits one point per pair through ``inline``; no join.
    """
    points = F.array(
        *[
            F.struct(
                F.lit(a).alias("col_a"),
                F.lit(b).alias("col_b"),
                measure(a).alias("x"),
                measure(b).alias("y"),
            )
            for a, b in pairs
        ]
    )
    if not pairs:
        return df.select(
            F.lit(None).cast("string").alias("col_a"), F.lit(None).cast("string").alias("col_b"),
            F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("y"),
        ).limit(0)
    return df.select(F.inline(points)).where(F.col("x").isNotNull() & F.col("y").isNotNull())


def pair_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number of rows per observed key combination; rows with a NULL key left out."""
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """:func:`pair_counts`, most frequent first, then by the keys."""
    return pair_counts(df, keys).orderBy(F.col("count").desc(), *keys)


def crosstab(df: DataFrame, row: str, col: str, most_columns: int = 200) -> DataFrame:
    """Contingency table of ``row`` by ``col`` with 0 in empty cells.

    One column ``<col>_<value>`` per value present, in order; rows with a NULL
    key are left out. More than ``most_columns`` values raise an error.
    """
    kept = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    values = [r[0] for r in kept.select(col).distinct().orderBy(col).limit(most_columns + 1).collect()]
    if len(values) > most_columns:
        raise ValueError(f"{col} has more than {most_columns} values, too many for columns")
    if not values:
        return kept.select(row).distinct()
    return kept.groupBy(row).agg(
        *[F.count_if(F.col(col) == F.lit(v)).cast("long").alias(f"{col}_{v}") for v in values]
    )


def linear_model(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """``term, coefficient`` of the least-squares model of ``target`` on ``features`` and an intercept.

    Rows with a missing, NaN or infinite value are left out. Two aggregations
    (means, then products of the differences from them) leave a small system of
    equations, whatever the number of rows. Raises ``ValueError`` if the rows
    don't determine every coefficient.
    """
    names = [*features, target]
    finite = lambda c: measure(c).isNotNull() & (F.abs(measure(c)) < float("inf"))
    rows = df.select(*[F.when(finite(c), measure(c)).alias(c) for c in names]).dropna()
    means = rows.agg(*[F.avg(c).alias(c) for c in names]).first()
    if means[target] is None:
        raise ValueError("no complete rows to fit")
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    apart = [F.col(c) - F.lit(means[c]) for c in names]
    sums = rows.agg(*[F.sum(apart[i] * apart[j]) for i, j in pairs]).first()
    products = np.zeros((len(names), len(names)))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value
    scale = np.sqrt(np.diag(products))[:-1]
    if not scale.all() or np.linalg.matrix_rank(scaled := products[:-1, :-1] / np.outer(scale, scale), tol=1e-10) < len(features):
        raise ValueError("the rows don't determine all coefficients")
    slopes = np.linalg.solve(scaled, products[:-1, -1] / scale) / scale
    intercept = means[target] - sum(b * means[c] for b, c in zip(slopes, features))
    terms = [("intercept", float(intercept)), *zip(features, slopes.tolist())]
    return df.sparkSession.createDataFrame(terms, "term STRING, coefficient DOUBLE")
