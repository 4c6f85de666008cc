"""Reports on who sells, who buys and what is bought together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.operators.hierarchy import totals_below
from tablekit.operators.ranking import rank_in_group
from tablekit.plans.store import distinct_invoices
from tablekit.sources.catalog import checkpointed, folder_names, fresh_path, read_table

TEAM_REVENUE_ROLLUP_SQL = """
WITH RECURSIVE team(boss, member) AS (
    SELECT EmployeeId, EmployeeId FROM employees
    UNION
    SELECT team.boss, e.EmployeeId FROM team JOIN employees e ON e.ReportsTo = team.member
), own AS (
    SELECT e.EmployeeId, coalesce(sum(i.Total), 0) AS revenue
    FROM employees e
    LEFT JOIN customers c ON c.SupportRepId = e.EmployeeId
    LEFT JOIN (SELECT DISTINCT InvoiceId, CustomerId, Total FROM invoices) i ON i.CustomerId = c.CustomerId
    GROUP BY e.EmployeeId
)
SELECT e.EmployeeId, e.FirstName, e.LastName, count(*) AS team_size,
       any_value(mine.revenue)::DECIMAL(20, 2) AS own_revenue, sum(own.revenue)::DECIMAL(20, 2) AS team_revenue
FROM employees e JOIN team ON team.boss = e.EmployeeId JOIN own ON own.EmployeeId = team.member
JOIN own mine ON mine.EmployeeId = e.EmployeeId
GROUP BY e.EmployeeId, e.FirstName, e.LastName
"""


def team_revenue(employees: DataFrame, customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per employee, the revenue from their own customers and from those of everyone below them.

    Invoices are summed per customer before they meet employees, so a customer with very many costs no more than another.
    """
    money = "decimal(20,2)"
    bought = distinct_invoices(invoices, ["CustomerId", "Total"]).groupBy("CustomerId").agg(F.sum("Total").alias("spent"))
    own = customers.join(bought, "CustomerId").groupBy(F.col("SupportRepId").alias("EmployeeId")).agg(F.sum("spent").cast(money).alias("own_revenue"))
    people = checkpointed(employees.join(own, "EmployeeId", "left").select(
        "EmployeeId", "FirstName", "LastName", "ReportsTo", F.coalesce("own_revenue", F.lit(0)).cast(money).alias("own_revenue")))
    teams = totals_below(
        people.select(F.col("EmployeeId").alias("id"), F.col("ReportsTo").alias("parent"), F.lit(1).cast("long").alias("team_size"), F.col("own_revenue").alias("team_revenue")),
        ["team_size", "team_revenue"])
    return people.join(teams.withColumnRenamed("id", "EmployeeId"), "EmployeeId").select(
        "EmployeeId", "FirstName", "LastName", "team_size", "own_revenue", F.col("team_revenue").cast(money).alias("team_revenue"))


def team_revenue_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue of every employee and of their whole team."""
    return team_revenue(*(read_table(spark, base_dir, t) for t in ("employees", "customers", "invoices")))


SALES_TOTALS_SQL = """
SELECT BillingCountry, year(InvoiceDate)::INT AS year,
       CASE grouping(BillingCountry, year(InvoiceDate)) WHEN 0 THEN 'country and year' WHEN 1 THEN 'country' WHEN 2 THEN 'year' ELSE 'all' END AS level,
       sum(Total) AS revenue, count(*) AS invoices
FROM (SELECT DISTINCT InvoiceId, BillingCountry, InvoiceDate, Total FROM invoices)
GROUP BY GROUPING SETS ((BillingCountry, year(InvoiceDate)), (BillingCountry), (year(InvoiceDate)), ())
"""


def sales_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue by country and year, by either and in all, each with its ``level``.

    ``level`` tells a total over all countries from the sales of invoices without one.
    """
    bought = distinct_invoices(read_table(spark, base_dir, "invoices"), ["BillingCountry", "InvoiceDate", "Total"])
    country, year = F.col("BillingCountry"), F.col("year")
    level = F.when(F.grouping_id() == 0, "country and year").when(F.grouping_id() == 1, "country").when(F.grouping_id() == 2, "year").otherwise("all")
    return bought.withColumn("year", F.year("InvoiceDate")).groupingSets([[country, year], [country], [year], []], country, year).agg(
        level.alias("level"), F.sum("Total").alias("revenue"), F.count("*").alias("invoices")).select("BillingCountry", "year", "level", "revenue", "invoices")


# --- customers of any period ------------------------------------------------------------

#: Sketches with 2^14 registers take up to 16 KB each and err by about 0.8 %.
SKETCH_SIZE = 14


def _months_with_customers(invoices: DataFrame) -> DataFrame:
    known = invoices.where("InvoiceDate IS NOT NULL AND CustomerId IS NOT NULL")
    return known.groupBy(F.trunc("InvoiceDate", "month").alias("month")).agg(F.hll_sketch_agg("CustomerId", F.lit(SKETCH_SIZE)).alias("customers"))


def stored_months(spark: SparkSession, path: str) -> DataFrame | None:
    """``month`` and the sketch of its ``customers``, as the last complete load left them; None before the first."""
    done = [n for n in folder_names(spark, path) if folder_names(spark, f"{path}/{n}").count("_SUCCESS")]
    return spark.read.parquet(f"{path}/{max(done)}") if done else None


def add_invoices(spark: SparkSession, path: str, invoices: DataFrame) -> None:
    """Adds invoices to the monthly summaries under ``path``, without reading any old invoice.

    Each load writes all months anew, a few kilobytes each, into a folder of its
    own. A stopped load leaves the last complete one in force, and an invoice loaded again changes nothing.
    """
    new, old = _months_with_customers(invoices), stored_months(spark, path)
    if old is not None:
        new = new.union(old).groupBy("month").agg(F.hll_union_agg("customers").alias("customers"))
    new.coalesce(1).write.mode("overwrite").parquet(f"{path}/load={len(folder_names(spark, path)):08d}")


def customers_between(months: DataFrame) -> DataFrame:
    """``first_month``, ``last_month`` and the estimated number of different ``customers`` of every span of months.

    A span takes in one month more than the last, so each sketch is merged once for each first month.
    """
    firsts = [r.month for r in months.select("month").collect()]  # one value per calendar month
    if not firsts:
        return months.select(F.col("month").alias("first_month"), F.col("month").alias("last_month"), F.lit(0.0).alias("customers"))
    begun = F.explode(F.filter(F.array(*map(F.lit, firsts)), lambda m: m <= F.col("month")))
    so_far = F.hll_union_agg("customers").over(Window.partitionBy("first_month").orderBy("month"))
    return months.withColumn("first_month", begun).select(
        "first_month", F.col("month").alias("last_month"), F.hll_sketch_estimate(so_far).cast("double").alias("customers"))


def customers_any_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Different customers in every span of months, from stored monthly summaries."""
    path = fresh_path(spark, "customer-months")
    add_invoices(spark, path, read_table(spark, base_dir, "invoices"))
    return customers_between(stored_months(spark, path))


# --- parts ordered together ---------------------------------------------------------------


def frequent_pairs(baskets: DataFrame, least: int) -> DataFrame:
    """``names`` (two, ascending) that at least ``least`` of the baskets' sorted ``items`` hold, and ``orders``, how many do."""
    return _pairs(baskets).groupBy("names").agg(F.count("*").alias("orders")).where(F.col("orders") >= least)


def _pairs(baskets: DataFrame) -> DataFrame:
    firsts = baskets.select("l_orderkey", "items", F.posexplode("items").alias("place", "first"))
    return firsts.select("l_orderkey", "first", F.explode(F.slice("items", F.col("place") + 2, F.size("items"))).alias("second")).select(
        "l_orderkey", F.array("first", "second").alias("names"))


def candidates_for_larger_sets(baskets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The baskets cut down to ``items`` that may belong to a frequent set of three or more.

    All pairs within such a set are frequent, so each of its names has two frequent partners in the basket.
    """
    ends = F.flatten(F.collect_list("names"))
    met = _pairs(baskets).join(pairs.select("names"), "names").groupBy("l_orderkey").agg(ends.alias("ends")).where("size(ends) >= 6")
    partners = lambda name: F.size(F.filter("ends", lambda end: end == name))
    return met.select(F.filter(F.array_distinct("ends"), lambda name: partners(name) >= 2).alias("items")).where("size(items) >= 3")


def bought_together(lines: DataFrame, parts: DataFrame, per_thousand: int = 4) -> DataFrame:
    """Sets of part names that at least ``per_thousand`` of 1000 orders hold together: ``names``, ``orders`` and ``lift``.

    ``lift`` is how much more often they are ordered together than their own shares would have it.
    Names and pairs are counted directly; larger sets are searched in the few orders that can hold one.
    """
    names = parts.where("p_name IS NOT NULL").select(F.col("p_partkey").alias("l_partkey"), "p_name")
    baskets = checkpointed(lines.select("l_orderkey", "l_partkey").join(names, "l_partkey", "left").groupBy("l_orderkey").agg(F.collect_set("p_name").alias("items")))
    n = baskets.count()
    least = max(1, -(-per_thousand * n // 1000))
    single = checkpointed(baskets.select(F.explode("items").alias("name")).groupBy("name").agg(F.count("*").alias("orders")).where(F.col("orders") >= least))
    common = single.agg(F.collect_list("name").alias("common"))  # few, as each takes its share of the orders
    baskets = baskets.crossJoin(F.broadcast(common)).select("l_orderkey", F.sort_array(F.array_intersect("items", "common")).alias("items"))
    pairs = checkpointed(frequent_pairs(baskets, least))
    larger = checkpointed(candidates_for_larger_sets(baskets, pairs))
    support = min(1.0, (least - 0.5) / max(1, larger.count()))
    found = FPGrowth(itemsCol="items", minSupport=support).fit(larger).freqItemsets.where((F.size("items") > 2) & (F.col("freq") >= least))
    found = pairs.union(checkpointed(found.select(F.sort_array("items").alias("names"), F.col("freq").alias("orders"))))
    shares = single.select("name", (F.col("orders") / n).alias("share"))
    by_chance = found.withColumn("name", F.explode("names")).join(shares, "name").groupBy("names", "orders").agg(
        F.sort_array(F.collect_list("share")).alias("shares"))
    product = F.aggregate("shares", F.lit(1.0), lambda a, b: a * b)
    return by_chance.select("names", "orders", (F.col("orders") / n / product).alias("lift"))


def parts_ordered_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """All sets of parts that are often ordered together."""
    return bought_together(read_table(spark, base_dir, "lineitem"), read_table(spark, base_dir, "part"))


# --- customer segments --------------------------------------------------------------------

CUSTOMER_SEGMENTS_SQL = """
WITH bought AS (
    SELECT CustomerId, max(InvoiceDate)::DATE AS last_purchase, count(*) AS purchases, sum(Total) AS revenue
    FROM (SELECT DISTINCT InvoiceId, CustomerId, InvoiceDate, Total FROM invoices)
    GROUP BY CustomerId
), scored AS (
    SELECT *, (5 - 5 * (rank() OVER (ORDER BY last_purchase DESC) - 1) // count(*) OVER ())::INT AS recency,
           (5 - 5 * (rank() OVER (ORDER BY purchases DESC) - 1) // count(*) OVER ())::INT AS frequency,
           (5 - 5 * (rank() OVER (ORDER BY revenue DESC) - 1) // count(*) OVER ())::INT AS spending
    FROM bought
)
SELECT *, CASE WHEN recency >= 4 AND frequency >= 4 AND spending >= 4 THEN 'best'
               WHEN recency <= 2 AND (frequency >= 4 OR spending >= 4) THEN 'slipping away'
               WHEN recency >= 4 AND frequency <= 2 THEN 'new'
               WHEN recency <= 2 AND frequency <= 2 THEN 'lost'
               ELSE 'regular' END AS segment
FROM scored
"""


def segments(invoices: DataFrame) -> DataFrame:
    """Every customer with an invoice, scored 1 to 5 on how recently, how often and for how much they bought.

    A score tells in which fifth of the customers a value lies, 5 being the best;
    equal values score alike. All three measures are ranked in one distributed sort.
    """
    bought = checkpointed(distinct_invoices(invoices, ["CustomerId", "InvoiceDate", "Total"]).groupBy("CustomerId").agg(
        F.max("InvoiceDate").cast("date").alias("last_purchase"), F.count("*").alias("purchases"), F.sum("Total").alias("revenue")))
    measures = {"recency": F.unix_date("last_purchase"), "frequency": F.col("purchases"), "spending": F.col("revenue")}
    values = F.array(*[F.struct(F.lit(name).alias("measure"), value.cast("decimal(22,2)").alias("value")) for name, value in measures.items()])
    ranked = rank_in_group(bought.select("CustomerId", F.inline(values)), ["measure"], "value", "place")
    score = (5 - F.floor(5 * (F.col("place").cast("long") - 1) / bought.count())).cast("int")
    scores = ranked.groupBy("CustomerId").agg(*[F.max(F.when(F.col("measure") == name, score)).alias(name) for name in measures])
    recency, frequency, spending = map(F.col, measures)
    segment = (
        F.when((recency >= 4) & (frequency >= 4) & (spending >= 4), "best")
        .when((recency <= 2) & ((frequency >= 4) | (spending >= 4)), "slipping away")
        .when((recency >= 4) & (frequency <= 2), "new")
        .when((recency <= 2) & (frequency <= 2), "lost").otherwise("regular"))
    return bought.join(scores, "CustomerId").withColumn("segment", segment)


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers grouped by how recently, how often and for how much they bought."""
    return segments(read_table(spark, base_dir, "invoices"))
