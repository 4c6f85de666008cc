"""Relational queries over the music store tables.

Customers, employees, invoices, artists, albums, genres and tracks, queried
with filters, joins, subqueries, aggregates, set operations, sorts and limits.
Each query is a function of ``(spark, base_dir)`` returning a lazy DataFrame.
Where a query's result can be stated in plain SQL, the SQL sits beside it as a
``*_SQL`` constant in DuckDB dialect over the same tables; the tests compare
the two.

Scale notes: subquery sides are reduced to distinct keys before a semi or
anti join, so a hot key (one customer holds about a tenth of all invoices)
collapses in the map-side partial aggregate instead of skewing the join;
per-parent counts are aggregated before they are joined to the parent table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions.numeric import mean_half_up
from tablekit.functions.text import like_ascii_ci
from tablekit.operators.pairs import pairs_within_groups
from tablekit.sources.catalog import read_table

CUSTOMER_COLUMNS = (
    "CustomerId, FirstName, LastName, Company, Address, City, State, Country, "
    "PostalCode, Phone, Fax, Email, SupportRepId"
)
TRACK_COLUMNS = "TrackId, Name, AlbumId, MediaTypeId, GenreId, Composer, Milliseconds, Bytes, UnitPrice"
# Lower-casing of ASCII letters only, as the DuckDB side of a LIKE that ignores ASCII case.
_FOLD = "translate({c}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _fold(c: str) -> str:
    return _FOLD.format(c=c)


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


# --- counts and aggregates -------------------------------------------------------

COUNT_ROWS_SQL = """
SELECT count(*) AS n_all, count(*) FILTER (WHERE BillingCountry = 'Arvenia') AS n_arvenia
FROM invoices
"""


def count_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoice rows in total and for one billing country, in one pass."""
    return _t(spark, base_dir, "invoices").agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if(F.col("BillingCountry") == "Arvenia").alias("n_arvenia"),
    )


COUNT_NON_NULL_SQL = "SELECT count(Company) AS n FROM customers"


def count_non_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with a company given (empty text counts)."""
    return _t(spark, base_dir, "customers").agg(F.count("Company").alias("n"))


COUNT_DISTINCT_SQL = "SELECT count(DISTINCT Country) AS Number_of_Countries FROM customers"


def count_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of distinct customer countries, NULL not counted."""
    return _t(spark, base_dir, "customers").agg(F.count_distinct("Country").alias("Number_of_Countries"))


UNIQUE_CARDINALITY_SQL = """
SELECT count(DISTINCT State) + CASE WHEN count(*) FILTER (WHERE State IS NULL) > 0 THEN 1 ELSE 0 END AS n
FROM customers
"""


def unique_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct State values where a missing value counts as one more value."""
    return _t(spark, base_dir, "customers").agg(
        (F.count_distinct("State") + F.when(F.count_if(F.col("State").isNull()) > 0, 1).otherwise(0))
        .cast("long")
        .alias("n")
    )


DISTINCT_VALUES_SQL = "SELECT DISTINCT Country FROM customers"


def distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct customer countries (NULL once if present)."""
    return _t(spark, base_dir, "customers").select("Country").distinct()


MIN_MAX_SQL = "SELECT min(Bytes) AS MinBytes, max(Bytes) AS MaxBytes FROM tracks"


def min_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest and largest track size."""
    return _t(spark, base_dir, "tracks").agg(F.min("Bytes").alias("MinBytes"), F.max("Bytes").alias("MaxBytes"))


SUM_COLUMN_SQL = "SELECT sum(Bytes)::BIGINT AS Total_Bytes_of_Tracks FROM tracks"


def sum_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total bytes of all tracks as an exact 64-bit sum."""
    return _t(spark, base_dir, "tracks").agg(F.sum("Bytes").cast("long").alias("Total_Bytes_of_Tracks"))


SUM_EXPRESSION_SQL = "SELECT sum(Bytes * 10)::BIGINT AS Total_Bytes_of_Tracks FROM tracks"


def sum_expression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of ten times the bytes of every track."""
    return _t(spark, base_dir, "tracks").agg(
        F.sum(F.col("Bytes") * 10).cast("long").alias("Total_Bytes_of_Tracks")
    )


AVG_COLUMN_SQL = "SELECT avg(Bytes)::DOUBLE AS Average_Bytes_of_Tracks FROM tracks"


def avg_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean track size as a double."""
    return _t(spark, base_dir, "tracks").agg(F.avg("Bytes").alias("Average_Bytes_of_Tracks"))


GROUP_MAX_SQL = "SELECT GenreId, max(Bytes) AS MaxBytes FROM tracks GROUP BY GenreId"


def group_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest track size per genre (NULL genre is a group)."""
    return _t(spark, base_dir, "tracks").groupBy("GenreId").agg(F.max("Bytes").alias("MaxBytes"))


GROUP_COUNT_SQL = "SELECT Country, count(CustomerId) AS n FROM customers GROUP BY Country ORDER BY n DESC"


def _customers_per_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir, "customers").groupBy("Country").agg(F.count("CustomerId").alias("n"))


def group_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per country, largest first."""
    return _customers_per_country(spark, base_dir).orderBy(F.col("n").desc())


GROUP_COUNT_DISTINCT_SQL = """
SELECT Country, count(DISTINCT City) AS Number_of_Cities FROM customers GROUP BY Country
"""


def group_count_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct cities per customer country."""
    return _t(spark, base_dir, "customers").groupBy("Country").agg(
        F.count_distinct("City").alias("Number_of_Cities")
    )


CHILD_COUNTS_SQL = """
SELECT ar.Name, count(al.AlbumId) AS n_albums
FROM albums al RIGHT JOIN artists ar ON al.ArtistId = ar.ArtistId
GROUP BY ar.Name ORDER BY n_albums DESC
"""


def child_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Albums per artist name, 0 for artists without albums, most first.

    Albums are counted per ``ArtistId`` before the join, so the join moves
    one row per artist instead of one per album (and the hot "various
    artists" key is combined map-side).
    """
    per_artist = _t(spark, base_dir, "albums").groupBy("ArtistId").agg(F.count("AlbumId").alias("c"))
    artists = _t(spark, base_dir, "artists")
    joined = artists.join(per_artist, "ArtistId", "left")
    return (
        joined.groupBy("Name")
        .agg(F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("n_albums"))
        .orderBy(F.col("n_albums").desc())
    )


GROUP_HAVING_SQL = """
SELECT Country, count(CustomerId) AS n FROM customers GROUP BY Country HAVING count(CustomerId) > 3
ORDER BY n DESC
"""


def group_having(spark: SparkSession, base_dir: str) -> DataFrame:
    """Countries with more than three customers, most first."""
    return _customers_per_country(spark, base_dir).where(F.col("n") > 3).orderBy(F.col("n").desc())


SORT_BY_COMPUTED_SQL = """
SELECT Country, count(CustomerId) AS n FROM customers GROUP BY Country ORDER BY n DESC, Country NULLS FIRST
"""


def sort_by_computed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Countries ordered by their customer count, then by name."""
    return _customers_per_country(spark, base_dir).orderBy(F.col("n").desc(), F.col("Country").asc_nulls_first())


ROUND_HALF_UP_SQL = """
SELECT BillingCountry,
       (sign(sum(Total)) * ((abs(sum(Total) * 100)::HUGEINT * 2 + count(Total)) // (2 * count(Total)))
        / 100.0)::DOUBLE AS avg_total
FROM invoices GROUP BY BillingCountry
"""


def round_half_up(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean invoice total per billing country, exact, rounded half up to cents."""
    return _t(spark, base_dir, "invoices").groupBy("BillingCountry").agg(
        mean_half_up(F.col("Total"), 2).alias("avg_total")
    )


# --- projections and scalar functions ----------------------------------------------

SELECT_COLUMNS_SQL = "SELECT LastName, FirstName FROM customers"


def select_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last and first name of every customer, duplicates kept."""
    return _t(spark, base_dir, "customers").select("LastName", "FirstName")


COLUMN_ALIAS_SQL = "SELECT CustomerId AS Customer_ID, CustomerId AS ID, Email FROM customers"


def column_alias(spark: SparkSession, base_dir: str) -> DataFrame:
    """Output columns named by aliases."""
    return _t(spark, base_dir, "customers").select(
        F.col("CustomerId").alias("Customer_ID"), F.col("CustomerId").alias("ID"), "Email"
    )


CONCAT_TEXT_SQL = "SELECT CustomerId, FirstName || ', ' || LastName AS FullName FROM customers"


def concat_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """'First, Last' for every customer; NULL if either part is NULL."""
    return _t(spark, base_dir, "customers").select(
        "CustomerId", F.concat("FirstName", F.lit(", "), "LastName").alias("FullName")
    )


ARITHMETIC_ABS_SQL = """
SELECT TrackId, Bytes * 10 AS bytes_x10, abs(Milliseconds - 240000) AS ms_from_4min FROM tracks
"""


def arithmetic_abs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten times the bytes and the distance of each length from four minutes."""
    return _t(spark, base_dir, "tracks").select(
        "TrackId",
        (F.col("Bytes") * 10).alias("bytes_x10"),
        F.abs(F.col("Milliseconds") - 240000).alias("ms_from_4min"),
    )


CASE_WHEN_SQL = """
SELECT TrackId, Name, Bytes,
       CASE WHEN Bytes > 10000000 THEN 'over 10000000'
            WHEN Bytes = 10000000 THEN 'exactly 10000000'
            ELSE 'under 10000000' END AS BytesText
FROM tracks
"""


def case_when(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label each track as over, exactly at or under 10,000,000 bytes."""
    b = F.col("Bytes")
    label = (
        F.when(b > 10_000_000, "over 10000000")
        .when(b == 10_000_000, "exactly 10000000")
        .otherwise("under 10000000")
    )
    return _t(spark, base_dir, "tracks").select("TrackId", "Name", "Bytes", label.alias("BytesText"))


COALESCE_DEFAULT_SQL = "SELECT CustomerId, coalesce(Company, 'NO COMPANY') AS Company FROM customers"


def coalesce_default(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company, or a default text where it is missing."""
    return _t(spark, base_dir, "customers").select(
        "CustomerId", F.coalesce("Company", F.lit("NO COMPANY")).alias("Company")
    )


# --- filters -----------------------------------------------------------------------

def _customers_where(spark: SparkSession, base_dir: str, cond) -> DataFrame:
    return _t(spark, base_dir, "customers").where(cond)


FILTER_EQUAL_SQL = "SELECT * FROM customers WHERE Country = 'Belmora'"


def filter_equal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers of one country by exact equality."""
    return _customers_where(spark, base_dir, F.col("Country") == "Belmora")


FILTER_COMPARE_SQL = "SELECT * FROM tracks WHERE Milliseconds > 300000"


def filter_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracks longer than five minutes."""
    return _t(spark, base_dir, "tracks").where(F.col("Milliseconds") > 300000)


FILTER_AND_OR_SQL = f"""
SELECT * FROM customers
WHERE Country = 'Arvenia' AND ({_fold('FirstName')} LIKE 'f%' OR {_fold('FirstName')} LIKE 'k%')
"""


def filter_and_or(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers of one country whose first name starts with F or K (ASCII case ignored)."""
    fn = F.col("FirstName")
    return _customers_where(
        spark, base_dir, (F.col("Country") == "Arvenia") & (like_ascii_ci(fn, "F%") | like_ascii_ci(fn, "K%"))
    )


FILTER_NOT_SQL = "SELECT * FROM customers WHERE NOT (Country = 'Arvenia')"


def filter_not(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers outside one country; NULL countries drop out."""
    return _customers_where(spark, base_dir, ~(F.col("Country") == "Arvenia"))


FILTER_IS_NULL_SQL = "SELECT FirstName, LastName FROM customers WHERE Company IS NULL"


def filter_is_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names of customers without a company."""
    return _customers_where(spark, base_dir, F.col("Company").isNull()).select("FirstName", "LastName")


FILTER_IS_NOT_NULL_SQL = "SELECT FirstName, LastName, Company FROM customers WHERE Company IS NOT NULL"


def filter_is_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names of customers with a company."""
    return _customers_where(spark, base_dir, F.col("Company").isNotNull()).select(
        "FirstName", "LastName", "Company"
    )


COUNTRY_LIST = ["Belmora", "Caldris", "São Teral"]
FILTER_IN_LIST_SQL = "SELECT * FROM customers WHERE Country IN ('Belmora', 'Caldris', 'São Teral')"


def filter_in_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose country is in a literal list."""
    return _customers_where(spark, base_dir, F.col("Country").isin(*COUNTRY_LIST))


FILTER_NOT_IN_LIST_SQL = "SELECT * FROM customers WHERE Country NOT IN ('Belmora', 'Caldris', 'São Teral')"


def filter_not_in_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose country is not in the list; NULL countries drop out."""
    return _customers_where(spark, base_dir, ~F.col("Country").isin(*COUNTRY_LIST))


BETWEEN_NUMERIC_SQL = "SELECT * FROM tracks WHERE Bytes BETWEEN 1000000 AND 10000000"


def between_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracks whose size lies in an inclusive byte range."""
    return _t(spark, base_dir, "tracks").where(F.col("Bytes").between(1_000_000, 10_000_000))


NOT_BETWEEN_SQL = "SELECT * FROM customers WHERE CustomerId NOT BETWEEN 10 AND 60"


def not_between(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose id lies outside an inclusive range."""
    return _customers_where(spark, base_dir, ~F.col("CustomerId").between(10, 60))


BETWEEN_TEXT_SQL = "SELECT * FROM customers WHERE LastName BETWEEN 'Ka' AND 'Mi'"


def between_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose last name lies in an inclusive range of code point order."""
    return _customers_where(spark, base_dir, F.col("LastName").between("Ka", "Mi"))


BETWEEN_DATES_SQL = """
SELECT * FROM invoices WHERE InvoiceDate >= TIMESTAMP '2023-01-01' AND InvoiceDate < TIMESTAMP '2023-04-01'
"""


def between_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoices of the first quarter of 2023, the whole last day included."""
    d = F.col("InvoiceDate")
    lo = F.lit("2023-01-01").cast("timestamp_ntz")
    hi = F.lit("2023-04-01").cast("timestamp_ntz")
    return _t(spark, base_dir, "invoices").where((d >= lo) & (d < hi))


LIKE_PERCENT_SQL = f"""
SELECT * FROM customers WHERE {_fold('FirstName')} LIKE 'f%' OR {_fold('FirstName')} LIKE '%s%'
"""


def like_percent(spark: SparkSession, base_dir: str) -> DataFrame:
    """First name starting with f or containing s, ASCII case ignored."""
    fn = F.col("FirstName")
    return _customers_where(spark, base_dir, like_ascii_ci(fn, "f%") | like_ascii_ci(fn, "%s%"))


LIKE_UNDERSCORE_SQL = f"""
SELECT * FROM customers WHERE {_fold('FirstName')} LIKE 'e___' OR {_fold('Country')} LIKE 'u__%'
"""


def like_underscore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four-character first names starting with E, or countries 'U' + at least two more."""
    return _customers_where(
        spark,
        base_dir,
        like_ascii_ci(F.col("FirstName"), "E___") | like_ascii_ci(F.col("Country"), "U__%"),
    )


NOT_LIKE_SQL = f"SELECT * FROM customers WHERE {_fold('FirstName')} NOT LIKE 'k%'"


def not_like(spark: SparkSession, base_dir: str) -> DataFrame:
    """First names not starting with K, ASCII case ignored; NULL names drop out."""
    return _customers_where(spark, base_dir, ~like_ascii_ci(F.col("FirstName"), "K%"))


GLOB_CHAR_CLASS_SQL = "SELECT * FROM customers WHERE regexp_matches(FirstName, '^[a-fA-F]')"


def glob_char_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """First names starting with a letter a-f or A-F, case-sensitive (``GLOB '[a-fA-F]*'``)."""
    return _customers_where(spark, base_dir, F.col("FirstName").rlike("^[a-fA-F]"))


# --- joins and subqueries ----------------------------------------------------------

INNER_JOIN_SQL = """
SELECT t.TrackId, t.Name, t.Composer, a.Title FROM tracks t INNER JOIN albums a ON t.AlbumId = a.AlbumId
"""


def inner_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracks with their album title."""
    tracks = _t(spark, base_dir, "tracks").select("TrackId", "Name", "Composer", "AlbumId")
    albums = _t(spark, base_dir, "albums").select("AlbumId", "Title")
    return tracks.join(albums, "AlbumId").select("TrackId", "Name", "Composer", "Title")


IMPLICIT_JOIN_SQL = """
SELECT t.TrackId, t.Name, g.Name AS genre FROM tracks t, genres g WHERE t.GenreId = g.GenreId
"""


def implicit_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracks with their genre name, written as a comma join with the condition in WHERE.

    Catalyst turns the comma join plus equality into an equi-join.
    """
    return spark.sql(
        "SELECT t.TrackId, t.Name, g.Name AS genre FROM {tracks} t, {genres} g WHERE t.GenreId = g.GenreId",
        tracks=_t(spark, base_dir, "tracks"),
        genres=_t(spark, base_dir, "genres"),
    )


MULTI_TABLE_JOIN_SQL = """
SELECT t.TrackId, t.Name AS track_name, al.Title, t.Composer, ar.Name AS artist_name
FROM tracks t JOIN albums al ON t.AlbumId = al.AlbumId JOIN artists ar ON al.ArtistId = ar.ArtistId
"""


def multi_table_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracks with album title and artist name, joined on the real keys."""
    t = _t(spark, base_dir, "tracks").select("TrackId", F.col("Name").alias("track_name"), "Composer", "AlbumId")
    al = _t(spark, base_dir, "albums").select("AlbumId", "Title", "ArtistId")
    ar = _t(spark, base_dir, "artists").select("ArtistId", F.col("Name").alias("artist_name"))
    return t.join(al, "AlbumId").join(ar, "ArtistId").select(
        "TrackId", "track_name", "Title", "Composer", "artist_name"
    )


def _rep_join(spark: SparkSession, base_dir: str, how: str) -> DataFrame:
    c = _t(spark, base_dir, "customers").select(
        "CustomerId",
        F.concat("FirstName", "LastName").alias("customer_name"),
        "Company",
        "SupportRepId",
    )
    e = _t(spark, base_dir, "employees").select(
        "EmployeeId", F.concat("FirstName", "LastName").alias("rep_name")
    )
    return c.join(e, c["SupportRepId"] == e["EmployeeId"], how).select(
        "CustomerId", "customer_name", "Company", "EmployeeId", "rep_name"
    )


def _rep_join_sql(kind: str) -> str:
    return f"""
SELECT c.CustomerId, c.FirstName || c.LastName AS customer_name, c.Company, e.EmployeeId,
       e.FirstName || e.LastName AS rep_name
FROM customers c {kind} JOIN employees e ON c.SupportRepId = e.EmployeeId
"""


LEFT_JOIN_SQL = _rep_join_sql("LEFT")
RIGHT_JOIN_SQL = _rep_join_sql("RIGHT")
FULL_OUTER_JOIN_SQL = _rep_join_sql("FULL OUTER")


def left_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer with the name of their support representative, if any."""
    return _rep_join(spark, base_dir, "left")


def right_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every employee with the customers they support, or once with NULLs."""
    return _rep_join(spark, base_dir, "right")


def full_outer_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers and employees matched by representative, unmatched rows of both kept."""
    return _rep_join(spark, base_dir, "full")


SELF_JOIN_PAIRS_SQL = """
SELECT a.CustomerId AS id_1, a.FirstName AS name_1, b.CustomerId AS id_2, b.FirstName AS name_2,
       a.City, a.Company
FROM customers a JOIN customers b
  ON a.City = b.City AND a.Company = b.Company AND a.CustomerId <> b.CustomerId
"""


def self_join_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of different customers sharing city and company, in both orders.

    An equi-join on ``(City, Company)`` with the inequality as a residual
    condition; NULL keys never match. The output is quadratic in the size of
    each (city, company) group by definition, so the pairs
    of a group are dealt out as a grid of cells of bounded size.
    """
    c = _t(spark, base_dir, "customers").select("CustomerId", "FirstName", "City", "Company")
    return pairs_within_groups(
        c,
        ["City", "Company"],
        "CustomerId",
        [F.col("a.CustomerId").alias("id_1"), F.col("a.FirstName").alias("name_1")],
        [
            F.col("b.CustomerId").alias("id_2"),
            F.col("b.FirstName").alias("name_2"),
            F.col("a.City").alias("City"),
            F.col("a.Company").alias("Company"),
        ],
    )


IN_SUBQUERY_SQL = "SELECT * FROM customers WHERE CustomerId IN (SELECT CustomerId FROM invoices)"


def _distinct_keys(df: DataFrame, key: str) -> DataFrame:
    # Map-side partial aggregation removes repeats (and hot keys) before the shuffle.
    return df.select(key).distinct()


def in_subquery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with at least one invoice, by a semi-join."""
    inv = _distinct_keys(_t(spark, base_dir, "invoices"), "CustomerId")
    return _t(spark, base_dir, "customers").join(inv, "CustomerId", "left_semi")


ALBUMS_WITH_LARGE_TRACKS_SQL = """
SELECT AlbumId, Title FROM albums WHERE AlbumId IN (SELECT AlbumId FROM tracks WHERE Bytes > 100000000)
"""


def albums_with_large_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Albums holding a track over 100,000,000 bytes (``IN`` subquery, the ``ANY`` form)."""
    big = _distinct_keys(_t(spark, base_dir, "tracks").where(F.col("Bytes") > 100_000_000), "AlbumId")
    return _t(spark, base_dir, "albums").join(big, "AlbumId", "left_semi").select("AlbumId", "Title")


NOT_IN_SUBQUERY_SQL = "SELECT * FROM customers WHERE CustomerId NOT IN (SELECT CustomerId FROM invoices)"


def not_in_subquery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers without invoices, with SQL's null-aware ``NOT IN``.

    An anti-join on distinct keys, gated by a scalar subquery: if the
    subquery holds a NULL key, no row qualifies. Unlike Spark's own null-aware
    anti-join this does not need to broadcast the subquery side.
    """
    invoices = _t(spark, base_dir, "invoices")
    has_null = invoices.select(F.max(F.col("CustomerId").isNull())).scalar()
    keys = _distinct_keys(invoices.where(F.col("CustomerId").isNotNull()), "CustomerId")
    customers = _t(spark, base_dir, "customers").where(F.col("CustomerId").isNotNull())
    return customers.join(keys, "CustomerId", "left_anti").where(~F.coalesce(has_null, F.lit(False)))


EXISTS_CORRELATED_SQL = f"""
SELECT ar.ArtistId, ar.Name FROM artists ar
WHERE EXISTS (SELECT 1 FROM albums al WHERE al.ArtistId = ar.ArtistId AND {_fold('al.Title')} LIKE 'g%')
"""


def exists_correlated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artists with an album whose title starts with G (ASCII case ignored), by ``EXISTS``."""
    hits = _distinct_keys(
        _t(spark, base_dir, "albums").where(like_ascii_ci(F.col("Title"), "G%")), "ArtistId"
    )
    return _t(spark, base_dir, "artists").join(hits, "ArtistId", "left_semi").select("ArtistId", "Name")


ABOVE_AVERAGE_SQL = "SELECT * FROM tracks WHERE Bytes > (SELECT avg(Bytes) FROM tracks)"


def above_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracks larger than the mean track size (uncorrelated scalar subquery)."""
    tracks = _t(spark, base_dir, "tracks")
    return tracks.where(F.col("Bytes") > tracks.select(F.avg("Bytes")).scalar())


ALL_SUBQUERY_SQL = """
SELECT * FROM tracks
WHERE (SELECT count(*) FROM tracks WHERE GenreId = 24) = 0
   OR ((SELECT count(*) FROM tracks WHERE GenreId = 24 AND Bytes IS NULL) = 0
       AND Bytes > (SELECT max(Bytes) FROM tracks WHERE GenreId = 24))
"""


def all_subquery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracks larger than every track of genre 24 (``> ALL``), with SQL's NULL rules.

    One scalar aggregate over the genre gives its size, NULL count and
    maximum; an empty genre lets every row through.
    """
    tracks = _t(spark, base_dir, "tracks")
    s = tracks.where(F.col("GenreId") == 24).select(
        F.struct(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("Bytes").isNull()).alias("nulls"),
            F.max("Bytes").alias("top"),
        )
    ).scalar()
    keep = (s["n"] == 0) | ((s["nulls"] == 0) & (F.col("Bytes") > s["top"]))
    return tracks.where(keep)


# --- set operations ----------------------------------------------------------------

UNION_DISTINCT_SQL = "SELECT LastName FROM customers UNION SELECT LastName FROM employees ORDER BY LastName"


def union_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct last names of customers and employees, sorted."""
    c = _t(spark, base_dir, "customers").select("LastName")
    e = _t(spark, base_dir, "employees").select("LastName")
    return c.union(e).distinct().orderBy("LastName")


UNION_ALL_SQL = """
SELECT LastName FROM customers WHERE Country = 'Arvenia' UNION ALL SELECT LastName FROM employees
ORDER BY LastName
"""


def union_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last names of one country's customers plus all employees, repeats kept, sorted."""
    c = _t(spark, base_dir, "customers").where(F.col("Country") == "Arvenia").select("LastName")
    e = _t(spark, base_dir, "employees").select("LastName")
    return c.union(e).orderBy("LastName")


UNION_TAGGED_SQL = """
SELECT 'Customer' AS Type, LastName FROM customers WHERE Country = 'Arvenia'
UNION ALL SELECT 'Employees', LastName FROM employees
"""


def union_tagged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last names tagged with their origin table."""
    c = _t(spark, base_dir, "customers").where(F.col("Country") == "Arvenia").select(
        F.lit("Customer").alias("Type"), "LastName"
    )
    e = _t(spark, base_dir, "employees").select(F.lit("Employees").alias("Type"), "LastName")
    return c.union(e)


# --- sorts and limits --------------------------------------------------------------

SORT_NUMERIC_SQL = "SELECT * FROM tracks ORDER BY Bytes DESC NULLS LAST"


def sort_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """All tracks, largest first (range-partitioned global sort)."""
    return _t(spark, base_dir, "tracks").orderBy(F.col("Bytes").desc_nulls_last())


SORT_TEXT_SQL = "SELECT * FROM customers ORDER BY LastName ASC NULLS FIRST"


def sort_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """All customers by last name in code point order, NULL first."""
    return _t(spark, base_dir, "customers").orderBy(F.col("LastName").asc_nulls_first())


SORT_MULTI_KEY_SQL = "SELECT * FROM tracks ORDER BY Bytes DESC NULLS LAST, Name ASC"


def sort_multi_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """All tracks by size descending, then name ascending."""
    return _t(spark, base_dir, "tracks").orderBy(F.col("Bytes").desc_nulls_last(), F.col("Name").asc())


def limit_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Any three customers of one country (a plain ``LIMIT``; which rows is open)."""
    return _customers_where(spark, base_dir, F.col("Country") == "Belmora").limit(3)


TOP_K_SQL = "SELECT * FROM customers ORDER BY FirstName DESC NULLS LAST, CustomerId LIMIT 3"


def top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """First three customers by first name descending, ties by id (``TakeOrderedAndProject``)."""
    return _t(spark, base_dir, "customers").orderBy(
        F.col("FirstName").desc_nulls_last(), F.col("CustomerId").asc()
    ).limit(3)


HEAD_ROWS_SQL = "SELECT * FROM tracks ORDER BY TrackId LIMIT 5"


def head_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five tracks with the smallest ids, in id order."""
    return _t(spark, base_dir, "tracks").orderBy("TrackId").limit(5)


TAIL_ROWS_SQL = "SELECT * FROM (SELECT * FROM tracks ORDER BY TrackId DESC LIMIT 5) ORDER BY TrackId"


def tail_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five tracks with the largest ids, in ascending id order."""
    return _t(spark, base_dir, "tracks").orderBy(F.col("TrackId").desc()).limit(5).orderBy("TrackId")


# --- named tables, routines and bound parameters -------------------------------------

TABLE_SCAN_SQL = "SELECT * FROM customers"


def table_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """All of the customers table, looked up by a name in another letter case."""
    _t(spark, base_dir, "customers").createOrReplaceTempView("customers")
    return spark.table("Customers")


def _city_and_postcode(spark: SparkSession, base_dir: str, city: str) -> tuple[str, str | None]:
    """The test arguments: a city and the postal code of its smallest customer id."""
    row = (
        _t(spark, base_dir, "customers")
        .where(F.col("City") == city)
        .orderBy("CustomerId")
        .select("PostalCode")
        .limit(1)
        .collect()
    )
    return city, (row[0][0] if row else None)


TEST_CITY = "Arveniaford 1"

PARAMETERIZED_QUERY_SQL = """
SELECT * FROM customers
WHERE City = 'Arveniaford 1'
  AND PostalCode = (SELECT PostalCode FROM customers WHERE City = 'Arveniaford 1' ORDER BY CustomerId LIMIT 1)
"""
TABLE_FUNCTION_QUERY_SQL = PARAMETERIZED_QUERY_SQL


def run_bound_query(spark: SparkSession, table: str, city: str, postal_code: str | None) -> DataFrame:
    """Customers of a city and postal code, with values and table name bound, not pasted."""
    return spark.sql(
        "SELECT * FROM IDENTIFIER(:table) WHERE City = :city AND PostalCode = :postal_code",
        args={"table": table, "city": city, "postal_code": postal_code},
    )


def parameterized_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """A stored query run with caller-supplied values and table name."""
    _t(spark, base_dir, "customers").createOrReplaceTempView("customers")
    city, postal_code = _city_and_postcode(spark, base_dir, TEST_CITY)
    return run_bound_query(spark, "customers", city, postal_code)


def register_customer_routine(spark: SparkSession, name: str = "customers_at") -> str:
    """Store a SQL table function ``name(city, postal_code)`` over view ``customers``."""
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(p_city STRING, p_postal_code STRING)
        RETURNS TABLE (CustomerId BIGINT, FirstName STRING, LastName STRING,
                       Company STRING, Address STRING, City STRING, State STRING, Country STRING,
                       PostalCode STRING, Phone STRING, Fax STRING, Email STRING, SupportRepId BIGINT)
        RETURN SELECT * FROM customers WHERE City = p_city AND PostalCode = p_postal_code
        """
    )
    return name


def table_function_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """A stored routine with parameters that returns rows, called with test arguments."""
    _t(spark, base_dir, "customers").createOrReplaceTempView("customers")
    name = register_customer_routine(spark)
    city, postal_code = _city_and_postcode(spark, base_dir, TEST_CITY)
    return spark.sql(f"SELECT * FROM {name}(:city, :postal_code)", args={"city": city, "postal_code": postal_code})


NAMED_TOTAL_SQL = "SELECT sum(Bytes)::BIGINT AS total_bytes FROM tracks"


def register_total_bytes(spark: SparkSession, name: str = "total_bytes") -> str:
    """Store a named scalar SQL function returning the current total of ``tracks.Bytes``."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}() RETURNS BIGINT "
        "RETURN (SELECT sum(Bytes) FROM tracks)"
    )
    return name


def named_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total bytes of all tracks through a stored, named scalar function."""
    _t(spark, base_dir, "tracks").createOrReplaceTempView("tracks")
    name = register_total_bytes(spark)
    return spark.sql(f"SELECT CAST({name}() AS BIGINT) AS total_bytes")


# --- reports over cleaned data ---------------------------------------------------------

SALES_BY_COUNTRY_YEAR_SQL = """
SELECT BillingCountry, year(InvoiceDate)::INT AS year, sum(Total) AS revenue, count(*) AS invoices
FROM (SELECT DISTINCT InvoiceId, BillingCountry, InvoiceDate, Total FROM invoices)
GROUP BY BillingCountry, year(InvoiceDate)
"""


def distinct_invoices(invoices: DataFrame, columns: list[str]) -> DataFrame:
    """One row per InvoiceId: repeated deliveries of an invoice are exact copies.

    Only the wanted columns are carried through the de-duplicating shuffle.
    """
    return invoices.select("InvoiceId", *columns).dropDuplicates(["InvoiceId"])


def sales_by_country_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and invoice count per billing country and calendar year, copies removed.

    The de-duplication shuffles on InvoiceId (unique apart from copies, so no
    hot key); the report then aggregates map-side before its own shuffle.
    """
    inv = distinct_invoices(_t(spark, base_dir, "invoices"), ["BillingCountry", "InvoiceDate", "Total"])
    return inv.groupBy("BillingCountry", F.year("InvoiceDate").alias("year")).agg(
        F.sum("Total").alias("revenue"), F.count(F.lit(1)).alias("invoices")
    )


CUSTOMER_COHORT_RETENTION_SQL = """
WITH months AS (
    SELECT DISTINCT CustomerId, date_trunc('month', InvoiceDate)::DATE AS month
    FROM invoices WHERE CustomerId IS NOT NULL AND InvoiceDate IS NOT NULL
), cohorts AS (
    SELECT month, min(month) OVER (PARTITION BY CustomerId) AS cohort_month FROM months
), active AS (
    SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_after, count(*) AS active_customers
    FROM cohorts GROUP BY ALL
)
SELECT *, active_customers / max(active_customers) OVER (PARTITION BY cohort_month) AS retention FROM active
"""


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each month's new customers who buy again, by months since their first invoice.

    Each customer's months are collected as a set, combined map-side, so neither
    repeated deliveries nor a customer with very many invoices matter.
    """
    month = F.trunc("InvoiceDate", "month")
    customers = _t(spark, base_dir, "invoices").where("CustomerId IS NOT NULL AND InvoiceDate IS NOT NULL").groupBy(
        "CustomerId").agg(F.collect_set(month).alias("months"))
    active = customers.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    number = lambda c: 12 * F.year(c) + F.month(c)
    counts = active.groupBy("cohort_month", (number("month") - number("cohort_month")).alias("months_after")).agg(
        F.count("*").alias("active_customers"))
    whole_cohort = F.max("active_customers").over(Window.partitionBy("cohort_month"))  # all are active in month 0
    return counts.withColumn("retention", F.col("active_customers") / whole_cohort)
