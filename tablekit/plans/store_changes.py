"""Changes to the store tables and catalog tables created from them.

Inserts, updates and deletes return the table after the statement as a new
DataFrame (Parquet files are not changed in place); the catalog jobs create
external Parquet tables under the session's shared checkpoint folder, each run
under a fresh name and location, and only when the table is absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators import changes as C
from tablekit.sources.catalog import fresh_name, fresh_path, read_table

NEW_ARTIST_NAMES_FIRST = ["Nova Lark"]
NEW_ARTIST_NAMES_SECOND = ["Juno Vey", "Ostra Bell"]


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def insert_names(table: DataFrame, names: list[str], id_col: str, name_col: str) -> DataFrame:
    """``INSERT INTO t(name) VALUES (...), (...)``: ids continue after the stored maximum.

    The new ids are ``max + 1, max + 2, ...`` in the order listed; the maximum
    is a scalar subquery, so nothing is read on the driver.
    """
    spark = table.sparkSession
    top = table.select(F.coalesce(F.max(id_col), F.lit(0)).alias("m")).scalar()
    rows = spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], ["pos", name_col])
    new_rows = rows.select((top + F.col("pos")).cast("long").alias(id_col), F.col(name_col))
    return C.append_rows(table, new_rows)


INSERT_VALUES_SQL = """
SELECT ArtistId, Name FROM artists
UNION ALL SELECT (SELECT max(ArtistId) FROM artists) + 1, 'Nova Lark'
UNION ALL SELECT (SELECT max(ArtistId) FROM artists) + 2, 'Juno Vey'
UNION ALL SELECT (SELECT max(ArtistId) FROM artists) + 3, 'Ostra Bell'
"""


def insert_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert one artist, then two in one statement, naming only ``Name``."""
    artists = _t(spark, base_dir, "artists")
    once = insert_names(artists, NEW_ARTIST_NAMES_FIRST, "ArtistId", "Name")
    return insert_names(once, NEW_ARTIST_NAMES_SECOND, "ArtistId", "Name")


def add_sales_managers(customers: DataFrame, employees: DataFrame) -> DataFrame:
    """``INSERT INTO customers(FirstName, LastName) SELECT ... WHERE Title = 'Sales Manager'``."""
    managers = employees.where(F.col("Title") == "Sales Manager").select(
        "EmployeeId", "FirstName", "LastName"
    )
    return C.append_rows(customers, managers, id_col="CustomerId", order=[F.col("EmployeeId")])


_CUSTOMER_NULL_TAIL = (
    "NULL::VARCHAR AS Company, NULL::VARCHAR AS Address, NULL::VARCHAR AS City, NULL::VARCHAR AS State, "
    "NULL::VARCHAR AS Country, NULL::VARCHAR AS PostalCode, NULL::VARCHAR AS Phone, NULL::VARCHAR AS Fax, "
    "NULL::VARCHAR AS Email, NULL::BIGINT AS SupportRepId"
)


def _managers_sql(source: str) -> str:
    return f"""
SELECT (SELECT max(CustomerId) FROM {source}) + row_number() OVER (ORDER BY EmployeeId) AS CustomerId,
       FirstName, LastName, {_CUSTOMER_NULL_TAIL}
FROM employees WHERE Title = 'Sales Manager'
"""


INSERT_SELECT_SQL = f"SELECT * FROM customers UNION ALL {_managers_sql('customers')}"


def insert_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers plus one new row per sales manager (other columns NULL)."""
    return add_sales_managers(_t(spark, base_dir, "customers"), _t(spark, base_dir, "employees"))


def relocate_customers(customers: DataFrame) -> DataFrame:
    """The two updates of the change script, each seeing the row before it."""
    step1 = C.update_where(
        customers,
        F.col("CustomerId") == 1,
        {"City": F.lit("Harbor 9"), "Country": F.lit("Valdoria")},
    )
    return C.update_where(step1, F.col("Country") == "Arvenia", {"City": F.lit("Arveniaford 1")})


_UPDATED_SQL = """
SELECT CustomerId, FirstName, LastName, Company, Address,
       CASE WHEN Country = 'Arvenia' THEN 'Arveniaford 1' ELSE City END AS City,
       State, Country, PostalCode, Phone, Fax, Email, SupportRepId
FROM (SELECT CustomerId, FirstName, LastName, Company, Address,
             CASE WHEN CustomerId = 1 THEN 'Harbor 9' ELSE City END AS City, State,
             CASE WHEN CustomerId = 1 THEN 'Valdoria' ELSE Country END AS Country,
             PostalCode, Phone, Fax, Email, SupportRepId
      FROM customers)
"""
UPDATE_WHERE_SQL = _UPDATED_SQL


def update_where_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers after a keyed two-column update and a predicate update."""
    return relocate_customers(_t(spark, base_dir, "customers"))


DELETE_WHERE_SQL = """
SELECT * FROM customers WHERE NOT coalesce(CustomerId = 1, false) AND NOT coalesce(State = 'AR-3', false)
"""


def delete_where_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers after deleting id 1 and then State 'AR-3' (NULL State stays)."""
    once = C.delete_where(_t(spark, base_dir, "customers"), F.col("CustomerId") == 1)
    return C.delete_where(once, F.col("State") == "AR-3")


STORE_CHANGE_SCRIPT_SQL = f"""
WITH changed AS (SELECT * FROM ({_UPDATED_SQL}) WHERE NOT coalesce(CustomerId = 1, false))
SELECT * FROM changed UNION ALL {_managers_sql('changed')}
"""


def store_change_script(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store's change script in order: two updates, a delete, an insert from employees."""
    customers = relocate_customers(_t(spark, base_dir, "customers"))
    customers = C.delete_where(customers, F.col("CustomerId") == 1)
    return add_sales_managers(customers, _t(spark, base_dir, "employees"))


# --- catalog tables --------------------------------------------------------------------


def save_as_new_table(df: DataFrame, table: str, path: str) -> DataFrame:
    """``CREATE TABLE IF NOT EXISTS table AS SELECT ...`` as an external Parquet table.

    Writes only when the table is absent (``mode("ignore")``); an existing
    table is left untouched. Returns the table's rows.
    """
    df.write.mode("ignore").format("parquet").option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)


def create_empty_like(df: DataFrame, table: str, path: str) -> DataFrame:
    """Create an empty table with ``df``'s schema unless the table exists."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=path, source="parquet", schema=df.schema)
    return spark.table(table)


CREATE_TABLE_AS_SELECT_SQL = "SELECT * FROM customers WHERE Country = 'Belmora'"


def create_table_as_select_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the customers of one country as a new table (fresh catalog entry)."""
    rows = _t(spark, base_dir, "customers").where(F.col("Country") == "Belmora")
    return save_as_new_table(rows, fresh_name("belmora_customers"), fresh_path(spark, "ctas"))


EMPTY_SCHEMA_COPY_SQL = "SELECT * FROM customers LIMIT 0"


def empty_schema_copy(spark: SparkSession, base_dir: str) -> DataFrame:
    """An empty table with the customers schema."""
    return create_empty_like(
        _t(spark, base_dir, "customers"), fresh_name("customers_empty"), fresh_path(spark, "empty")
    )
