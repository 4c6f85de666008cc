"""Read and write a vehicle spec sheet as CSV.

The sheet has a header line whose first cell is empty (the row label column);
the reader names that column ``model`` and applies a fixed schema, so no
inference pass over the data is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

NUMERIC_COLUMNS = ["mpg", "cyl", "disp", "hp", "drat", "wt", "qsec", "vs", "am", "gear", "carb"]

SPEC_SCHEMA = StructType(
    [StructField("model", StringType())]
    + [
        StructField(c, LongType() if c in {"cyl", "hp", "vs", "am", "gear", "carb"} else DoubleType())
        for c in NUMERIC_COLUMNS
    ]
)


def read_spec_csv(spark: SparkSession, path: str, schema: StructType = SPEC_SCHEMA) -> DataFrame:
    """Read a quoted CSV with a header line; the first column becomes ``model``.

    The header line of every file is skipped and the given schema names and
    types the columns. Empty fields read as NULL.
    """
    return (
        spark.read.option("header", True)
        .option("enforceSchema", True)
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


def write_spec_csv(df: DataFrame, path: str) -> None:
    """Write a spec sheet as CSV: an empty first header cell, text quoted, numbers plain, NULL as an empty field."""
    cells = [
        F.concat(F.lit('"'), F.replace(f.name, F.lit('"'), F.lit('\\"')), F.lit('"')) if isinstance(f.dataType, StringType)
        else F.col(f.name).cast("string")
        for f in df.schema.fields
    ]
    header = ",".join(['""', *[f'"{c}"' for c in df.columns[1:]]])
    line = F.concat_ws(",", *[F.coalesce(c, F.lit("")) for c in cells])
    (
        # Lines are complete, so the writer gets a separator and a quote that no line holds.
        df.select(line.alias(header)).write.mode("overwrite").option("header", True)
        .option("sep", "\x01").option("quote", "\x00")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
