"""Flatten stored region lookup responses into ``(Country, Region)`` rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Only the fields the lookup uses; other keys in each object are ignored.
ENTRY_SCHEMA = ArrayType(
    StructType(
        [
            StructField("name", StructType([StructField("common", StringType())])),
            StructField("region", StringType()),
        ]
    )
)

# Territories the lookup spells differently from the GDP pages, mapped to the
# pages' spelling.
PAGE_SPELLINGS = {
    "Republic of Quorrland": "Quorrland",
    "Zyphia-Est": "East Zyphia",
    "Wexmoor Federation": "Wexmoor",
}


def flatten_payloads(payloads: DataFrame, body_col: str = "body") -> DataFrame:
    """One row per array element of each JSON payload: ``payload_id, Country, Region``.

    ``from_json`` + ``explode`` run inside whole-stage code generation; an
    absent field or JSON ``null`` becomes SQL NULL.
    """
    entries = payloads.select(
        "payload_id", F.explode(F.from_json(F.col(body_col), ENTRY_SCHEMA)).alias("e")
    )
    return entries.select(
        "payload_id",
        F.col("e.name.common").alias("Country"),
        F.col("e.region").alias("Region"),
    )


def remap_values(df: DataFrame, mapping: Mapping[str, str], columns: list[str]) -> DataFrame:
    """Replace whole cell values equal to a mapping key, in the given columns."""
    return df.replace(dict(mapping), subset=columns)


def region_lookup(payloads: DataFrame) -> DataFrame:
    """Flattened lookup with the known respellings mapped to page spelling."""
    return remap_values(flatten_payloads(payloads), PAGE_SPELLINGS, ["Country", "Region"])
