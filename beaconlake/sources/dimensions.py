"""Listing and account exports: every column arrives as text.

Columns are selected by header name, never by position, because exports
carry dozens of columns whose order changes between dumps. The literal
``NULL`` and the empty string mean a missing value; numbers that do not
parse become NULL. Contact and credential columns never leave the loader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions.fields import clean_text, join_name, parse_utc_text

# Listing columns by target type.
LISTING_TYPES = {
    "id": "string", "submitterId": "string", "listingType": "int", "propertyType": "int", "price": "bigint",
    "address": "string", "localityId": "string", "localityString": "string", "slug": "string",
    "latitude": "double", "longitude": "double", "bedrooms": "int", "bathrooms": "int", "certification": "int",
    "landSize": "bigint", "buildingSize": "bigint", "featureType": "int", "showOnLanding": "int",
    "marketType": "int", "isRemoved": "int", "status": "int", "createdTime": "timestamp", "lastUpdate": "timestamp",
}

# Account columns by target type; email and phone are deliberately absent.
ACCOUNT_TYPES = {
    "id": "string", "username": "string", "firstName": "string", "lastName": "string", "userType": "int",
    "status": "int", "createdTime": "timestamp",
}


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export with a header, quoted commas and every column as text."""
    return (spark.read.option("header", True).option("inferSchema", False).option("multiLine", True)
            .option("escape", '"').csv(path))


def _typed(df: DataFrame, types: dict[str, str]) -> list:
    cols = []
    for name, kind in types.items():
        text = clean_text(F.col(name))
        if kind == "string":
            cols.append(text.alias(name))
        elif kind == "timestamp":
            cols.append(parse_utc_text(text).alias(name))
        else:
            cols.append(text.try_cast(kind).alias(name))
    return cols


def load_listings(raw: DataFrame) -> DataFrame:
    """Typed, clean listing dimension (23 columns selected by name)."""
    return raw.select(*_typed(raw, LISTING_TYPES))


def load_accounts(raw: DataFrame) -> DataFrame:
    """Typed account dimension with ``display_name``, without contact details."""
    return raw.select(*_typed(raw, ACCOUNT_TYPES),
                      join_name(F.col("firstName"), F.col("lastName")).alias("display_name"))
