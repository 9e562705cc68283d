"""Named input tables of a data folder (one Parquet table per name).

The log may also be a folder ``pixel_log.json`` of JSON lines, and the
exports ``listings.csv`` and ``accounts.csv``, as they are delivered.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from beaconlake.session import table_path
from beaconlake.sources.dimensions import load_accounts, load_listings, read_export_csv
from beaconlake.sources.log import read_events, read_json_log, read_log


def _parquet_or(read: Callable[[], DataFrame], delivered: Callable[[], DataFrame]) -> DataFrame:
    """The Parquet table, or the delivered files where there is none."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return delivered()


def pixel_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw collector log lines (11 text columns); of JSON lines, those that are whole."""
    return _parquet_or(lambda: read_log(spark, table_path(data_dir, "pixel_log")),
                       lambda: read_json_log(spark, f"{data_dir}/pixel_log.json")[0])


def tracker_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored 13-column events hub."""
    return read_events(spark, table_path(data_dir, "tracker_events"))


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parquet_or(lambda: spark.read.parquet(table_path(data_dir, "listings")),
                       lambda: read_export_csv(spark, f"{data_dir}/listings.csv"))


def raw_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parquet_or(lambda: spark.read.parquet(table_path(data_dir, "accounts")),
                       lambda: read_export_csv(spark, f"{data_dir}/accounts.csv"))


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed listing dimension."""
    return load_listings(raw_listings(spark, data_dir))


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed account dimension without contact columns."""
    return load_accounts(raw_accounts(spark, data_dir))


def ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "ip_ranges"))


def term_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "term_labels"))


def visitor_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hub rows of web visitors over several weeks."""
    return read_events(spark, table_path(data_dir, "visitor_events"))


def market_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "market_listings"))


def property_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property type names by the codes of the listing exports."""
    return spark.read.parquet(table_path(data_dir, "property_types"))


def typed_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """What visitors typed into the search box."""
    return spark.read.parquet(table_path(data_dir, "typed_searches"))
