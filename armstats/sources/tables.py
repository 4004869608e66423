"""Readers for the experiment tables stored as one Parquet file (or folder) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw observation feed, as the weekly uploads arrive.
CAMPAIGN_ROWS_SCHEMA = T.StructType([
    T.StructField("experiment_id", T.LongType()),
    T.StructField("market_id", T.LongType()),
    T.StructField("market_size", T.StringType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("age_of_store", T.LongType()),
    T.StructField("promotion", T.StringType()),
    T.StructField("week", T.LongType()),
    T.StructField("sales_in_thousands", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

RAW_COLUMNS = [f.name for f in CAMPAIGN_ROWS_SCHEMA.fields]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def campaign_rows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "campaign_rows").select(*RAW_COLUMNS)


def experiments(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "experiments")


def promotions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "promotions")


def stores(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stores")


def markets(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "markets")


def analysis_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "analysis_requests")
