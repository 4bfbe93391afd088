"""Reading corpus tables and storing intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwarden.sources.store import stored


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of a corpus folder, ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")
