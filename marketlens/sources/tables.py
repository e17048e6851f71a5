"""Readers for the landed tables, always with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import use_utc
from marketlens.sources.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``tables_dir`` with its declared schema.

    Reading with a declared schema skips footer inference and fails fast when
    a vendor changes a column type.  Filters and projections applied later are
    pushed into the Parquet scan by Catalyst.
    """
    use_utc(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, dir).daily_bars`` reads that table."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
