"""Table and file sinks: written tables, single-file CSV exports, stored reports.

Jobs write their results with ``write_table`` and hand back the table read
from storage, so later steps start from the written files instead of
recomputing the lineage, and a lost executor never reaches back to the
sources.  Paths are always chosen by the caller or are fresh run folders
under the shared work folder; nothing here deletes a path it did not make.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import materialize


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and read it back.

    Overwrite makes a rerun over the same input give the same table.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def in_one_part(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """``df`` in order, as one partition. All tasks sort; the one that reads the sorted rows part by part holds none of them."""
    return materialize(df.orderBy(*order_by)).coalesce(1)


def export_csv(df: DataFrame, path: str, order_by: Sequence[str]) -> str:
    """Export ``df`` as one headered CSV file in the folder ``path``, in order.

    One task writes the file, so this is meant for report-sized results (one row per
    symbol and day, or per symbol and genre), not raw tables.
    """
    in_one_part(df, order_by).write.mode("overwrite").option("header", True).csv(path)
    return path


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a headered CSV export back with the schema it was written from."""
    return spark.read.schema(schema).option("header", True).csv(path)


def exists(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches ``pattern``, in whatever store Spark reads it from."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a write to ``folder`` was finished: Spark then leaves a file named ``_SUCCESS``."""
    return exists(spark, f"{folder}/_SUCCESS")


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    stored = spark.read.parquet(path) if is_complete(spark, path) else None
    return None if stored is None or stored.isEmpty() else stored


def stored_or_computed(spark: SparkSession, path: str, compute: Callable[[], DataFrame],
                       partition_by: Sequence[str] = ()) -> DataFrame:
    """Reuse the table stored at ``path`` if it was written completely and is not empty.

    Otherwise compute it, store it at ``path`` and return the stored table.
    ``path`` should encode every parameter the result depends on.
    """
    stored = _stored(spark, path)
    if stored is not None:
        return stored
    return write_table(compute(), path, partition_by)
