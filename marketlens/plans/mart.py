"""The daily brand table, kept up to date load by load.

A mart folder holds the raw rows of every load (``landed``) and the table made from them (``days``, one folder per date).
A load adds its rows, then makes anew the days that they touch from all rows landed for them; other days are neither read
nor written. So the table depends on the rows alone, not on how or in which order they were loaded.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.bars import clean_daily_bars
from marketlens.operators.brand_days import BRAND_DAY, brand_days
from marketlens.operators.interest import interest_landing
from marketlens.operators.news import daily_news_counts, latest_article_per_day
from marketlens.plans.common import output_dir
from marketlens.session import use_utc
from marketlens.sources.schemas import TABLES
from marketlens.sources.sinks import exists
from marketlens.sources.tables import read_table

#: The day that a raw row counts for.
DAY_OF = {"daily_bars": "bar_date", "news_responses": "request_date", "interest_points": "to_date(observed_at)"}
RAW_TABLES = (*DAY_OF, "listings", "genres")


def _land(rows: DataFrame, name: str, mart_dir: str, load_id: str) -> None:
    """Keep a load's rows, ordered by day within months so that a later read skips most of them."""
    rows = rows.select(*TABLES[name].names)
    if name in DAY_OF:
        rows = rows.withColumn("day", F.expr(DAY_OF[name])).withColumn("month", F.date_format("day", "yyyy-MM"))
        rows = rows.sortWithinPartitions("month", "day")
    writer = rows.write.mode("overwrite")
    (writer.partitionBy("month") if name in DAY_OF else writer).parquet(f"{mart_dir}/landed/{name}/load={load_id}")


def _landed(spark: SparkSession, name: str, mart_dir: str) -> DataFrame:
    fields = [*TABLES[name].fields, T.StructField("load", T.StringType())]
    if name in DAY_OF:
        fields += [T.StructField("day", T.DateType()), T.StructField("month", T.StringType())]
    folder = f"{mart_dir}/landed/{name}"
    if not exists(spark, f"{folder}/load=*/_SUCCESS"):
        return spark.createDataFrame([], T.StructType(fields))
    return spark.read.schema(T.StructType(fields)).parquet(folder)


def _touched_days(spark: SparkSession, mart_dir: str, load_id: str) -> list:
    """Days with rows in a load, and those whose interest belongs to a brand that the load lists. A calendar bounds them."""
    landed = {name: _landed(spark, name, mart_dir) for name in RAW_TABLES}
    new = F.col("load") == load_id
    days = landed["daily_bars"].where(new).select("day")
    for name in ("news_responses", "interest_points"):
        days = days.union(landed[name].where(new).select("day"))
    listed = landed["listings"].where(new).select("symbol")
    days = days.union(landed["interest_points"].join(listed, "symbol", "left_semi").select("day"))
    return sorted(row.day for row in days.where("day is not null").distinct().collect())


def _on(days: list) -> Column:
    return F.col("month").isin(sorted({f"{day:%Y-%m}" for day in days})) & F.col("day").isin(days)


def load_brand_days(spark: SparkSession, portion: dict[str, DataFrame], mart_dir: str, load_id: str | None = None) -> DataFrame:
    """Load a portion of raw rows into the mart and return the whole daily table.

    ``portion`` maps names of raw tables to their new rows; tables may be missing. A load that failed can be repeated under
    its ``load_id``: its rows replace those it had left behind. Rows loaded twice under different ids count twice, as news
    requests made twice do.
    """
    use_utc(spark)
    mart_dir, load_id = mart_dir.rstrip("/"), load_id or uuid.uuid4().hex
    for name, rows in portion.items():
        _land(rows, name, mart_dir, load_id)
    if days := _touched_days(spark, mart_dir, load_id):
        raw = {name: _landed(spark, name, mart_dir) for name in RAW_TABLES}
        raw |= {name: raw[name].where(_on(days)) for name in DAY_OF}
        responses = raw["news_responses"]
        table = brand_days(clean_daily_bars(raw["daily_bars"]), daily_news_counts(responses), latest_article_per_day(responses),
                           interest_landing(raw["interest_points"], raw["listings"], raw["genres"]))
        writer = table.repartition(len(days), "date").write.partitionBy("date")
        if exists(spark, f"{mart_dir}/days/date=*"):
            writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.parquet(f"{mart_dir}/days")
    return read_brand_days(spark, mart_dir)


def read_brand_days(spark: SparkSession, mart_dir: str) -> DataFrame:
    """The daily table of a mart; empty before the first load."""
    if not exists(spark, f"{mart_dir}/days/date=*"):
        return spark.createDataFrame([], BRAND_DAY)
    columns = [column.split()[0] for column in BRAND_DAY.split(", ")]
    return spark.read.schema(BRAND_DAY).parquet(f"{mart_dir}/days").select(*columns)


def daily_brand_mart(spark: SparkSession, tables_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Load all raw rows in ``tables_dir`` into a mart, by default a new one."""
    tables = {name: read_table(spark, tables_dir, name) for name in RAW_TABLES}
    return load_brand_days(spark, tables, output_dir(spark, "brand-mart", mart_dir), "all")
