"""Batch jobs over the landed message-queue records of the tick and headline topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import messages as msg
from marketlens.plans.common import output_dir
from marketlens.sources.sinks import write_table
from marketlens.sources.tables import read_table


def ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tick_messages")


def headlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "news_messages")


def _land_decoded(decoded: DataFrame, columns: list[str], path: str) -> DataFrame:
    """Land decoded messages in one pass: ``outcome=decoded`` and ``outcome=quarantined``.

    Quarantined messages keep their coordinates and the reason; the decoded
    folder holds the typed rows.  The topic is read once, from its earliest
    offset, and the returned table is the decoded folder.
    """
    outcome = F.when(F.col("is_object"), F.lit("decoded")).otherwise(F.lit("quarantined"))
    reason = F.when(~F.col("is_object"), F.lit(msg.NOT_AN_OBJECT))
    landed = decoded.select(*columns, reason.alias("reason"), outcome.alias("outcome"))
    written = write_table(landed, path, ["outcome"])
    return written.where(F.col("outcome") == "decoded").select(*columns)


def tick_decode(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = output_dir(spark, "tick_decode", out_dir)
    return _land_decoded(msg.decode_ticks(ticks(spark, tables_dir)), msg.TICK_COLUMNS, f"{out}/ticks")


def news_message_decode(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = output_dir(spark, "news_message_decode", out_dir)
    return _land_decoded(msg.decode_news(headlines(spark, tables_dir)), msg.NEWS_COLUMNS, f"{out}/headlines")


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.high_water_mark(ticks(spark, tables_dir))


def late_tick_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.late_tick_report(ticks(spark, tables_dir))


def duplicate_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.duplicate_message_report(ticks(spark, tables_dir), headlines(spark, tables_dir))


def minute_chart_series(spark: SparkSession, tables_dir: str, minutes: int = 60) -> DataFrame:
    return msg.minute_chart_series(ticks(spark, tables_dir), minutes)


def minute_ohlcv_rollup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Minute bars over every timed tick, written as a table partitioned by UTC date."""
    out = output_dir(spark, "minute_ohlcv_rollup", out_dir)
    bars = msg.minute_ohlcv_rollup(ticks(spark, tables_dir))
    path = f"{out}/minute_bars"
    msg.write_minute_bars(bars, path)
    return spark.read.parquet(path).select(*bars.columns)
