"""Message-queue records: decoding, quarantine and batch views of the tick feed.

Records carry their queue coordinates (topic, partition, offset, queue time)
and a JSON payload.  Decoding is native: the payload is parsed once into a
VARIANT and each field is taken only when it has the expected JSON type, so a
string ``close`` or a truncated record never fails a job.

Arrival order is ``(kafka_ts, kafka_partition, msg_offset)`` everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.parsing import decode_fields, json_variant, parse_event_time

COORDINATES = ["topic", "kafka_partition", "msg_offset", "kafka_ts"]
TICK_COLUMNS = COORDINATES + ["symbol", "event_time", "ts", "open", "high", "low", "close", "volume"]
NEWS_COLUMNS = COORDINATES + ["symbol", "event_time", "ts", "headline", "source"]
TICK_NUMBERS = [("open", "double"), ("high", "double"), ("low", "double"), ("close", "double"),
                ("volume", "bigint")]
NOT_AN_OBJECT = "not a JSON object"
# Microsecond timestamps with an explicit zone, so encoded records round-trip.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def arrival() -> Column:
    """Sort key of arrival order: queue time, then partition, then offset."""
    return F.struct("kafka_ts", "kafka_partition", "msg_offset")


def later_first(prefix: str = "") -> list[Column]:
    """Sort keys of falling arrival order: among ticks of one time the last to arrive comes first."""
    columns = [F.unix_micros(F.col(f"{prefix}kafka_ts")), F.col(f"{prefix}kafka_partition"), F.col(f"{prefix}msg_offset")]
    return [(-column).alias(f"later_{k}") for k, column in enumerate(columns)]


def _with_computed(rows: DataFrame, *columns: Column) -> DataFrame:
    """Add ``columns``, worked out once a row.

    They are made by a generator, so that expressions and filters that use them don't copy what makes them into themselves.
    """
    return rows.select("*", F.inline(F.array(F.struct(*columns))))


def _decoded(messages: DataFrame, text_fields, number_fields) -> DataFrame:
    parsed = _with_computed(messages.select(*COORDINATES, "value"), json_variant("value").alias("payload"))
    fields = _with_computed(parsed, *decode_fields("payload", text_fields, number_fields)).drop("payload")
    return _with_computed(fields.withColumnRenamed("timestamp", "event_time"), parse_event_time("event_time").alias("ts"))


def decode_ticks(messages: DataFrame) -> DataFrame:
    """Every tick message with its decoded fields and an ``is_object`` flag.

    Values that are not JSON objects keep their row with NULL fields, which is
    what the live enrichment needs; ``tick_decode`` drops them.
    """
    d = _decoded(messages, ["timestamp", "symbol"], TICK_NUMBERS)
    return d.select(*TICK_COLUMNS, "value", "is_object")


def decode_news(messages: DataFrame) -> DataFrame:
    """Every headline message with its decoded fields and an ``is_object`` flag.

    The sender's own ``sentiment`` field is never read.
    """
    d = _decoded(messages, ["timestamp", "headline", "source", "symbol"], [])
    return d.select(*NEWS_COLUMNS, "value", "is_object")


def tick_decode(messages: DataFrame) -> DataFrame:
    """Typed ticks: one row per message whose value is a JSON object."""
    return decode_ticks(messages).where("is_object").select(*TICK_COLUMNS)


def news_message_decode(messages: DataFrame) -> DataFrame:
    """Typed headline messages: one row per message whose value is a JSON object."""
    return decode_news(messages).where("is_object").select(*NEWS_COLUMNS)


def quarantine(decoded: DataFrame) -> DataFrame:
    """Messages that could not be decoded, with their coordinates and a reason."""
    return (decoded.where(~F.col("is_object"))
            .select("topic", "kafka_partition", "msg_offset", "kafka_ts",
                    F.lit(NOT_AN_OBJECT).alias("reason")))


def timed_ticks(messages: DataFrame) -> DataFrame:
    """Decoded ticks with a symbol and a usable event time, plus their minute.

    The raw ``value`` bytes are kept so copies of one payload can be told apart.
    """
    return (decode_ticks(messages).where(F.col("is_object") & F.col("symbol").isNotNull()
                                         & F.col("ts").isNotNull())
            .drop("is_object").withColumn("minute", F.date_trunc("minute", "ts")))


def high_water_mark(messages: DataFrame) -> DataFrame:
    """Per symbol, the latest event time seen and the number of timed ticks."""
    return (timed_ticks(messages).groupBy("symbol")
            .agg(F.max("ts").alias("latest_ts"), F.count(F.lit(1)).alias("n_messages"))
            .select("symbol", "latest_ts", F.date_trunc("minute", "latest_ts").alias("latest_minute"),
                    "n_messages"))


def delay_seconds(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    micros = F.unix_micros(F.col(later) if isinstance(later, str) else later) - \
        F.unix_micros(F.col(earlier) if isinstance(earlier, str) else earlier)
    return micros.cast("double") / F.lit(1_000_000.0)


def late_tick_report(messages: DataFrame) -> DataFrame:
    """Per symbol and lateness bucket, message count and the largest delay."""
    d = F.col("delay")
    bucket = (F.when(d < 0, F.lit("early")).when(d < 60, F.lit("under_1m"))
              .when(d < 600, F.lit("under_10m")).when(d < 3600, F.lit("under_1h"))
              .otherwise(F.lit("over_1h")))
    return (timed_ticks(messages).select("symbol", delay_seconds("kafka_ts", "ts").alias("delay"))
            .groupBy("symbol", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n_messages"), F.max("delay").alias("max_delay_seconds")))


def duplicate_message_report(*topics: DataFrame) -> DataFrame:
    """Groups of identical (topic, key, value) records delivered more than once.

    The grouping key includes the value bytes, so copies of one record meet in
    one reducer while distinct records spread evenly; partial aggregation on
    the map side keeps the shuffle to one row per record and partition.
    """
    cols = ["topic", "msg_key", "value", "kafka_partition", "msg_offset", "kafka_ts"]
    union = topics[0].select(*cols)
    for t in topics[1:]:
        union = union.unionByName(t.select(*cols))
    grouped = union.groupBy("topic", "msg_key", "value").agg(
        F.min(F.struct("kafka_partition", "msg_offset")).alias("first"),
        F.count(F.lit(1)).alias("n_copies"),
        F.min("kafka_ts").alias("first_kafka_ts"),
        F.max("kafka_ts").alias("last_kafka_ts"))
    return grouped.where(F.col("n_copies") > 1).select(
        "topic", F.col("first.kafka_partition").alias("first_partition"),
        F.col("first.msg_offset").alias("first_offset"), "n_copies", "first_kafka_ts", "last_kafka_ts")


def last_arrival_per_minute(ticks: DataFrame) -> DataFrame:
    """Per (symbol, minute), open and close of the message that arrived last."""
    return (ticks.groupBy("symbol", "minute")
            .agg(F.max_by(F.struct("open", "close"), arrival()).alias("last"))
            .select("symbol", "minute", F.col("last.open").alias("open"), F.col("last.close").alias("close")))


def trailing_window(per_minute: DataFrame, minutes: int = 60) -> DataFrame:
    """Rows whose minute is within ``minutes`` of their symbol's latest minute.

    The latest minute is a grouped maximum joined back on the symbol, so no
    window function gathers a busy symbol into one task.
    """
    latest = per_minute.groupBy("symbol").agg(F.max("minute").alias("latest"))
    return (per_minute.join(latest, "symbol")
            .where(F.col("minute") >= F.col("latest") - F.expr(f"INTERVAL {int(minutes)} MINUTES"))
            .drop("latest"))


def minute_chart_series(messages: DataFrame, minutes: int = 60) -> DataFrame:
    """Per symbol, the trailing hour of minute open and close behind the live chart."""
    per_minute = last_arrival_per_minute(timed_ticks(messages))
    return (trailing_window(per_minute, minutes)
            .select("symbol", "minute", F.date_format("minute", "HH:mm").alias("label"), "open", "close"))


def unique_ticks(ticks: DataFrame) -> DataFrame:
    """One row per distinct tick payload, arriving at its earliest copy.

    Copies of a payload share symbol and event time, hence minute, so the
    input is hash-partitioned once on (symbol, minute) and both this step and
    the minute roll-up after it run without another shuffle.
    """
    first = F.min(F.struct("kafka_ts", "kafka_partition", "msg_offset")).alias("arrival")
    fields = [F.first(c).alias(c) for c in ("ts", "open", "high", "low", "close", "volume")]
    return (ticks.repartition("symbol", "minute")
            .groupBy("symbol", "minute", "value")
            .agg(first, *fields))


def minute_ohlcv(unique: DataFrame) -> DataFrame:
    """One-minute OHLCV bars from unique ticks (open earliest, close latest by ts)."""
    open_key = F.struct("ts", *later_first("arrival."))
    return (unique.groupBy("symbol", "minute").agg(
        F.min_by("open", open_key).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.struct("ts", "arrival")).alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("n_ticks"))
        .select("symbol", "minute", "open", "high", "low", "close", F.col("volume").cast("bigint"), "n_ticks"))


def minute_ohlcv_rollup(messages: DataFrame) -> DataFrame:
    """Batch one-minute bars over every timed tick, however late it arrived."""
    return minute_ohlcv(unique_ticks(timed_ticks(messages)))


def write_minute_bars(bars: DataFrame, path: str) -> None:
    """Write minute bars as a table partitioned by UTC date."""
    (bars.withColumn("date", F.to_date("minute"))
     .write.mode("overwrite").partitionBy("date").parquet(path))


def encode_records(rows: DataFrame, key_col: str = "symbol") -> DataFrame:
    """Rows as queue records: ``key`` the UTF-8 key column, ``value`` UTF-8 JSON.

    NULL fields are left out of the JSON; decoding the value with the row's
    column types gives the row back.
    """
    key = F.when(F.col(key_col).isNotNull(), F.encode(F.col(key_col), "UTF-8"))
    value = F.encode(F.to_json(F.struct(*rows.columns), JSON_OPTIONS), "UTF-8")
    return rows.select(key.cast("binary").alias("key"), value.cast("binary").alias("value"))


def decode_records(records: DataFrame, schema) -> DataFrame:
    """Inverse of ``encode_records`` for a known row schema."""
    return records.select(F.from_json(F.decode("value", "UTF-8"), schema, JSON_OPTIONS).alias("r")).select("r.*")
