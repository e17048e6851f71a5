"""Hand-made cases of message decoding, bars, polarity and streams, with the expected values written out."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.functions.parsing import parse_plain_decimal
from marketlens.functions.polarity import polarity
from marketlens.operators import bars, messages
from marketlens.session import use_utc


@pytest.fixture()
def topic(spark):
    """Made-up messages, one a second, with the given payloads."""
    use_utc(spark)

    def build(payloads):
        rows = [(k, bytes(p)) for k, p in enumerate(payloads)]
        return spark.createDataFrame(rows, "n long, value binary").select(
            F.lit("ticks").alias("topic"), F.lit(0).alias("kafka_partition"), F.col("n").alias("msg_offset"),
            F.timestamp_seconds(F.col("n") + 1_733_000_000).alias("kafka_ts"),
            F.lit(None).cast("binary").alias("msg_key"), "value")

    return build


def test_only_whole_utf8_objects_are_decoded(topic):
    payloads = [b'{"symbol": "A"}', b' {"symbol": "B", "symbol": "C"} ', b'{"symbol": "\xff"}', b'{"symbol": "D"} x',
                b'{"symbol": "E"}{"symbol": "F"}', b'{"symbol": "G"}, {"symbol": "H"}', b'["I"]', b'{"symbol": "J"']
    decoded = {r.msg_offset: r.symbol for r in messages.tick_decode(topic(payloads)).collect()}
    assert decoded == {0: "A", 1: "C"}


def test_payloads_are_parsed_once(topic):
    plan = messages.timed_ticks(topic([b"{}"]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parse_json") <= 2, plan


def test_open_and_close_of_tied_times_come_from_the_later_arrival(topic):
    tick = '{"timestamp": "2024-12-09T15:00:01", "symbol": "A", "open": %d, "close": %d}'
    bar = messages.minute_ohlcv_rollup(topic([(tick % (1, 2)).encode(), (tick % (3, 4)).encode()])).first()
    assert (bar.open, bar.close, bar.n_ticks) == (3.0, 4.0, 2)


def test_plain_decimals_end_with_the_text(spark):
    texts = spark.createDataFrame([("12.5",), ("12.5\n",), ("1,2",)], "t string")
    assert [r[0] for r in texts.select(parse_plain_decimal("t")).collect()] == [12.5, None, None]


def test_contractions_negate(spark):
    texts = spark.createDataFrame([("This isn't good",), ("This is good",), (None,)], "t string")
    score = [r[0] for r in texts.select(polarity("t")).collect()]
    assert score[0] < 0 < score[1] and score[2] == 0


def test_change_is_zero_without_an_open(spark):
    rows = spark.createDataFrame([("A", None, None, 1), ("A", 10.0, None, 1), ("A", 10.0, 11.0, 1)],
                                 "symbol string, open double, close double, volume long")
    stats = {r.metric: r for r in bars.summary_stats(rows).collect()}
    assert (stats["change_pct"].n, stats["change_pct"].min, stats["change_pct"].max) == (2, 0.0, pytest.approx(10.0))
