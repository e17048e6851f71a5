"""Feed jobs against brute-force pandas versions over the odd and sample tables.

The odd tables hold redelivered messages, non-object payloads, mixed time
formats and NULL fields, so these checks cover the decoding edge cases.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd
import pytest

from marketlens.operators import messages as msg
from marketlens.plans import feeds
from tests.compare import normalised

TIME_FORMAT = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def _event_ts(text):
    if not isinstance(text, str):
        return None
    m = TIME_FORMAT.match(text)
    if not m:
        return None
    frac = (m.group(3) or ".0")[1:].ljust(6, "0")
    try:
        base = dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}").replace(microsecond=int(frac))
    except ValueError:
        return None
    zone = m.group(4)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        base -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return base


def _number(obj, name, integral=False):
    v = obj.get(name)
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    if integral:
        return int(v) if float(v).is_integer() else "skip"
    return float(v)


def _text(obj, name):
    v = obj.get(name)
    return v if isinstance(v, str) else None


def brute_ticks(path: str) -> pd.DataFrame:
    """Every tick message decoded by hand: one row per JSON-object payload."""
    raw = pd.read_parquet(f"{path}/tick_messages.parquet")
    rows = []
    for r in raw.itertuples(index=False):
        try:
            obj = json.loads(r.value.decode("utf-8")) if r.value is not None else None
        except (ValueError, UnicodeDecodeError):
            obj = None
        if not isinstance(obj, dict):
            continue
        rows.append({
            "topic": r.topic, "kafka_partition": int(r.kafka_partition), "msg_offset": int(r.msg_offset),
            "kafka_ts": r.kafka_ts.tz_convert(None).to_pydatetime(), "msg_value": r.value,
            "symbol": _text(obj, "symbol"), "event_time": _text(obj, "timestamp"),
            "ts": _event_ts(_text(obj, "timestamp")),
            "open": _number(obj, "open"), "high": _number(obj, "high"), "low": _number(obj, "low"),
            "close": _number(obj, "close"), "volume": _number(obj, "volume", integral=True)})
    return pd.DataFrame(rows)


def test_tick_decode_matches_hand_decoding(spark, tables_dir):
    want = brute_ticks(tables_dir)
    got = feeds.tick_decode(spark, tables_dir).toPandas()
    assert len(got) == len(want)
    merged = got.merge(want, on=["topic", "kafka_partition", "msg_offset"], suffixes=("", "_want"))
    assert len(merged) == len(want)
    for col in ("symbol", "event_time", "open", "high", "low", "close"):
        a, b = merged[col], merged[f"{col}_want"]
        assert ((a == b) | (a.isna() & b.isna())).all(), col
    vol = merged[merged["volume_want"].astype(str) != "skip"]
    assert ((vol["volume"] == vol["volume_want"]) | (vol["volume"].isna() & vol["volume_want"].isna())).all()
    ts_want = pd.to_datetime(merged["ts_want"])
    assert ((merged["ts"] == ts_want) | (merged["ts"].isna() & ts_want.isna())).all()


def test_undecodable_ticks_are_quarantined(spark, tables_dir, scratch):
    feeds.tick_decode(spark, tables_dir, out_dir=scratch)
    landed = spark.read.parquet(f"{scratch}/ticks")
    total = pd.read_parquet(f"{tables_dir}/tick_messages.parquet")
    assert landed.count() == len(total)
    bad = landed.where("outcome = 'quarantined'")
    assert bad.count() == len(total) - len(brute_ticks(tables_dir))
    assert bad.where("reason IS NULL OR msg_offset IS NULL").count() == 0


def _timed(path):
    t = brute_ticks(path)
    t = t[t["symbol"].notna() & t["ts"].notna()].copy()
    t["ts"] = pd.to_datetime(t["ts"])
    t["minute"] = t["ts"].dt.floor("min")
    return t


def test_minute_ohlcv_rollup_matches_brute_force(spark, tables_dir):
    t = _timed(tables_dir)
    t = t.sort_values(["kafka_ts", "kafka_partition", "msg_offset"])
    # Copies of one payload count once, at their earliest arrival.
    t = t.drop_duplicates(subset=["symbol", "minute", "msg_value"], keep="first")
    rows = []
    for (sym, minute), g in t.groupby(["symbol", "minute"]):
        g = g.assign(order=range(len(g)))
        first = g.sort_values(["ts", "order"]).iloc[0]
        last = g.sort_values(["ts", "order"]).iloc[-1]
        vol = g["volume"].dropna()
        vol = vol[vol.astype(str) != "skip"]
        rows.append((sym, minute.to_pydatetime(), first["open"], g["high"].max(), g["low"].min(), last["close"],
                     int(vol.sum()) if len(vol) else None, len(g)))
    got = feeds.minute_ohlcv_rollup(spark, tables_dir).collect()
    assert normalised(tuple(r) for r in got) == normalised(_nan_to_none(rows))


def _nan_to_none(rows):
    return [tuple(None if isinstance(v, float) and v != v else v for v in r) for r in rows]


def test_minute_chart_series_matches_brute_force(spark, tables_dir):
    t = _timed(tables_dir).sort_values(["kafka_ts", "kafka_partition", "msg_offset"])
    last = t.groupby(["symbol", "minute"]).tail(1)
    latest = last.groupby("symbol")["minute"].transform("max")
    kept = last[last["minute"] >= latest - pd.Timedelta(minutes=60)]
    want = [(r.symbol, r.minute.to_pydatetime(), r.minute.strftime("%H:%M"), r.open, r.close)
            for r in kept.itertuples()]
    got = feeds.minute_chart_series(spark, tables_dir).collect()
    assert normalised(tuple(r) for r in got) == normalised(_nan_to_none(want))
    assert max((len(kept[kept.symbol == s]) for s in kept.symbol.unique()), default=0) <= 61


def test_high_water_mark_matches_brute_force(spark, tables_dir):
    t = _timed(tables_dir)
    want = {s: (g["ts"].max().to_pydatetime(), len(g)) for s, g in t.groupby("symbol")}
    got = {r.symbol: (r.latest_ts, r.n_messages) for r in feeds.high_water_mark(spark, tables_dir).collect()}
    assert got == want


def test_duplicate_messages_match_brute_force(spark, tables_dir):
    frames = [pd.read_parquet(f"{tables_dir}/{name}.parquet") for name in ("tick_messages", "news_messages")]
    both = pd.concat(frames)
    both["k"] = both["msg_key"].map(lambda b: b if b is None else bytes(b))
    both["v"] = both["value"].map(lambda b: b if b is None else bytes(b))
    sizes = both.groupby(["topic", "k", "v"], dropna=False).size()
    want = sorted(int(n) for n in sizes if n > 1)
    got = sorted(r.n_copies for r in feeds.duplicate_message_report(spark, tables_dir).collect())
    assert got == want


def test_encoded_records_round_trip(spark, tables_dir):
    rows = msg.tick_decode(feeds.ticks(spark, tables_dir))
    records = msg.encode_records(rows)
    back = msg.decode_records(records, rows.schema)
    assert normalised(tuple(r) for r in back.collect()) == normalised(tuple(r) for r in rows.collect())
    keys = {bytes(r.key) if r.key is not None else None for r in records.select("key").collect()}
    syms = {s.encode("utf-8") if s is not None else None for (s,) in rows.select("symbol").collect()}
    assert keys == syms
