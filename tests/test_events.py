"""Event study, interest lift and genre trend against versions that look at one event or line at a time."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import timedelta
from statistics import mean

import pytest

from marketlens.functions import text as tx
from marketlens.plans import common, daily
from tests.compare import normalised


@pytest.fixture(scope="module")
def headlines(spark, small_dir):
    news = common.daily_news(spark, small_dir)
    return news.select("symbol", "date", tx.keyword_sentiment("headline").alias("sentiment"), tx.infer_genre("headline").alias("genre")).collect()


def test_event_study_matches_single_events(spark, small_dir, headlines):
    closes, returns = defaultdict(list), defaultdict(dict)
    for bar in common.sessions(spark, small_dir).orderBy("symbol", "bar_date").collect():
        if bar.close is not None and bar.close > 0:
            closes[bar.symbol].append((bar.bar_date, bar.close))
    for symbol, bars in closes.items():
        for (_, before), (day, close) in zip(bars, bars[1:]):
            returns[day][symbol] = (close - before) / before * 100
    values = defaultdict(list)
    for event in headlines:
        days = [day for day, _ in closes[event.symbol]]
        zero = next((k for k, day in enumerate(days) if day >= event.date), None)
        for offset in range(-5, 6):
            if zero is not None and 0 < zero + offset < len(days):
                own = returns[days[zero + offset]]
                values[event.sentiment, offset].append(own[event.symbol] - mean(own.values()))
    want = [(sentiment, offset, len(own), mean(own), sum(mean(values[sentiment, k]) for k in range(-5, offset + 1) if (sentiment, k) in values))
            for (sentiment, offset), own in values.items()]
    got = normalised(map(tuple, daily.news_event_study(spark, small_dir).collect()))
    assert [row[:3] for row in got] == [row[:3] for row in normalised(want)] and len(got) >= 33
    for one, other in zip(got, normalised(want)):
        assert one[3:] == pytest.approx(other[3:], abs=1e-9)


def test_interest_lift_matches_single_headlines(spark, mid_dir):
    series = {(r.symbol, r.genre, r.observed_date): r.interest for r in common.landed_interest(spark, mid_dir).collect() if r.genre}
    genres = {r.genre for r in spark.read.parquet(f"{mid_dir}/genres.parquet").collect()}
    news = common.daily_news(spark, mid_dir).select("symbol", "date", tx.keyword_sentiment("headline").alias("sentiment"),
                                                    tx.infer_genre("headline").alias("genre"))
    found = defaultdict(list)
    for event in news.collect():
        def around(days):
            values = [series.get((event.symbol, event.genre, event.date + timedelta(days=k))) for k in days]
            return [value for value in values if value is not None]
        before, after = around(range(-7, 0)), around(range(7))
        if event.genre in genres and before and after:
            found[event.genre, event.sentiment].append((mean(before), mean(after)))
    want = {key: (len(own), *(pytest.approx(mean(side)) for side in zip(*own))) for key, own in found.items()}
    got = daily.headline_interest_lift(spark, mid_dir).collect()
    assert {(r.genre, r.sentiment): (r.n_events, r.mean_before, r.mean_after) for r in got} == want and want
    assert all(r.mean_lift == r.mean_after - r.mean_before for r in got)
