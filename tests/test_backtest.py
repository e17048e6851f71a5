"""The replay of daily forecasts against single runs of the forecast for their day."""

from __future__ import annotations

from datetime import timedelta

import pytest
from marketlens.plans import forecasting


def test_each_day_equals_a_single_run(spark, small_dir):
    replayed = forecasting.forecast_backtest(spark, small_dir).collect()
    days = sorted({r.feature_date for r in replayed})
    assert len(days) > 40
    for day in [days[0], days[len(days) // 2], days[-1]]:
        single = forecasting.next_close_forecast(spark, small_dir, str(day - timedelta(days=44)), str(day - timedelta(days=14)),
                                                 str(day)).collect()
        want = {r.symbol: (r.target_date, r.sentiment, r.price_close, r.n_train, pytest.approx(r.forecast)) for r in single}
        got = {r.symbol: (r.target_date, r.sentiment, r.price_close, r.n_train, r.forecast)
               for r in replayed if r.feature_date == day}
        assert got == want and got


def test_actual_close_is_that_of_the_next_day(spark, small_dir):
    closes = {(r.symbol, r.bar_date): r.close for r in forecasting.sessions(spark, small_dir).collect()}
    rows = forecasting.forecast_backtest(spark, small_dir).collect()
    assert [r.actual_close for r in rows] == [closes.get((r.symbol, r.target_date)) for r in rows]
    assert any(r.actual_close is None for r in rows) and any(r.actual_close for r in rows)
