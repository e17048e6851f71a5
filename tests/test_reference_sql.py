"""Each bar query against its reference SQL over the sample and odd tables."""

from __future__ import annotations

import os

import pytest

from marketlens.plans import daily
from tests.compare import assert_same_rows, duck

CASES = {
    "clean_daily_bars": (daily.clean_daily_bars, daily.SESSION_BARS_SQL),
    "latest_session": (daily.latest_session, daily.LATEST_SESSION_SQL),
    "missing_sessions": (daily.missing_sessions, daily.MISSING_SESSIONS_SQL),
    "summary_stats": (daily.summary_stats, daily.SUMMARY_STATS_SQL),
    "ohlc_consistency_check": (daily.ohlc_consistency_check, daily.OHLC_CONSISTENCY_CHECK_SQL),
    "volume_zscore": (daily.volume_zscore, daily.VOLUME_ZSCORE_SQL),
    "close_list_volatility": (daily.close_list_volatility, daily.CLOSE_LIST_VOLATILITY_SQL),
    "top_volume_symbols": (daily.top_volume_symbols, daily.TOP_VOLUME_SYMBOLS_SQL),
    "next_close_labels": (daily.next_close_labels, daily.NEXT_CLOSE_LABELS_SQL),
    "first_n_by_date": (daily.first_n_by_date, daily.FIRST_N_BY_DATE_SQL),
    "last_n_bars": (daily.last_n_bars, daily.LAST_N_BARS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        path = f"{os.path.dirname(data_root.rstrip('/'))}/{request.param}"
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables_dir, name):
    fn, sql = CASES[name]
    con = duck(tables_dir)
    assert_same_rows(fn(spark, tables_dir), con, sql)
