"""Split, least squares and forest jobs against numpy versions and held-out error."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from marketlens.operators import indicators
from marketlens.plans import forecasting


@pytest.fixture(scope="module")
def split_rows(spark, small_dir):
    return forecasting.split_training(spark, small_dir)


@pytest.fixture(scope="module")
def split_pdf(split_rows):
    return split_rows.toPandas()


def test_split_is_latest_fifth_per_symbol(spark, small_dir):
    rows = forecasting.training_table(spark, small_dir).select("symbol", "date").toPandas()
    got = forecasting.train_test_split(spark, small_dir).toPandas()
    assert len(got) == len(rows)
    for sym, g in rows.groupby("symbol"):
        n_test = math.floor(0.2 * len(g))
        test_dates = set(g.sort_values("date")["date"].iloc[len(g) - n_test:])
        mine = got[got.symbol == sym]
        assert set(mine[mine.split == "test"]["date"]) == test_dates
        assert (mine[mine.split == "train"]["date"].max() < min(test_dates)) if test_dates else True


def _complete(pdf):
    return pdf.dropna(subset=indicators.FEATURES)


def _numpy_fit(train):
    x = train[indicators.FEATURES].to_numpy(dtype=float)
    keep = [j for j in range(x.shape[1]) if np.ptp(x[:, j]) > 0]
    design = np.column_stack([np.ones(len(x)), x[:, keep]])
    if np.linalg.matrix_rank(design) < design.shape[1]:
        return None
    beta, *_ = np.linalg.lstsq(design, train["next_close"].to_numpy(dtype=float), rcond=None)
    return keep, beta


def test_linear_model_matches_numpy(split_rows, split_pdf):
    got = {r.symbol: r for r in forecasting.linear_report(split_rows).collect()}
    rows = _complete(split_pdf)
    checked = 0
    for sym, g in rows.groupby("symbol"):
        train, test = g[g.split == "train"], g[g.split == "test"]
        fit = _numpy_fit(train) if len(train) >= forecasting.MIN_TRAIN_ROWS else None
        if fit is None:
            assert sym not in got
            continue
        keep, beta = fit
        xt = test[indicators.FEATURES].to_numpy(dtype=float)[:, keep]
        err = np.column_stack([np.ones(len(xt)), xt]) @ beta - test["next_close"].to_numpy(dtype=float)
        r = got[sym]
        assert r.n_train == len(train) and r.n_test == len(test)
        if len(test):
            assert math.isclose(r.rmse, float(np.sqrt(np.mean(err ** 2))), rel_tol=1e-6)
            assert math.isclose(r.mae, float(np.mean(np.abs(err))), rel_tol=1e-6)
        checked += 1
    assert checked > 0


def test_forest_beats_mean_forecast_on_held_out_rows(split_rows, split_pdf):
    report = {r.symbol: r for r in forecasting.forest_report(split_rows).collect()}
    rows = _complete(split_pdf)
    forest, baseline = [], []
    for sym, r in report.items():
        if r.rmse is None:
            continue
        g = rows[rows.symbol == sym]
        train, test = g[g.split == "train"], g[g.split == "test"]
        base = test["next_close"] - train["next_close"].mean()
        forest.append(r.rmse)
        baseline.append(float(np.sqrt(np.mean(base ** 2))))
    assert forest
    assert float(np.mean(forest)) < float(np.mean(baseline))


def test_model_choice_prefers_lower_rmse_forest_on_ties(split_rows):
    for r in forecasting.compare_models(split_rows).collect():
        if r.linear_rmse is None:
            assert r.best_model == "forest"
        elif r.forest_rmse is None:
            assert r.best_model == "linear"
        else:
            assert r.best_model == ("forest" if r.forest_rmse <= r.linear_rmse else "linear")


def test_scaling_stats_match_pandas(spark, split_rows, split_pdf):
    got = indicators.feature_scaling_stats(split_rows).toPandas()
    train = split_pdf[split_pdf.split == "train"]
    for r in got.itertuples():
        col = pd.to_numeric(train[train.symbol == r.symbol][r.feature], errors="coerce").dropna()
        assert r.n == len(col)
        if len(col):
            assert math.isclose(r.mean, col.mean(), rel_tol=1e-9, abs_tol=1e-9)
        if len(col) > 1:
            assert math.isclose(r.stddev, col.std(ddof=1), rel_tol=1e-7, abs_tol=1e-9)
