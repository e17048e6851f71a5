"""Landing jobs and report sinks: quarantines, written tables, CSV exports, reuse."""

from __future__ import annotations

import glob
import os

import pandas as pd
import pytest

from marketlens.operators import bars
from marketlens.plans import daily
from marketlens.plans.common import stored_report_dir
from marketlens.sources.tables import read_table
from tests.compare import normalised


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_clean_bars_quarantine_weekends_and_rerun_is_stable(spark, tables_dir, scratch):
    first = normalised(tuple(r) for r in daily.clean_daily_bars(spark, tables_dir, out_dir=scratch).collect())
    raw = pd.read_parquet(f"{tables_dir}/daily_bars.parquet")
    weekend = pd.to_datetime(raw["bar_date"]).dt.dayofweek >= 5
    quarantined = spark.read.parquet(f"{scratch}/quarantine")
    assert quarantined.count() == int(weekend.sum())
    assert {r.reason for r in quarantined.select("reason").distinct().collect()} <= {"weekend"}
    again = normalised(tuple(r) for r in daily.clean_daily_bars(spark, tables_dir, out_dir=scratch).collect())
    assert again == first


def test_clean_bars_ignore_exact_repeats(spark, tables_dir):
    raw = read_table(spark, tables_dir, "daily_bars")
    once = normalised(tuple(r) for r in bars.clean_daily_bars(raw).collect())
    twice = normalised(tuple(r) for r in bars.clean_daily_bars(raw.unionByName(raw)).collect())
    assert once == twice


def test_cache_lines_split_into_rows_and_quarantine(spark, tables_dir, scratch):
    rows = daily.day_cache_load(spark, tables_dir, out_dir=scratch).count()
    held = spark.read.parquet(f"{scratch}/quarantine")
    total = len(pd.read_parquet(f"{tables_dir}/day_cache.parquet"))
    assert rows + held.count() == total
    assert held.where("cache_file IS NULL OR line_no IS NULL OR reason IS NULL").count() == 0


def test_requests_land_valid_and_rejected_apart(spark, tables_dir, scratch):
    result = daily.forecast_request_validation(spark, tables_dir, out_dir=scratch)
    total = len(pd.read_parquet(f"{tables_dir}/forecast_requests.parquet"))
    assert result.count() == total
    landed = spark.read.parquet(f"{scratch}/requests")
    valid = landed.where("outcome = 'valid'")
    rejected = landed.where("outcome = 'rejected'")
    assert valid.where("status <> 'ok'").count() == 0
    assert rejected.where("status = 'ok' OR status IS NULL").count() == 0
    assert valid.count() + rejected.count() == total


def test_impact_report_rejects_backward_range(spark, tables_dir):
    with pytest.raises(ValueError):
        daily.news_impact_report(spark, tables_dir, "2024-03-02", "2024-03-01")
    with pytest.raises(ValueError):
        daily.calendar_spine(spark, tables_dir, "2024-03-02", "2024-03-01")


def test_impact_report_is_stored_exported_and_reused(spark, tables_dir, scratch):
    start, end = "2024-02-01", "2024-02-29"
    export = f"{scratch}/export"
    report = daily.news_impact_report(spark, tables_dir, start, end, export_dir=export)
    stored = stored_report_dir(spark, "news_impact_report", tables_dir, start, end)
    local = [f.removeprefix("file:").lstrip("/") for f in report.inputFiles()]
    assert local and all(f.startswith(stored.lstrip("/")) for f in local)

    n_symbols = pd.read_parquet(f"{tables_dir}/listings.parquet")["symbol"].nunique()
    assert report.count() == n_symbols * 29
    statuses = {"Weekend date", "No news found", "Date parsing error", "News date mismatch",
                "Stock date mismatch"}
    pdf = report.toPandas()
    flagged = pdf["impact"].isin(statuses)
    assert pdf.loc[flagged, ["price_open", "price_close"]].isna().all().all()
    weekend = pd.to_datetime(pdf["date"]).dt.dayofweek >= 5
    assert (pdf.loc[weekend, "impact"] == "Weekend date").all()

    files = glob.glob(f"{export}/*.csv")
    assert len(files) == 1
    exported = pd.read_csv(files[0], dtype=str, keep_default_na=False)
    assert list(exported.columns) == report.columns
    keys = list(zip(exported["symbol"], exported["date"]))
    assert keys == sorted(keys) and len(keys) == len(pdf)

    stamps = {f: os.path.getmtime(f) for f in glob.glob(f"{stored}/table/*.parquet")}
    again = daily.news_impact_report(spark, tables_dir, start, end, export_dir=f"{scratch}/export2")
    assert {f: os.path.getmtime(f) for f in glob.glob(f"{stored}/table/*.parquet")} == stamps
    assert normalised(tuple(r) for r in again.collect()) == normalised(tuple(r) for r in report.collect())


def test_genre_snapshot_csv_export_round_trips(spark, tables_dir, scratch):
    export = f"{scratch}/genres"
    snap = daily.genre_snapshot(spark, tables_dir, export_dir=export)
    files = glob.glob(f"{export}/*.csv")
    assert len(files) == 1
    back = spark.read.schema(snap.schema).option("header", True).csv(export)
    assert normalised(tuple(r) for r in back.collect()) == normalised(tuple(r) for r in snap.collect())
