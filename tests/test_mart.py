"""The daily brand table: hand-made days, and loads in portions against one load."""

from __future__ import annotations

import os
from datetime import date, datetime

from pyspark.sql import functions as F

from marketlens.plans import mart
from marketlens.sources.schemas import TABLES
from marketlens.sources.tables import read_table
from tests.compare import normalised


def rows_of(table):
    return normalised(map(tuple, table.collect()))


def test_portions_in_any_order_equal_one_load(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.001"
    want = rows_of(mart.daily_brand_mart(spark, tables_dir, f"{scratch}/once"))
    assert len(want) > 1000
    tables = {name: read_table(spark, tables_dir, name) for name in mart.RAW_TABLES}
    half = {name: F.pmod(F.xxhash64(*(c for c in table.columns if c != "articles")), F.lit(2)) for name, table in tables.items()}
    for part in (1, 0):
        got = mart.load_brand_days(spark, {name: table.where(half[name] == part) for name, table in tables.items()},
                                   f"{scratch}/parts", f"part-{part}")
    assert rows_of(got) == want
    # A load that is repeated under its id changes nothing.
    again = {name: table.where(half[name] == 0) for name, table in tables.items()}
    assert rows_of(mart.load_brand_days(spark, again, f"{scratch}/parts", "part-0")) == want


def test_a_load_rewrites_only_the_days_it_touches(spark, scratch):
    """Bars, headlines and searches are made up for the test."""
    def raw(name, *rows):
        columns = {f.name: f for f in TABLES[name]}
        full = [{c: row.get(c) for c in columns} for row in rows]
        return spark.createDataFrame([tuple(row.values()) for row in full], TABLES[name])

    def bar(day, opened, closed):
        return {"symbol": "AAA", "bar_date": date(2024, 3, day), "open": opened, "close": closed, "volume": 7,
                "ingested_at": datetime(2024, 3, day, 23)}

    def request(day, *titles):
        articles = [(None, None, title, None, None, f"2024-03-{day:02}T0{k}:00:00Z") for k, title in enumerate(titles)]
        return {"request_id": day, "symbol": "AAA", "query": "Acme", "request_date": date(2024, 3, day), "language": "en",
                "fetched_at": datetime(2024, 3, day, 9), "status": "ok", "articles": articles}

    first = {"daily_bars": raw("daily_bars", bar(7, 10.0, 11.0), bar(8, 0.0, 5.0)),
             "news_responses": raw("news_responses", request(8, "Growth at Acme", "Other"), request(9, "Nothing")),
             "interest_points": raw("interest_points", {"symbol": "AAA", "keyword": "ACME", "interest": 40, "is_partial": False,
                                                        "observed_at": datetime(2024, 3, 7), "fetched_at": datetime(2024, 3, 8)})}
    table = mart.load_brand_days(spark, first, scratch)
    assert [tuple(r)[1:] for r in table.orderBy("date").collect()] == [
        (date(2024, 3, 7), 10.0, 11.0, 7, 10.0, 0, None, None, None),
        (date(2024, 3, 8), 0.0, 5.0, 7, None, 2, "Growth at Acme", "Positive", None),
        (date(2024, 3, 9), None, None, None, None, 1, None, None, None),
    ]
    files = {day: sorted(os.listdir(f"{scratch}/days/{day}")) for day in os.listdir(f"{scratch}/days") if "=" in day}
    # The brand is only listed now, which touches the one day with a search for it.
    table = mart.load_brand_days(spark, {"listings": raw("listings", {"symbol": "AAA", "company": " Acme "})}, scratch)
    assert [r.interest for r in table.orderBy("date").collect()] == [40, None, None]
    later = {day: sorted(os.listdir(f"{scratch}/days/{day}")) for day in files}
    assert [day for day in sorted(files) if later[day] != files[day]] == ["date=2024-03-07"]


def test_a_mart_without_loads_is_empty(spark, scratch):
    assert mart.load_brand_days(spark, {}, scratch).collect() == []
