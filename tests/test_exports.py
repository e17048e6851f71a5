"""Single-file exports."""

from __future__ import annotations

from marketlens.sources import sinks


def test_the_task_that_writes_a_file_does_not_sort_it(spark):
    rows = spark.range(1000, numPartitions=7).selectExpr("id % 7 AS a", "if(id = 5, NULL, -id) AS b")
    part = sinks.in_one_part(rows, ["a", "b"])
    assert part.rdd.getNumPartitions() == 1
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "Exchange" not in plan
    assert part.collect() == sorted(rows.collect(), key=lambda r: (r.a, r.b is not None, r.b))


def test_an_export_is_one_ordered_file(spark, tmp_path):
    rows = spark.range(1000, numPartitions=7).selectExpr("id % 7 AS a", "-id AS b")
    sinks.export_csv(rows, f"{tmp_path}/csv", ["a", "b"])
    (file,) = (tmp_path / "csv").glob("*.csv")
    lines = file.read_text().splitlines()
    assert lines == ["a,b", *(f"{r.a},{r.b}" for r in sorted(rows.collect()))]
