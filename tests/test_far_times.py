"""Readings whose time lies beyond any timestamp don't stop windows and sessions."""

from pyspark.sql import functions as F

from keyflow.plans import hooks, temperature

# Made-up lines, the second with a time beyond any timestamp.
LINES = [(1, "A,20,1000"), (2, "A,22,9223372036854775807"), (3, "A,30,2000"), (4, "B,1,61000")]


def _folder(spark, tmp_path):
    rows = spark.createDataFrame(LINES, "line_id long, line string").withColumn("received_at", F.current_timestamp())
    rows.select("line_id", "received_at", "line").write.parquet(str(tmp_path / "temperature_feed.parquet"))
    return str(tmp_path)


def test_window_report_and_user_windows(spark, tmp_path):
    folder = _folder(spark, tmp_path)
    reports = sorted(r.report for r in temperature.city_window_report(spark, folder).collect())
    assert [r.split("count:")[1].split(",")[0] for r in reports] == ["2", "1"] and reports[0].startswith("key:A,[00:00:00.000-00:01:00.000)")
    windows = hooks.udf_window(spark, folder).collect()
    assert sorted((r.city, r.median_temperature, r.readings) for r in windows) == [("A", 25.0, 2), ("B", 1.0, 1)]
