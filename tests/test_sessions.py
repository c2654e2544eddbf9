"""Rows with their sessions: how often the input is read, and rows without a key or a time."""

import pytest
from pyspark.sql import functions as F

from keyflow.operators.sessions import with_sessions
from keyflow.operators.thinning import thin_out
from keyflow.plans import access, vehicle
from tests.conftest import data_dir


@pytest.fixture
def fixed_plans(spark):
    """Without adaptive execution, a plan shows reused shuffles before it runs."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_input_is_read_and_shuffled_once(spark, fixed_plans):
    telemetry = vehicle.parse_telemetry(spark.read.parquet(f"{data_dir('odd')}/telemetry_feed.parquet")).where("parse_ok")
    visits = access.parse_access_log(spark.read.parquet(f"{data_dir('odd')}/access_feed.parquet")).rows
    for df in (thin_out(telemetry), access.sessions_of_visits(visits)):
        assert _plan(df).count("FileScan") == 1


def test_rows_without_a_key_or_a_time(spark):
    """They are left out. Rows after one without a time belong to its session, which has no start."""
    rows = [("a", None, 1, "x"), ("a", 5, 2, "y"), ("a", 7, 3, "z"), ("a", 30, 4, "x"), ("b", 12, 5, "x"), ("b", 12, 5, "x"), ("b", 21, 6, None),
            ("c", None, 7, "x"), (None, 5, 8, "x"), (None, None, 9, "x"), ("d", -3, 10, "x"), ("d", 4, 11, "y")]
    cut = with_sessions(spark.createDataFrame(rows, "k string, t long, n long, v string"), "k", "t", "n", 10, 10, carry=["v"])
    found = cut.select("n", "session_start", F.col("previous.t"), F.col("previous.v")).collect()
    assert sorted(map(tuple, found), key=lambda r: (r[0], r[2] is not None)) == [
        (2, None, None, "x"), (3, None, 5, "y"), (4, 30, None, None), (5, 12, None, None), (5, 12, 12, "x"), (6, 12, 12, "x"),
        (10, -3, None, None), (11, -3, -3, "x")]
