"""Checks pass on good input and fail on bad input; boundaries pass; gates stop the run."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from tables import scale_dir

from supplymart.operators import quality as Q
from supplymart.plans import refresh
from supplymart.schemas import SUPPLIERS

NOW = datetime(2025, 7, 2, tzinfo=timezone.utc)


def suppliers(spark, n, country_nulls=0, landed=NOW - timedelta(hours=1)):
    rows = [
        (f"S{i}", "Name", None if i < country_nulls else "DE", "approved", "fasteners", 10, None, landed.replace(tzinfo=None))
        for i in range(n)
    ]
    return spark.createDataFrame(rows, SUPPLIERS.landed_schema())


def test_row_count_passes_at_the_minimum_and_fails_below(spark):
    assert Q.enforce(Q.check_row_count(suppliers(spark, 10), "suppliers", 10))[0]["passed"]
    with pytest.raises(Q.DataQualityError, match="row_count"):
        Q.enforce(Q.check_row_count(suppliers(spark, 0), "suppliers", 10))


def test_freshness(spark):
    fresh = Q.check_freshness(suppliers(spark, 3, landed=NOW - timedelta(hours=48)), "suppliers", 48, NOW).collect()[0]
    assert fresh["passed"] and fresh["observed"] == 48.0
    with pytest.raises(Q.DataQualityError, match="freshness"):
        Q.enforce(Q.check_freshness(suppliers(spark, 3, landed=NOW - timedelta(hours=100)), "suppliers", 48, NOW))
    empty = Q.check_freshness(suppliers(spark, 0), "suppliers", 48, NOW).collect()[0]
    assert empty["observed"] is None and not empty["passed"]


def test_null_rate(spark):
    report = Q.check_null_rate(suppliers(spark, 20, country_nulls=3), "suppliers", "country", 0.0).collect()[0]
    assert report["observed"] == pytest.approx(0.15) and not report["passed"]
    with pytest.raises(Q.DataQualityError, match="null_rate"):
        Q.enforce(Q.check_null_rate(suppliers(spark, 20, country_nulls=3), "suppliers", "country", 0.0))
    assert Q.check_null_rate(suppliers(spark, 20, country_nulls=3), "suppliers", "country", 0.15).collect()[0]["passed"]
    assert not Q.check_null_rate(suppliers(spark, 0), "suppliers", "country", 1.0).collect()[0]["passed"]


def test_source_freshness_levels(spark):
    def status(hours):
        return Q.source_freshness(suppliers(spark, 2, landed=NOW - timedelta(hours=hours)), "suppliers", NOW).collect()[0]["status"]

    assert [status(24), status(25), status(72), status(73)] == ["pass", "warn", "warn", "error"]


def test_mart_expectations_flag_out_of_range_scores(spark):
    card = spark.createDataFrame(
        [("A", 0.5, 1.2, 50.0), ("A", None, None, 101.0), (None, 0.1, 0.1, 10.0)],
        "supplier_id string, otd_rate double, fill_rate double, composite_score double",
    )
    dim = spark.createDataFrame([("A",), ("B",)], "supplier_id string")
    got = {r["check_name"]: r["observed"] for r in Q.gate_mart_quality(card, dim).collect()}
    assert got == {
        "supplier_id_not_null": 1.0,
        "supplier_id_unique": 2.0,
        "otd_rate_range": 0.0,
        "fill_rate_range": 1.0,
        "composite_score_range": 1.0,
        "row_count_matches": 1.0,
    }


def test_daily_refresh_stops_at_the_first_failure(spark, scratch_dir):
    report = refresh.daily_refresh(spark, scale_dir("sf0.001"), warehouse=scratch_dir).orderBy("step_order").collect()
    assert [r["status"] for r in report[:-1]] == ["passed"] * (len(report) - 1)
    assert report[-1]["status"] == "failed"
    with pytest.raises(Q.DataQualityError):
        refresh.daily_refresh(spark, scale_dir("sf0.001"), warehouse=scratch_dir + "-2", raise_on_failure=True)
