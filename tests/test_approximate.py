"""Approximate queries stay within their stated error of the exact answer."""

from __future__ import annotations

import pytest
from tables import scale_dir
from pyspark.sql import functions as F

from supplymart.plans import jobs
from supplymart.plans.model import SupplyChainModel


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_skus_within_three_percent(spark, scale):
    source = scale_dir(scale)
    got = {(r["event_ts"], r["event_type"]): r for r in jobs.distinct_skus_moved(spark, source).collect()}
    # The same current rows the query counts (ties at the latest stamp keep the greatest of these columns).
    events = SupplyChainModel.from_source_dir(spark, source).stg("material_flow_events", ["event_ts", "event_type", "sku_id"])
    exact = events.groupBy("event_ts", "event_type").agg(F.count("*").alias("n"), F.countDistinct("sku_id").alias("d"))
    for r in exact.collect():
        g = got[(r["event_ts"], r["event_type"])]
        assert g["events"] == r["n"]
        assert abs(g["distinct_skus"] - r["d"]) <= 0.03 * r["d"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lead_time_percentiles_within_rank_tolerance(spark, scale):
    source = scale_dir(scale)
    got = {r["supplier_id"]: r for r in jobs.lead_time_percentiles(spark, source).collect()}
    facts = jobs.fct_shipments(spark, source).where("lead_time_days is not null")
    values: dict = {}
    for r in facts.select("supplier_id", "lead_time_days").collect():
        values.setdefault(r["supplier_id"], []).append(r["lead_time_days"])
    assert set(got) == set(values)
    for sid, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[sid]["shipments"] == n
        slack = max(1, 0.01 * n)
        for q, col in ((0.5, "p50_lead_time_days"), (0.9, "p90_lead_time_days")):
            v = got[sid][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= slack + 1
