"""Forecasts: their error on rows not learnt from, and that nothing later reaches a prediction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F
from tables import scale_dir

from supplymart.operators import forecasts
from supplymart.plans.model import SupplyChainModel

JUNE, JULY, AUGUST = date(2025, 6, 1), date(2025, 7, 1), date(2025, 8, 1)


def _by(df, *key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_lead_times_beat_the_mean_and_ignore_later_receipts(spark):
    rows = SupplyChainModel.from_source_dir(spark, scale_dir("sf0.01")).int_shipment_delivery
    found = _by(forecasts.lead_time_forecast(rows, JUNE), "shipment_id")
    expected = rows.where("order_date is not null and (received_date is null or received_date >= '2025-06-01')")
    assert set(found) == {(r.shipment_id,) for r in expected.select("shipment_id").collect()}
    mean = rows.where("received_date < '2025-06-01'").agg(F.avg("lead_time_days")).first()[0]
    held = [r for r in found.values() if r.split == "holdout"]
    error = sum(abs(r.actual_days - r.predicted_days) for r in held)
    assert held and error <= 0.8 * sum(abs(r.actual_days - mean) for r in held)
    later = F.when(F.col("received_date") >= F.lit(JUNE), F.date_add(F.lit(JUNE), 20)).otherwise(F.col("received_date"))
    moved = rows.withColumn("received_date", later).withColumn("lead_time_days", F.datediff("received_date", "order_date"))
    again = _by(forecasts.lead_time_forecast(moved, JUNE), "shipment_id")
    assert {k: r.predicted_days for k, r in again.items()} == {k: r.predicted_days for k, r in found.items()}


def test_demand_beats_the_mean_and_ignores_later_days(spark):
    rows = SupplyChainModel.from_source_dir(spark, scale_dir("sf0.01")).stg("inventory_snapshots")
    found = _by(forecasts.demand_forecast(rows, JUNE, JULY, AUGUST), "sku_id", "demand_date")
    known = rows.where("snapshot_date < '2025-06-01'")
    means = {r[0]: r[1] for r in known.groupBy("sku_id").agg(F.avg("daily_demand_qty")).collect()}
    overall = known.agg(F.avg("daily_demand_qty")).first()[0]
    held = [r for r in found.values() if r.split == "holdout" and r.actual_demand is not None]
    error = sum(abs(r.actual_demand - r.predicted_demand) for r in held)
    assert held and error <= 0.75 * sum(abs(r.actual_demand - (means.get(r.sku_id) or overall)) for r in held)
    coming = [r for r in found.values() if r.split == "future"]
    assert len(coming) == 31 * rows.where("snapshot_date < '2025-07-01'").select("sku_id").distinct().count()
    assert all(r.predicted_demand >= 0 for r in found.values())
    changed = rows.withColumn("daily_demand_qty", F.when(F.col("snapshot_date") >= F.lit(JUNE), 99).otherwise(F.col("daily_demand_qty")))
    again = _by(forecasts.demand_forecast(changed, JUNE, JULY, AUGUST), "sku_id", "demand_date")
    assert all(again[k].predicted_demand == r.predicted_demand for k, r in found.items() if r.split == "holdout")


def test_forecasts_without_any_history(spark):
    shipments = spark.createDataFrame(
        [("H1", None, date(2025, 6, 2), None, None)],
        "shipment_id string, supplier_id string, order_date date, received_date date, lead_time_days int",
    )
    assert [r.predicted_days for r in forecasts.lead_time_forecast(shipments, JUNE).collect()] == [0.0]
    snapshots = spark.createDataFrame([("K", date(2025, 6, 2), None)], "sku_id string, snapshot_date date, daily_demand_qty int")
    found = forecasts.demand_forecast(snapshots, JUNE, JULY, AUGUST).collect()
    assert len(found) == 32 and {r.predicted_demand for r in found} == {0.0}
