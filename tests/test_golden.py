"""A small hand-worked supply chain: expected values were derived by hand from the KPI formulas.

The rows are made up for the test.  They cover split receipts, an exact
rounding tie (50.25 rounds to 50.3), idle suppliers, a zero promised lead time,
defects attributed to the SKU's primary supplier, zero and null order
quantities, and a stock ledger that floors at zero.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest

from supplymart.operators import operations as O
from supplymart.plans.model import SupplyChainModel
from supplymart.schemas import SPECS

T0 = datetime(2025, 3, 1, 12, 0, 0)


def d(s: str) -> date:
    return date.fromisoformat("2025-" + s)


def frame(spark, table, rows):
    spec = SPECS[table]
    return spark.createDataFrame([(*r, T0) for r in rows], spec.landed_schema())


@pytest.fixture(scope="module")
def model(spark):
    from decimal import Decimal

    tables = {
        "suppliers": [
            ("A", "Alpha", "DE", "strategic", "fasteners", 10, d("01-01")),
            ("B", "Beta", "FR", "approved", "castings", 20, d("01-01")),
            ("C", "Gamma", "US", "approved", "castings", 0, d("01-01")),
            ("D", "Delta", "PL", "preferred", "packaging", 5, d("01-01")),
        ],
        "skus": [
            ("K1", "bolt", "fasteners", "A", Decimal("1.50"), "each", "A"),
            ("K2", "plate", "castings", "B", Decimal("9.99"), "kg", "B"),
        ],
        "purchase_orders": [
            ("P1", "A", d("01-20"), d("01-30"), "closed"),
            ("P2", "A", d("02-01"), d("02-11"), "open"),
        ],
        "purchase_order_lines": [
            ("N1", "P1", "K1", 100, Decimal("1.50")),
            ("N2", "P1", "K2", 50, Decimal("9.99")),
            ("N3", "P2", "K1", 50, Decimal("1.50")),
            ("N4", "P2", "K1", 0, Decimal("1.50")),
        ],
        "shipments": [
            ("H1", "P1", "Carrier", d("01-22"), d("01-26")),
            ("H2", "P1", "Carrier", d("01-28"), d("02-01")),
        ],
        "shipment_lines": [
            ("X1", "H1", "N1", "K1", 60, 60, d("01-26")),
            ("X2", "H2", "N1", "K1", 40, 40, d("02-01")),
            ("X3", "H2", "N2", "K2", 50, 50, d("02-01")),
        ],
        "quality_inspections": [
            ("I1", "X1", "K1", d("01-27"), 60, 0, "accept"),
            ("I2", "X2", "K1", d("02-02"), 40, 1, "rework"),
            ("I3", "X3", "K2", d("02-02"), 50, 5, "reject"),
        ],
        "inventory_snapshots": [
            (d("01-01"), "K1", 10, 5, False),
            (d("01-02"), "K1", 0, 10, True),
            (d("01-03"), "K1", 20, 0, False),
            (d("01-01"), "K2", 0, 0, True),
        ],
        "material_flow_events": [],
    }
    return SupplyChainModel.from_deliveries({t: frame(spark, t, rows) for t, rows in tables.items()})


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_scorecard(model):
    card = by_key(model.kpi_supplier_scorecard, "supplier_id")
    a = card["A"]
    assert (a["shipment_count"], a["otd_rate"], a["avg_lead_time_days"], a["fill_rate"]) == (2, 0.5, 9.0, 0.75)
    assert (a["avg_po_cycle_time_days"], a["defect_ppm"], a["composite_score"]) == (12.0, 10000.0, 50.3)
    b = card["B"]
    assert (b["shipment_count"], b["otd_rate"], b["defect_ppm"], b["composite_score"]) == (None, None, 100000.0, 20.0)
    assert card["C"]["composite_score"] == 20.0 and card["C"]["defect_ppm"] is None
    assert card["D"]["composite_score"] == 40.0 and card["D"]["shipment_count"] is None


def test_monthly(model):
    rows = {(r["supplier_id"], r["month"]): r for r in model.kpi_supplier_monthly.collect()}
    jan, feb = rows[("A", d("01-01"))], rows[("A", d("02-01"))]
    assert (jan["shipment_count"], jan["otd_rate"], jan["avg_lead_time_days"], jan["fill_rate"], jan["defect_ppm"]) == (
        1, 1.0, 6.0, 1.0, 0.0
    )
    assert (feb["shipment_count"], feb["otd_rate"], feb["avg_lead_time_days"], feb["fill_rate"], feb["defect_ppm"]) == (
        1, 0.0, 12.0, 1.0, 25000.0
    )
    b = rows[("B", d("02-01"))]
    assert (b["shipment_count"], b["fill_rate"], b["defect_ppm"]) == (None, None, 100000.0)
    assert jan["supplier_month_key"] == "A|2025-01-01"


def test_sku_inventory(model):
    inv = by_key(model.kpi_sku_inventory, "sku_id")
    k1, k2 = inv["K1"], inv["K2"]
    assert (k1["snapshot_days"], k1["avg_on_hand"], k1["total_demand"], k1["current_on_hand"]) == (3, 10.0, 15, 20)
    assert (k1["days_of_supply"], k1["stockout_frequency"], k1["inventory_turns"]) == (4.0, 0.3333, 182.5)
    assert (k2["snapshot_days"], k2["avg_on_hand"], k2["days_of_supply"], k2["stockout_frequency"]) == (1, 0.0, None, 1.0)
    assert k2["inventory_turns"] is None


def test_line_fill_and_on_time(model):
    lines = by_key(model.fct_purchase_order_lines, "po_line_id")
    assert [lines[n]["line_fill_rate"] for n in ("N1", "N2", "N3", "N4")] == [1.0, 1.0, 0.0, 1.0]
    assert [lines[n]["is_on_time"] for n in ("N1", "N2", "N3", "N4")] == [True, False, None, None]
    assert lines["N1"]["received_date"] == d("01-26") and lines["N1"]["received_qty"] == 100


def test_po_status_and_disposition(model):
    status = by_key(O.po_status(model.stg("purchase_orders"), model.stg("purchase_order_lines"),
                                model.stg("shipment_lines")), "po_id")
    assert status["P1"]["derived_status"] == "closed" and status["P2"]["derived_status"] == "open"
    disp = by_key(O.inspection_disposition(model.stg("quality_inspections")), "inspection_id")
    assert [disp[i]["derived_disposition"] for i in ("I1", "I2", "I3")] == ["accept", "rework", "reject"]
    assert all(disp[i]["matches"] for i in ("I1", "I2", "I3"))


def test_ledger_floors_at_zero(spark):
    snaps = spark.createDataFrame(
        [(d("01-01"), "K", 10, 0, False)], "snapshot_date date, sku_id string, on_hand_qty int, daily_demand_qty int, in_stockout boolean"
    )
    rows = [("e1", "shipped", "K", 4, d("01-01")), ("e2", "shipped", "K", 9, d("01-02")),
            ("e3", "received", "K", 20, d("01-03")), ("e4", "shipped", "K", 3, d("01-03")),
            ("e5", "shipped", "K", 17, d("01-04"))]
    events = spark.createDataFrame(rows, "event_id string, event_type string, sku_id string, qty int, event_ts date")
    ledger = O.inventory_ledger(snaps, events, d("01-01"), d("01-05")).orderBy("day").collect()
    assert [r["balance"] for r in ledger] == [6, 0, 17, 0]
    assert [r["in_stockout"] for r in ledger] == [False, True, False, True]
