"""Small tables with results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime
from supplymart.operators import audits, intermediate

D = [date(2025, 3, d) for d in range(1, 30)]  # D[k] is March k + 1


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def _deliveries(spark):
    orders = spark.createDataFrame(
        [("P1", "S", D[0], D[9], "open"), ("P2", None, D[1], None, "open"), ("P3", "S", D[0], D[9], "open")],
        "po_id string, supplier_id string, order_date date, promised_date date, status string",
    )
    shipments = spark.createDataFrame(
        [("H1", "P1", "Acme ", D[2], D[9]), ("H2", "P1", "ACME", D[3], D[10]), ("H3", "P2", None, D[3], D[4]),
         ("H4", "P1", "acme", None, None), ("H5", "P9", "acme", D[3], D[4])],
        "shipment_id string, po_id string, carrier string, ship_date date, received_date date",
    )
    return intermediate.int_shipment_delivery(shipments, orders)


def test_order_cycle_ends_with_the_last_receipt_of_any_line(spark):
    orders = spark.createDataFrame(
        [("P1", "S", D[0], D[9], "closed"), ("P2", "S", D[0], D[9], "open"), ("P3", "S", D[0], D[9], "closed")],
        "po_id string, supplier_id string, order_date date, promised_date date, status string",
    )
    lines = spark.createDataFrame([("L1", "P1"), ("L2", "P1"), ("L3", "P2")], "po_line_id string, po_id string")
    receipts = spark.createDataFrame(
        [("L1", 1, 1, D[5]), ("L1", 1, 1, D[7]), ("L2", 1, 1, D[6]), ("L3", 1, 1, D[4])],
        "po_line_id string, shipped_qty int, received_qty int, received_date date",
    )
    found = intermediate.int_po_cycle(orders, lines, receipts).select("po_id", "closure_date", "cycle_time_days")
    assert rows(found, "po_id") == [("P1", D[7], 7), ("P2", D[4], None), ("P3", None, None)]


def test_quantities_out_of_bounds(spark):
    lines = spark.createDataFrame([("L1", 10), ("L2", None)], "po_line_id string, ordered_qty int")
    shipped = spark.createDataFrame(
        [("X1", "L1", 10, 10), ("X2", "L1", 11, 11), ("X3", "L2", 5, 6), ("X4", "L9", 99, None)],
        "shipment_line_id string, po_line_id string, shipped_qty int, received_qty int",
    )
    inspected = spark.createDataFrame([("I1", 5, 5), ("I2", 5, 6), ("I3", 5, -1), ("I4", 5, None)], "inspection_id string, inspected_qty int, defect_qty int")
    assert rows(audits.audit_quantities(shipped, lines, inspected), "rule", "id") == [
        ("defects_out_of_range", "I2"), ("defects_out_of_range", "I3"), ("received_above_shipped", "X3"), ("shipped_above_ordered", "X2"),
    ]
