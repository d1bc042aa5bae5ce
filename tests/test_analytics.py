"""Worked cases for the supplier trend, overdue orders, inspection results and the stockout outlook."""

from __future__ import annotations

import contextlib
import io
from datetime import date
from supplymart.operators import audits, intermediate, marts, quality


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_a_frequent_sku_is_spread_or_counted_first(spark):
    inspections = spark.range(100).selectExpr(
        "cast(id as string) inspection_id", "'' shipment_line_id", "if(id < 90, 'K1', 'K2') sku_id",
        "current_date() inspection_date", "1 inspected_qty", "0 defect_qty", "'' disposition",
    )
    skus = spark.createDataFrame([("K1", "A")], "sku_id string, primary_supplier_id string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = intermediate.int_inspection_quality(inspections, skus)
        assert "hashpartitioning(sku_id" in _plan(joined) and "_part" in _plan(joined).split("hashpartitioning(sku_id")[1][:40]
        assert joined.count() == 90 and joined.distinct().count() == 90
        relation = (("quality_inspections", "sku_id", "skus", "sku_id"),)
        audit = audits.audit_source_integrity(lambda t, c: inspections, lambda t: skus, relation)
        assert "partial_count" in _plan(audit) and audit.collect()[0]["orphans"] == 10
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_data_tests_find_planted_faults(spark):
    model = spark.createDataFrame([("A", None), ("A", "x"), (None, None)], "k string, v string")
    nulls = quality.check_not_null(lambda name: model, [("m", "k"), ("m", "v")])
    assert rows(nulls, "test_name") == [("m.k", 1), ("m.v", 2)]
    assert rows(quality.check_unique(lambda name: model, [("m", ("k",))]), "key") == [("m.k", "A", 2)]
    one_scan = quality.check_not_null(lambda name: model, [("m", "k"), ("m", "v")])
    assert _plan(one_scan).count("Scan") == 1


def test_monthly_rows_with_a_missing_part_keep_the_other(spark):
    shipments = spark.createDataFrame(
        [("A", None, True, 3), (None, date(2025, 1, 9), True, 3), ("A", date(2025, 1, 9), True, 3)],
        "supplier_id string, received_date date, is_on_time boolean, lead_time_days int",
    )
    lines = spark.createDataFrame([], "supplier_id string, received_date date, received_qty long, ordered_qty int")
    inspections = spark.createDataFrame(
        [("A", None, 0, 5)], "supplier_id string, inspection_date date, defect_qty int, inspected_qty int"
    )
    monthly = marts.kpi_supplier_monthly(shipments, lines, inspections)
    assert rows(monthly, "supplier_id", "month") == [
        (None, None, date(2025, 1, 1), None, None, None, None, None),
        (None, "A", None, None, None, None, None, None),
        ("A|2025-01-01", "A", date(2025, 1, 1), 1, 1.0, 3.0, None, None),
    ]
