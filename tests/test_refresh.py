"""The daily refresh end to end on a small, clean, made-up supply chain: every step passes and marts are published."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from supplymart.plans import refresh
from supplymart.plans.versions import Versions
from supplymart.plans.warehouse import Warehouse
from supplymart.schemas import SPECS

NOW = datetime(2025, 7, 2, tzinfo=timezone.utc)
LANDED = datetime(2025, 7, 1, 12, 0, 0)


def clean_tables():
    """Made-up rows that satisfy every gate and data test: keys resolve, no nulls, rates in range."""
    day0 = date(2025, 1, 1)
    suppliers = [(f"S{i:02d}", f"Supplier {i}", "DE", "approved", "fasteners", 10, date(2020, 1, 1)) for i in range(10)]
    skus = [(f"K{i:03d}", f"Part {i}", "fasteners", f"S{i % 10:02d}", Decimal("2.50"), "each", "A") for i in range(100)]
    orders = [(f"P{i:03d}", f"S{i % 10:02d}", day0 + timedelta(days=i), day0 + timedelta(days=i + 10), "closed")
              for i in range(100)]
    lines = [(f"L{i:03d}", f"P{i:03d}", f"K{i:03d}", 10, Decimal("2.50")) for i in range(100)]
    shipments = [(f"H{i:03d}", f"P{i:03d}", "Carrier", day0 + timedelta(days=i + 1), day0 + timedelta(days=i + 5))
                 for i in range(100)]
    shipment_lines = [(f"X{i:03d}", f"H{i:03d}", f"L{i:03d}", f"K{i:03d}", 10, 10, day0 + timedelta(days=i + 5))
                      for i in range(100)]
    inspections = [(f"I{i:03d}", f"X{i:03d}", f"K{i:03d}", day0 + timedelta(days=i + 6), 10, 0, "accept")
                   for i in range(100)]
    snapshots = [(day0 + timedelta(days=d), f"K{k:03d}", 50, 2, False) for k in range(100) for d in range(10)]
    events = [(f"E{i:04d}", "picked", f"K{i % 100:03d}", 1, day0 + timedelta(days=i % 180), "demand", "WK") for i in range(1000)]
    return {
        "suppliers": suppliers, "skus": skus, "purchase_orders": orders, "purchase_order_lines": lines,
        "shipments": shipments, "shipment_lines": shipment_lines, "quality_inspections": inspections,
        "inventory_snapshots": snapshots, "material_flow_events": events,
    }


def test_clean_run_passes_every_step_and_publishes(spark, tmp_path, scratch_dir):
    source = tmp_path / "deliveries"
    for table, rows in clean_tables().items():
        df = spark.createDataFrame([(*r, LANDED) for r in rows], SPECS[table].landed_schema())
        df.write.parquet(str(source / f"{table}.parquet"))
    report = refresh.daily_refresh(spark, str(source), warehouse=scratch_dir, now=NOW).orderBy("step_order").collect()
    assert [r["step"] for r in report] == [
        "land_sources", "build_marts", "data_tests", "gate_freshness", "gate_row_counts",
        "gate_null_rates", "gate_mart_quality", "publish_marts",
    ]
    assert all(r["status"] == "passed" for r in report), report
    card = Warehouse(spark, scratch_dir).read("marts", "kpi_supplier_scorecard")
    assert card.count() == 10 and card.where("otd_rate = 1.0 and fill_rate = 1.0").count() == 10


def test_stale_sources_stop_at_the_freshness_gate(spark, tmp_path, scratch_dir):
    source = tmp_path / "deliveries"
    for table, rows in clean_tables().items():
        df = spark.createDataFrame([(*r, LANDED) for r in rows], SPECS[table].landed_schema())
        df.write.parquet(str(source / f"{table}.parquet"))
    late = NOW + timedelta(days=5)
    report = refresh.daily_refresh(spark, str(source), warehouse=scratch_dir, now=late).orderBy("step_order").collect()
    assert report[-1]["step"] == "gate_freshness" and report[-1]["status"] == "failed"
    assert "freshness" in report[-1]["detail"]


def _deliver(spark, folder, tables):
    for table, rows in tables.items():
        df = spark.createDataFrame([(*r, LANDED) for r in rows], SPECS[table].landed_schema())
        df.write.parquet(str(folder / f"{table}.parquet"))
    return str(folder)


def test_build_reports_clean_marts_and_keeps_them_when_a_later_build_fails(spark, tmp_path, scratch_dir):
    tables = clean_tables()
    sizes = refresh.build_marts(spark, _deliver(spark, tmp_path / "clean", tables), warehouse=scratch_dir)
    sizes = sizes.collect()
    assert all(r["tests_passed"] for r in sizes)
    assert {r["mart_name"]: r["row_count"] for r in sizes} == {
        "dim_supplier": 10, "dim_sku": 100, "fct_purchase_order_lines": 100, "fct_shipments": 100,
        "fct_quality_inspections": 100, "fct_inventory_daily": 1000, "kpi_supplier_scorecard": 10,
        "kpi_supplier_monthly": Warehouse(spark, scratch_dir).read("marts", "kpi_supplier_monthly").count(),
        "kpi_sku_inventory": 100,
    }
    tables["purchase_orders"] = [(p, "S99", *rest) for p, _, *rest in tables["purchase_orders"]]  # no such supplier
    bad = refresh.build_marts(spark, _deliver(spark, tmp_path / "bad", tables), warehouse=scratch_dir).collect()
    assert len(bad) == 9
    assert {r["mart_name"] for r in bad if not r["tests_passed"]} == {
        "fct_purchase_order_lines", "fct_shipments", "kpi_supplier_monthly"
    }
    assert Warehouse(spark, scratch_dir).read("marts", "fct_shipments").where("supplier_id = 'S99'").count() == 0


def test_published_tables_answer_sql(spark, tmp_path, scratch_dir):
    source = _deliver(spark, tmp_path / "deliveries", clean_tables())
    for _ in range(2):  # publishing again replaces everything
        entries = refresh.publish_marts(spark, source, warehouse=scratch_dir).collect()
    counts = {f"{r['schema']}.{r['name']}": spark.sql(f"select * from {r['schema']}.{r['name']}").count() for r in entries}
    for table, rows in clean_tables().items():
        assert counts[f"raw.{table}"] == counts[f"staging.stg_{table}"] == len(rows)
    assert counts["marts.dim_supplier"] == 10 and min(counts.values()) > 0


def test_a_publication_killed_before_its_commit_leaves_all_old_marts(spark, scratch_dir, monkeypatch):
    wh = Warehouse(spark, scratch_dir)
    wh.publish({name: wh.write_mart(spark.range(1), name) for name in ("a", "b")})
    new = {name: wh.write_mart(spark.range(2), name) for name in ("a", "b")}
    with monkeypatch.context() as patch:
        patch.setattr(Versions, "commit", lambda *_: 1 / 0)  # stands for the end of the process
        try:
            wh.publish(new)
        except ZeroDivisionError:
            pass
    assert [wh.read("marts", name).count() for name in ("a", "b")] == [1, 1]
    wh.publish(new)
    assert [wh.read("marts", name).count() for name in ("a", "b")] == [2, 2]
