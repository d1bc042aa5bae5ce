"""Every query that has an independent SQL statement beside its code matches it.

The SQL runs in DuckDB over the same delivered tables; the Spark job runs on a
local session.  Rows are matched by the query's key and compared column by
column (floats to 1e-9, which exact rounding makes an equality in practice).
"""

from __future__ import annotations

from pathlib import Path

import pytest
from tables import assert_same_multiset, assert_same_rows, duckdb_query, scale_dir

from supplymart.plans import jobs, refresh

SQL_DIR = Path(__file__).resolve().parents[1] / "supplymart" / "operators"

KEYS = {
    "dim_supplier": ["supplier_id"],
    "dim_sku": ["sku_id"],
    "fct_purchase_order_lines": ["po_line_id"],
    "int_po_line_fulfillment": ["po_line_id"],
    "fct_shipments": ["shipment_id"],
    "int_shipment_delivery": ["shipment_id"],
    "int_inspection_quality": ["inspection_id"],
    "fct_quality_inspections": ["inspection_id"],
    "int_inventory_daily": ["snapshot_date", "sku_id"],
    "fct_inventory_daily": ["inventory_day_key"],
    "int_po_cycle": ["po_id"],
    "kpi_sku_inventory": ["sku_id"],
    "land_suppliers": ["supplier_id"],
    "land_skus": ["sku_id"],
    "land_purchase_orders": ["po_id"],
    "land_purchase_order_lines": ["po_line_id"],
    "land_shipments": ["shipment_id"],
    "land_shipment_lines": ["shipment_line_id"],
    "land_quality_inspections": ["inspection_id"],
    "land_inventory_snapshots": ["snapshot_date", "sku_id"],
    "land_flow_events": ["event_id"],
    "land_all_sources": ["table_name"],
    "table_counts": ["table_name"],
    "po_status": ["po_id"],
    "inspection_disposition": ["inspection_id"],
    "inventory_ledger": ["sku_id", "day"],
    "inbound_flow_events": ["event_id"],
    "outbound_flow_events": ["event_id"],
    "audit_source_integrity": ["relationship"],
    "audit_quantities": ["rule", "id"],
    "profile_operations": ["metric", "key"],
    "check_row_count": ["check_name", "table_name"],
    "check_freshness": ["check_name", "table_name"],
    "check_null_rate": ["check_name", "table_name", "column_name"],
    "gate_row_counts": ["check_name", "table_name"],
    "gate_freshness": ["check_name", "table_name"],
    "gate_null_rates": ["check_name", "table_name", "column_name"],
    "source_freshness": ["table_name"],
    "flow_throughput_daily": ["sku_id", "event_ts", "event_type"],
    "late_event_report": ["event_id"],
    "carrier_on_time": ["carrier_name"],
    "stockout_episodes": ["sku_id", "start_date"],
    "supplier_spend_monthly": ["supplier_id", "month"],
    "redelivery_report": ["table_name"],
    "inventory_value_monthly": ["category", "month"],
    "landing_health_daily": ["table_name", "landed_date"],
    "supplier_history": ["supplier_id", "valid_from"],
    "stg_suppliers": ["supplier_id"],
    "stg_skus": ["sku_id"],
    "stg_purchase_orders": ["po_id"],
    "stg_purchase_order_lines": ["po_line_id"],
    "stg_shipments": ["shipment_id"],
    "stg_shipment_lines": ["shipment_line_id"],
    "stg_quality_inspections": ["inspection_id"],
    "stg_inventory_snapshots": ["snapshot_date", "sku_id"],
    "stg_material_flow_events": ["event_id"],
}

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _job(name):
    return getattr(jobs, name, None) or getattr(refresh, name)


def test_every_statement_has_a_key():
    assert set(NAMES) <= set(KEYS), set(NAMES) - set(KEYS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, name, scale):
    source = scale_dir(scale)
    got = _job(name)(spark, source).collect()
    expected = duckdb_query(source, (SQL_DIR / f"{name}.sql").read_text())
    assert len(got) == len(expected)
    if KEYS[name] is None:
        assert_same_multiset(got, expected)
    else:
        assert_same_rows(got, expected, KEYS[name])
