"""Plan properties: no Python UDFs, no cartesian products or nested-loop joins, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest
from tables import scale_dir

from supplymart.plans import jobs
from supplymart.plans.model import MART_NAMES, SupplyChainModel

READ_ONLY_JOBS = [
    "po_status", "inspection_disposition", "inventory_ledger", "inbound_flow_events", "outbound_flow_events",
    "audit_source_integrity", "audit_quantities", "profile_operations", "redelivery_report", "table_counts",
    "check_row_count", "check_freshness", "check_null_rate", "gate_row_counts", "gate_freshness",
    "gate_null_rates", "gate_mart_quality", "source_freshness", "check_not_null", "check_unique",
    "check_relationships", "check_kpi_ranges", "flow_throughput_daily", "supplier_ranking",
    "lead_time_percentiles", "distinct_skus_moved", "late_event_report", "supplier_history",
    "carrier_on_time", "stockout_episodes", "supplier_spend_monthly",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", list(MART_NAMES) + ["int_po_cycle", "int_inventory_daily"])
def test_mart_plans(spark, name):
    text = plan_text(SupplyChainModel.from_source_dir(spark, scale_dir("sf0.001")).mart(name))
    assert not [op for op in FORBIDDEN if op in text]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_job_plans(spark, name):
    text = plan_text(getattr(jobs, name)(spark, scale_dir("sf0.001")))
    assert not [op for op in FORBIDDEN if op in text]


def test_narrow_event_queries_read_few_columns(spark):
    text = plan_text(jobs.distinct_skus_moved(spark, scale_dir("sf0.001")))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("reference_id" not in line and "qty" not in line for line in schemas)
