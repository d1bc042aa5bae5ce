"""Runnable jobs: each takes a Spark session and a source folder and returns a DataFrame.

A source folder holds the delivered tables as ``<table>.parquet`` (see
``supplymart.sources.tables``).  Jobs that write tables take a ``warehouse``
folder; without one they use a fresh folder under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), so every run starts clean and
nothing is written to machine-local storage.  Report-style jobs return small
DataFrames; mart jobs return the table as stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart import settings
from supplymart.operators import analytics as A
from supplymart.operators import audits as U
from supplymart.operators import forecasts as P
from supplymart.operators import history as H
from supplymart.operators import operations as O
from supplymart.operators import quality as Q
from supplymart.plans.model import SupplyChainModel
from supplymart.plans.warehouse import Warehouse
from supplymart.schemas import SPECS, TABLES
from supplymart.session import new_run_folder
from supplymart.sources.tables import read_all_deliveries, read_deliveries


def _model(spark: SparkSession, source_dir: str) -> SupplyChainModel:
    return SupplyChainModel.from_source_dir(spark, source_dir)


def _warehouse(spark: SparkSession, warehouse: str | None) -> Warehouse:
    return Warehouse(spark, warehouse or new_run_folder(spark, "warehouse"))


# --- staging views -------------------------------------------------------------


def stg_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed current suppliers."""
    return _model(spark, source_dir).stg("suppliers")


def stg_skus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed current SKUs."""
    return _model(spark, source_dir).stg("skus")


def stg_purchase_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed current purchase orders."""
    return _model(spark, source_dir).stg("purchase_orders")


def stg_purchase_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed current order lines."""
    return _model(spark, source_dir).stg("purchase_order_lines")


def stg_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed current shipments."""
    return _model(spark, source_dir).stg("shipments")


def stg_shipment_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed current shipment lines."""
    return _model(spark, source_dir).stg("shipment_lines")


def stg_quality_inspections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed current inspections."""
    return _model(spark, source_dir).stg("quality_inspections")


def stg_inventory_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed current inventory snapshots."""
    return _model(spark, source_dir).stg("inventory_snapshots")


def stg_material_flow_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed current material flow events."""
    return _model(spark, source_dir).stg("material_flow_events")


# --- intermediate models ---------------------------------------------------------


def int_shipment_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).int_shipment_delivery


def int_po_line_fulfillment(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).int_po_line_fulfillment


def int_po_cycle(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).int_po_cycle


def int_inspection_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).int_inspection_quality


def int_inventory_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).int_inventory_daily


# --- marts: built, written over the stored mart, and returned as stored ------------


def build_mart(spark: SparkSession, source_dir: str, name: str, warehouse: str | None = None) -> DataFrame:
    """Build one mart from current source rows and replace the stored mart in full."""
    wh = _warehouse(spark, warehouse)
    return wh.replace(_model(spark, source_dir).mart(name), name)


def dim_supplier(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return build_mart(spark, source_dir, "dim_supplier", warehouse)


def dim_sku(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return build_mart(spark, source_dir, "dim_sku", warehouse)


def fct_purchase_order_lines(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return build_mart(spark, source_dir, "fct_purchase_order_lines", warehouse)


def fct_shipments(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return build_mart(spark, source_dir, "fct_shipments", warehouse)


def fct_quality_inspections(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return build_mart(spark, source_dir, "fct_quality_inspections", warehouse)


def fct_inventory_daily(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return build_mart(spark, source_dir, "fct_inventory_daily", warehouse)


def kpi_supplier_scorecard(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """The flagship supplier scorecard, replaced in full."""
    return build_mart(spark, source_dir, "kpi_supplier_scorecard", warehouse)


def kpi_supplier_monthly(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return build_mart(spark, source_dir, "kpi_supplier_monthly", warehouse)


def kpi_sku_inventory(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return build_mart(spark, source_dir, "kpi_sku_inventory", warehouse)


# --- landing ------------------------------------------------------------------------


def land_table(spark: SparkSession, source_dir: str, table: str, warehouse: str | None = None) -> DataFrame:
    """Upsert all deliveries of ``table`` into its keyed raw table and return the stored table."""
    return _warehouse(spark, warehouse).land(table, read_deliveries(spark, source_dir, table))


def land_csv(spark: SparkSession, csv_path: str, table: str, warehouse: str, landed_at=None) -> DataFrame:
    """Upsert a CSV drop (banner line, header, rows) into the raw table; columns bind by header."""
    from supplymart.sources.csv import csv_deliveries

    return Warehouse(spark, warehouse).land(table, csv_deliveries(spark, csv_path, table, landed_at))


def land_records(spark: SparkSession, records_path: str, table: str, warehouse: str, landed_at=None) -> DataFrame:
    """Upsert JSON-lines API records into the raw table; each record changes only the fields it carries."""
    from supplymart.sources.records import read_record_payloads

    return Warehouse(spark, warehouse).land(table, read_record_payloads(spark, records_path, table, landed_at))


def land_suppliers(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return land_table(spark, source_dir, "suppliers", warehouse)


def land_skus(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return land_table(spark, source_dir, "skus", warehouse)


def land_purchase_orders(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return land_table(spark, source_dir, "purchase_orders", warehouse)


def land_purchase_order_lines(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return land_table(spark, source_dir, "purchase_order_lines", warehouse)


def land_shipments(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return land_table(spark, source_dir, "shipments", warehouse)


def land_shipment_lines(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return land_table(spark, source_dir, "shipment_lines", warehouse)


def land_quality_inspections(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return land_table(spark, source_dir, "quality_inspections", warehouse)


def land_inventory_snapshots(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return land_table(spark, source_dir, "inventory_snapshots", warehouse)


def land_flow_events(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Upsert a batch of material flow events by ``event_id``; late events are kept."""
    return land_table(spark, source_dir, "material_flow_events", warehouse)


def create_raw_tables(spark: SparkSession, source_dir: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Create the nine keyed raw tables where missing; safe to repeat."""
    return _warehouse(spark, warehouse).create_raw_tables()


def land_all_sources(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Land all nine tables; report delivered rows and resulting keyed rows per table."""
    wh = _warehouse(spark, warehouse)
    landed = {name: wh.append(name, df) for name, df in read_all_deliveries(spark, source_dir).items()}
    rows = [(name, landing.delivered, wh.row_count(name)) for name, landing in landed.items()]
    return spark.createDataFrame(rows, "table_name string, delivered_rows bigint, row_count bigint")


def table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct keys per table after landing (repeats and redeliveries do not count)."""
    frames = []
    for t in TABLES:
        deliveries = read_deliveries(spark, source_dir, t.name)
        keys = deliveries.select(*t.key).distinct().agg(F.count("*").alias("row_count"))
        frames.append(keys.select(F.lit(t.name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, frames)


# --- streaming --------------------------------------------------------------------


def land_flow_event_stream(
    spark: SparkSession, source_dir: str, warehouse: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Stream the event files of a source folder into the keyed raw event table and return it.

    Runs until every available file is consumed (``availableNow``); a rerun with
    the same checkpoint resumes where the last run stopped.
    """
    from supplymart.streaming.events import read_event_files, start_event_landing

    wh = _warehouse(spark, warehouse)
    stream = read_event_files(spark, source_dir, "material_flow_events*.parquet")
    query = start_event_landing(stream, wh, checkpoint or f"{wh.root}/_checkpoints/land_flow_event_stream")
    query.awaitTermination()
    return wh.read("raw", "material_flow_events")


def flow_throughput_stream(
    spark: SparkSession, source_dir: str, warehouse: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Streaming daily throughput per movement type over deduplicated current events."""
    from supplymart.streaming.events import read_event_files, start_event_landing

    wh = _warehouse(spark, warehouse)
    stream = read_event_files(spark, source_dir, "material_flow_events*.parquet")
    query = start_event_landing(
        stream, wh, checkpoint or f"{wh.root}/_checkpoints/flow_throughput_stream", throughput=True
    )
    query.awaitTermination()
    return wh.read("marts", "flow_throughput_daily_stream")


# --- operations ---------------------------------------------------------------------


def po_status(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return O.po_status(
        m.stg("purchase_orders", ["status"]),
        m.stg("purchase_order_lines", ["po_id", "ordered_qty"]),
        m.stg("shipment_lines", ["po_line_id", "received_qty"]),
    )


def inspection_disposition(spark: SparkSession, source_dir: str) -> DataFrame:
    inspections = _model(spark, source_dir).stg("quality_inspections", ["inspected_qty", "defect_qty", "disposition"])
    return O.inspection_disposition(inspections)


def inventory_ledger(
    spark: SparkSession, source_dir: str, start: date = settings.PERIOD_START, end: date = settings.PERIOD_END
) -> DataFrame:
    m = _model(spark, source_dir)
    snapshots = m.stg("inventory_snapshots", ["on_hand_qty"])
    events = m.stg("material_flow_events", ["event_type", "sku_id", "qty", "event_ts"])
    return O.inventory_ledger(snapshots, events, start, end)


def inbound_flow_events(
    spark: SparkSession, source_dir: str, start: date = settings.PERIOD_START, end: date = settings.PERIOD_END
) -> DataFrame:
    lines = _model(spark, source_dir).stg("shipment_lines", ["shipment_id", "sku_id", "received_qty", "received_date"])
    return O.inbound_flow_events(lines, start, end)


def outbound_flow_events(spark: SparkSession, source_dir: str, end: date = settings.PERIOD_END) -> DataFrame:
    return O.outbound_flow_events(_model(spark, source_dir).stg("inventory_snapshots", ["daily_demand_qty"]), end)


# --- audits and profiles --------------------------------------------------------------


def audit_source_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    from supplymart.schemas import SOURCE_RELATIONSHIPS

    m = _model(spark, source_dir)
    # One projection per child table covering all its foreign keys: one scan and
    # one shuffle per table, shared by its relationships.
    foreign_keys: dict[str, list[str]] = {}
    for child, column, _, _ in SOURCE_RELATIONSHIPS:
        foreign_keys.setdefault(child, []).append(column)
    return U.audit_source_integrity(lambda table, column: m.current(table, foreign_keys[table]), m.keys)


def audit_quantities(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return U.audit_quantities(
        m.stg("shipment_lines", ["po_line_id", "shipped_qty", "received_qty"]),
        m.stg("purchase_order_lines", ["ordered_qty"]),
        m.stg("quality_inspections", ["inspected_qty", "defect_qty"]),
    )


def profile_operations(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return U.profile_operations(
        m.fct_shipments,
        m.stg("shipment_lines", ["shipped_qty", "received_qty"]),
        m.stg("quality_inspections", ["defect_qty"]),
        m.stg("inventory_snapshots", ["daily_demand_qty", "in_stockout"]),
        m.stg("material_flow_events", ["event_type"]),
        m.stg("purchase_orders"),
    )


def redelivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return U.redelivery_report(read_all_deliveries(spark, source_dir))


# --- checks and gates ---------------------------------------------------------------


def check_row_count(
    spark: SparkSession, source_dir: str, table: str = "suppliers", min_rows: int | None = None
) -> DataFrame:
    minimum = settings.ROW_COUNT_MINIMUMS[table] if min_rows is None else min_rows
    return Q.check_row_count(_model(spark, source_dir).keys(table), table, minimum)


def check_freshness(
    spark: SparkSession,
    source_dir: str,
    table: str = "material_flow_events",
    max_age_hours: float = settings.FRESHNESS_MAX_AGE_HOURS,
    now: datetime = settings.AS_OF,
) -> DataFrame:
    return Q.check_freshness(_model(spark, source_dir).newest_stamps(table), table, max_age_hours, now)


def check_null_rate(
    spark: SparkSession,
    source_dir: str,
    table: str = "shipments",
    column: str = "received_date",
    max_null_rate: float = 0.0,
) -> DataFrame:
    return Q.check_null_rate(_model(spark, source_dir).current(table, [column]), table, column, max_null_rate)


def gate_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return Q.gate_row_counts({t.name: m.keys(t.name) for t in TABLES})


def gate_freshness(spark: SparkSession, source_dir: str, now: datetime = settings.AS_OF) -> DataFrame:
    m = _model(spark, source_dir)
    return Q.gate_freshness({t.name: m.newest_stamps(t.name) for t in TABLES}, now)


def gate_null_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    columns: dict[str, list[str]] = {}
    for table, column in settings.CRITICAL_COLUMNS:
        columns.setdefault(table, []).append(column)
    return Q.gate_null_rates({t: m.current(t, cols) for t, cols in columns.items()})


def gate_mart_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return Q.gate_mart_quality(m.kpi_supplier_scorecard, m.dim_supplier)


def source_freshness(spark: SparkSession, source_dir: str, now: datetime = settings.AS_OF) -> DataFrame:
    return Q.source_freshness(_model(spark, source_dir).newest_stamps("suppliers"), "suppliers", now)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_not_null(_model(spark, source_dir).mart)


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_unique(_model(spark, source_dir).mart)


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return Q.check_relationships(m.mart, frequent=m.frequent)


def check_kpi_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return Q.check_kpi_ranges(m.kpi_supplier_scorecard, m.kpi_sku_inventory, m.fct_purchase_order_lines)


# --- analytics ----------------------------------------------------------------------


def flow_throughput_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    events = _model(spark, source_dir).stg("material_flow_events", ["sku_id", "event_ts", "event_type", "qty"])
    return A.flow_throughput_daily(events)


def supplier_ranking(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    return A.supplier_ranking(_model(spark, source_dir).kpi_supplier_scorecard, top)


def lead_time_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.lead_time_percentiles(_model(spark, source_dir).fct_shipments)


def distinct_skus_moved(spark: SparkSession, source_dir: str) -> DataFrame:
    events = _model(spark, source_dir).stg("material_flow_events", ["event_ts", "event_type", "sku_id"])
    return A.distinct_skus_moved(events)


def late_event_report(spark: SparkSession, source_dir: str) -> DataFrame:
    events = _model(spark, source_dir).current("material_flow_events", ["event_type", "sku_id", "event_ts"])
    return A.late_event_report(events)


def supplier_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.supplier_history(read_deliveries(spark, source_dir, "suppliers"))


def scorecard_history(spark: SparkSession, source_dir: str, days: Sequence[date] = settings.HISTORY_DAYS) -> DataFrame:
    """The supplier scorecard as it stood when each of ``days`` began, from what had landed by then.

    All days go through one plan: ids are dated, so the scorecard's joins and sums keep the days apart.
    """
    m = _model(spark, source_dir)
    tables = [t for t in SPECS if t not in ("inventory_snapshots", "material_flow_events")]
    dated = {t: H.with_dated_ids(H.rows_as_of(m.deliveries(t), SPECS[t], days), SPECS[t]) for t in tables}
    frequent = [H.dated_id(day, sku) for day in days for sku in m.frequent("sku_id")]
    return H.scorecard_history(SupplyChainModel(dated, frequent={"sku_id": frequent}).kpi_supplier_scorecard)


def inventory_value_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return H.inventory_value_monthly(m.stg("inventory_snapshots", ["on_hand_qty", "daily_demand_qty"]), m.deliveries("skus"))


def landing_health_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.landing_health_daily(read_all_deliveries(spark, source_dir))


def carrier_on_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.carrier_on_time(_model(spark, source_dir).fct_shipments)


def stockout_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    snapshots = _model(spark, source_dir).stg("inventory_snapshots", ["daily_demand_qty", "in_stockout"])
    return A.stockout_episodes(snapshots)


def supplier_lead_time_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.supplier_lead_time_trend(_model(spark, source_dir).kpi_supplier_monthly)


def open_po_aging(spark: SparkSession, source_dir: str, run_date: date | None = None) -> DataFrame:
    """Overdue open orders by supplier and age, as of ``run_date`` (default: today in UTC)."""
    m = _model(spark, source_dir)
    run_date = run_date or datetime.now(timezone.utc).date()
    return A.open_po_aging(m.stg("purchase_orders"), m.int_po_line_fulfillment, run_date)


def sku_inspection_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.sku_inspection_results(_model(spark, source_dir).fct_quality_inspections)


def stockout_outlook(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return A.stockout_outlook(
        m.kpi_sku_inventory,
        m.stg("skus", ["primary_supplier_id"]),
        m.stg("suppliers", ["promised_lead_time_days"]),
        m.stg("purchase_orders", ["status"]),
        m.int_po_line_fulfillment,
    )


def kpi_drilldown(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return A.kpi_drilldown(m.dim_supplier, m.fct_shipments, m.fct_purchase_order_lines, m.fct_quality_inspections)


def stock_reconciliation(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stock that doesn't add up, stored as a mart."""
    m = _model(spark, source_dir)
    snapshots = m.stg("inventory_snapshots", ["on_hand_qty", "daily_demand_qty"])
    found = A.stock_reconciliation(snapshots, m.stg("shipment_lines", ["sku_id", "received_qty", "received_date"]))
    return _warehouse(spark, warehouse).replace(found, "stock_reconciliation")


def lead_time_forecast(
    spark: SparkSession, source_dir: str, warehouse: str | None = None, learn_until: date = settings.HOLDOUT_START
) -> DataFrame:
    """Predicted lead times, stored as a mart beside their error on receipts not learnt from."""
    wh = _warehouse(spark, warehouse)
    found = wh.replace(P.lead_time_forecast(_model(spark, source_dir).int_shipment_delivery, learn_until), "lead_time_forecast")
    wh.replace(P.forecast_error(found, "actual_days", "predicted_days"), "lead_time_forecast_error")
    return found


def demand_forecast(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Predicted demand for the month after the period, stored as a mart beside the error on the last month in it."""
    wh = _warehouse(spark, warehouse)
    snapshots = _model(spark, source_dir).stg("inventory_snapshots", ["daily_demand_qty"])
    forecast = P.demand_forecast(snapshots, settings.HOLDOUT_START, settings.PERIOD_END, settings.FORECAST_END)
    found = wh.replace(forecast, "demand_forecast")
    wh.replace(P.forecast_error(found, "actual_demand", "predicted_demand"), "demand_forecast_error")
    return found


def supplier_spend_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.supplier_spend_monthly(_model(spark, source_dir).fct_purchase_order_lines)

