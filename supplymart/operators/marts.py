"""Dimensions, facts and KPI roll-ups of the supply-chain star schema.

KPI roll-ups aggregate integer parts per supplier (or supplier-month, or SKU)
with partial, map-side aggregation, join the small per-supplier results and
only then compute exactly rounded ratios (see ``supplymart.functions.measures``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplymart.functions.measures import composite_score, count_true, rounded_ratio
from supplymart.operators.intermediate import _days_of_supply_parts, inventory_with_demand


def dim_supplier(suppliers: DataFrame, skus: DataFrame) -> DataFrame:
    """Suppliers with the number of SKUs naming each as primary supplier (0 if none)."""
    counts = (
        skus.where(F.col("primary_supplier_id").isNotNull())
        .groupBy(F.col("primary_supplier_id").alias("supplier_id"))
        .agg(F.count("*").alias("sku_count"))
    )
    return suppliers.join(counts, "supplier_id", "left").select(
        "supplier_id",
        "supplier_name",
        "country",
        "tier",
        "category",
        "promised_lead_time_days",
        "onboarded_date",
        F.coalesce(F.col("sku_count"), F.lit(0).cast("bigint")).alias("sku_count"),
    )


def dim_sku(skus: DataFrame, suppliers: DataFrame) -> DataFrame:
    """SKUs with the name of their primary supplier (null when unknown)."""
    names = suppliers.select(
        F.col("supplier_id").alias("primary_supplier_id"), F.col("supplier_name").alias("primary_supplier_name")
    )
    return skus.join(names, "primary_supplier_id", "left").select(
        "sku_id",
        "description",
        "category",
        "primary_supplier_id",
        "primary_supplier_name",
        "unit_cost",
        "unit_of_measure",
        "abc_class",
    )


def fct_purchase_order_lines(po_line_fulfillment: DataFrame) -> DataFrame:
    """Order-line fact: fulfilment plus the line value, ordered quantity times price to 2 places."""
    value = F.round(F.col("ordered_qty") * F.col("unit_price"), 2).cast("decimal(23,2)")
    return po_line_fulfillment.select(
        "po_line_id",
        "po_id",
        "supplier_id",
        "sku_id",
        "order_date",
        "promised_date",
        "received_date",
        "ordered_qty",
        "shipped_qty",
        "received_qty",
        "unit_price",
        value.alias("line_value"),
        "line_fill_rate",
        "lead_time_days",
        "is_on_time",
    )


def fct_shipments(shipment_delivery: DataFrame) -> DataFrame:
    """Shipment delivery fact."""
    return shipment_delivery.select(
        "shipment_id",
        "po_id",
        "supplier_id",
        "carrier",
        "order_date",
        "promised_date",
        "ship_date",
        "received_date",
        "lead_time_days",
        "is_on_time",
    )


def fct_quality_inspections(inspection_quality: DataFrame) -> DataFrame:
    """Inspection fact with defects per million inspected units, 1 place."""
    usable = (F.col("inspected_qty") > 0) & F.col("defect_qty").isNotNull()
    ppm = F.when(usable, rounded_ratio("defect_qty", "inspected_qty", 1, scale=10**6))
    return inspection_quality.select(
        "inspection_id",
        "shipment_line_id",
        "sku_id",
        "supplier_id",
        "inspection_date",
        "inspected_qty",
        "defect_qty",
        "disposition",
        ppm.alias("defect_ppm"),
    )


def fct_inventory_daily(snapshots: DataFrame) -> DataFrame:
    """Daily inventory fact keyed ``sku_id|yyyy-MM-dd``; mean demand to 2 places, days of supply to 1."""
    df = inventory_with_demand(snapshots)
    usable, num, den = _days_of_supply_parts(df)
    key = F.concat(F.col("sku_id"), F.lit("|"), F.date_format("snapshot_date", "yyyy-MM-dd"))
    cols = [
        key.alias("inventory_day_key"),
        "snapshot_date",
        "sku_id",
        "on_hand_qty",
        "daily_demand_qty",
        "in_stockout",
        rounded_ratio("_demand_sum", "_demand_days", 2).alias("avg_daily_demand"),
        F.when(usable, rounded_ratio(num, den, 1)).alias("days_of_supply"),
    ]
    return df.select(*cols)


def delivery_parts(shipments_fact: DataFrame, *keys) -> DataFrame:
    return shipments_fact.groupBy(*keys).agg(
        F.count("*").alias("shipment_count"),
        count_true("is_on_time").alias("_on_time"),
        F.sum("lead_time_days").alias("_lead_sum"),
        F.count("lead_time_days").alias("_lead_count"),
    )


def fill_parts(lines_fact: DataFrame, *keys) -> DataFrame:
    return lines_fact.groupBy(*keys).agg(
        F.sum("received_qty").alias("_received"), F.sum("ordered_qty").alias("_ordered")
    )


def quality_parts(inspections_fact: DataFrame, *keys) -> DataFrame:
    return inspections_fact.groupBy(*keys).agg(
        F.sum("defect_qty").alias("_defects"), F.sum("inspected_qty").alias("_inspected")
    )


def kpi_supplier_scorecard(
    supplier_dim: DataFrame,
    shipments_fact: DataFrame,
    lines_fact: DataFrame,
    po_cycle: DataFrame,
    inspections_fact: DataFrame,
) -> DataFrame:
    """Every supplier with its delivery, fulfilment, cycle-time and quality KPIs and composite score.

    Idle suppliers are kept with null KPIs; the score counts missing KPIs as 0.
    The score is computed from the unrounded parts before the KPI columns are rounded.
    """
    cycle = (
        po_cycle.where(F.col("cycle_time_days").isNotNull())
        .groupBy("supplier_id")
        .agg(F.sum("cycle_time_days").alias("_cycle_sum"), F.count("cycle_time_days").alias("_cycle_count"))
    )
    joined = (
        supplier_dim.select("supplier_id", "supplier_name", "tier", "country", "promised_lead_time_days")
        .join(delivery_parts(shipments_fact, "supplier_id"), "supplier_id", "left")
        .join(fill_parts(lines_fact, "supplier_id"), "supplier_id", "left")
        .join(cycle, "supplier_id", "left")
        .join(quality_parts(inspections_fact, "supplier_id"), "supplier_id", "left")
    )
    score = composite_score(
        F.col("_on_time"),
        F.col("shipment_count"),
        F.col("_received"),
        F.col("_ordered"),
        F.col("_defects"),
        F.col("_inspected"),
        F.col("_lead_sum"),
        F.col("_lead_count"),
        F.col("promised_lead_time_days"),
    )
    return joined.select(
        "supplier_id",
        "supplier_name",
        "tier",
        "country",
        "promised_lead_time_days",
        "shipment_count",
        rounded_ratio("_on_time", "shipment_count", 4).alias("otd_rate"),
        rounded_ratio("_lead_sum", "_lead_count", 1).alias("avg_lead_time_days"),
        rounded_ratio("_received", "_ordered", 4).alias("fill_rate"),
        rounded_ratio("_cycle_sum", "_cycle_count", 1).alias("avg_po_cycle_time_days"),
        rounded_ratio("_defects", "_inspected", 1, scale=10**6).alias("defect_ppm"),
        score.alias("composite_score"),
    )


def kpi_supplier_monthly(shipments_fact: DataFrame, lines_fact: DataFrame, inspections_fact: DataFrame) -> DataFrame:
    """Supplier KPIs per calendar month with any activity.

    Shipment measures go by received month, fill rate by the line's first-receipt
    month (unreceived lines are left out), defect PPM by inspection month.  A
    (supplier, month) pair with a null part keeps its supplier and month, and its
    key and measures are null; no empty months are added.
    """

    def month(c: str):
        return F.trunc(F.col(c), "month").alias("month")

    delivery = delivery_parts(shipments_fact, "supplier_id", month("received_date"))
    fill = fill_parts(lines_fact.where(F.col("received_date").isNotNull()), "supplier_id", month("received_date"))
    quality = quality_parts(inspections_fact, "supplier_id", month("inspection_date"))
    grain = (
        delivery.select("supplier_id", "month")
        .unionByName(fill.select("supplier_id", "month"))
        .unionByName(quality.select("supplier_id", "month"))
        .distinct()
    )
    keys = ["supplier_id", "month"]
    joined = (
        grain.join(delivery, keys, "left")
        .join(fill, keys, "left")
        .join(quality, keys, "left")
    )
    whole = F.col("supplier_id").isNotNull() & F.col("month").isNotNull()

    def kept(c, name: str):
        return F.when(whole, c).alias(name)

    return joined.select(
        F.concat(F.col("supplier_id"), F.lit("|"), F.date_format("month", "yyyy-MM-dd")).alias("supplier_month_key"),
        "supplier_id",
        "month",
        kept(F.col("shipment_count"), "shipment_count"),
        kept(rounded_ratio("_on_time", "shipment_count", 4), "otd_rate"),
        kept(rounded_ratio("_lead_sum", "_lead_count", 1), "avg_lead_time_days"),
        kept(rounded_ratio("_received", "_ordered", 4), "fill_rate"),
        kept(rounded_ratio("_defects", "_inspected", 1, scale=10**6), "defect_ppm"),
    )


def kpi_sku_inventory(inventory_fact: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """Per-SKU inventory KPIs over all its snapshots.

    ``current_on_hand`` and ``days_of_supply`` come from the latest snapshot, even
    when null.  Turns are annualised demand over mean stock on hand (in units).
    """
    per_sku = inventory_fact.groupBy("sku_id").agg(
        F.count("*").alias("snapshot_days"),
        F.sum("on_hand_qty").alias("_on_hand_sum"),
        F.count("on_hand_qty").alias("_on_hand_days"),
        F.sum("daily_demand_qty").alias("total_demand"),
        count_true("in_stockout").alias("_stockout_days"),
        F.max(F.struct("snapshot_date", "on_hand_qty", "days_of_supply")).alias("_latest"),
    )
    joined = per_sku.join(sku_dim.select("sku_id", "abc_class"), "sku_id", "left")
    turns_num = F.col("total_demand") * F.lit(365) * F.col("_on_hand_days")
    turns_den = F.col("snapshot_days") * F.col("_on_hand_sum")
    return joined.select(
        "sku_id",
        "abc_class",
        "snapshot_days",
        rounded_ratio("_on_hand_sum", "_on_hand_days", 1).alias("avg_on_hand"),
        "total_demand",
        F.col("_latest.on_hand_qty").alias("current_on_hand"),
        F.col("_latest.days_of_supply").alias("days_of_supply"),
        rounded_ratio("_stockout_days", "snapshot_days", 4).alias("stockout_frequency"),
        rounded_ratio(turns_num, turns_den, 2).alias("inventory_turns"),
    )
