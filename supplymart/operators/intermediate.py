"""Joins and row logic between staging and the marts.

Children are aggregated to their parent's grain before any join (a line may be
received over several shipment lines), so no join multiplies rows.  Join
algorithms are left to Spark: small sides are broadcast by the planner's size
check at run time, large ones are shuffle-joined on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplymart.functions.measures import exact_ratio
from supplymart.operators.spread import frequent_keys, spread_join


def _order_dates(orders: DataFrame) -> DataFrame:
    return orders.select("po_id", "supplier_id", "order_date", "promised_date")


def int_shipment_delivery(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Shipments of known orders with the order's supplier and dates, lead time and on-time flag."""
    joined = shipments.join(_order_dates(orders), "po_id", "inner")
    return joined.select(
        "shipment_id",
        "po_id",
        "supplier_id",
        "carrier",
        "order_date",
        "promised_date",
        "ship_date",
        "received_date",
        F.datediff("received_date", "order_date").alias("lead_time_days"),
        (F.col("received_date") <= F.col("promised_date")).alias("is_on_time"),
    )


def line_receipts(shipment_lines: DataFrame) -> DataFrame:
    """Receipts per order line: summed quantities and first and last receipt dates."""
    return shipment_lines.groupBy("po_line_id").agg(
        F.sum("shipped_qty").alias("shipped_qty"),
        F.sum("received_qty").alias("received_qty"),
        F.min("received_date").alias("first_received_date"),
        F.max("received_date").alias("last_received_date"),
    )


def int_po_line_fulfillment(lines: DataFrame, orders: DataFrame, shipment_lines: DataFrame) -> DataFrame:
    """Order lines of known orders with summed receipts, first receipt, capped fill rate and timing."""
    receipts = line_receipts(shipment_lines)
    # Receipts join first, on the key the current lines are already partitioned by.
    joined = lines.join(receipts, "po_line_id", "left").join(_order_dates(orders), "po_id", "inner")
    received = F.coalesce(F.col("received_qty"), F.lit(0).cast("bigint"))
    fill = F.least(F.lit(1.0), exact_ratio(received, F.col("ordered_qty")))
    return joined.select(
        "po_line_id",
        "po_id",
        "supplier_id",
        "sku_id",
        "order_date",
        "promised_date",
        F.col("first_received_date").alias("received_date"),
        "ordered_qty",
        F.coalesce(F.col("shipped_qty"), F.lit(0).cast("bigint")).alias("shipped_qty"),
        received.alias("received_qty"),
        "unit_price",
        fill.alias("line_fill_rate"),
        F.datediff("first_received_date", "order_date").alias("lead_time_days"),
        (F.col("first_received_date") <= F.col("promised_date")).alias("is_on_time"),
    )


def int_po_cycle(orders: DataFrame, lines: DataFrame, shipment_lines: DataFrame) -> DataFrame:
    """Every order with the latest receipt over its lines and, when closed, the days to closure."""
    per_line = line_receipts(shipment_lines).select("po_line_id", "last_received_date")
    closure = (
        per_line.join(lines.select("po_line_id", "po_id"), "po_line_id", "inner")
        .groupBy("po_id")
        .agg(F.max("last_received_date").alias("closure_date"))
    )
    joined = orders.join(closure, "po_id", "left")
    return joined.select(
        "po_id",
        "supplier_id",
        "order_date",
        "promised_date",
        "status",
        "closure_date",
        F.when(F.col("status") == "closed", F.datediff("closure_date", "order_date")).alias("cycle_time_days"),
    )


def int_inspection_quality(inspections: DataFrame, skus: DataFrame, frequent_skus: list | None = None) -> DataFrame:
    """Inspections of known SKUs, attributed to the SKU's primary supplier.

    A few SKUs may hold a large share of all inspections, so their rows are
    spread over several tasks.  Without ``frequent_skus`` they are looked for first.
    """
    if frequent_skus is None:
        frequent_skus = frequent_keys(inspections, "sku_id")
    owners = skus.select("sku_id", F.col("primary_supplier_id").alias("supplier_id"))
    return spread_join(inspections, owners, "sku_id", "inspection_id", frequent_skus).select(
        "inspection_id",
        "shipment_line_id",
        "sku_id",
        "supplier_id",
        "inspection_date",
        "inspected_qty",
        "defect_qty",
        "disposition",
    )


def inventory_with_demand(snapshots: DataFrame) -> DataFrame:
    """Snapshots with the SKU's all-history demand sum and count (for exact means).

    The per-SKU aggregate is a window over ``sku_id`` rather than a self-join:
    one shuffle on the SKU, whose partitioning later per-SKU aggregates reuse.
    A SKU holds at most one current row per day, so no window partition grows
    with the data.
    """
    from pyspark.sql import Window

    per_sku = Window.partitionBy("sku_id")
    return snapshots.select(
        "snapshot_date",
        "sku_id",
        "on_hand_qty",
        "daily_demand_qty",
        "in_stockout",
        F.sum("daily_demand_qty").over(per_sku).alias("_demand_sum"),
        F.count("daily_demand_qty").over(per_sku).alias("_demand_days"),
    )


def _days_of_supply_parts(df: DataFrame) -> tuple:
    usable = (F.col("_demand_sum") > 0) & F.col("on_hand_qty").isNotNull()
    return usable, F.col("on_hand_qty").cast("bigint") * F.col("_demand_days"), F.col("_demand_sum")


def int_inventory_daily(snapshots: DataFrame) -> DataFrame:
    """Daily SKU stock with the SKU's mean demand and days of supply, unrounded."""
    df = inventory_with_demand(snapshots)
    usable, num, den = _days_of_supply_parts(df)
    return df.select(
        "snapshot_date",
        "sku_id",
        "on_hand_qty",
        "daily_demand_qty",
        "in_stockout",
        exact_ratio("_demand_sum", "_demand_days").alias("avg_daily_demand"),
        F.when(usable, exact_ratio(num, den)).alias("days_of_supply"),
    )
