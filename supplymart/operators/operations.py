"""Operational rules derived from the current source rows.

Order status from receipts, inspection disposition from the defect share, a
dense daily stock ledger, and warehouse movement events derived from receipts
and weekly demand.  Event ids are built from natural keys, so the result is
the same on every run and needs no global counter (which would force a single
partition).
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplymart import settings


def po_status(orders: DataFrame, lines: DataFrame, shipment_lines: DataFrame) -> DataFrame:
    """Each order's status derived from its lines: ``closed`` when it has lines and all are fully received."""
    received = shipment_lines.groupBy("po_line_id").agg(F.sum("received_qty").alias("received"))
    line_done = F.coalesce(F.coalesce(F.col("received"), F.lit(0)) >= F.col("ordered_qty"), F.lit(False))
    per_order = (
        lines.select("po_line_id", "po_id", "ordered_qty")
        .join(received, "po_line_id", "left")
        .groupBy("po_id")
        .agg(F.count("*").alias("_lines"), F.bool_and(line_done).alias("_all_received"))
    )
    derived = F.when((F.col("_lines") > 0) & F.col("_all_received"), "closed").otherwise("open")
    return (
        orders.select("po_id", "status")
        .join(per_order, "po_id", "left")
        .select("po_id", "status", derived.alias("derived_status"))
        .withColumn("matches", F.col("derived_status").eqNullSafe(F.col("status")))
    )


def derived_disposition(inspected_qty, defect_qty):
    """``accept`` with no defects (or nothing inspected), ``rework`` under 5% defects, else ``reject``."""
    inspected, defects = F.col(inspected_qty), F.col(defect_qty)
    return (
        F.when(inspected.isNull() | defects.isNull(), F.lit(None).cast("string"))
        .when((defects == 0) | (inspected == 0), "accept")
        .when(defects.cast("bigint") * 20 < inspected, "rework")
        .otherwise("reject")
    )


def inspection_disposition(inspections: DataFrame) -> DataFrame:
    """Each inspection's delivered disposition next to the one its defect share implies."""
    derived = derived_disposition("inspected_qty", "defect_qty")
    return inspections.select(
        "inspection_id",
        "disposition",
        derived.alias("derived_disposition"),
        (derived == F.col("disposition")).alias("matches"),
    )


def daily_movements(events: DataFrame, start: date, end: date) -> DataFrame:
    """Per SKU and day in [start, end): summed positive quantities received and shipped.

    One partial aggregate over the event log; the hot SKU is combined map-side
    per day before the shuffle.
    """
    qty = F.col("qty")
    moving = events.where(
        F.col("event_type").isin("received", "shipped")
        & (qty > 0)
        & (F.col("event_ts") >= F.lit(start))
        & (F.col("event_ts") < F.lit(end))
        & F.col("sku_id").isNotNull()
    )
    return moving.groupBy("sku_id", F.col("event_ts").alias("day")).agg(
        F.sum(F.when(F.col("event_type") == "received", qty)).alias("receipts"),
        F.sum(F.when(F.col("event_type") == "shipped", qty)).alias("demand"),
    )


def inventory_ledger(
    snapshots: DataFrame,
    events: DataFrame,
    start: date = settings.PERIOD_START,
    end: date = settings.PERIOD_END,
) -> DataFrame:
    """Dense daily stock per SKU over [start, end), flooring at zero; unmet demand is lost.

    The recurrence ``b[t] = max(0, b[t-1] + receipts - demand)`` has the closed
    form ``C[t] - least(0, min(C[..t]))`` with ``C`` the opening balance plus the
    running net movement, so it is two running windows over each SKU's days
    instead of a sequential loop.  Each SKU has one row per day of the period.
    """
    openings = snapshots.groupBy("sku_id").agg(
        F.min(F.struct("snapshot_date", "on_hand_qty")).getField("on_hand_qty").alias("_opening")
    )
    last_day = end - timedelta(days=1)
    days = openings.select(
        "sku_id",
        F.coalesce(F.col("_opening"), F.lit(0)).cast("bigint").alias("_opening"),
        F.explode(F.sequence(F.lit(start), F.lit(last_day), F.expr("interval 1 day"))).alias("day"),
    )
    dense = (
        days.join(daily_movements(events, start, end), ["sku_id", "day"], "left")
        .select(
            "sku_id",
            "day",
            "_opening",
            F.coalesce("receipts", F.lit(0)).cast("bigint").alias("receipts"),
            F.coalesce("demand", F.lit(0)).cast("bigint").alias("demand"),
        )
    )
    running = Window.partitionBy("sku_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = dense.withColumn("_c", F.col("_opening") + F.sum(F.col("receipts") - F.col("demand")).over(running))
    ledger = cumulative.withColumn("balance", F.col("_c") - F.least(F.lit(0).cast("bigint"), F.min("_c").over(running)))
    return ledger.select(
        "sku_id", "day", "receipts", "demand", "balance", (F.col("balance") == 0).alias("in_stockout")
    )


def inbound_flow_events(
    shipment_lines: DataFrame, start: date = settings.PERIOD_START, end: date = settings.PERIOD_END
) -> DataFrame:
    """A ``received`` and a ``putaway`` event per receipt in [start, end).

    Putaway is dated the day after the receipt, or the receipt day when the next
    day would reach ``end``.
    """
    received = F.col("received_date")
    putaway_day = F.when(F.date_add(received, 1) >= F.lit(end), received).otherwise(F.date_add(received, 1))

    def event(kind: str, day):
        return F.struct(
            F.concat(F.col("shipment_line_id"), F.lit(":" + kind)).alias("event_id"),
            F.lit(kind).alias("event_type"),
            F.col("sku_id").alias("sku_id"),
            F.col("received_qty").cast("int").alias("qty"),
            day.alias("event_ts"),
            F.lit("shipment").alias("reference_type"),
            F.col("shipment_id").alias("reference_id"),
        )

    in_period = shipment_lines.where((received >= F.lit(start)) & (received < F.lit(end)))
    return in_period.select(F.inline(F.array(event("received", received), event("putaway", putaway_day))))


def outbound_flow_events(snapshots: DataFrame, end: date = settings.PERIOD_END) -> DataFrame:
    """Weekly ``picked`` and ``shipped`` demand events per SKU, dated the week's Sunday (at most end - 1 day)."""
    weekly = (
        snapshots.groupBy("sku_id", F.trunc("snapshot_date", "week").alias("monday"))
        .agg(F.sum("daily_demand_qty").alias("demand"))
        .where(F.col("demand") > 0)
    )
    day = F.least(F.date_add("monday", 6), F.lit(end - timedelta(days=1)))
    monday = F.date_format("monday", "yyyy-MM-dd")

    def event(kind: str):
        return F.struct(
            F.concat(F.col("sku_id"), F.lit(":"), monday, F.lit(":" + kind)).alias("event_id"),
            F.lit(kind).alias("event_type"),
            F.col("sku_id").alias("sku_id"),
            F.col("demand").cast("bigint").alias("qty"),
            day.alias("event_ts"),
            F.lit("demand").alias("reference_type"),
            F.concat(F.lit("WK-"), monday).alias("reference_id"),
        )

    return weekly.select(F.inline(F.array(event("picked"), event("shipped"))))
