"""Audits and profiles of the current source tables.

Referential integrity over the declared relationships, quantity rules,
operational profile metrics and a redelivery report on the raw delivery logs.
Each report is a union of per-table aggregates, evaluated as one Spark job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplymart.functions.measures import exact_ratio
from supplymart.schemas import LANDED_AT, SOURCE_RELATIONSHIPS, SPECS


def _union(frames) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def audit_source_integrity(column_values, parent_keys, relationships=SOURCE_RELATIONSHIPS) -> DataFrame:
    """Orphan counts per declared relationship; a null foreign key counts as an orphan.

    ``column_values(table, column)`` gives the column of a table's current rows
    and ``parent_keys(table)`` the parent's distinct keys.  The rows of each
    foreign-key value are counted before the anti-join against the parent's
    keys, so a frequent value is a single row there; the twelve counts run as
    one job.
    """
    frames = []
    for child, column, parent, parent_key in relationships:
        keys = parent_keys(parent).select(F.col(parent_key).alias(column)).distinct()
        values = column_values(child, column).groupBy(column).agg(F.count("*").alias("rows"))
        orphans = values.join(keys, column, "left_anti")
        frames.append(
            orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("orphans")).select(
                F.lit(f"{child}.{column}").alias("relationship"),
                "orphans",
                (F.col("orphans") == 0).alias("passed"),
            )
        )
    return _union(frames)


def audit_quantities(shipment_lines: DataFrame, lines: DataFrame, inspections: DataFrame) -> DataFrame:
    """Rows breaking received <= shipped <= ordered or 0 <= defects <= inspected: ``(rule, id)``."""
    over_received = shipment_lines.where(F.col("received_qty") > F.col("shipped_qty")).select(
        F.lit("received_above_shipped").alias("rule"), F.col("shipment_line_id").alias("id")
    )
    over_shipped = (
        shipment_lines.select("shipment_line_id", "po_line_id", "shipped_qty")
        .join(lines.select("po_line_id", "ordered_qty"), "po_line_id", "inner")
        .where(F.col("shipped_qty") > F.col("ordered_qty"))
        .select(F.lit("shipped_above_ordered").alias("rule"), F.col("shipment_line_id").alias("id"))
    )
    bad_defects = inspections.where(
        (F.col("defect_qty") < 0) | (F.col("defect_qty") > F.col("inspected_qty"))
    ).select(F.lit("defects_out_of_range").alias("rule"), F.col("inspection_id").alias("id"))
    return _union([over_received, over_shipped, bad_defects])


def profile_operations(
    shipments_fact: DataFrame,
    shipment_lines: DataFrame,
    inspections: DataFrame,
    snapshots: DataFrame,
    events: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Operational profile as ``(metric, key, value)`` rows."""

    def metric(df: DataFrame, name: str, value) -> DataFrame:
        return df.agg(value.cast("double").alias("value")).select(
            F.lit(name).alias("metric"), F.lit("all").alias("key"), "value"
        )

    def by_key(df: DataFrame, name: str, key, value) -> DataFrame:
        return df.groupBy(key.alias("key")).agg(value.cast("double").alias("value")).select(
            F.lit(name).alias("metric"), "key", "value"
        )

    on_time = exact_ratio(F.count_if(F.col("is_on_time")), F.count("is_on_time"))
    return _union(
        [
            metric(shipments_fact, "on_time_rate", on_time),
            metric(shipment_lines, "short_receipts", F.count_if(F.col("received_qty") < F.col("shipped_qty"))),
            metric(inspections, "defective_inspections", F.count_if(F.col("defect_qty") > 0)),
            metric(snapshots, "stockout_days", F.count_if(F.col("in_stockout"))),
            by_key(snapshots, "demand_by_month", F.date_format("snapshot_date", "yyyy-MM"), F.sum("daily_demand_qty")),
            by_key(events, "event_types", F.col("event_type"), F.count("*")),
            by_key(orders, "orders_by_month", F.date_format("order_date", "yyyy-MM"), F.count("*")),
        ]
    )


def one_row_report(name: str, *parts: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Single-row aggregates side by side, as one row keyed ``table_name``.

    The parts are stacked (each filling its own columns) and folded with one
    aggregate, so no join, and no cross join of one-row frames, is needed.
    """
    stacked = [
        part.select(
            F.lit(name).alias("table_name"),
            *[(F.col(c) if c in part.columns else F.lit(None).cast("bigint")).alias(c) for c in columns],
        )
        for part in parts
    ]
    return _union(stacked).groupBy("table_name").agg(*[F.max(c).alias(c) for c in columns])


def redelivery_report(deliveries: dict[str, DataFrame]) -> DataFrame:
    """Per table: delivered rows, distinct rows, distinct keys and keys whose values changed.

    Rows compare over all columns with nulls equal; a key "changed" when it has
    two or more distinct rows once the landing stamp is ignored.
    """
    frames = []
    for table, df in deliveries.items():
        spec = SPECS[table]
        values = [c for c in df.columns if c != LANDED_AT]
        delivered = df.agg(F.count("*").alias("delivered_rows"))
        distinct_rows = df.groupBy(*df.columns).count().agg(F.count("*").alias("distinct_rows"))
        versions = (
            df.select(*values)
            .groupBy(*values)
            .count()
            .groupBy(*spec.key)
            .agg(F.count("*").alias("versions"))
            .agg(F.count("*").alias("keys"), F.count_if(F.col("versions") >= 2).alias("changed_keys"))
        )
        frames.append(
            one_row_report(
                table,
                delivered,
                distinct_rows,
                versions,
                columns=("delivered_rows", "distinct_rows", "keys", "changed_keys"),
            )
        )
    return _union(frames)
