"""Column, type, key and foreign-key declarations of the nine source tables.

Every landed table carries the business columns below plus ``_landed_at``, the
UTC time a delivery arrived.  The declarations are plain data so that landing,
staging, checks and audits all read the same source of truth.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import types as T

LANDED_AT = "_landed_at"


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
}


def spark_type(name: str) -> T.DataType:
    """The Spark type for a declared type name such as ``int`` or ``decimal(12,2)``."""
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    return _SIMPLE_TYPES[name]


@dataclass(frozen=True)
class TableSpec:
    """One source table: ordered typed columns, its key and its foreign keys."""

    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    foreign_keys: tuple[tuple[str, str, str], ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def value_columns(self) -> list[str]:
        return [c for c, _ in self.columns if c not in self.key]

    def type_of(self, column: str) -> str:
        return dict(self.columns)[column]

    def business_schema(self) -> T.StructType:
        """The staged (business) schema, without the landing stamp."""
        return T.StructType([T.StructField(c, spark_type(t)) for c, t in self.columns])

    def landed_schema(self) -> T.StructType:
        """Business columns followed by the landing stamp."""
        return self.business_schema().add(LANDED_AT, T.TimestampType())

    def text_schema(self) -> T.StructType:
        """All columns as text, as CSV files and API payloads deliver them."""
        return T.StructType([T.StructField(c, T.StringType()) for c, _ in self.columns])


SUPPLIERS = TableSpec(
    "suppliers",
    (
        ("supplier_id", "string"),
        ("supplier_name", "string"),
        ("country", "string"),
        ("tier", "string"),
        ("category", "string"),
        ("promised_lead_time_days", "int"),
        ("onboarded_date", "date"),
    ),
    ("supplier_id",),
)

SKUS = TableSpec(
    "skus",
    (
        ("sku_id", "string"),
        ("description", "string"),
        ("category", "string"),
        ("primary_supplier_id", "string"),
        ("unit_cost", "decimal(12,2)"),
        ("unit_of_measure", "string"),
        ("abc_class", "string"),
    ),
    ("sku_id",),
    (("primary_supplier_id", "suppliers", "supplier_id"),),
)

PURCHASE_ORDERS = TableSpec(
    "purchase_orders",
    (
        ("po_id", "string"),
        ("supplier_id", "string"),
        ("order_date", "date"),
        ("promised_date", "date"),
        ("status", "string"),
    ),
    ("po_id",),
    (("supplier_id", "suppliers", "supplier_id"),),
)

PURCHASE_ORDER_LINES = TableSpec(
    "purchase_order_lines",
    (
        ("po_line_id", "string"),
        ("po_id", "string"),
        ("sku_id", "string"),
        ("ordered_qty", "int"),
        ("unit_price", "decimal(12,2)"),
    ),
    ("po_line_id",),
    (("po_id", "purchase_orders", "po_id"), ("sku_id", "skus", "sku_id")),
)

SHIPMENTS = TableSpec(
    "shipments",
    (
        ("shipment_id", "string"),
        ("po_id", "string"),
        ("carrier", "string"),
        ("ship_date", "date"),
        ("received_date", "date"),
    ),
    ("shipment_id",),
    (("po_id", "purchase_orders", "po_id"),),
)

SHIPMENT_LINES = TableSpec(
    "shipment_lines",
    (
        ("shipment_line_id", "string"),
        ("shipment_id", "string"),
        ("po_line_id", "string"),
        ("sku_id", "string"),
        ("shipped_qty", "int"),
        ("received_qty", "int"),
        ("received_date", "date"),
    ),
    ("shipment_line_id",),
    (
        ("sku_id", "skus", "sku_id"),
        ("shipment_id", "shipments", "shipment_id"),
        ("po_line_id", "purchase_order_lines", "po_line_id"),
    ),
)

QUALITY_INSPECTIONS = TableSpec(
    "quality_inspections",
    (
        ("inspection_id", "string"),
        ("shipment_line_id", "string"),
        ("sku_id", "string"),
        ("inspection_date", "date"),
        ("inspected_qty", "int"),
        ("defect_qty", "int"),
        ("disposition", "string"),
    ),
    ("inspection_id",),
    (("sku_id", "skus", "sku_id"), ("shipment_line_id", "shipment_lines", "shipment_line_id")),
)

INVENTORY_SNAPSHOTS = TableSpec(
    "inventory_snapshots",
    (
        ("snapshot_date", "date"),
        ("sku_id", "string"),
        ("on_hand_qty", "int"),
        ("daily_demand_qty", "int"),
        ("in_stockout", "boolean"),
    ),
    ("snapshot_date", "sku_id"),
    (("sku_id", "skus", "sku_id"),),
)

MATERIAL_FLOW_EVENTS = TableSpec(
    "material_flow_events",
    (
        ("event_id", "string"),
        ("event_type", "string"),
        ("sku_id", "string"),
        ("qty", "int"),
        ("event_ts", "date"),
        ("reference_type", "string"),
        ("reference_id", "string"),
    ),
    ("event_id",),
    (("sku_id", "skus", "sku_id"),),
)

# The nine tables in landing order: dimensions first, then facts.
TABLES: tuple[TableSpec, ...] = (
    SUPPLIERS,
    SKUS,
    PURCHASE_ORDERS,
    PURCHASE_ORDER_LINES,
    SHIPMENTS,
    SHIPMENT_LINES,
    QUALITY_INSPECTIONS,
    INVENTORY_SNAPSHOTS,
    MATERIAL_FLOW_EVENTS,
)

SPECS: dict[str, TableSpec] = {t.name: t for t in TABLES}


def spec(name: str) -> TableSpec:
    """The declaration of a source table; an unknown name is an error."""
    try:
        return SPECS[name]
    except KeyError:
        raise ValueError(f"unknown table {name!r}; known tables: {', '.join(SPECS)}") from None


# Relationships audited on the source tables, in report order (child table, column, parent table, column).
SOURCE_RELATIONSHIPS: tuple[tuple[str, str, str, str], ...] = (
    ("skus", "primary_supplier_id", "suppliers", "supplier_id"),
    ("purchase_orders", "supplier_id", "suppliers", "supplier_id"),
    ("purchase_order_lines", "po_id", "purchase_orders", "po_id"),
    ("shipments", "po_id", "purchase_orders", "po_id"),
    ("purchase_order_lines", "sku_id", "skus", "sku_id"),
    ("shipment_lines", "sku_id", "skus", "sku_id"),
    ("quality_inspections", "sku_id", "skus", "sku_id"),
    ("inventory_snapshots", "sku_id", "skus", "sku_id"),
    ("material_flow_events", "sku_id", "skus", "sku_id"),
    ("shipment_lines", "shipment_id", "shipments", "shipment_id"),
    ("shipment_lines", "po_line_id", "purchase_order_lines", "po_line_id"),
    ("quality_inspections", "shipment_line_id", "shipment_lines", "shipment_line_id"),
)
