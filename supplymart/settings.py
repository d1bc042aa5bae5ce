"""Default run parameters of the supply-chain jobs.

The jobs report on one half-year operating period.  Every job takes these
values as keyword arguments; the defaults below describe the standard
reporting run: the first half of 2025, evaluated on the morning of 2 July.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

# Reporting period, start inclusive and end exclusive.
PERIOD_START = date(2025, 1, 1)
PERIOD_END = date(2025, 7, 1)

# Forecasts are measured on the period's last month and reach one month beyond it.
HOLDOUT_START = date(2025, 6, 1)
FORECAST_END = date(2025, 8, 1)

# The days for which past scorecards are reported: the starts of eight months.
HISTORY_DAYS = tuple(date(2025, month, 1) for month in range(2, 10))

# The time at which freshness is judged in the standard reporting run.
AS_OF = datetime(2025, 7, 2, 0, 0, 0, tzinfo=timezone.utc)

# Minimum landed rows per table for the row-count gate.
ROW_COUNT_MINIMUMS = {
    "suppliers": 10,
    "skus": 100,
    "purchase_orders": 100,
    "purchase_order_lines": 100,
    "shipments": 100,
    "shipment_lines": 100,
    "quality_inspections": 100,
    "inventory_snapshots": 1000,
    "material_flow_events": 1000,
}

# Maximum age of the newest landed row, in hours, for the freshness gate.
FRESHNESS_MAX_AGE_HOURS = 48

# Columns that must never be null in the landed tables (null-rate gate at 0.0).
CRITICAL_COLUMNS = (
    ("suppliers", "supplier_id"),
    ("skus", "sku_id"),
    ("skus", "primary_supplier_id"),
    ("purchase_orders", "supplier_id"),
    ("purchase_orders", "order_date"),
    ("purchase_orders", "promised_date"),
    ("purchase_order_lines", "po_id"),
    ("purchase_order_lines", "sku_id"),
    ("shipments", "po_id"),
    ("shipments", "received_date"),
    ("shipment_lines", "received_qty"),
    ("inventory_snapshots", "on_hand_qty"),
)

# Declared source freshness of suppliers: warn after 24 hours, error after 72.
SOURCE_FRESHNESS_WARN_HOURS = 24
SOURCE_FRESHNESS_ERROR_HOURS = 72

# Composite supplier score: weights of on-time rate, fill rate, quality and lead time,
# and the defect rate (in PPM) at which the quality term reaches zero.
SCORE_WEIGHTS = {"otd": 35, "fill": 25, "quality": 20, "lead_time": 20}
SCORE_PPM_LIMIT = 25000
