"""Data-quality checks, gates and declared data tests.

Each check returns a small report DataFrame, one row per check, with columns
``(check_name, table_name, column_name, observed, threshold, passed)``.  The
measures come from one aggregate per table, so a gate over nine tables is one
Spark job with nine scans.  ``enforce`` brings the report (a handful of rows)
to the driver and raises ``DataQualityError`` on the first failing row in
declared order; gates never warn and continue.

Declared data tests (not-null, unique, relationships, KPI ranges) return the
offending rows instead, so an empty result means the test passed.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplymart import settings
from supplymart.operators.spread import spread_join
from supplymart.schemas import LANDED_AT

REPORT_COLUMNS = ("check_name", "table_name", "column_name", "observed", "threshold", "passed")


class DataQualityError(Exception):
    """A data-quality check failed; the run stops here."""


def _report_row(
    check: str, table: str, column: str | None, observed: Column, threshold: float, passed: Column
) -> Column:
    return F.struct(
        F.lit(check).alias("check_name"),
        F.lit(table).alias("table_name"),
        F.lit(column).cast("string").alias("column_name"),
        observed.cast("double").alias("observed"),
        F.lit(float(threshold)).alias("threshold"),
        passed.alias("passed"),
    )


def _rows(agg: DataFrame, rows: Iterable[Column]) -> DataFrame:
    """Several report rows from one row of measures, so that the measures are taken once."""
    return agg.select(F.inline(F.array(*rows)))


def _report(agg: DataFrame, *row) -> DataFrame:
    return _rows(agg, [_report_row(*row)])


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_row_count(table_df: DataFrame, table: str, min_rows: int) -> DataFrame:
    """Passes when the table holds at least ``min_rows`` rows (equality passes)."""
    agg = table_df.agg(F.count("*").alias("n"))
    return _report(agg, "row_count", table, None, F.col("n"), min_rows, F.col("n") >= F.lit(min_rows))


def _now_literal(now: datetime) -> Column:
    return F.lit(now).cast("timestamp")


def check_freshness(
    table_df: DataFrame, table: str, max_age_hours: float, now: datetime, column: str = LANDED_AT
) -> DataFrame:
    """Passes when the newest ``column`` value is at most ``max_age_hours`` old at ``now``.

    The age is null, and the check fails, when the table has no rows.
    """
    agg = table_df.agg(F.max(column).alias("newest"))
    age = (F.unix_micros(_now_literal(now)) - F.unix_micros(F.col("newest"))).cast("double") / F.lit(3.6e9)
    passed = age.isNotNull() & (age <= F.lit(float(max_age_hours)))
    return _report(agg, "freshness", table, column, age, max_age_hours, F.coalesce(passed, F.lit(False)))


def check_null_rate(table_df: DataFrame, table: str, column: str, max_null_rate: float) -> DataFrame:
    """Passes when the share of null values in ``column`` is at most ``max_null_rate``.

    Blank strings are values, not nulls.  An empty table fails.
    """
    agg = table_df.agg(F.count("*").alias("n"), F.count_if(F.col(column).isNull()).alias("nulls"))
    rate = F.try_divide(F.col("nulls").cast("double"), F.col("n").cast("double"))
    passed = rate.isNotNull() & (rate <= F.lit(float(max_null_rate)))
    return _report(agg, "null_rate", table, column, rate, max_null_rate, F.coalesce(passed, F.lit(False)))


def gate_row_counts(tables: dict[str, DataFrame], minimums: dict[str, int] | None = None) -> DataFrame:
    """Row-count check on every table with the project's minimums, in table order."""
    minimums = minimums or settings.ROW_COUNT_MINIMUMS
    return _union(check_row_count(tables[t], t, minimums[t]) for t in minimums)


def gate_freshness(
    tables: dict[str, DataFrame], now: datetime, max_age_hours: float = settings.FRESHNESS_MAX_AGE_HOURS
) -> DataFrame:
    """Freshness check on every table at the same limit."""
    return _union(check_freshness(df, t, max_age_hours, now) for t, df in tables.items())


def gate_null_rates(tables: dict[str, DataFrame], columns=settings.CRITICAL_COLUMNS) -> DataFrame:
    """Null-rate check at 0.0 on the critical columns; one aggregate per table."""
    frames = []
    by_table: dict[str, list[str]] = {}  # in the order of the declared columns
    for t, c in columns:
        by_table.setdefault(t, []).append(c)
    for t, cols in by_table.items():
        aggs = [F.count("*").alias("n")] + [F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in cols]
        rows = []
        for c in cols:
            rate = F.try_divide(F.col(f"nulls_{c}").cast("double"), F.col("n").cast("double"))
            passed = F.coalesce(rate.isNotNull() & (rate <= F.lit(0.0)), F.lit(False))
            rows.append(_report_row("null_rate", t, c, rate, 0.0, passed))
        frames.append(_rows(tables[t].agg(*aggs), rows))
    return _union(frames)


MART_EXPECTATIONS = (
    "supplier_id_not_null",
    "supplier_id_unique",
    "otd_rate_range",
    "fill_rate_range",
    "composite_score_range",
    "row_count_matches",
)


def gate_mart_quality(scorecard: DataFrame, supplier_dim: DataFrame) -> DataFrame:
    """Expectations on the supplier scorecard: six rows, each counting offending rows.

    Both inputs go through one aggregate (tagged union), so no join is needed to
    compare the scorecard's row count with the supplier dimension's.
    """
    tagged = scorecard.select(
        F.lit(True).alias("_card"), "supplier_id", "otd_rate", "fill_rate", "composite_score"
    ).unionByName(
        supplier_dim.select(
            F.lit(False).alias("_card"),
            F.lit(None).cast("string").alias("supplier_id"),
            F.lit(None).cast("double").alias("otd_rate"),
            F.lit(None).cast("double").alias("fill_rate"),
            F.lit(None).cast("double").alias("composite_score"),
        )
    )
    card = F.col("_card")

    def outside(c: str, lo: float, hi: float) -> Column:
        return F.count_if(card & F.col(c).isNotNull() & ~F.col(c).between(lo, hi))

    agg = tagged.agg(
        F.count_if(card & F.col("supplier_id").isNull()).alias("supplier_id_not_null"),
        (F.count_if(card) - F.countDistinct(F.when(card, F.col("supplier_id")))).alias("supplier_id_unique"),
        outside("otd_rate", 0, 1).alias("otd_rate_range"),
        outside("fill_rate", 0, 1).alias("fill_rate_range"),
        outside("composite_score", 0, 100).alias("composite_score_range"),
        F.abs(F.count_if(card) - F.count_if(~card)).alias("row_count_matches"),
    )
    return _rows(
        agg,
        [
            _report_row(name, "kpi_supplier_scorecard", None, F.col(name), 0, F.col(name) == 0)
            for name in MART_EXPECTATIONS
        ],
    )


def source_freshness(
    table_df: DataFrame,
    table: str,
    now: datetime,
    warn_after_hours: float = settings.SOURCE_FRESHNESS_WARN_HOURS,
    error_after_hours: float = settings.SOURCE_FRESHNESS_ERROR_HOURS,
) -> DataFrame:
    """Declared source freshness: ``pass``, ``warn`` after ``warn_after_hours``, else ``error``.

    ``error`` starts after ``error_after_hours``; an empty table is ``error`` with a null age.
    """
    agg = table_df.agg(F.max(LANDED_AT).alias("newest"))
    age = (F.unix_micros(_now_literal(now)) - F.unix_micros(F.col("newest"))).cast("double") / F.lit(3.6e9)
    status = (
        F.when(age.isNull(), "error")
        .when(age <= F.lit(float(warn_after_hours)), "pass")
        .when(age <= F.lit(float(error_after_hours)), "warn")
        .otherwise("error")
    )
    return agg.select(F.lit(table).alias("table_name"), age.alias("age_hours"), status.alias("status"))


def enforce(report: DataFrame, order: Iterable[str] | None = None) -> list:
    """Raise ``DataQualityError`` for the first failing row of a check report.

    The report is a few rows, so it is collected to the driver.  Returns the
    rows when every check passed.
    """
    rows = report.collect()
    for r in rows:
        if not r["passed"]:
            where = r["table_name"] + (f".{r['column_name']}" if r["column_name"] else "")
            raise DataQualityError(
                f"{r['check_name']}: {where} observed {r['observed']}, threshold {r['threshold']}"
            )
    return rows


# Declared data tests of the staging views and marts.
NOT_NULL_TESTS = (
    ("stg_suppliers", "supplier_id"),
    ("stg_skus", "sku_id"),
    ("stg_purchase_orders", "po_id"),
    ("stg_purchase_order_lines", "po_line_id"),
    ("stg_shipments", "shipment_id"),
    ("stg_shipment_lines", "shipment_line_id"),
    ("stg_quality_inspections", "inspection_id"),
    ("stg_material_flow_events", "event_id"),
    ("dim_supplier", "supplier_id"),
    ("dim_sku", "sku_id"),
    ("fct_purchase_order_lines", "po_line_id"),
    ("fct_purchase_order_lines", "supplier_id"),
    ("fct_purchase_order_lines", "sku_id"),
    ("fct_shipments", "shipment_id"),
    ("fct_shipments", "supplier_id"),
    ("fct_quality_inspections", "inspection_id"),
    ("fct_quality_inspections", "supplier_id"),
    ("fct_inventory_daily", "inventory_day_key"),
    ("fct_inventory_daily", "sku_id"),
    ("kpi_supplier_scorecard", "supplier_id"),
    ("kpi_supplier_monthly", "supplier_month_key"),
    ("kpi_sku_inventory", "sku_id"),
)

UNIQUE_TESTS = (
    ("stg_suppliers", ("supplier_id",)),
    ("stg_skus", ("sku_id",)),
    ("stg_purchase_orders", ("po_id",)),
    ("stg_purchase_order_lines", ("po_line_id",)),
    ("stg_shipments", ("shipment_id",)),
    ("stg_shipment_lines", ("shipment_line_id",)),
    ("stg_quality_inspections", ("inspection_id",)),
    ("stg_material_flow_events", ("event_id",)),
    ("stg_inventory_snapshots", ("snapshot_date", "sku_id")),
    ("dim_supplier", ("supplier_id",)),
    ("dim_sku", ("sku_id",)),
    ("fct_purchase_order_lines", ("po_line_id",)),
    ("fct_shipments", ("shipment_id",)),
    ("fct_quality_inspections", ("inspection_id",)),
    ("fct_inventory_daily", ("inventory_day_key",)),
    ("kpi_supplier_scorecard", ("supplier_id",)),
    ("kpi_supplier_monthly", ("supplier_month_key",)),
    ("kpi_sku_inventory", ("sku_id",)),
)

# (child model, foreign key column, child key column, parent model, parent key column)
RELATIONSHIP_TESTS = (
    ("dim_sku", "primary_supplier_id", "sku_id", "dim_supplier", "supplier_id"),
    ("fct_purchase_order_lines", "supplier_id", "po_line_id", "dim_supplier", "supplier_id"),
    ("fct_purchase_order_lines", "sku_id", "po_line_id", "dim_sku", "sku_id"),
    ("fct_shipments", "supplier_id", "shipment_id", "dim_supplier", "supplier_id"),
    ("fct_quality_inspections", "sku_id", "inspection_id", "dim_sku", "sku_id"),
    ("fct_quality_inspections", "supplier_id", "inspection_id", "dim_supplier", "supplier_id"),
    ("fct_inventory_daily", "sku_id", "inventory_day_key", "dim_sku", "sku_id"),
    ("kpi_supplier_monthly", "supplier_id", "supplier_month_key", "dim_supplier", "supplier_id"),
)


def _key_text(cols: Iterable[str]) -> Column:
    cols = list(cols)
    if len(cols) == 1:
        return F.col(cols[0]).cast("string")
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def check_not_null(models, tests=NOT_NULL_TESTS) -> DataFrame:
    """Declared not-null tests that found nulls: ``(test_name, offending_rows)``.

    ``test_name`` is ``model.column``; a null key identifies no row, so the
    report counts the offending rows per test.  Empty when every test passes.
    """
    columns: dict[str, list[str]] = {}
    for model, column in tests:
        columns.setdefault(model, []).append(column)
    frames = []
    for model, names in columns.items():
        nulls = models(model).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in names])
        found = [F.struct(F.lit(f"{model}.{c}").alias("test_name"), F.col(c).alias("offending_rows")) for c in names]
        frames.append(_rows(nulls, found))
    return _union(frames).where(F.col("offending_rows") > 0)


def check_unique(models, tests=UNIQUE_TESTS) -> DataFrame:
    """Non-null keys that occur more than once: ``(test_name, key, occurrences)``."""
    frames = []
    for model, key in tests:
        df = models(model)
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
        repeated = df.where(present).groupBy(*key).agg(F.count("*").alias("occurrences")).where("occurrences > 1")
        frames.append(
            repeated.select(
                F.lit(f"{model}.{'+'.join(key)}").alias("test_name"),
                _key_text(key).alias("key"),
                "occurrences",
            )
        )
    return _union(frames)


def check_relationships(models, tests=RELATIONSHIP_TESTS, frequent=lambda column: []) -> DataFrame:
    """Non-null foreign keys with no parent row: ``(test_name, child_key, value)``.

    ``frequent`` names the frequent values of a foreign key column; their rows are
    spread over several tasks.
    """
    frames = []
    for child, fk, child_key, parent, parent_key in tests:
        parents = models(parent).select(F.col(parent_key).alias(fk)).distinct()
        children = models(child).where(F.col(fk).isNotNull()).select(child_key, fk)
        orphans = spread_join(children, parents, fk, child_key, frequent(fk), "left_anti")
        frames.append(
            orphans.select(
                F.lit(f"{child}.{fk}").alias("test_name"),
                F.col(child_key).cast("string").alias("child_key"),
                F.col(fk).cast("string").alias("value"),
            )
        )
    return _union(frames)


#: The mart that holds each KPI with a valid range.
RANGE_MARTS = {
    "otd_rate": "kpi_supplier_scorecard",
    "fill_rate": "kpi_supplier_scorecard",
    "composite_score": "kpi_supplier_scorecard",
    "stockout_frequency": "kpi_sku_inventory",
    "line_fill_rate": "fct_purchase_order_lines",
}


def check_kpi_ranges(scorecard: DataFrame, sku_inventory: DataFrame, lines_fact: DataFrame) -> DataFrame:
    """KPI values outside their valid range: ``(check_name, id, value)``; nulls never offend."""

    def outside(df: DataFrame, name: str, key: str, lo: float, hi: float) -> DataFrame:
        c = F.col(name)
        return df.where(c.isNotNull() & ((c < lo) | (c > hi))).select(
            F.lit(name).alias("check_name"), F.col(key).cast("string").alias("id"), c.cast("double").alias("value")
        )

    return _union(
        [
            outside(scorecard, "otd_rate", "supplier_id", 0, 1),
            outside(scorecard, "fill_rate", "supplier_id", 0, 1),
            outside(scorecard, "composite_score", "supplier_id", 0, 100),
            outside(sku_inventory, "stockout_frequency", "sku_id", 0, 1),
            outside(lines_fact, "line_fill_rate", "po_line_id", 0, 1),
        ]
    )
