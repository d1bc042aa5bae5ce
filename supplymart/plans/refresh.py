"""Whole-warehouse runs: build all marts, publish them for SQL, export CSV, and the daily refresh.

The daily refresh lands the sources, builds the nine marts into new
folders, runs the declared data tests, then the gates in order (freshness,
row counts, null rates, mart expectations), and publishes the candidate marts
only when everything passed.  It stops at the first failure and reports each
step; only the small check reports ever reach the Spark driver.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart.operators import quality as Q
from supplymart.plans.model import MART_NAMES, SupplyChainModel
from supplymart.plans.warehouse import Warehouse
from supplymart.schemas import TABLES
from supplymart.session import new_run_folder
from supplymart.sources.csv import write_csv_table
from supplymart.sources.tables import read_all_deliveries

DATA_TESTS = ("check_not_null", "check_unique", "check_relationships", "check_kpi_ranges")


def _warehouse(spark: SparkSession, warehouse: str | None) -> Warehouse:
    return Warehouse(spark, warehouse or new_run_folder(spark, "warehouse"))


def run_data_tests(model: SupplyChainModel, stored: dict[str, DataFrame]) -> list[tuple[str, str, int]]:
    """Run the declared data tests over the stored marts and the staging views.

    Returns (test, model, offending rows) for each model in which a test found
    rows; the four tests are one Spark job over the written marts, not a rebuild.
    """

    def lookup(name: str) -> DataFrame:
        return stored[name] if name in stored else model.mart(name)

    tested = F.substring_index("test_name", ".", 1)
    ranged = F.element_at(F.create_map(*[F.lit(x) for pair in Q.RANGE_MARTS.items() for x in pair]), F.col("check_name"))
    one = F.lit(1).cast("bigint")
    ranges = Q.check_kpi_ranges(
        lookup("kpi_supplier_scorecard"), lookup("kpi_sku_inventory"), lookup("fct_purchase_order_lines")
    )
    found = [
        ("check_not_null", Q.check_not_null(lookup), tested, F.col("offending_rows")),
        ("check_unique", Q.check_unique(lookup), tested, one),
        ("check_relationships", Q.check_relationships(lookup, frequent=model.frequent), tested, one),
        ("check_kpi_ranges", ranges, ranged, one),
    ]
    rows = [df.select(F.lit(test).alias("test"), name.alias("model"), n.alias("n")) for test, df, name, n in found]
    counted = reduce(DataFrame.unionByName, rows).groupBy("test", "model").agg(F.sum("n").alias("n"))
    return sorted((r["test"], r["model"], r["n"]) for r in counted.collect())


def write_marts(model: SupplyChainModel, warehouse: Warehouse) -> dict[str, str]:
    """Write the nine marts in full to new folders, without publishing them, and return the folders.

    KPI marts are built from the facts and dimensions just written.
    """
    folders = {}
    for name in MART_NAMES:
        folders[name] = warehouse.write_mart(model.mart(name), name)
        model.use(name, warehouse.spark.read.parquet(folders[name]))
    return folders


def build_candidates(model: SupplyChainModel, warehouse: Warehouse) -> tuple[dict[str, str], list[tuple[str, str, int]]]:
    """Write all marts and run the data tests on them; returns the folders and what the tests found."""
    folders = write_marts(model, warehouse)
    return folders, run_data_tests(model, {name: model.mart(name) for name in folders})


def build_marts(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build all nine marts from current source rows and test them; publish them if every test passes.

    Returns one row per mart: (mart_name, row_count, tests_passed).  The marts
    are written as candidates first.  When the declared data tests find rows in
    any mart, the build has failed: none is published and the earlier marts stay
    as they are.
    """
    wh = _warehouse(spark, warehouse)
    model = SupplyChainModel.from_source_dir(spark, source_dir)
    folders, found = build_candidates(model, wh)
    failed = {name for _, name, _ in found}.intersection(folders)
    if not failed:
        wh.publish(folders)
    # Counting a stored table reads its files' footers only.
    rows = [(name, spark.read.parquet(folder).count(), name not in failed) for name, folder in folders.items()]
    return spark.createDataFrame(rows, "mart_name string, row_count bigint, tests_passed boolean")


def publish_marts(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    raw_schema: str = "raw",
    staging_schema: str = "staging",
    marts_schema: str = "marts",
) -> DataFrame:
    """Expose staging as views and the marts as replaced tables in two schemas for ad-hoc SQL.

    The sources are landed into the warehouse's raw tables, which are
    registered in ``raw_schema``; each staging view in ``staging_schema`` is a
    SQL view casting a raw table's columns; the marts are built from the raw
    tables, written in full, published by one commit and registered in
    ``marts_schema``.  A run that is killed leaves the warehouse with nine old or
    nine new marts; the next run renews the catalog entries.  Returns these
    entries, which ``spark.sql`` can query by name.
    """
    wh = _warehouse(spark, warehouse)
    deliveries = read_all_deliveries(spark, source_dir)
    landed = {name: wh.land(name, df) for name, df in deliveries.items()}
    model = SupplyChainModel(landed)
    wh.publish(write_marts(model, wh))
    for schema in (raw_schema, staging_schema, marts_schema):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema} LOCATION '{wh.root}/{schema}.db'")

    def register(schema: str, name: str, location: str) -> None:
        spark.sql(f"DROP TABLE IF EXISTS {schema}.{name}")
        spark.sql(f"CREATE TABLE {schema}.{name} USING parquet LOCATION '{location}'")

    entries = []
    for t in TABLES:
        location = wh.stored_rows(t.name)
        register(raw_schema, t.name, location)
        casts = ", ".join(f"CAST({c} AS {typ}) AS {c}" for c, typ in t.columns)
        spark.sql(f"CREATE OR REPLACE VIEW {staging_schema}.stg_{t.name} AS SELECT {casts} FROM {raw_schema}.{t.name}")
        entries.append((raw_schema, t.name, "table", location))
        entries.append((staging_schema, f"stg_{t.name}", "view", None))
    folders = wh.mart_folders()
    for name in MART_NAMES:
        register(marts_schema, name, folders[name])
        entries.append((marts_schema, name, "table", folders[name]))
    return spark.createDataFrame(entries, "schema string, name string, kind string, location string")


def export_csv_tables(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, include_landed_at: bool = False
) -> DataFrame:
    """Write each table's current rows as CSV part files with banner and header; report paths and rows."""
    out = (out_dir or new_run_folder(spark, "csv")).rstrip("/")
    model = SupplyChainModel.from_source_dir(spark, source_dir)
    entries = []
    for t in TABLES:
        current = model.current(t.name)
        rows = current if include_landed_at else current.drop("_landed_at")
        path = f"{out}/{t.name}.csv"
        entries.append((t.name, path, write_csv_table(rows, path)))
    return spark.createDataFrame(entries, "table_name string, path string, row_count bigint")


def daily_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    now: datetime | None = None,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Land, build candidate marts, run data tests and gates in order; publish only when all pass.

    Returns one row per step run: (step, status, detail).  Steps after the
    first failure are not run; with ``raise_on_failure`` the failure is raised
    after the report is built.  Freshness is judged at ``now``, by default the
    current time.
    """
    now = now or datetime.now(timezone.utc)
    wh = _warehouse(spark, warehouse)
    steps: list[tuple[int, str, str, str]] = []

    def record(step: str, status: str, detail: str) -> None:
        steps.append((len(steps) + 1, step, status, detail))

    def report() -> DataFrame:
        return spark.createDataFrame(steps, "step_order int, step string, status string, detail string")

    failure: Exception | None = None
    try:
        deliveries = read_all_deliveries(spark, source_dir)
        landed = {name: wh.land(name, df) for name, df in deliveries.items()}
        wh.create_raw_tables()
        record("land_sources", "passed", f"{len(landed)} tables")
        model = SupplyChainModel({name: df for name, df in landed.items()})
        folders, failures = build_candidates(model, wh)
        record("build_marts", "passed", f"{len(folders)} marts")
        if failures:
            found = ", ".join(f"{test} in {name} ({n})" for test, name, n in failures)
            raise Q.DataQualityError(f"data tests found rows: {found}")
        record("data_tests", "passed", ", ".join(DATA_TESTS))
        gates = [
            ("gate_freshness", lambda: Q.gate_freshness(landed, now)),
            ("gate_row_counts", lambda: Q.gate_row_counts(landed)),
            ("gate_null_rates", lambda: Q.gate_null_rates(landed)),
            (
                "gate_mart_quality",
                lambda: Q.gate_mart_quality(model.kpi_supplier_scorecard, model.dim_supplier),
            ),
        ]
        for name, gate in gates:
            Q.enforce(gate())
            record(name, "passed", "")
        wh.publish(folders)
        record("publish_marts", "passed", f"{wh.root}/marts")
    except Q.DataQualityError as exc:
        failure = exc
        next_step = ["land_sources", "build_marts", "data_tests", "gate_freshness",
                     "gate_row_counts", "gate_null_rates", "gate_mart_quality", "publish_marts"][len(steps)]
        record(next_step, "failed", str(exc))
    result = report()
    if failure is not None and raise_on_failure:
        raise failure
    return result
