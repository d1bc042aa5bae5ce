"""Landing of change feeds: catalog records and event payloads on top of whole deliveries.

A change record supplies some columns of one row.  It is landed as a patch, so
records and deliveries may come in any order and more than once.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart.plans.warehouse import Landing, Warehouse
from supplymart.schemas import LANDED_AT, MATERIAL_FLOW_EVENTS, SKUS, SUPPLIERS, TABLES
from supplymart.session import new_run_folder
from supplymart.sources.csv import csv_deliveries
from supplymart.sources.patches import parse_patches
from supplymart.sources.tables import read_deliveries, table_path

CATALOG = (SUPPLIERS, SKUS)
EVENTS = MATERIAL_FLOW_EVENTS


def _catalog_patches(records: DataFrame, table) -> DataFrame:
    return parse_patches(records.where(F.col("table_name") == table.name), table, "record_id")


def land_partial_records(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Land catalog records with some columns of suppliers and SKUs over their delivered rows.

    Returns both tables in one result, keyed by ``table_name`` and ``record_key``;
    columns that a row's table lacks are null.
    """
    wh = Warehouse(spark, warehouse or new_run_folder(spark, "warehouse"))
    records = spark.read.parquet(table_path(source_dir, "catalog_records"))
    landed = []
    for table in CATALOG:
        wh.append(table.name, read_deliveries(spark, source_dir, table.name))
        wh.append_patches(table.name, _catalog_patches(records, table))
        rows = wh.read("raw", table.name).withColumnRenamed(table.key[0], "record_key")
        landed.append(rows.withColumn("table_name", F.lit(table.name)))
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), landed)
    values = dict.fromkeys(c for table in CATALOG for c in table.value_columns)
    return both.select("table_name", "record_key", *values, LANDED_AT)


def land_event_payload_stream(
    spark: SparkSession, source_dir: str, warehouse: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Stream pushed event payloads over the delivered events; return the raw event table.

    Runs until every available payload is consumed.  With the same warehouse a
    rerun resumes from the checkpoint.  A batch that is repeated after a stop, or
    by a second stream, adds patches that change nothing.
    """
    wh = Warehouse(spark, warehouse or new_run_folder(spark, "warehouse"))
    wh.append(EVENTS.name, read_deliveries(spark, source_dir, EVENTS.name))
    schema = spark.read.parquet(table_path(source_dir, "event_payloads")).schema
    payloads = spark.readStream.schema(schema).parquet(f"{source_dir.rstrip('/')}/event_payloads*.parquet")

    def apply(batch: DataFrame, number: int) -> None:
        wh.append_patches(EVENTS.name, parse_patches(batch, EVENTS, "payload_id"))

    writer = payloads.writeStream.foreachBatch(apply).trigger(availableNow=True)
    writer = writer.option("checkpointLocation", checkpoint or f"{wh.root}/_checkpoints/event_payloads")
    writer.start().awaitTermination()
    return wh.read("raw", EVENTS.name)


def land_all_feeds(
    spark: SparkSession,
    drops_dir: str,
    records: DataFrame,
    payloads: DataFrame,
    warehouse: str | None = None,
    dropped_at: datetime | None = None,
) -> DataFrame:
    """Land CSV drops of all tables, then catalog records, then event payloads, in one run.

    ``drops_dir`` holds one drop per table, ``<table>.csv``, made at ``dropped_at``; by
    default that is the time of the first record.  A later source wins on the
    columns it supplies.  Returns per table the rows of its drop and of
    its feed, the landed rows last written by the feed, and all landed rows, as
    counted while landing.
    """
    wh = Warehouse(spark, warehouse or new_run_folder(spark, "warehouse"))
    feeds = {t.name: _catalog_patches(records, t) for t in CATALOG}
    feeds[EVENTS.name] = parse_patches(payloads, EVENTS, "payload_id")
    received = records.select("received_at").unionByName(payloads.select("received_at"))
    dropped_at = dropped_at or received.agg(F.min("received_at")).first()[0]
    reports = []
    for t in TABLES:
        drop = wh.append(t.name, csv_deliveries(spark, f"{drops_dir.rstrip('/')}/{t.name}.csv", t.name, dropped_at))
        feed = wh.append_patches(t.name, feeds[t.name]) if t.name in feeds else Landing(0, 0)
        reports.append((t.name, drop.delivered, feed.delivered, feed.keys, wh.row_count(t.name)))
    return spark.createDataFrame(
        reports, "table_name string, file_rows bigint, feed_rows bigint, feed_keys bigint, row_count bigint"
    )
