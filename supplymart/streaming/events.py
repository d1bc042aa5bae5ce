"""Structured Streaming jobs over material flow events.

Events arrive in any order and may be redelivered, sometimes with a changed
quantity.  The state of the stream is the raw event table itself: each
micro-batch is appended to its log with ``foreachBatch`` (latest ``_landed_at``
wins on reading), so no streaming state store and no watermark is needed and late
events are always applied.  A batch replayed after a restart from the checkpoint
adds rows that the table has already, which turns the at-least-once
``foreachBatch`` sink into an exactly-once table.

A micro-batch takes all files that have arrived since the last one.  Each batch
has a fixed cost, and keeping totals up to date looks through the event table
once a batch, so a backlog taken file by file would cost its size squared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from supplymart.operators.current import latest_rows
from supplymart.plans.warehouse import Warehouse
from supplymart.schemas import MATERIAL_FLOW_EVENTS

EVENTS = MATERIAL_FLOW_EVENTS.name
TOTALS = "throughput"


def read_event_files(
    spark: SparkSession, folder: str, file_glob: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet event files of ``folder`` matching ``file_glob`` as a stream, in arrival order.

    A match may be a file or a folder of part files.  ``max_files_per_trigger``
    limits the files of a micro-batch, for shorter batches with more work in all.
    """
    stream = spark.readStream.schema(MATERIAL_FLOW_EVENTS.landed_schema())
    if max_files_per_trigger is not None:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    return stream.parquet(f"{folder.rstrip('/')}/{file_glob}")


def flow_throughput(events: DataFrame) -> DataFrame:
    """Daily throughput per movement type over current events: event count and summed quantity."""
    return events.groupBy("event_ts", "event_type").agg(
        F.count("*").alias("event_count"), F.sum("qty").cast("bigint").alias("total_qty")
    )


def throughput_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What the totals change by when current events ``before`` become ``after``: old values go, new ones come."""
    signed = before.withColumn("sign", F.lit(-1)).unionByName(after.withColumn("sign", F.lit(1)))
    return signed.groupBy("event_ts", "event_type").agg(
        F.sum("sign").alias("event_count"),
        F.sum(F.col("sign") * F.coalesce(F.col("qty"), F.lit(0)).cast("bigint")).alias("total_qty"),
        F.sum(F.when(F.col("qty").isNotNull(), F.col("sign"))).alias("qty_count"),
    )


def throughput_totals(changes: DataFrame) -> DataFrame:
    """Daily throughput from all changes so far."""
    sums = changes.groupBy("event_ts", "event_type").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("event_count", "total_qty", "qty_count")]
    )
    total = F.when(F.col("qty_count") > 0, F.col("total_qty")).alias("total_qty")
    return sums.where("event_count > 0").select("event_ts", "event_type", "event_count", total)


def land_with_throughput(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Land a batch of events and bring the stored throughput table up to date with it.

    Only the stored rows of the batch's own events are looked up: their old
    values are subtracted and the new ones added.  The change is committed
    together with the batch, so a stop between the two can't set them apart, and
    a replayed batch changes nothing.
    """
    spark, log = warehouse.spark, warehouse.batches(EVENTS) or []
    kept = [b for b in log if b.kind == TOTALS]
    landed, _ = warehouse.write_deliveries(EVENTS, batch)
    after = new = warehouse.read_batches(EVENTS, [landed])
    before = new.limit(0)
    if any(b.kind != TOTALS for b in log):
        stored = warehouse.read("raw", EVENTS)
        if kept:
            before = stored = stored.join(new.select("event_id"), "event_id", "left_semi").select(*new.columns)
        # Without totals so far, everything that the table holds is new to them.
        after = latest_rows(stored.unionByName(new), MATERIAL_FLOW_EVENTS.key)
    changes = throughput_changes(before, after)
    changed = warehouse.write_batch(EVENTS, TOTALS, changes)
    warehouse.commit_batch(EVENTS, landed, changed)
    changes = spark.read.schema(changes.schema).parquet(*[b.folder for b in (*kept, changed)])
    return warehouse.replace(throughput_totals(changes), "flow_throughput_daily_stream")


def start_event_landing(
    stream: DataFrame, warehouse: Warehouse, checkpoint: str, available_now: bool = True, throughput: bool = False
) -> StreamingQuery:
    """Land each micro-batch in the raw event table; optionally keep the throughput table up to date with it."""

    def apply(batch: DataFrame, epoch_id: int) -> None:
        if throughput:
            land_with_throughput(warehouse, batch)
        else:
            warehouse.append(EVENTS, batch)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
