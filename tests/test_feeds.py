"""Change records land column by column, in the order received, however they are batched or repeated."""

from __future__ import annotations

import json
import random
from datetime import date, datetime

import pytest

from supplymart.plans import feeds
from supplymart.plans.warehouse import Warehouse
from supplymart.schemas import MATERIAL_FLOW_EVENTS, SUPPLIERS
from supplymart.operators.current import merged_patches, patched
from supplymart.sources.patches import parse_patches

DAY = [datetime(2025, 1, d) for d in range(1, 10)]
# Suppliers and change records are made up for these tests.
STORED = [
    ("S1", "Old name", "DE", "approved", "castings", 10, date(2020, 1, 1), DAY[0]),
    ("S2", "Untouched", "FR", "preferred", None, None, None, DAY[0]),
]
RECORDS = [
    (1, DAY[1], {"supplier_id": "S1", "supplier_name": "Zed", "tier": "strategic"}),
    (2, DAY[2], {"supplier_id": "S1", "supplier_name": "#1 \"Abe\"\nGmbH ø"}),
    (3, DAY[2], {"supplier_id": "S1", "country": None, "_landed_at": "1999-01-01"}),
    (4, DAY[3], {"supplier_id": "S3", "promised_lead_time_days": "7"}),
    (5, DAY[4], {"supplier_id": "S1"}),
    (6, DAY[4], {}),
]
EXPECTED = {
    "S1": ("#1 \"Abe\"\nGmbH ø", None, "strategic", "castings", 10, date(2020, 1, 1), DAY[4]),
    "S2": ("Untouched", "FR", "preferred", None, None, None, DAY[0]),
    "S3": (None, None, None, None, 7, None, DAY[3]),
}


def records(spark, rows):
    rows = [(number, at, json.dumps(body)) for number, at, body in rows]
    return spark.createDataFrame(rows, "record_id long, received_at timestamp, body string")


def by_key(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_last_record_with_a_column_wins_in_any_order(spark):
    stored = spark.createDataFrame(STORED, SUPPLIERS.landed_schema())
    for seed in range(2):
        mixed = random.Random(seed).choices(RECORDS, k=5) + random.Random(seed).sample(RECORDS, k=len(RECORDS))
        patches = parse_patches(records(spark, mixed), SUPPLIERS, "record_id")
        assert by_key(patched(stored, merged_patches(patches, SUPPLIERS), SUPPLIERS)) == EXPECTED


def test_batches_may_come_late_and_again(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.append("suppliers", spark.createDataFrame(STORED, SUPPLIERS.landed_schema()))
    for part in (RECORDS[3:], RECORDS[:3], RECORDS[3:]):
        wh.append_patches("suppliers", parse_patches(records(spark, part), SUPPLIERS, "record_id"))
    assert by_key(wh.read("raw", "suppliers")) == EXPECTED
    wh.append("suppliers", spark.createDataFrame(STORED, SUPPLIERS.landed_schema()))
    assert by_key(wh.read("raw", "suppliers")) == EXPECTED


@pytest.mark.parametrize(
    ("body", "message"),
    [({"supplier_id": "S1", "colour": "red"}, "unknown field colour"), ({"tier": "x"}, "missing key"),
     ({"supplier_id": None}, "missing key")],
)
def test_bad_records_fail(spark, body, message):
    with pytest.raises(Exception, match=message):
        parse_patches(records(spark, [(1, DAY[0], body)]), SUPPLIERS, "record_id").collect()


def test_payload_stream_resumes_after_a_stop(spark, tmp_path, scratch_dir):
    event = ("E1", "picked", "K1", 5, date(2025, 1, 1), "demand", "W1", DAY[0])
    spark.createDataFrame([event], MATERIAL_FLOW_EVENTS.landed_schema()).write.parquet(
        str(tmp_path / "material_flow_events.parquet")
    )

    def push(*bodies):
        rows = [(number, DAY[number], json.dumps(body)) for number, body in bodies]
        df = spark.createDataFrame(rows, "payload_id long, received_at timestamp, body string")
        df.write.mode("append").parquet(str(tmp_path / "event_payloads.parquet"))

    push((3, {"event_id": "E1", "qty": "8"}), (4, {"event_id": "E2", "event_type": "received"}))
    first = by_key(feeds.land_event_payload_stream(spark, str(tmp_path), scratch_dir))
    assert first["E1"][2] == 8 and first["E2"][0] == "received"
    push((2, {"event_id": "E1", "qty": "6", "sku_id": None}))  # older than the stored quantity
    second = by_key(feeds.land_event_payload_stream(spark, str(tmp_path), scratch_dir))
    assert second["E1"] == ("picked", None, 8, date(2025, 1, 1), "demand", "W1", DAY[3])
    assert second["E2"] == first["E2"]


def test_two_streams_may_write_to_one_warehouse(spark, tmp_path, scratch_dir):
    for k in range(3):
        folder = tmp_path / str(k)
        event = ("E0", "picked", "K1", 5, date(2025, 1, 1), "demand", "W1", DAY[0])
        spark.createDataFrame([event], MATERIAL_FLOW_EVENTS.landed_schema()).write.parquet(str(folder / "material_flow_events.parquet"))
        row = [(k, DAY[k + 1], json.dumps({"event_id": f"E{k}", "qty": str(k)}))]
        spark.createDataFrame(row, "payload_id long, received_at timestamp, body string").write.parquet(str(folder / "event_payloads.parquet"))
    for k in (0, 1, 2, 1):
        found = feeds.land_event_payload_stream(spark, str(tmp_path / str(k)), scratch_dir, f"{scratch_dir}/stream-{k}")
    assert {key: row[2] for key, row in by_key(found).items()} == {"E0": 0, "E1": 1, "E2": 2}
