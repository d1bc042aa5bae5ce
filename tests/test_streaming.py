"""Streaming landing and throughput: restarts from the checkpoint, replays and updated redeliveries."""

from __future__ import annotations

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from tables import scale_dir

from supplymart.operators.current import latest_rows
from supplymart.plans.warehouse import Warehouse
from supplymart.schemas import MATERIAL_FLOW_EVENTS
from supplymart.sources.tables import read_deliveries
from supplymart.streaming import events as streaming
from supplymart.streaming.events import flow_throughput, read_event_files, start_event_landing


def _split_by_arrival(source: str, folder: str, parts: int) -> list[str]:
    table = pq.read_table(f"{source}/material_flow_events.parquet")
    table = table.take(pc.sort_indices(table, sort_keys=[("_landed_at", "ascending")]))
    size = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = f"material_flow_events-{i:02d}.parquet"
        pq.write_table(table.slice(i * size, size), f"{folder}/{name}")
        names.append(name)
    return names


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_restart_matches_batch_landing(spark, scratch_dir, tmp_path):
    source = scale_dir("sf0.01")
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    staged = tmp_path / "staged"
    staged.mkdir()
    names = _split_by_arrival(source, str(staged), 4)
    wh = Warehouse(spark, scratch_dir)
    wh.create_raw_tables()
    checkpoint = f"{scratch_dir}/_checkpoints/events"

    def run():
        stream = read_event_files(spark, str(incoming), "material_flow_events*.parquet")
        start_event_landing(stream, wh, checkpoint, throughput=True).awaitTermination()

    # The first two files arrive, the job stops; the rest arrive and the job resumes.
    for name in names[:2]:
        (staged / name).rename(incoming / name)
    run()
    for name in names[2:]:
        (staged / name).rename(incoming / name)
    run()
    run()  # nothing new: a replay changes nothing

    expected = latest_rows(read_deliveries(spark, source, "material_flow_events"), MATERIAL_FLOW_EVENTS.key)
    assert _rows(wh.read("raw", "material_flow_events")) == _rows(expected)
    assert _rows(wh.read("marts", "flow_throughput_daily_stream")) == _rows(flow_throughput(expected))


def test_a_folder_of_part_files_is_streamed_like_a_single_file(spark, scratch_dir, tmp_path):
    events = read_deliveries(spark, scale_dir("sf0.001"), "material_flow_events")
    events.repartition(3).write.parquet(str(tmp_path / "material_flow_events.parquet"))
    wh = Warehouse(spark, scratch_dir)
    stream = read_event_files(spark, str(tmp_path), "material_flow_events*.parquet")
    start_event_landing(stream, wh, f"{scratch_dir}/_checkpoints/events").awaitTermination()
    assert _rows(wh.read("raw", "material_flow_events")) == _rows(latest_rows(events, MATERIAL_FLOW_EVENTS.key))


def test_a_backlog_of_files_is_one_batch(spark, scratch_dir, tmp_path):
    events = read_deliveries(spark, scale_dir("sf0.001"), "material_flow_events")
    events.repartition(6).write.parquet(str(tmp_path / "material_flow_events.parquet"))
    wh = Warehouse(spark, scratch_dir)
    stream = read_event_files(spark, str(tmp_path), "material_flow_events*.parquet")
    query = start_event_landing(stream, wh, f"{scratch_dir}/_checkpoints/events")
    query.awaitTermination()
    assert [p["batchId"] for p in query.recentProgress if p["numInputRows"]] == [0]
    assert len(wh.batches("material_flow_events")) == 1


@pytest.mark.parametrize("files", [None, 2])
def test_first_totals_come_from_the_landed_batch(spark, scratch_dir, tmp_path, monkeypatch, files):
    reduced = []
    monkeypatch.setattr(streaming, "latest_rows", lambda *a: reduced.append(1) or latest_rows(*a))
    events = read_deliveries(spark, scale_dir("sf0.001"), "material_flow_events")
    events.repartition(6).write.parquet(str(tmp_path / "material_flow_events.parquet"))
    wh = Warehouse(spark, scratch_dir)
    stream = read_event_files(spark, str(tmp_path), "material_flow_events*.parquet", files)
    start_event_landing(stream, wh, f"{scratch_dir}/_checkpoints/events", throughput=True).awaitTermination()
    assert len(reduced) == (2 if files else 0)  # only later batches are compared with stored events
    expected = flow_throughput(latest_rows(events, MATERIAL_FLOW_EVENTS.key))
    assert _rows(wh.read("marts", "flow_throughput_daily_stream")) == _rows(expected)
