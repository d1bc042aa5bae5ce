"""Keyed landing: latest delivery wins, partial deliveries, failures, idempotence and batching laws."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from supplymart.operators.current import latest_rows, upsert
from supplymart.plans import jobs
from supplymart.plans.versions import Versions
from supplymart.plans.warehouse import MERGED_BATCHES, Warehouse
from supplymart.schemas import SUPPLIERS, spec

T0 = datetime(2025, 1, 1, 0, 0, 0)
SCHEMA = SUPPLIERS.landed_schema()


def supplier(sid, name, tier="approved", lead=10, hours=0):
    return (sid, name, "DE", tier, "fasteners", lead, None, T0 + timedelta(hours=hours))


def rows_by_id(df):
    return {r["supplier_id"]: r.asDict() for r in df.collect()}


def test_latest_delivery_wins_and_null_overwrites(spark):
    deliveries = spark.createDataFrame(
        [
            supplier("S1", "Old", hours=1),
            supplier("S1", None, tier="preferred", hours=5),
            supplier("S1", "Older", hours=0),
            supplier("S2", "Two", hours=2),
            supplier("S2", "Two", hours=2),
        ],
        SCHEMA,
    )
    got = rows_by_id(upsert(None, deliveries, SUPPLIERS))
    assert got["S1"]["supplier_name"] is None and got["S1"]["tier"] == "preferred"
    assert got["S2"]["supplier_name"] == "Two" and len(got) == 2


def test_partial_delivery_keeps_omitted_columns(spark):
    stored = spark.createDataFrame([supplier("S1", "Name", tier="approved", hours=0)], SCHEMA)
    partial = spark.createDataFrame(
        [("S1", "preferred", T0 + timedelta(hours=3)), ("S9", "strategic", T0 + timedelta(hours=3))],
        "supplier_id string, tier string, _landed_at timestamp",
    )
    got = rows_by_id(upsert(stored, partial, SUPPLIERS))
    assert got["S1"]["tier"] == "preferred" and got["S1"]["supplier_name"] == "Name"
    assert got["S1"]["_landed_at"] == T0 + timedelta(hours=3)
    assert got["S9"]["supplier_name"] is None and got["S9"]["tier"] == "strategic"


def test_unknown_column_is_rejected(spark):
    bad = spark.createDataFrame([("S1", "x", T0)], "supplier_id string, colour string, _landed_at timestamp")
    with pytest.raises(ValueError, match="unknown column"):
        upsert(None, bad, SUPPLIERS)


def test_null_key_fails_the_batch(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.create_raw_tables()
    bad = spark.createDataFrame([supplier(None, "No key")], SCHEMA)
    with pytest.raises(Exception, match="null key"):
        wh.land("suppliers", bad).collect()


def test_relanding_is_idempotent_and_batches_commute(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.create_raw_tables()
    first = spark.createDataFrame([supplier("S1", "A", hours=1), supplier("S2", "B", hours=1)], SCHEMA)
    second = spark.createDataFrame([supplier("S1", "A2", hours=4), supplier("S3", "C", hours=2)], SCHEMA)
    wh.land("suppliers", second)
    wh.land("suppliers", first)
    once = rows_by_id(wh.land("suppliers", second))
    assert {k: v["supplier_name"] for k, v in once.items()} == {"S1": "A2", "S2": "B", "S3": "C"}
    again = rows_by_id(wh.land("suppliers", first))
    assert again == once


def test_composite_key(spark):
    s = spec("inventory_snapshots")
    from datetime import date

    rows = [
        (date(2025, 1, 1), "K1", 5, 1, False, T0),
        (date(2025, 1, 1), "K1", 7, 1, False, T0 + timedelta(hours=1)),
        (date(2025, 1, 2), "K1", 9, 1, False, T0),
    ]
    got = latest_rows(spark.createDataFrame(rows, s.landed_schema()), s.key).collect()
    assert sorted((r["snapshot_date"].day, r["on_hand_qty"]) for r in got) == [(1, 7), (2, 9)]


deliveries_strategy = st.lists(
    st.tuples(
        st.sampled_from(["S1", "S2", "S3"]),
        st.one_of(st.none(), st.sampled_from(["a", "b", "c"])),
        st.integers(min_value=0, max_value=5),
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(deliveries=deliveries_strategy, parts=st.integers(min_value=1, max_value=4))
def test_upsert_equals_row_by_row_model(spark, deliveries, parts):
    rows = [supplier(sid, name, hours=h) for sid, name, h in deliveries]
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    got = {k: v["supplier_name"] for k, v in rows_by_id(upsert(None, df, SUPPLIERS)).items()}
    # Reference model: per key keep the latest stamp; among equal stamps the greatest value wins.
    best: dict[str, tuple] = {}
    for sid, name, h in deliveries:
        candidate = (h, name is not None, name or "")
        if sid not in best or candidate > best[sid]:
            best[sid] = candidate
    assert got == {k: (v[2] if v[1] else None) for k, v in best.items()}


def partial(spark, day, **columns):
    names = ", ".join(f"{c} string" for c in columns)
    return spark.createDataFrame([("S1", *columns.values(), T0 + timedelta(days=day))], f"supplier_id string, {names}, _landed_at timestamp")


def test_late_partial_deliveries_find_their_place_in_any_order(spark, scratch_dir):
    deliveries = [(1, {"supplier_name": "first"}), (2, {"supplier_name": "late", "country": "FR"}), (3, {"tier": "preferred"}),
                  (0, {"supplier_name": "oldest", "category": "castings"})]
    found = set()
    for run, order in enumerate(([0, 2, 1, 3], [3, 2, 1, 0], [1, 0, 3, 2])):
        wh = Warehouse(spark, f"{scratch_dir}/{run}")
        for k in order:
            day, columns = deliveries[k]
            wh.append("suppliers", partial(spark, day, **columns))
        wh.append("suppliers", spark.createDataFrame([supplier("S1", "whole", hours=-24)], SCHEMA))
        found |= set(map(tuple, wh.read("raw", "suppliers").collect()))
    assert found == {("S1", "late", "FR", "preferred", "castings", 10, None, T0 + timedelta(days=3))}


class Killed(Exception):
    """Stands for the end of the process."""


def test_a_run_killed_before_its_commit_loses_nothing(spark, scratch_dir, monkeypatch):
    wh = Warehouse(spark, scratch_dir)
    first = spark.createDataFrame([supplier("S1", "A", hours=1), supplier("S2", "B", hours=1)], SCHEMA)
    second = spark.createDataFrame([supplier("S1", "A2", hours=4), supplier("S3", "C", hours=2)], SCHEMA)
    before = rows_by_id(wh.land("suppliers", first))
    with monkeypatch.context() as patch:
        patch.setattr(Versions, "commit", lambda *_: (_ for _ in ()).throw(Killed))
        with pytest.raises(Killed):
            wh.land("suppliers", second)
    assert rows_by_id(Warehouse(spark, scratch_dir).read("raw", "suppliers")) == before
    resumed = rows_by_id(Warehouse(spark, scratch_dir).land("suppliers", second))
    assert {k: v["supplier_name"] for k, v in resumed.items()} == {"S1": "A2", "S2": "B", "S3": "C"}


def test_runs_that_commit_at_the_same_time_both_count(spark, scratch_dir):
    versions = Versions(spark, scratch_dir)
    assert versions.commit(1, {"n": [0]}) and not versions.commit(1, {"n": ["lost"]})

    def change(content):
        if content == {"n": [0]}:  # another run is faster once
            assert versions.commit(2, {"n": [0, "other"]})
        return {"n": [*content["n"], "own"]}

    assert versions.update(change) == {"n": [0, "other", "own"]} and versions.latest() == (3, {"n": [0, "other", "own"]})


def test_a_small_batch_writes_only_its_rows_and_merging_changes_nothing(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.land("suppliers", spark.createDataFrame([supplier(f"S{i}", f"N{i}", hours=1) for i in range(300)], SCHEMA))
    expected = {f"S{i}": f"N{i}" for i in range(300)}
    for k in range(9):
        landing = wh.append("suppliers", spark.createDataFrame([supplier(f"S{k % 5}", f"new{k}", hours=2 + k)] * 2, SCHEMA))
        assert (landing.delivered, landing.keys) == (2, 1)
        expected[f"S{k % 5}"] = f"new{k}"
        assert [b.rows for b in wh.batches("suppliers")][0] == 300 and len(wh.batches("suppliers")) <= MERGED_BATCHES + 2
        if k % 4 == 3:
            assert {i: r["supplier_name"] for i, r in rows_by_id(wh.read("raw", "suppliers")).items()} == expected
    assert wh.row_count("suppliers") == 300
    assert spark.read.parquet(wh.stored_rows("suppliers")).count() == 300


def test_records_that_are_no_json_fail(spark, tmp_path, scratch_dir):
    (tmp_path / "records.json").write_text('{"supplier_id": "S1", "tier": "x"}\n{"supplier_id": "S2", "ti\n')  # cut off on purpose
    with pytest.raises(Exception, match="(?i)malformed|failfast"):
        jobs.land_records(spark, str(tmp_path), "suppliers", scratch_dir)


@pytest.mark.parametrize("tail, kind", [("", "rows"), ('{"supplier_id": "S2", "tier": "x"}\n', "patches")])
def test_records_with_all_columns_land_as_rows(spark, tmp_path, scratch_dir, tail, kind):
    record = '{"supplier_id": "S1", "supplier_name": "%s", "country": null, "tier": "x", "category": "c", '
    record += '"promised_lead_time_days": "3", "onboarded_date": null}\n'
    (tmp_path / "records.json").write_text(record % "zz" + record % "aa" + tail)
    landed = rows_by_id(jobs.land_records(spark, str(tmp_path), "suppliers", scratch_dir))
    assert landed["S1"]["supplier_name"] == "aa"  # the later record counts
    assert landed["S1"]["promised_lead_time_days"] == 3 and len(landed) == (2 if tail else 1)
    assert [b.kind for b in Warehouse(spark, scratch_dir).batches("suppliers")] == [kind]
