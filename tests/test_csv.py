"""CSV export and CSV landing round-trip, including awkward text."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from supplymart.operators.current import upsert
from supplymart.schemas import SUPPLIERS
from supplymart.sources.csv import BANNER, csv_deliveries, read_csv_drop, write_csv_table

T0 = datetime(2025, 1, 1, 6, 0, 0)


def test_round_trip_keeps_text_and_types(spark, tmp_path):
    # Made-up suppliers with commas, quotes, trailing blanks, Unicode and nulls.
    rows = [
        ("S1", 'Acme, "Bolts" Ltd', "DE", "approved", "fasteners", 10, date(2020, 1, 2)),
        ("S2", "Präzision Oy   ", None, "preferred", "castings", None, None),
        ("S3", "Plain", "us", "strategic", "raw materials", 0, date(2019, 5, 6)),
        ("S4", "", "", None, "", None, None),  # empty text is not null
    ]
    df = spark.createDataFrame(rows, SUPPLIERS.business_schema()).repartition(2)
    path = str(tmp_path / "suppliers.csv")
    write_csv_table(df, path)
    lines = [r[0] for r in spark.read.text(path).collect()]
    assert lines.count(BANNER) >= 1 and all(line != "" for line in lines)
    landed = upsert(None, csv_deliveries(spark, path, "suppliers", landed_at=T0), SUPPLIERS)
    back = sorted(tuple(r)[:-1] for r in landed.collect())
    assert back == sorted(rows)
    last = df.select("promised_lead_time_days", F.lit("").alias("tier"), F.lit(None).cast("string").alias("supplier_id"))
    write_csv_table(last, path + "2")
    assert {(r.tier, r.supplier_id) for r in read_csv_drop(spark, path + "2").collect()} == {("", None)}


def test_empty_table_exports_banner_and_header(spark, tmp_path):
    path = str(tmp_path / "empty.csv")
    write_csv_table(spark.createDataFrame([], SUPPLIERS.business_schema()), path)
    lines = [r[0] for r in spark.read.text(path).collect()]
    assert lines == [BANNER, ",".join(SUPPLIERS.column_names)]
    landed = upsert(None, csv_deliveries(spark, path, "suppliers", landed_at=T0), SUPPLIERS)
    assert landed.count() == 0


def test_columns_bind_by_header_name(spark, tmp_path):
    path = tmp_path / "reordered.csv"
    path.write_text("# banner\nsupplier_name,supplier_id,promised_lead_time_days\r\nName,S7,12\r\n")
    landed = upsert(None, csv_deliveries(spark, str(path), "suppliers", landed_at=T0), SUPPLIERS).collect()
    assert landed[0]["supplier_id"] == "S7" and landed[0]["promised_lead_time_days"] == 12
    assert landed[0]["tier"] is None


def _land(spark, path):
    landed = upsert(None, csv_deliveries(spark, str(path), "suppliers", landed_at=T0), SUPPLIERS)
    return {r["supplier_id"]: r for r in landed.collect()}


def test_rows_may_begin_with_a_hash_and_hold_line_breaks(spark, tmp_path):
    path = tmp_path / "drop.csv"
    path.write_text('# banner\nsupplier_name,supplier_id\n#1 Bolts,S1\nPlain,S2\n"Two\nlines",S3\n')
    assert {k: r["supplier_name"] for k, r in _land(spark, path).items()} == {"S1": "#1 Bolts", "S2": "Plain", "S3": "Two\nlines"}


def test_each_file_is_bound_by_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("# banner\nsupplier_id,supplier_name\nS1,One\n")
    (tmp_path / "b.csv").write_text("supplier_name,tier,supplier_id\nTwo,approved,S2\n")
    found = _land(spark, tmp_path)
    assert [(r["supplier_name"], r["tier"]) for _, r in sorted(found.items())] == [("One", None), ("Two", "approved")]


def test_a_compressed_drop_is_read_like_a_plain_one(spark, tmp_path):
    rows = [("S1", 'a "quoted", name'), ("S2", None), ("S3", "two\nlines")]
    df = spark.createDataFrame(rows, "supplier_id string, supplier_name string")
    path = str(tmp_path / "drop.csv")
    assert write_csv_table(df, path, compression="gzip") == 3
    assert list((tmp_path / "drop.csv").glob("part-*.gz")) and not list((tmp_path / "drop.csv").glob("part-*.txt"))
    assert sorted(map(tuple, read_csv_drop(spark, path).collect())) == rows
