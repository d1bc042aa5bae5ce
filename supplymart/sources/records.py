"""API record payloads: JSON objects of text fields, landed as partial deliveries.

Each payload is one flat JSON object per line carrying any subset of a table's
columns that includes the key.  Parsing into ``map<string,string>`` keeps an
absent field apart from an explicit null, so landing changes only the columns a
record carries.  Empty objects are skipped; an unknown field and text that is no
JSON object each fail the batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart.operators.current import PLACE, supplied_flag
from supplymart.schemas import LANDED_AT, spec


def parse_payloads(payloads: DataFrame, table: str, landed_at=None, value_column: str = "value") -> DataFrame:
    """Text payloads (one JSON object per row) as a partial delivery batch of ``table``."""
    s = spec(table)
    fields = F.from_json(value_column, "map<string,string>", {"mode": "FAILFAST"})
    parsed = payloads.select(fields.alias("_m")).where(F.size("_m") > 0)
    stamp = F.lit(landed_at).cast("timestamp") if landed_at is not None else F.current_timestamp()
    cols = []
    for c, _ in s.columns:
        cols.append(F.col("_m").getItem(c).alias(c))
        cols.append(F.map_contains_key("_m", c).alias(supplied_flag(c)))
    return parsed.select(*cols, stamp.alias(LANDED_AT), F.map_keys("_m").alias("_fields"))


def check_fields(batch: DataFrame, table: str) -> bool:
    """Fail on field names that the table does not declare; tell whether every record of a parsed batch has all columns.

    One pass over the records.  Only unknown names reach the driver, each once.
    """
    s = spec(table)
    known = F.array(*[F.lit(c) for c in (*s.column_names, LANDED_AT)])  # a stray stamp is ignored: landing sets its own
    whole = reduce(Column.__and__, [F.col(supplied_flag(c)) for c in s.column_names])
    names = batch.select(F.explode_outer(F.array_except("_fields", known)).alias("unknown"), whole.alias("whole"))
    found = names.groupBy("unknown").agg(F.bool_and("whole").alias("whole")).collect()
    unknown = sorted(r["unknown"] for r in found if r["unknown"] is not None)
    if unknown:
        raise ValueError(f"unknown field(s) {unknown} in records of {table}")
    return bool(found) and all(r["whole"] for r in found)


def read_record_payloads(spark: SparkSession, path: str, table: str, landed_at=None) -> DataFrame:
    """JSON-lines payload files as a delivery batch of ``table``; unknown fields are an error.

    If every record has all columns, they are whole deliveries, which land as plain rows.  Either way the later
    of two records of a key counts.
    """
    batch = parse_payloads(spark.read.text(path), table, landed_at)
    if check_fields(batch, table):
        return batch.select(*spec(table).column_names, LANDED_AT, F.monotonically_increasing_id().alias(PLACE))
    return batch.drop("_fields")
