"""Reading delivered source tables.

A source folder holds one Parquet dataset per table, ``<folder>/<table>.parquet``,
each row one delivery stamped with ``_landed_at``.  Reads are lazy: Catalyst
prunes the columns and pushes filters into the Parquet scan of each query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart.schemas import LANDED_AT, TABLES, spec


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_deliveries(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """All delivered rows of ``table``, columns in declared order with business types.

    An unknown column or a missing key column is an error; a value that cannot
    take its declared type fails the job (ANSI casts).
    """
    s = spec(table)
    raw = spark.read.parquet(table_path(source_dir, table))
    schema = raw.schema
    types = {f.name: f.dataType for f in schema.fields}
    unknown = [c for c in types if c not in s.column_names and c != LANDED_AT]
    if unknown:
        raise ValueError(f"unknown column(s) {unknown} in deliveries of {table}")
    missing = [c for c in (*s.key, LANDED_AT) if c not in types]
    if missing:
        raise ValueError(f"deliveries of {table} lack column(s) {missing}")
    cols = []
    for c, t in s.columns:
        if c in types:
            cols.append(F.col(c) if types[c].simpleString() == t else F.col(c).cast(t).alias(c))
        else:
            cols.append(F.lit(None).cast(t).alias(c))
    stamp = F.col(LANDED_AT)
    if types[LANDED_AT].typeName() != "timestamp":
        stamp = stamp.cast("timestamp").alias(LANDED_AT)
    return raw.select(*cols, stamp)


def read_all_deliveries(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The deliveries of all nine source tables, by table name."""
    return {t.name: read_deliveries(spark, source_dir, t.name) for t in TABLES}
