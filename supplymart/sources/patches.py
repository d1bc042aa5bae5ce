"""Change records: JSON objects that each carry some columns of one row, applied in the order received.

A change record has a body (the fields), the time it was received and a number
that orders records of the same time.  A field replaces its column, an explicit
null too; an absent field leaves the column as it is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplymart.schemas import LANDED_AT, TableSpec


def parse_patches(records: DataFrame, spec: TableSpec, number: str) -> DataFrame:
    """Records with ``body``, ``received_at`` and the column ``number`` as patches of a table's rows.

    See ``operators.current`` for the form of a patch; ``number`` is the place of a
    record among those of one time.  Empty bodies are skipped, and a landing stamp
    within a body is ignored.  Text that is no JSON object, a missing or null key
    and an unknown field each fail the job.
    """
    body = F.from_json("body", "map<string,string>", {"mode": "FAILFAST"})
    rows = records.select(body.alias("fields"), "received_at", F.col(number).cast("bigint").alias("number"))
    known = F.array(*[F.lit(c) for c in (*spec.column_names, LANDED_AT)])
    unknown = F.array_except(F.map_keys("fields"), known)
    no_key = reduce(Column.__or__, [F.col("fields")[k].isNull() for k in spec.key])
    where = F.lit(f" in a record of {spec.name}")
    checked = (
        F.when(F.size(unknown) > 0, F.raise_error(F.concat(F.lit("unknown field "), F.array_join(unknown, ", "), where)))
        .when(no_key, F.raise_error(F.concat(F.lit("missing key"), where)))
        .otherwise(F.col("fields"))
    )
    rows = rows.where(F.size("fields") > 0).withColumn("fields", checked)
    typed = lambda c: F.col("fields")[c].cast(spec.type_of(c))
    supplied = lambda c: F.when(
        F.map_contains_key("fields", c),
        F.struct(F.col("received_at").alias("at"), F.col("number").alias("place"), typed(c).alias("value")),
    )
    return rows.select(
        *[typed(k).alias(k) for k in spec.key],
        *[supplied(c).alias(c) for c in spec.value_columns],
        F.col("received_at").alias(LANDED_AT),
    )
