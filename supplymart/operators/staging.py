"""Typed staging views: the current rows of each source table with business types.

Each view keeps every current row, passes values through unchanged (no
trimming, re-casing or filtering), casts each column to its declared type and
drops the landing stamp.  Casts run in ANSI mode, so a value that cannot take
its type fails the job instead of turning into null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplymart.schemas import TableSpec


def stage(current: DataFrame, table: TableSpec) -> DataFrame:
    """The staging projection of a table's current rows (of the declared columns it carries)."""
    types = {f.name: f.dataType.simpleString() for f in current.schema.fields}
    cols = []
    for c, t in table.columns:
        if c not in types:
            continue
        if types[c] == t:
            cols.append(F.col(c))
        else:
            cols.append(F.col(c).cast(t).alias(c))
    return current.select(*cols)
