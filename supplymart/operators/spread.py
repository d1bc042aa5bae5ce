"""Joins that keep a frequent key from landing in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts that the rows of a frequent key are dealt over.
PARTS = 32
#: A key with at least this share of all rows is frequent; there can be at most 1 / SHARE of them.
SHARE = 0.01


def frequent_keys(rows: DataFrame, key: str) -> list:
    """All keys with a share of ``SHARE`` or more of the rows, by a sketch in one pass over one column.

    Less frequent keys may be among them, which only costs a few copies.
    """
    return [k for k in rows.select(key).freqItems([key], SHARE).first()[0] if k is not None]


def spread_join(
    rows: DataFrame, parents: DataFrame, key: str, deal_by: str, frequent: list, how: str = "inner"
) -> DataFrame:
    """Join many ``rows`` to ``parents`` with one row per ``key``, the rows of ``frequent`` keys dealt over several parts.

    The part of such a row follows from its ``deal_by`` column, and the parent is
    repeated once per part.  All other keys have a single part.
    """
    if not frequent:
        return rows.join(parents, key, how)
    is_frequent = F.col(key).isin(frequent)
    part = F.when(is_frequent, F.pmod(F.xxhash64(deal_by), F.lit(PARTS)).cast("int")).otherwise(0)
    parts = F.when(is_frequent, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    return rows.withColumn("_part", part).join(parents.withColumn("_part", F.explode(parts)), [key, "_part"], how).drop("_part")
