"""Keyed current state: the latest delivery per key, and keyed upserts.

A source table is a log of deliveries.  Its current state holds, per key, the
delivery with the latest ``_landed_at``.  Both operators here move each row
through one shuffle on the key.  The result does not depend on row order or
on how deliveries were split into batches: among deliveries sharing the latest
stamp the greatest row wins, which makes reruns byte-for-byte stable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplymart.schemas import LANDED_AT, TableSpec

SUPPLIED_PREFIX = "__supplied__"
#: An optional column of a batch that orders deliveries of one stamp; without it the greatest row counts.
PLACE = "_place"


def reject_null_keys(df: DataFrame, key: Sequence[str], table: str) -> DataFrame:
    """Fail the job when a delivery has a null key.

    The check runs inside the same Spark job as the write (``raise_error``), so
    it costs no extra pass over the data.
    """
    cols = []
    for c in df.columns:
        if c in key:
            cols.append(
                F.when(F.col(c).isNull(), F.raise_error(F.lit(f"null key {c} in a delivery of {table}")))
                .otherwise(F.col(c))
                .alias(c)
            )
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def latest_rows(
    deliveries: DataFrame,
    key: Sequence[str],
    stamp: str = LANDED_AT,
) -> DataFrame:
    """Per key, the whole delivery with the latest ``stamp``; exact repeats count once.

    Among deliveries sharing the latest stamp, the greatest row (column by
    column, nulls lowest) wins, so the result is the same for any row order or
    batching.  The plan is one shuffle on the key and a sort within each
    partition.  Spark's group-limit rewrite also keeps only the first row per
    key within each map task before the shuffle, so a key (or a group of exact
    copies) holding a large share of all rows never reaches one task whole.
    """
    key = list(key)
    values = [c for c in deliveries.columns if c not in key and c != stamp]
    newest_first = Window.partitionBy(*key).orderBy(
        F.col(stamp).desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in values]
    )
    ranked = deliveries.withColumn("_newest", F.row_number().over(newest_first))
    return ranked.where(F.col("_newest") == 1).select(*deliveries.columns)


def supplied_flag(column: str) -> str:
    """Name of the per-row flag telling whether a partial delivery supplies ``column``."""
    return SUPPLIED_PREFIX + column


def check_columns(batch: DataFrame, spec: TableSpec, stamp: str = LANDED_AT) -> None:
    """Fail on a column that the table doesn't have, and on a missing key column or stamp."""
    known = {*spec.column_names, stamp, PLACE}
    unknown = [c for c in batch.columns if c not in known and not c.startswith(SUPPLIED_PREFIX)]
    if unknown:
        raise ValueError(f"unknown column(s) {unknown} for table {spec.name}")
    missing_keys = [k for k in spec.key if k not in batch.columns]
    if missing_keys:
        raise ValueError(f"delivery of {spec.name} lacks key column(s) {missing_keys}")
    if stamp not in batch.columns:
        raise ValueError(f"delivery of {spec.name} lacks the landing stamp {stamp}")


def supplies_all(batch: DataFrame, spec: TableSpec) -> bool:
    """Whether every delivery of a batch supplies every column."""
    flagged = any(c.startswith(SUPPLIED_PREFIX) for c in batch.columns)
    return not flagged and all(c in batch.columns for c in spec.column_names)


def whole_rows(batch: DataFrame, spec: TableSpec, stamp: str = LANDED_AT) -> DataFrame:
    """Deliveries that supply every column, with the table's types; a null key fails the job.

    The column ``PLACE`` is kept if there is one, before the values, so that ``latest_rows`` goes by it first.
    """
    check_columns(batch, spec, stamp)
    place = [PLACE] if PLACE in batch.columns else []
    typed = [F.col(c).cast(t).alias(c) for c, t in spec.columns]
    return reject_null_keys(batch.select(*place, *typed, F.col(stamp).cast("timestamp").alias(stamp)), spec.key, spec.name)


# A patch is a row with some of a table's columns.  Each value column holds the
# time and the place (a number that orders deliveries of one time) of the
# delivery that supplied it, and the value; it is null where none did.


def patch_schema(spec: TableSpec) -> T.StructType:
    """Columns of a table's patches."""
    types = {f.name: f.dataType for f in spec.business_schema()}
    key = [T.StructField(k, types[k]) for k in spec.key]
    supplied = lambda c: T.StructType().add("at", "timestamp").add("place", "long").add("value", types[c])
    return T.StructType([*key, *[T.StructField(c, supplied(c)) for c in spec.value_columns], T.StructField(LANDED_AT, T.TimestampType())])


def merged_patches(patches: DataFrame, spec: TableSpec) -> DataFrame:
    """One patch per key: each column from the last patch that supplies it, in any order of the rows."""
    return patches.groupBy(*spec.key).agg(*[F.max(c).alias(c) for c in (*spec.value_columns, LANDED_AT)])


def partial_patches(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Partial deliveries as one patch per key.

    A column is supplied where ``supplied_flag(column)`` says so, or in every
    row if there is no such flag.  Of two deliveries with one stamp the later one
    in the batch counts.
    """
    check_columns(batch, spec)
    stamp = F.col(LANDED_AT).cast("timestamp")
    columns = [F.col(k).cast(spec.type_of(k)).alias(k) for k in spec.key]
    for c in spec.value_columns:
        if c in batch.columns:
            value = F.struct(stamp.alias("at"), F.col(PLACE).alias("place"), F.col(c).cast(spec.type_of(c)).alias("value"))
            flag = supplied_flag(c)
            columns.append((F.when(F.col(flag), value) if flag in batch.columns else value).alias(c))
        else:
            columns.append(F.lit(None).cast(patch_schema(spec)[c].dataType).alias(c))
    placed = batch.withColumn(PLACE, F.monotonically_increasing_id())
    return merged_patches(reject_null_keys(placed.select(*columns, stamp.alias(LANDED_AT)), spec.key, spec.name), spec)


def rows_of_patches(patches: DataFrame, spec: TableSpec) -> DataFrame:
    """Patches, one per key, as rows of a table that has no others."""
    return patches.select(*[F.col(c) if c in spec.key else F.col(c)["value"].alias(c) for c in spec.column_names], LANDED_AT)


def patched(rows: DataFrame, patches: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows with patches applied, both one per key; a patch with a new key adds a row.

    A column takes the patch's value unless the row was delivered later.
    ``_landed_at`` is the latest stamp of the key.
    """
    new = patches.select(*spec.key, *[F.col(c).alias(f"_new_{c}") for c in (*spec.value_columns, LANDED_AT)])

    def value(c: str) -> Column:
        patch, landed = F.col(f"_new_{c}"), F.col(LANDED_AT)
        wins = patch.isNotNull() & (landed.isNull() | (patch["at"] >= landed))
        return F.when(wins, patch["value"]).otherwise(F.col(c)).alias(c)

    columns = [F.col(c) if c in spec.key else value(c) for c in spec.column_names]
    latest = F.greatest(LANDED_AT, f"_new_{LANDED_AT}").alias(LANDED_AT)
    return rows.join(new, list(spec.key), "full").select(*columns, latest)


def upsert(current: DataFrame | None, batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Merge a batch of deliveries into the current rows of a keyed table.

    Deliveries may carry any subset of the table's columns that includes the
    key.  Omitted columns keep their stored value on update and are null on
    insert, an explicit null overwrites, and ``_landed_at`` is the latest stamp of
    the key.  The stored row counts as delivered whole at its stamp; ``Warehouse``
    keeps the stamp of each column.
    """
    check_columns(batch, spec)
    if supplies_all(batch, spec):
        typed = whole_rows(batch, spec)
        rows = typed if current is None else typed.unionByName(current, allowMissingColumns=True)
        return latest_rows(rows, spec.key).drop(PLACE)
    patches = partial_patches(batch, spec)
    return rows_of_patches(patches, spec) if current is None else patched(current, patches, spec)
