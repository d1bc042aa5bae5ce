"""CSV drops: reading them for landing and writing tables out as CSV.

A CSV drop of a table is a directory (or file) of CSV text where each file
starts with one banner line beginning with ``#``, then a header row, then the
rows.  Columns are bound by header name, not position, and every value is read
as text; landing casts each column to its declared type.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplymart.schemas import LANDED_AT, spec

# The banner line written at the top of every exported CSV file.
BANNER = "# supplymart export"


# What the reader takes for null: text that no file holds, so that a quoted empty field stays empty text.
_NO_VALUE = "\u0000"


def _files(spark: SparkSession, path: str) -> dict[tuple[str, bool], list[str]]:
    """The files of a drop by their header line, the first that is not a banner, and whether values hold line breaks.

    A value with a line break leaves a line with an odd number of quotes.
    """
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line")
    )
    header = F.min_by("value", F.when(~F.col("value").startswith("#"), F.col("line")))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    found: dict[tuple[str, bool], list[str]] = {}
    for row in lines.groupBy("file").agg(header.alias("header"), F.max(quotes % 2 == 1).alias("breaks")).collect():
        if row["header"] is not None:
            found.setdefault((row["header"], row["breaks"]), []).append(row["file"])
    return found


def read_csv_drop(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of a CSV drop, all columns as text; each file is bound by its own header.

    Only a ``#`` line at the very top of a file is a banner.  Values may hold
    line breaks within quotes; only files with such values are read by a single
    task each.  An empty field is read as null, a quoted one as empty text.  A
    column that some files lack is null there.  A drop without any header gives
    ``None``.
    """
    drop = None
    for (header, breaks), files in sorted(_files(spark, path).items()):
        columns = next(csv.reader([header]))
        schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
        # The reader skips one line of each file: the banner, or the header of a file without one.
        rows = (
            spark.read.schema(schema)
            .options(header=True, escape='"', multiLine=breaks, mode="FAILFAST", nullValue=_NO_VALUE, enforceSchema=True)
            .csv(files)
        )
        # Where lines end in CR LF, the reader may leave the CR in the last value.
        last = F.col(f"`{columns[-1]}`")
        rows = rows.withColumn(columns[-1], F.when(last != "\r", F.regexp_replace(last, "\r$", "")))
        rows = rows.where(~reduce(Column.__and__, [F.col(f"`{c}`").eqNullSafe(F.lit(c)) for c in columns]))
        drop = rows if drop is None else drop.unionByName(rows, allowMissingColumns=True)
    return drop


def csv_deliveries(spark: SparkSession, path: str, table: str, landed_at=None) -> DataFrame:
    """A CSV drop as a delivery batch of ``table``, stamped with ``landed_at`` (default: now).

    Only the columns present in the header are supplied; unknown header
    columns are rejected when the batch is landed.
    """
    rows = read_csv_drop(spark, path)
    if rows is None:
        return spark.createDataFrame([], spec(table).text_schema().add(LANDED_AT, T.TimestampType()))
    stamp = F.lit(landed_at).cast("timestamp") if landed_at is not None else F.current_timestamp()
    if LANDED_AT in rows.columns:
        return rows.withColumn(LANDED_AT, F.col(LANDED_AT).cast("timestamp"))
    return rows.withColumn(LANDED_AT, stamp)


def write_csv_table(df: DataFrame, path: str, banner: str = BANNER, compression: str = "none") -> int:
    """Write ``df`` as CSV part files, each with the banner line and a header row; returns the rows, counted on the way.

    Values are rendered by Spark's CSV writer (quoted where needed, booleans as
    ``true``/``false``, dates ISO).  Each task writes its own part file, so the
    export is as parallel as the table.  ``compression`` is a codec of Spark's text
    writer, such as ``gzip``; the reader goes by the files' endings.
    """
    options = {
        "nullValue": "",
        "dateFormat": "yyyy-MM-dd",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    top = [F.lit(banner), F.lit(",".join(df.columns))]
    line = F.to_csv(F.struct(*[F.col(c) for c in df.columns]), options)
    # Within a task the lower 33 bits of the row number count from 0.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    seen = Observation()
    numbered = df.select(line.alias("line"), first.alias("first")).observe(seen, F.count(F.lit(1)).alias("rows"))
    framed = numbered.select(F.explode(F.when(F.col("first"), F.array(*top, "line")).otherwise(F.array("line"))).alias("value"))
    framed.write.mode("overwrite").text(path, compression=compression)
    spark = df.sparkSession
    if spark.read.text(path).isEmpty():
        # An empty table is exported as the banner and header alone.
        spark.createDataFrame([(banner,), (",".join(df.columns),)], "value string").coalesce(1).write.mode(
            "overwrite"
        ).text(path, compression=compression)
        return 0
    return seen.get["rows"]
