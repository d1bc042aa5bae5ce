"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplymart.session import new_run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a result to the folder in `spark.checkpoint.dir` and read it back.

    Later steps then start from files that every executor can read, so a lost executor costs its
    running tasks and nothing before them, and a result that is used twice is computed once.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
