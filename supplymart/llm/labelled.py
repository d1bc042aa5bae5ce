"""Labelled rows for fitting a text classifier, apart from those held out for measuring it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is kept from every fit: a fifth of all ids, by checksum. Null ids are held out."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int, unlabelled: int = 0) -> DataFrame:
    """A sample to fit on: `text` and `label` (0 or 1; null for unlabelled text).

    Takes `rows` labelled documents and `unlabelled` documents whose label is not looked at, or all if
    there are fewer. The choice goes by a hash of the id, so it is the same on every run. Held-out ids,
    null labels and ids with contradicting labels are left out. The chosen ids are the only broadcast.
    """
    fit = ~held_out()
    known = labels.where(fit).groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("most"))
    known = known.where("label = most and label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    if unlabelled:
        free = docs.where(fit).select("doc_id", F.lit(None).cast("int").alias("label"))
        chosen = chosen.unionByName(free.orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(unlabelled))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label")
