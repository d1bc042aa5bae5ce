"""A corpus made ready for training: filtered, deduplicated, cleaned and encoded.

Each stage takes the documents that its predecessor kept and returns those that go on. Between stages the
documents are written out, so a stage can be repeated or looked at by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart.llm.byte_pairs import encode_round_trip
from supplymart.llm.decontamination import drop_contaminated
from supplymart.llm.near_duplicates import drop_near_duplicates
from supplymart.llm.secrets import mask_secrets
from supplymart.llm.storage import stored, table
from supplymart.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier learnt from the `labels` table predicts to be toxic."""
    return drop_toxic(docs, table(spark, sf_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the `benchmark` table."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts, and count the characters anew."""
    return mask_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as `token_ids` and decode them again; the digests prove the round trip."""
    return encode_round_trip(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("secrets", without_secrets),
    ("byte-pair encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table, each written to the session's shared folder and read again."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
