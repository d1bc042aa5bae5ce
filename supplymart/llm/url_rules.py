"""Allow or block URLs by a list of hosts and paths that may be very long.

Each entry of the list covers its host with all subdomains, and all paths that begin with its path. A URL is
therefore looked up under every ending of its host and every length of path that the list holds. Nearly all
of these keys are unlisted: a blocked Bloom filter drops them before any row is made, and an exact hash join
removes its false positives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from supplymart.llm.storage import table

#: Verdict, host and path of each entry.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: The filter takes 16 bits an entry, in blocks of 256 bits, but never more than this many blocks (32 MB).
MAX_BLOCKS = 1 << 20
_PROBES = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A to Z only) and path of a URL; both empty for null and without `://`."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def _bits(block_hash: Column) -> list[Column]:
    """The bits of a block that a key sets, as eight places from 0 to 255 taken from its hash."""
    return [F.shiftrightunsigned(block_hash, 7 * k + 1).bitwiseAND(F.lit(255)).cast("int") for k in range(_PROBES)]


def bloom_filter(keys: DataFrame) -> np.ndarray:
    """Blocks of four 64-bit words for a column `key` of text; built by a partial aggregation."""
    blocks = min(MAX_BLOCKS, max(1, -(-keys.count() // 16)))
    spread = keys.select(F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block"), F.explode(F.array(*_bits(F.xxhash64("key", F.lit(1))))).alias("bit"))
    word = lambda k: F.bit_or(F.when(F.col("bit") / 64 >= k, F.when(F.col("bit") < 64 * k + 64, F.expr("shiftleft(1L, bit % 64)"))).otherwise(F.lit(0)))
    out = np.zeros((blocks, 4), np.int64)
    for row in spread.groupBy("block").agg(*(F.coalesce(word(k), F.lit(0)).alias(f"w{k}") for k in range(4))).toLocalIterator():
        out[row.block] = row[1:]
    return out


def _maybe_listed(words: np.ndarray):
    """A column function: which of the keys' hash pairs the filter lets pass."""

    @arrow_udf("array<int>")
    def passing(first: pa.Array, second: pa.Array) -> pa.Array:
        block = np.mod(first.flatten().to_numpy(), len(words))
        hashes = second.flatten().to_numpy().view(np.uint64)
        hit = np.ones(len(block), bool)
        for k in range(_PROBES):
            bit = (hashes >> np.uint64(7 * k + 1) & np.uint64(255)).astype(np.int64)
            hit &= words[block, bit >> 6] >> (bit & 63) & 1 == 1
        sizes = first.value_lengths().to_numpy()
        ends = np.cumsum(sizes)
        place = np.arange(len(block)) - np.repeat(ends - sizes, sizes)
        kept = np.append(0, np.cumsum(hit))[np.append(0, ends)].astype(np.int32)
        return pa.ListArray.from_arrays(kept, pa.array(place[hit].astype(np.int32)))

    return passing


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """The rule that fits each URL, and its verdict.

    `rules` has `verdict`, `host` and `path`; the longest fitting rule wins, and of equal ones the verdict
    `allow`. Returns the id, `host`, `path`, `rule` (host and path; null without one) and `verdict`. A URL
    that no entry lists is allowed. Rows stay one to one, and null or malformed URLs match no rule.
    """
    listed = rules.where("host <> ''").groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    listed = listed.select(F.concat("host", F.lit(" "), "path").alias("key"), F.concat("host", "path").alias("rule"), "verdict")
    lengths = [r[0] for r in rules.select(F.char_length("path")).distinct().orderBy(F.char_length("path")).collect()]
    host, path = host_and_path(F.col(url_column))
    rows = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))

    labels = F.split("host", r"\.")
    endings = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), ".")
    )
    starts = F.array(*(F.when(F.char_length("path") >= n, F.substring("path", 1, n)) for n in lengths or [0]))
    keys = F.flatten(F.transform(endings, lambda h: F.transform(F.array_compact(starts), lambda p: F.concat(h, F.lit(" "), p))))
    found = rows.where("host <> ''").select("host", "path").distinct().withColumn("keys", keys)
    passing = _maybe_listed(bloom_filter(listed.select("key")))
    hashes = F.transform("keys", lambda k: F.xxhash64(k)), F.transform("keys", lambda k: F.xxhash64(k, F.lit(1)))
    possible = found.select("host", "path", "keys", F.explode(passing(*hashes)).alias("at"))
    fitting = possible.select("host", "path", F.col("keys")[F.col("at")].alias("key")).join(listed, "key")
    rank = F.struct(F.char_length("rule"), F.col("verdict") == "allow", "rule")
    best = fitting.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), rank).alias("best"))
    return rows.join(best, ["host", "path"], "left").select(
        id_column, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict")
    )


def judge_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on the URL of every row of the `pages` table, by `RULES`."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge_urls(table(spark, sf_dir, "pages"), rules)
