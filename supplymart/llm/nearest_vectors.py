"""Exact search for the vectors with the largest inner product, by a pivot-distance index.

One more component brings all indexed vectors to the same length; a larger inner product with a query then
means a smaller distance from it. Every vector is keyed by its nearest pivot and its distance from that
pivot, and the vectors of a pivot are cut into annuli by distance. By the triangle inequality no vector of
an annulus can be nearer to a query than the annulus is. So a query goes through the annuli in the order of
that bound, and ends once the next one cannot hold a better vector than those it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplymart.llm.storage import stored, table

PIVOTS = 64
#: Bounds on what every task holds of the index: annuli, and the vectors or queries of a block.
MAX_ANNULI = 4096
BLOCK_ROWS = 1024
#: Annuli that a query has gone through after each round; the last round takes all that may still matter.
ROUNDS = (1, 8, None)


def whole_components(embedding: str) -> Column:
    """Components as floor(256 * x); null if the vector is null or has a null or non-finite component."""
    x = F.col(embedding)
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(sound, F.transform(x, lambda v: F.floor(v.cast("double") * 256).cast("long")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, width)


class PivotIndex(NamedTuple):
    """What every task needs to find its way: pivots, the common length, and the annuli's bounds."""

    pivots: np.ndarray
    length: float
    pivot: np.ndarray = np.zeros(0, np.int64)
    low: np.ndarray = np.zeros(0)
    high: np.ndarray = np.zeros(0)

    def distances(self, vectors: np.ndarray, indexed: bool) -> np.ndarray:
        """Distance of each vector from each pivot, with the component that evens out the lengths."""
        vectors = vectors.astype(float)
        own = np.sum(vectors**2, axis=1)
        more = lambda squares: np.sqrt(np.maximum(0, self.length**2 - squares))
        pivots = self.pivots.astype(float)
        squares = own[:, None] + np.sum(pivots**2, axis=1) - 2 * vectors @ pivots.T
        extra = more(np.sum(pivots**2, axis=1)) - (more(own)[:, None] if indexed else 0)
        return np.sqrt(np.maximum(0, squares + extra**2))

    def best_scores(self, queries: np.ndarray) -> np.ndarray:
        """The largest inner product that each annulus can hold for each query."""
        at = self.distances(queries, False)[:, self.pivot]
        gap = np.maximum(0, np.maximum(at - self.high, self.low - at)) * (1 - 1e-9)
        squares = np.sum(queries.astype(float) ** 2, axis=1)[:, None]
        return (squares + self.length**2 - gap**2) / 2 + 1e-6 * (1 + self.length**2)


def _nearest_pivots(batches: Iterator[pa.RecordBatch], index: PivotIndex) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        far = index.distances(_matrix(batch["v"], index.pivots.shape[1]), True)
        pivot = far.argmin(axis=1) if len(batch) else np.zeros(0, np.int64)
        columns = [batch["id"], batch["v"], pa.array(pivot.astype(np.int32)), pa.array(far[np.arange(len(batch)), pivot])]
        yield pa.RecordBatch.from_arrays(columns, ["id", "v", "pivot", "distance"])


def _next_annuli(batches: Iterator[pa.RecordBatch], index: PivotIndex, skip: int, to: int | None):
    """For each query the annuli from place `skip` to `to` of its order that may improve on `least`."""
    for batch in batches:
        best = index.best_scores(_matrix(batch["v"], index.pivots.shape[1]))
        order = np.argsort(-best, axis=1, kind="stable")[:, skip:to]
        useful = np.take_along_axis(best, order, axis=1) >= batch["least"].to_numpy(zero_copy_only=False)[:, None]
        row, place = np.nonzero(useful)
        annuli = pa.array(order[row, place].astype(np.int32))
        yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(row)), batch["v"].take(pa.array(row)), annuli], ["query_id", "q", "annulus"])


def _block_scores(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The best `k` of a block of vectors for each of a block of queries."""
    for batch in batches:
        for row in range(len(batch)):
            queries, ids = batch["queries"][row].values, batch["ids"][row].values.to_numpy()
            q_ids, width = queries.field(0).to_numpy(), len(queries.field(1)[0])
            q, v = _matrix(queries.field(1), width), _matrix(batch["vectors"][row].values, width)
            exact = np.abs(q).max() * float(np.abs(v).max()) * width < 2**53
            scores = (q.astype(float) @ v.T.astype(float)).astype(np.int64) if exact else q @ v.T
            scores = np.where(q_ids[:, None] == ids, np.iinfo(np.int64).min, scores)
            order = np.lexsort((np.broadcast_to(ids, scores.shape), -scores.astype(float) if exact else ~scores))[:, :k]
            found = np.take_along_axis(scores, order, axis=1)
            at, place = np.nonzero(found > np.iinfo(np.int64).min)
            columns = [q_ids[at], ids[order[at, place]], found[at, place]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def _blocks(rows: DataFrame, key: str, item: Column, order: str, name: str) -> DataFrame:
    """Rows gathered into lists of at most `BLOCK_ROWS` or so, however many share a key."""
    salts = stored(rows, name)
    parts = max(1, -(-salts.count() // BLOCK_ROWS))
    counts = {r[0]: -(-r[1] // BLOCK_ROWS) for r in salts.groupBy(key).count().collect()} if parts > 1 else {}
    split = F.create_map(*(F.lit(x) for pair in counts.items() for x in pair))[F.col(key)] if counts else F.lit(1)
    return salts.groupBy(key, F.pmod(F.xxhash64(order), split).alias("block")).agg(F.collect_list(item).alias("items"))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The `k` vectors with the largest inner product for each query: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs have `id` (long) and `v` (array of whole numbers); rows with a null in either, and vectors
    of another length than most, take no part. A query is not its own candidate. Equal scores are ranked
    by the smaller id. Repeated rows count once. A query without candidates has no rows.
    """
    spark = vectors.sparkSession
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sound = vectors.where("id is not null and v is not null").distinct().withColumn("width", F.size("v"))
    common = sound.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    if common is None or common.width == 0:
        return empty
    sound = stored(sound.where(F.col("width") == common.width).select("id", "v"), "vectors")
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest = sound.agg(F.max(F.sqrt(square))).first()[0]
    chosen = sound.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    index = PivotIndex(np.array([r.v for r in chosen], np.int64), float(longest))

    keyed = stored(
        sound.mapInArrow(partial(_nearest_pivots, index=index), "id long, v array<long>, pivot int, distance double"),
        "keyed-vectors",
    )
    # Annuli of a pivot: equal counts by distance, from quantiles that bound their number.
    total, pivots = keyed.count(), keyed.groupBy("pivot").count()
    size = max(BLOCK_ROWS, -(-total * 2 // MAX_ANNULI))
    cuts = {}
    for row in pivots.collect():
        cuts.setdefault(-(-row["count"] // size), []).append(row.pivot)
    edges: dict[int, list[float]] = {}
    for parts, members in cuts.items():
        shares = F.array(*(F.lit(x / parts) for x in range(1, parts))) if parts > 1 else None
        found = keyed.where(F.col("pivot").isin(members)).groupBy("pivot")
        edges |= (
            {r.pivot: sorted(set(r.at)) for r in found.agg(F.percentile_approx("distance", shares, 10_000).alias("at")).collect()}
            if parts > 1 else {p: [] for p in members}
        )
    first = dict(zip(sorted(edges), np.cumsum([0] + [len(edges[p]) + 1 for p in sorted(edges)]).tolist(), strict=False))
    number = F.lit(0)
    for pivot, at in edges.items():
        within = F.size(F.filter(F.array(*map(F.lit, at)), lambda e: e < F.col("distance"))) if at else F.lit(0)
        number = F.when(F.col("pivot") == pivot, within + first[pivot]).otherwise(number)
    placed = stored(keyed.withColumn("annulus", number), "annuli")
    bounds = placed.groupBy("annulus").agg(F.first("pivot").alias("pivot"), F.min("distance").alias("low"), F.max("distance").alias("high"))
    count = sum(len(e) + 1 for e in edges.values())
    pivot, low, high = np.zeros(count, np.int64), np.full(count, np.inf), np.full(count, np.inf)
    for row in bounds.collect():
        pivot[row.annulus], low[row.annulus], high[row.annulus] = row.pivot, row.low, row.high
    index = index._replace(pivot=pivot, low=low, high=high)

    members = _blocks(placed.select("annulus", "id", "v"), "annulus", F.struct("id", "v"), "id", "annulus-members")
    members = stored(members.select("annulus", "items.id", F.col("items.v").alias("v")), "annulus-blocks")
    asked = queries.where("id is not null and v is not null").distinct().where(F.size("v") == common.width)
    asked = stored(asked.select("id", "v"), "queries")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best, done = None, 0
    for reach in ROUNDS:
        least = F.lit(float("-inf")).alias("least")
        waiting = asked.select("id", "v", least)
        if best is not None:
            kth = best.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("least"))
            waiting = asked.join(kth, "id", "left").select("id", "v", F.coalesce("least", F.lit(float("-inf"))).alias("least"))
        wanted = waiting.mapInArrow(
            partial(_next_annuli, index=index, skip=done, to=reach), "query_id long, q array<long>, annulus int"
        )
        groups = _blocks(wanted, "annulus", F.struct("query_id", "q"), "query_id", "asked-annuli")
        pairs = members.join(groups, "annulus").select(F.col("id").alias("ids"), F.col("v").alias("vectors"), F.col("items").alias("queries"))
        scores = pairs.mapInArrow(partial(_block_scores, k=k), "query_id long, vec_id long, score long")
        if best is not None:
            scores = scores.unionByName(best.select("query_id", "vec_id", "score"))
        best = stored(scores.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k), "best")
        done = reach
    return best.select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches in the `embeddings` table for every fiftieth of its vectors."""
    vectors = table(spark, sf_dir, "embeddings").select(F.col("vec_id").alias("id"), whole_components("embedding").alias("v"))
    return top_inner_products(vectors, vectors.where("id % 50 = 0"))
