"""Shards of near-equal bytes by a k-d tree over document metadata.

The tree splits the documents again and again along the metadata dimension in which they spread widest,
at the weighted median of their bytes, until each leaf holds its share. Documents of one shard so resemble
each other in length, language and source. Only histograms with a fixed number of bins reach the driver.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplymart.llm.storage import stored, table

SHARDS = 40
#: Bytes that a document takes up besides its text.
OVERHEAD_BYTES = 16
_LEVEL_BITS, _TIE_BITS, _BIN_BITS = 20, 32, 9
_ROWS_A_BLOCK = 2_000


class Node(NamedTuple):
    """A part of the tree: a leaf is a shard number, a split sends values up to `cut` to `low`."""

    first_shard: int
    shards: int
    dimension: int = -1
    cut: int = 0
    low: Node | None = None
    high: Node | None = None


def _coordinates(dimensions: dict[str, Column]) -> list[Column]:
    """Each dimension as a whole number: its value in 2**20 steps, then a hash that parts equal values."""
    tie = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(1 << _TIE_BITS))
    steps = (1 << _LEVEL_BITS) - 1
    return [
        (F.floor(F.least(F.greatest(F.coalesce(share, F.lit(0.0)), F.lit(0.0)), F.lit(1.0)) * steps) * (1 << _TIE_BITS) + tie)
        .cast("long").alias(f"d{k}")
        for k, share in enumerate(dimensions.values())
    ]


def _leaf(node: Node) -> Column:
    """First shard of the part of the tree that a row falls into."""
    if node.low is None:
        return F.lit(node.first_shard)
    return F.when(F.col(f"d{node.dimension}") <= node.cut, _leaf(node.low)).otherwise(_leaf(node.high))


def _by_leaf(values: dict[int, int]) -> Column:
    return F.create_map(*(F.lit(x) for pair in values.items() for x in pair))[F.col("leaf")]


def _open(node: Node) -> list[Node]:
    """Leaves that still hold several shards."""
    return [*_open(node.low), *_open(node.high)] if node.low else [node] * (node.shards > 1)


def _grow(node: Node, splits: dict[int, tuple[int, int]]) -> Node:
    if node.low:
        return node._replace(low=_grow(node.low, splits), high=_grow(node.high, splits))
    if node.first_shard not in splits or node.shards < 2:
        return node
    dimension, cut = splits[node.first_shard]
    half = node.shards // 2
    low, high = Node(node.first_shard, half), Node(node.first_shard + half, node.shards - half)
    return node._replace(dimension=dimension, cut=cut, low=low, high=high)


def _weighted_cuts(rows: DataFrame, leaves: dict[int, tuple[int, int, int, float]], dimensions: int) -> dict[int, int]:
    """The coordinate up to which each leaf holds the wanted bytes.

    `leaves` gives dimension, lowest and highest coordinate, and wanted bytes. Each pass counts the bytes
    in up to 512 bins of equal width and goes on within the bin that the cut falls into, down to a single
    coordinate, which goes to the side that it fits better.
    """
    cuts: dict[int, int] = {}
    while leaves:
        of = lambda k: _by_leaf({leaf: x[k] for leaf, x in leaves.items()})
        width = {leaf: ((high - low) >> _BIN_BITS) + 1 for leaf, (_, low, high, _) in leaves.items()}
        at = F.element_at(F.array(*(F.col(f"d{k}") for k in range(dimensions))), of(0) + 1)
        inside = rows.where(F.col("leaf").isin(*leaves)).select("leaf", "size", at.alias("at"))
        inside = inside.where(F.col("at").between(of(1), of(2)))
        number = F.floor((F.col("at") - of(1)) / _by_leaf(width)).cast("long")
        bins: dict[int, list[tuple[int, int]]] = {}
        for row in inside.groupBy("leaf", number.alias("bin")).agg(F.sum("size").alias("size")).collect():
            bins.setdefault(row.leaf, []).append((row.bin, row["size"]))
        further = {}
        for leaf, (dimension, low, high, want) in leaves.items():
            for number, size in sorted(bins[leaf]):
                if size >= want:
                    break
                want -= size
            begin = low + number * width[leaf]
            if width[leaf] > 1:
                further[leaf] = dimension, begin, min(high, begin + width[leaf] - 1), want
            else:
                cuts[leaf] = begin if 2 * want >= size else begin - 1
        leaves = further
    return cuts


def shard_tree(rows: DataFrame, dimensions: int, shards: int) -> Node:
    """Split until every leaf is one shard. `rows` has `size` and the coordinates `d0`, `d1` and so on."""
    tree = Node(0, shards)
    while parts := _open(tree):
        placed = rows.withColumn("leaf", _leaf(tree))
        ends = [f(f"d{k}").alias(f"{n}{k}") for k in range(dimensions) for n, f in (("low", F.min), ("high", F.max))]
        found = {r.leaf: r for r in placed.groupBy("leaf").agg(F.sum("size").alias("size"), *ends).collect()}
        wanted = {}
        for part in parts:
            if row := found.get(part.first_shard):
                width = [(row[f"high{k}"] >> _TIE_BITS) - (row[f"low{k}"] >> _TIE_BITS) for k in range(dimensions)]
                widest = width.index(max(width))
                share = row["size"] * (part.shards // 2) / part.shards
                wanted[part.first_shard] = widest, row[f"low{widest}"], row[f"high{widest}"], share
        cuts = _weighted_cuts(placed, wanted, dimensions)
        splits = {k: (w[0], cuts[k]) for k, w in wanted.items()}
        tree = _grow(tree, {p.first_shard: splits.get(p.first_shard, (0, 0)) for p in parts})
    return tree


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every document; the shards hold near-equal bytes.

    Returns `doc_id`, `size` (UTF-8 bytes of the text plus 16), `text_crc32`, `law` (`bytes`), `shard`,
    `slot` (gapless from 0 within a shard) and `grown_shard` (null: more shards mean new splits). The
    dimensions are length, language and source; a value that many documents share is cut by a hash of id
    and text, so copies of one text may part. Nulls count as the lowest value. Exact repeats of a row
    stay in one shard.
    """
    hashed = lambda c: F.crc32(F.coalesce(F.col(c).cast("string"), F.lit("")).cast("binary")) / F.lit(2.0**32)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + OVERHEAD_BYTES
    dimensions = {"length": F.log2("size") / 40, "language": hashed("lang"), "source": hashed("source")}
    facts = docs.select(
        "doc_id", "lang", "source", size.alias("size"), F.xxhash64("text").alias("text_hash"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    rows = stored(facts.select("doc_id", "size", "text_crc32", *_coordinates(dimensions)), "shard-rows")
    tree = shard_tree(rows, len(dimensions), shards)
    placed = rows.select("doc_id", "size", "text_crc32", "d0", _leaf(tree).alias("shard"))
    # Slots: each shard is dealt into blocks of bounded size, numbered within and then put in a row.
    sizes = {r.shard: -(-r["count"] // _ROWS_A_BLOCK) for r in placed.groupBy("shard").count().collect()}
    blocks = F.create_map(*(F.lit(x) for pair in (sizes or {0: 1}).items() for x in pair))[F.col("shard")]
    placed = placed.withColumn("block", F.pmod(F.xxhash64("doc_id", "d0"), blocks))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "block").agg(F.count("*").alias("n"))
    starts = starts.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "d0")) - 1
    return (
        placed.withColumn("within", within).join(starts, ["shard", "block"])
        .select(
            "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
            (F.col("start") + F.col("within")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shards of the `documents` table."""
    return assign_shards(table(spark, sf_dir, "documents"))
