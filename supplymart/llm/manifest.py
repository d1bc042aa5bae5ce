"""A Merkle manifest of a corpus: one digest that stands for every document, and a proof for each.

Documents are the leaves of one tree a source, 16 to a node; the trees' roots are the leaves of a last tree.
The trees are built in aligned blocks of three levels, so that a task holds at most 4,096 nodes, and only the
top of each block goes on to the next levels. A block is a persistent tree: an altered leaf gives a new
version that copies the leaf's ancestors and shares every other node. What lies above a block comes to it as
the siblings along its path, so a version goes on up to its own root wherever the block is.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplymart.llm.storage import stored, table

FANOUT = 16
BLOCK_LEVELS = 3
BLOCK = FANOUT**BLOCK_LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_ALL = ""  # the tree over the sources' trees
_ABOVE = "array<struct<left: string, right: string>>"


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class Block:
    """Successive nodes of a tree and the levels above them, as far as the block reaches."""

    def __init__(self, nodes: list[str], levels: int):
        self.levels = [nodes]
        for _ in range(levels):
            below = self.levels[-1]
            self.levels.append([_digest("".join(below[k : k + FANOUT])) for k in range(0, len(below), FANOUT)])

    def siblings(self, at: int) -> list[tuple[str, str]]:
        """For each level, the digests left and right of the path from a node to the top."""
        out = []
        for nodes in self.levels[:-1]:
            first = at - at % FANOUT
            out.append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + FANOUT])))
            at //= FANOUT
        return out


def version_root(digest: str, siblings: list[tuple[str, str]]) -> str:
    """The root of the version in which the node with these siblings has another digest.

    Only the node's ancestors are made anew; all their other children are those of the first version.
    """
    for left, right in siblings:
        digest = _digest(left + digest + right)
    return digest


def leaf_digest(changed_text: Column | None = None) -> Column:
    """The digest of a document row; null fields differ from every text."""
    values = {c: F.col(c).cast("string") for c in FIELDS} | ({} if changed_text is None else {"text": changed_text})
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values.values()]
    return F.sha2(F.concat(*parts), 256)


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """The leaves with `at`, their place in their `tree`, and `size`, the number of leaves there.

    The rows are sorted by ranges, so that a large tree is spread over many tasks, and counted by task. The
    first column of `order` is enough for the ranges.
    """
    ordered = leaves.repartitionByRange("tree", order[0]).sortWithinPartitions("tree", *order)
    ordered = stored(ordered.withColumn("row", F.monotonically_increasing_id()), "ordered")
    task = F.shiftright("row", 33).alias("task")
    runs = ordered.groupBy("tree", task).agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("task")) - F.col("rows")
    runs = runs.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    numbered = ordered.withColumn("task", task).join(runs, ["tree", "task"])
    return numbered.withColumn("at", F.col("row") + F.col("shift")).drop("row", "task", "shift")


def _levels(size: int) -> int:
    """How many levels a block has in a tree of `size` nodes: as many as it takes to get to one node, three at most."""
    levels = 0
    while size > 1 and levels < BLOCK_LEVELS:
        size, levels = -(-size // FANOUT), levels + 1
    return levels


def _block_of(rows: pa.Table) -> tuple[pa.Table, Block]:
    rows = rows.sort_by("at")
    return rows, Block(rows["digest"].to_pylist(), _levels(rows["size"][0].as_py()))


def _top(rows: pa.Table) -> pa.Table:
    _, block = _block_of(rows)
    size = -(-rows["size"][0].as_py() // BLOCK)
    columns = [rows["tree"][:1], pa.array([rows["block"][0].as_py()]), pa.array([size]), pa.array(block.levels[-1])]
    return pa.table(columns, ["tree", "at", "size", "digest"])


def _by_block(nodes: DataFrame):
    return nodes.withColumn("block", F.floor(F.col("at") / BLOCK)).groupBy("tree", "block")


def _tops(nodes: DataFrame) -> DataFrame:
    """The top of each block, as nodes of the next levels."""
    found = _by_block(nodes.select("tree", "at", "size", "digest"))
    return stored(found.applyInArrow(_top, "tree string, at long, size long, digest string"), "tops")


def _path(rows: pa.Table, above: pa.Table) -> pa.Table:
    rows, block = _block_of(rows)
    higher = [(s["left"], s["right"]) for s in above["above"][0].as_py()]
    found = [[{"left": a, "right": b} for a, b in (*block.siblings(k), *higher)] for k in range(len(rows))]
    kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    return pa.table([rows["tree"], rows["at"], pa.array(found, kind)], ["tree", "block", "above"])


def _paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The siblings above each node of the lowest level, from those above the roots: `tree`, `block`, `above`."""
    for nodes in reversed(levels):
        nodes = _by_block(nodes.select("tree", "at", "size", "digest"))
        above = nodes.cogroup(above.groupBy("tree", "block")).applyInArrow(_path, f"tree string, block long, above {_ABOVE}")
        above = stored(above, "paths")
    return above


def _upper_levels(nodes: DataFrame) -> list[DataFrame]:
    """The tops of blocks, level by level, until every tree has a single node: its root."""
    levels = [_tops(nodes)]
    while not levels[-1].where("size > 1").isEmpty():
        levels.append(_tops(levels[-1]))
    return levels


def _proofs(rows: pa.Table, above: pa.Table) -> pa.Table:
    """Proof and version root for each leaf of a block."""
    rows, block = _block_of(rows)
    higher = [(s["left"], s["right"]) for s in above["above"][0].as_py()]
    end = "".join(a + b for a, b in higher)
    proofs, roots = [], []
    for k, digest in enumerate(rows["checked"].to_pylist()):
        own = block.siblings(k)
        proofs.append("".join([a + b for a, b in own]) + end)
        roots.append(version_root(digest, [*own, *higher]))
    subroots = pa.array(above["subroot"].to_pylist() * len(rows), pa.string())
    columns = [rows["doc_id"], rows["digest"], subroots, pa.array(proofs, pa.string()), pa.array(roots, pa.string())]
    return pa.table(columns, ["doc_id", "leaf", "subroot", "proof", "folded_root"])


def document_proofs(docs: DataFrame, changed_text: Column | None = None) -> DataFrame:
    """Each document's place in the manifest, and whether the document as it is now still fits.

    The manifest covers `docs` as given. `changed_text` says what a text has become since; without it no text has
    changed. Returns `doc_id`, `leaf`, `subroot` (of the document's source), `root`, `proof` (the digests beside its
    path, from the leaf up and from left to right), `folded_root` (what the document as it is now makes of the
    proof) and `verified`.

    Null values have their own mark in a leaf. Documents without a source form a tree of their own. Repeated ids
    are ordered by their digests, and repeated rows are leaves of their own. An empty table gives an empty
    result. Only the columns in `FIELDS` count.
    """
    tree = F.coalesce(F.concat(F.lit("source "), F.col("source")), F.lit("none"))
    digests = leaf_digest().alias("digest"), leaf_digest(changed_text).alias("checked")
    leaves = docs.select(F.col("doc_id").cast("long").alias("doc_id"), tree.alias("tree"), *digests)
    leaves = stored(_numbered(stored(leaves, "leaves"), ["doc_id", "digest", "checked"]), "numbered")
    levels = _upper_levels(leaves)
    subroots = levels[-1].select(F.lit(_ALL).alias("tree"), F.col("tree").alias("own"), "digest")
    sources = stored(_numbered(subroots, ["own"]), "sources")
    upper = _upper_levels(sources)
    top = upper[-1].select("tree", F.lit(0).cast("long").alias("block"), F.array().cast(_ABOVE).alias("above"))
    above = _paths([sources, *upper[:-1]], top).select(F.col("block").alias("at"), "above")
    above = sources.join(above, "at").select(F.col("own").alias("tree"), F.lit(0).cast("long").alias("block"), "above")
    above = _paths(levels[:-1], above).join(sources.select(F.col("own").alias("tree"), F.col("digest").alias("subroot")), "tree")
    found = _by_block(leaves).cogroup(above.groupBy("tree", "block")).applyInArrow(
        _proofs, "doc_id long, leaf string, subroot string, proof string, folded_root string"
    )
    root = upper[-1].select("digest").first()  # a single digest
    root = F.lit(root and root.digest).cast("string")
    return found.select("doc_id", "leaf", "subroot", root.alias("root"), "proof", "folded_root", (F.col("folded_root") == root).alias("verified"))


def check_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Proofs for the `documents` table after a fifth of its texts, by checksum of the id, were put in lower case."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    text = F.when(altered, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    found = document_proofs(table(spark, sf_dir, "documents"), text)
    proof = F.sha2("proof", 256).alias("proof_sha256")
    return found.select("doc_id", "leaf", "subroot", "root", proof, "folded_root", "verified")
