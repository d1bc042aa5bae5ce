"""Near-duplicate documents by Order MinHash and alignment.

A text becomes the sequence of its five-word shingles, each labelled with its occurrence number, so
that a repeated shingle counts as often as it stands there. One sketch takes the smallest labelled
shingles under a random order and keeps them *in text order*: two texts agree on it if they share the
same passages in the same order, which follows their edit similarity. Texts that agree on any of
several sketches are compared by alignment of their whole shingle sequences. Within a group that shares a
sketch every text is compared with the group's most central one, so the work grows with the group and not
with its square.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplymart.llm.components import connected_components
from supplymart.llm.storage import stored, table
from supplymart.llm.words import chunks, mix, shingle_hashes, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: With 32 sketches of 5 shingles, texts of similarity 0.8 agree on at least one with probability
#: 1 - (1 - 0.8**5)**32 = 0.999997.
SKETCHES = 32
SKETCH_SHINGLES = 5
_MULTIPLIERS = mix(np.arange(1, 4097, dtype=np.uint64)) | np.uint64(1)


def labelled_shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Shingle hashes in text order; each further occurrence of a shingle gets a hash of its own."""
    shingles = shingle_hashes(words, size)
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    new = np.ones(len(ranked), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    if new.all():
        return shingles
    place = np.arange(len(ranked))
    occurrence = np.empty(len(ranked), np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return mix(shingles + occurrence * np.uint64(0x9E3779B97F4A7C15))


def _in_order(chosen: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """One hash for each row of shingles, which depends on their order and on the row's seed."""
    for k in range(chosen.shape[1]):
        seeds = mix(seeds * np.uint64(31) + chosen[:, k])
    return seeds


def order_minhash(shingles: np.ndarray, sketches: int = SKETCHES, length: int = SKETCH_SHINGLES) -> np.ndarray:
    """One hash for each sketch: of its `length` smallest labelled shingles, in text order.

    A text that is hardly longer than a sketch has little to choose from. So that it can agree with a text
    of one shingle less, some of its sketches leave out one shingle each, every shingle in turn.
    """
    bits = np.uint64(len(shingles).bit_length())
    places = (np.uint64(1) << bits) - np.uint64(1)
    out = np.arange(sketches, dtype=np.uint64)
    taken = min(length, len(shingles))
    step = max(1, (1 << 21) // len(shingles))
    for at in range(0, sketches, step):
        values = shingles * _MULTIPLIERS[at : min(at + step, sketches), None]
        values ^= values >> np.uint64(29)
        values *= np.uint64(0xBF58476D1CE4E5B9)
        # The low bits carry the place, so the smallest values name their shingles.
        values = values & ~places | np.arange(len(shingles), dtype=np.uint64)
        chosen = np.partition(values, taken - 1, axis=1)[:, :taken] & places
        chosen.sort(axis=1)
        out[at : at + step] = _in_order(shingles[chosen.astype(np.int64)], out[at : at + step])
    if len(shingles) in (length, length + 1):
        without_one = np.array([np.delete(shingles, k) for k in range(len(shingles))])
        # The two lengths use sketches at different ends, where the shorter text has all its shingles.
        at = 0 if len(shingles) > length else sketches - length
        slots = np.arange(at, at + len(shingles))
        out[slots] = _in_order(without_one, slots.astype(np.uint64))
    return out


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shared part of two labelled shingle sequences, in order: aligned / (all - aligned).

    Labels make every shingle unique within its text, so the best alignment is the longest rising
    run of places in `b` over the shared shingles in the order of `a`. Pairs of places further apart
    than texts of similarity `least` can shift lie outside the band and are left out. A value below
    `least` is an upper bound.
    """
    total = len(a) + len(b)
    if not total:
        return 1.0
    needed = least * total / (1 + least)
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if len(at_a) < needed:
        return len(at_a) / (total - len(at_a))
    near = np.abs(at_a - at_b) <= total - 2 * needed + 1
    places = at_b[near][np.argsort(at_a[near])]
    if np.all(places[1:] > places[:-1]):
        aligned = len(places)
    else:
        tails: list[int] = []
        for place in places.tolist():
            k = bisect_left(tails, place)
            tails[k : k + 1] = [place]
        aligned = len(tails)
    return aligned / (total - aligned)


def _sequences(texts: pa.Array) -> Iterator[np.ndarray]:
    words, bounds = word_hashes(pc.utf8_lower(texts))
    for k in range(len(texts)):
        yield labelled_shingles(words[bounds[k] : bounds[k + 1]])


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        found = [(k, len(s), order_minhash(s)) for k, s in enumerate(_sequences(batch["text"])) if len(s)]
        keys = np.concatenate([x[2] for x in found]) if found else np.zeros(0, np.uint64)
        yield pa.RecordBatch.from_arrays(
            [
                batch["node"].take(pa.array([x[0] for x in found], pa.int64())),
                pa.array([x[1] for x in found], pa.int32()),
                pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * SKETCHES, keys.view(np.int64)),
            ],
            ["node", "size", "keys"],
        )


def _alike_batches(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for batch in chunks(chunks(batches, "text_a"), "text_b"):
        pairs = zip(_sequences(batch["text_a"]), _sequences(batch["text_b"]), strict=True)
        alike = pa.array([aligned_similarity(a, b, least) >= least for a, b in pairs], pa.bool_())
        yield batch.select(["a", "b"]).filter(alike)


def text_node(text: str) -> Column:
    """A 64-bit number that stands for a text; equal texts share it, and null has none."""
    return F.when(F.col(text).isNotNull(), F.xxhash64(text))


def _shared(rows: DataFrame) -> DataFrame:
    """The rows whose `key` occurs more than once, with `others`: how many further rows have it."""
    counts = rows.groupBy("key").agg((F.count("*") - 1).alias("others"))
    return rows.join(stored(counts.where("others > 0"), "shared-keys"), "key")


def _with_leads(members: DataFrame) -> DataFrame:
    """Pairs to compare: each text with the most central text of its group, unless they are joined already.

    A text is the more central the more often others share its sketches. In a group of edited copies that is
    the text which the most copies are similar to, mostly the one they were made from.
    """
    lead = F.max(F.struct("central", "node", "size", "component")).alias("lead")
    leads = stored(members.groupBy("key").agg(lead), "leads")
    a, b = F.col("size"), F.col("lead.size")
    return (
        members.join(leads, "key")
        .where(F.col("component") != F.col("lead.component"))
        .where(F.least(a, b) >= SIMILARITY * F.greatest(a, b))
        .select(F.least("node", "lead.node").alias("a"), F.greatest("node", "lead.node").alias("b"))
        .distinct()
    )


def _still_apart(members: DataFrame, sketches: DataFrame, turn: int) -> DataFrame:
    """The texts of groups that span several components, in new groups that share two sketches at once."""
    spread = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    apart = members.join(stored(spread.where("low < high").select("key"), "open-keys"), "key")
    texts = apart.select("node", "size", "central", "component").distinct().join(sketches.select("node", "keys"), "node")
    both = F.transform("keys", lambda key, at: F.xxhash64(at, key, F.col("keys")[F.pmod(at + 1 + turn, F.lit(SKETCHES))]))
    return _shared(texts.select("node", "size", "central", "component", F.explode(both).alias("key"))).drop("others")


def _alike(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs whose texts have a similarity of `least` or more."""
    return (
        pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
        .mapInArrow(partial(_alike_batches, least=least), "a long, b long")
    )


def similar_texts(texts: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Component of each text linked to another: `node` and `component`, from columns `node` and `text`.

    Different texts of similarity `least` or more are linked. After the first pass only those groups are
    looked at that still span several components. Their texts are grouped anew by pairs of sketches, which
    gives closer groups with leads of their own, until a pass finds no link or every pairing has been used.
    """
    texts = texts.where("text is not null")
    sketches = texts.mapInArrow(_sketch_batches, "node long, size int, keys array<long>").dropDuplicates(["node"])
    sketches = stored(sketches, "sketches")
    shared = stored(_shared(sketches.select("node", "size", F.posexplode("keys").alias("pos", "key"))), "shared")
    central = shared.groupBy("node").agg(F.sum("others").alias("central"))
    members = stored(shared.drop("others").join(central, "node"), "members")
    # One row for each text before the join: copies of a text may be a large share of all rows.
    compared = texts.dropDuplicates(["node"]).join(central.select("node"), "node", "left_semi")
    compared = stored(compared, "compared-texts")
    found = stored(_alike(_with_leads(members.withColumn("component", F.col("node"))), compared, least), "alike")
    groups = connected_components(found)
    for turn in range(SKETCHES - 1):
        placed = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        closer = stored(_still_apart(stored(placed, "placed"), sketches, turn), "closer-groups")
        found = stored(_alike(_with_leads(closer), compared, least), "alike")
        if found.isEmpty():
            break
        groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(found))
    return groups


def _text_groups(docs: DataFrame, id_column: str, text_column: str, least: float) -> tuple[DataFrame, DataFrame]:
    """Id and text number of each row; and for each text its group, with the id and text that lead it."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = rows.withColumn("node", text_node("text"))
    groups = similar_texts(rows.select("node", "text"), least)
    ids = stored(rows.select("id", "node"), "ids")
    # One row for each text before the joins: copies of a text may be a large share of all rows.
    texts = ids.where("node is not null").groupBy("node").agg(F.min("id").alias("id"))
    texts = stored(
        texts.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "text-groups"
    )
    leads = texts.groupBy("component").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "node")).alias("lead"))
    leads = leads.select("component", F.col("lead.id").alias("lead_id"), F.col("lead.node").alias("lead_node"))
    return ids, stored(texts.select("node", "component").join(leads, "component"), "led-groups")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: float = SIMILARITY
) -> DataFrame:
    """The group of each document: one row for each row of `docs`.

    Returns the id, `group_id` (the smallest id in the group) and `text_node` (equal for equal
    texts). Documents are in one group if a chain of links joins them: equal texts, or aligned
    shingle similarity of `least` or more. Letter case is ignored in shingles, words end at white
    space, and a text under five words is a single shingle.

    Null texts belong to no group: their `group_id` is their own id. Empty texts equal each other
    only. Repeated rows share a group. A group whose ids are all null has a null `group_id`. Other
    columns of `docs` are not looked at, and an empty table gives an empty result.
    """
    ids, groups = _text_groups(docs, id_column, text_column, least)
    return ids.join(groups, "node", "left").select(
        F.col("id").alias(id_column),
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("lead_id")).alias("group_id"),
        F.col("node").alias("text_node"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: float = SIMILARITY
) -> DataFrame:
    """The rows of `docs` without near duplicates: of each group, one row with the smallest id stays.

    Rows with a null text all stay. All columns are returned as they are, whatever their names.
    """
    _, groups = _text_groups(docs, id_column, text_column, least)
    leads = groups.where("node = lead_node").select("lead_node", "lead_id")
    whole = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    whole = whole.select("row", "id", text_node("text").alias("node"))
    chosen = whole.where("node is not null").join(
        leads, (F.col("node") == F.col("lead_node")) & F.col("id").eqNullSafe(F.col("lead_id"))
    )
    chosen = chosen.dropDuplicates(["lead_node", "lead_id"]).select("row.*")
    return chosen.unionByName(whole.where("node is null").select("row.*"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document of the `documents` table."""
    return near_duplicates(table(spark, sf_dir, "documents"))
