"""Find benchmark passages in documents by SimHash windows and exact shingle similarity.

Every document is read through sliding windows. A window's 64-bit SimHash over its word pairs is held against the
fingerprints of the benchmark items in a multi-index: the bits are cut into four blocks, and a table for each
block tells how far each of its values is from the nearest item's. No item can be nearer than the sum of these,
so no fingerprint within the radius is missed. Around each window found this way the exact similarity of all
windows of the item's length is computed at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from supplymart.llm.storage import table
from supplymart.llm.words import PUNCTUATION, mix, text_slices, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Bits in which a window may differ from an item's.
RADIUS = 10
#: Windows start at every fourth word; an item is entered with four successive windows at its start and
#: at its end, so one of them always falls on a window of the document.
STRIDE = 4
#: Window sizes in word pairs. An item takes the largest that leaves room for its successive windows. Items of
#: `LONG` pairs or more take windows of half their length, so that an edit in one half leaves the other as it was.
SIZES = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192)
LONG = 24
#: Items compared in one pass over the documents; a larger benchmark takes several passes.
ITEMS_A_PASS = 5_000
_BLOCKS = 4
_HITS = "array<struct<item_id: long, similarity: double, first_word: int>>"


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` words from each place on, for all places with so many words after them."""
    out = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[k : k + len(out)]
    return mix(out)


def _fingerprints(pairs: np.ndarray, sizes: list[int], stride: int = STRIDE):
    """Yield each window size and the SimHashes of its windows: the bits that over half the word pairs have.

    The counts of a window are the sums of two smaller ones: 2n = n + n and 3n = 2n + n.
    """
    counts = {1: np.unpackbits(pairs.view(np.uint8).reshape(-1, 8), axis=1)}
    for size in SIZES[: SIZES.index(sizes[-1]) + 1]:
        if size > len(pairs):
            return
        if size > 1:
            first = size // 2 if size & (size - 1) == 0 else size // 3 * 2
            rest = counts[size - first]
            counts[size] = counts[first][: len(pairs) - size + 1] + rest[first : first + len(pairs) - size + 1]
        if size in sizes:
            yield size, np.packbits(counts[size][::stride] > size // 2, axis=1).view(np.uint64)[:, 0]


class Item:
    """The shingles of a benchmark item, each with the number of times it occurs."""

    def __init__(self, shingles: np.ndarray):
        self.size = len(shingles)
        self.values, self.counts = np.unique(shingles, return_counts=True)

    def best_window(self, text: np.ndarray) -> tuple[float, int]:
        """The largest weighted Jaccard similarity of a window of the item's length, and where it begins.

        A shingle counts in a window unless the window has it as often as the item before that place. So each
        place counts for a run of windows, and sums over the ends of the runs give all windows at once.
        """
        k = np.minimum(np.searchsorted(self.values, text), len(self.values) - 1)
        at = np.flatnonzero(self.values[k] == text)
        at = at[np.argsort(k[at], kind="stable")]
        before = np.arange(len(at)) - self.counts[k[at]]
        full = (before >= 0) & (k[at[before]] == k[at])
        first = np.maximum(np.where(full, at[before] + 1, 0), at - self.size + 1)
        runs = np.bincount(first, minlength=len(text) + 1) - np.bincount(at + 1, minlength=len(text) + 1)
        shared = np.cumsum(runs)[: len(text)]
        length = np.minimum(self.size, len(text) - np.arange(len(text)))
        similarity = shared / (self.size + length - shared)
        best = int(np.argmax(similarity))
        return float(similarity[best]), best


class BenchmarkIndex:
    """Fingerprints of benchmark items by window size, with the block tables that find them."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids = ids
        words, bounds = word_hashes(pc.utf8_lower(pa.array(texts, pa.string())), PUNCTUATION)
        self.items = [Item(_runs(words[a:b], SHINGLE_WORDS)) for a, b in zip(bounds, bounds[1:], strict=False)]
        found: dict[int, dict[tuple[int, int], int]] = {}
        for k, item in enumerate(self.items):
            if item.size:
                pairs = _runs(words[bounds[k] : bounds[k + 1]], 2)
                room = len(pairs) // 2 if len(pairs) >= LONG else len(pairs) - STRIDE + 1
                size = max(s for s in SIZES if s <= max(1, room))
                [(_, prints)] = _fingerprints(pairs, [size], 1)
                for at in {*range(STRIDE), *range(len(prints) - STRIDE, len(prints))}:
                    found.setdefault(size, {})[k, at] = int(prints[at])
        self.windows = {}
        for size, entries in sorted(found.items()):
            prints = np.array(list(entries.values()), np.uint64)
            tables = np.full((_BLOCKS, 1 << 16), 64, np.uint8)
            for block, values in enumerate(prints.view(np.uint16).reshape(-1, _BLOCKS).T):
                tables[block, values] = 0
            for bit in range(16):  # a value is one bit further away than its neighbours
                tables = np.minimum(tables, tables[:, np.arange(1 << 16) ^ (1 << bit)] + np.uint8(1))
            self.windows[size] = prints, list(entries), tables

    def hits(self, texts: pa.Array) -> list[dict[int, tuple[float, int]]]:
        """For each text: the items found, each with its best similarity and first word."""
        out: list[dict[int, tuple[float, int]]] = [{} for _ in range(len(texts))]
        words, bounds = word_hashes(pc.utf8_lower(texts), PUNCTUATION)
        pairs, sizes, near = _runs(words, 2), list(self.windows), set()
        step = 1 << 11  # the counts of so many windows stay in the processor's cache
        for start in range(0, len(pairs) if sizes else 0, step):
            for size, windows in _fingerprints(pairs[start : start + step + sizes[-1] - 1], sizes):
                windows = windows[: step // STRIDE]
                prints, places, tables = self.windows[size]
                blocks = windows.view(np.uint16).reshape(-1, _BLOCKS)
                least = tables[0][blocks[:, 0]]
                for k in range(1, _BLOCKS):
                    least = least + tables[k][blocks[:, k]]
                maybe = np.flatnonzero(least <= RADIUS)
                for at in range(0, len(prints), 1024):
                    apart = np.bitwise_count(windows[maybe, None] ^ prints[None, at : at + 1024])
                    if apart.size and apart.min() <= RADIUS:
                        for w, p in zip(*np.nonzero(apart <= RADIUS), strict=True):
                            item, offset = places[at + p]
                            near.add((item, start + int(maybe[w]) * STRIDE - offset))
        for item, place in sorted(near):
            self._verify(item, place, words, bounds, out)
        return out

    def _verify(self, item: int, place: int, words: np.ndarray, bounds: np.ndarray, out: list) -> None:
        """Note the best window around `place`, where the item should begin."""
        own = self.items[item]
        text = int(np.searchsorted(bounds, min(max(place, 0) + own.size // 2, len(words) - 1), "right")) - 1
        begin = max(place - own.size // 2, int(bounds[text]))
        end = min(place + 2 * own.size + own.size // 2, int(bounds[text + 1]))
        around = _runs(words[begin:end], SHINGLE_WORDS)
        if len(around):
            similarity, first = own.best_window(around)
            if similarity >= SIMILARITY and similarity > out[text].get(item, (0.0, 0))[0]:
                out[text][item] = (similarity, begin + first - int(bounds[text]))


def _hits_column(index: BenchmarkIndex):
    """A column function: the benchmark items found in a text."""

    @arrow_udf(_HITS)
    def benchmark_hits(texts: pa.Array) -> pa.Array:
        found = [
            [{"item_id": index.ids[i], "similarity": s, "first_word": w} for i, (s, w) in sorted(hits.items())]
            for piece in text_slices(texts)
            for hits in index.hits(piece)
        ]
        kind = pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int32())])
        return pa.array(found, pa.list_(kind))

    return benchmark_hits


def _indexes(benchmark: DataFrame, id_column: str, text_column: str):
    """One index for each `ITEMS_A_PASS` items or so."""
    items = benchmark.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    items = items.where("id is not null and text is not null").distinct()
    passes = -(-items.count() // ITEMS_A_PASS)
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k).orderBy("id", "text").collect()
        yield BenchmarkIndex([r.id for r in rows], [r.text for r in rows])


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Benchmark items found in documents: the id, `item_id`, `similarity` and `first_word`.

    An item is found where a window of its length has a weighted five-word-shingle similarity of 0.8
    or more. Words are letters and digits in lower case. One row stands for each document row and
    item, with its best window. Null and empty texts contain nothing; null items, items without an
    id and items under five words are never found. Repeated rows give repeated results.
    """
    found = None
    for index in _indexes(benchmark, "item_id", "text"):
        hits = docs.select(F.col(id_column), _hits_column(index)(F.col(text_column)).alias("hits"))
        hits = hits.select(id_column, F.inline("hits"))
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        return docs.where("false").select(id_column, F.inline(F.lit(None).cast(_HITS)))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of `docs` in whose text no benchmark item is found, with all their columns."""
    for index in _indexes(benchmark, "item_id", "text"):
        docs = docs.where(F.coalesce(F.size(_hits_column(index)(F.col(text_column))), F.lit(0)) == 0)
    return docs


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every passage of the `benchmark` table in the `documents` table."""
    return benchmark_passages(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
