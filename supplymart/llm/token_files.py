"""Token ids of a corpus as a table of segments with compact document boundaries.

A segment holds the ids of successive documents in one array, two bytes an id where the vocabulary allows
it. Where each document begins is an Elias-Fano sequence: about two bits a document plus the logarithm of
the mean document length, with a small directory that finds any boundary without decoding the rest. The
segments are rows of a Parquet table, so they can be written to and read from every store Spark knows.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplymart.llm.byte_pairs import SLICE_BYTES, WordMemory
from supplymart.llm.storage import table
from supplymart.session import new_run_folder

END_OF_DOCUMENT = 2
#: A segment closes once it holds so many ids; a longer document has a segment to itself.
SEGMENT_IDS = 1 << 20
_BLOCK_BITS = 512
_SEGMENTS = "part int, segment int, n_ids long, doc_ids array<long>, bounds binary, ids binary"


def elias_fano(values: np.ndarray) -> bytes:
    """A rising sequence of whole numbers from 0 on in close to the least possible space.

    The low bits of each number are stored as they are; the high parts as a bit string with a one for each
    number and a zero for each step. For every 512 bits of it a count of the ones before is kept.
    """
    values = np.asarray(values, np.int64)
    n, top = len(values), int(values[-1]) if len(values) else 0
    low_bits = max(0, int(np.log2(max(1, top / max(1, n)))))
    low = values[:, None] >> np.arange(low_bits) & 1
    high = np.zeros(-(-(n + (top >> low_bits) + 1) // _BLOCK_BITS) * _BLOCK_BITS, np.uint8)
    high[(values >> low_bits) + np.arange(n)] = 1
    ones = np.cumsum(high.reshape(-1, _BLOCK_BITS).sum(axis=1), dtype=np.uint32)
    directory = np.append(np.uint32(0), ones[:-1]).astype("<u4")
    header = np.array([n, low_bits, len(directory)], "<u4")
    packed = [np.packbits(bits, bitorder="little").tobytes() for bits in (high, low.astype(np.uint8).ravel())]
    return header.tobytes() + directory.tobytes() + b"".join(packed)


class Boundaries:
    """Reads numbers of an Elias-Fano sequence by their place."""

    def __init__(self, data: bytes):
        self.n, self.low_bits, blocks = (int(x) for x in np.frombuffer(data, "<u4", 3))
        self.directory = np.frombuffer(data, "<u4", blocks, 12)
        at, size = 12 + 4 * blocks, blocks * _BLOCK_BITS // 8
        self.high = np.frombuffer(data, np.uint8, size, at).reshape(blocks, -1)
        self.low = np.frombuffer(data, np.uint8, -1, at + size)

    def select(self, places: np.ndarray) -> np.ndarray:
        """The numbers at the given places, counted from 0."""
        places = np.asarray(places, np.int64)
        block = np.searchsorted(self.directory, places, "right") - 1
        bits = np.unpackbits(self.high[block], axis=1, bitorder="little")
        seen = np.cumsum(bits, axis=1, dtype=np.uint16)
        within = np.argmax(seen == (places - self.directory[block] + 1)[:, None], axis=1)
        high = block * _BLOCK_BITS + within - places
        at = places[:, None] * self.low_bits + np.arange(self.low_bits)
        low = (self.low[at >> 3] >> (at & 7) & 1).astype(np.int64) << np.arange(self.low_bits)
        return (high << self.low_bits) + low.sum(axis=1)


@lru_cache(1)
def _memory(path: str) -> WordMemory:
    """The tokenizer of a file with a memory of its words. Names of added tokens in a text are ordinary text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def encode(stretches: list[str]) -> Iterator[list[int]]:
        for k in range(0, len(stretches), 10_000):
            found = tokenizer.encode_batch_fast(stretches[k : k + 10_000], add_special_tokens=False)
            yield from (x.ids for x in found)

    return WordMemory(encode)


def _segment(number: int, doc_ids: list, ids: list[bytes]) -> pa.RecordBatch:
    bounds = np.append(0, np.cumsum([len(x) // 4 for x in ids]))
    flat = np.frombuffer(b"".join(ids), "<u4")
    if flat.max(initial=0) < 1 << 16:
        flat = flat.astype("<u2")
    row = [TaskContext.get().partitionId()], [number], [int(bounds[-1])], [doc_ids], [elias_fano(bounds)], [flat.tobytes()]
    kinds = pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary()
    return pa.RecordBatch.from_arrays(
        [pa.array(x, k) for x, k in zip(row, kinds, strict=True)],
        ["part", "segment", "n_ids", "doc_ids", "bounds", "ids"],
    )


def _segments(batches: Iterator[pa.RecordBatch], path: str, end: int) -> Iterator[pa.RecordBatch]:
    from supplymart.llm.words import chunks

    number, held, doc_ids, ids = 0, 0, [], []
    for batch in chunks(batches, "text", SLICE_BYTES):
        encoded = _memory(path).encode(pc.fill_null(batch["text"], "")).to_pylist()
        for doc_id, own in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
            doc_ids.append(doc_id)
            ids.append(own + end.to_bytes(4, "little"))
            held += len(own) // 4 + 1
            if held >= SEGMENT_IDS:
                yield _segment(number, doc_ids, ids)
                number, held, doc_ids, ids = number + 1, 0, [], []
    if ids:
        yield _segment(number, doc_ids, ids)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end: int = END_OF_DOCUMENT) -> None:
    """Encode every text whole, append `end`, and write all ids in ascending order of `doc_id` to `path`.

    Null texts count as empty and null ids come first. Documents with the same id follow each other, by
    text. The order of the segments is that of `part`, then `segment`.
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(partial(_segments, path=tokenizer, end=end), _SEGMENTS).write.parquet(path)


def _document_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "part", "segment", "offset", "n_tokens", "ids_crc32"]
    for batch in batches:
        for k in range(len(batch)):
            doc_ids, data = batch["doc_ids"][k].values, batch["ids"][k].as_py()
            ids = np.frombuffer(data, f"<u{len(data) // batch['n_ids'][k].as_py()}").astype("<u4")
            bounds = Boundaries(batch["bounds"][k].as_py())
            at = np.concatenate([bounds.select(np.arange(a, min(a + 4096, bounds.n))) for a in range(0, bounds.n, 4096)])
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(at, at[1:], strict=False)]
            n = len(doc_ids)
            places = [pa.array(np.full(n, batch[c][k].as_py(), np.int32)) for c in ("part", "segment")]
            columns = [doc_ids, *places, pa.array(at[:-1]), pa.array(np.diff(at)), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of token files: `doc_id`, `start` (ids of all documents before it), `n_tokens` (with the
    end id) and `ids_crc32` (of its ids as little-endian 32-bit integers)."""
    files = spark.read.parquet(path)
    sizes = files.select("part", "segment", "n_ids")
    before = lambda w: F.coalesce(F.sum("n_ids").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    parts = parts.select("part", before(Window.orderBy("part")).alias("part_start"))
    starts = sizes.select("part", "segment", before(Window.partitionBy("part").orderBy("segment")).alias("start"))
    found = files.mapInArrow(
        _document_batches, "doc_id long, part int, segment int, offset long, n_tokens long, ids_crc32 long"
    )
    start = (F.col("part_start") + F.col("start") + F.col("offset")).alias("start")
    joined = found.join(starts.join(parts, "part"), ["part", "segment"])
    return joined.select("doc_id", start, "n_tokens", "ids_crc32")


def tokenize_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the `documents` table as token files in the session's shared folder and read them back."""
    path = new_run_folder(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(table(spark, sf_dir, "documents"), path, tokenizer)
    return read_documents(spark, path)
