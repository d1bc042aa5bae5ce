"""Fill-in-the-middle training texts, assembled from pieces by a secondary sort.

A text is cut into prefix, middle and suffix, which change places behind markers, so that a model learns to
fill a gap from both sides. No task ever holds a whole output: texts are emitted in pieces that are keyed by
document and place in the output, repartitioned by document and sorted within the partitions. What follows
reads the pieces as a stream, one after the other. For the way back, the markers in the stream tell where
each piece belongs, and the partitions are sorted again by that place, without a further shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart.llm.storage import table
from supplymart.llm.words import chunks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Units (runs of letters, or single other characters) in a piece.
PIECE_UNITS = 4096
#: Shares, in percent, of texts that stay as they are and of changed texts that begin with the suffix.
PLAIN_SHARE, SUFFIX_FIRST_SHARE = 10, 20
# Columns of a piece: its row's key, its place, and what is known of the whole text in the first piece.
_KEY = "doc_id long, text_key long"
_ABOUT = "form string, n long, prefix_chars long, middle_chars long"
_PIECES = f"{_KEY}, place int, piece binary, {_ABOUT}"
_RESTORED = f"{_KEY}, part int, place int, piece binary, {_ABOUT}, copies long, output_sha256 string"
_DIGESTS = f"doc_id long, {_ABOUT}, output_sha256 string, restored_sha256 string"


def _draws(doc_id: int | None) -> tuple[int, ...]:
    """Four numbers that follow from the id alone; a null id counts as empty text."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[k : k + 4], "big") for k in (0, 4, 8, 12))


def unit_starts(text: str) -> np.ndarray:
    """The places at which the units of a text begin, and its length."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    letter = (codes | 32) - 97 < 26  # wraps around below "a"
    inner = np.zeros(len(codes), bool)
    inner[1:] = letter[1:] & letter[:-1]
    return np.append(np.flatnonzero(~inner), len(codes))


def text_pieces(doc_id: int | None, text: str) -> tuple[tuple, list[str]]:
    """Form, number of units and characters in prefix and middle of a text, and its output in pieces."""
    starts = unit_starts(text)
    n = len(starts) - 1
    first, second, stays, order = _draws(doc_id)

    def cut(low: int, high: int) -> list[str]:
        bounds = [*starts[low:high:PIECE_UNITS].tolist(), int(starts[high])]
        return [text[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]

    if not text or stays % 100 >= 100 - PLAIN_SHARE or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return ("plain", n, None, None), cut(0, n) or [""]
    low, high = sorted((first % (n + 1), second % (n + 1)))
    prefix, middle, suffix = ((m, cut(*ends)) for m, ends in ((PREFIX, (0, low)), (MIDDLE, (low, high)), (SUFFIX, (high, n))))
    suffix_first = order % 100 < SUFFIX_FIRST_SHARE
    parts = (suffix, prefix, middle) if suffix_first else (prefix, suffix, middle)
    out = [piece for marker, cuts in parts for piece in (marker + (cuts[0] if cuts else ""), *cuts[1:])]
    return ("spm" if suffix_first else "psm", n, int(starts[low]), int(starts[high] - starts[low])), out


def _columns(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    names, types = zip(*(column.split() for column in schema.split(", ")), strict=True)
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types, strict=True)], names)


def _piece_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text", 4 << 20):
        rows = []
        for doc_id, key, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "text_key", "text")), strict=True):
            about, pieces = text_pieces(doc_id, text)
            for place, piece in enumerate(pieces):
                rows.append((doc_id, key, place, piece.encode(), *(about if place == 0 else (None,) * 4)))
        yield _columns(rows, _PIECES)


def output_pieces(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The fill-in-the-middle text of each document in pieces, all pieces of a document in one partition, in order.

    Returns `doc_id`, `text_key`, `place` and `piece` (UTF-8); the first piece also has the `form` ("psm" or "spm"
    by the order of the parts, "plain" for texts left as they are), `n` units, `prefix_chars` and `middle_chars`.
    Null texts count as empty and give one empty piece. Rows with the same id and text give the same
    pieces side by side. Texts that hold a marker stay plain.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    pieces = rows.mapInArrow(_piece_batches, _PIECES)
    return pieces.repartition("doc_id", "text_key").sortWithinPartitions("doc_id", "text_key", "place")


def _labelled_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Streams outputs into digests and gives each piece its part and place in the original text.

    After the pieces of a document follows a row with its digest, in a part behind all others.
    """
    parts = {PREFIX.encode(): 0, MIDDLE.encode(): 1, SUFFIX.encode(): 2}
    own, place, part, copies, about, digest = None, -1, 0, 0, (), hashlib.sha256()
    end = lambda: (*own, 3, 0, None, *about, copies, digest.hexdigest())
    for batch in batches:
        rows = []
        for doc_id, key, at, piece, *told in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (doc_id, key) != own:
                if own:
                    rows.append(end())
                own, place, part, copies, about, digest = (doc_id, key), -1, 0, 0, told, hashlib.sha256()
            copies += at == 0
            if at == place:  # the same piece of an equal row
                continue
            place = at
            digest.update(piece)
            if about[0] != "plain" and piece[:3] in parts:
                part, piece = parts[piece[:3]], piece[3:]
            rows.append((*own, part, place, piece, *(None,) * 6))
        yield _columns(rows, _RESTORED)
    if own:
        yield _columns([end()], _RESTORED)


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest = hashlib.sha256()
    for batch in batches:
        rows = []
        columns = (batch[c].to_pylist() for c in ("doc_id", "part", "piece", "form", "n", "prefix_chars", "middle_chars", "copies", "output_sha256"))
        for doc_id, part, piece, *about, copies, output in zip(*columns, strict=True):
            if part < 3:
                digest.update(piece)
                continue
            rows += [(doc_id, *about, output, digest.hexdigest())] * copies
            digest = hashlib.sha256()
        yield _columns(rows, _DIGESTS)


def restored_pieces(pieces: DataFrame) -> DataFrame:
    """Pieces in output order, put back in the order of the original text by the markers among them.

    Equal rows are one text here. Behind the pieces of each text stands a row of part 3 with the SHA-256 of the
    output and the number of `copies`.
    """
    found = pieces.mapInArrow(_labelled_batches, _RESTORED)
    return found.sortWithinPartitions("doc_id", "text_key", "part", "place")


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: how it was changed, and SHA-256 digests of output and restored text.

    See `output_pieces` for the columns and for null, empty and repeated rows. An empty table gives an empty
    result, and other columns are not looked at.
    """
    restored = restored_pieces(output_pieces(docs, id_column, text_column))
    return restored.mapInArrow(_digest_batches, _DIGESTS).withColumnRenamed("doc_id", id_column)


def transformed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document of the `documents` table, with digests that prove the way back."""
    return fill_in_middle(table(spark, sf_dir, "documents"))
