"""Byte-level byte-pair encoding as a tree reduction, and its decoding.

The encoding of a piece of text is built from the encodings of its halves. Joining two encodings only
re-encodes a window around the seam; it grows until the tokens at both of its edges are stable, and then
nothing outside can change. So the work on a very long piece stays close to linear in its length.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from supplymart.llm.storage import table
from supplymart.llm.words import text_slices

#: Splits a text into the pieces that are encoded one by one.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_LEAF_BYTES = 7
#: Bytes of words and their tokens that a worker remembers at most: about 40 a word.
REMEMBERED_BYTES = 32 << 20
#: Bytes of text that are encoded at once.
SLICE_BYTES = 4 << 20
_LETTERS = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_NO_LETTERS = ~_LETTERS & (np.arange(256) < 128)
#: Bytes that begin no white space. Some from 0x80 on begin white space and letters alike.
_NEVER_SPACE = np.array([b > 32 and b not in (0x7F, 0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)])


class BytePairEncoder:
    """Encodes and decodes with the merge ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.stable = lru_cache(1 << 16)(self._stable)
        self.merge = lru_cache(1 << 16)(self._merge)

    def _merge(self, piece: bytes) -> tuple[int, ...]:
        """Merge the neighbours of lowest rank, the leftmost first, until none has a rank."""
        parts, none = [piece[k : k + 1] for k in range(len(piece))], len(self.tokens)
        ranks = [self.ranks.get(a + b, none) for a, b in zip(parts, parts[1:], strict=False)]
        while ranks and (least := min(ranks)) < none:
            k = ranks.index(least)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del ranks[k]
            if k:
                ranks[k - 1] = self.ranks.get(parts[k - 1] + parts[k], none)
            if k < len(ranks):
                ranks[k] = self.ranks.get(parts[k] + parts[k + 1], none)
        return tuple(self.ranks[p] for p in parts)

    def _stable(self, a: int, b: int) -> bool:
        """Whether two tokens side by side stay as they are. A row of tokens is an encoding if all pairs do."""
        return self._merge(self.tokens[a] + self.tokens[b]) == (a, b)

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of two adjoining pieces from the encodings of each."""
        if not left or not right or self.stable(left[-1], right[0]):
            return left + right
        reach = 1
        while True:
            before, after = left[:-reach], right[reach:]
            window = self.merge(self.decode(left[-reach:] + right[:reach]))
            if (not before or self.stable(before[-1], window[0])) and (not after or self.stable(window[-1], after[0])):
                return before + window + after
            reach *= 2

    def _tree(self, piece: bytes) -> tuple[int, ...]:
        if len(piece) <= _LEAF_BYTES:
            return self.merge(piece)
        half = len(piece) // 2
        return self.join(self._tree(piece[:half]), self._tree(piece[half:]))

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        known = self.ranks.get(data)
        return (known,) if known is not None else self._tree(data)

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _stretches(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts where a piece surely ends. Gives all stretches in order, and where those of each text begin and end.

    A piece ends between an ASCII letter and another ASCII character, and before a space that no further
    white space follows. In other places a stretch may hold several pieces.
    """
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    padded = np.append(data, np.zeros(2, np.uint8))
    word_follows = _NEVER_SPACE[padded[1:]]
    word_follows[bounds[1:] - 1] = False  # nothing follows the last byte of a text
    cut = (padded[:-1] == ord(" ")) & word_follows
    cut[1:] |= _LETTERS[padded[:-2]] & _NO_LETTERS[padded[1:-1]]
    cut[bounds] = True
    at = np.flatnonzero(cut)
    found = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)])
    return found, np.searchsorted(at, bounds)


class WordMemory:
    """Token ids of texts, with those of the stretches met so far kept.

    Most stretches are words that repeat often, so their ids are looked up, and only new ones are encoded. The
    memory is two flat arrays, which take a fraction of the space of as many Python objects. When it
    is full, it keeps what the latest texts used.
    """

    def __init__(self, encode_stretches: Callable[[list[str]], Iterable[Sequence[int]]], limit: int = REMEMBERED_BYTES):
        self.encode_stretches, self.limit = encode_stretches, limit
        self.known = self.ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as little-endian 32-bit integers. The texts hold no nulls."""
        stretches, bounds = _stretches(texts)
        place = pc.fill_null(pc.index_in(stretches, value_set=self.known), -1).to_numpy().copy()
        missing = np.flatnonzero(place < 0)
        if len(missing):
            new = stretches.take(pa.array(missing)).dictionary_encode()
            place[missing] = new.indices.to_numpy() + len(self.known)
            words = new.dictionary.cast(pa.large_string()).to_pylist()
            ids = pa.array((pack(f"<{len(x)}I", *x) for x in self.encode_stretches(words)), pa.large_binary())
            self.known, self.ids = pa.concat_arrays([self.known, new.dictionary]), pa.concat_arrays([self.ids, ids])
        found = self.ids.take(pa.array(place))
        if self.known.nbytes + self.ids.nbytes > self.limit:
            used = pa.array(np.unique(place))
            self.known, self.ids = self.known.take(used), self.ids.take(used)
        ends = np.append(0, np.cumsum(pc.binary_length(found).to_numpy()))[bounds]
        return pa.Array.from_buffers(
            pa.large_binary(), len(texts), [None, pa.py_buffer(ends), found.buffers()[2] or pa.py_buffer(b"")]
        )


@lru_cache(1)
def encoder(path: str) -> BytePairEncoder:
    """The encoder of a rank file: lines of a token in base64 and its rank."""
    with open(path, "rb") as lines:
        return BytePairEncoder({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)})


@lru_cache(1)
def _memory(path: str) -> WordMemory:
    own = encoder(path)
    return WordMemory(lambda found: ([i for p in SPLIT.findall(s) for i in own.encode_piece(p)] for s in found))


def _encoded(texts: pa.Array, path: str) -> Iterator[bytes]:
    """The ids of each text; nulls count as empty."""
    for piece in text_slices(texts, SLICE_BYTES):
        yield from _memory(path).encode(pc.fill_null(piece, "")).to_pylist()


def token_ids(path: str):
    """A column function: the token ids of a text as binary, four little-endian bytes each."""

    @arrow_udf("binary")
    def encode_text(texts: pa.Array) -> pa.Array:
        ids = pa.array(list(_encoded(texts, path)), pa.binary())
        return pc.if_else(texts.is_valid(), ids, None)

    return encode_text


def decoded_bytes(path: str):
    """A column function: the bytes that token ids stand for, the ids given as by `token_ids`."""

    @arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        own = encoder(path)
        flat = (None if x is None else own.decode(np.frombuffer(x, "<u4").tolist()) for x in ids.to_pylist())
        return pa.array(flat, pa.binary())

    return decode_ids


def default_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names; every worker reads it there."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_round_trip(docs: DataFrame, text: str | Column = "text", ranks: str | None = None) -> DataFrame:
    """Encode every text, decode the ids again, and give the ids with digests of both.

    Returns `doc_id`, `token_ids` (little-endian 32-bit integers), `n_tokens`, `ids_sha256` (of `token_ids`) and
    `decoded_sha256` (of the decoded bytes, which equal the text's). A null text counts as empty, and an
    empty text has no tokens. Rows stay one to one, repeated ones too.
    """
    path = ranks or default_ranks()

    @arrow_udf("struct<token_ids: binary, decoded_sha256: string>")
    def round_trip(texts: pa.Array) -> pa.Array:
        own, found, digests = encoder(path), [], []
        for ids in _encoded(texts, path):
            found.append(ids)
            digests.append(hashlib.sha256(own.decode(np.frombuffer(ids, "<u4").tolist())).hexdigest())
        return pa.StructArray.from_arrays(
            [pa.array(found, pa.binary()), pa.array(digests, pa.string())], ["token_ids", "decoded_sha256"]
        )

    return docs.select("doc_id", round_trip(F.coalesce(text, F.lit(""))).alias("d")).select(
        "doc_id",
        "d.token_ids",
        (F.octet_length("d.token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("d.token_ids", 256).alias("ids_sha256"),
        "d.decoded_sha256",
    )


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of the round trip of every document of the `documents` table through the encoder."""
    return encode_round_trip(table(spark, sf_dir, "documents")).drop("token_ids")
