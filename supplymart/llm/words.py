"""Word hashes of many texts at once, as flat numpy arrays.

Several operators compare or score texts by their words. Splitting and hashing word by word in
Python would dominate their run time, so a batch of texts is treated as one byte buffer instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, so that close inputs give unrelated outputs."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power_table(size: int) -> np.ndarray:
    global _powers
    if len(_powers) < size:
        _powers = np.cumprod(np.full(max(64, 2 * size), _BASE, np.uint64))
    return _powers


#: Byte values that separate words. Bytes from 0x80 on belong to letters of other scripts.
SPACES = np.zeros(256, bool)
SPACES[:33] = True
PUNCTUATION = SPACES.copy()
PUNCTUATION[[b for b in range(128) if not chr(b).isalnum()]] = True


def _slice_hashes(data: np.ndarray, first: np.ndarray, separators: np.ndarray, prefix: int | None):
    """Hash and start of each word in a buffer; `first` marks the bytes at which a text begins."""
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= separators[data[:-1]] | first[1:]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    place = np.flatnonzero(inside)
    words = np.searchsorted(place, starts)
    lengths = np.diff(np.append(words, len(place)))
    offset = np.arange(len(place)) - np.repeat(words, lengths)
    values = _power_table(int(lengths.max()))[offset] * (data[place].astype(np.uint64) + np.uint64(1))
    if prefix:
        values[offset >= prefix] = 0
    return mix(np.add.reduceat(values, words)), starts


def word_hashes(
    texts: pa.Array, separators: np.ndarray = SPACES, prefix: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and the offsets at which each text's words begin.

    Words are runs of bytes that `separators` does not mark, compared as they stand; lower-case the
    texts first to ignore case. With `prefix` only the first so many bytes of a word count. Null and empty texts have no words. Memory is about 50 bytes for
    each byte of a slice of 1 MB, whatever the length of a text, plus 8 bytes a word.
    """
    texts = texts.cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    if not len(texts) or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    hashes, starts, at, end = [], [], int(bounds[0]), int(bounds[-1])
    while at < end:
        stop = min(at + _SLICE_BYTES, end)
        while stop < end and not separators[data[stop]]:
            stop += 1
        first = np.zeros(stop - at, bool)
        inner = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, stop)]
        first[inner - at] = True
        found, where = _slice_hashes(data[at:stop], first, separators, prefix)
        hashes.append(found)
        starts.append(where + at)
        at = stop
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds).astype(np.int64)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` words of one text; a shorter text with words is one shingle."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[k : k + len(out)]
    return mix(out)


def chunks(batches: Iterator[pa.RecordBatch], column: str, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a piece holds about `size` bytes of `column`, or a single row."""
    import pyarrow.compute as pc

    for batch in batches:
        total = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(batch):
            done = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, done + size, "right")))
            yield batch.slice(at, to - at)
            at = to


def text_slices(texts: pa.Array, size: int = 8 << 20) -> Iterator[pa.Array]:
    """Cut an array of texts so that a piece holds about `size` bytes, or a single text."""
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    for piece in chunks(iter([batch]), "text", size):
        yield piece["text"]
