"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Texts arrive as one Arrow column. Words are runs of bytes of a class; every
byte of a non-ASCII character is 0x80 or more, so classes that take all or
none of those cut UTF-8 text exactly as the same class of characters would.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

#: Lower-cases A-Z; bytes between words become 0.
NOT_SPACE = bytes(0 if b == 32 or 9 <= b <= 13 else b + 32 * (65 <= b <= 90) for b in range(256))
LETTERS_AND_DIGITS = bytes(
    b + 32 * (65 <= b <= 90) if 48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 else 0
    for b in range(256)
)
#: Stands for NUL, which NOT_SPACE counts as part of a word; UTF-8 has no such byte.
_NUL_IN_WORD = 0xFF

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_S = np.uint64(32)
_LONG_WORD = 1024


def mixed(h: np.ndarray) -> np.ndarray:
    """Each 64-bit value spread over all bits; different values stay different."""
    h = (h ^ (h >> _S)) * _B
    h = (h ^ (h >> _S)) * _B
    return h ^ (h >> _S)


@dataclass(frozen=True)
class Words:
    """`hashes` of all words; text i has those from `first[i]` to `first[i + 1]`."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The texts' UTF-8 bytes end to end and where each begins; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, places, data = texts.buffers()
    at = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = data.slice(int(at[0]), int(at[-1] - at[0])).to_pybytes() if data is not None else b""
    return raw, at - at[0]


def hashed_words(texts: pa.Array, kind: bytes) -> Words:
    """Words of every text, lower-cased in A-Z. `kind` is one of the tables above."""
    raw, at = text_bytes(texts)
    if kind is NOT_SPACE and b"\0" in raw:
        raw = raw.replace(b"\0", bytes([_NUL_IN_WORD]))
    if not raw:
        return Words(np.zeros(0, np.uint64), np.zeros(len(at), np.int64))
    data = raw.translate(kind) + bytes(8)
    flat = np.frombuffer(data, np.uint8)[:-8]
    inside = flat != 0
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edge = at[(at > 0) & (at < len(flat))]  # no word runs on into the next text
    opens[edge] |= inside[edge]
    closes[edge - 1] |= inside[edge - 1]
    start = np.flatnonzero(opens)
    length = np.flatnonzero(closes) + 1 - start
    eight = np.ndarray((len(flat),), "<u8", data, strides=(1,))  # the 8 bytes from every place on
    h = length.astype(np.uint64) * _A
    part, todo = 0, np.arange(len(start))
    giant = np.flatnonzero(length > _LONG_WORD)
    if len(giant):
        h[giant] = [xxhash.xxh3_64_intdigest(data[s : s + n]) for s, n in zip(start[giant], length[giant], strict=True)]
        todo = np.flatnonzero(length <= _LONG_WORD)
    while len(todo):
        left = length[todo] - part
        chunk = eight[start[todo] + part]
        keep = np.minimum(left, 8).astype(np.uint64) * np.uint64(8)
        chunk = np.where(left >= 8, chunk, chunk & ((np.uint64(1) << (keep & np.uint64(63))) - np.uint64(1)))
        h[todo] = mixed(h[todo] * _A + chunk)
        todo, part = todo[left > 8], part + 8
    return Words(h, np.searchsorted(start, at))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` words and the place of each text's first.
    A text with fewer words, but not none, has its whole sequence as one."""
    h, n = words.hashes, words.counts
    runs = max(len(h) - size + 1, 0)
    rolled = np.zeros(runs, np.uint64)
    for i in range(size):
        rolled = mixed(rolled * _A + h[i : i + runs])
    count = np.maximum(n - size + 1, 0)
    short = np.flatnonzero((n > 0) & (n < size))
    count[short] = 1
    first = np.concatenate([[0], np.cumsum(count)])
    out = np.empty(first[-1], np.uint64)
    whole = np.repeat(n >= size, count)
    source = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], count)
    out[whole] = rolled[source[whole]]
    rest = n[short].astype(np.uint64)  # a short sequence never equals a run of `size`
    for i in range(size - 1):
        has = n[short] > i
        rest[has] = mixed(rest[has] * _A + h[words.first[short[has]] + i] + np.uint64(1))
    out[first[short]] = rest
    return out, first


def in_slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds at most `most` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(np.diff(text_bytes(batch.column(text))[1]))
        row = 0
        while row < batch.num_rows:
            done = ends[row - 1] if row else 0
            stop = max(int(np.searchsorted(ends, done + most, "right")), row + 1)
            yield batch.slice(row, stop - row)
            row = stop
