"""Prefix polynomial hashes over many texts at once, for words, shingles and substrings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0xD6E8FEB86659FD93
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of text that are hashed together, more only for a single longer text.
CHUNK_BYTES = 2_000_000

_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    if n > len(_powers.get("up", ())):
        size = max(n, CHUNK_BYTES + 4096)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: What each byte counts in a second hash: strings that meet in the first one by chance don't meet in this one too.
SECOND = mix(np.arange(1, 257, dtype=np.uint64))


class PrefixHash:
    """Hashes of any substrings of ``data`` (bytes as an array) from one pass over it."""

    def __init__(self, data: np.ndarray, second: bool = False):
        up, self.down = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        values = SECOND[data] if second else data.astype(np.uint64) + np.uint64(1)
        np.cumsum(values * up[: len(data)], out=self.sums[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the substrings from ``start`` up to ``end``; equal strings have equal hashes."""
        return (self.sums[end] - self.sums[start]) * self.down[start]

    def all_of(self, length: int) -> np.ndarray:
        """Hashes of all substrings of one length, by their start."""
        return (self.sums[length:] - self.sums[:-length]) * self.down[: len(self.sums) - length]


def chunks(doc_ids: pa.Array, texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows in groups of about ``size`` bytes: ids, the texts' UTF-8 bytes one after another, and where each starts.

    The starts have one more entry, the end of the last text.
    """
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type)
    ends = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    ends, ids = ends.astype(np.int64), np.asarray(doc_ids)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(ids):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, side="right")) - 1)
        yield ids[at:to], data[ends[at] : ends[to]], ends[at : to + 1] - ends[at]
        at = to


def lower(data: np.ndarray) -> np.ndarray:
    """``data`` with A-Z in lower case."""
    return data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))


def words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII white space: where they start and end, and the row of the text each is in."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~WHITE[data]
    first = inside[1:-1] & ~inside[:-2]
    edges = starts[1:-1][(starts[1:-1] > 0) & (starts[1:-1] < len(data))]
    first[edges] = inside[1:-1][edges]
    last = inside[1:-1] & ~inside[2:]
    last[edges - 1] = inside[1:-1][edges - 1]
    begin = np.flatnonzero(first)
    return begin, np.flatnonzero(last) + 1, np.searchsorted(starts, begin, side="right") - 1
