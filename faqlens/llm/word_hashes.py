"""Hash the words of whole texts with a few passes over their UTF-8 bytes.

Words are runs of bytes that are not white space (space and ``\\t`` to ``\\r``). Working on
the bytes of many texts at once keeps Python out of the per-word path, and memory stays
bounded because texts are taken in slices of a few megabytes.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Hashing takes about 40 times these bytes of memory.
SLICE_BYTES = 1 << 20

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: White space and every ASCII character that is neither a letter nor a digit.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_SEEDED = np.random.default_rng(20_240_229)
_BYTE_VALUES = _SEEDED.integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole word (splitmix64's finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def release_memory() -> None:
    """Give freed memory back to the system, as Spark keeps Python workers for later tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_slices(batch: pa.RecordBatch, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row slices of up to ``limit`` bytes of text; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop
    release_memory()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in one array, and where each text starts (and the last ends)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    if data is None:
        return np.empty(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def word_hashes(texts: pa.Array, fold_case: bool = True, breaks: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the index of each text's first word.

    ``fold_case`` lower-cases A to Z; ``breaks`` marks the bytes that end a word. Null and
    blank texts have no words.
    """
    data, at = utf8_bytes(texts)
    inside = ~breaks[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    first = at[:-1][at[:-1] < len(data)]
    opens[first] = inside[first]
    starts = np.flatnonzero(opens)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(at), np.int64)
    values = np.where(breaks, np.uint64(0), _FOLDED_VALUES if fold_case else _BYTE_VALUES)
    return segment_hashes(data, starts, values), np.searchsorted(starts, at)


def segment_hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """64-bit hashes of the byte runs between ``starts``, the last up to the end of ``data``.

    ``values`` gives each byte its part in the hash; bytes with the value 0 don't count.
    """
    data = data[starts[0] :]
    sizes = np.diff(starts, append=len(data) + starts[0])
    place = np.arange(len(data)) - np.repeat(starts - starts[0], sizes)
    parts = values[data] * _powers(int(sizes.max()))[place]
    return mix(np.add.reduceat(parts, starts - starts[0]))


def gram_hashes(words: np.ndarray, gaps: tuple[int, ...]) -> np.ndarray:
    """Hash the word at every position together with those ``gaps`` further on."""
    n = len(words) - max(gaps)
    if n <= 0:
        return np.empty(0, np.uint64)
    out = words[:n].copy()
    for gap in gaps:
        out = mix(out * np.uint64(_BASE) + words[gap : gap + n])
    return out
