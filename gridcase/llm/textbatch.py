"""Helpers for operators that read whole texts in Arrow batches.

``add_columns`` runs a function over the text column of each Arrow batch and
appends what it returns. ``Words`` holds the words of many texts at once, as
arrays of byte positions in UTF-8, with 64-bit hashes of words and of windows
of words. All word separators used here are ASCII, so splitting bytes gives
the same words as splitting characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 20
POWERS = 1 << 20  # tables of powers grow by this many


def add_columns(df: DataFrame, text: str, schema: str,
                compute: Callable[[pa.Array], list], drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` without ``drop``, with the columns of ``schema`` computed from ``text``.

    ``compute`` gets the texts of a batch as a string array and returns one
    array per new column. A column of ``df`` that has the name of a new column
    is replaced by it.
    """
    new = T._parse_datatype_string(schema)
    names = {f.name.lower() for f in new.fields}
    kept = [f for f in df.schema.fields if f.name not in drop and f.name.lower() not in names]
    kept_names = [f.name for f in kept]
    used = list(dict.fromkeys([*kept_names, text]))
    at = used.index(text)
    # Numbered names on the way to Python, which cannot take a name with a dot.
    read = df.select(*[F.col(f"`{n}`").alias(f"c{i}") for i, n in enumerate(used)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns[:len(kept_names)]
            found = compute(batch.column(at))
            yield pa.RecordBatch.from_arrays([*columns, *found], [*kept_names, *new.names])
            del batch, columns, found
            pa.default_memory_pool().release_unused()  # workers live on after the task

    return read.mapInArrow(run, T.StructType([*kept, *new.fields]))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text starts; null is empty."""
    column = texts.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _is_word(separator: Callable[[int], bool]) -> np.ndarray:
    return np.array([not separator(b) for b in range(256)])


# Words between white space, and words of digits, letters and all non-ASCII.
SPACED = _is_word(lambda b: b == 0x20 or 0x09 <= b <= 0x0D)
ALPHANUMERIC = _is_word(lambda b: b < 0x80 and not chr(b).isalnum())


# What lower-casing A to Z makes of each byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole word."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_table(lane: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and their inverses."""
    base = (int(mix(np.array([lane + 1], np.uint64))[0]) & ~7) | 5
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        powers = np.full(size, b, np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers))
    return out[0], out[1]


_kept_powers = lru_cache(maxsize=4)(_power_table)


def _spans(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, lane: int) -> np.ndarray:
    """A polynomial hash of ``codes[start:end]`` for each span."""
    size = max(1, -(-len(codes) // POWERS)) * POWERS
    # Tables for a very long text are not kept: workers live on, and so would the memory.
    powers, inverse = (_kept_powers if size <= 2 * POWERS else _power_table)(lane, size)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers[:len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


@lru_cache(maxsize=16)
def _byte_codes(lane: int, lower: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * lane))
    if lower:
        codes[65:91] = codes[97:123]
    return codes


class Words:
    """The words of consecutive texts.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text
    ``i`` are those from ``first[i]`` up to ``first[i + 1]``.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray, lower: bool):
        self.data, self.bounds, self.lower = data, bounds, lower
        inside = is_word[data]
        begins, stops = inside.copy(), inside.copy()
        if len(data):
            begins[1:] &= ~inside[:-1]
            stops[:-1] &= ~inside[1:]
            filled = bounds[1:] > bounds[:-1]
            begins[bounds[:-1][filled]] = inside[bounds[:-1][filled]]
            stops[bounds[1:][filled] - 1] = inside[bounds[1:][filled] - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, bounds)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, lane: int = 0) -> np.ndarray:
        """A 64-bit hash per word; lanes are independent hash functions."""
        return _spans(_byte_codes(lane, self.lower)[self.data], self.starts, self.ends, lane)

    def text_of(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def window_hashes(words: np.ndarray, size: int, lane: int = 0) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` consecutive word hashes."""
    starts = np.arange(max(0, len(words) - size + 1))
    return _spans(words, starts, starts + size, lane + 7)


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The number of each block's first text, its bytes, and where its texts start in them."""
    data, offsets = utf8(texts)
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        bounds = offsets[first:last + 1]
        yield first, data[bounds[0]:bounds[-1]], bounds - bounds[0]
        first = last


def word_blocks(texts: pa.Array, is_word: np.ndarray, lower: bool = False,
                block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, Words]]:
    """The words of all texts, about ``block_bytes`` of text at a time.

    Yields the number of the block's first text with its words. A text is
    never cut: a longer one has a block of its own.
    """
    for first, data, bounds in text_blocks(texts, block_bytes):
        yield first, Words(data, bounds, is_word, lower)
