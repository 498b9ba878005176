"""Benchmark decontamination with an FM-index per shard of training text.

Each task indexes its documents shard by shard: the words that benchmark
phrases use become a symbol sequence, its Burrows-Wheeler transform is kept in
a wavelet matrix, and every phrase is found by backward search, all phrases at
once. Occurrences are located through sampled suffix positions, and
overlapping ones merge into removal spans.

Only stretches of text that a phrase could match are indexed: a word that no
phrase uses ends a stretch, and a stretch shorter than the shortest phrase
cannot hold one. Nothing is lost by leaving those out.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcase.llm.textbatch import ALPHANUMERIC, add_columns, word_blocks

WINDOW = 10
SHARD_BYTES = 2 << 20
# Benchmark text sent to the tasks at once; larger benchmarks take several passes.
BLOCK_CHARS = 8_000_000
# The same words as ALPHANUMERIC, in a text whose capitals are still there.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SAMPLE = 16


class WaveletMatrix:
    """Counts of a symbol before a position, for many symbols and positions at once."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.bits = bits
        self.zeros = []  # per level, the zero bits before each position
        for level in range(bits - 1, -1, -1):
            bit = (symbols >> level) & 1
            before = np.zeros(len(symbols) + 1, np.int64)
            np.cumsum(1 - bit, out=before[1:])
            self.zeros.append(before)
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        first, last = np.zeros(len(positions), np.int64), positions
        for before, level in zip(self.zeros, range(self.bits - 1, -1, -1)):
            one = (symbols >> level) & 1 == 1
            a, b = before[first], before[last]
            first = np.where(one, before[-1] + first - a, a)
            last = np.where(one, before[-1] + last - b, b)
        return last - first


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The suffixes in order, by prefix doubling; each 0 is a different, smallest symbol."""
    ends = symbols == 0
    ranks = np.where(ends, np.cumsum(ends) - 1, symbols + int(ends.sum()))
    step = 1
    while True:
        following = np.zeros(len(ranks), np.int64)
        following[:-step] = ranks[step:] + 1
        keys = ranks * (int(ranks.max()) + 2 + len(ranks)) + following
        order = np.argsort(keys, kind="stable")
        new = np.zeros(len(ranks), np.int64)
        new[order[1:]] = np.cumsum(np.diff(keys[order]) != 0)
        if new[order[-1]] == len(ranks) - 1:
            return order
        ranks, step = new, 2 * step


class FMIndex:
    """A searchable index of stretches of symbols 1 and up, each ended by a 0."""

    def __init__(self, symbols: np.ndarray, bits: int):
        order = suffix_order(symbols)
        self.transform = symbols[order - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=1 << bits))])
        self.wavelet = WaveletMatrix(self.transform, bits)
        # Positions are kept for every SAMPLE-th symbol and the first of a stretch.
        kept = (order % SAMPLE == 0) | (self.transform == 0)
        self.position = np.where(kept, order, -1)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the sorted suffixes that start with each phrase: first and end."""
        first = np.zeros(len(phrases), np.int64)
        end = np.full(len(phrases), len(self.transform), np.int64)
        live = np.arange(len(phrases))
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbols = phrases[live, column]
            first[live] = self.smaller[symbols] + self.wavelet.rank(symbols, first[live])
            end[live] = self.smaller[symbols] + self.wavelet.rank(symbols, end[live])
            live = live[end[live] > first[live]]
        return first, np.maximum(first, end)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes of these rows start: steps back to a sampled one."""
        found, rows = np.zeros(len(rows), np.int64), rows.copy()
        live, steps = np.arange(len(rows)), 0
        while len(live):
            position = self.position[rows[live]]
            known = position >= 0
            found[live[known]] = position[known] + steps
            live = live[~known]
            symbols = self.transform[rows[live]]
            rows[live] = self.smaller[symbols] + self.wavelet.rank(symbols, rows[live])
            steps += 1
        return found


class Phrases:
    """The distinct windows of benchmark items, and which items have each."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        texts = pa.array([text for _, text in items], pa.string())
        owners: dict[bytes, set[int]] = {}
        for first, words in word_blocks(texts, ALPHANUMERIC, lower=True):
            hashes = words.hashes()
            for i in range(len(words.first) - 1):
                own = hashes[words.first[i]:words.first[i + 1]]
                for start in range(max(1, len(own) - window + 1) if len(own) else 0):
                    owners.setdefault(own[start:start + window].tobytes(), set()).add(first + i)
        self.ids = np.array([item or "" for item, _ in items], object)
        self.named = np.array([item is not None for item, _ in items], bool)
        self.vocabulary = np.unique(np.frombuffer(b"".join(owners), np.uint64))
        self.bits = int(len(self.vocabulary)).bit_length()
        self.groups = []  # by length: phrases as rows of symbols, and their items
        for size in sorted({len(phrase) // 8 for phrase in owners}):
            own = [phrase for phrase in owners if len(phrase) == 8 * size]
            rows = np.frombuffer(b"".join(own), np.uint64).reshape(-1, size)
            self.groups.append((np.searchsorted(self.vocabulary, rows) + 1, [sorted(owners[p]) for p in own]))
        self.shortest = min((rows.shape[1] for rows, _ in self.groups), default=0)

    def occurrences(self, hashes: np.ndarray, text_of: np.ndarray):
        """Yields (start words, phrase length, phrase numbers, items of each phrase)."""
        if not self.groups or not len(hashes):
            return
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == hashes
        begins, stops = known.copy(), known.copy()
        apart = text_of[1:] != text_of[:-1]
        begins[1:] &= ~known[:-1] | apart
        stops[:-1] &= ~known[1:] | apart
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        long = ends - starts >= self.shortest
        starts, sizes = starts[long], (ends - starts)[long]
        if not len(starts):
            return
        places = np.repeat(starts - np.cumsum(sizes + 1) + sizes + 1, sizes + 1) + np.arange((sizes + 1).sum())
        symbols = np.append(at, 0)[places] + 1
        symbols[np.cumsum(sizes + 1) - 1] = 0
        index = FMIndex(symbols, self.bits)
        for phrases, items in self.groups:
            first, end = index.search(phrases)
            found = np.repeat(np.arange(len(phrases)), end - first)
            if len(found):
                rows = np.arange(len(found)) + np.repeat(first - np.cumsum(end - first) + end - first, end - first)
                yield places[index.locate(rows)], phrases.shape[1], found, items


def _merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """The union of spans, touching ones joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(zip(starts.tolist(), ends.tolist())):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def _find(docs: DataFrame, text: str, phrases: Phrases) -> DataFrame:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def compute(column: pa.Array) -> list:
        counts, spans, items = [], [], []
        for _, words in word_blocks(column, ALPHANUMERIC, lower=True, block_bytes=SHARD_BYTES):
            text_of = words.text_of()
            hits: dict[int, list] = {}
            owners: dict[int, set[str]] = {}
            for starts, size, found, phrase_items in phrases.occurrences(words.hashes(), text_of):
                for start, phrase in zip(starts.tolist(), found.tolist()):
                    own = int(text_of[start])
                    hits.setdefault(own, []).append((start - int(words.first[own]), size))
                    owners.setdefault(own, set()).update(
                        phrases.ids[i] for i in phrase_items[phrase] if phrases.named[i])
            counts.append(words.counts)
            for i in range(len(words.first) - 1):
                own = np.array(hits.get(i, []), np.int64).reshape(-1, 2)
                spans.append([dict(start=a, end=b) for a, b in _merged(own[:, 0], own.sum(axis=1))])
                items.append(sorted(owners.get(i, ())))
        return [pa.array(np.concatenate([*counts, np.zeros(0, np.int64)]), pa.int64()),
                pa.array(spans, pa.list_(span)), pa.array(items, pa.list_(pa.string()))]

    return add_columns(docs, text, "n_words long, hits array<struct<start:long,end:long>>, "
                       "items array<string>", compute)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                   window: int = WINDOW) -> DataFrame:
    """``docs`` with the benchmark passages in each whole text.

    Adds ``n_words``, ``hits`` (spans of words, end exclusive, inside some
    occurrence of ``window`` consecutive words of an item) and ``items`` (the
    ids of those items as strings, sorted). An item with fewer words counts
    whole; one with none never occurs. An item without id is found but not
    listed. Null texts have no words. Columns of the same names are replaced.

    The benchmark is sent to the tasks in blocks of bounded size, one pass
    over the documents per block.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + int(chars) // BLOCK_CHARS
    out = docs
    for block in range(blocks):
        part = items if blocks == 1 else items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        phrases = Phrases([(r.item_id, r.text) for r in part.collect()], window)
        earlier = [] if block == 0 else ["hits", "items"]
        found = out.withColumnsRenamed({c: f"_{c}" for c in earlier})
        out = _find(found, text, phrases)
        if earlier:
            out = (out.withColumn("hits", _union_spans(F.concat("_hits", "hits")))
                   .withColumn("items", F.array_sort(F.array_union("_items", "items")))
                   .drop("_hits", "_items"))
    return out


def _union_spans(spans: F.Column) -> F.Column:
    """Sorted spans with overlapping and touching ones joined."""
    empty = F.array().cast("array<struct<start:long,end:long>>")

    def join(done: F.Column, span: F.Column) -> F.Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return (F.when(F.size(done) == 0, F.array(span))
                .when(span["start"] <= last["end"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))
                .otherwise(F.concat(done, F.array(span))))

    return F.aggregate(F.array_sort(spans), empty, join)


def remove_hits(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` of ``find_benchmark`` with the hit words cut out of the text.

    A line break takes the place of a cut passage. Texts without hits stay as
    they are, nulls included.
    """

    def cut(value: str, hits: list[dict]) -> str:
        words = [m.span() for m in WORD.finditer(value)]
        kept, at = [], 0
        for hit in hits:
            kept.append(value[at:words[hit["start"]][0]])
            at = words[hit["end"] - 1][1]
        return "\n".join([*kept, value[at:]])

    def run(batches):
        for batch in batches:
            place = batch.schema.get_field_index(text)
            hits = batch.column(batch.schema.get_field_index("hits")).to_pylist()
            if any(hits):
                texts = [cut(v, h) if h else v for v, h in zip(batch.column(place).to_pylist(), hits)]
                batch = batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))
            yield batch

    return docs.mapInArrow(run, docs.schema)


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which benchmark items every document holds, and how many of its words they take."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return find_benchmark(docs, benchmark).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))
