"""Removal of passages that a corpus repeats, by hashed windows in groups of equal prefix.

A word is removed if it lies in a window of 35 words that also starts
elsewhere. A suffix tree over all texts would have those windows at its internal
nodes of 35 words or more. No tree is built, since only equality over 35 words
decides:

1. Most suffixes are unique and can be ruled out. Each window has an anchor,
   the smallest of its runs of eight words, so equal windows have equal
   anchors in the same place. Windows next to each other mostly share one, and
   only the anchors are compared across the corpus. Where a whole stretch of
   windows around an anchor repeats, all of them are settled at once.
2. The suffixes left are split by prefix: 12 words, and 24 or all 35 where so
   many suffixes share the prefix that they would not fit in memory.
3. Each group is sorted by its hashes. Neighbours that agree over 35 words are
   repeats, and their windows are marked.

Words are compared by 64-bit hashes, at least two independent ones per window.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcase.session import stored
from gridcase.llm.textbatch import SPACED, _spans, add_columns, window_hashes, word_blocks

WINDOW = 35
ANCHOR = 8
# Prefixes of these lengths part the suffixes; each is a hash column.
PREFIXES = (12, 24, 35)
PREFIX_COLUMNS = ["p0", "p1", "p2"]
# Suffixes that may share a group before its prefix gets longer; at least a
# 100,000th of all, so that at most so many prefixes are ever called large.
GROUP_ROWS = 20_000
KEY = ["doc_id", "text_key"]


def window_anchors(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of windows with one anchor: first window, number of windows, anchor hash."""
    none = np.zeros(0, np.int64)
    if len(hashes) < WINDOW:
        return none, none, none.view(np.uint64)
    runs = window_hashes(hashes, ANCHOR)
    least, place, width, wanted = runs, np.arange(len(runs)), 1, WINDOW - ANCHOR + 1
    while width < wanted:  # the leftmost smallest of twice as many runs, then of all
        step = min(width, wanted - width)
        left, right = least[:-step], least[step:]
        later = right < left
        least, place = np.where(later, right, left), np.where(later, place[step:], place[:-step])
        width += step
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts = np.flatnonzero(text[:len(place)] == text[WINDOW - 1:])
    if not len(starts):
        return none, none, none.view(np.uint64)
    # A window's anchor lies in its own text, so another text has another anchor.
    begins = np.flatnonzero(np.diff(place[starts], prepend=-1))
    return starts[begins], np.diff(np.append(begins, len(starts))), runs[place[starts[begins]]]


def _word_columns(column: pa.Array) -> list:
    """Number of words, digest of the words, and the anchored stretches of each text."""
    counts, digests, sizes, parts = [], [], [], []
    texts = column.cast(pa.large_binary()).to_pylist()
    for begin, words in word_blocks(column, SPACED):
        hashes = words.hashes()
        start, size, anchor = window_anchors(hashes, words.first)
        stretch = _spans(hashes, start, start + size + WINDOW - 1, 3)
        own = words.text_of()[start]
        parts.append((start - words.first[own], size, anchor.view(np.int64), stretch.view(np.int64)))
        sizes.append(np.bincount(own, minlength=len(words.first) - 1))
        counts.append(words.counts)
        digests += [sha256(b" ".join((t or b"").split())).hexdigest() for t in texts[begin:begin + len(words.counts)]]
    empty = [np.zeros(0, np.int64)]
    fields = [pa.array(np.concatenate([*x, *empty]), pa.int64()) for x in zip(*parts)] or [pa.array([], pa.int64())] * 4
    offsets = np.append(0, np.cumsum(np.concatenate([*sizes, *empty])))
    stretches = pa.StructArray.from_arrays(fields, ["first", "size", "anchor", "stretch"])
    return [pa.array(np.concatenate([*counts, *empty]), pa.int64()), pa.array(digests, pa.string()),
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), stretches)]


def _suffix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the first 12, 24 and 35 words of the suffixes that are still open."""
    for batch in batches:
        ranges = batch.column("open").to_pylist()
        for begin, words in word_blocks(batch.column("text"), SPACED):
            hashes = words.hashes(1)
            own, starts = [], []
            for i in range(len(words.counts)):
                for stretch in ranges[begin + i] or ():
                    starts.append(np.arange(stretch["first"], stretch["first"] + stretch["size"]) + words.first[i])
                    own.append(np.full(stretch["size"], i))
            if not starts:
                continue
            starts, own = np.concatenate(starts), np.concatenate(own)
            rows = pa.array(own + begin)
            ends = [0, *PREFIXES]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), batch.column("text_key").take(rows), pa.array(starts - words.first[own]),
                 *(pa.array(_spans(hashes, starts + a, starts + b, 1).view(np.int64)) for a, b in zip(ends, ends[1:]))],
                [*KEY, "first", *PREFIX_COLUMNS])


def _deep_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From suffixes in order, those that agree with a neighbour over the whole window."""
    held = None  # the last suffix of the batch before, and whether it was given out
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.Table.from_batches([held[0], batch]).combine_chunks().to_batches()[0]
        same = np.ones(batch.num_rows - 1, bool)
        for name in PREFIX_COLUMNS:
            values = batch.column(name).to_numpy()
            same &= values[1:] == values[:-1]
        deep = np.append(same, False) | np.append(False, same)
        last = batch.slice(batch.num_rows - 1)
        given = bool(deep[-1])
        if held is not None and held[1]:
            deep[0] = False
        held = (last, given)
        yield batch.filter(pa.array(deep)).select([*KEY, "first"])


def repeated_suffixes(suffixes: DataFrame) -> DataFrame:
    """The suffixes (``doc_id``, ``text_key``, ``first``) whose window starts elsewhere too.

    ``suffixes`` is a stored table. Groups are keyed by the shortest prefix
    that few enough suffixes share. A window that is itself too frequent needs
    no tree: all its suffixes are repeated.
    """
    most = max(GROUP_ROWS, suffixes.count() // 100_000)
    keyed = suffixes.withColumn("large", F.lit(0))
    for depth in range(1, len(PREFIXES) + 1):
        prefix = PREFIX_COLUMNS[:depth]
        large = (keyed.filter(F.col("large") == depth - 1).groupBy(*prefix).count()
                 .filter(F.col("count") > most).select(*prefix, F.lit(True).alias("more")))
        # At most 100,000 prefixes can have that many suffixes.
        keyed = (keyed.join(F.broadcast(stored(large)), prefix, "left")
                 .withColumn("large", F.when(F.col("more") & (F.col("large") == depth - 1), depth).otherwise(F.col("large")))
                 .drop("more"))
    longer = [F.when(F.col("large") >= i, F.col(c)) for i, c in enumerate(PREFIX_COLUMNS[1:], 1)]
    grouped = (keyed.filter(F.col("large") < len(PREFIXES)).withColumn("group", F.xxhash64("p0", *longer))
               .repartition("group").sortWithinPartitions(*PREFIX_COLUMNS))
    kept = [*KEY, "first"]
    deep = grouped.select(*kept, *PREFIX_COLUMNS).mapInArrow(_deep_nodes, suffixes.select(*kept).schema)
    return deep.unionByName(keyed.filter(F.col("large") == len(PREFIXES)).select(*kept))


def _kept_words(column: pa.Array) -> list:
    """Words removed, digest of the rest, and the rest, of texts with spans."""
    removed, digests, texts = [], [], []
    for text, spans in zip(column.field("text").to_pylist(), column.field("spans").to_pylist()):
        words = (text or "").encode().split()
        keep = np.ones(len(words), bool)
        for span in spans:
            keep[span["first"]:span["last"]] = False
        rest = b" ".join([words[i] for i in np.flatnonzero(keep)])
        removed.append(int(len(words) - keep.sum()))
        digests.append(sha256(rest).hexdigest())
        texts.append(rest.decode())
    return [pa.array(removed, pa.int64()), pa.array(digests, pa.string()), pa.array(texts, pa.string())]


def remove_repeats(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Finds and cuts passages of 35 words and more that occur twice or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are not used. Returns one
    row per row (``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256``, the digest
    of the kept words joined by spaces), and the texts that changed
    (``doc_id``, ``text_key``, ``kept_text``). All occurrences go, the first one
    too, judged on the texts as they came. Null and empty texts have no words,
    and texts under 35 words lose none. A repeated row repeats all its windows.
    """
    read = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    schema = "n_words long, full_sha256 string, stretches array<struct<first:long,size:long,anchor:long,stretch:long>>"
    texts = stored(add_columns(read, "text", schema, _word_columns, drop=("text",)))
    anchors = texts.select(*KEY, F.inline("stretches"))

    # Most anchors are unique; they go first, by counting nothing but hashes.
    common = stored(anchors.groupBy("anchor").count().filter("count > 1").select("anchor"))
    live = stored(anchors.join(common, "anchor"))
    same = ["anchor", "stretch"]
    place = F.xxhash64(*KEY, "first")
    counts = stored(live.groupBy(*same).agg(F.count("*").alias("n"), F.min(place).alias("sample")))
    kinds = stored(counts.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1"))
    repeated = stored(counts.join(kinds, "anchor", "left").filter("n > 1 or kinds > 1"))
    # One stretch of each kind stands for all equal ones when windows are compared.
    judged = live.join(repeated, same).select(
        *KEY, F.struct("first", "size").alias("range"), (F.col("n") > 1).alias("whole"),
        (F.col("kinds").isNotNull() & ((F.col("n") == 1) | (F.col("sample") == place))).alias("open"))
    ranges = judged.groupBy(*KEY).agg(F.collect_set(F.when(F.col("whole"), F.col("range"))).alias("whole"),
                                      F.collect_set(F.when(F.col("open"), F.col("range"))).alias("open"))
    touched = stored(_with_key(read, ranges, "inner").dropDuplicates(KEY))

    suffixes = stored(touched.filter(F.size("open") > 0).select(*KEY, "text", "open").mapInArrow(
        _suffix_rows, docs.select("doc_id", *(F.lit(0).cast("long").alias(c) for c in ("text_key", "first", *PREFIX_COLUMNS))).schema))
    starts = repeated_suffixes(suffixes).groupBy(*KEY).agg(F.collect_set("first").alias("starts"))
    window = F.transform("starts", lambda s: F.struct(s.alias("first"), (s + WINDOW).alias("last")))
    whole = F.transform("whole", lambda r: F.struct(r["first"].alias("first"), (r["first"] + r["size"] + WINDOW - 1).alias("last")))
    none = F.array().cast("array<struct<first:long,last:long>>")
    spans = F.concat(whole, F.coalesce(window, none))
    cut = _with_key(touched.select(*KEY, "text", "whole"), starts, "left").select(
        *KEY, F.struct("text", spans.alias("spans")).alias("cut")).filter(F.size("cut.spans") > 0)
    changed = stored(add_columns(cut, "cut", "n_removed long, kept_sha256 string, kept_text string", _kept_words, drop=("cut",)))
    result = _with_key(texts.drop("stretches"), changed.drop("kept_text"), "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("kept_sha256", "full_sha256").alias("kept_sha256"))
    return result, changed.select(*KEY, "kept_text")


def _with_key(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Joins on document and text hash, null ids being equal."""
    named = right.withColumnsRenamed({c: f"_{c}" for c in KEY})
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & F.col("text_key").eqNullSafe(F.col("_text_key"))
    return left.join(named, same, how).drop(*(f"_{c}" for c in KEY))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a digest of the rest."""
    return remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))[0]
