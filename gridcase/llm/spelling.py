"""Groups spelling variants: rare words one edit away from a much more frequent one.

An edit lies in one of a few parts of a word, and what stands before and behind
that part stays the same. So each word is listed once per part, under its other
characters, and only words of one list are compared. Lists are laid side by side
in padded matrices of code points, tile by tile: where the common prefix and the
common suffix of two words together reach the longer length less one, the words
are a single edit apart. Long lists are cut into blocks, and every pair of
blocks becomes a list of its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcase.llm.checksums import WordChecksums
from gridcase.llm.textbatch import LOWER, Words, text_blocks
from gridcase.session import stored

MIN_LENGTH = 6
MIN_COUNT = 5
DOMINANCE = 5  # a form is at least this many times as frequent as its variants
NOISE = 199  # one word in this many loses a character
PARTS = 3
TILE = 128  # words laid into one matrix; a longer list has one of its own
BLOCK = 512  # words of a list from which on it is cut
LATIN = 0xC3  # first byte of the characters U+00C0 to U+00FF in UTF-8


def letter_runs(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Runs of the letters a to z and U+00C0 to U+00FF in texts of small letters."""
    letters = (data >= 97) & (data <= 122) | (data == LATIN)
    letters[1:] |= data[:-1] == LATIN
    return Words(letters.view(np.uint8), bounds, np.arange(256) == 1, lower=False)


def _strings(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive strings of the given byte lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data)))


def noisy_words(data: np.ndarray, bounds: np.ndarray, ids: list[str], min_length: int) -> pa.Array:
    """The words of at least ``min_length`` characters in a block of texts, with made-up typing errors.

    A word loses a character where the CRC-32 of its text's id, a colon and the
    word can be divided by ``NOISE``; the checksum also says which one.
    """
    data = LOWER[data]
    runs = letter_runs(data, bounds)
    begun = np.array([zlib.crc32(f"{i}:".encode()) for i in ids], np.uint32)
    checksums = WordChecksums(data, runs.starts, runs.ends).after(np.repeat(begun, runs.counts))
    sizes, two_bytes = runs.ends - runs.starts, np.concatenate([[0], np.cumsum(data == LATIN)])
    lengths = sizes - (two_bytes[runs.ends] - two_bytes[runs.starts])
    hit = checksums % NOISE == 0
    kept = ~hit & (lengths >= min_length)
    plain = _strings(data[runs.data == 1][np.repeat(kept, sizes)], sizes[kept])
    changed = []
    for i in np.flatnonzero(hit & (lengths > min_length)):
        word, place = data[runs.starts[i]:runs.ends[i]].tobytes().decode(), int(checksums[i]) % int(lengths[i])
        changed.append(word[:place] + word[place + 1:])
    return pa.concat_arrays([plain, pa.array(changed, pa.large_string())])


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and its number ``n`` of occurrences in all texts, see ``noisy_words``.

    Leaves out words with fewer than ``min_count``. Null texts have no words; a
    null ``doc_id`` counts as an empty one.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column(0).to_pylist(), []
            for first, data, bounds in text_blocks(batch.column(1)):
                words = noisy_words(data, bounds, ids[first:first + len(bounds) - 1], min_length)
                found.append(pa.Table.from_struct_array(words.value_counts()))
            if found:
                summed = pa.concat_tables(found).group_by("values").aggregate([("counts", "sum")])
                columns = [summed["values"].cast(pa.string()), summed["counts_sum"]]
                yield from pa.table(columns, ["word", "n"]).combine_chunks().to_batches()

    texts = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text")
    counted = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.filter(F.col("n") >= min_count)


def _lists(words: DataFrame) -> DataFrame:
    """Each word once per list (column ``list``) in which its near words may stand.

    A list is named after the longer length of a pair, the part that may differ and
    the characters around that part. Lists of over ``BLOCK`` words are dealt into
    blocks, and each pair of blocks is a list.
    """
    length = F.length("word")
    names = []
    for longer in (length, length + 1):
        for part in range(PARTS):
            before, behind = F.floor(longer * part / PARTS), longer - F.floor(longer * (part + 1) / PARTS)
            names.append(F.concat_ws(" ", F.lpad(longer.cast("string"), 9, "0"), F.lit(str(part)), F.substring("word", F.lit(1), before),
                                     F.substring("word", length - behind + 1, behind)))
    listed = words.select("word", "n", F.explode(F.array(*names)).alias("list"))
    # Spark knows the stored table's size and sends it to all tasks if it is small.
    long = stored(listed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).filter("blocks > 1"))
    block, other = F.pmod(F.xxhash64("word"), F.col("blocks")), F.col("other")
    dealt = listed.join(long, "list", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    return dealt.select("word", "n", "list", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "word", "n", F.when(F.col("block") + other == 0, F.col("list")).otherwise(
            F.concat_ws(" ", "list", F.least("block", "other"), F.greatest("block", "other"))).alias("list"))


def _common(codes: np.ndarray) -> np.ndarray:
    """How many leading columns each pair of rows has in common."""
    same = np.ones((len(codes), len(codes)), bool)
    length = np.zeros(same.shape, np.int32)
    np.fill_diagonal(same, False)
    for column in codes.T:
        same &= column[:, None] == column
        if not same.any():
            break
        length += same
    return length


def single_edits(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The places of all pairs of ``words`` that are one edit apart, in both orders."""
    lengths = np.array([len(w) for w in words])
    width = int(lengths.max())
    codes = np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)
    # The same rows with their last characters in line.
    from_end = np.take_along_axis(codes, (lengths[:, None] - 1 - np.arange(width)) % width, 1)
    from_end[np.arange(width) >= lengths[:, None]] = 0
    longer = np.maximum(lengths[:, None], lengths)
    prefix = _common(codes)
    one_edit = (prefix + _common(from_end) >= longer - 1) & (prefix < longer)  # a word may stand here twice
    np.fill_diagonal(one_edit, False)
    return np.nonzero(one_edit & (abs(lengths[:, None] - lengths) <= 1))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (distinct ``word``, with ``n``) that differ by one inserted, deleted or replaced character.

    Returns ``word``, ``near`` and ``near_n``, each pair in both orders. Holds for
    words of at least ``PARTS`` characters.
    """
    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        names = rows["list"].combine_chunks()
        starts = np.flatnonzero(np.concatenate([[True], pc.not_equal(names[1:], names[:-1]).to_numpy(zero_copy_only=False), [True]]))
        sizes = np.diff(starts)
        shared = rows.filter(pa.array(np.repeat(sizes > 1, sizes)))
        ends = np.cumsum(sizes[sizes > 1])
        texts, counts = shared["word"].to_pylist(), shared["n"].to_numpy()
        found, start = [], 0
        while start < len(texts):
            # Whole lists up to the tile's size, or one longer list.
            end = int(ends[max(np.searchsorted(ends, start + TILE, "right") - 1, np.searchsorted(ends, start, "right"))])
            left, right = single_edits(texts[start:end])
            found += [(texts[start + a], texts[start + b], int(counts[start + b])) for a, b in zip(left.tolist(), right.tolist())]
            start = end
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*dict.fromkeys(found))], ["word", "near", "near_n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest else rows
            if not len(rows):
                continue
            # The last list may go on in the next batch.
            last = pc.index(rows["list"], rows["list"][-1]).as_py()
            rest = rows.slice(last)
            if last:
                yield from compare(rows.slice(0, last))
        if rest:
            yield from compare(rest)

    sorted_lists = _lists(words).repartition("list").sortWithinPartitions("list")
    return sorted_lists.mapInArrow(run, "word string, near string, near_n long").distinct()


def variants(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """Each of ``words`` with its number of near words and the form that it is a variant of.

    ``form`` is the near word with the largest ``n``, of equal ones the first in
    code-point order, if that is at least ``dominance`` times the word's own; else null.
    ``root`` is where following the forms ends, the word itself if it has none.
    """
    words = stored(words)
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))).alias("best"))
    found = stored(words.join(best, "word", "left").withColumn("is_variant", -F.col("best.n") >= dominance * F.col("n")).select(
        "word", F.when(F.col("is_variant"), F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("is_variant"), -F.col("best.n")).alias("form_n")))
    # Forms get more frequent from step to step, so the paths are short, and each turn doubles how far they reach.
    roots = stored(found.filter("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def word_variants(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return variants(count_words(spark.read.parquet(f"{root}/documents.parquet")))
