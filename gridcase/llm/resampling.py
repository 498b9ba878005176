"""Importance resampling: draws the documents that are most like a target text collection.

Every run of one to three words falls into one of a fixed number of buckets. A
bucket's gain is the logarithm of how much more frequent it is in the target
than in the documents; a document's weight adds up the gains of its runs.
Gumbel noise on the weights makes taking the highest scores a weighted draw
without replacement.

The draw never sorts the collection. Random pivots, with exact counts of the
rows before and at each, narrow down to the last score that is drawn, and only
the documents up to it are sorted and ranked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcase.llm.checksums import WordChecksums, add_byte
from gridcase.llm.textbatch import ALPHANUMERIC, LOWER, Words, add_columns, unused_name, word_blocks
from gridcase.session import stored

BUCKETS = 10_000
SEED = 42
PIVOTS = 31
PLACES = 33  # low bits of monotonically_increasing_id that count rows within a partition


def run_buckets(words: Words, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The buckets of all runs of one, two and three words, with the place of each run's last word.

    A bucket is the CRC-32 of the run's words, joined by one space, modulo ``buckets``.
    """
    appended = WordChecksums(LOWER[words.data], words.starts, words.ends)
    place = np.arange(len(words.starts)) - np.repeat(words.first[:-1], words.counts)
    checksums = appended.after(np.zeros(len(place), np.uint32))
    for before in range(3):
        last = np.flatnonzero(place >= before)
        yield checksums[last] % np.uint32(buckets), last
        if before < 2:
            checksums = appended.after(add_byte(np.roll(checksums, 1), 0x20))


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all ``texts`` (column ``text``) fall into each bucket.

    Each task counts its own rows; one row per bucket reaches the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, words in word_blocks(batch.column(0), ALPHANUMERIC, lower=True):
                for found, _ in run_buckets(words, buckets):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    summed = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in summed.toLocalIterator():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares, rounded down."""
    size, all_documents, all_target = len(documents), float(documents.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_documents + size) / ((s + 1.0) * (all_target + size))))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def score(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, seed: int = SEED, drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` without ``drop``, with ``n_words``, ``n_features``, ``weight`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``. ``n_features`` is the
    number of runs in a text. Null and empty texts have no runs and weight 0.
    The noise depends on ``doc_id`` and ``seed`` alone, a null id counting as an
    empty one. Columns of ``docs`` with the name of a new one are replaced.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))

    def weigh(texts: pa.Array) -> list:
        n_words, weights = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for first, words in word_blocks(texts, ALPHANUMERIC, lower=True):
            gained = np.zeros(len(words.starts) + 1, np.int64)
            for found, last in run_buckets(words, buckets):
                gained[last + 1] += gains[found]
            sums = np.cumsum(gained)[words.first]
            n_words[first:first + len(sums) - 1] = words.counts
            weights[first:first + len(sums) - 1] = np.diff(sums)
        n_features = n_words + np.maximum(n_words - 1, 0) + np.maximum(n_words - 2, 0)
        return [pa.array(n_words), pa.array(n_features), pa.array(weights)]

    weighed = add_columns(docs, "text", "n_words long, n_features long, weight long", weigh, drop)
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))


def kth_smallest(rows: DataFrame, order: list[F.Column], k: int) -> F.Column:
    """The ``k``-th smallest key of ``rows`` by the columns ``order``, from 1, as a struct to compare with.

    Each turn draws up to ``PIVOTS`` random keys between the bounds so far and counts
    the rows before and at each of them in one pass, which narrows the bounds
    about thirtyfold. ``rows`` must have at least ``k`` rows.
    """
    keys = rows.select(F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)]).alias("key"))
    types = [f.dataType for f in keys.schema["key"].dataType.fields]
    literal = lambda key: F.struct(*[F.lit(v).cast(t).alias(f"k{i}") for i, (v, t) in enumerate(zip(key, types))])
    above, below, turn = F.lit(True), F.lit(True), 0
    while True:
        drawn = keys.filter(above & below).orderBy(F.rand(turn)).limit(PIVOTS).distinct().orderBy("key")
        pivots, turn = [literal(r.key) for r in drawn.collect()], turn + 1
        counts = keys.agg(*[F.count_if(F.col("key") < p) for p in pivots], *[F.count_if(F.col("key") == p) for p in pivots]).first()
        for pivot, before, equal in zip(pivots, counts, counts[len(pivots):]):
            if before < k <= before + equal:
                return pivot
            if before >= k:
                below = F.col("key") < pivot
                break
            above = F.col("key") > pivot


def ranked(rows: DataFrame, order: list[F.Column]) -> DataFrame:
    """``rows`` with ``rank``: 1, 2, 3 ... by the columns ``order``, equal rows in any order.

    Rows are numbered within each range of one distributed sort, after the
    number of rows in the ranges before. Only those numbers, one per range, are
    gathered.
    """
    place, range_, start = (unused_name(rows, n) for n in ("place", "range", "start"))
    placed = stored(rows.orderBy(*order).withColumn(place, F.monotonically_increasing_id()))
    part = F.shiftright(place, PLACES)
    before, offsets = 0, []
    for row in placed.groupBy(part.alias("part")).count().orderBy("part").collect():
        offsets.append((row.part, before))
        before += row["count"]
    ranges = rows.sparkSession.createDataFrame(offsets, f"`{range_}` long, `{start}` long")
    within = F.col(place) - F.shiftleft(part, PLACES)
    return (placed.join(F.broadcast(ranges), part == F.col(range_))
            .withColumn("rank", F.col(start) + within + 1).drop(place, range_, start))


def draw(scored: DataFrame, percent: int = 5, min_words: int = 20) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3 ... for drawn rows, null for the others.

    Of the N rows with at least ``min_words`` words, those with the highest
    ``percent`` * N / 100 scores (rounded down) are drawn; of equal scores the
    smaller ``doc_id`` goes first, null before all. Of rows equal in both, any may
    be the last one drawn. A column ``rank`` of ``scored`` is replaced.
    """
    scored = stored(scored.drop("rank"))
    able = scored.filter(F.col("n_words") >= min_words)
    number = able.count() * percent // 100
    undrawn = F.lit(None).cast("long")
    if not number:
        return scored.withColumn("rank", undrawn)
    order = [-F.col("score"), F.col("doc_id")]
    first = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)]) <= kth_smallest(able, order, number)
    able = F.col("n_words") >= min_words
    winners = ranked(scored.filter(able & first), order)
    return (winners.withColumn("rank", F.when(F.col("rank") <= number, F.col("rank")))
            .unionByName(scored.filter(~(able & first)).withColumn("rank", undrawn)))


def document_resample(spark: SparkSession, root: str) -> DataFrame:
    """Draws one document in twenty by likeness to the benchmark texts."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    drawn = draw(score(docs, spark.read.parquet(f"{root}/benchmark.parquet"), drop=("text",)))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
