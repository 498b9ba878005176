"""Near-duplicate documents, by an inverted join over MinHash signatures.

A document is the set of its shingles, three words each unless asked otherwise.
Two documents are linked if their sets overlap by 85 % or more, or by another
limit asked for, and linked documents form groups.

A signature has coordinates that each join several minima, so sets that share
little rarely agree in one, and linked ones do in about every second. Both
numbers follow from the limit (see ``signature_shape``). Sets are posted under
their coordinate values; a pair must agree in ``MATCHES`` coordinates to be
worth comparing. That saves postings twice. A pair with enough matches meets
before the last coordinate, so that one is not posted. And a pair that agrees in an earlier coordinate is met there, so
later postings skip it. What is left is compared on the full sets.

Equal sets count as one from the start. In large groups of similar sets not
all pairs are met. First some hubs per posting are compared with everyone in
it, which merges most groups. Then the sets outside a posting's largest group
are compared with all that are not yet in their own group. So no link between
two groups is missed, and links inside a group are not all listed.

Each set also has a parity sketch: every shingle flips one of its bits. Two
sketches never differ in more bits than the sets have unshared shingles, which
rules out pairs in the join without losing a link.
"""

from __future__ import annotations

from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcase.llm.textbatch import SPACED, Words, add_columns, mix, unused_name, window_hashes, word_blocks
from gridcase.operators.components import connected_components
from gridcase.session import stored

SHINGLE = 3
SIMILARITY = 85  # per cent of the union
MATCHES = 2
MISSED = 1e-5  # highest probability that a pair at the limit has fewer matches
BLOCK = 256  # sets of a posting that one task compares with its hubs
HUBS = 16  # per posting
SKETCH = 16  # longs
POSTING = ["coordinate", "value"]


def signature_shape(similarity: int) -> tuple[int, int]:
    """Coordinates of a signature, and minima in each, for a limit in per cent.

    As many minima as let a pair at the limit agree in about half of the
    coordinates, and as few coordinates as keep its chance of being missed
    within ``MISSED``.
    """
    if not 0 < similarity <= 100:
        raise ValueError(f"a similarity of {similarity} per cent; it must be over 0 and at most 100")
    share = min(similarity, 99) / 100
    minima = min(16, max(1, round(log(0.5) / log(share))))
    agree, coordinates = share ** minima, MATCHES
    # Fewer than two matches: none, or one in any of the coordinates.
    while (1 - agree) ** (coordinates - 1) * (1 - agree + coordinates * agree) > MISSED:
        coordinates += 1
    return coordinates, minima


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted within it, and where each text begins."""
    hashes, counts = words.hashes(), words.counts
    windows = window_hashes(hashes, size)
    parts, sizes = [], np.zeros(len(counts), np.int64)
    for i in np.flatnonzero(counts):
        first, last = words.first[i], words.first[i + 1]
        own = windows[first:last - size + 1] if counts[i] >= size else window_hashes(hashes[first:last], int(counts[i]))
        own = np.unique(own)
        parts.append(own)
        sizes[i] = len(own)
    return np.concatenate([*parts, np.zeros(0, np.uint64)]), np.append(0, np.cumsum(sizes))


def _signatures(size: int, coordinates: int, minima: int):
    seeds = mix(np.arange(1, 2 * coordinates * minima + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    factors, shifts = seeds[::2] | np.uint64(1), seeds[1::2]

    def compute(column: pa.Array) -> list:
        counts, nodes, signatures = [], [], []
        for _, words in word_blocks(column, SPACED, lower=True):
            shingles, bounds = shingle_hashes(words, size)
            sizes = np.diff(bounds)
            filled = sizes > 0
            signature = np.zeros((len(sizes), coordinates), np.uint64)
            node = np.zeros((len(sizes), 2), np.uint64)
            if filled.any():
                starts = bounds[:-1][filled]
                for i, (factor, shift) in enumerate(zip(factors, shifts)):
                    least = np.minimum.reduceat(shingles * factor + shift, starts)
                    signature[filled, i // minima] = mix(signature[filled, i // minima] + least)
                node[filled, 0] = np.add.reduceat(shingles, starts)
                node[filled, 1] = np.add.reduceat(mix(shingles ^ seeds[0]), starts)
            counts.append(sizes)
            nodes += [row.tobytes() if ok else None for row, ok in zip(node, filled)]
            signatures.append(signature.view(np.int64))
        flat = np.concatenate([*signatures, np.zeros((0, coordinates), np.int64)]).ravel()
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, coordinates), pa.int32()), pa.array(flat))
        return [pa.array(np.concatenate([*counts, np.zeros(0, np.int64)]), pa.int64()), pa.array(nodes, pa.binary()), lists]

    return compute


def _sketches(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A parity sketch of each set: a bit is set if an odd number of its shingles fall on it."""
    bits = np.bincount(np.repeat(np.arange(len(sizes)), sizes) * (64 * SKETCH) + (shingles % np.uint64(64 * SKETCH)).astype(np.int64),
                       minlength=len(sizes) * 64 * SKETCH)
    return np.packbits((bits & 1).astype(bool)).view(np.int64)


def _shingle_sets(size: int):
    def compute(column: pa.Array) -> list:
        parts, sizes, sketches = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for _, words in word_blocks(column, SPACED, lower=True):
            shingles, bounds = shingle_hashes(words, size)
            parts.append(shingles)
            sizes.append(np.diff(bounds))
            sketches.append(_sketches(shingles, sizes[-1]))
        offsets = np.append(0, np.cumsum(np.concatenate(sizes)))
        sketch = np.concatenate(sketches)
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(parts).view(np.int64))),
                pa.ListArray.from_arrays(pa.array(np.arange(0, len(sketch) + 1, SKETCH), pa.int32()), pa.array(sketch))]

    return compute


def _agree(i: int) -> F.Column:
    return F.col("x.signature")[i] == F.col("y.signature")[i]


def _may_overlap(similarity: int) -> F.Column:
    """Whether two sets can be similar enough, by their sizes and sketches."""
    unshared = sum((F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i])) for i in range(1, SKETCH)),
                   F.bit_count(F.col("x.sketch")[0].bitwiseXOR(F.col("y.sketch")[0])))
    sizes = 100 * F.least("x.n", "y.n") >= similarity * F.greatest("x.n", "y.n")
    return sizes & ((100 + similarity) * unshared <= (100 - similarity) * (F.col("x.n") + F.col("y.n")))


def _met_pairs(postings: DataFrame, similarity: int) -> DataFrame:
    """Hubs with the sets in the same posting that may be linked to them, if apart; each pair once.

    The sets of a long posting are dealt into ``blocks``, and each block meets all of its hubs.
    """
    coordinates, _ = signature_shape(similarity)
    earlier = F.lit(False)
    for i in range(coordinates - MATCHES):
        earlier = earlier | ((F.col("x.coordinate") > i) & _agree(i))
    matches = sum((_agree(i).cast("int") for i in range(1, coordinates)), _agree(0).cast("int"))
    met = ((F.col("x.coordinate") == F.col("y.coordinate")) & (F.col("x.value") == F.col("y.value"))
           & (F.col("x.component") != F.col("y.component")) & ~earlier & _may_overlap(similarity) & (matches >= MATCHES))
    blocks = F.col("blocks")
    hubs = postings.filter("hub").withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    members = postings.withColumn("block", F.pmod(F.hash("node", F.lit("block")), blocks))
    pairs = hubs.alias("x").join(members.alias("y"), (F.col("x.block") == F.col("y.block")) & met)
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def _linked(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs whose full sets overlap enough."""
    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("s"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("t"))
    common = F.size(F.array_intersect("s", "t"))
    union = F.size("s") + F.size("t") - common
    return pairs.join(first, "a").join(second, "b").filter(100 * common >= similarity * union).select("a", "b")


def _merge(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (node, component) with the components that ``links`` connect made one."""
    if links.isEmpty():
        return labels
    ends = links.join(labels.withColumnsRenamed({"node": "a", "component": "p"}), "a").join(
        labels.withColumnsRenamed({"node": "b", "component": "q"}), "b")
    joined = connected_components(stored(ends.select(F.col("p").alias("a"), F.col("q").alias("b")).distinct()))
    return stored(labels.join(joined.select(F.col("component").alias("into"), F.col("node").alias("component")), "component", "left")
                  .select("node", F.coalesce("into", "component").alias("component")))


def _groups(met: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The component of every posted set; ``met`` holds the postings."""
    features = sets.select("node", "signature", "sketch", "n")
    # The same few sets are hubs wherever they are posted, so that groups merge under them.
    share = F.pmod(F.hash("node"), F.lit(HUBS)).alias("share")
    hubs = (met.groupBy(*POSTING, share).agg(F.min(F.struct(F.xxhash64("node"), "node")).alias("first"))
            .select(*POSTING, "first.node", F.lit(True).alias("hub")))
    postings = stored(met.join(hubs, [*POSTING, "node"], "left").fillna(False, ["hub"]))
    labels = sets.select("node", F.col("node").alias("component"))
    pairs = stored(_met_pairs(postings.withColumn("component", F.col("node")).join(features, "node"), similarity))
    labels = _merge(labels, stored(_linked(pairs, sets, similarity)))

    # Hubs have met everyone in their posting. The others may still be in several groups.
    rest = stored(postings.filter("not hub").select(*POSTING, "blocks", "node").join(labels, "node"))
    parts = rest.groupBy(*POSTING, "component").agg(F.count("*").alias("size"))
    largest = (parts.groupBy(*POSTING).agg(F.max(F.struct("size", "component")).alias("largest"), F.count("*").alias("parts"))
               .filter("parts > 1").select(*POSTING, F.col("largest.component").alias("largest")))
    apart = stored(rest.join(largest, POSTING).withColumn("hub", F.col("component") != F.col("largest")).drop("largest"))
    pairs = stored(_met_pairs(apart.join(features, "node"), similarity))
    return _merge(labels, stored(_linked(pairs, sets, similarity)))


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY, shingle: int = SHINGLE) -> DataFrame:
    """Groups of near-duplicates in ``docs`` (``doc_id`` and ``text``), one row per row.

    Returns ``doc_id``, ``text_key`` (a hash of the text), ``n_shingles``,
    ``component_id`` (the smallest id in the group), ``component_key`` (the hash of
    that row's text) and ``kept`` (whether the id is the row's own). Two rows are linked if ``similarity`` per cent of their
    joint shingles are common. A text with fewer than ``shingle`` words is one
    shingle; null texts and those without words have none and are linked with
    nothing. Rows without id belong to groups, but name none unless no row of
    the group has an id. Other columns of ``docs`` are not used.
    """
    read = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    coordinates, minima = signature_shape(similarity)
    rows = stored(add_columns(read, "text", "n_shingles long, node binary, signature array<long>",
                              _signatures(shingle, coordinates, minima), drop=("text",)))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    nodes = stored(rows.filter("node is not null").groupBy("node", "signature", F.col("n_shingles").alias("n"))
                   .agg(F.min(place).alias("sample")))
    posted = nodes.select("node", F.posexplode(F.slice("signature", 1, coordinates - MATCHES + 1)).alias("coordinate", "value"))
    shared = (posted.groupBy("coordinate", "value").count().filter("count > 1")
              .select("coordinate", "value", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    met = stored(posted.join(stored(shared), ["coordinate", "value"]))
    chosen = stored(met.select("node").distinct().join(nodes, "node"))
    wanted = chosen.select("node", "signature", "n", F.col("sample.doc_id").alias("id"), F.col("sample.text_key").alias("key"))
    texts = read.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & F.col("text_key").eqNullSafe(F.col("key")))
    sets = stored(add_columns(texts.select("node", "signature", "n", "text"), "text", "shingles array<long>, sketch array<long>",
                              _shingle_sets(shingle), drop=("text",)).dropDuplicates(["node"]))
    labels = _groups(met, sets, similarity)

    named = nodes.join(labels, "node", "left").select(
        "node", "sample", F.coalesce("component", "node").alias("component"))
    smallest = named.groupBy("component").agg(F.min("sample").alias("first"))
    known = stored(named.join(smallest, "component").select("node", "first"))
    alone = F.col("node").isNull()
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id"))
    return rows.join(known, "node", "left").select(
        "doc_id", "text_key", "n_shingles", component.alias("component_id"),
        F.when(alone, F.col("text_key")).otherwise(F.col("first.text_key")).alias("component_key"),
        F.col("doc_id").eqNullSafe(component).alias("kept"))


def keep_one(docs: DataFrame, similarity: int = SIMILARITY, shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates (see ``near_duplicates``).

    Keeps the row with the smallest id (the smallest text hash if ids repeat),
    and every row without words. Columns pass through unchanged.
    """
    kept_id, kept_key, empty, row = (unused_name(docs, n) for n in ("kept_id", "kept_key", "empty", "row"))
    found = near_duplicates(docs, similarity, shingle).filter((F.col("n_shingles") == 0) | F.col("kept") & (F.col("text_key") == F.col("component_key")))
    found = found.select(F.col("doc_id").alias(kept_id), F.col("text_key").alias(kept_key), (F.col("n_shingles") == 0).alias(empty)).distinct()
    same = F.col("doc_id").eqNullSafe(F.col(kept_id)) & F.xxhash64("text").eqNullSafe(F.col(kept_key))
    joined = docs.join(found, same)
    # Rows that repeat as a whole are copies of each other; rows without words are not.
    number = F.when(F.col(empty), F.monotonically_increasing_id()).otherwise(-1)
    return joined.withColumn(row, number).dropDuplicates([kept_id, kept_key, row]).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return near_duplicates(docs).drop("text_key", "component_key")
