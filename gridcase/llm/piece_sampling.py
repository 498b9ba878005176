"""Sampled SentencePiece segmentations, and lossless decoding.

Every way to cut a text into vocabulary pieces is a path through a lattice,
with a probability from the pieces' weights. Forward filtering sums the
weights of all paths up to each place; backward sampling then draws one path
from the end, each step from its exact conditional distribution. Random
numbers come from the row's key and the place in the text, so a row always
gets the same segmentation, on any partitioning.

Pieces never reach over the start of a space-led word, so the lattice falls
apart into words. Each distinct word of a block is filtered once, and all its
occurrences draw from that.
"""

from __future__ import annotations

import os
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcase.llm.textbatch import _byte_codes, _spans, add_columns, mix, unused_name, utf8

SPACE = 0x20
# Texts share a lattice up to this many bytes; a block takes some hundred times its size in memory.
BLOCK_BYTES = 1 << 19
# Sums over the paths to places further into a word than this are kept as
# logarithms, since they would become too small for a number.
LINEAR = 48
# What the shares of the edges into one place add up to.
WHOLE = 1 << 36


class Vocabulary:
    """Pieces as bytes with sampling weights, and a trie over them."""

    def __init__(self, pieces: list[bytes], weights: np.ndarray, byte_ids: np.ndarray):
        self.pieces, self.weights, self.byte_ids = pieces, weights, byte_ids

    @classmethod
    def load(cls, model_file: str, alpha: float = 1.0) -> Vocabulary:
        """Reads a SentencePiece model with byte fallback.

        A unigram model's scores are log probabilities. Those of a BPE model
        are merge ranks below zero; a piece's weight is then the inverse of its
        rank. ``alpha`` sharpens (above 1) or flattens (below 1) the weights.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        byte_ids = np.full(256, -1, np.int64)
        pieces, scores = [], np.array([model.get_score(i) for i in ids])
        for i in ids:
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                pieces.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                pieces.append(b"")
            else:
                pieces.append(piece.replace("▁", " ").encode())
        if (byte_ids < 0).any():
            raise ValueError("the model has no byte fallback, so it cannot encode every text")
        ranked = (scores == np.round(scores)).all()
        logs = -np.log(np.maximum(-scores, 0) + 2) if ranked else scores
        usable = np.array([bool(p) for p in pieces])
        usable[byte_ids] = False
        logs = np.where(usable, logs, logs[usable].min())
        return cls(pieces, np.exp(np.maximum(alpha * logs, -14.0)), byte_ids)

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Slot offset per node; per slot its owner and next node; piece per node."""
        children: list[dict[int, int]] = [{}]
        piece_of = [-1]
        single = set(self.byte_ids.tolist())
        for number, piece in enumerate(self.pieces):
            if not piece or number in single:
                continue
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    piece_of.append(-1)
                node = children[node][byte]
            piece_of[node] = number
        size = 4 * len(children) + 1024
        owner, following = [-1] * size, [0] * size
        offsets, free, recent = [0] * len(children), 256, 256
        for node in sorted(range(len(children)), key=lambda n: -len(children[n])):
            moves = children[node]
            if not moves:
                continue
            low = min(moves)
            while owner[free] >= 0:
                free += 1
            # Nodes with one move fill the gaps that the larger ones left.
            slot = free if len(moves) == 1 else max(free, recent)
            while any(owner[slot - low + byte] >= 0 for byte in moves):
                slot += 1
            recent = slot
            offsets[node] = slot - low
            for byte, child in moves.items():
                owner[slot - low + byte], following[slot - low + byte] = node, child
        owner += [-1] * 256
        following += [0] * 256
        return tuple(np.array(x, np.int32) for x in (offsets, owner, following, piece_of))

    def decode(self, ids: list[int]) -> str:
        """The text of a segmentation; the space put before a text goes."""
        return b"".join([self.pieces[i] for i in ids])[1:].decode()


def _word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where words begin: a space after another byte, or a text's start."""
    begins = data == SPACE
    begins[1:] &= data[:-1] != SPACE
    begins[bounds[:-1][bounds[1:] > bounds[:-1]]] = True
    return np.flatnonzero(begins)


class Lattice:
    """All segmentations of distinct words, filtered forward.

    Places are numbered through all words: a word of n bytes has n + 1 of them.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        self.first = np.cumsum(sizes + 1) - sizes - 1
        total = int((sizes + 1).sum())
        word = np.repeat(np.arange(len(sizes)), sizes + 1)
        inside = np.arange(total) - np.repeat(self.first, sizes + 1)
        text = np.where(inside < sizes[word], data[np.minimum(starts[word] + inside, len(data) - 1)], 0)
        begins = np.flatnonzero((text & 0xC0 != 0x80) & (inside < sizes[word]))
        following = np.append(begins[1:], total)
        last = self.first[word[begins]] + sizes[word[begins]]
        following = np.minimum(following, last)  # the next character, or the word's end
        offsets, owner, moves, piece_of = vocabulary.trie
        edges, covered = [], np.zeros(len(begins), bool)
        live, node, length = np.arange(len(begins)), np.zeros(len(begins), np.int32), 0
        while len(live):
            slot = offsets[node] + text[begins[live] + length]
            ok = owner[slot] == node
            live, node = live[ok], moves[slot[ok]]
            length += 1
            piece = piece_of[node]
            full = piece >= 0
            edges.append((begins[live[full]], begins[live[full]] + length, piece[full]))
            covered[live[full]] |= begins[live[full]] + length == following[live[full]]
            more = begins[live] + length < last[live]
            live, node = live[more], node[more]
        bare = np.flatnonzero(~covered)  # characters without a piece go byte by byte
        sizes_ = (following - begins)[bare]
        single = np.repeat(begins[bare] - np.cumsum(sizes_) + sizes_, sizes_) + np.arange(sizes_.sum())
        edges.append((single, single + 1, vocabulary.byte_ids[text[single]]))
        # Edges in order of their target's place in its word, then target, then
        # length. Edges of one length have different targets, so each length is
        # dealt out at once.
        into = np.zeros(total, np.int32)
        for _, target, _ in edges:
            into[target] += 1
        level = np.argsort(inside.astype(np.min_scalar_type(int(inside.max(initial=0)))), kind="stable")
        level = level[into[level] > 0]
        self.ends = np.append(0, np.cumsum(into[level]))
        slots = np.zeros(total, np.int32)
        slots[level] = self.ends[:-1]
        source, piece = np.empty(self.ends[-1], np.int32), np.empty(self.ends[-1], np.int32)
        for start, target, number in edges:
            slot = slots[target]
            source[slot], piece[slot] = start, number
            slots[target] = slot + 1
        weight, sums = vocabulary.weights[piece], np.zeros(total)
        sums[self.first] = 1.0
        share = np.zeros(len(piece), np.int64)
        bounds = np.searchsorted(inside[level], np.arange(int(inside.max(initial=0)) + 2))
        for depth, (a, b) in enumerate(zip(bounds[1:-1], bounds[2:]), 1):
            if depth == LINEAR + 1:
                with np.errstate(divide="ignore"):  # places that no path reaches
                    sums, weight = np.log(sums), np.log(weight)
            if a < b:
                low, high = self.ends[a], self.ends[b]
                first, edges_in = self.ends[a:b] - low, into[level[a:b]]
                if depth <= LINEAR:
                    value = sums[source[low:high]] * weight[low:high]
                else:
                    value = sums[source[low:high]] + weight[low:high]
                    top = np.maximum.reduceat(value, first)
                    value = np.exp(value - np.repeat(top, edges_in))
                reached = np.add.reduceat(value, first)
                sums[level[a:b]] = reached if depth <= LINEAR else top + np.log(reached)
                share[low:high] = value / np.repeat(reached, edges_in) * WHOLE
        self.source, self.piece = source, piece
        self.rank = np.zeros(total, np.int32)
        self.rank[level] = np.arange(len(level))
        # Whole numbers, so that a draw does not depend on the other words of the block.
        self.reach = np.append(0, np.cumsum(share + 1))
        self.last = self.first + sizes

    def sample(self, words: np.ndarray, uniform) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One path per occurrence: (occurrence, step from the end, piece)."""
        place, live, step, out = self.last[words], np.arange(len(words)), 0, []
        while len(live):
            rank = self.rank[place]
            low, high = self.reach[self.ends[rank]], self.reach[self.ends[rank + 1]]
            drawn = low + ((high - low) * uniform(live, step)).astype(np.int64)
            edge = self.ends[rank]
            ahead = np.flatnonzero(self.reach[edge + 1] <= drawn)
            while len(ahead):
                edge[ahead] += 1
                ahead = ahead[self.reach[edge[ahead] + 1] <= drawn[ahead]]
            out.append((live, np.full(len(live), step), self.piece[edge]))
            place = self.source[edge]
            more = place > self.first[words[live]]
            live, place, step = live[more], place[more], step + 1
        return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 3


def word_cuts(data: np.ndarray, size: int) -> list[int]:
    """Bounds of parts of a text, each of about ``size`` bytes and whole words."""
    starts = np.flatnonzero((data[1:] == SPACE) & (data[:-1] != SPACE)) + 1
    cuts = [0]
    while (at := int(np.searchsorted(starts, cuts[-1] + size))) < len(starts):
        cuts.append(int(starts[at]))
    return [*cuts, len(data)]


def segment(vocabulary: Vocabulary, data: np.ndarray, bounds: np.ndarray,
            keys: np.ndarray, before: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts, one after the other, and how many each text has.

    A text may come in parts that start at words; ``before`` is the length of what
    came before this part, and the pieces are those of the whole text.
    """
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(bounds) - 1, np.int64)
    starts = _word_starts(data, bounds)
    ends = np.append(starts[1:], len(data))
    _, example, word = np.unique(_spans(_byte_codes(0, False)[data], starts, ends, 0),
                                 return_index=True, return_inverse=True)
    lattice = Lattice(vocabulary, data, starts[example], (ends - starts)[example])
    first = np.searchsorted(starts, bounds)
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    place = (starts - bounds[text_of] + before).astype(np.uint64)  # a word has no more steps than bytes
    own = keys[text_of]

    def uniform(live: np.ndarray, step: int) -> np.ndarray:
        return (mix(own[live] ^ mix(place[live] + np.uint64(step + 1))) >> np.uint64(11)) * 2.0**-53

    occurrence, step, piece = lattice.sample(word, uniform)
    counts = np.bincount(occurrence, minlength=len(starts))
    ends_of = np.cumsum(counts)
    ids = np.empty(len(piece), np.int32)
    ids[ends_of[occurrence] - 1 - step] = piece
    return ids, np.diff(np.append(0, ends_of)[first])


def decoded(vocabulary: Vocabulary, ids: np.ndarray) -> np.ndarray:
    """The bytes of all pieces in a row."""
    sizes = np.array([len(p) for p in vocabulary.pieces])
    starts, own = np.cumsum(sizes) - sizes, sizes[ids]
    flat = np.frombuffer(b"".join(vocabulary.pieces), np.uint8)
    return flat[np.repeat(starts[ids] - np.cumsum(own) + own, own) + np.arange(own.sum())]


def encode(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text",
           seed: int = 0, drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``pieces`` (ids), their number, and whether they decode to the text.

    The segmentation depends on the text, the key's value and ``seed`` only. As
    in SentencePiece, a space goes before a text and is dropped in decoding;
    nothing else is normalised. Null and empty texts have no pieces. Rows with
    a null key share one random stream. Columns of the same names are replaced.
    """
    seeded = unused_name(docs, "seeded")
    both = docs.withColumn(seeded, F.struct(F.xxhash64(F.lit(seed), F.col(key).cast("string")).alias("key"),
                                            F.col(text).alias("text")))

    def compute(column: pa.Array) -> list:
        keys = column.field("key").to_numpy(zero_copy_only=False).view(np.uint64)
        texts = column.field("text").cast(pa.large_binary()).fill_null(b"")
        led = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts,
                         pc.binary_join_element_wise(pa.scalar(b" ", pa.large_binary()), texts,
                                                     pa.scalar(b"", pa.large_binary())))
        data, offsets = utf8(led)
        ids, counts, equal = [], [np.zeros(0, np.int64)], []
        first = 0
        while first < len(offsets) - 1:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
            part, bounds = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
            pieces_of, lossless = np.zeros(last - first, np.int64), np.ones(last - first, bool)
            # A text beyond a block is worked off in parts, so that its lattice stays small.
            for a, b in pairwise(word_cuts(part, BLOCK_BYTES) if last - first == 1 else [0, len(part)]):
                inner = np.clip(bounds, a, b) - a
                own, n = segment(vocabulary, part[a:b], inner, keys[first:last], a)
                back = decoded(vocabulary, own)
                if len(back) == b - a:
                    same = np.append(0, np.cumsum(back != part[a:b]))
                    lossless &= same[inner[1:]] == same[inner[:-1]]
                else:
                    lossless[:] = False
                ids.append(own)
                pieces_of += n
            equal += lossless.tolist()
            counts.append(pieces_of)
            first = last
        counts = np.concatenate(counts)
        pieces = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()),
                                          pa.array(np.concatenate([*ids, np.zeros(0, np.int32)]), pa.int32()))
        return [pieces, pa.array(counts, pa.int64()), pa.array(equal, pa.bool_())]

    return add_columns(both, seeded, "pieces array<int>, n_pieces long, lossless boolean", compute,
                       drop=(seeded, *drop))


def default_model() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """A sampled segmentation of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return encode(docs, Vocabulary.load(model_file or default_model()), drop=("text",))
