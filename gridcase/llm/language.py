"""Language identification by cross-parsing.

A suffix automaton per language recognises every substring of that language's
training text. A document is parsed against each automaton into the longest
phrases that occur in the training text, one after the other; the language
that needs the fewest phrases per byte wins. That count estimates the cross
entropy of the document under the language, without a feature set or a model
order to choose.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcase.llm.textbatch import add_columns, utf8

UNDETERMINED = "und"
# Texts are parsed in pieces of this many bytes, all pieces of a batch at once.
PIECE = 512
PIECES = 4096


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from training: one third, by a hash of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def training_texts(docs: DataFrame, documents_per_language: int = 200,
                   chars_per_language: int = 20_000) -> dict[str, str]:
    """Labelled text per language: a bounded sample, the same on every run.

    Takes the documents with the smallest id hashes of each language, up to
    ``documents_per_language``, and ``chars_per_language`` characters of them
    together. Rows without text, language or id are never taken. Both bounds
    limit only what the automata learn from, not what is classified.
    """
    order = Window.partitionBy("lang").orderBy("h", "doc_id")
    picked = (docs.filter(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .select("lang", "doc_id", F.xxhash64("doc_id").alias("h"))
              .withColumn("n", F.row_number().over(order))
              .filter(F.col("n") <= documents_per_language)
              .select("doc_id").distinct())
    each = max(1, 4 * chars_per_language // documents_per_language)
    rows = (docs.join(F.broadcast(picked), "doc_id", "left_semi")
            .filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
            .select("lang", "doc_id", F.substring("text", 1, each).alias("text")).collect())
    texts: dict[str, str] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.doc_id, r.text)):
        texts[row.lang] = (texts.get(row.lang, "") + row.text + "\n")[:chars_per_language]
    return texts


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for byte in text:
        state = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and byte not in following[p]:
            following[p][byte] = state
            p = link[p]
        if p >= 0:
            q = following[p][byte]
            if length[q] == length[p] + 1:
                link[state] = q
            else:
                clone = len(following)
                following.append(dict(following[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and following[p].get(byte) == q:
                    following[p][byte] = clone
                    p = link[p]
                link[q] = link[state] = clone
        last = state
    return following


def _normal_bytes() -> np.ndarray:
    """Letters and non-ASCII bytes as they are, everything else a space."""
    return np.array([b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)], np.uint8)


NORMAL = _normal_bytes()


@lru_cache(maxsize=1)
def _tables(texts: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One step table for all languages, the start state of each, and byte classes.

    An entry is twice the next row's position plus one if a phrase ended. The
    last class pads short pieces: it stays in place and ends nothing.
    """
    _tables.cache_clear()  # workers live on: let another job's table go before making one
    trained = [NORMAL[np.frombuffer(t.lower().encode(), np.uint8)].tobytes() for _, t in texts]
    seen = sorted(set(b"".join(trained)))
    classes = np.full(256, len(seen), np.int64)  # bytes no language has share one class
    classes[seen] = np.arange(len(seen))
    width = len(seen) + 2
    parts, roots, base = [], [], 0
    for text in trained:
        following = suffix_automaton(text)
        steps = np.zeros((len(following), width), np.int32)
        for state, moves in enumerate(following):
            if moves:
                steps[state, classes[list(moves)]] = list(moves.values())
        ended = steps == 0
        steps[ended] = np.broadcast_to(steps[0], steps.shape)[ended]
        steps = 2 * (base + steps * width) + ended
        steps[:, -1] = 2 * (base + np.arange(len(following)) * width)
        parts.append(steps.astype(np.int32, copy=False).ravel())
        roots.append(base)
        base += steps.size
    return np.concatenate(parts), np.array(roots, np.int32), classes


def phrase_counts(data: np.ndarray, offsets: np.ndarray,
                  texts: tuple[tuple[str, str], ...]) -> np.ndarray:
    """How many phrases each text needs in each language, as (texts, languages)."""
    table, roots, classes = _tables(texts)
    pad = int(classes.max()) + 1
    lengths = np.diff(offsets)
    pieces = -(-lengths // PIECE)
    owner = np.repeat(np.arange(len(lengths)), pieces)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = offsets[owner] + place * PIECE
    sizes = np.minimum(PIECE, offsets[owner + 1] - starts)
    codes = classes.astype(np.int16)[NORMAL[data]]
    total = np.zeros((len(lengths), len(roots)))
    order = np.argsort(-sizes, kind="stable")
    for at in range(0, len(order), PIECES):
        some = order[at:at + PIECES]
        state = np.repeat(roots[:, None], len(some), axis=1)
        count = np.zeros(state.shape, np.int32)
        for step in range(int(sizes[some[0]])):
            live = sizes[some] > step
            code = np.where(live, codes[np.minimum(starts[some] + step, len(codes) - 1)], np.int32(pad))
            moved = table[state + code]
            count += moved & 1
            state = moved >> 1
        count += state != roots[:, None]  # the phrase that the end cuts off
        np.add.at(total, owner[some], count.T)
    return total


def identify(docs: DataFrame, texts: dict[str, str], text: str = "text",
             drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from whole texts.

    ``texts`` holds training text per language. ``lang_pred`` is the language
    with the fewest phrases (the first by name on a tie), and ``score`` is the
    share of phrases it saves against the next one, 0 to 1. Texts that are
    null or hold no letter, and all texts if nothing was learned, are ``und``
    with score 0. Columns of the same names are replaced.
    """
    learned = tuple(sorted((k, v) for k, v in texts.items() if v.strip()))

    def compute(column: pa.Array) -> list:
        names, scores = [UNDETERMINED] * len(column), np.zeros(len(column))
        lettered = np.array([bool(x) and any(c.isalpha() for c in x) for x in column.to_pylist()], bool)
        if learned and len(column):
            data, offsets = utf8(pc.utf8_lower(column))
            counts = phrase_counts(data, offsets, learned)
            best = counts.argmin(axis=1)
            if len(learned) > 1:
                ranked = np.partition(counts, 1, axis=1)
                scores = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1)
            else:
                scores = np.ones(len(column))
            scores = np.where(lettered, scores, 0.0)
            names = [learned[b][0] if ok else UNDETERMINED for b, ok in zip(best, lettered)]
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return add_columns(docs, text, "lang_pred string, score double", compute, drop)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = identify(docs.select("doc_id", "text"), training_texts(docs), drop=("text",))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
