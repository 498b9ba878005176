"""Near-duplicates and repeated passages against brute force over random small corpora."""

import hashlib
import random
from collections import Counter
from math import comb

from pyspark.sql import functions as F

from gridcase.llm import near_dedup, repeated_passages


def corpus(spark, seed):
    """Made-up texts: copies with edits, shared passages, and repeats inside a text."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefg", k=4))
    passages = [[word() for _ in range(n)] for n in (34, 35, 36, 60, 90)]
    texts = []
    for _ in range(60):
        words = [word() for _ in range(rng.choice([0, 1, 2, 5, 60, 120]))]
        for _ in range(rng.choice([0, 0, 1, 2])):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(passages)
        texts.append(words)
        for _ in range(rng.choice([0, 0, 3])):
            copy = list(texts[-1])
            for _ in range(rng.choice([0, 1, 3])):
                if copy:
                    copy[rng.randrange(len(copy))] = word()
            texts.append(copy)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(999, None)]
    return texts + [[]], [r[0] for r in rows], spark.createDataFrame(rows, "doc_id long, text string")


def groups(sets, ids):
    parent = list(range(len(sets)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                parent[max(find(i), find(j))] = min(find(i), find(j))
    return {ids[i]: ids[find(i)] for i in range(len(sets))}


def test_near_duplicate_groups_equal_brute_force(spark):
    texts, ids, docs = corpus(spark, 1)
    sets = [{tuple(t[i:i + 3]) for i in range(max(1, len(t) - 2))} if t else set() for t in texts]
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == groups(sets, ids)
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in zip(ids, sets)}


def test_signatures_fit_the_similarity_asked_for():
    assert near_dedup.signature_shape(85) == (20, 4)
    for similarity in (1, 30, 50, 80, 85, 95, 100):
        coordinates, minima = near_dedup.signature_shape(similarity)
        agree = (similarity / 100) ** minima
        assert sum(comb(coordinates, k) * agree ** k * (1 - agree) ** (coordinates - k) for k in range(near_dedup.MATCHES)) <= 1e-5


def test_repeats_equal_brute_force_with_short_and_long_prefixes(spark, monkeypatch):
    texts, ids, docs = corpus(spark, 2)
    windows = Counter(tuple(t[i:i + 35]) for t in texts for i in range(len(t) - 34))
    want = {}
    for i, t in zip(ids, texts):
        gone = {k for s in range(len(t) - 34) if windows[tuple(t[s:s + 35])] > 1 for k in range(s, s + 35)}
        kept = " ".join(w for k, w in enumerate(t) if k not in gone)
        want[i] = (len(t), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    for rows in (20_000, 3):
        monkeypatch.setattr(repeated_passages, "GROUP_ROWS", rows)
        result, _ = repeated_passages.remove_repeats(docs)
        assert {r.doc_id: tuple(r)[1:] for r in result.collect()} == want


def test_odd_rows(spark, odd_rows):
    rows = near_dedup.near_duplicates(odd_rows).collect()
    assert len(rows) == 11
    assert sorted((r.component_id or 0) for r in rows if r.n_shingles == 4) == [1, 1, 1]
    kept = near_dedup.keep_one(odd_rows)
    assert kept.columns == odd_rows.columns and kept.count() == 9
    assert repeated_passages.remove_repeats(odd_rows)[0].count() == 11
    assert near_dedup.near_duplicates(odd_rows.limit(0)).count() == 0
    assert repeated_passages.remove_repeats(odd_rows.limit(0))[0].count() == 0


def test_keep_one_leaves_clashing_columns_alone(spark, odd_rows):
    names = ["_id", "_key", "kept_id", "kept_key", "empty", "row", "node", "value"]
    rows = odd_rows.withColumns({n: F.lit(n) for n in names})
    kept = near_dedup.keep_one(rows)
    assert kept.columns == rows.columns
    found = kept.collect()
    assert all(r[n] == n for r in found for n in names)
    assert len(found) == near_dedup.keep_one(odd_rows).count()


def test_long_postings_are_compared_block_by_block(spark, monkeypatch):
    """Made-up texts that share most words, in pairs that are near each other: the same groups for any block size."""
    base = [f"w{i}" for i in range(200)]
    texts = [(i, " ".join(base[:i * 3] + [f"own{i}"] * 1 + base[i * 3:])) for i in range(60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    groups = lambda: {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    whole = groups()
    monkeypatch.setattr(near_dedup, "BLOCK", 5)
    assert groups() == whole and set(whole.values()) == {0}
