"""Importance resampling against a plain Python version, over small made-up texts."""

import hashlib
import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridcase.llm import resampling


def expected(docs, target, percent):
    def runs(text):
        words = (text or "").lower().split()
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    found = {i: runs(text) for i, text in docs}
    s, t = Counter(b for _, r in found.values() for b in r), Counter(b for text in target for b in runs(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    scores = {}
    for i, (_, r) in found.items():
        noise = (int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        scores[i] = sum(map(gain, r)) + math.floor(-1000 * math.log(-math.log(noise)))
    able = sorted((-scores[i], i) for i, (n, _) in found.items() if n >= 20)
    ranks = {i: n for n, (_, i) in enumerate(able[:len(able) * percent // 100], 1)}
    return {i: (n, len(r), scores[i], ranks.get(i)) for i, (n, r) in found.items()}


@pytest.mark.parametrize("percent", [5, 40, 100])
def test_draw_equals_brute_force(spark, percent):
    rng = random.Random(1)
    words = ["Solar", "wind", "é日", "x" * 70, "y" * 65, *(f"w{i}" for i in range(40))]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([0, 1, 2, 19, 20, 60])))) for i in range(300)] + [(300, None), (301, "")]
    target = [" ".join(rng.choices(words[:9], k=30)) for _ in range(5)] + [None]
    rows = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    drawn = resampling.draw(resampling.score(rows, spark.createDataFrame([(t,) for t in target], "text string")), percent)
    assert {r.doc_id: (r.n_words, r.n_features, r.score, r.rank) for r in drawn.collect()} == expected(docs, target, percent)


def test_odd_rows_and_clashing_columns(spark, odd_rows):
    """Repeated ids have equal noise; exactly the number asked for is drawn, each rank once."""
    names = ["place", "range", "start", "rank", "weight", "k0", "key"]
    rows = odd_rows.withColumns({n: F.lit("own") for n in names}).union(odd_rows.withColumns({n: F.lit("own") for n in names}))
    drawn = resampling.draw(resampling.score(rows, odd_rows), percent=50, min_words=3)
    assert set(drawn.columns) == {*rows.columns, "n_words", "n_features", "score"}
    found = drawn.collect()
    able = sum(r.n_words >= 3 for r in found)
    assert len(found) == 22 and able >= 8
    assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, able // 2 + 1))
    assert all(r.place == r.start == "own" for r in found)
    empty = resampling.draw(resampling.score(rows.limit(0), odd_rows.limit(0)))
    assert empty.collect() == []


def test_kth_smallest_among_ties(spark, monkeypatch):
    monkeypatch.setattr(resampling, "PIVOTS", 2)
    values = [(v, w) for v in range(7) for w in [None, 1, 1, 2]]
    rows = spark.createDataFrame(values, "v long, w long").repartition(4)
    order = sorted(values, key=lambda r: (r[0], r[1] or 0))
    for k in (1, 2, 3, 14, 27, 28):
        pivot = resampling.kth_smallest(rows, [F.col("v"), F.col("w")], k)
        assert rows.select(pivot.alias("p")).first().p == order[k - 1]
