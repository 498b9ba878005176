"""Spelling variants against plain Python versions, over made-up words."""

import random
import re
import zlib
from collections import Counter

import pytest

from gridcase.llm import spelling


def edit(a, b):
    """Whether two words are one edit apart, by trying all edits."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts):
    near = {w: [x for x in counts if edit(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    form = {w: b for w, b in best.items() if counts[b] >= 5 * counts[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word
    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("block", [512, 4])
def test_variants_equal_brute_force(spark, monkeypatch, block):
    """Few letters, so that many words are near each other; short lists are cut as well."""
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = random.Random(2)
    words = {"".join(rng.choices("abé", k=rng.choice([6, 7, 8]))) for _ in range(400)} | {"z" * 5000, "z" * 5001, "日本語テキスト", "日本語テキス", "𝒳" * 7}
    counts = {w: 5 ** rng.randint(1, 6) for w in sorted(words)}
    rows = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    assert {tuple(r) for r in spelling.variants(rows).collect()} == expected(counts)


def test_counts_equal_brute_force(spark, odd_rows):
    rng = random.Random(4)
    texts = [(i, " ".join(rng.choices(["Forêts", "STRASSE", "Übergröße", "naïveté", "ÿÀÉ×÷ab", "日letters本", "q" * 90, "short"], k=200)))
             for i in range(40)] + [(None, "letters letters letters"), (50, None), (51, "")]
    want = Counter()
    for i, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            checksum = zlib.crc32(f"{'' if i is None else i}:{word}".encode())
            if checksum % 199 == 0:
                word = word[:checksum % len(word)] + word[checksum % len(word) + 1:]
            want[word] += 1
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    found = {r.word: r.n for r in spelling.count_words(docs).collect()}
    assert found == {w: n for w, n in want.items() if len(w) >= 6 and n >= 5}
    assert spelling.variants(spelling.count_words(odd_rows.limit(0))).collect() == []
    assert spelling.count_words(odd_rows).count() == 0
