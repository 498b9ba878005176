"""Very long and hostile texts, and inputs whose columns have the operators' inner names.

All texts and credentials here are made up for the test.
"""

from time import process_time

import pytest
from pyspark.sql import functions as F

from gridcase.llm import html_text, licenses, piece_sampling, secret_scan


def page(html):
    return html_text.render(html_text.parse(html))


def license_scan(text):
    words, _ = licenses.normal_words(text)
    return licenses.phrase_places(words, licenses.word_gaps(words)), licenses.detect(words)


@pytest.mark.parametrize("work,unit,times", [
    (page, "<ul><li>", 4_000), (page, "<a ", 20_000), (license_scan, "cc by ", 40_000),
    (secret_scan.candidates, "eyJaaaaaaaa", 40_000)], ids=["lists", "open tags", "phrases", "tokens"])
def test_time_grows_with_the_text(work, unit, times):
    work(unit * 10)

    def cost(n):
        start = process_time()
        work(unit * n)
        return process_time() - start

    short = min(cost(times) for _ in range(3))
    assert min(cost(4 * times) for _ in range(2)) < 10 * short + 0.2  # quadratic time would be 16 times


def test_deep_lists_keep_their_layout():
    assert page("<ul><li>a<ol><li>b<li>c<br>d<ul><li>e</ul></ol><li>f</ul>") == (
        "- a\n  1. b\n  2. c\n     d\n     - e\n- f")
    assert page("<ul><li><ul><li>x<li>y</ul></ul>") == "- - x\n  - y"
    assert page("<ul><li>x" * 3) == "- x\n  - x\n    - x"


def test_ambiguous_license_names_need_a_license_word():
    labels = lambda text: [d[2] for d in license_scan(text)[1]]
    assert labels("The Apache helicopter landed after the EPL season and the AFL final, 2.0 on average") == []
    assert labels("under the Apache license") == ["apache"] and labels("Apache 2.0") == ["apache-2.0"]
    assert labels("licensed as EPL 2.0") == ["epl-2.0"]


def test_pieces_of_a_text_do_not_depend_on_its_parts(spark, monkeypatch):
    vocabulary = piece_sampling.Vocabulary.load(piece_sampling.default_model())
    rows = [(1, "some  words über  " * 40), (2, "x"), (3, "日本語のテキスト" * 30 + " end"), (4, "  "), (5, None), (6, "tail " * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    whole = [(r.doc_id, r.pieces, r.lossless) for r in piece_sampling.encode(docs, vocabulary).collect()]
    text = (" " + rows[0][1]).encode()
    cuts = piece_sampling.word_cuts(piece_sampling.np.frombuffer(text, "u1"), 50)
    assert len(cuts) > 5 and all(text[c:c + 1] == b" " != text[c - 1:c] for c in cuts[1:-1])
    key = docs.select(F.xxhash64(F.lit(0), F.col("doc_id").cast("string"))).first()[0]
    keys = piece_sampling.np.array([key], "i8").view("u8")
    ids = []
    for a, b in zip(cuts, cuts[1:]):
        part = piece_sampling.np.frombuffer(text[a:b], "u1")
        ids += piece_sampling.segment(vocabulary, part, piece_sampling.np.array([0, b - a]), keys, a)[0].tolist()
    assert ids == whole[0][1] and all(lossless for _, _, lossless in whole)


def test_columns_with_inner_names_pass_through(spark):
    token = "ghp_" + "zX9cV7bN5mA3sD1fG2hJ" * 2
    names = ["_id", "_key", "found_id", "found_key", "spans_in", "both", "seeded", "secrets", "a.b"]
    docs = spark.createDataFrame([(1, f"x {token}", *range(9)), (2, None, *range(9))],
                                 "doc_id long, text string, " + ", ".join(f"`{n}` int" for n in names))
    clean = secret_scan.redact_secrets(docs, F.lit("o"), F.lit("r"))
    assert clean.columns == docs.columns
    assert sorted(map(tuple, clean.collect())) == sorted([(1, "x <github>", *range(9)), (2, None, *range(9))])
    pieces = piece_sampling.encode(docs, piece_sampling.Vocabulary.load(piece_sampling.default_model()))
    assert pieces.columns[:len(docs.columns)] == docs.columns
    assert [tuple(r)[2:11] for r in pieces.collect()] == [tuple(range(9))] * 2


def test_copies_count_against_the_size_of_their_source(spark):
    """The same 100 copies are a small part of a large source and most of a small one."""
    token = "ghp_" + "zX9cV7bN5mA3sD1fG2hJ" * 2
    for others, live in ((0, 100), (1_500, 0)):
        rows = [(i, f"{i} {token}" if i < 100 else f"{i}", "p") for i in range(100 + others)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
        assert secret_scan.scan(docs, F.col("source"), F.xxhash64("text")).agg(F.sum("n_examples")).first()[0] == live
