"""Stages of the corpus pipeline over small made-up documents."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_documents_stay_when_no_language_is_labelled(spark):
    rows = [(1, "a clean text", None, "s", 12), (2, "日本語", None, "s", 3), (3, "12 !", None, "s", 4), (4, None, None, "s", None)]
    kept = corpus_pipeline.identify_language(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert {r.doc_id for r in kept.collect()} == {1, 2}


def test_a_copy_with_a_fifth_more_text_is_a_near_duplicate(spark):
    words = [f"w{i}" for i in range(1200)]
    rows = [(1, " ".join(words[:1000]), "en", "s", 0), (2, " ".join(words), "en", "s", 0), (3, " ".join(words[600:]), "en", "s", 0)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert {r.doc_id for r in kept.collect()} == {1, 3}
