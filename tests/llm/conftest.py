import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def odd_rows(spark):
    """Made-up documents: nulls, empty and repeated rows, repeated ids, very long and odd texts."""
    long = " ".join(f"w{i % 977}x{i}" for i in range(60_000))
    rows = [(1, "a b c d e f", "en", "s"), (1, "a b c d e f", "en", "s"), (1, "other text here", "en", None), (None, "a b c d e f", None, "s"),
            (2, None, "en", "s"), (3, "", None, None), (4, " \t\n", "en", "s"), (5, long, "en", "s"), (6, "日本語 テキスト é ▁ \u0000", "ja", "t"),
            (7, "###", "en", "s"), (None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("score", F.lit("x"))
