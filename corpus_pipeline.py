"""Prepares a document corpus for language-model training, stage by stage.

Each stage takes the documents that the one before kept and returns those it
keeps, with the same columns; the last returns token ids. ``run`` writes every
stage's result to the shared work folder and reads it back, so a lost executor
or a failed stage never costs more than that stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcase.llm import decontamination, language, near_dedup, piece_sampling, secret_scan
from gridcase.session import stored


def _apart(docs: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with names that no operator's columns clash with, and the way back.

    ``doc_id``, ``text``, ``lang`` and ``source`` keep their names.
    """
    known = ("doc_id", "text", "lang", "source")
    names = {c: c if c in known else f"_column_{i}" for i, c in enumerate(docs.columns)}
    renamed = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()])

    def back(done: DataFrame) -> DataFrame:
        length = F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in names else None
        return done.select(*[length.alias(c) if c == "n_chars" else F.col(n).alias(c) for c, n in names.items()])

    return renamed, back


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a language: those that are null or hold no letter."""
    plain, back = _apart(docs)
    found = language.identify(plain, language.training_texts(docs))
    # Without labelled texts to learn from, every language is undetermined.
    return back(found.filter((F.col("lang_pred") != language.UNDETERMINED) | F.col("text").rlike(r"\p{L}")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its runs of five words."""
    plain, back = _apart(docs)
    return back(near_dedup.keep_one(plain, similarity=80, shingle=5))


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts benchmark passages out of the texts; the documents stay."""
    plain, back = _apart(docs)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    # Written in between, so that each task needs one Python worker at a time and not two.
    return back(decontamination.remove_hits(stored(decontamination.find_benchmark(plain, benchmark))))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts by their kind; the documents stay."""
    plain, back = _apart(docs)
    return back(secret_scan.redact_secrets(plain, F.col("source"), F.xxhash64("text")))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document: a segmentation sampled by its id."""
    vocabulary = piece_sampling.Vocabulary.load(piece_sampling.default_model())
    return piece_sampling.encode(docs.select("doc_id", "lang", "source", "text"), vocabulary, drop=("text",))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmarks", remove_benchmarks),
    ("secrets", redact_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
