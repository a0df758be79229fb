"""Prepare a training corpus from ``documents``: filter, remove copies and test passages, and mix.

Each stage takes ``(spark, docs, data_dir)`` and returns documents; ``run`` writes what a stage
returns to the shared folder and hands it to the next, so a stage starts from files and a lost
executor costs no earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, exact_copies, mixing, quality, simhash
from ledgerlens.llm.folds import held_out
from ledgerlens.llm.tables import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts: probability of label 1 at least one half."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out())
    vectors = quality.word_vectors(docs)
    network = quality.fit_quality(docs, labels, vectors)
    scored = quality.score_quality(docs, vectors, network, into="__score")
    return scored.filter(F.col("__score") >= 0.5).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text: the one with the largest id."""
    return exact_copies.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked: the one with the smallest id."""
    return simhash.without_near_duplicates(docs, size=3)


def drop_test_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than one word in 20 lies in passages of benchmark items."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontamination.find_test_passages(docs, items, into="__passages")
    return found.filter(~decontamination.is_contaminated("__passages")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: each document once per epoch it is taken for, numbered in ``epoch`` (a column of that name is replaced)."""
    mixed = mixing.mix_sources(docs, weights=[5.0, 2.0, 1.0], share=1.5, max_epochs=2, into="__mix")
    return mixing.repeated(mixed, F.col("__mix.copies")).select(*(c for c in docs.columns if c != "epoch"), "epoch")


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("test passages", drop_test_passages),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
