"""The operators of this package, each applied to its whole table in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    decontamination, exact_copies, filter_audit, language, likelihood, mixing, quality, repeated_lines, simhash, similar_vectors, surrogates, urls,
)
from ledgerlens.llm.folds import held_out


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside 13-word passages of benchmark items, and the items found."""
    found = decontamination.find_test_passages(
        _read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"), keep=["doc_id"]
    )
    return found.select(
        "doc_id",
        F.col("passages.n_words").alias("n_words"),
        decontamination.words_in_passages().alias("n_hit"),
        F.size("passages.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
        F.col("passages.spans").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of good quality, learnt from two thirds of the labels."""
    docs, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    vectors = quality.word_vectors(docs)
    network = quality.fit_quality(docs, labels.filter(~held_out()), vectors)
    scored = quality.score_quality(docs, vectors, network, into="score", keep=["doc_id"])
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likeliest language of each document, learnt from two thirds of the documents."""
    docs = _read(spark, data_dir, "documents")
    model = language.fit_languages(docs.filter(~held_out()))
    return language.predict_language(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint over three-word shingles and its group of near duplicates."""
    groups = simhash.near_duplicate_groups(_read(spark, data_dir, "documents"), size=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: which row stays of all with the same text, and how many there are."""
    return exact_copies.copy_report(_read(spark, data_dir, "documents"))


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many lines an earlier document already has, and the digest of what is left."""
    left = repeated_lines.drop_repeated_lines(_read(spark, data_dir, "documents"), min_chars=10)
    return left.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words to take from each document so that sources weigh 5, 2, 1 in turn, none above two epochs."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs, weights=[5.0, 2.0, 1.0], share=1.5, max_epochs=2)
    taken = (F.col("mix.copies") * F.col("mix.size")).alias("taken")
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", taken)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for every page: by the listed rules, or as learnt from pages that they cover."""
    pages = _read(spark, data_dir, "pages").select("page_id", "url")
    listed = urls.with_host_and_path(pages).withColumn("verdict", urls.longest_rule(urls.RULES)["verdict"])
    return urls.judge_urls(pages, listed.filter("verdict IS NOT NULL")).select("page_id", "host", "path", "rule", "verdict")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each text is by words and by bytes, learnt from four fifths of the documents."""
    kept_out = held_out(parts=5)
    scores = likelihood.score_texts(_read(spark, data_dir, "documents"), ~kept_out)
    return scores.select("doc_id", kept_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def surrogate_documents(spark: SparkSession, data_dir: str, key: bytes = b"ledgerlens") -> DataFrame:
    """Every document with personal data replaced by stand-ins that depend on ``key``.

    Use a secret key for real data: whoever knows it can test guesses.
    """
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.with_surrogates(docs, key).select("doc_id", "text", "n_replaced")


def similar_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's links to others of its label at a cosine of 0.93 or more, and which one of its group stays."""
    groups = similar_vectors.similar_vector_groups(_read(spark, data_dir, "embeddings"), threshold=0.93)
    return groups.select("*", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source in every order, and each filter's fair share."""
    return filter_audit.audit_filters(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))
