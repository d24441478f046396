"""Corpus jobs over whole tables: each takes (spark, tables_dir) and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomscope.llm import (
    exact_dedup, exact_search, language_id, license_scan, main_text, mixing, ngram_lm, packing, quality, simhash, toxicity,
    whitening)
from roomscope.llm.common import remainder, stored
from roomscope.sources.tables import read_table


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-copies among ``documents``: fingerprints of 3-word shingles, at most 3 bits apart."""
    return simhash.near_copy_groups(read_table(spark, tables_dir, "documents"), shingle=3, distance=3)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches in ``embeddings`` for every vector whose id is divisible by 20."""
    vectors = exact_search.integer_vectors(read_table(spark, tables_dir, "embeddings"))
    return exact_search.top_matches(vectors, vectors.where("id % 20 = 0"), k=20)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How expected each document's words are, by trigram counts of all other ``documents``."""
    return ngram_lm.document_scores(read_table(spark, tables_dir, "documents"), order=3)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens, packed from all ``documents``."""
    return packing.packed(read_table(spark, tables_dir, "documents"), length=2048, end_id=0)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mix of the sources of ``documents`` by weights 3, 1, 2, half as large again as the corpus."""
    docs = read_table(spark, tables_dir, "documents").withColumn("sources", F.array("source"))
    return mixing.mixture(docs, "sources", weights=(3, 1, 2), share=1.5, repeats=2).select(
        "doc_id", "size", F.col("source_sizes")[0].alias("source_size"), F.col("targets")[0].alias("target"),
        (F.col("size") * F.col("copies")).alias("taken"), F.col("sources")[0].alias("source"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts among ``documents`` and which document of each stays."""
    return exact_dedup.copy_groups(read_table(spark, tables_dir, "documents"))


def toxic_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from the ``labels`` of two folds in three."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = remainder("doc_id", 3) == 1
    model = toxicity.fit(docs, labels.where(~held_out))
    return toxicity.toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all ``documents``, learned from the texts and languages of three folds in four.

    ``accepted`` tells whether a text is like the labelled ones of its language.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = remainder("doc_id", 4) == 2
    labelled = docs.where(~held_out & F.col("lang").isNotNull())
    found = stored(language_id.identify(docs, language_id.fit(labelled)), "languages")
    return language_id.with_rejection(found, found.join(labelled.select("doc_id"), "doc_id", "left_semi")).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "cross_entropy", "accepted")


def good_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all ``documents``, learned from the ``labels`` of three folds in four."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = remainder("doc_id", 4) == 2
    network = quality.fit(docs, labels.where(~held_out))
    return quality.quality(docs, network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return main_text.extract(pages, main_text.fit(pages)).withColumn("n_chars", F.length("text").cast("long"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four main whitened components of all ``embeddings``, in steps of 1/256."""
    return whitening.whitened(read_table(spark, tables_dir, "embeddings"), scale=256, components=4)


def licensed_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that all ``documents`` carry or name."""
    return license_scan.summary(license_scan.licenses(read_table(spark, tables_dir, "documents")))
