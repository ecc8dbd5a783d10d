"""Corpus jobs: each takes a SparkSession and a data folder, and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.llm.decontamination import find_passages
from cardwise.llm.frames import bounded_sample
from cardwise.llm.language import count_ngrams, identify_languages
from cardwise.llm.license_names import count_license_names
from cardwise.llm.licenses import find_licenses, fit_licenses
from cardwise.llm.mixing import mix_sources
from cardwise.llm.quality import fit_quality, score_quality
from cardwise.llm.sharding import assign_shards
from cardwise.llm.similar_texts import similar_texts
from cardwise.llm.similar_vectors import similar_vectors
from cardwise.llm.toxicity import Chain, fit_chain, score_chain
from cardwise.llm.url_filter import filter_urls, fit_urls, rule_labels
from cardwise.plans.tables import read_table

N_SHARDS = 40
LABELLED_TEXTS = 8_000
GRADED_TEXTS = 4_000
GOOD = 0.7           # score from which a text counts as good
# Site rules of the URL job: host and start of the path.
SITE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
              "com/fr/": "allow", "com/de/": "block"}


def toxicity_chain(spark: SparkSession, docs: DataFrame, data_dir: str) -> Chain:
    """Chain of low quality, then toxic, fitted on about LABELLED_TEXTS labelled documents."""
    labels = bounded_sample(read_table(spark, data_dir, "labels"), "doc_id", LABELLED_TEXTS)
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    return fit_chain(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"), ["junk", "toxic"])


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability and verdict of every document for low quality and toxicity."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_chain(docs.select("doc_id", "text"), toxicity_chain(spark, docs, data_dir))
    return scored.drop("text")


def shard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 40 shards of near equal bytes, equal texts together."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
    return assign_shards(docs, N_SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of sources by weight 1, 2, 3 takes from every document."""
    mixed = mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.size("draws")).cast("long").alias("taken"))


def url_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the site rules, or of a classifier trained on them, for every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, SITE_RULES, fit_urls(rule_labels(pages, SITE_RULES))).select(
        "page_id", "host", "path", "rule", "verdict", "p_block")


def similar_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with their links to others at a shingle similarity of 0.8 or more."""
    return similar_texts(read_table(spark, data_dir, "documents"))


def benchmark_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found inside documents, exact or nearly so."""
    return find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those whose id hash is not held out."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    langs, logs = count_ngrams(docs.filter("NOT held_out"))
    return identify_languages(docs.select("doc_id", "text", "held_out"), langs, logs).drop("text")


def similar_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings with their links to others of the same label at a cosine of 0.93 or more."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"))


def license_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents, by family, each compared with the family's templates."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_licenses(docs, fit_licenses(docs))


def license_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document by family, found by the licence's name."""
    return count_license_names(read_table(spark, data_dir, "documents"))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from about GRADED_TEXTS labelled ones whose id hash is not held out."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    grades = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("label")).filter(~held_out)
    graded = docs.join(F.broadcast(bounded_sample(grades, "doc_id", GRADED_TEXTS)), "doc_id").dropDuplicates(["doc_id"])
    return score_quality(docs, fit_quality(graded)).select(
        "doc_id", "held_out", "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
