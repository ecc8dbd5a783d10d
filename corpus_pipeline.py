"""Corpus preparation from raw documents to shards.

Toxic documents go, one document of every group of near copies stays, documents
that hold a benchmark passage go, the sources are mixed to their target weights,
and the mix is dealt to shards of equal size. Each stage takes the documents that
the one before it kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.llm import jobs
from cardwise.llm.decontamination import find_passages
from cardwise.llm.frames import ROW, broadcast_if_small, number_rows, unpack
from cardwise.llm.mixing import draw, mix_sources
from cardwise.llm.sharding import assign_shards
from cardwise.llm.similar_texts import similar_rows
from cardwise.llm.toxicity import score_chain
from cardwise.plans.tables import read_table
from cardwise.sources.storage import cut_lineage, fresh_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity chain does not call toxic."""
    chain = jobs.toxicity_chain(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    return score_chain(docs, chain).filter(~F.col("is_toxic")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of every group of similar texts."""
    rows = number_rows(docs)
    found = similar_rows(rows.select("row", f"{ROW}.doc_id", f"{ROW}.text"))
    return without(rows, found.filter("NOT kept").select("row"), docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    rows = number_rows(docs)
    found = find_passages(rows.select(F.col("row").alias("doc_id"), f"{ROW}.text"), read_table(spark, sf_dir, "benchmark"))
    return without(rows, found.select(F.col("doc_id").alias("row")).distinct(), docs.columns)


def without(rows: DataFrame, dropped: DataFrame, columns: list[str]) -> DataFrame:
    """The numbered rows but for the dropped numbers, with their own columns again."""
    return unpack(rows.join(broadcast_if_small(cut_lineage(dropped)), "row", "left_anti"), columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of sources by weight 1, 2, 3 in turn; a document taken twice is there twice."""
    return draw(mix_sources(docs), docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix with the shard and slot of every row."""
    return assign_shards(docs, jobs.N_SHARDS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn; each result is written to the shared folder and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
