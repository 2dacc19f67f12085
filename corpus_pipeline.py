"""From raw documents to packed training sequences: the corpus operators in order, each stage stored and read again."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuespark.llm import decontaminate, exact_dedup, jaccard_join, packing, queries, toxicity
from venuespark.session import work_path
from venuespark.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
TOXIC = 0.5


def _columns(marked: DataFrame, docs: DataFrame) -> DataFrame:
    return marked.select([F.col(f"`{c}`") for c in docs.columns])


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below one half; null and empty texts stay."""
    marked = docs.select(F.struct("*").alias("doc"), "text")
    scored = toxicity.score(marked, queries.toxicity_model(spark, tables_dir, docs))
    return scored.where(F.col("toxicity") < TOXIC).select("doc.*")


def remove_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with the same text but for white space, the one with the smallest id."""
    marked = exact_dedup.mark_copies(docs.select(F.struct("*").alias("doc"), "doc_id", "text"))
    return marked.where("kept").select("doc.*")


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by five-word shingles at least 80 percent alike, the one with the smallest id.

    Documents without words are in no group and stay.
    """
    marked = jaccard_join.mark_groups(docs.select(F.struct("*").alias("doc"), "doc_id", "text"))
    return marked.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc.*")


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return _columns(decontaminate.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in pieces, each with its place in a training sequence."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.token_pieces(docs, tokenizer))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_exact_copies),
    ("near dedup", remove_near_copies),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored ``documents``; each result is written to the shared work folder before the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
