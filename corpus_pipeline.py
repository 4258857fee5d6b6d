"""From raw documents to training sequences: quality, toxicity, repeated lines, near duplicates, packing.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written and read back as the next stage's documents. Documents that a filter
rejects go; the others keep the columns of the documents table. The last
stage returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import host_quality, jobs, line_dedup, near_dedup, packing, toxicity
from shelfwise.plans.checkpoints import write_intermediate


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, and those of failing hosts."""
    return host_quality.judge_documents(docs).filter("quality.kept").select(*docs.columns)


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose toxicity score is at least ``jobs.TOXIC_FROM``."""
    scored = toxicity.score_toxicity(docs, jobs.toxicity_model(spark, folder))
    return scored.filter(F.col("toxicity.score") < jobs.TOXIC_FROM).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that resemble an earlier line; ``n_chars`` follows the text."""
    cleaned = line_dedup.remove_similar_lines(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.keep_one_of_each_group(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into token sequences."""
    return packing.pack(docs, jobs.sequence_tokenizer())


STAGES = [
    ("quality rules", keep_good_documents),
    ("toxicity", drop_toxic_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = write_intermediate(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
