"""Corpus pipeline: from raw documents to a mix of sources for training a language model.

Each stage takes the documents that the stage before it kept and returns those that it
keeps, with the same columns. Between the stages the documents are written to
the shared checkpoint folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.decontamination import decontaminated
from shoplens.llm.jaccard_join import one_of_each_group
from shoplens.llm.quality_rules import learned_quality, with_quality
from shoplens.llm.source_mix import mixed_documents
from shoplens.llm.storage import discard, documents, stored
from shoplens.llm.substring_dedup import without_repeats

#: Documents with a lower quality score are rejected.
LEAST_QUALITY = 0.3


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled ones among them."""
    scored = with_quality(docs, learned_quality(docs, documents(spark, data_dir, "labels")))
    return scored.where(F.col("score") >= LEAST_QUALITY).select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return one_of_each_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, each passage that several share in one of them only; without those that have no text left."""
    return without_repeats(docs).where(F.coalesce(F.trim("text"), F.lit("")) != "")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark; those that mostly consist of them go."""
    return decontaminated(docs, documents(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix of sources takes, with the number of ``copies`` to train on."""
    return mixed_documents(docs)


STAGES = [
    ("quality", keep_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder. What a stage kept is deleted once the next has ended."""
    source = docs = documents(spark, data_dir)
    for name, stage in STAGES:
        kept = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
        if docs is not source:
            discard(docs)
        docs = kept
    return docs
