"""Training data from raw documents: drop toxic and poor ones, keep one of each group of
near duplicates, and pack the rest into token sequences.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm.ngram_join import ngram_jaccard_components
from fleetlens.llm.packing import pack_documents
from fleetlens.llm.queries import rule_verdicts, table, toxicity_scores
from fleetlens.llm.scratch import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below one half."""
    bad = toxicity_scores(docs, table(spark, tables_dir, "labels")).where("predicted = 1").select("doc_id")
    return docs.join(bad, "doc_id", "left_anti").select(docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    bad = rule_verdicts(docs, table(spark, tables_dir, "labels")).where("not kept").select("doc_id")
    return docs.join(bad, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document of smallest id in each group of near duplicates."""
    copies = ngram_jaccard_components(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of at most 1024 ids."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", apply_quality_rules),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next stage reads it."""
    docs, written = table(spark, tables_dir, "documents"), Scratch(spark, "corpus-pipeline")
    for _, stage in STAGES:
        docs = written.keep(stage(spark, docs, tables_dir))
    return docs
