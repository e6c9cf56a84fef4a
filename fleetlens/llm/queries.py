"""The corpus operators with production settings, each over its whole table.

Every function takes the session and the folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.bpe import decode_ids, encode_texts
from fleetlens.llm.collocations import collocations
from fleetlens.llm.labelled import in_fold, labelled_sample
from fleetlens.llm.main_text import extract_main_text
from fleetlens.llm.nearest import nearest_neighbours
from fleetlens.llm.ngram_join import ngram_jaccard_components
from fleetlens.llm.packing import pack_documents
from fleetlens.llm.quality_fm import fit_quality, score_quality
from fleetlens.llm.sharding import shard_by_bytes
from fleetlens.llm.simhash import simhash_components
from fleetlens.llm.target_likeness import likelihood_ratios, quality_rules
from fleetlens.llm.toxicity import fit_toxicity, score_toxicity
from fleetlens.llm.url_reputation import host_reputation, url_host, url_path, url_verdicts
from fleetlens.llm.whitening import whiten
from fleetlens.plans.tables import path

# Labelled documents that a classifier is fitted on, at most.
SAMPLE_ROWS = 6_000
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(path(tables_dir, name))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a shingle similarity of 0.75 or more."""
    return ngram_jaccard_components(table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page, without menus, adverts and the like."""
    return extract_main_text(table(spark, tables_dir, "pages"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score per document, learned from three of four folds of the labels."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = in_fold("doc_id", 4, 2)
    known = labels.where(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = fit_quality(labelled_sample(docs, known, SAMPLE_ROWS))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of near-equal bytes; equal texts stay together."""
    return shard_by_bytes(table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests of its ids and bytes."""
    decoded = decode_ids(encode_texts(table(spark, tables_dir, "documents")))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token sequences of at most 1024 ids."""
    return pack_documents(table(spark, tables_dir, "documents"))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted``, learned from four of five folds of the labels."""
    held_out = in_fold("doc_id", 5, 0)
    known = labels.where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    model = fit_toxicity(labelled_sample(docs, known, SAMPLE_ROWS))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score per document."""
    return toxicity_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def rule_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts, score and verdict per document; labelled good documents are the trusted target."""
    return quality_rules(docs, likelihood_ratios(docs, labels.where("quality = 1")))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the quality rules keep, and the counts behind it."""
    return rule_verdicts(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep by their address.

    The last number in a page's path names the document it shows; that document's label
    (poor or toxic, or neither) is the page's outcome.
    """
    pages, labels = table(spark, tables_dir, "pages"), table(spark, tables_dir, "labels")
    shown = F.regexp_extract(url_path(F.col("url")), r"/(\d{1,18})[^/]*/?$", 1).try_cast("long")
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    outcomes = pages.select(url_host(F.col("url")).alias("host"), shown.alias("doc_id")).join(
        labels, "doc_id").select("host", bad.alias("bad"))
    return url_verdicts(pages, host_reputation(outcomes), URL_RULES)


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(table(spark, tables_dir, "documents"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings along their first eight principal components, with variance one.

    A deviation too large for a long is null.
    """
    rows = whiten(table(spark, tables_dir, "embeddings"))
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in four bits or fewer."""
    return simhash_components(table(spark, tables_dir, "documents"))
