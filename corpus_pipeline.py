"""From raw documents to token ids: the stages of a training corpus.

Each stage takes what the one before it kept.  All but the last return the
columns of ``documents``; ``run`` writes every result to the shared folder and
reads it again for the next stage, so that a lost executor costs one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import bpe, contamination, jobs, secrets, simhash, toxicity
from ledgerlens.llm.storage import written
from ledgerlens.sources.tables import read_table

#: Score from which a document is rejected as toxic.
TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the limit; empty ones stay."""
    score = toxicity.toxicity(spark, "text", jobs.toxicity_network(spark, sf_dir))
    return docs.where(score < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group; of repeated rows with that id, one stays.

    Documents without an id all stay, as no group can be named after them.
    """
    groups = simhash.near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    chosen = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    kept = docs.join(chosen, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null"))


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; null and empty texts hold none."""
    return docs.where(F.size(contamination.item_matches(spark, "text", read_table(spark, sf_dir, "benchmark"))) == 0)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each credential and the length to match; null texts stay null."""
    clean = docs.withColumn("text", secrets.redacted(spark, "text", secrets.learn_formats(docs)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; null and empty texts have none."""
    coded = bpe.encoded(spark, "text", jobs.tokenizer_file("byte_bpe_50k.json"))
    return docs.select("doc_id", coded.alias("coded")).select("doc_id", F.size("coded.ids").cast("long").alias("n_tokens"), "coded.ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_items),
    ("credentials", redact_credentials),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, over the whole table of documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
