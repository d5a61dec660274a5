"""The operators applied to whole tables, one function (spark, data_dir) per result."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import bpe, contamination, infilling, language, packing, passages, repetition, secrets, sharding, simhash, substrings, toxicity, vectorcodes
from ledgerlens.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file's content; the folder defaults to ``TOKENIZER_DIR``.

    It is read once here and sent to the tasks, which need no copy of their own.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()



def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens stand in the token files, and their checksum."""
    docs = read_table(spark, data_dir, "documents")
    files = packing.token_files(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return files.select("doc_id", "start", "n_tokens", F.crc32("ids_le").alias("ids_crc32"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents")
    coded = docs.select("doc_id", bpe.encoded(spark, "text", tokenizer_file("byte_bpe_50k.json")).alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("coded.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes, with every document's place."""
    placed = sharding.byte_balanced_shards(read_table(spark, data_dir, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def id_remainder(parts: int) -> F.Column:
    """A fixed, even split of documents by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, from a model that has not seen a fifth of them."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", id_remainder(5) == 0)
    model = language.train(docs.where(~F.col("held_out")))
    return docs.select("doc_id", "held_out", language.language(spark, "text", model).alias("found")).select("doc_id", "held_out", "found.*")


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts of every document and whether it passes."""
    docs = read_table(spark, data_dir, "documents")
    measured = docs.select("doc_id", repetition.repetition("text", window=5).alias("found"))
    failed = (F.col("found.n_words") < 10) | (100 * F.col("found.n_repeat_words") > 20 * F.col("found.n_words"))
    return measured.withColumn("base_failed", failed).select(
        "doc_id", "found.n_words", "found.word_chars", "found.n_symbols", "found.n_dup_lines", "found.n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~repetition.too_repetitive(F.col("found"), max_covered=0.2, max_longest=200)).alias("kept"),
        "found.longest_repeat",
    )


def repeated_substrings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice."""
    cut = substrings.without_repeats(read_table(spark, data_dir, "documents"), length=400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def toxicity_network(spark: SparkSession, data_dir: str) -> toxicity.Network | None:
    """A network trained on labelled documents, without the third that is held out."""
    docs = read_table(spark, data_dir, "documents").where(id_remainder(3) != 1)
    return toxicity.train(docs, read_table(spark, data_dir, "labels"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", (id_remainder(3) == 1).alias("held_out"), toxicity.toxicity(spark, "text", toxicity_network(spark, data_dir)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by pattern, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", secrets.credentials(spark, "text", secrets.learn_formats(docs)).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in secrets.KINDS[:3]),
        F.sha2(listed(of_kind(*secrets.KINDS[:3])).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    found = docs.select("doc_id", contamination.item_matches(spark, "text", items).alias("found"))
    return found.select("doc_id", F.explode("found").alias("m")).select("doc_id", "m.*")


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and cuts of every document for learning to fill in the middle, with digests of the output and of the text rebuilt from it."""
    made = infilling.fill_in_middle(read_table(spark, data_dir, "documents"))
    digest = lambda text: F.sha2(F.col(text).cast("binary"), 256)
    return made.withColumn("restored", infilling.restored("output", "form")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", digest("output").alias("output_sha256"), digest("restored").alias("restored_sha256")
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen-byte codes of all embeddings, their errors, and a digest of the codebooks."""
    codes, codebooks = vectorcodes.vector_codes(read_table(spark, data_dir, "embeddings"), parts=16, entries=64, rounds=2)
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    return vectorcodes.with_label_errors(codes).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def known_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 13 words that an earlier document holds."""
    cut = passages.without_known_passages(read_table(spark, data_dir, "documents"), length=13)
    removed = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda total, n: total + n)
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
