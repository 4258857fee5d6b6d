"""Jobs over a folder of corpus tables: each applies one operator to a whole table.

Every job takes ``(spark, folder)``. The tables are ``documents`` (doc_id,
text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) and
``pages`` (page_id, url, html). Tokenizer files come from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    bpe, filter_audit, fingerprints, host_quality, line_dedup, near_dedup, packing, piece_bpe, sharding, toxicity, warc,
)
from shelfwise.plans.checkpoints import scratch_folder

#: Shards of the training set.
SHARDS = 24
#: Documents are toxic from this score on.
TOXIC_FROM = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sequence_tokenizer() -> packing.WordTokenizer:
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as definition:
        return packing.WordTokenizer(definition.read())


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-pair ids of every document and the bytes they decode to, as digests."""
    codec = bpe.BytePairCodec(bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))
    docs = table(spark, folder, "documents")
    encoded = docs.select("doc_id", bpe.encoder(spark, codec)(F.col("text")).alias("ids"))
    decoded = encoded.select("doc_id", "ids", bpe.decoder(spark, codec)("ids").alias("decoded"))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents, uniformly shuffled, as shards whose row counts differ by one at most; list what they hold."""
    shards = scratch_folder(spark, "training-set")
    placed = sharding.shuffle_into_shards(table(spark, folder, "documents"), SHARDS)
    placed.write.partitionBy("shard").option("compression", "zstd").parquet(shards)
    text = F.coalesce(F.col("text"), F.lit(""))
    return spark.read.schema(placed.schema).parquet(shards).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), F.col("shard").cast("int"), "slot", F.lit(None).cast("int").alias("grown_shard"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as token sequences of 4096, neighbours on the curve side by side."""
    return packing.pack(table(spark, folder, "documents"), sequence_tokenizer()).select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("length"),
        F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates, and whether it is the one to keep."""
    groups = near_dedup.near_duplicate_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, then read every record back."""
    archive = scratch_folder(spark, "warc")
    warc.write_warc(table(spark, folder, "pages"), archive)
    return warc.read_warc(spark, archive).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, with their likeness to it and to the next document."""
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    beside = fingerprints.beside_next(docs.withColumn("fingerprint", fingerprints.fingerprint("text")), "doc_id",
                                      ["text", "fingerprint"])
    edited = beside.withColumn("edited", fingerprints.edited(F.col("text"), F.col("next_text")))
    found = edited.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                          "fingerprint", fingerprints.fingerprint("edited").alias("edited_fingerprint"), "next_fingerprint")
    return found.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        fingerprints.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        fingerprints.likeness("fingerprint", "next_fingerprint").alias("near_next"))


def held_out(doc_id: Column) -> Column:
    """Rows that training never sees: a third of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    labels = table(spark, folder, "labels").filter(~held_out(F.col("doc_id")))
    return toxicity.train(table(spark, folder, "documents"), labels)


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score and its offending spans."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, folder))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity.score").alias("score"),
                         (F.col("toxicity.score") >= TOXIC_FROM).cast("int").alias("predicted"),
                         F.col("toxicity.spans").alias("spans"))


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures of every document and the verdict on it and its host."""
    judged = host_quality.judge_documents(table(spark, folder, "documents"), keep=["doc_id"])
    return judged.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate")])


def similar_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that repeat an earlier one: each document's removed lines and a digest of the text left."""
    cleaned = line_dedup.remove_similar_lines(table(spark, folder, "documents"), removed_col="removed")
    return cleaned.select("doc_id", "removed", F.sha2("text", 256).alias("text_sha256"))


def audit_document_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove in each of their orders, by source."""
    base = scratch_folder(spark, "filter-audit")
    # A stream reads a folder or a pattern; this pattern matches the table alone.
    return filter_audit.run_audit(spark, f"{folder}/documents.parq[u]et", table(spark, folder, "labels"),
                                  f"{base}/counters", f"{base}/progress", table(spark, folder, "documents").count())


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as digests."""
    codec = piece_bpe.PieceCodec(tokenizer_file("piece_bpe_32k.model"))
    encoded = table(spark, folder, "documents").select("doc_id", piece_bpe.encoder(spark, codec)(F.col("text")).alias("ids"))
    decoded = encoded.select("doc_id", "ids", piece_bpe.decoder(spark, codec)("ids").alias("decoded"))
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
