"""The text operators applied to the landed tables, with their production settings.

Every function takes ``(spark, root)``, where ``root`` holds the tables as
Parquet, reads whole tables and returns one row per document or page.
Tokenizer files are looked up in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (bpe_count, decontaminate, divergence, hard_negatives, language, order_minhash, pieces, pii, simhash, token_store,
                          toxicity, url_filter)
from tidemark.llm.common import fold, scratch_path, table

# Addresses that are let in or kept out with all pages and subdomains below them: host, path, verdict.
LISTED = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_model(spark: SparkSession, docs: DataFrame, root: str) -> toxicity.ToxicityModel:
    """Classifier fitted on the labelled documents outside fold 0 of 5."""
    return toxicity.fit(docs, table(spark, root, "labels").filter(fold(F.col("doc_id"), 5) != 0))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each document is toxic; fold 0 of 5 is held out from training."""
    docs = table(spark, root, "documents")
    model = toxicity_model(spark, docs, root)
    return (docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
                        toxicity.score(F.col("text"), model, spark).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id among its near copies."""
    found = simhash.near_duplicates(table(spark, root, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document; fold 2 of 4 is held out from training."""
    docs = table(spark, root, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language.fit(docs.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model, spark).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words and benchmark items that each document shares in windows of 13 words."""
    found = decontaminate.contamination(F.col("text"), table(spark, root, "benchmark"), window=13, share=20)
    return (table(spark, root, "documents").select("doc_id", found.alias("found"))
            .select("doc_id", "found.n_words", "found.n_hit", "found.n_items", "found.items_sha256", "found.contaminated"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and byte-level tokens of each document, and whether it outgrows a context of 1024 tokens."""
    count = bpe_count.token_count(F.col("text"), tokenizer_file("byte_bpe_50k.json"), spark)
    return (table(spark, root, "documents")
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                    count.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > 1024))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as token-id shards and returns each one's place and checksum, read from them."""
    path = scratch_path(spark, "token-ids")
    token_store.write(table(spark, root, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    found = token_store.read(spark, path, lambda ids: (zlib.crc32(ids.astype("<u4").tobytes()),), "ids_crc32 bigint")
    return found.withColumnRenamed("key", "doc_id")


def sampled_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Sampled piece ids of each document, and whether they decode to its text."""
    codec = pieces.PieceCodec(spark, tokenizer_file("piece_bpe_32k.model"))
    return (table(spark, root, "documents")
            .select("doc_id", codec.encode(F.col("doc_id"), F.col("text")).alias("found"))
            .select("doc_id", F.size("found.ids").alias("n_pieces"), "found.lossless", "found.ids"))


def order_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Order-sensitive fingerprint of each document, compared with an edited copy and with the next document.

    The edited copy ends with the beginning of the next document instead of its own second half.
    """
    docs = table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows, order = order_minhash.neighbours(docs, "doc_id", "text")
    rows = (rows.withColumn("prints", order_minhash.fingerprint(F.col("text")))
            .select("*", F.lead("text").over(order).alias("next_text"), F.lead("prints").over(order).alias("next_prints"))
            .filter(~F.col("guest")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    found = (rows.select("doc_id", F.length("text").cast("bigint").alias("n_chars"), "prints", "next_prints", edited.alias("edited"))
             .withColumn("edited_prints", order_minhash.fingerprint(F.col("edited"))))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        order_minhash.as_text(F.col("prints")).alias("fingerprint"),
        order_minhash.as_text(F.col("edited_prints")).alias("edited_fingerprint"),
        order_minhash.likeness(F.col("prints"), F.col("edited_prints")).alias("near_edited"),
        order_minhash.likeness(F.col("prints"), F.col("next_prints")).alias("near_next"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts and hash of the checked spans, and all spans."""
    docs = table(spark, root, "documents")
    model = pii.fit(docs)
    text = F.coalesce("text", F.lit(""))
    count = lambda kind: F.size(F.filter("sure", lambda s: s["kind"] == pii.KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")
    return (docs.select("doc_id", text.alias("text")).withColumn("sure", pii.checked(F.col("text")))
            .select("doc_id", *map(count, pii.KINDS), F.sha2(pii.as_text(F.col("sure")), 256).alias("base_sha256"),
                    pii.as_text(pii.spans(F.col("text"), F.col("sure"), model)).alias("spans")))


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth vector: rows of other labels that score nearly as high as its best matches.

    Every seventh vector first moves on to the next of the ten labels.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(table(spark, root, "embeddings").withColumn("label", label), F.col("vec_id") % 100 == 0)


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """How far the word use of each source differs from the others of its language, and its most typical terms."""
    return divergence.source_divergence(table(spark, root, "documents"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is let in, and the listed address that decides it."""
    return url_filter.judge(table(spark, root, "pages"), spark.createDataFrame(LISTED, "host string, path string, verdict string"))
