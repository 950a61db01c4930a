"""The corpus operators over whole stored tables, with production settings.

Each function takes a session and a folder of Parquet tables and returns the
operator's whole result: one row per document, vector or training sequence, with
digests in place of long values.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import decode, encode
from quarry.llm.classifier import classify, draw_labelled, train_classifier
from quarry.llm.divergence import audit_sources
from quarry.llm.embeddings import near_vectors
from quarry.llm.language import identify_languages, learn_languages
from quarry.llm.packing import pack_documents
from quarry.llm.quality import judge_quality
from quarry.llm.secrets import BASE_RULES, find_secrets
from quarry.llm.simhash import near_duplicates
from quarry.llm.substrings import remove_repeats
from quarry.session import prepare


def _table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{folder}/{name}.parquet").select(*columns)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 to 16,384 bytes."""
    return pack_documents(_table(spark, folder, "documents", "doc_id", "text"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document loses because an earlier one holds the same 13 in a row."""
    cut = remove_repeats(_table(spark, folder, "documents", "doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text that they decode to.

    The tokenizer is the byte-level BPE file in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = encode(_table(spark, folder, "documents", "doc_id", "text"), tokenizer).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids"
    )
    return decode(ids, tokenizer).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document and whether it passes the quality rules."""
    return judge_quality(_table(spark, folder, "documents", "doc_id", "text")).drop("text")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors with equal labels and a cosine of 0.98 or more."""
    found = near_vectors(_table(spark, folder, "embeddings", "vec_id", "embedding", "label"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of each document: 3-word shingles, at most 2 differing bits."""
    return near_duplicates(_table(spark, folder, "documents", "doc_id", "text"))


def held_out() -> Column:
    """Whether a document is kept from the language profiles, to measure them."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learned from those that are not held out."""
    docs = _table(spark, folder, "documents", "doc_id", "text", "lang")
    profiles = learn_languages(docs.where(~held_out()))
    found = identify_languages(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets; digests and counts cover the three base kinds."""
    found = find_secrets(_table(spark, folder, "documents", "doc_id", "text"))
    kinds = [rule.kind for rule in BASE_RULES]
    base = F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(F.array_remove(F.transform("secrets", lambda s: s["kind"] != F.lit(k)), True)).cast("long").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, pair by pair and by their own terms."""
    return audit_sources(_table(spark, folder, "documents", "text", "lang", "source"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is of good quality, learned from labelled documents that are not held out."""
    docs = _table(spark, folder, "documents", "doc_id", "text")
    labels = _table(spark, folder, "labels", "doc_id", "quality")
    known = draw_labelled(labels.where(~held_out())).withColumnRenamed("id", "doc_id")
    model = train_classifier(docs.join(F.broadcast(known), "doc_id"))  # no more rows than a sample has
    scored = classify(docs, model, positive=1)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def _listed(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
