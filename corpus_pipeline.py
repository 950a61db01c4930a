"""From raw documents to packed training sequences, one stored stage after another.

Each stage takes all documents that the one before kept and returns documents
again; the last returns the sequences.  ``run`` applies them in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.language import identify_languages, learn_languages
from quarry.llm.packing import pack_documents
from quarry.llm.secrets import find_secrets
from quarry.llm.simhash import near_duplicates
from quarry.llm.substrings import remove_repeats
from quarry.session import prepare, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MASK = "[secret]"


def _changed(docs: DataFrame) -> DataFrame:
    """Documents whose text changed, with their length anew."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a letter, and names the language of all others by their text.

    The names given before, some of which may be wrong or missing, only teach what each language
    looks like.  If there are none, all documents that are kept are ``und``.  Sequences are packed
    from one language each.
    """
    found = identify_languages(docs.where(F.col("text").rlike(r"\p{L}")), learn_languages(docs))
    return found.withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near copies: that with the smallest id, or any if none has an id."""
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("row"))
    rows = stored(docs.select(*COLUMNS, place.alias("place")), "numbered-documents")
    copies = near_duplicates(rows, id="place").where("place <> component_id").select("place.row")
    return rows.withColumn("row", F.col("place.row")).join(copies, "row", "left_anti").select(*COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document holds; a document of which nothing is left goes."""
    return _changed(remove_repeats(docs).where("n_removed < n_words OR n_words = 0"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts a mark in place of every secret."""
    return _changed(find_secrets(docs, mask=MASK))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as training sequences, each of one language."""
    return pack_documents(docs, apart="lang")


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training sequences of all documents in the folder."""
    docs = prepare(spark).read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
