"""Prepare a text corpus for training a language model.

Documents in an unknown or garbled language, of poor quality or nearly equal
to another are left out, passages that repeat are cut, and what remains is
packed into training sequences.  Each stage's result is written as Parquet
in the session's shared folder before the next one reads it.

Ids may be missing or repeated: each row is judged by its own text, and comes
out once or not at all.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import languages, packing, quality, similarity, spans
from quayside.session import read_table, store, stored, work_folder


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text fits one of the corpus's languages."""
    return languages.in_known_language(docs, languages.fit_languages(docs))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.of_good_quality(docs, quality.trusted_documents(spark, sf_dir))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest id,
    or one without an id if the group has no other."""
    # Each row gets a number, stored so that it stays the same; the struct keeps it apart from other columns.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")
    groups = similarity.link_similar_texts(rows, "row", "doc.text").select(F.col("doc_id").alias("row"), "component_id")
    first = rows.select("row", "doc.doc_id").join(groups, "row").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"))
    # One bit a row, in parts of 4 KB: small enough for all tasks to get them, so that no text is shuffled.
    chosen = stored(first.select((F.col("first.row") + 1).alias("place")).groupBy(F.expr("bitmap_bucket_number(place)").alias("part"))
                    .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(place))").alias("bits")), "chosen")
    at = "bitmap_bit_position(row + 1)"
    byte = f"int(conv(hex(substring(bits, int({at} DIV 8) + 1, 1)), 16, 10))"
    return rows.join(F.broadcast(chosen), F.expr("bitmap_bucket_number(row + 1) = part")).where(
        f"getbit({byte}, int({at} % 8)) = 1").select("doc.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one has."""
    clean = spans.remove_repeated_spans(docs, others=True).select("others.*", "text")
    return clean.withColumn("n_chars", F.length("text")).select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document's tokens in the packed sequences."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language ID", known_language),
    ("quality rules", good_quality),
    ("n-gram Jaccard join", one_of_each_group),
    ("substring dedup", without_repeated_passages),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = store(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
