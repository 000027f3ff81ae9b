"""Prepare a text corpus for training: quality, near duplicates, secrets, source mix and packing.

Each stage takes the documents that the one before kept and returns a table
with the same columns; the last returns where each piece of text goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpulse.llm import line_labels, ngram_join, packing, secret_scan, source_mixing, tokens
from rxpulse.llm.storage import small_batches
from rxpulse.sources.tables import read_table, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or whose lines are mostly boilerplate; NULL and empty texts go too."""
    small_batches(spark)
    model = line_labels.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(line_labels.line_quality("text", model)["kept"])


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """Store the documents with a number each, as ids may be NULL or repeat; returns them and the new column's name.

    No column of the documents starts with that name.
    """
    name = "_row"
    while any(c.startswith(name) for c in docs.columns):
        name += "_"
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered"), name


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, of the smallest id, in each group that shares 80% of its 5-word n-grams."""
    small_batches(spark)
    rows, number = numbered(docs)
    groups = ngram_join.similar_documents(rows.select(F.col(number).alias("doc_id"), "text"))
    # NULL ids come last, and equal ids go by the whole document.
    names = rows.select(F.col(number).alias("doc_id"), F.struct(
        F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("name"), F.xxhash64(*docs.columns).alias("hash"),
        F.col(number).alias("row")).alias("order"))
    kept = names.join(groups, "doc_id").groupBy("component_id").agg(F.min("order")["row"].alias(number)).select(number)
    return rows.join(kept, number).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mask; no document goes."""
    small_batches(spark)
    masked = docs.withColumn("text", secret_scan.redacted("text"))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put documents in training order and repeat those of heavy sources.

    Each document is taken once at least and twice at most.  A last pass that
    would cut a document takes it whole.
    """
    rows, number = numbered(docs)
    position = number + "position"
    order = source_mixing.training_order(rows, least=1.0, also=(number,)).select(
        number, F.explode(F.when(F.size("passes") > 0, F.col("passes")["position"]).otherwise(
            F.array(F.lit(1.0)))).alias(position))
    return rows.join(order, number).orderBy(position, "doc_id").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 2048.

    A sequence is its pieces' ``ids``, two bytes each, in the order of ``offset``.
    """
    small_batches(spark)
    return packing.pack(packing.token_pieces(docs, tokens.default_tokenizer(), width=2), aside="ids")


STAGES = [
    ("quality rules", keep_good_texts),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
