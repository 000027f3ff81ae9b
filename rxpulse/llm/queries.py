"""The training-data operators applied to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpulse.llm import (ball_search, byte_tokens, chat_format, collocations, language_id, line_labels, ngram_join, packing, passage_dedup, secret_scan,
                         source_mixing, tokens, vector_groups)
from rxpulse.llm.storage import small_batches
from rxpulse.sources.tables import read_table


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    small_batches(spark)
    return read_table(spark, sf_dir, "documents")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents, chosen by checksum, is held out of training."""
    docs = read_documents(spark, sf_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_id.language("text", model).alias("found")).select(
        "doc_id", "held_out", "found.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether its lines are mostly content."""
    docs = read_documents(spark, sf_dir)
    model = line_labels.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.select("doc_id", line_labels.line_quality("text", model).alias("found")).select("doc_id", "found.*")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind, where they are, and a digest of the plain ones' places."""
    docs = read_documents(spark, sf_dir)
    spans = docs.select("doc_id", secret_scan.secret_spans("text").alias("found"))

    def joined(found):
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return spans.select(
        "doc_id", *map(count, secret_scan.KINDS),
        F.sha2(joined(F.filter("found", lambda s: s["kind"] != "checked")), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, and when, by weights 3, 1, 2 in turn."""
    return source_mixing.training_order(read_documents(spark, sf_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "passes")


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Format conversations and report what reading them back gives: turns, trained text and total length."""
    chats = chat_format.format_conversations(turns)
    text = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    chats = chats.withColumns({"formatted": text, "trained": chat_format.trained_text(F.col("segments"))})
    chats = chats.withColumn("back", chat_format.read_turns(F.col("formatted")))
    said = F.array_join(F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("back").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "order_error")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages that several documents share, and which document keeps each."""
    return passage_dedup.shared_passages(read_documents(spark, sf_dir))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 2048; ids are given as a checksum."""
    pieces = packing.token_pieces(read_documents(spark, sf_dir), tokens.default_tokenizer())
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their 4-word n-grams."""
    return ngram_join.similar_documents(read_documents(spark, sf_dir), ngram_join.Alike(n=4, part=85))


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, and which one of each to keep."""
    return vector_groups.near_vectors(read_table(spark, sf_dir, "embeddings"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ball_search.best_documents(read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark"))


def byte_encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document with the byte-level tokenizer and decode it again; ids and text are given as digests."""
    path = byte_tokens.default_vocabulary()
    ids = read_documents(spark, sf_dir).select("doc_id", byte_tokens.token_ids("text", path).alias("ids"))
    both = ids.select("doc_id", "ids", byte_tokens.token_text("ids", path).alias("decoded"))
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def common_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.phrases_by_language(read_documents(spark, sf_dir))
