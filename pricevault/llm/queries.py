"""Corpus queries: each applies one operator to its whole table.

Every function takes (spark, tables_dir), the folder of <table>.parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.llm import chunks, divergence, edit_fingerprints, language_model, mixing, packing, pieces, simhash, token_counts, toxicity, vectors
from pricevault.llm.tables import read


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in 4 bits or fewer."""
    groups = simhash.group_documents(read(spark, tables_dir, "documents"), shingle=4, radius=4)
    return groups.select("doc_id", simhash.hex_digits(F.col("fp")).alias("fingerprint"), "component_id")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.98 or more."""
    return vectors.group_vectors(read(spark, tables_dir, "embeddings"), threshold=0.98)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources at weights 5, 2, 1 takes."""
    docs = mixing.measure(read(spark, tables_dir, "documents"))
    return mix_by_quality(docs, read(spark, tables_dir, "labels")).select("doc_id", "size", "source_size", "target", "taken")


def mix_by_quality(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """The mix of measured documents in which those labelled good come first."""
    weights = mixing.quality_weights(labels).withColumnRenamed("doc_id", "labelled_id")
    weighted = measured.select("doc_id", "source", "size", "chance").join(weights, F.col("doc_id") == F.col("labelled_id"), "left")
    return mixing.mix(weighted.drop("labelled_id"), quality=F.col("quality_weight"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages of several lines that earlier ones have."""
    return chunks.remove_repeated(read(spark, tables_dir, "documents").select("doc_id", "text"))


def token_counts_of_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 2048) -> DataFrame:
    """Exact token counts of whole texts, and what of them fits the limit."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = token_counts.count_documents(docs, vocabulary, budget=limit)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fits_chars")


def edited_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of documents and of edited copies, and how near they are."""
    compared = edit_fingerprints.compare_with_next(read(spark, tables_dir, "documents"))
    return compared.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next", "edited_is_candidate")


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return encode(read(spark, tables_dir, "documents"), tokenizer_dir)


def encode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode_documents(docs, model)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"), "corrected")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probabilities of whole texts under models of four fifths of them."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    scored = language_model.score_documents(docs, ~toxicity.held_out(F.col("doc_id"), part=1))
    return scored.withColumn("held_out", toxicity.held_out(F.col("doc_id"), part=1)).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is to be labelled toxic, learned from four fifths of the labels."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    held_out = toxicity.held_out(F.col("doc_id"))
    model = toxicity.learn(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every source differs from the others of its language, and in which terms from the language."""
    return divergence.audit(read(spark, tables_dir, "documents"), least_docs=30, most_terms=50)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read(spark, tables_dir, "documents"), vocabulary, capacity=2048).drop("ids")
