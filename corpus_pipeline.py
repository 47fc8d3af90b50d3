"""From raw documents to token ids: filter, clean, deduplicate, mix and encode.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which run()
writes as Parquet and reads again for the next one.  All but the last return the
columns of the documents table.
Columns besides those are kept, whatever their names, unless they end in an underscore.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.llm import chunks, mixing, pieces, queries, simhash, toxicity
from pricevault.llm.tables import read
from pricevault.session import work_folder


#: Documents that Spark hands to a Python worker at once.  Workers of one stage stay
#: for a while beside those of the next, so each has to be small.
BATCH = 1000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _small_batches(spark: SparkSession) -> None:
    """For the stage that is called; run() sets the session back."""
    spark.conf.set(BATCH_SETTING, BATCH)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without those that a model of the labels finds more likely toxic than not.
    Without labels all stay."""
    _small_batches(spark)
    model = toxicity.learn(docs, read(spark, tables_dir, "labels"))
    return docs.where(toxicity.score(F.col("text"), model) <= 0.5)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages of several lines that an earlier one has."""
    _small_batches(spark)
    cleaned = chunks.remove_repeated(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    _small_batches(spark)
    return simhash.one_per_group(docs, shingle=4, radius=4)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as often as the mix takes it; one taken in part is there whole."""
    # Rows travel as one column, so that theirs cannot clash with those of the mix.
    measured = mixing.measure(docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("row_")))
    mixed = queries.mix_by_quality(measured, read(spark, tables_dir, "labels")).where("taken > 0")
    times = F.ceil(F.col("taken") / F.col("size")).cast("int")
    taken = mixed.select(F.col("doc_id").alias("id_"), F.col("chance").alias("chance_"), F.explode(F.sequence(F.lit(1), times)))
    # No two documents are equal after the stage before, so each matches its own row only.
    return measured.join(taken, F.col("doc_id").eqNullSafe(F.col("id_")) & (F.col("chance") == F.col("chance_"))).select("row_.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers, and the text they decode to."""
    _small_batches(spark)
    encoded = pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last stage's rows for the documents table in tables_dir."""
    docs, folder = read(spark, tables_dir, "documents"), work_folder(spark, "corpus")
    batch = spark.conf.get(BATCH_SETTING)
    try:
        for k, (_, stage) in enumerate(STAGES):
            stage(spark, docs, tables_dir).write.parquet(f"{folder}/{k}")
            docs = spark.read.parquet(f"{folder}/{k}")
    finally:
        spark.conf.set(BATCH_SETTING, batch)
    return docs
