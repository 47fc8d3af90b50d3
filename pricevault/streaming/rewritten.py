"""Streaming bronze objects that are rewritten in place.

Spark's file stream takes every path once, so a rewritten object would be missed.
Here the store is listed, and each object that is new or was modified since leaves a
notice: its path and time of modification.  The stream runs over the notices, which are
never rewritten, and reads the objects that they name.  An object rewritten again
before it was read is left to its next notice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricevault.plans.jobs import load_objects
from pricevault.sources import bronze, store

OBJECT = ["object_path", "object_modified_at"]
NOTICE = "object_path string, object_modified_at timestamp"


def notice_changes(spark: SparkSession, bronze_root: str, notices: str) -> None:
    """Add a notice for every object of the store that has none with its present time."""
    noticed = store.read_or_empty(spark, notices, NOTICE)
    bronze.list_objects(spark, bronze_root).join(noticed, OBJECT, "left_anti").write.mode("append").parquet(notices)


def start_rewritten_stream(
    spark: SparkSession, bronze_root: str, notices: str, silver_path: str, checkpoint: str, files_per_batch: int = 1000
) -> StreamingQuery:
    """Load the objects that notices name into silver, each as a new version, up to now."""

    def each_batch(batch: DataFrame, _batch_id: int) -> None:
        named = batch.distinct().persist()
        try:
            load_objects(spark, silver_path, bronze.read_objects(spark, bronze_root, named))
        finally:
            named.unpersist()

    return (
        spark.readStream.schema(NOTICE)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(notices)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def load_rewritten(spark: SparkSession, bronze_root: str, notices: str, silver_path: str, checkpoint: str) -> None:
    """Notice what changed in the store and load it; for a job that runs again and again."""
    notice_changes(spark, bronze_root, notices)
    start_rewritten_stream(spark, bronze_root, notices, silver_path, checkpoint).awaitTermination()
