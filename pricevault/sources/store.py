"""Silver and gold tables: Parquet datasets partitioned by trade month.

Silver is append-only history: every delivered quote row with its key and
version.  Gold holds one current row per (symbol, trade_date).  Both are
partitioned by month ('YYYY-MM' of trade_date) so a publish rewrites only the
months it touches and readers prune the rest.  Gold can instead be
partitioned by day ('YYYY-MM-DD'), so a publish rewrites only the days it
touches.  The format is a parameter; Parquet is the default because it needs
nothing beyond Spark itself.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricevault.functions.calendar import trade_month
from pricevault.schema import GOLD_COLUMNS, GOLD_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from pricevault.session import work_folder

PARTITION = "month"
# Kept with silver rows besides their columns: where the row came from if not as a whole
# delivery of the log (a file of a part of one, a bronze object, a web page), when that
# object was written, whether a repair changed the row, and the load that stored it.
SOURCE = "source"
WRITTEN = "written_at"
REPAIRED = "repaired"
LOAD = "load"
KEPT = {SOURCE: T.StringType(), WRITTEN: T.TimestampType(), REPAIRED: T.BooleanType(), LOAD: T.StringType()}
DEFAULT_FORMAT = "parquet"
# Partition columns a table can use, with the format of trade_date they hold.
GRAINS = {"month": "yyyy-MM", "day": "yyyy-MM-dd"}


def partition_value(grain: str = PARTITION):
    """The partition value of a row: its trade_date at the table's grain."""
    if grain not in GRAINS:
        raise ValueError(f"partition grain must be one of {sorted(GRAINS)}, not {grain!r}")
    return F.date_format(F.col("trade_date"), GRAINS[grain])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """A stored table with a declared schema; one that does not exist yet reads as empty."""
    try:
        return spark.read.format(fmt).schema(schema).load(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
            return spark.createDataFrame([], schema)
        raise


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str, partition: str) -> DataFrame:
    return read_or_empty(spark, path, T.StructType([*schema.fields, T.StructField(partition, T.StringType(), True)]), fmt)


def read_silver(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT, months: list[str] | None = None) -> DataFrame:
    """Every stored silver row with declared types, of these months only if given; a
    missing table reads as empty.  Only the folders of the months are listed and read."""
    schema = T.StructType([*SILVER_SCHEMA.fields, *(T.StructField(name, data_type, True) for name, data_type in KEPT.items())])
    rows = _read(spark, path, schema, fmt, PARTITION)
    return rows if months is None else rows.where(F.col(PARTITION).isin(months))


def aside_path(path: str) -> str:
    return f"{path.rstrip('/')}-aside"


def read_aside(spark: SparkSession, path: str, months: list[str] | None = None) -> DataFrame:
    """Rows that were taken out of the silver table at this path, with the reason `why`:
    'archived' or 'withdrawn'.  They count as loaded, so no load brings them back."""
    schema = T.StructType([*SILVER_SCHEMA.fields, *(T.StructField(name, data_type, True) for name, data_type in KEPT.items()), T.StructField("why", T.StringType(), True)])
    rows = _read(spark, aside_path(path), schema, "parquet", PARTITION)
    return rows if months is None else rows.where(F.col(PARTITION).isin(months))


def set_aside(rows: DataFrame, path: str, months: list[str], why: str) -> None:
    """Add silver rows to those set aside; copies that an interrupted run left there count."""
    columns = [*SILVER_COLUMNS, *KEPT, PARTITION]
    there = read_aside(rows.sparkSession, path, months).where(F.col("why") == why).select(*columns)
    # Mostly nothing is there; leaving the rows as they are spares two shuffles of them all.
    new = rows.select(*columns) if there.isEmpty() else rows.select(*columns).exceptAll(there)
    _balanced(new.withColumn("why", F.lit(why))).write.mode("append").partitionBy(PARTITION).parquet(aside_path(path))


def months_of(rows: DataFrame) -> list[str]:
    """The partitions that rows fall into: one for each month of history at most."""
    return sorted(r[0] for r in rows.select(trade_month(F.col("trade_date"))).distinct().collect() if r[0])


def read_gold(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT, grain: str = PARTITION) -> DataFrame:
    """The gold table with declared types; a missing table reads as empty."""
    return _read(spark, path, GOLD_SCHEMA, fmt, grain)


def _partitioned(rows: DataFrame, columns: list[str], grain: str = PARTITION) -> DataFrame:
    if grain == PARTITION:
        return rows.select(*columns).withColumn(PARTITION, trade_month(F.col("trade_date")))
    return rows.select(*columns).withColumn(grain, partition_value(grain))


def _balanced(rows: DataFrame, grain: str = PARTITION) -> DataFrame:
    """Cluster rows by partition for the partitioned write.  The rebalance hint
    lets adaptive execution split a large partition over several tasks and
    merge small ones, so file sizes stay even and no task holds a whole month."""
    return rows.hint("rebalance", grain)


def append_silver(rows: DataFrame, path: str, load: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Append one load's versioned rows; stored rows are never touched."""
    _balanced(_stored(rows, load)).write.format(fmt).mode("append").partitionBy(PARTITION).save(path)


def _stored(rows: DataFrame, load: str) -> DataFrame:
    missing = {name: F.lit(None).cast(data_type) for name, data_type in KEPT.items() if name not in rows.columns}
    return _partitioned(rows.withColumns({**missing, LOAD: F.lit(load)}), [*SILVER_COLUMNS, *KEPT])


def replace_months(rows: DataFrame, path: str, months: list[str], fmt: str = DEFAULT_FORMAT) -> None:
    """Make rows (of read_silver) all that silver holds of these months; the others keep their files.

    The rows may be computed from the months they replace: they are written aside
    first, where a copy stays until spark.checkpoint.dir is cleaned."""
    spark, aside = rows.sparkSession, work_folder(rows.sparkSession, "silver-months")
    rows.select(*SILVER_COLUMNS, *KEPT, PARTITION).write.parquet(aside)
    kept = spark.read.schema(rows.select(*SILVER_COLUMNS, *KEPT, PARTITION).schema).parquet(aside)
    _balanced(kept).write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION).save(path)
    left = {r[0] for r in kept.select(PARTITION).distinct().collect()}
    for month in set(months) - left:
        kept.where(F.lit(False)).drop(PARTITION).write.format(fmt).mode("overwrite").save(f"{path.rstrip('/')}/{PARTITION}={month}")


def overwrite_silver(rows: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Replace the whole silver table; no earlier version stays visible.

    The rows may be computed from the table itself: they are written aside first,
    so a failure while they are computed leaves the table as it was."""
    aside = work_folder(rows.sparkSession, "silver-full")
    stored = _stored(rows, uuid.uuid4().hex)
    stored.write.parquet(aside)
    ordered = _balanced(rows.sparkSession.read.schema(stored.schema).parquet(aside)).sortWithinPartitions(F.col("trade_date").desc(), F.col("symbol").asc())
    (
        ordered.write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(PARTITION)
        .save(path)
    )


def overwrite_gold_partitions(
    rows: DataFrame, path: str, fmt: str = DEFAULT_FORMAT, grain: str = PARTITION, all_partitions: bool = False
) -> None:
    """Replace the gold partitions (months, or days) present in rows; the
    others keep their files, or go too with all_partitions."""
    out = _partitioned(rows, GOLD_COLUMNS, grain)
    (
        _balanced(out, grain)
        .write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static" if all_partitions else "dynamic")
        .partitionBy(grain)
        .save(path)
    )


def empty_gold_month(spark: SparkSession, path: str, month: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Leave a month of gold without rows."""
    spark.createDataFrame([], GOLD_SCHEMA).write.format(fmt).mode("overwrite").save(f"{path.rstrip('/')}/{PARTITION}={month}")
