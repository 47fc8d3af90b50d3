"""Read the warehouse's input tables with their declared columns.

Each table is one Parquet dataset named after the table inside a folder.
Columns are selected and cast to the declared types, so later plans never
depend on what a writer happened to infer; Catalyst prunes unused columns and
pushes filters down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.schema import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, projected onto its declared schema."""
    schema = TABLE_SCHEMAS[name]
    raw = spark.read.parquet(table_path(tables_dir, name))
    return raw.select(
        *[F.col(field.name).cast(field.dataType).alias(field.name) for field in schema.fields]
    )


def spread_over_cores(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer partitions than the cluster has cores.

    For CPU-heavy per-row work such as page parsing: a table stored as a few
    large row groups would otherwise be parsed by a few tasks.  Large inputs
    already arrive in enough partitions and are left as they are, so no
    shuffle is added at scale."""
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without direct access to the cluster (Spark Connect) keep the input as it is.
        return df
    if partitions < cores:
        return df.repartition(cores)
    return df


def quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered quote row: (file_id, symbol, trade_date, eleven measures)."""
    return read_table(spark, tables_dir, "bronze_quotes")


def deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze delivery log: one row per object write."""
    return read_table(spark, tables_dir, "bronze_files")


def tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tickers")


def watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "watchlist")


def extract_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "extract_requests")


def price_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_pages")
