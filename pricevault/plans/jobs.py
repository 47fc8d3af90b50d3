"""End-to-end jobs: pages to bronze, bronze to silver, silver to gold.

Jobs take storage paths and DataFrames of delivered rows, and return lazy
DataFrames of what they wrote.  Incremental loads are append-only and
idempotent: deliveries already in silver are skipped, so a retried or
replayed load appends nothing, and loading deliveries in one run or in
several gives the same versions.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.functions.calendar import path_day
from pricevault.operators import latest, pages as pg, requests as req, versioning
from pricevault.operators.deliveries import rows_of
from pricevault.plans import defaults
from pricevault.plans.sql import SILVER_SQL
from pricevault.schema import BRONZE_COLUMNS, QUOTE_COLUMNS, QUOTE_SCHEMA, SILVER_COLUMNS
from pricevault.session import checkpoint_root, work_folder
from pricevault.sources import bronze, store, tables


def market_today() -> dt.date:
    """Today's date in market time (UTC+7)."""
    now = dt.datetime.now(dt.timezone.utc) + dt.timedelta(hours=7)
    return now.date()


@dataclass
class BronzeExtract:
    """What an extract wrote: the accepted quotes, rows per day, and the quarantine."""

    quotes: DataFrame
    summary: DataFrame
    rejects: DataFrame


def extract_to_bronze(
    spark: SparkSession,
    pages: DataFrame,
    watchlist: DataFrame,
    requests: DataFrame,
    bronze_root: str,
    request_id: int,
    quarantine_path: str | None = None,
) -> BronzeExtract:
    """Parse stored pages of watchlist symbols into quotes for one request's period
    and write them as header CSV files, one per trading day.

    Pages count when their trimmed, upper-cased symbol is on the watchlist,
    whatever request fetched them.  Per (symbol, trade_date) the row of the
    latest fetched page wins (then the larger page_id, then the earlier row).
    Rows are filed under their own trade_date; days not written keep their
    files; nothing is written when no row is accepted.  Rejected rows, with
    their reason, are appended to quarantine_path when one is given.  Pages
    are parsed once: the typed rows are checkpointed and both the accepted
    quotes and the quarantine are taken from them."""
    resolved = req.resolve_periods(requests).where(F.col("request_id") == F.lit(request_id)).first()
    watched = req.on_watchlist(pages.withColumn("symbol", req.clean_symbol(F.col("symbol"))), watchlist)
    checkpoint_root(spark)
    typed = pg.typed_rows(pg.pages_to_cells(watched)).checkpoint(eager=True)
    rejects = pg.rejected(typed).withColumn("request_id", F.lit(request_id).cast("long"))
    if quarantine_path is not None:
        rejects.write.mode("append").parquet(quarantine_path)
    accepted = pg.accepted(typed)
    if resolved is None:
        first_day, last_day = None, None
    else:
        first_day, last_day = resolved["from_date"], resolved["to_date"]
    chosen = req.in_period(accepted, first_day, last_day)
    quotes = pg.latest_page_rows(chosen, pages).select(*QUOTE_COLUMNS).checkpoint(eager=True)
    summary = quotes.groupBy("trade_date").agg(F.count(F.lit(1)).alias("rows"))
    if not quotes.isEmpty():
        bronze.write_daily(quotes, bronze_root)
    return BronzeExtract(quotes=quotes, summary=summary, rejects=rejects)


def extract_all_requests(
    spark: SparkSession,
    pages: DataFrame,
    watchlist: DataFrame,
    requests: DataFrame,
    bronze_root: str,
    quarantine_path: str | None = None,
) -> None:
    """Extract every request from its own pages into new bronze objects.

    A request's quotes are those that extract_to_bronze takes, but only from pages that
    carry its request_id.  They are header CSV files by trading day, which requests of one
    run share, as most have few quotes of a day.  A column <time>-<id> names each row's request
    and tells the order of deliveries.  So no request rewrites
    another's rows, and all can run together.  Requests with rows in the store are left out.
    Rejected page rows are appended to quarantine_path with their reason."""
    checkpoint_root(spark)
    asked = req.resolvable(req.resolve_periods(requests)).join(requests.select("request_id", "requested_at"), "request_id")
    label = F.concat(F.unix_micros("requested_at").cast("string"), F.lit("-"), F.col("request_id").cast("string"))
    done = bronze.read_requested(spark, bronze_root).select(F.col(bronze.REQUEST).alias("request")).distinct()
    asked = asked.withColumn("request", label).join(done, "request", "left_anti")
    of_request = pages.select("page_id", "request_id").where("request_id IS NOT NULL")
    asked = asked.select("request_id", F.col("from_date").alias("first_day"), F.col("to_date").alias("last_day"), "request").checkpoint()
    watched = req.on_watchlist(pages.withColumn("symbol", req.clean_symbol(F.col("symbol"))), watchlist)
    typed = pg.typed_rows(pg.pages_to_cells(watched.join(asked, "request_id", "left_semi"))).checkpoint()
    if quarantine_path is not None:
        pg.rejected(typed).join(of_request, "page_id").write.mode("append").parquet(quarantine_path)
    wanted = pg.accepted(typed).join(of_request, "page_id").join(asked, "request_id").where("trade_date BETWEEN first_day AND last_day")
    quotes = pg.latest_page_rows(wanted, pages, by=("request",)).checkpoint()
    if not quotes.isEmpty():
        bronze.write_daily(quotes.withColumnRenamed("request", bronze.REQUEST), bronze_root, uuid.uuid4().hex)


#: An extracted request: the microsecond when it was made, and its id.
REQUEST_NAME = r"^(-?\d+)-(-?\d+)$"


def load_extracted(spark: SparkSession, silver_path: str, bronze_root: str) -> DataFrame:
    """Load what extract_all_requests wrote, one delivery per request in the order they
    were made; returns the appended rows."""
    made, number = (F.regexp_extract(bronze.REQUEST, REQUEST_NAME, k).try_cast("bigint") for k in (1, 2))
    rows = bronze.read_requested(spark, bronze_root).withColumnRenamed("object_path", store.SOURCE)
    rows = rows.withColumns({"modified_at": F.timestamp_micros(made), "file_id": number}).where("file_id IS NOT NULL")
    return load_deliveries(spark, silver_path, rows, rows.select("file_id", "modified_at").distinct())


def requests_to_gold(
    spark: SparkSession,
    pages: DataFrame,
    watchlist: DataFrame,
    requests: DataFrame,
    bronze_root: str,
    silver_path: str,
    gold_path: str,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Take all stored requests that are new from pages to gold; returns the gold table."""
    extract_all_requests(spark, pages, watchlist, requests, bronze_root, quarantine_path)
    return publish_gold(spark, silver_path, gold_path, changed=load_extracted(spark, silver_path, bronze_root))


def silver_full_load(spark: SparkSession, bronze_root: str, deliveries: DataFrame, silver_path: str) -> DataFrame:
    """Rebuild silver from every bronze object stored now, all at version 1.

    Bronze is read with its declared schema and the whole silver table is
    replaced, partitioned by month; older history does not survive.  Rows of objects
    that the delivery log lacks get an id made of path and time.  Returns
    the table read back, newest trade_date first, then symbol."""
    rows = bronze.with_delivery_ids(bronze.read_bronze(spark, bronze_root), deliveries)
    rows = rows.withColumn("file_id", F.coalesce("file_id", bronze.object_id("object_path", "object_modified_at")))
    rows = rows.withColumnsRenamed({"object_path": store.SOURCE, "object_modified_at": store.WRITTEN})
    store.overwrite_silver(versioning.stamp_initial_version(rows), silver_path)
    written = store.read_silver(spark, silver_path).select(*SILVER_COLUMNS)
    ties = [c for c in SILVER_COLUMNS if c not in ("trade_date", "symbol")]
    return written.orderBy(F.col("trade_date").desc(), F.col("symbol").asc(), *ties)


def load_deliveries(
    spark: SparkSession,
    silver_path: str,
    rows: DataFrame,
    deliveries: DataFrame,
    scope: str = "key",
    order: tuple[str, ...] = tuple(versioning.DELIVERY_ORDER),
) -> DataFrame:
    """Append delivered rows to silver as new versions; returns the appended rows.

    What silver already has of the rows is skipped, so a load can be repeated, or
    taken up again after it stopped half-way.  Rows are whole deliveries, or
    parts of them with a column `source` that names the file each part is in, or
    bronze objects with `source` and `written_at`.
    Only the silver months that the incoming rows touch are read.  scope "day"
    numbers the deliveries of a whole trading day together instead of each key
    on its own; `order` names the columns of deliveries that order them."""
    checkpoint_root(spark)
    also = tuple(c for c in rows.columns if c in (store.SOURCE, store.WRITTEN))
    ids = list(also) if store.WRITTEN in also else ["file_id", *also]
    incoming, load = rows.select(*BRONZE_COLUMNS, *also), uuid.uuid4().hex
    months = store.months_of(incoming)
    relevant = store.read_silver(spark, silver_path, months=months)
    if months:
        loaded = relevant.select(*incoming.columns).unionByName(store.read_aside(spark, silver_path, months).select(*incoming.columns))
        fresh, partly = versioning.fresh_rows(incoming, loaded, ids)
        versioned = versioning.version_rows(fresh, deliveries, relevant, scope, also, partly or ids == ["file_id", store.SOURCE], order)
        store.append_silver(versioned, silver_path, load)
    return store.read_silver(spark, silver_path, months=months).where(F.col(store.LOAD) == load).select(*SILVER_COLUMNS, *also)


def silver_load_files(
    spark: SparkSession, silver_path: str, bronze_root: str, cutoff: dt.datetime | None = None, day: dt.date | None = None
) -> DataFrame:
    """Load the bronze objects modified at or after a cutoff, told by the store itself
    and not by a delivery log; with a day, only those filed under it.

    The cutoff defaults to the start of today in market time.  Objects rank by
    modification time, then path.  Silver keeps both with each row, so an object is loaded
    again only once it has been rewritten.  Returns the appended rows with `source`, the
    object's path in the bronze folder, and `written_at`."""
    if cutoff is None:
        cutoff = defaults.market_day_start(market_today())
    found = bronze.read_bronze(spark, bronze_root) if day is None else bronze.read_bronze_day(spark, bronze_root, day)
    return load_objects(spark, silver_path, found.where(F.col("object_modified_at") >= F.lit(cutoff)))


def load_objects(spark: SparkSession, silver_path: str, found: DataFrame) -> DataFrame:
    """Load rows of bronze objects, as read_bronze gives them, as one new version per object.

    The objects are read once and kept, spilling to disk, while the load goes over their rows."""
    rows = found.withColumn("file_id", bronze.object_id("object_path", "object_modified_at"))
    rows = rows.withColumnsRenamed({"object_path": store.SOURCE, "object_modified_at": store.WRITTEN})
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return load_deliveries(spark, silver_path, rows, rows.select("file_id", store.WRITTEN, store.SOURCE).distinct(), order=(store.WRITTEN, store.SOURCE))
    finally:
        rows.unpersist()


def silver_load_modified(
    spark: SparkSession,
    silver_path: str,
    rows: DataFrame,
    deliveries: DataFrame,
    cutoff: dt.datetime | None = None,
    scope: str = "key",
) -> DataFrame:
    """Load every delivery modified at or after a cutoff (inclusive) as new versions.

    The cutoff defaults to the start of today in market time.  Late days
    simply gain versions; no incoming delivery appends nothing."""
    if cutoff is None:
        cutoff = defaults.market_day_start(market_today())
    incoming = deliveries.where(F.col("modified_at") >= F.lit(cutoff))
    return load_deliveries(spark, silver_path, rows_of(rows, incoming), deliveries, scope)


def silver_load_day(
    spark: SparkSession,
    silver_path: str,
    rows: DataFrame,
    deliveries: DataFrame,
    day: dt.date | None = None,
    cutoff: dt.datetime | None = None,
    scope: str = "key",
) -> DataFrame:
    """Load the deliveries filed under one day and modified at or after a cutoff.

    The day defaults to today in market time and the cutoff to the start of
    that day."""
    if day is None:
        day = market_today()
    if cutoff is None:
        cutoff = defaults.market_day_start(day)
    incoming = deliveries.where(
        (F.col("modified_at") >= F.lit(cutoff)) & (path_day(F.col("path")) == F.lit(day).cast("date"))
    )
    return load_deliveries(spark, silver_path, rows_of(rows, incoming), deliveries, scope)


def publish_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    changed: DataFrame | None = None,
    grain: str = store.PARTITION,
    deliveries: DataFrame | None = None,
    months: list[str] | None = None,
) -> DataFrame:
    """Publish current quotes for every gold partition the changed silver rows touch.

    Gold is partitioned by month (or by day with grain="day").  Each touched
    partition is recomputed from all of silver and replaces its files;
    untouched partitions keep theirs.  Silver is read only for the touched
    months, and with grain="day" only for the touched days within them.  The months can be named instead.  Without either
    every partition is rebuilt, and those that silver no longer holds go.  After
    a full load, give the delivery log, which tells the latest delivery.  Publishing twice leaves the same table.
    Returns the gold table read back."""
    months = months if changed is None else store.months_of(changed)
    silver = store.read_silver(spark, silver_path, months=months)
    if changed is not None and grain != store.PARTITION:
        silver = silver.join(changed.select("trade_date").distinct(), "trade_date", "left_semi")
    current = latest.latest_from_silver(silver.select(*SILVER_COLUMNS), deliveries)
    if months is None or months:
        store.overwrite_gold_partitions(current, gold_path, grain=grain, all_partitions=months is None)
    return store.read_gold(spark, gold_path, grain=grain).drop(grain)


def extract_to_bronze_report(spark: SparkSession, tables_dir: str, request_id: int | None = None) -> DataFrame:
    """Run the extract for a request into a fresh bronze folder and read the files back.

    The request defaults to the most recent resolvable one with stored pages."""
    requests = tables.extract_requests(spark, tables_dir)
    pages = tables.price_pages(spark, tables_dir)
    if request_id is None:
        chosen = defaults.latest_paged_request(requests, pages)
        request_id = None if chosen is None else chosen["request_id"]
    root = work_folder(spark, "bronze")
    if request_id is None:
        return spark.createDataFrame([], QUOTE_SCHEMA)
    quarantine = work_folder(spark, "quarantine")
    extract_to_bronze(spark, pages, tables.watchlist(spark, tables_dir), requests, root, request_id, quarantine)
    return bronze.read_written(spark, root)


def silver_replay_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild silver by loading every delivery, in delivery order, into an empty table.

    One incremental run over all deliveries gives the versions that loading
    them one at a time would, so the replay is a single job."""
    silver_path = work_folder(spark, "silver")
    load_deliveries(spark, silver_path, tables.quotes(spark, tables_dir), tables.deliveries(spark, tables_dir))
    return store.read_silver(spark, silver_path).select(*SILVER_COLUMNS)


def silver_scan_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver as a replay writes it, read back with its declared format and schema."""
    return silver_replay_deliveries(spark, tables_dir)


def _extract_sql() -> str:
    from pricevault.plans.pages import _CELLS_CTE, _TYPED_CTE
    from pricevault.plans.sql import MEASURE_LIST

    return f"""
WITH {_CELLS_CTE}, {_TYPED_CTE}, {defaults.RESOLVED_PERIODS_CTE},
chosen AS (SELECT * FROM resolved_periods WHERE request_id = {defaults.LATEST_PAGED_REQUEST_SQL}),
picked AS (
  SELECT upper(trim(t.symbol)) AS symbol, t.trade_date, {", ".join("t." + m for m in MEASURE_LIST.split(", "))},
         row_number() OVER (PARTITION BY upper(trim(t.symbol)), t.trade_date
                            ORDER BY p.fetched_at DESC, t.page_id DESC, t.row_no ASC) AS rn
  FROM typed t JOIN price_pages p ON p.page_id = t.page_id, chosen c
  WHERE t.reason IS NULL AND t.trade_date BETWEEN c.from_date AND c.to_date
    AND upper(trim(t.symbol)) IN (SELECT upper(trim(symbol)) FROM watchlist))
SELECT symbol, trade_date, {MEASURE_LIST} FROM picked WHERE rn = 1
"""


EXTRACT_TO_BRONZE_REPORT_SQL = _extract_sql()
SILVER_REPLAY_DELIVERIES_SQL = SILVER_SQL
SILVER_SCAN_HISTORY_SQL = SILVER_SQL
