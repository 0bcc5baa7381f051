"""Streaming jobs over arriving raw listing rows and landed CSV files.

Each job reads its source folder with Structured Streaming, keeps what it must
remember in the state store (per listing, or per load and country), and
commits every micro-batch through `foreachBatch` into an idempotent folder
named after the batch id. The checkpoint folder records which source files and
batches are done, so a job stopped at any point restarts where it left off and
never loses or repeats a file. Nothing uses a watermark: a late load with an
old stamp must still count, so state is kept for every key, in RocksDB when
the session has not chosen a state store of its own.

The jobs run with `trigger(availableNow=True)`: one call processes every file
present and returns, which suits a scheduled run; the same query with a
processing-time trigger runs continuously.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from domus.functions.dates import parse_stamp
from domus.functions.rules import TEXT_RULES, clean_listing_id
from domus.operators.cleaning import cleaned_columns
from domus.operators.latest import STAMP, rank_key
from domus.plans.loading import QUARANTINE_SCHEMA
from domus.plans.warehouse import path_exists
from domus.schema import ATTRIBUTES, LOAD_STAMP, RAW_COLUMNS, RAW_SCHEMA
from domus.sources.feed import parse_feed
from domus.streaming.upsert_log import UpsertLog

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
FEED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def prefer_rocksdb(spark: SparkSession) -> None:
    """Keep state off the JVM heap unless the session names a provider itself."""
    if spark.conf.get(STATE_STORE_SETTING, None) in (None, ""):
        spark.conf.set(STATE_STORE_SETTING, ROCKSDB_PROVIDER)


def raw_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw listing rows as they arrive in `source`, with the 17-column text schema."""
    reader = spark.readStream.schema(RAW_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source).select(*RAW_COLUMNS)


def _run(stream: DataFrame, mode: str, sink, checkpoint: str, name: str) -> None:
    query = (stream.writeStream.outputMode(mode).foreachBatch(sink)
             .option("checkpointLocation", checkpoint).queryName(name)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# Running row counts per load and country

ROWS_PER_LOAD_COUNTRY = T.StructType([
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("country", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def rows_per_load_country_log(spark: SparkSession, out: str) -> UpsertLog:
    return UpsertLog(spark, out, ["loaded_at", "country"], ROWS_PER_LOAD_COUNTRY)


def run_rows_per_load_country(spark: SparkSession, source: str, out: str, checkpoint: str,
                              files_per_batch: int | None = None) -> DataFrame:
    """Count raw rows per (load stamp, cleaned country); NULL country is its own group.

    The state store holds one running count per key and each micro-batch
    upserts the keys it changed; a late load simply adds to its own stamp.
    """
    prefer_rocksdb(spark)
    log = rows_per_load_country_log(spark, out)
    counts = (raw_stream(spark, source, files_per_batch)
              .select(parse_stamp(F.col(LOAD_STAMP)).alias("loaded_at"),
                      TEXT_RULES["country"](F.col("country")).alias("country"))
              .groupBy("loaded_at", "country").agg(F.count(F.lit(1)).alias("row_count")))
    _run(counts, "update", lambda df, bid: log.commit(df, bid), checkpoint, "rows_per_load_country")
    return log.current()


# First day a listing is seen

FIRST_SEEN = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("first_loaded_at", T.TimestampNTZType()),
])


def first_seen_log(spark: SparkSession, out: str) -> UpsertLog:
    return UpsertLog(spark, out, ["listing_id"], FIRST_SEEN)


def first_seen_by_day(first_seen: DataFrame) -> DataFrame:
    """New listings per calendar day of each listing's earliest load."""
    return (first_seen.groupBy(F.to_date("first_loaded_at").alias("first_day"))
            .agg(F.count(F.lit(1)).alias("new_listings")))


def run_first_seen_by_day(spark: SparkSession, source: str, out: str, checkpoint: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Keep each listing's earliest load stamp as state; report new listings per day.

    A late load with an older stamp lowers the listing's state and the
    micro-batch upserts the new first stamp, which moves the listing to its
    earlier day when the counts are read.
    """
    prefer_rocksdb(spark)
    log = first_seen_log(spark, out)
    firsts = (raw_stream(spark, source, files_per_batch)
              .select(clean_listing_id(F.col("listing_id")).alias("listing_id"),
                      parse_stamp(F.col(LOAD_STAMP)).alias("loaded_at"))
              .where(F.col("listing_id").isNotNull())
              .groupBy("listing_id").agg(F.min("loaded_at").alias("first_loaded_at")))
    _run(firsts, "update", lambda df, bid: log.commit(df, bid), checkpoint, "first_seen")
    return first_seen_by_day(log.current())


# Current cleaned row per listing

def current_listings_schema() -> T.StructType:
    return T.StructType([
        T.StructField("listing_id", T.LongType()),
        T.StructField("property_type", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("neighborhood", T.StringType()),
        T.StructField("surface_m2", T.DoubleType()),
        T.StructField("num_rooms", T.LongType()),
        T.StructField("num_bathrooms", T.LongType()),
        T.StructField("floor", T.LongType()),
        T.StructField("year_built", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("listing_date", T.DateType()),
        T.StructField("heating_type", T.StringType()),
        T.StructField("parking", T.BooleanType()),
        T.StructField("energy_rating", T.StringType()),
        T.StructField("bronze_loaded_at", T.TimestampNTZType()),
    ])


def current_listings_log(spark: SparkSession, out: str) -> UpsertLog:
    return UpsertLog(spark, out, ["listing_id"], current_listings_schema())


def best_row() -> Column:
    """The row that ranks first by the latest-row rule, as the least rank.

    The rank struct orders newest stamp first and then the attributes, the
    same order as the batch rule, so the pick does not depend on arrival order.
    It holds all attributes, so only the stamp is added to give the row back.
    """
    return F.min(F.struct(rank_key().alias("rank"), F.col(STAMP))).alias("best")


def run_latest_per_listing(spark: SparkSession, source: str, out: str, checkpoint: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Keep the current cleaned row of every listing while raw rows stream in.

    The state store keeps the best row per listing; a late row with an older
    stamp cannot beat it. Each micro-batch upserts the listings whose best row
    changed into the current table.
    """
    prefer_rocksdb(spark)
    log = current_listings_log(spark, out)
    best = (raw_stream(spark, source, files_per_batch).select(*cleaned_columns())
            .where(F.col("listing_id").isNotNull())
            .groupBy("listing_id").agg(best_row()))
    changed = best.select("listing_id", *[F.col(f"best.rank._v{i}").alias(c) for i, c in enumerate(ATTRIBUTES)], F.col(f"best.{STAMP}"))
    _run(changed, "update", lambda df, bid: log.commit(df, bid), checkpoint, "latest_per_listing")
    return log.current()


# Landed CSV files into the raw table

def feed_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed file lines as they arrive: each source file holds the lines of whole CSV files."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def batch_stamp() -> str:
    """The processing time of a micro-batch as a load stamp, in UTC."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def ingest_batch(lines: DataFrame, batch_id: int, raw_root: str, quarantine_root: str) -> None:
    """Parse one micro-batch of landed lines and append it to the raw table.

    The 16 raw columns are bound by header name as text; files whose header
    does not name them go to quarantine whole. Both outputs are written into
    folders named after the batch id with overwrite, so a replayed batch
    replaces its own earlier attempt instead of adding copies.
    """
    rows, rejected = parse_feed(lines, batch_stamp())
    tag = f"batch_id={batch_id:012d}"
    rejected.write.mode("overwrite").parquet(f"{quarantine_root}/{tag}")
    rows.select(*RAW_COLUMNS).write.mode("overwrite").parquet(f"{raw_root}/{tag}")


def read_appended(spark: SparkSession, raw_root: str) -> DataFrame:
    if not path_exists(spark, raw_root):
        return spark.createDataFrame([], RAW_SCHEMA)
    return spark.read.schema(RAW_SCHEMA).option("recursiveFileLookup", "true").parquet(raw_root)


def read_quarantine(spark: SparkSession, quarantine_root: str) -> DataFrame:
    if not path_exists(spark, quarantine_root):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.schema(QUARANTINE_SCHEMA).option("recursiveFileLookup", "true").parquet(quarantine_root)


def run_feed_ingest(spark: SparkSession, landing: str, raw_root: str, quarantine_root: str, checkpoint: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Append every newly landed file to the raw table, exactly once across restarts.

    Returns all rows appended by this stream so far, read back from storage.
    """
    raw_root, quarantine_root = raw_root.rstrip("/"), quarantine_root.rstrip("/")
    _run(feed_stream(spark, landing, files_per_batch), "append",
         lambda df, bid: ingest_batch(df, bid, raw_root, quarantine_root), checkpoint, "feed_ingest")
    return read_appended(spark, raw_root)
