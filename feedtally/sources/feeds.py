"""The topic feeds and how to read them.

A feed capture has one row per topic record, with the record's position
(``kafka_partition``, ``kafka_offset``), broker arrival time ``kafka_ts``, the
``topic`` name, the message key and the message value exactly as produced.
The same columns come from a live Kafka topic through :func:`kafka_stream`,
so every operator runs unchanged on captures and on streams.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedtally.sources import storage

FEED_SCHEMA = T.StructType(
    [
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
    ]
)

POSITION = ["topic", "kafka_partition", "kafka_offset"]


@dataclass(frozen=True)
class Feed:
    """One captured topic: its table name, topic and the job that reads it."""

    table: str
    topic: str
    job: str


# The five topics, their capture tables and the streaming job that reads each.
US_SALES = Feed("garment_sales_feed", "use-case-garment_sales", "us_sales")
EU_SALES = Feed("book_sales_feed", "use-case-book_sales", "eu_sales")
WEB_CLICKS = Feed("webclick_feed", "use-case-webclicks", "web_clicks")
TWEETS = Feed("tweet_feed", "use-case-tweets", "tweets")
STORES = Feed("store_feed", "jdbc-source-jdbc_store", "store_archive")

SUMMARY_FEEDS = (US_SALES, EU_SALES, WEB_CLICKS, TWEETS)
ALL_FEEDS = SUMMARY_FEEDS + (STORES,)


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one Parquet table from folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_feed(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """Batch read of a feed capture, with the capture columns only."""
    return read_table(spark, root, feed.table).select(*FEED_SCHEMA.fieldNames())


def read_all_feeds(spark: SparkSession, root: str, feeds=ALL_FEEDS) -> DataFrame:
    """All rows of several feed captures, in one frame."""
    frames = [read_feed(spark, root, f) for f in feeds]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_feed_stream(
    spark: SparkSession, root: str, feed: Feed, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of a feed capture, from its first file on.

    A capture stored as a folder of Parquet files is streamed file by file;
    one stored as a single file is picked out of its folder by name.
    """
    path = table_path(root, feed.table)
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not storage.is_file(spark, path):
        return reader.parquet(path)
    parent, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    extra: dict[str, str] | None = None,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Options of a Kafka source that reads ``topic`` from its earliest offset.

    ``min_partitions`` asks Spark to cut each trigger's offset ranges into at
    least that many tasks, so a topic partition far busier than the others
    is read and parsed by several tasks rather than one.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    opts.update(extra or {})
    return opts


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Map Kafka source columns to the capture columns.

    Values are decoded as UTF-8 with invalid bytes replaced, so a bad byte
    sequence becomes a malformed record rather than a failed query.
    """
    def text(c: Column) -> Column:
        return F.make_valid_utf8(c.cast("binary").cast("string"))

    return df.select(
        F.col("offset").alias("kafka_offset"),
        F.col("partition").alias("kafka_partition"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("topic"),
        text(F.col("key")).alias("msg_key"),
        text(F.col("value")).alias("msg_value"),
    )


def kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Streaming read of a Kafka topic with the capture columns."""
    return from_kafka_columns(spark.readStream.format("kafka").options(**options).load())


def record_values(df: DataFrame) -> DataFrame:
    """Each record's identity and raw value: drops the key and other metadata."""
    return df.select("topic", "kafka_partition", "kafka_offset", "msg_value")
