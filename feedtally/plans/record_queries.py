"""Record-level queries: each topic parsed into typed rows, or set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.operators import records
from feedtally.plans import parsed
from feedtally.sources import feeds
from feedtally.sources.feeds import read_all_feeds, read_feed, record_values


def feed_record_values(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the five topics with its identity and raw value."""
    return record_values(read_all_feeds(spark, root))


def envelope_payloads(spark: SparkSession, root: str) -> DataFrame:
    """The payload member of every JSON envelope on the four summary topics."""
    return records.envelope_payloads(read_all_feeds(spark, root, feeds.SUMMARY_FEEDS))


def us_sales_records(spark: SparkSession, root: str) -> DataFrame:
    """Valid US orders with event hour and USD amount."""
    v = records.sales_records(parsed.us_sales(spark, root))
    return v.select("kafka_partition", "kafka_offset", F.col("event_ms").alias("sales_ms"), "amount", "report_date")


def eu_sales_records(spark: SparkSession, root: str) -> DataFrame:
    """Valid EU orders with event hour, EUR amount and USD value."""
    v = records.sales_records(parsed.eu_sales(spark, root))
    return v.select(
        "kafka_partition", "kafka_offset", F.col("event_ms").alias("sales_ms"),
        F.col("amount").alias("amount_eur"), "amount_usd", "report_date",
    )


def sales_records_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Both sales topics read leniently: null or non-numeric members count as 0."""
    us = records.parse_us_sales(read_feed(spark, root, feeds.US_SALES), lenient=True)
    eu = records.parse_eu_sales(read_feed(spark, root, feeds.EU_SALES), lenient=True)
    cols = ["topic", "kafka_partition", "kafka_offset", "event_ms", "amount_usd"]
    both = records.keep_valid(us, cols).unionByName(records.keep_valid(eu, cols))
    return records.with_report_date(both).select(
        "topic", "kafka_partition", "kafka_offset", F.col("event_ms").alias("sales_ms"), "amount_usd", "report_date"
    )


def click_records(spark: SparkSession, root: str) -> DataFrame:
    """Valid clicks with event hour and exact category."""
    v = records.click_records(parsed.clicks(spark, root))
    return v.select("kafka_partition", "kafka_offset", F.col("event_ms").alias("click_ms"), "category", "report_date")


def landing_page_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Valid clicks whose category is exactly firstPage."""
    v = records.landing_page_clicks(parsed.clicks(spark, root))
    return v.select("kafka_partition", "kafka_offset", F.col("event_ms").alias("click_ms"), "report_date")


def tweet_records(spark: SparkSession, root: str) -> DataFrame:
    """Valid tweets with event hour, text and keyword sentiment."""
    v = records.tweet_records(parsed.tweets(spark, root))
    return v.select(
        "kafka_partition", "kafka_offset", F.col("event_ms").alias("tweet_ms"), "text", "is_positive", "report_date"
    )


def tweet_sentiment_tags(spark: SparkSession, root: str) -> DataFrame:
    """Each valid tweet tagged with the positive keywords it holds."""
    v = records.tag_keywords(records.tweet_records(parsed.tweets(spark, root)))
    return v.select("kafka_partition", "kafka_offset", "report_date", "has_cool", "has_great", "is_positive")


def reject_counts_by_feed(spark: SparkSession, root: str) -> DataFrame:
    """Per summary topic: rows, valid rows and rejected rows."""
    parsed_feeds = parsed.all_parsed(spark, root)
    parts = [
        parsed_feeds[f.job].agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(F.col(records.REASON).isNull()).alias("valid_rows"),
        ).select(F.lit(f.topic).alias("topic"), "total_rows", "valid_rows")
        for f in feeds.SUMMARY_FEEDS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("topic", "total_rows", "valid_rows", (F.col("total_rows") - F.col("valid_rows")).alias("rejected_rows"))


def reject_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per summary topic and arrival hour: records received and rejected."""
    parts = [p.select("topic", "kafka_ts", records.REASON) for p in parsed.all_parsed(spark, root).values()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    ms = F.unix_millis(F.col("kafka_ts"))
    from feedtally.functions.time import hour_label, hour_start

    g = rows.groupBy("topic", hour_start(ms).alias("_hour")).agg(
        F.count(F.lit(1)).alias("received"), F.count_if(F.col(records.REASON).isNotNull()).alias("rejected")
    )
    return g.select("topic", hour_label(F.col("_hour")).alias("arrival_hour"), "received", "rejected")


# Reference SQL (DuckDB, over the tables as views named after them): every
# record of the five topics with its identity and raw value.
FEED_RECORD_VALUES_SQL = """
SELECT topic, kafka_partition, kafka_offset, msg_value FROM garment_sales_feed
UNION ALL SELECT topic, kafka_partition, kafka_offset, msg_value FROM book_sales_feed
UNION ALL SELECT topic, kafka_partition, kafka_offset, msg_value FROM webclick_feed
UNION ALL SELECT topic, kafka_partition, kafka_offset, msg_value FROM tweet_feed
UNION ALL SELECT topic, kafka_partition, kafka_offset, msg_value FROM store_feed
"""
