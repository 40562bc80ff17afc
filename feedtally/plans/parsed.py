"""Parsed feeds read from a folder of tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.operators import records
from feedtally.sources import feeds
from feedtally.sources.feeds import read_feed


def us_sales(spark: SparkSession, root: str, lenient: bool = False) -> DataFrame:
    return records.parse_us_sales(read_feed(spark, root, feeds.US_SALES), lenient=lenient)


def eu_sales(spark: SparkSession, root: str, lenient: bool = False) -> DataFrame:
    return records.parse_eu_sales(read_feed(spark, root, feeds.EU_SALES), lenient=lenient)


def clicks(spark: SparkSession, root: str, lenient: bool = False) -> DataFrame:
    return records.parse_clicks(read_feed(spark, root, feeds.WEB_CLICKS), lenient=lenient)


def tweets(spark: SparkSession, root: str) -> DataFrame:
    return records.parse_tweets(read_feed(spark, root, feeds.TWEETS))


def all_parsed(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four summary feeds, parsed, by job name."""
    return {
        feeds.US_SALES.job: us_sales(spark, root),
        feeds.EU_SALES.job: eu_sales(spark, root),
        feeds.WEB_CLICKS.job: clicks(spark, root),
        feeds.TWEETS.job: tweets(spark, root),
    }


def arrived_before(spark: SparkSession, root: str, end: datetime) -> dict[str, DataFrame]:
    """The four summary feeds as they stood at ``end``, parsed, by job name."""
    def read(feed: feeds.Feed) -> DataFrame:
        return read_feed(spark, root, feed).where(F.col("kafka_ts") < F.lit(end))

    return {
        feeds.US_SALES.job: records.parse_us_sales(read(feeds.US_SALES)),
        feeds.EU_SALES.job: records.parse_eu_sales(read(feeds.EU_SALES)),
        feeds.WEB_CLICKS.job: records.parse_clicks(read(feeds.WEB_CLICKS)),
        feeds.TWEETS.job: records.parse_tweets(read(feeds.TWEETS)),
    }
