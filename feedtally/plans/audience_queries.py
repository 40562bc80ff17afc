"""What visitors and tweet authors do: visits, ways to checkout and hashtags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.operators import funnel, hashtags, sessions
from feedtally.operators.records import keep_valid
from feedtally.plans import parsed


def visitor_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Valid clicks with their visitor, who may be unknown."""
    return keep_valid(parsed.clicks(spark, root), ["msg_key", "event_ms", "category"]).withColumnRenamed("msg_key", "visitor")


def visitor_sessions(spark: SparkSession, root: str, gap_ms: int = sessions.GAP_MS) -> DataFrame:
    """Each visitor's visits: runs of clicks with pauses under ``gap_ms``, and the landing-page hits in them."""
    return sessions.visitor_sessions(visitor_clicks(spark, root), gap_ms)


def landing_conversion_funnel(spark: SparkSession, root: str, window_ms: int = funnel.WINDOW_MS) -> DataFrame:
    """Per day, how many visitors go from the landing page on to search, cart and checkout."""
    return funnel.conversion_funnel(visitor_clicks(spark, root), window_ms=window_ms)


def hashtag_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Tweets, positive tweets and authors of every hashtag."""
    tweets = keep_valid(parsed.tweets(spark, root), ["msg_key", "text", "is_positive"])
    return hashtags.hashtag_sentiment(tweets.select(F.col("msg_key").alias("author"), "text", "is_positive"))
