"""Hourly metric and executive summary queries over the captured feeds."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.operators import hourly
from feedtally.operators.forecast import week_forecast
from feedtally.operators.lead_lag import lead_lag
from feedtally.plans import parsed


def hourly_us_sales(spark: SparkSession, root: str) -> DataFrame:
    """Total valid US order values per event hour."""
    return hourly.hourly_us_sales(parsed.us_sales(spark, root))


def hourly_eu_sales_usd(spark: SparkSession, root: str) -> DataFrame:
    """EU order totals per event hour, in EUR and converted to USD."""
    return hourly.hourly_eu_sales(parsed.eu_sales(spark, root))


def hourly_web_hits(spark: SparkSession, root: str) -> DataFrame:
    """Landing-page clicks per event hour."""
    return hourly.hourly_web_hits(parsed.clicks(spark, root))


def hourly_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid clicks per event hour and exact category."""
    return hourly.hourly_category_counts(parsed.clicks(spark, root))


def hourly_tweets(spark: SparkSession, root: str) -> DataFrame:
    """Valid tweets per event hour."""
    return hourly.hourly_tweets(parsed.tweets(spark, root))


def hourly_positive_tweets(spark: SparkSession, root: str) -> DataFrame:
    """Tweets and positive tweets per event hour."""
    return hourly.hourly_positive_tweets(parsed.tweets(spark, root))


def hourly_positive_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of positive tweets per event hour."""
    return hourly.hourly_positive_share(parsed.tweets(spark, root))


def keyword_hits_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Tweets per event hour holding each keyword, both, and either."""
    return hourly.keyword_hits_hourly(parsed.tweets(spark, root))


def combined_hourly_sales(spark: SparkSession, root: str) -> DataFrame:
    """US and converted EU sales in one hourly total."""
    return hourly.combined_hourly_sales(parsed.us_sales(spark, root), parsed.eu_sales(spark, root))


def hourly_sales_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Hourly USD sales and order counts per region."""
    return hourly.hourly_sales_by_region(parsed.us_sales(spark, root), parsed.eu_sales(spark, root))


def exec_summary_batch(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """The hourly executive summary computed from zero over the whole feeds."""
    p = parsed.all_parsed(spark, root)
    return hourly.exec_summary(p["us_sales"], p["eu_sales"], p["web_clicks"], p["tweets"], tz=tz)


def exec_summary_in_zone(spark: SparkSession, root: str, tz: str = "America/New_York") -> DataFrame:
    """The executive summary by local wall-clock hour in zone ``tz``."""
    return exec_summary_batch(spark, root, tz=tz)


def exec_summary_lenient(spark: SparkSession, root: str) -> DataFrame:
    """The executive summary with lenient field reading: unreadable present fields count as zero."""
    return hourly.exec_summary(
        parsed.us_sales(spark, root, lenient=True),
        parsed.eu_sales(spark, root, lenient=True),
        parsed.clicks(spark, root, lenient=True),
        parsed.tweets(spark, root),
    )


def exec_summary_offset_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The executive summary counting each topic position once.

    Rows landed twice at one position are identical, so duplicates are
    removed after parsing, on the small contribution rows, rather than by
    shuffling the raw values.
    """
    p = parsed.all_parsed(spark, root)
    contrib = hourly.summary_contributions(
        p["us_sales"], p["eu_sales"], p["web_clicks"], p["tweets"], keep=["topic", "kafka_partition", "kafka_offset"]
    )
    once = contrib.dropDuplicates(["topic", "kafka_partition", "kafka_offset"])
    return hourly.by_hour(once, hourly.sum_measures()).select("report_date", *hourly.MEASURES)


def daily_exec_summary(spark: SparkSession, root: str) -> DataFrame:
    """The executive summary rolled up to UTC days."""
    return hourly.daily_summary(exec_summary_batch(spark, root))


def top_hours_by_sales(spark: SparkSession, root: str) -> DataFrame:
    """The ten hours with the highest combined sales."""
    return hourly.top_hours(exec_summary_batch(spark, root), 10, "sales")


def hourly_store_sales(spark: SparkSession, root: str) -> DataFrame:
    """Hourly USD sales and orders per region and store code."""
    return hourly.hourly_store_sales(parsed.us_sales(spark, root), parsed.eu_sales(spark, root))


def visitor_click_share(spark: SparkSession, root: str) -> DataFrame:
    """Per visitor: valid clicks, landing-page hits and share of all valid clicks."""
    return hourly.visitor_click_share(parsed.clicks(spark, root))


def exec_summary_without_agents(spark: SparkSession, root: str, threshold: float = 0.05) -> DataFrame:
    """The hourly executive summary with clicks of visitors above ``threshold`` of all clicks left out of web_hits."""
    from feedtally.operators.merge import apply_deltas

    rest = hourly.exec_summary(us=parsed.us_sales(spark, root), eu=parsed.eu_sales(spark, root), tweets=parsed.tweets(spark, root))
    hits = hourly.landing_hits_without_agents(parsed.clicks(spark, root), threshold)
    return apply_deltas(rest, hits)


def tweet_author_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per author and UTC day: valid tweets and positive tweets."""
    return hourly.author_daily_activity(parsed.tweets(spark, root))


def summary_lead_lag(spark: SparkSession, root: str, max_lag: int = 72) -> DataFrame:
    """Whether a measure's weekly changes come some hours before another's."""
    return lead_lag(exec_summary_batch(spark, root), max_lag)


def summary_week_forecast(spark: SparkSession, root: str, start: str = "2024-04-24 00:00:00") -> DataFrame:
    """The summary's measures expected for the 168 hours from ``start`` (UTC) on, from what had arrived by then."""
    at = datetime.fromisoformat(start).replace(tzinfo=timezone.utc)
    p = parsed.arrived_before(spark, root, at)
    history = hourly.exec_summary(p["us_sales"], p["eu_sales"], p["web_clicks"], p["tweets"])
    return week_forecast(history, int(at.timestamp()) * 1000)
