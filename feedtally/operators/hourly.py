"""Hourly metrics and the executive summary.

Aggregations group on the numeric UTC hour start and format the
``report_date`` label after aggregating, so the label is built once per hour
rather than once per record.  Partial aggregation runs before the one shuffle,
so a hot hour costs no more than any other.  In another zone the wall-clock
label itself is the key, since zone offsets need not be whole hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtally.functions.numbers import TOTAL_TYPE, total
from feedtally.functions.text import POSITIVE_WORDS
from feedtally.functions.time import hour_label, hour_start
from feedtally.operators.records import keep_valid
from feedtally.sources.summary import MEASURES

LANDING_CATEGORY = "firstPage"


def by_hour(
    df: DataFrame, aggs: Sequence[Column], keys: Sequence[str] = (), tz: str = "UTC", ms_col: str = "event_ms"
) -> DataFrame:
    """Aggregates ``aggs`` per event hour (and ``keys``), labelled ``report_date``."""
    if tz == "UTC":
        g = df.groupBy(hour_start(F.col(ms_col)).alias("_hour"), *keys).agg(*aggs)
        names = [c for c in g.columns if c != "_hour"]
        return g.select(hour_label(F.col("_hour")).alias("report_date"), *names)
    return df.groupBy(hour_label(F.col(ms_col), tz).alias("report_date"), *keys).agg(*aggs)


def _count(name: str) -> Column:
    return F.count(F.lit(1)).alias(name)


def hourly_us_sales(us: DataFrame) -> DataFrame:
    """US sales per event hour: exact total and number of valid orders."""
    v = keep_valid(us, ["event_ms", "amount"])
    return by_hour(v, [total(F.col("amount")).alias("sales"), _count("orders")])


def hourly_eu_sales(eu: DataFrame) -> DataFrame:
    """EU sales per event hour in EUR and in USD, with the order count."""
    v = keep_valid(eu, ["event_ms", "amount", "amount_usd"])
    return by_hour(
        v,
        [total(F.col("amount")).alias("sales_eur"), total(F.col("amount_usd")).alias("sales_usd"), _count("orders")],
    )


def hourly_web_hits(clicks: DataFrame, category: str = LANDING_CATEGORY) -> DataFrame:
    """Landing-page clicks per event hour; hours with other clicks only get no row."""
    v = keep_valid(clicks, ["event_ms", "category"]).where(F.col("category") == category)
    return by_hour(v, [_count("web_hits")])


def hourly_category_counts(clicks: DataFrame, category: str = LANDING_CATEGORY) -> DataFrame:
    """Valid clicks per event hour and exact category, flagging the landing category."""
    v = keep_valid(clicks, ["event_ms", "category"])
    g = by_hour(v, [_count("clicks")], keys=["category"])
    return g.select("report_date", "category", "clicks", (F.col("category") == category).alias("is_landing"))


def hourly_tweets(tweets: DataFrame) -> DataFrame:
    """Valid tweets per event hour, empty text included."""
    v = keep_valid(tweets, ["event_ms"])
    return by_hour(v, [_count("tweets")])


def hourly_positive_tweets(tweets: DataFrame) -> DataFrame:
    """Tweets and positive tweets per event hour, in one pass."""
    v = keep_valid(tweets, ["event_ms", "is_positive"])
    return by_hour(v, [_count("tweets"), F.count_if(F.col("is_positive")).alias("tweets_positive")])


def hourly_positive_share(tweets: DataFrame) -> DataFrame:
    """Share of valid tweets that are positive, per event hour."""
    h = hourly_positive_tweets(tweets)
    return h.withColumn("positive_share", F.col("tweets_positive").cast("double") / F.col("tweets").cast("double"))


def keyword_hits_hourly(tweets: DataFrame, words: Sequence[str] = POSITIVE_WORDS) -> DataFrame:
    """Per event hour: tweets, tweets holding each keyword, all of them, and any of them."""
    v = keep_valid(tweets, ["event_ms", "text"])
    has = [F.contains(F.col("text"), F.lit(w)) for w in words]
    every = has[0]
    for h in has[1:]:
        every = every & h
    any_ = has[0]
    for h in has[1:]:
        any_ = any_ | h
    aggs = [_count("tweets")]
    aggs += [F.count_if(h).alias(f"with_{w}") for w, h in zip(words, has)]
    aggs += [F.count_if(every).alias("with_both" if len(words) == 2 else "with_all"), F.count_if(any_).alias("positive")]
    return by_hour(v, aggs)


def sales_contributions(us: DataFrame, eu: DataFrame) -> DataFrame:
    """Valid US and EU sales as ``(event_ms, region, amount_usd)`` rows."""
    a = keep_valid(us, ["event_ms", "amount_usd"]).withColumn("region", F.lit("US"))
    b = keep_valid(eu, ["event_ms", "amount_usd"]).withColumn("region", F.lit("EU"))
    return a.unionByName(b)


def combined_hourly_sales(us: DataFrame, eu: DataFrame) -> DataFrame:
    """US and converted EU sales in one hourly total; the region is not kept."""
    return by_hour(sales_contributions(us, eu), [total(F.col("amount_usd")).alias("sales")])


def hourly_sales_by_region(us: DataFrame, eu: DataFrame) -> DataFrame:
    """Hourly USD sales and order counts per region."""
    g = by_hour(
        sales_contributions(us, eu), [total(F.col("amount_usd")).alias("sales_usd"), _count("orders")], keys=["region"]
    )
    return g.select("report_date", "region", "sales_usd", "orders")


def hourly_store_sales(us: DataFrame, eu: DataFrame) -> DataFrame:
    """Hourly USD sales and order counts per region and store code.

    Store codes are skewed; partial sums per task come before the shuffle, so
    a busy store costs one row per task, not one per order.  Orders without a
    string STORE_CODE are kept under a NULL store code.
    """
    cols = ["event_ms", "store_code", "amount_usd"]
    rows = keep_valid(us, cols).withColumn("region", F.lit("US")).unionByName(
        keep_valid(eu, cols).withColumn("region", F.lit("EU"))
    )
    g = by_hour(rows, [total(F.col("amount_usd")).alias("sales_usd"), _count("orders")], keys=["region", "store_code"])
    return g.select("report_date", "region", "store_code", "sales_usd", "orders")


def _visitor_counts(clicks: DataFrame, keys: Sequence[Column], category: str) -> DataFrame:
    """Valid clicks and landing-page hits per ``keys``, as one struct column ``n``.

    The two counts travel as one struct so that every reader of the result
    shares one plan: Catalyst cannot prune half of a struct, so Spark reuses
    the one shuffle instead of parsing the feed again for each reader.
    """
    v = keep_valid(clicks, ["msg_key", "event_ms", "category"])
    return v.groupBy(*keys).agg(
        F.struct(_count("clicks"), F.count_if(F.col("category") == category).alias("hits")).alias("n")
    )


def visitor_click_share(clicks: DataFrame, category: str = LANDING_CATEGORY) -> DataFrame:
    """Per visitor (message key): valid clicks, landing-page hits and share of all valid clicks.

    A few automated visitors can hold a large share of all clicks; this
    finds them.  Per-visitor counts are partial sums before the shuffle, so
    a visitor holding a tenth of all rows is no hot spot.  The grand totals
    are a scalar subquery over the per-visitor counts, so no join is needed.
    Clicks without a key form the NULL visitor.
    """
    per = _visitor_counts(clicks, [F.col("msg_key").alias("visitor")], category)
    grand = per.agg(F.struct(F.sum("n.clicks").alias("clicks"), F.sum("n.hits").alias("hits"))).scalar()
    return per.select(
        "visitor",
        F.col("n.clicks").alias("clicks"),
        F.col("n.hits").alias("landing_hits"),
        F.try_divide(F.col("n.clicks"), grand["clicks"]).alias("click_share"),
        F.try_divide(F.col("n.hits"), grand["hits"]).alias("landing_share"),
    )


def landing_hits_without_agents(clicks: DataFrame, threshold: float = 0.05, category: str = LANDING_CATEGORY) -> DataFrame:
    """Landing-page hits per event hour, leaving out visitors above ``threshold`` of all valid clicks.

    Clicks are counted per (visitor, hour) once; visitor totals and hourly
    hits both read that table, so the feed is parsed once.  At most
    ``1 / threshold`` visitors can each hold more than ``threshold`` of all
    clicks, so the flagged set has a proven size bound and is broadcast.
    Clicks without a key are no single visitor and are always kept.
    """
    hour = hour_start(F.col("event_ms")).alias("_hour")
    per = _visitor_counts(clicks, [F.col("msg_key").alias("visitor"), hour], category)
    visitors = per.groupBy("visitor").agg(F.sum("n.clicks").alias("clicks"), F.sum("n.hits").alias("hits"))
    grand = visitors.agg(F.struct(F.sum("clicks").alias("clicks"), F.sum("hits").alias("hits"))).scalar()
    agents = visitors.where(F.col("visitor").isNotNull() & (F.col("clicks") > grand["clicks"] * F.lit(threshold)))
    kept = per.join(F.broadcast(agents.select("visitor")), "visitor", "left_anti").where(F.col("n.hits") > 0)
    g = kept.groupBy("_hour").agg(F.sum("n.hits").cast("bigint").alias("web_hits"))
    return g.select(hour_label(F.col("_hour")).alias("report_date"), "web_hits")


def author_daily_activity(tweets: DataFrame) -> DataFrame:
    """Per author (message key) and UTC event day: valid tweets and positive tweets.

    Authors are skewed; counts are partial sums before the shuffle, so a
    prolific author is no hot spot.  Tweets without a key form the NULL
    author.
    """
    v = keep_valid(tweets, ["msg_key", "event_ms", "is_positive"])
    day = F.substring(hour_label(F.col("event_ms")), 1, 10)
    g = v.groupBy(F.col("msg_key").alias("author"), day.alias("report_day")).agg(
        _count("tweets"), F.count_if(F.col("is_positive")).alias("tweets_positive")
    )
    return g.select("author", "report_day", "tweets", "tweets_positive")


def _zero(m: str) -> Column:
    return F.lit(0).cast(TOTAL_TYPE if m == "sales" else "bigint")


def summary_contributions(
    us: DataFrame | None = None,
    eu: DataFrame | None = None,
    clicks: DataFrame | None = None,
    tweets: DataFrame | None = None,
    category: str = LANDING_CATEGORY,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Each contributing record as ``event_ms`` plus the four summary measures.

    Sales (US amounts and converted EU amounts), landing-page clicks and valid
    tweets contribute; every other row contributes nothing.  ``keep`` names
    extra columns of the parsed frames to carry along.
    """
    keep = list(keep)
    parts = []

    def measures(sales=None, web_hits=None, tweets_=None, positive=None):
        vals = {"sales": sales, "web_hits": web_hits, "tweets": tweets_, "tweets_positive": positive}
        return [(v.cast(TOTAL_TYPE if m == "sales" else "bigint") if v is not None else _zero(m)).alias(m)
                for m, v in vals.items()]

    for sales in (us, eu):
        if sales is not None:
            v = keep_valid(sales, ["event_ms", "amount_usd", *keep])
            parts.append(v.select("event_ms", *keep, *measures(sales=F.col("amount_usd"))))
    if clicks is not None:
        v = keep_valid(clicks, ["event_ms", "category", *keep]).where(F.col("category") == category)
        parts.append(v.select("event_ms", *keep, *measures(web_hits=F.lit(1))))
    if tweets is not None:
        v = keep_valid(tweets, ["event_ms", "is_positive", *keep])
        parts.append(v.select("event_ms", *keep, *measures(tweets_=F.lit(1), positive=F.col("is_positive").cast("bigint"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sum_measures() -> list[Column]:
    """Exact sums of the four summary measures."""
    return [total(F.col("sales")).alias("sales")] + [
        F.sum(F.col(m)).cast("bigint").alias(m) for m in MEASURES if m != "sales"
    ]


def exec_summary(
    us: DataFrame | None = None,
    eu: DataFrame | None = None,
    clicks: DataFrame | None = None,
    tweets: DataFrame | None = None,
    tz: str = "UTC",
) -> DataFrame:
    """The hourly executive summary, built from zero over parsed feeds.

    One row per hour with any contribution; measures without one are 0.
    Hours without contributions are absent: gaps are not filled.
    """
    contrib = summary_contributions(us, eu, clicks, tweets)
    return by_hour(contrib, sum_measures(), tz=tz).select("report_date", *MEASURES)


def daily_summary(hourly: DataFrame) -> DataFrame:
    """Hourly summary rows rolled up to days (``yyyy-MM-dd``), with the hour count."""
    g = hourly.groupBy(F.substring("report_date", 1, 10).alias("report_day")).agg(
        F.count(F.lit(1)).alias("hours"), *sum_measures()
    )
    return g.select("report_day", "hours", *MEASURES)


def top_hours(hourly: DataFrame, n: int = 10, by: str = "sales") -> DataFrame:
    """The ``n`` hours with the highest ``by``, ties by earlier hour, ranked from 1.

    ``orderBy().limit()`` plans a TakeOrderedAndProject: each task keeps its
    own top ``n`` and only those reach the final merge.
    """
    top = hourly.orderBy(F.col(by).desc(), F.col("report_date").asc()).limit(n)
    w = Window.orderBy(F.col(by).desc(), F.col("report_date").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *hourly.columns)
