"""Brute-force versions of the summary computations over collected rows, using the record model."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import record_model as model

from feedtally.sources import feeds
from feedtally.sources.feeds import read_feed, read_table

RATE = Decimal("1.5")
MEASURES = ("sales", "web_hits", "tweets", "tweets_positive")


def feed_rows(spark, root, feed):
    cols = ["kafka_partition", "kafka_offset", "kafka_ts", "msg_value"]
    return read_feed(spark, root, feed).select(*cols).collect()


def contribution(job, value):
    """(event_ms, (sales, web_hits, tweets, tweets_positive)) of one record, or None."""
    if job == feeds.US_SALES.job:
        s = model.sale(value, "ORDER_VALUE")
        return None if s is None else (s[0], (s[1], 0, 0, 0))
    if job == feeds.EU_SALES.job:
        s = model.sale(value, "ORDER_AMOUNT")
        return None if s is None else (s[0], (s[1] * RATE, 0, 0, 0))
    if job == feeds.WEB_CLICKS.job:
        c = model.click(value)
        return None if c is None or c[1] != "firstPage" else (c[0], (Decimal(0), 1, 0, 0))
    t = model.tweet(value)
    if t is None:
        return None
    positive = "cool" in t[1] or "great" in t[1]
    return t[0], (Decimal(0), 0, 1, int(positive))


def add(acc, key, measures):
    cur = acc.get(key, (Decimal(0), 0, 0, 0))
    acc[key] = tuple(a + b for a, b in zip(cur, measures))


def summary(spark, root, dedup=False):
    """Hourly summary of the four feeds, every row counted (or each position once)."""
    acc = {}
    for f in feeds.SUMMARY_FEEDS:
        seen = set()
        for r in feed_rows(spark, root, f):
            if dedup:
                if (r.kafka_partition, r.kafka_offset) in seen:
                    continue
                seen.add((r.kafka_partition, r.kafka_offset))
            c = contribution(f.job, r.msg_value)
            if c is not None:
                add(acc, model.hour_label(c[0]), c[1])
    return acc


def committed_batches(spark, root):
    """{(job, partition): [(batch_id, start, end)]} of distinct committed ranges."""
    out = defaultdict(set)
    for r in read_table(spark, root, "batch_commits").collect():
        out[(r.query_name, r.kafka_partition)].add((r.batch_id, r.start_offset, r.end_offset))
    return out


def batch_contributions(spark, root):
    """[(job, batch_id, event_ms, measures)] for every record in a committed batch."""
    ranges = committed_batches(spark, root)
    out = []
    for f in feeds.SUMMARY_FEEDS:
        for r in feed_rows(spark, root, f):
            for batch, lo, hi in ranges.get((f.job, r.kafka_partition), ()):
                if lo <= r.kafka_offset < hi:
                    c = contribution(f.job, r.msg_value)
                    if c is not None:
                        out.append((f.job, batch, c[0], c[1]))
    return out


def as_rows(acc, key_len=1):
    return [(*(k if key_len > 1 else (k,)), *v) for k, v in acc.items()]
