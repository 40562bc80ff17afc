"""Per-record reports and breakdowns against brute-force versions over the collected rows."""

from __future__ import annotations

import datetime
import json
from collections import defaultdict
from decimal import Decimal

import brute
import record_model as model
from compare import assert_same

from feedtally.plans import record_queries, summary_queries, table_queries
from feedtally.sources import feeds

RATE = Decimal("1.5")


def _ms(t):
    return (t - datetime.datetime(1970, 1, 1)) // datetime.timedelta(milliseconds=1)


def _event_ms(job, value):
    """Event ms of a valid record of any category, else None."""
    if job == feeds.US_SALES.job:
        s = model.sale(value, "ORDER_VALUE")
    elif job == feeds.EU_SALES.job:
        s = model.sale(value, "ORDER_AMOUNT")
    elif job == feeds.WEB_CLICKS.job:
        s = model.click(value)
    else:
        s = model.tweet(value)
    return None if s is None else s[0]


def _lags(spark, root):
    out = defaultdict(list)
    for f in feeds.SUMMARY_FEEDS:
        for r in brute.feed_rows(spark, root, f):
            ms = _event_ms(f.job, r.msg_value)
            if ms is not None:
                out[f.topic].append(_ms(r.kafka_ts) - ms)
    return out


def _canonical(x):
    if isinstance(x, dict):
        return ("o", tuple(sorted((k, _canonical(v)) for k, v in x.items())))
    if isinstance(x, list):
        return ("a", tuple(_canonical(v) for v in x))
    if isinstance(x, Decimal):
        return ("n", float(x))
    return ("v", x)


def test_envelope_payloads(spark, any_dir):
    expected = []
    for f in feeds.SUMMARY_FEEDS:
        for r in brute.feed_rows(spark, any_dir, f):
            doc = model.load_object(r.msg_value)
            if doc is None or "payload" not in doc:
                continue
            p = doc["payload"]
            if isinstance(p, str):
                expected.append((f.topic, r.kafka_partition, r.kafka_offset, "string", p))
            elif p is None:
                expected.append((f.topic, r.kafka_partition, r.kafka_offset, "null", None))
            else:
                kind = "object" if isinstance(p, dict) else "other"
                expected.append((f.topic, r.kafka_partition, r.kafka_offset, kind, repr(_canonical(p))))
    got = []
    for r in record_queries.envelope_payloads(spark, any_dir).collect():
        payload = r.payload
        if r.payload_kind in ("object", "other"):
            payload = repr(_canonical(json.loads(payload, parse_float=Decimal, parse_int=Decimal)))
        got.append((r.topic, r.kafka_partition, r.kafka_offset, r.payload_kind, payload))
    assert_same(got, expected)


def test_keyword_hits_hourly(spark, any_dir):
    acc = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in brute.feed_rows(spark, any_dir, feeds.TWEETS):
        t = model.tweet(r.msg_value)
        if t is not None:
            c, g = "cool" in t[1], "great" in t[1]
            a = acc[model.hour_label(t[0])]
            for i, v in enumerate((True, c, g, c and g, c or g)):
                a[i] += int(v)
    assert_same(summary_queries.keyword_hits_hourly(spark, any_dir).collect(), [(h, *v) for h, v in acc.items()])


def test_hourly_category_counts(spark, any_dir):
    acc = defaultdict(int)
    for r in brute.feed_rows(spark, any_dir, feeds.WEB_CLICKS):
        c = model.click(r.msg_value)
        if c is not None:
            acc[(model.hour_label(c[0]), c[1])] += 1
    expected = [(h, cat, n, cat == "firstPage") for (h, cat), n in acc.items()]
    assert_same(summary_queries.hourly_category_counts(spark, any_dir).collect(), expected)


def test_hourly_sales_by_region(spark, any_dir):
    acc = defaultdict(lambda: [Decimal(0), 0])
    for f, field, region, rate in ((feeds.US_SALES, "ORDER_VALUE", "US", Decimal(1)), (feeds.EU_SALES, "ORDER_AMOUNT", "EU", RATE)):
        for r in brute.feed_rows(spark, any_dir, f):
            s = model.sale(r.msg_value, field)
            if s is not None:
                a = acc[(model.hour_label(s[0]), region)]
                a[0] += s[1] * rate
                a[1] += 1
    assert_same(summary_queries.hourly_sales_by_region(spark, any_dir).collect(), [(*k, *v) for k, v in acc.items()])


def test_exec_summary_lenient(spark, any_dir):
    acc = {}
    for f, field, rate in ((feeds.US_SALES, "ORDER_VALUE", Decimal(1)), (feeds.EU_SALES, "ORDER_AMOUNT", RATE)):
        for r in brute.feed_rows(spark, any_dir, f):
            s = model.sale(r.msg_value, field, lenient=True)
            if s is not None:
                brute.add(acc, model.hour_label(s[0]), (s[1] * rate, 0, 0, 0))
    for r in brute.feed_rows(spark, any_dir, feeds.WEB_CLICKS):
        c = model.click(r.msg_value, lenient=True)
        if c is not None and c[1] == "firstPage":
            brute.add(acc, model.hour_label(c[0]), (Decimal(0), 1, 0, 0))
    for r in brute.feed_rows(spark, any_dir, feeds.TWEETS):
        c = brute.contribution(feeds.TWEETS.job, r.msg_value)
        if c is not None:
            brute.add(acc, model.hour_label(c[0]), c[1])
    assert_same(summary_queries.exec_summary_lenient(spark, any_dir).collect(), brute.as_rows(acc))


def test_reject_counts_hourly(spark, any_dir):
    acc = defaultdict(lambda: [0, 0])
    for f in feeds.SUMMARY_FEEDS:
        for r in brute.feed_rows(spark, any_dir, f):
            a = acc[(f.topic, model.hour_label(_ms(r.kafka_ts)))]
            a[0] += 1
            a[1] += int(_event_ms(f.job, r.msg_value) is None)
    assert_same(record_queries.reject_counts_hourly(spark, any_dir).collect(), [(*k, *v) for k, v in acc.items()])


def _bucket(lag):
    if lag < 0:
        return "ahead"
    if lag < 3_600_000:
        return "on_time"
    return "hours" if lag < 86_400_000 else "days"


def _sales_by_partition_hour(spark, root):
    out = defaultdict(Decimal)
    for f, field, rate in ((feeds.US_SALES, "ORDER_VALUE", Decimal(1)), (feeds.EU_SALES, "ORDER_AMOUNT", RATE)):
        for r in brute.feed_rows(spark, root, f):
            s = model.sale(r.msg_value, field)
            if s is not None:
                out[(f.topic, r.kafka_partition, model.hour_label(s[0]))] += s[1] * rate
    return out


def test_sales_hour_map(spark, any_dir):
    maps = defaultdict(lambda: defaultdict(Decimal))
    for (topic, _, hour), v in _sales_by_partition_hour(spark, any_dir).items():
        maps[topic][hour] += v
    rows = table_queries.sales_hour_map(spark, any_dir).collect()
    assert {r.topic: dict(r.hour_totals) for r in rows} == {t: dict(m) for t, m in maps.items()}


def test_partial_totals_merge(spark, any_dir):
    acc = defaultdict(lambda: [Decimal(0), 0])
    for (_, _, hour), v in _sales_by_partition_hour(spark, any_dir).items():
        acc[hour][0] += v
        acc[hour][1] += 1
    assert_same(table_queries.partial_totals_merge(spark, any_dir).collect(), [(h, *v) for h, v in acc.items()])


def test_positive_share_and_tags(spark, any_dir):
    acc = defaultdict(lambda: [0, 0])
    tags = []
    for r in brute.feed_rows(spark, any_dir, feeds.TWEETS):
        t = model.tweet(r.msg_value)
        if t is not None:
            hour, c, g = model.hour_label(t[0]), "cool" in t[1], "great" in t[1]
            acc[hour][0] += 1
            acc[hour][1] += int(c or g)
            tags.append((r.kafka_partition, r.kafka_offset, hour, c, g, c or g))
    shares = [(h, n, p, p / n) for h, (n, p) in acc.items()]
    assert_same(summary_queries.hourly_positive_share(spark, any_dir).collect(), shares)
    assert_same(record_queries.tweet_sentiment_tags(spark, any_dir).collect(), tags)


def test_landing_page_clicks(spark, any_dir):
    expected = []
    for r in brute.feed_rows(spark, any_dir, feeds.WEB_CLICKS):
        c = model.click(r.msg_value)
        if c is not None and c[1] == "firstPage":
            expected.append((r.kafka_partition, r.kafka_offset, c[0], model.hour_label(c[0])))
    assert_same(record_queries.landing_page_clicks(spark, any_dir).collect(), expected)


def test_hourly_store_sales(spark, any_dir):
    acc = defaultdict(lambda: [Decimal(0), 0])
    for f, field, region, rate in ((feeds.US_SALES, "ORDER_VALUE", "US", Decimal(1)), (feeds.EU_SALES, "ORDER_AMOUNT", "EU", RATE)):
        for r in brute.feed_rows(spark, any_dir, f):
            s = model.sale(r.msg_value, field)
            if s is not None:
                store = model.load_object(r.msg_value)["payload"].get("STORE_CODE")
                a = acc[(model.hour_label(s[0]), region, store if isinstance(store, str) else None)]
                a[0] += s[1] * rate
                a[1] += 1
    assert_same(summary_queries.hourly_store_sales(spark, any_dir).collect(), [(*k, *v) for k, v in acc.items()])


def test_visitor_click_share(spark, any_dir):
    from feedtally.sources.feeds import read_feed

    acc = defaultdict(lambda: [0, 0])
    for r in read_feed(spark, any_dir, feeds.WEB_CLICKS).select("msg_key", "msg_value").collect():
        c = model.click(r.msg_value)
        if c is not None:
            acc[r.msg_key][0] += 1
            acc[r.msg_key][1] += int(c[1] == "firstPage")
    n = sum(v[0] for v in acc.values())
    hits = sum(v[1] for v in acc.values())
    expected = [(k, c, h, c / n, h / hits) for k, (c, h) in acc.items()]
    assert_same(summary_queries.visitor_click_share(spark, any_dir).collect(), expected)


def test_tweet_author_activity(spark, any_dir):
    from feedtally.sources.feeds import read_feed

    acc = defaultdict(lambda: [0, 0])
    for r in read_feed(spark, any_dir, feeds.TWEETS).select("msg_key", "msg_value").collect():
        t = model.tweet(r.msg_value)
        if t is not None:
            a = acc[(r.msg_key, model.hour_label(t[0])[:10])]
            a[0] += 1
            a[1] += int("cool" in t[1] or "great" in t[1])
    assert_same(summary_queries.tweet_author_activity(spark, any_dir).collect(), [(*k, *v) for k, v in acc.items()])
