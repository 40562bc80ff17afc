"""Hourly summary queries against brute-force versions over the collected rows."""

from __future__ import annotations

from decimal import Decimal

import brute
from compare import assert_same

from feedtally.plans import summary_queries, table_queries
from feedtally.sources.summary import read_summary


def test_exec_summary_batch(spark, any_dir):
    expected = brute.as_rows(brute.summary(spark, any_dir))
    assert_same(summary_queries.exec_summary_batch(spark, any_dir).collect(), expected)


def test_exec_summary_offset_dedup(spark, any_dir):
    expected = brute.as_rows(brute.summary(spark, any_dir, dedup=True))
    assert_same(summary_queries.exec_summary_offset_dedup(spark, any_dir).collect(), expected)


def test_hourly_queries_agree_with_summary(spark, small_dir):
    """Each single-measure hourly query gives the summary's column on the hours it covers."""
    acc = brute.summary(spark, small_dir)
    hits = {r.report_date: r.web_hits for r in summary_queries.hourly_web_hits(spark, small_dir).collect()}
    assert hits == {h: v[1] for h, v in acc.items() if v[1]}
    tw = {r.report_date: (r.tweets, r.tweets_positive) for r in summary_queries.hourly_positive_tweets(spark, small_dir).collect()}
    assert tw == {h: (v[2], v[3]) for h, v in acc.items() if v[2]}
    counts = {r.report_date: r.tweets for r in summary_queries.hourly_tweets(spark, small_dir).collect()}
    assert counts == {h: v[2] for h, v in acc.items() if v[2]}
    for r in summary_queries.hourly_eu_sales_usd(spark, small_dir).collect():
        assert r.sales_usd == r.sales_eur * Decimal("1.5")
    us = {r.report_date: r.sales for r in summary_queries.hourly_us_sales(spark, small_dir).collect()}
    eu = {r.report_date: r.sales_usd for r in summary_queries.hourly_eu_sales_usd(spark, small_dir).collect()}
    combined = {r.report_date: r.sales for r in summary_queries.combined_hourly_sales(spark, small_dir).collect()}
    for h in set(us) | set(eu):
        assert combined[h] == us.get(h, Decimal(0)) + eu.get(h, Decimal(0))
        assert combined[h] == acc[h][0]


def test_daily_rollup_sums_hours(spark, small_dir):
    acc = brute.summary(spark, small_dir)
    days = {}
    for h, v in acc.items():
        d = days.setdefault(h[:10], [0, Decimal(0), 0, 0, 0])
        d[0] += 1
        for i in range(4):
            d[i + 1] += v[i]
    expected = [(d, *v) for d, v in days.items()]
    assert_same(summary_queries.daily_exec_summary(spark, small_dir).collect(), expected)


def test_top_hours_by_sales(spark, small_dir):
    acc = brute.summary(spark, small_dir)
    ranked = sorted(acc.items(), key=lambda kv: (-kv[1][0], kv[0]))[:10]
    got = summary_queries.top_hours_by_sales(spark, small_dir).orderBy("rank").collect()
    assert [r.report_date for r in got] == [h for h, _ in ranked]
    assert [r.rank for r in got] == list(range(1, len(ranked) + 1))


def test_additive_merge_adds_sales_only(spark, any_dir):
    stored = {r.report_date: r for r in read_summary(spark, any_dir).collect()}
    sales = {h: v[0] for h, v in brute.summary(spark, any_dir).items()}
    # Hours with valid sales records but a zero total still get a row.
    sales_hours = {r.report_date for r in summary_queries.combined_hourly_sales(spark, any_dir).collect()}
    expected = []
    for h in set(stored) | sales_hours:
        s = stored.get(h)
        base = (s.sales, s.web_hits, s.tweets, s.tweets_positive) if s else (Decimal(0), 0, 0, 0)
        expected.append((h, base[0] + sales.get(h, Decimal(0)), *base[1:]))
    assert_same(table_queries.additive_summary_merge(spark, any_dir).collect(), expected)


def test_exec_summary_without_agents(spark, any_dir):
    from feedtally.sources import feeds
    from feedtally.sources.feeds import read_feed

    import record_model as model

    clicks = []
    for r in read_feed(spark, any_dir, feeds.WEB_CLICKS).select("msg_key", "msg_value").collect():
        c = model.click(r.msg_value)
        if c is not None:
            clicks.append((r.msg_key, c))
    per = {}
    for key, _ in clicks:
        per[key] = per.get(key, 0) + 1
    agents = {k for k, n in per.items() if k is not None and n > len(clicks) * 0.05}
    acc = {}
    for f in (feeds.US_SALES, feeds.EU_SALES, feeds.TWEETS):
        for r in brute.feed_rows(spark, any_dir, f):
            c = brute.contribution(f.job, r.msg_value)
            if c is not None:
                brute.add(acc, model.hour_label(c[0]), c[1])
    for key, (ms, cat) in clicks:
        if cat == "firstPage" and key not in agents:
            brute.add(acc, model.hour_label(ms), (Decimal(0), 1, 0, 0))
    assert_same(summary_queries.exec_summary_without_agents(spark, any_dir).collect(), brute.as_rows(acc))
