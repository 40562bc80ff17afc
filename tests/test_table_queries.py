"""Summary repair, reconciliation and zone bucketing against brute-force versions."""

from __future__ import annotations

import datetime
from decimal import Decimal
from zoneinfo import ZoneInfo

import brute
import record_model as model
from compare import assert_same

from feedtally.plans import summary_queries, table_queries
from feedtally.sources.feeds import read_table

ZERO = (Decimal(0), 0, 0, 0)


def _stored(spark, root):
    return {r.report_date: (r.sales, r.web_hits, r.tweets, r.tweets_positive) for r in read_table(spark, root, "exec_summary").collect()}


def test_summary_reconciliation(spark, any_dir):
    stored, computed = _stored(spark, any_dir), brute.summary(spark, any_dir)
    expected = []
    for h in set(stored) | set(computed):
        s, c = stored.get(h), computed.get(h)
        if (s or ZERO) != (c or ZERO):
            expected.append((h, *(s or (None,) * 4), *(c or (None,) * 4), (c or ZERO)[0] - (s or ZERO)[0]))
    assert_same(table_queries.summary_reconciliation(spark, any_dir).collect(), expected)


def test_summary_hour_range_rebuild(spark, any_dir):
    lo, hi = table_queries.REBUILD_FROM, table_queries.REBUILD_TO
    expected = [(h, *m) for h, m in _stored(spark, any_dir).items() if not lo <= h < hi]
    expected += [(h, *m) for h, m in brute.summary(spark, any_dir).items() if lo <= h < hi]
    first = table_queries.summary_hour_range_rebuild(spark, any_dir).collect()
    assert_same(first, expected)
    assert_same(table_queries.summary_hour_range_rebuild(spark, any_dir).collect(), first)


def test_exec_summary_in_zone(spark, small_dir):
    zone = ZoneInfo("America/New_York")
    acc = {}
    for h, m in _per_record(spark, small_dir):
        local = datetime.datetime.fromtimestamp(h / 1000, tz=datetime.timezone.utc).astimezone(zone)
        brute.add(acc, local.strftime("%Y-%m-%d %H:00:00"), m)
    assert_same(summary_queries.exec_summary_in_zone(spark, small_dir).collect(), brute.as_rows(acc))


def _per_record(spark, root):
    from feedtally.sources import feeds

    for f in feeds.SUMMARY_FEEDS:
        for r in brute.feed_rows(spark, root, f):
            c = brute.contribution(f.job, r.msg_value)
            if c is not None:
                yield c


def test_seed_missing_hours_and_lookup(spark, any_dir):
    stored, computed = _stored(spark, any_dir), brute.summary(spark, any_dir)
    seeds = [(h, *ZERO) for h in computed if h not in stored]
    assert_same(table_queries.seed_missing_hours(spark, any_dir).collect(), seeds)
    lookup = [(h, int(h in stored), h in stored) for h in computed]
    assert_same(table_queries.summary_hour_lookup(spark, any_dir).collect(), lookup)


def test_hour_labels_are_utc(spark, small_dir):
    for r in summary_queries.exec_summary_batch(spark, small_dir).limit(50).collect():
        ms = int(datetime.datetime.strptime(r.report_date, "%Y-%m-%d %H:%M:%S").replace(tzinfo=datetime.timezone.utc).timestamp() * 1000)
        assert model.hour_label(ms) == r.report_date
