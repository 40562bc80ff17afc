"""Progress-log queries against brute-force versions over the collected log and feeds."""

from __future__ import annotations

import datetime
from collections import defaultdict
from decimal import Decimal

import brute
import record_model as model
from compare import assert_same

from feedtally.plans import log_queries
from feedtally.sources import feeds
from feedtally.sources.feeds import read_feed, read_table


def test_committed_summary_exactly_once(spark, any_dir):
    acc = {}
    for _, _, ms, m in brute.batch_contributions(spark, any_dir):
        brute.add(acc, model.hour_label(ms), m)
    assert_same(log_queries.committed_summary_exactly_once(spark, any_dir).collect(), brute.as_rows(acc))


def test_per_batch_deltas(spark, any_dir):
    acc = {}
    for job, batch, ms, m in brute.batch_contributions(spark, any_dir):
        brute.add(acc, (job, batch, model.hour_label(ms)), m)
    assert_same(log_queries.per_batch_deltas(spark, any_dir).collect(), brute.as_rows(acc, 3))


def test_running_totals_by_batch(spark, small_dir):
    per = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for job, batch, ms, m in brute.batch_contributions(spark, small_dir):
        if job == feeds.TWEETS.job:
            cell = per[model.hour_label(ms)][batch]
            cell[0] += m[2]
            cell[1] += m[3]
    expected = []
    for hour, batches in per.items():
        t = p = 0
        for b in sorted(batches):
            t, p = t + batches[b][0], p + batches[b][1]
            expected.append((b, hour, t, p))
    assert_same(log_queries.running_totals_by_batch(spark, small_dir).collect(), expected)


def _commits(spark, root):
    return read_table(spark, root, "batch_commits").collect()


def test_commit_replays(spark, any_dir):
    groups = defaultdict(list)
    for r in _commits(spark, any_dir):
        groups[(r.query_name, r.batch_id, r.kafka_partition, r.start_offset, r.end_offset)].append(r)
    expected = []
    for rows in groups.values():
        first = min(rows, key=lambda r: (r.committed_at, r.commit_id))
        for r in rows:
            if r is not first:
                delay = _ms(r.committed_at) - _ms(first.committed_at)
                expected.append((r.commit_id, r.committed_at, r.query_name, r.batch_id, r.kafka_partition, first.commit_id, delay))
    assert_same(log_queries.commit_replays(spark, any_dir).collect(), expected)


def _first_offsets(spark, root):
    out = {}
    for f in feeds.ALL_FEEDS:
        for r in read_feed(spark, root, f).select("kafka_partition", "kafka_offset").collect():
            k = (f.job, r.kafka_partition)
            out[k] = min(out.get(k, r.kafka_offset), r.kafka_offset)
    return out


def _resume(spark, root):
    ends = {}
    for r in _commits(spark, root):
        k = (r.query_name, r.kafka_partition)
        ends[k] = max(ends.get(k, r.end_offset), r.end_offset)
    return {k: ends.get(k, first) for k, first in _first_offsets(spark, root).items()}


def test_uncommitted_backlog(spark, any_dir):
    resume = _resume(spark, any_dir)
    waiting = defaultdict(list)
    for f in feeds.ALL_FEEDS:
        for r in read_feed(spark, any_dir, f).select("kafka_partition", "kafka_offset", "kafka_ts").collect():
            k = (f.job, r.kafka_partition)
            if r.kafka_offset >= resume[k]:
                waiting[k].append(r.kafka_ts)
    expected = [(*k, off, len(waiting[k]), min(waiting[k]) if waiting[k] else None) for k, off in resume.items()]
    assert_same(log_queries.uncommitted_backlog(spark, any_dir).collect(), expected)


def test_store_archive_restart_resume(spark, any_dir):
    resume = _resume(spark, any_dir)
    expected = [
        (r.topic, r.kafka_partition, r.kafka_offset, r.kafka_ts, r.msg_value)
        for r in read_feed(spark, any_dir, feeds.STORES).collect()
        if r.kafka_offset >= resume[(feeds.STORES.job, r.kafka_partition)]
    ]
    assert_same(log_queries.store_archive_restart_resume(spark, any_dir).collect(), expected)


def test_summary_restart_resume(spark, any_dir):
    resume = _resume(spark, any_dir)
    acc = {}
    for r in read_table(spark, any_dir, "exec_summary").collect():
        acc[r.report_date] = (r.sales, r.web_hits, r.tweets, r.tweets_positive)
    for f in feeds.SUMMARY_FEEDS:
        for r in brute.feed_rows(spark, any_dir, f):
            if r.kafka_offset >= resume[(f.job, r.kafka_partition)]:
                c = brute.contribution(f.job, r.msg_value)
                if c is not None:
                    brute.add(acc, model.hour_label(c[0]), c[1])
    assert_same(log_queries.summary_restart_resume(spark, any_dir).collect(), brute.as_rows(acc))


def test_commit_tiling_check(spark, any_dir):
    by_key = defaultdict(set)
    for r in _commits(spark, any_dir):
        by_key[(r.query_name, r.kafka_partition)].add((r.batch_id, r.start_offset, r.end_offset))
    firsts = _first_offsets(spark, any_dir)
    expected = []
    for k, ranges in by_key.items():
        ids = defaultdict(int)
        for b, _, _ in ranges:
            ids[b] += 1
        ordered = sorted(ranges)
        gaps = sum(1 for a, b in zip(ordered, ordered[1:]) if b[1] > a[2])
        overlaps = sum(1 for a, b in zip(ordered, ordered[1:]) if b[1] < a[2])
        starts = ordered[0][1] == firsts.get(k)
        expected.append((*k, len(ids), sum(1 for n in ids.values() if n > 1), gaps, overlaps, starts, max(e for _, _, e in ranges)))
    assert_same(log_queries.commit_tiling_check(spark, any_dir).collect(), expected)


def _all_job_rows(spark, root):
    for f in feeds.ALL_FEEDS:
        for r in read_feed(spark, root, f).select("kafka_partition", "kafka_offset", "kafka_ts", "msg_value").collect():
            yield f.job, r


def _batches(spark, root):
    """{(job, batch, partition): (first commit time, commit rows, [(start, end)])}."""
    out = {}
    for r in _commits(spark, root):
        k = (r.query_name, r.batch_id, r.kafka_partition)
        first, n, ranges = out.get(k, (r.committed_at, 0, set()))
        ranges.add((r.start_offset, r.end_offset))
        out[k] = (min(first, r.committed_at), n + 1, ranges)
    return out


def test_late_hour_updates(spark, any_dir):
    commit = {}
    for (job, batch, _), (first, _, _) in _batches(spark, any_dir).items():
        commit[(job, batch)] = min(commit.get((job, batch), first), first)
    hours = defaultdict(set)
    for job, batch, ms, _ in brute.batch_contributions(spark, any_dir):
        hours[(job, batch)].add(ms - ms % 3_600_000)
    expected = []
    for k, hs in hours.items():
        at = _ms(commit[k])
        expected.append((*k, len(hs), sum(1 for h in hs if at - (h + 3_600_000) > 86_400_000)))
    assert_same(log_queries.late_hour_updates(spark, any_dir).collect(), expected)


def test_batch_commit_latency(spark, any_dir):
    batches = _batches(spark, any_dir)
    stats = defaultdict(lambda: [0, None])
    for job, r in _all_job_rows(spark, any_dir):
        for (j, b, p), (_, _, ranges) in batches.items():
            if j == job and p == r.kafka_partition and any(lo <= r.kafka_offset < hi for lo, hi in ranges):
                s = stats[(j, b, p)]
                s[0] += 1
                s[1] = r.kafka_ts if s[1] is None else max(s[1], r.kafka_ts)
    expected = []
    for k, (first, n, _) in batches.items():
        rows, newest = stats[k]
        latency = None if newest is None else _ms(first) - _ms(newest)
        expected.append((*k, first, rows, newest, latency, n))
    assert_same(log_queries.batch_commit_latency(spark, any_dir).collect(), expected)


def test_batch_preview(spark, any_dir):
    batches = _batches(spark, any_dir)
    by_batch = defaultdict(dict)
    for job, r in _all_job_rows(spark, any_dir):
        for (j, b, p), (_, _, ranges) in batches.items():
            if j == job and p == r.kafka_partition and any(lo <= r.kafka_offset < hi for lo, hi in ranges):
                by_batch[(j, b)][(r.kafka_partition, r.kafka_offset)] = r.msg_value
    expected = []
    for (j, b), recs in by_batch.items():
        for i, pos in enumerate(sorted(recs)[:10]):
            expected.append((j, b, i + 1, *pos, recs[pos]))
    assert_same(log_queries.batch_preview(spark, any_dir).collect(), expected)


def _ms(t):
    """Whole epoch milliseconds of a naive UTC datetime."""
    return (t - datetime.datetime(1970, 1, 1)) // datetime.timedelta(milliseconds=1)
