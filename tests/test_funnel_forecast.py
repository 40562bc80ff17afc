"""The conversion funnel and the week's forecast against plain versions over collected rows."""

from __future__ import annotations

import datetime
import math
import random
from collections import defaultdict

import brute
from brute import model
from compare import assert_same

from feedtally.operators.forecast import week_forecast
from feedtally.operators.funnel import STEPS, WINDOW_MS, conversion_funnel
from feedtally.plans import audience_queries, summary_queries
from feedtally.sources import feeds
from feedtally.sources.feeds import read_feed
from feedtally.sources.summary import MEASURES, SUMMARY_SCHEMA

EPOCH = datetime.datetime(1970, 1, 1)
START = datetime.datetime(2024, 4, 24)


def funnel(clicks, window_ms: int) -> list[tuple]:
    """Tries every landing click, going on with the first click of each next step."""
    times, reached = defaultdict(lambda: defaultdict(list)), defaultdict(lambda: defaultdict(set))
    for visitor, ms, category in clicks:
        if visitor is not None and category in STEPS:
            times[visitor][category].append(ms)
    for visitor, by_step in times.items():
        for start in by_step[STEPS[0]]:
            day, at = (EPOCH + datetime.timedelta(milliseconds=start)).date(), start
            for step in STEPS:
                at = min((t for t in by_step[step] if t >= at), default=math.inf) if step != STEPS[0] else start
                if at - start > window_ms:
                    break
                reached[day][step].add(visitor)
    return [(day, k, step, len(found[step])) for day, found in reached.items() for k, step in enumerate(STEPS, 1)]


def test_landing_conversion_funnel(spark, any_dir):
    clicks = [(r.msg_key, *c) for r in read_feed(spark, any_dir, feeds.WEB_CLICKS).collect() if (c := model.click(r.msg_value))]
    found = audience_queries.landing_conversion_funnel(spark, any_dir).select("landing_date", "step", "category", "visitors")
    assert_same(found.collect(), funnel(clicks, WINDOW_MS))


def test_funnel_of_crowded_hours_and_short_windows(spark):
    chance = random.Random(5)
    hour = 3_600_000
    # Made-up clicks: one visitor has a third of them, many at equal times and around midnight.
    clicks = [
        (chance.choice(["busy", "busy", *"abcd", "", None]), chance.choice([5, 2_000, 40_000, hour]) * chance.randrange(60) + 20 * hour,
         chance.choice([*STEPS, "checkout", "FirstPage", " search"]))
        for _ in range(900)
    ]
    rows = spark.createDataFrame(clicks, "visitor string, event_ms long, category string")
    for window_ms in (0, 10, 60_000, 3 * hour, WINDOW_MS):
        found = conversion_funnel(rows, window_ms=window_ms).select("landing_date", "step", "category", "visitors")
        assert_same(found.collect(), funnel(clicks, window_ms))
    assert conversion_funnel(rows.limit(0)).collect() == []


def expected_week(summary: dict, start: datetime.datetime) -> list[tuple]:
    label = lambda t: t.strftime("%Y-%m-%d %H:00:00")
    past = [start - datetime.timedelta(hours=h) for h in range(1, 673)]
    value = lambda t, i: float(summary.get(label(t), (0, 0, 0, 0))[i])
    mean = lambda hours, i: sum(value(t, i) for t in hours) / len(hours)
    out = []
    for h in range(168):
        at = start + datetime.timedelta(hours=h)
        same_hour, same_day = [t for t in past if t.hour == at.hour], [t for t in past if t.weekday() == at.weekday()]
        row = [mean(same_hour, i) + mean(same_day, i) - mean(past, i) for i in range(4)]
        out.append((label(at), row[0], *[max(v, 0.0) for v in row[1:]]))
    return out


def assert_close(found, expected):
    assert [r.report_date for r in found] == [r[0] for r in expected]
    for row, wanted in zip(found, expected):
        assert all(math.isclose(a, b, abs_tol=1e-6) for a, b in zip(row[1:], wanted[1:]))


def test_summary_week_forecast(spark, any_dir):
    known = defaultdict(lambda: (0, 0, 0, 0))
    for feed in feeds.SUMMARY_FEEDS:
        for r in brute.feed_rows(spark, any_dir, feed):
            if r.kafka_ts < START and (c := brute.contribution(feed.job, r.msg_value)):
                brute.add(known, model.hour_label(c[0]), c[1])
    found = summary_queries.summary_week_forecast(spark, any_dir).orderBy("report_date").collect()
    assert_close(found, expected_week(known, START))


def test_forecast_beats_the_mean_and_bears_an_empty_history(spark, small_dir):
    start_ms = int((START - EPOCH).total_seconds()) * 1000
    nothing = week_forecast(spark.createDataFrame([], SUMMARY_SCHEMA), start_ms).collect()
    assert len(nothing) == 168 and all(r[m] == 0.0 for r in nothing for m in MEASURES)

    # Made-up traffic: busy afternoons and quiet weekends, with noise.
    chance = random.Random(2)
    label = lambda t: t.strftime("%Y-%m-%d %H:00:00")
    traffic = {}
    for h in range(-672, 168):
        t = START + datetime.timedelta(hours=h)
        traffic[label(t)] = int((10 + 8 * (12 <= t.hour < 18)) * (0.6 if t.weekday() > 4 else 1) + chance.randrange(5))
    rows = [(hour, None, n, 0, 0) for hour, n in traffic.items() if hour < label(START)]
    found = week_forecast(spark.createDataFrame(rows, SUMMARY_SCHEMA), start_ms).collect()
    mean = sum(r[2] for r in rows) / 672
    error = lambda guess: math.sqrt(sum((traffic[r.report_date] - guess(r)) ** 2 for r in found) / 168)
    assert error(lambda r: r.web_hits) < 0.5 * error(lambda r: mean)
