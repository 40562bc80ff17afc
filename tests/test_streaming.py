"""Streaming jobs run to the end of the captured topics, against brute-force results."""

from __future__ import annotations

import re
from decimal import Decimal

import brute
import pytest
from compare import assert_same

from feedtally.plans import stream_queries
from feedtally.sources import feeds
from feedtally.sources.feeds import read_feed, read_table


def _stored(spark, root):
    return {r.report_date: (r.sales, r.web_hits, r.tweets, r.tweets_positive) for r in read_table(spark, root, "exec_summary").collect()}


def _stored_plus(spark, root, acc):
    out = _stored(spark, root)
    for h, m in acc.items():
        brute.add(out, h, m)
    return brute.as_rows(out)


@pytest.mark.parametrize("query", [stream_queries.exec_summary_refresh, stream_queries.parquet_delta_summary_sink])
def test_all_summary_jobs_add_into_stored_summary(spark, any_dir, query):
    expected = _stored_plus(spark, any_dir, brute.summary(spark, any_dir))
    assert_same(query(spark, any_dir).collect(), expected)


@pytest.mark.parametrize(
    "query, feed",
    [
        (stream_queries.us_sales_summary_job, feeds.US_SALES),
        (stream_queries.eu_sales_summary_job, feeds.EU_SALES),
        (stream_queries.web_clicks_summary_job, feeds.WEB_CLICKS),
        (stream_queries.tweets_summary_job, feeds.TWEETS),
    ],
    ids=lambda x: getattr(x, "job", None) or getattr(x, "__name__", ""),
)
def test_one_summary_job(spark, small_dir, query, feed):
    acc = {}
    for r in brute.feed_rows(spark, small_dir, feed):
        c = brute.contribution(feed.job, r.msg_value)
        if c is not None:
            brute.add(acc, brute.model.hour_label(c[0]), c[1])
    assert_same(query(spark, small_dir).collect(), _stored_plus(spark, small_dir, acc))


def test_running_totals_in_state(spark, any_dir):
    expected = brute.as_rows(brute.summary(spark, any_dir))
    assert_same(stream_queries.exec_summary_running_stream(spark, any_dir).collect(), expected)


def test_text_archive_lines(spark, any_dir):
    expected = []
    for r in read_feed(spark, any_dir, feeds.STORES).select("msg_value").collect():
        text = (r.msg_value or "") + "\n"
        expected.extend((line,) for line in re.split(r"\r\n|\r|\n", text)[:-1])
    assert_same(stream_queries.store_feed_text_archive(spark, any_dir).collect(), expected)


def test_transform_and_save_sees_every_record_once(spark, odd_dir):
    saved = stream_queries.transform_and_save(spark, odd_dir)
    expected = []
    for f in feeds.ALL_FEEDS:
        cols = ["topic", "kafka_partition", "kafka_offset", "msg_value"]
        expected.extend(read_feed(spark, odd_dir, f).select(*cols).collect())
    assert_same(saved.drop("batch_id").collect(), expected)
    assert saved.where("batch_id IS NULL").count() == 0


def test_stored_summary_is_untouched_without_input(spark, small_dir):
    """Hours the feeds never reach keep their stored measures exactly."""
    stored = _stored(spark, small_dir)
    got = {r.report_date: r for r in stream_queries.exec_summary_refresh(spark, small_dir).collect()}
    touched = brute.summary(spark, small_dir)
    for h, m in stored.items():
        if h not in touched:
            assert (got[h].sales, got[h].web_hits, got[h].tweets, got[h].tweets_positive) == m
    assert all(isinstance(r.sales, Decimal) for r in got.values())


def test_restart_resumes_without_counting_twice(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    from feedtally.sources.feeds import read_feed_stream
    from feedtally.streaming.runner import await_all
    from feedtally.streaming.summary_jobs import read_delta_summary, start_summary_job

    rows = read_feed(spark, small_dir, feeds.US_SALES)
    cut = rows.agg(F.percentile_approx(F.unix_millis("kafka_ts"), 0.5)).first()[0]
    capture = f"{tmp_path}/tables/{feeds.US_SALES.table}.parquet"
    folder, quarantine, checkpoint = (f"{tmp_path}/{d}" for d in ("deltas", "quarantine", "checkpoint"))

    def run():
        stream = read_feed_stream(spark, f"{tmp_path}/tables", feeds.US_SALES, max_files_per_trigger=1)
        await_all([start_summary_job(stream, feeds.US_SALES.job, folder, quarantine, checkpoint, available_now=True)])
        return read_delta_summary(spark, folder).collect()

    def expected(limit_ms):
        acc = {}
        for r in brute.feed_rows(spark, small_dir, feeds.US_SALES):
            c = brute.contribution(feeds.US_SALES.job, r.msg_value)
            if c is not None and (limit_ms is None or _ms(r.kafka_ts) < limit_ms):
                brute.add(acc, brute.model.hour_label(c[0]), c[1])
        return brute.as_rows(acc)

    rows.where(F.unix_millis("kafka_ts") < cut).repartition(3).write.parquet(capture)
    first = run()
    assert_same(first, expected(cut))
    # A restart with nothing new adds nothing.
    assert_same(run(), first)
    # Files that arrive later are read once, after the committed ones.
    rows.where(F.unix_millis("kafka_ts") >= cut).repartition(2).write.mode("append").parquet(capture)
    assert_same(run(), expected(None))


def test_good_records_after_bad_ones_count_and_batches_delivered_twice_count_once(spark, tmp_path):
    from feedtally.sources.feeds import FEED_SCHEMA, read_feed_stream
    from feedtally.streaming.runner import await_all
    from feedtally.streaming.summary_jobs import read_delta_summary, read_quarantine, start_summary_job

    # Made-up sales, two of them deliberately corrupted.
    good = '{"payload":{"SALES_DATE":1709251200000,"ORDER_VALUE":2.5}}'
    values = ['{"payload":', None, good, good]
    rows = [
        {"topic": feeds.US_SALES.topic, "kafka_partition": 0, "kafka_offset": i, "msg_value": v}
        for i, v in enumerate(values)
    ]
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/{feeds.US_SALES.table}.parquet")
    # The second run has a new checkpoint, so it delivers batch 0 again.
    for checkpoint in ("first", "second"):
        stream = read_feed_stream(spark, str(tmp_path), feeds.US_SALES)
        await_all([start_summary_job(
            stream, feeds.US_SALES.job, f"{tmp_path}/deltas", f"{tmp_path}/quarantine", f"{tmp_path}/{checkpoint}",
            available_now=True,
        )])
        assert [r.sales for r in read_delta_summary(spark, f"{tmp_path}/deltas").collect()] == [Decimal(5)]
        bad = read_quarantine(spark, f"{tmp_path}/quarantine").orderBy("kafka_offset").collect()
        assert [(r.kafka_offset, r.msg_value) for r in bad] == [(0, values[0]), (1, None)]
        assert all(r.reject_reason for r in bad)


def test_valid_records_are_kept_without_what_no_write_reads(spark, tmp_path, monkeypatch):
    from feedtally.sources.feeds import FEED_SCHEMA, read_feed_stream
    from feedtally.streaming import summary_jobs
    from feedtally.streaming.runner import await_all

    # Made-up tweets: without a key, repeated, without text, one deliberately corrupted, and one without a value.
    good, empty = '{"payload":"1709251200000 so cool"}', '{"payload":"1709251200000"}'
    rows = [(0, None, good), (1, "a", good), (1, "a", good), (2, "", empty), (3, "b", '{"payload":'), (4, None, None), (4, None, None)]
    topic = {"topic": feeds.TWEETS.topic, "kafka_partition": 0}
    frame = spark.createDataFrame([{**topic, "kafka_offset": o, "msg_key": k, "msg_value": v} for o, k, v in rows], FEED_SCHEMA)
    frame.coalesce(1).write.parquet(f"{tmp_path}/{feeds.TWEETS.table}.parquet")
    kept, batch_delta = [], summary_jobs.batch_delta

    def seen(parsed, *args):
        kept.extend(r.asDict() for r in parsed.collect())
        return batch_delta(parsed, *args)

    monkeypatch.setattr(summary_jobs, "batch_delta", seen)
    stream = read_feed_stream(spark, str(tmp_path), feeds.TWEETS)
    folder, quarantine = f"{tmp_path}/deltas", f"{tmp_path}/quarantine"
    await_all([summary_jobs.start_summary_job(stream, feeds.TWEETS.job, folder, quarantine, f"{tmp_path}/checkpoint", available_now=True)])
    valid = [r for r in kept if r["reject_reason"] is None]
    assert [{k for k, v in r.items() if v is not None} for r in valid] == [{"event_ms", "is_positive"}] * 4
    assert_same(summary_jobs.read_delta_summary(spark, folder).collect(), [("2024-03-01 00:00:00", Decimal(0), 0, 4, 3)])
    bad = summary_jobs.read_quarantine(spark, quarantine)
    assert_same(bad.select("topic", "kafka_offset", "msg_key", "msg_value").collect(), [(feeds.TWEETS.topic, *r) for r in rows[4:]])


def _ms(t):
    import datetime

    return (t - datetime.datetime(1970, 1, 1)) // datetime.timedelta(milliseconds=1)
