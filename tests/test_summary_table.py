"""The stored summary as a versioned table: repairs, folded deltas, failures and rival writers."""

from __future__ import annotations

import brute
import pytest
from compare import assert_same
from pyspark.sql import functions as F

from feedtally.operators.merge import replace_hour_range
from feedtally.plans import log_queries
from feedtally.sources import feeds, storage
from feedtally.sources.feeds import read_feed_stream, read_table
from feedtally.sources.summary import SUMMARY_SCHEMA, read_summary
from feedtally.sources.summary_table import SummaryTable
from feedtally.streaming.runner import await_all
from feedtally.streaming.summary_jobs import fold_deltas, read_deltas, read_folded_summary, start_summary_job

DELTA = "job string, batch_id long, report_date string, sales decimal(28,10), web_hits long, tweets long, tweets_positive long"


def hour(n: int) -> str:
    return f"2024-03-01 {n:02d}:00:00"


def summary(spark, values: dict[int, int]):
    return spark.createDataFrame([(hour(h), None, v, 0, 0) for h, v in values.items()], SUMMARY_SCHEMA).fillna(0)


def hits(df) -> dict[str, int]:
    rows = df.collect()
    assert len({r.report_date for r in rows}) == len(rows)
    return {r.report_date: r.web_hits for r in rows}


@pytest.fixture
def table(spark, tmp_path):
    return SummaryTable(spark, f"{tmp_path}/summary")


def deltas(spark, *rows: tuple[str, int, int, int]):
    return spark.createDataFrame([(job, batch, hour(h), None, v, 0, 0) for job, batch, h, v in rows], DELTA)


def test_repair_shows_wholly_or_not_at_all(spark, table):
    assert table.read().collect() == [] and table.version() == 0
    table.replace(lambda _: summary(spark, {1: 10, 2: 20, 3: 30}))
    before = table.read()
    table.replace(lambda stored: replace_hour_range(stored, summary(spark, {2: 5, 3: 7}), hour(2), hour(3)))
    assert hits(table.read()) == {hour(1): 10, hour(2): 5, hour(3): 30}
    # A reader that began before the repair still sees what it began with.
    assert hits(before) == {hour(1): 10, hour(2): 20, hour(3): 30}
    with pytest.raises(Exception, match="on purpose"):
        table.replace(lambda stored: stored.withColumn("web_hits", F.raise_error(F.lit("fails on purpose")).cast("long")))
    assert table.version() == 2 and hits(table.read()) == {hour(1): 10, hour(2): 5, hour(3): 30}


def test_rival_writers_lose_nothing(spark, table):
    table.replace(lambda _: summary(spark, {1: 1}))
    calls = []

    def add_hour(stored):
        # Someone else publishes while this change is being made.
        calls.append(1)
        if len(calls) == 1:
            SummaryTable(spark, table.folder).replace(lambda s: s.unionByName(summary(spark, {2: 2})))
        return stored.unionByName(summary(spark, {3: 3}))

    assert table.replace(add_hour) == 3 and len(calls) == 2
    assert hits(table.read()) == {hour(1): 1, hour(2): 2, hour(3): 3}
    assert storage.names(spark, table.folder) == ["version=1", "version=2", "version=3"]


def test_folds(spark, table):
    table.replace(lambda _: summary(spark, {1: 100, 5: 5}))
    rows = [("us_sales", 0, 1, 1), ("us_sales", 1, 2, 2), ("web_clicks", 0, 1, 4), ("web_clicks", 7, 3, 8)]
    want = {hour(1): 105, hour(2): 2, hour(3): 8, hour(5): 5}
    # One after another, and what is read in between.
    for n in range(len(rows) + 1):
        fold_deltas(table, deltas(spark, *rows[:n]))
        assert hits(read_folded_summary(table, deltas(spark, *rows))) == want
    assert hits(table.read()) == want
    # Again, and with a batch that was delivered once more.
    fold_deltas(table, deltas(spark, *rows, rows[1]))
    assert hits(table.read()) == want
    fold_deltas(table, deltas(spark, *rows, ("us_sales", 2, 5, 1)))
    assert hits(table.read()) == {**want, hour(5): 6}


def test_committed_deltas_fold_into_the_stored_summary(spark, any_dir):
    acc = {r.report_date: (r.sales, r.web_hits, r.tweets, r.tweets_positive) for r in read_table(spark, any_dir, "exec_summary").collect()}
    for _, _, ms, measures in brute.batch_contributions(spark, any_dir):
        brute.add(acc, brute.model.hour_label(ms), measures)
    found = log_queries.summary_delta_fold(spark, any_dir)
    assert found.schema == SUMMARY_SCHEMA
    assert_same(found.collect(), brute.as_rows(acc))


def test_jobs_fold_their_own_deltas_and_remove_them(spark, small_dir, tmp_path, table):
    table.replace(lambda _: read_summary(spark, small_dir))
    feed = feeds.WEB_CLICKS
    read_table(spark, small_dir, feed.table).repartition(4).write.parquet(f"{tmp_path}/tables/{feed.table}.parquet")
    stream = read_feed_stream(spark, f"{tmp_path}/tables", feed, max_files_per_trigger=1)
    await_all([start_summary_job(
        stream, feed.job, f"{tmp_path}/deltas", f"{tmp_path}/quarantine", f"{tmp_path}/checkpoint", available_now=True, table=table, fold_every=3
    )])
    assert storage.names(spark, f"{tmp_path}/deltas/job={feed.job}") == ["batch_id=3"]
    acc = {r.report_date: (r.sales, r.web_hits, r.tweets, r.tweets_positive) for r in read_table(spark, small_dir, "exec_summary").collect()}
    for r in brute.feed_rows(spark, small_dir, feed):
        c = brute.contribution(feed.job, r.msg_value)
        if c is not None:
            brute.add(acc, brute.model.hour_label(c[0]), c[1])
    assert_same(read_folded_summary(table, read_deltas(spark, f"{tmp_path}/deltas")).collect(), brute.as_rows(acc))
