"""Streaming jobs run over the captured feeds, returning what they wrote.

Each query streams the capture files as topics from their first record,
runs the job until the captured input is consumed (``availableNow``), in a
fresh run folder under the session's checkpoint directory, and returns the
job's output read back from that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedtally.operators import records
from feedtally.plans import parsed
from feedtally.sources import feeds
from feedtally.sources.feeds import read_feed_stream, record_values
from feedtally.sources.summary import read_summary
from feedtally.sources.summary_table import SummaryTable
from feedtally.streaming import archive, events, review, running, summary_jobs
from feedtally.streaming import runner
from feedtally.streaming.daily_archive import DailyArchive
from feedtally.streaming.runner import await_all
from feedtally.streaming.workspace import RunFolder, run_folder


def consume_feeds(spark: SparkSession, root: str, jobs: list[feeds.Feed], name: str) -> RunFolder:
    """Runs the summary jobs of ``jobs`` at once; returns the run's folder, with ``deltas`` and ``quarantine``."""
    run = run_folder(spark, name)
    queries = [
        summary_jobs.start_summary_job(
            read_feed_stream(spark, root, f), f.job, run.output("deltas"), run.output("quarantine"),
            run.checkpoint(f.job), available_now=True,
        )
        for f in jobs
    ]
    await_all(queries)
    return run


def run_summary_jobs(spark: SparkSession, root: str, jobs: list[feeds.Feed], name: str) -> DataFrame:
    """The stored summary with what the summary jobs of ``jobs`` add to it."""
    run = consume_feeds(spark, root, jobs, name)
    return summary_jobs.read_delta_summary(spark, run.output("deltas"), base=read_summary(spark, root))


def malformed_record_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every malformed record that the four summary jobs set aside while they ran, unchanged, with the reason."""
    run = consume_feeds(spark, root, list(feeds.SUMMARY_FEEDS), "malformed_record_quarantine")
    written = summary_jobs.read_quarantine(spark, run.output("quarantine"))
    return written.drop("job", "batch_id", "msg_key").withColumnRenamed(records.REASON, "reason")


def malformed_record_recovery(spark: SparkSession, root: str) -> DataFrame:
    """The stored summary with what the malformed records hold whose member names are only in another letter case."""
    run = run_folder(spark, "malformed_record_recovery")
    for job, feed in parsed.all_parsed(spark, root).items():
        rejected = records.keep_rejected(feed, summary_jobs.QUARANTINED)
        summary_jobs.BatchFolderSink(run.output("quarantine"), job)(rejected.hint("rebalance"), 0)
    table = SummaryTable(spark, run.output("summary"))
    table.replace(lambda _: read_summary(spark, root))
    review.recover_rejected(table, summary_jobs.read_quarantine(spark, run.output("quarantine")))
    return table.read()


def us_sales_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """The summary after the US sales job has consumed its whole topic."""
    return run_summary_jobs(spark, root, [feeds.US_SALES], "us_sales_summary_job")


def eu_sales_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """The summary after the EU sales job has consumed its whole topic."""
    return run_summary_jobs(spark, root, [feeds.EU_SALES], "eu_sales_summary_job")


def web_clicks_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """The summary after the web-click job has consumed its whole topic."""
    return run_summary_jobs(spark, root, [feeds.WEB_CLICKS], "web_clicks_summary_job")


def tweets_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """The summary after the tweets job has consumed its whole topic."""
    return run_summary_jobs(spark, root, [feeds.TWEETS], "tweets_summary_job")


def exec_summary_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The summary after all four summary jobs, run at once, have consumed their topics."""
    return run_summary_jobs(spark, root, list(feeds.SUMMARY_FEEDS), "exec_summary_refresh")


def parquet_delta_summary_sink(spark: SparkSession, root: str) -> DataFrame:
    """The summary read back from per-batch delta folders of the four jobs, over the stored base."""
    return run_summary_jobs(spark, root, list(feeds.SUMMARY_FEEDS), "parquet_delta_summary_sink")


def exec_summary_running_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running hourly totals of the four feeds kept in query state, once all are consumed."""
    run = run_folder(spark, "exec_summary_running_stream")
    s = {f.job: read_feed_stream(spark, root, f) for f in feeds.SUMMARY_FEEDS}
    totals = running.running_totals(
        records.parse_us_sales(s[feeds.US_SALES.job]),
        records.parse_eu_sales(s[feeds.EU_SALES.job]),
        records.parse_clicks(s[feeds.WEB_CLICKS.job]),
        records.parse_tweets(s[feeds.TWEETS.job]),
    )
    folder = run.output("totals")
    await_all([running.start_running_totals(totals, folder, run.checkpoint("totals"), available_now=True)])
    return running.read_latest_totals(spark, folder)


def typed_event_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every valid record of the four summary topics as a typed event, read back from the archive by event day."""
    run = run_folder(spark, "typed_event_archive")
    await_all([
        events.start_event_archive(
            read_feed_stream(spark, root, f), f.job, run.output("events"), run.output("quarantine"), run.checkpoint(f.job), available_now=True
        )
        for f in feeds.SUMMARY_FEEDS
    ])
    return events.read_event_archive(spark, run.output("events"))


def archive_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Records and files per arrival day of the store archive, once the small files of its batches are merged."""
    run = run_folder(spark, "archive_compaction")
    kept = DailyArchive(spark, run.output("archive"))
    stream = read_feed_stream(spark, root, feeds.STORES, max_files_per_trigger=1)
    await_all([kept.start(stream, run.checkpoint("archive"), available_now=True)])
    kept.compact()
    kept.remove_replaced()
    return kept.days()


def personal_record_erasure(spark: SparkSession, root: str) -> DataFrame:
    """The archive of clicks and tweets without the records of people who asked for their deletion."""
    run = run_folder(spark, "personal_record_erasure")
    kept = DailyArchive(spark, run.output("archive"))
    stream = read_feed_stream(spark, root, feeds.WEB_CLICKS).unionByName(read_feed_stream(spark, root, feeds.TWEETS))
    await_all([kept.start(stream, run.checkpoint("archive"), available_now=True)])
    kept.erase_deleted_people()
    kept.remove_replaced()
    return kept.read()


def store_feed_text_archive(spark: SparkSession, root: str) -> DataFrame:
    """The store topic archived as text lines, read back."""
    run = run_folder(spark, "store_feed_text_archive")
    path = run.output("archive")
    stream = read_feed_stream(spark, root, feeds.STORES)
    await_all([archive.start_text_archive(stream, path, run.checkpoint("archive"), available_now=True)])
    return archive.read_text_archive(spark, path)


def store_feed_parquet_archive(spark: SparkSession, root: str) -> DataFrame:
    """The store topic archived losslessly as Parquet, read back."""
    run = run_folder(spark, "store_feed_parquet_archive")
    path = run.output("archive")
    stream = read_feed_stream(spark, root, feeds.STORES)
    await_all([archive.start_parquet_archive(stream, path, run.checkpoint("archive"), available_now=True)])
    return archive.read_parquet_archive(spark, path)


def transform_and_save(spark: SparkSession, root: str) -> DataFrame:
    """The generic runner over all five topics: project each batch to record values and save it.

    Each batch is saved to its own folder, replaced if the batch is
    delivered again; the saved rows are returned with their batch id.
    """
    run = run_folder(spark, "transform_and_save")
    folder = run.output("saved")
    stream = None
    for f in feeds.ALL_FEEDS:
        s = read_feed_stream(spark, root, f)
        stream = s if stream is None else stream.unionByName(s)

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    query = runner.transform_and_save(stream, record_values, save, run.checkpoint("saved"), available_now=True)
    await_all([query])
    return spark.read.option("basePath", folder).parquet(folder)


# Reference SQL (DuckDB): the lossless archive holds the store topic's rows unchanged.
STORE_FEED_PARQUET_ARCHIVE_SQL = """
SELECT topic, kafka_partition, kafka_offset, kafka_ts, msg_value FROM store_feed
"""

# Reference SQL (DuckDB): each store value, NULL as empty, written as one line and read back split
# at LF, CR LF or a lone CR.
STORE_FEED_TEXT_ARCHIVE_SQL = """
SELECT unnest(array_pop_back(string_split_regex(COALESCE(msg_value, '') || chr(10), '\\r\\n|\\r|\\n'))) AS value
FROM store_feed
"""
