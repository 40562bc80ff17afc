"""Queries over the streaming jobs' progress log and the records it commits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.functions.time import MS_PER_DAY, MS_PER_HOUR, hour_label, hour_start
from feedtally.operators import commits as C
from feedtally.operators import hourly
from feedtally.plans import parsed
from feedtally.sources import feeds, storage
from feedtally.sources.feeds import read_feed, read_table
from feedtally.sources.summary import MEASURES, read_summary
from feedtally.sources.summary_table import SummaryTable
from feedtally.streaming.restart import Restart
from feedtally.streaming.summary_jobs import fold_deltas
from feedtally.streaming.workspace import run_folder

COMMITS_TABLE = "batch_commits"


def read_commits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, COMMITS_TABLE)


def _job_rows(spark: SparkSession, root: str, feed_list=feeds.ALL_FEEDS, cols=None) -> DataFrame:
    cols = cols or ["kafka_partition", "kafka_offset", "kafka_ts", "msg_value"]
    out = None
    for f in feed_list:
        r = C.tag_job(read_feed(spark, root, f).select(*cols), f)
        out = r if out is None else out.unionByName(r)
    return out


def _contributions_by_job(spark: SparkSession, root: str, jobs=None) -> DataFrame:
    """Summary contributions of the four summary feeds, tagged with their job and position."""
    keep = ["kafka_partition", "kafka_offset"]
    p = parsed.all_parsed(spark, root)
    parts = []
    for f in feeds.SUMMARY_FEEDS:
        if jobs is not None and f.job not in jobs:
            continue
        args = {"us_sales": "us", "eu_sales": "eu", "web_clicks": "clicks", "tweets": "tweets"}[f.job]
        c = hourly.summary_contributions(**{args: p[f.job]}, keep=keep)
        parts.append(c.withColumn("query_name", F.lit(f.job)))
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out


def _committed_contributions(spark: SparkSession, root: str, jobs=None) -> DataFrame:
    summary_jobs = [f.job for f in feeds.SUMMARY_FEEDS if jobs is None or f.job in jobs]
    ranges = C.committed_ranges(read_commits(spark, root), summary_jobs)
    return C.in_ranges(_contributions_by_job(spark, root, summary_jobs), ranges)


def per_batch_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Hourly totals of each committed micro-batch alone, for the four summary jobs."""
    c = _committed_contributions(spark, root)
    g = c.groupBy("query_name", "batch_id", hour_start(F.col("event_ms")).alias("_hour")).agg(*hourly.sum_measures())
    return g.select("query_name", "batch_id", hour_label(F.col("_hour")).alias("report_date"), *MEASURES)


def committed_summary_exactly_once(spark: SparkSession, root: str) -> DataFrame:
    """Hourly totals from committed micro-batches only, each batch applied once."""
    c = _committed_contributions(spark, root)
    return hourly.by_hour(c, hourly.sum_measures()).select("report_date", *MEASURES)


def late_hour_updates(spark: SparkSession, root: str) -> DataFrame:
    """Per committed batch: hours it changed, and those that had ended over a day before its commit."""
    c = _committed_contributions(spark, root)
    touched = c.select("query_name", "batch_id", hour_start(F.col("event_ms")).alias("hour_ms")).distinct()
    times = C.batch_commit_times(read_commits(spark, root))
    j = touched.join(times, ["query_name", "batch_id"], "inner")
    stale = F.unix_millis(F.col("committed_at")) - (F.col("hour_ms") + MS_PER_HOUR) > MS_PER_DAY
    return j.groupBy("query_name", "batch_id").agg(
        F.count(F.lit(1)).alias("hours_touched"), F.count_if(stale).alias("stale_hours")
    )


def running_totals_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """After each committed tweets batch, running totals of every hour that batch touched."""
    from pyspark.sql import Window

    c = _committed_contributions(spark, root, jobs=[feeds.TWEETS.job])
    per = c.groupBy("batch_id", hour_start(F.col("event_ms")).alias("_hour")).agg(
        F.sum("tweets").alias("_t"), F.sum("tweets_positive").alias("_p")
    )
    w = Window.partitionBy("_hour").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.select(
        "batch_id", hour_label(F.col("_hour")).alias("report_date"),
        F.sum("_t").over(w).cast("bigint").alias("tweets"), F.sum("_p").over(w).cast("bigint").alias("tweets_positive"),
    )


def batch_commit_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per committed batch and partition: delay from its newest record's arrival to its first commit."""
    commits = read_commits(spark, root)
    ranges = C.committed_ranges(commits)
    rows = C.in_ranges(_job_rows(spark, root, cols=["kafka_partition", "kafka_offset", "kafka_ts"]), ranges)
    per = rows.groupBy("query_name", "batch_id", "kafka_partition").agg(
        F.count(F.lit(1)).alias("record_rows"), F.max("kafka_ts").alias("newest_arrival")
    )
    firsts = C.first_commits(commits)
    j = firsts.join(per, ["query_name", "batch_id", "kafka_partition"], "left")
    latency = F.unix_millis(F.col("committed_at")) - F.unix_millis(F.col("newest_arrival"))
    return j.select(
        "query_name", "batch_id", "kafka_partition", "committed_at",
        F.coalesce(F.col("record_rows"), F.lit(0)).cast("bigint").alias("record_rows"),
        "newest_arrival", latency.alias("latency_ms"), "commit_count",
    )


def batch_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first ten raw values of every committed micro-batch, malformed ones included."""
    ranges = C.committed_ranges(read_commits(spark, root))
    first = C.preview(C.in_ranges(_job_rows(spark, root, cols=["kafka_partition", "kafka_offset"]), ranges), 10)
    # Only now are texts read, for ten records a batch; copies of a record are equal.
    values = _job_rows(spark, root, cols=["kafka_partition", "kafka_offset", "msg_value"])
    position = ["query_name", "kafka_partition", "kafka_offset"]
    shown = values.join(first, position).dropDuplicates([*position, "batch_id"])
    return shown.select("query_name", "batch_id", "position", "kafka_partition", "kafka_offset", "msg_value")


def commit_replays(spark: SparkSession, root: str) -> DataFrame:
    """Progress-log rows that commit a batch again."""
    return C.replays(read_commits(spark, root))


def _first_offsets(spark: SparkSession, root: str) -> DataFrame:
    return C.first_captured_offsets(_job_rows(spark, root, cols=["kafka_partition", "kafka_offset"]))


def commit_tiling_check(spark: SparkSession, root: str) -> DataFrame:
    """Per job and partition: whether committed batches tile the offsets from the first captured one."""
    return C.tiling(read_commits(spark, root), _first_offsets(spark, root))


def uncommitted_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per job and feed partition: the resume offset and the captured records beyond it."""
    rows = _job_rows(spark, root, cols=["kafka_partition", "kafka_offset", "kafka_ts"])
    resume = C.resume_offsets(read_commits(spark, root), C.first_captured_offsets(rows))
    waiting = C.backlog(rows, resume).groupBy("query_name", "kafka_partition").agg(
        F.count(F.lit(1)).alias("backlog_rows"), F.min("kafka_ts").alias("oldest_backlog_arrival")
    )
    j = resume.join(waiting, ["query_name", "kafka_partition"], "left")
    return j.select(
        "query_name", "kafka_partition", "resume_offset",
        F.coalesce(F.col("backlog_rows"), F.lit(0)).cast("bigint").alias("backlog_rows"), "oldest_backlog_arrival",
    )


def restarted(spark: SparkSession, root: str, name: str, jobs: Sequence[feeds.Feed]) -> Restart:
    """``jobs`` restarted over the captured feeds, with the stored summary as their table."""
    run = run_folder(spark, name)
    table = SummaryTable(spark, run.output("summary"))
    table.replace(lambda _: read_summary(spark, root))
    restart = Restart(spark, run.path, read_commits(spark, root), lambda feed: read_feed(spark, root, feed), table)
    restart.catch_up(jobs)
    return restart


def restart_progress_log(spark: SparkSession, root: str) -> DataFrame:
    """The progress log after all five jobs have been restarted and have caught up."""
    return restarted(spark, root, "restart_progress_log", feeds.ALL_FEEDS).full_log()


def summary_restart_resume(spark: SparkSession, root: str) -> DataFrame:
    """The stored summary after the four summary jobs have been restarted and have added what was waiting."""
    return restarted(spark, root, "summary_restart_resume", feeds.SUMMARY_FEEDS).table.read()


def store_archive_restart_resume(spark: SparkSession, root: str) -> DataFrame:
    """The store records that the restarted archive job has appended: those after each partition's last commit."""
    return restarted(spark, root, "store_archive_restart_resume", [feeds.STORES]).archived()


def summary_delta_fold(spark: SparkSession, root: str) -> DataFrame:
    """The stored summary after the deltas of all committed batches were folded into it and removed."""
    run = run_folder(spark, "summary_delta_fold")
    table = SummaryTable(spark, run.output("summary"))
    table.replace(lambda _: read_summary(spark, root))
    deltas = run.output("deltas")
    per_batch_deltas(spark, root).withColumnRenamed("query_name", "job").write.parquet(deltas)
    fold_deltas(table, spark.read.parquet(deltas))
    storage.remove(spark, deltas)
    return table.read()


# Reference SQL (DuckDB, over the tables as views named after them) stating
# what the progress-log queries that need no record parsing return.

# Every captured row tagged with the job that reads its feed.
JOB_ROWS_SQL = """
SELECT 'us_sales' AS query_name, kafka_partition, kafka_offset, kafka_ts, msg_value FROM garment_sales_feed
UNION ALL SELECT 'eu_sales', kafka_partition, kafka_offset, kafka_ts, msg_value FROM book_sales_feed
UNION ALL SELECT 'web_clicks', kafka_partition, kafka_offset, kafka_ts, msg_value FROM webclick_feed
UNION ALL SELECT 'tweets', kafka_partition, kafka_offset, kafka_ts, msg_value FROM tweet_feed
UNION ALL SELECT 'store_archive', kafka_partition, kafka_offset, kafka_ts, msg_value FROM store_feed
"""

COMMIT_REPLAYS_SQL = """
WITH c AS (
  SELECT *,
         ROW_NUMBER() OVER w AS rn,
         FIRST_VALUE(commit_id) OVER w AS first_commit_id,
         FIRST_VALUE(committed_at) OVER w AS first_at
  FROM batch_commits
  WINDOW w AS (PARTITION BY query_name, batch_id, kafka_partition, start_offset, end_offset
               ORDER BY committed_at, commit_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT commit_id, committed_at, query_name, batch_id, kafka_partition, first_commit_id,
       epoch_ms(committed_at) - epoch_ms(first_at) AS delay_ms
FROM c WHERE rn > 1
"""

BATCH_COMMIT_LATENCY_SQL = f"""
WITH f AS ({JOB_ROWS_SQL}),
b AS (SELECT query_name, batch_id, kafka_partition, MIN(committed_at) AS committed_at, COUNT(*) AS commit_count
      FROM batch_commits GROUP BY 1, 2, 3),
r AS (SELECT DISTINCT query_name, batch_id, kafka_partition, start_offset, end_offset FROM batch_commits),
m AS (SELECT r.query_name, r.batch_id, r.kafka_partition, COUNT(*) AS record_rows, MAX(f.kafka_ts) AS newest
      FROM r JOIN f ON f.query_name = r.query_name AND f.kafka_partition = r.kafka_partition
                   AND f.kafka_offset >= r.start_offset AND f.kafka_offset < r.end_offset
      GROUP BY 1, 2, 3)
SELECT b.query_name, b.batch_id, b.kafka_partition, b.committed_at, COALESCE(m.record_rows, 0) AS record_rows,
       m.newest AS newest_arrival, epoch_ms(b.committed_at) - epoch_ms(m.newest) AS latency_ms, b.commit_count
FROM b LEFT JOIN m USING (query_name, batch_id, kafka_partition)
"""

BATCH_PREVIEW_SQL = f"""
WITH f AS ({JOB_ROWS_SQL}),
r AS (SELECT DISTINCT query_name, batch_id, kafka_partition, start_offset, end_offset FROM batch_commits),
j AS (SELECT DISTINCT r.query_name, r.batch_id, f.kafka_partition, f.kafka_offset, f.msg_value
      FROM r JOIN f ON f.query_name = r.query_name AND f.kafka_partition = r.kafka_partition
                   AND f.kafka_offset >= r.start_offset AND f.kafka_offset < r.end_offset),
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY query_name, batch_id ORDER BY kafka_partition, kafka_offset) AS position
      FROM j)
SELECT query_name, batch_id, CAST(position AS INTEGER) AS position, kafka_partition, kafka_offset, msg_value
FROM k WHERE position <= 10
"""

_RESUME_SQL = f"""
f AS ({JOB_ROWS_SQL}),
firsts AS (SELECT query_name, kafka_partition, MIN(kafka_offset) AS first_offset FROM f GROUP BY 1, 2),
ends AS (SELECT query_name, kafka_partition, MAX(end_offset) AS end_offset FROM batch_commits GROUP BY 1, 2),
res AS (SELECT firsts.query_name, firsts.kafka_partition, COALESCE(ends.end_offset, first_offset) AS resume_offset
        FROM firsts LEFT JOIN ends USING (query_name, kafka_partition))
"""

UNCOMMITTED_BACKLOG_SQL = f"""
WITH {_RESUME_SQL},
w AS (SELECT res.query_name, res.kafka_partition, COUNT(*) AS backlog_rows, MIN(f.kafka_ts) AS oldest
      FROM res JOIN f ON f.query_name = res.query_name AND f.kafka_partition = res.kafka_partition
                     AND f.kafka_offset >= res.resume_offset
      GROUP BY 1, 2)
SELECT res.query_name, res.kafka_partition, res.resume_offset, COALESCE(w.backlog_rows, 0) AS backlog_rows,
       w.oldest AS oldest_backlog_arrival
FROM res LEFT JOIN w USING (query_name, kafka_partition)
"""

STORE_ARCHIVE_RESTART_RESUME_SQL = f"""
WITH {_RESUME_SQL}
SELECT s.topic, s.kafka_partition, s.kafka_offset, s.kafka_ts, s.msg_value
FROM store_feed s JOIN res ON res.query_name = 'store_archive' AND res.kafka_partition = s.kafka_partition
WHERE s.kafka_offset >= res.resume_offset
"""

COMMIT_TILING_CHECK_SQL = f"""
WITH f AS ({JOB_ROWS_SQL}),
d AS (SELECT DISTINCT query_name, kafka_partition, batch_id, start_offset, end_offset FROM batch_commits),
n AS (SELECT *, LEAD(start_offset) OVER (PARTITION BY query_name, kafka_partition
                                         ORDER BY batch_id, start_offset, end_offset) AS next_start
      FROM d),
per_batch AS (SELECT query_name, kafka_partition, batch_id, COUNT(*) AS pairs FROM d GROUP BY 1, 2, 3),
conf AS (SELECT query_name, kafka_partition, COUNT(*) AS batches, COUNT(*) FILTER (WHERE pairs > 1) AS conflicts
         FROM per_batch GROUP BY 1, 2),
steps AS (SELECT query_name, kafka_partition,
                 COUNT(*) FILTER (WHERE next_start > end_offset) AS gaps,
                 COUNT(*) FILTER (WHERE next_start < end_offset) AS "overlaps",
                 MAX(end_offset) AS committed_end,
                 FIRST(start_offset ORDER BY batch_id, start_offset) AS least_start
          FROM n GROUP BY 1, 2),
firsts AS (SELECT query_name, kafka_partition, MIN(kafka_offset) AS first_offset FROM f GROUP BY 1, 2)
SELECT steps.query_name, steps.kafka_partition, batches, conflicts, gaps, "overlaps",
       COALESCE(least_start = first_offset, false) AS starts_at_first, committed_end
FROM steps JOIN conf USING (query_name, kafka_partition) LEFT JOIN firsts USING (query_name, kafka_partition)
"""
