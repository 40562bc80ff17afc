"""Restarting stopped jobs from their progress log.

The log has a row for each batch and topic partition that a job has read. A
restart plans the next batches from it, stores what they give, and then adds
them to the log, in this order:

1. ``plans/restart=n``: the offset range of every new batch. From here on, the
   same batches have the same numbers and records, whatever happens.
2. The results: hourly deltas folded into the summary table, which names the
   last batch of each job that it holds; and ``archive/restart=n``.
3. ``log/restart=n``: the log rows, which end the restart.

A restart that was interrupted is taken up from its plan. It replaces its own
archive folder, and the table refuses batches that it has, so nothing counts twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtally.operators import commits as C
from feedtally.operators import hourly
from feedtally.sources import storage
from feedtally.sources.feeds import EU_SALES, STORES, TWEETS, US_SALES, WEB_CLICKS, Feed
from feedtally.sources.summary_table import SummaryTable
from feedtally.streaming.archive import ARCHIVE_COLUMNS
from feedtally.streaming.summary_jobs import PARSERS, fold_deltas

LOG_SCHEMA = (
    "commit_id long, query_name string, batch_id long, topic string, kafka_partition int, start_offset long, end_offset long, "
    "committed_at timestamp"
)
LOG_COLUMNS = [c.split()[0] for c in LOG_SCHEMA.split(", ")]
# The most offsets of one topic partition in a batch.
BATCH_OFFSETS = 1 << 20

# What each summary job's parsed feed is to the summary.
CONTRIBUTES = {US_SALES.job: "us", EU_SALES.job: "eu", WEB_CLICKS.job: "clicks", TWEETS.job: "tweets"}

ReadFeed = Callable[[Feed], DataFrame]


def next_batches(log: DataFrame, extents: DataFrame, most: int = BATCH_OFFSETS) -> DataFrame:
    """The batches that a restart reads: those that take each partition from its last commit to its end.

    ``extents`` has ``query_name``, ``topic``, ``kafka_partition``,
    ``first_offset`` and ``last_offset`` of what the topics hold. A partition
    without a commit starts at its first offset; one without a backlog has no
    rows. Batch ids go on from each job's last one.
    """
    last = log.groupBy("query_name").agg(F.max("batch_id").alias("_last"))
    resume = C.resume_offsets(log, extents).join(extents, ["query_name", "kafka_partition"]).join(last, "query_name", "left")
    waiting = resume.where(F.col("last_offset") >= F.col("resume_offset"))
    nth = F.explode(F.sequence(F.lit(0), F.floor((F.col("last_offset") - F.col("resume_offset")) / most).cast("int")))
    start = F.col("resume_offset") + F.col("_nth") * F.lit(most)
    return waiting.withColumn("_nth", nth).select(
        "query_name", (F.coalesce("_last", F.lit(-1)) + 1 + F.col("_nth")).alias("batch_id"), "topic", "kafka_partition",
        start.alias("start_offset"), F.least(start + most, F.col("last_offset") + 1).alias("end_offset"),
    )


def feed_extents(read: ReadFeed, jobs: Sequence[Feed]) -> DataFrame:
    """First and last offset of each partition that the ``jobs`` read."""
    ends = None
    for feed in jobs:
        found = C.tag_job(read(feed), feed).groupBy("query_name", "kafka_partition").agg(
            F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset")
        ).withColumn("topic", F.lit(feed.topic))
        ends = found if ends is None else ends.unionByName(found)
    return ends


def _batch_rows(read: ReadFeed, feed: Feed, plan: DataFrame) -> DataFrame:
    """The feed's rows behind its planned start offsets; what was committed before is not read further."""
    starts = plan.where(F.col("query_name") == feed.job).groupBy("query_name", "kafka_partition").agg(F.min("start_offset").alias("resume_offset"))
    return C.backlog(C.tag_job(read(feed), feed), starts)


def batch_deltas(read: ReadFeed, jobs: Sequence[Feed], plan: DataFrame) -> DataFrame:
    """Hourly totals of every planned batch of the summary ``jobs``, as ``job``, ``batch_id``, ``report_date`` and measures."""
    rows = None
    for feed in jobs:
        parsed = {CONTRIBUTES[feed.job]: PARSERS[feed.job](_batch_rows(read, feed, plan))}
        found = C.tag_job(hourly.summary_contributions(**parsed, keep=["kafka_partition", "kafka_offset"]), feed)
        rows = found if rows is None else rows.unionByName(found)
    batched = C.in_ranges(rows, plan.select(*C.RANGE))
    return hourly.by_hour(batched, hourly.sum_measures(), keys=["query_name", "batch_id"]).withColumnRenamed("query_name", "job")


@dataclass(frozen=True)
class Restart:
    """Jobs that are restarted with what they write below ``folder``.

    ``log`` is the progress log so far, and ``read`` gives a feed's records.
    """

    spark: SparkSession
    folder: str
    log: DataFrame
    read: ReadFeed
    table: SummaryTable

    def full_log(self) -> DataFrame:
        """The progress log with the rows of all finished restarts."""
        finished = self._finished()
        paths = [f"{self.folder}/log/{n}" for n in finished]
        new = self.spark.read.schema(LOG_SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], LOG_SCHEMA)
        return self.log.select(*LOG_COLUMNS).unionByName(new.select(*LOG_COLUMNS))

    def _finished(self) -> list[str]:
        return [n for n in storage.names(self.spark, f"{self.folder}/log") if storage.is_written(self.spark, f"{self.folder}/log/{n}")]

    def archived(self) -> DataFrame:
        """The store records that restarts have appended to the archive."""
        return self.spark.read.parquet(f"{self.folder}/archive").select(*ARCHIVE_COLUMNS)

    def catch_up(self, jobs: Sequence[Feed], most: int = BATCH_OFFSETS) -> None:
        """Brings ``jobs`` up to the last record of their feeds, each record in one batch, and logs the batches."""
        name = f"restart={len(self._finished())}"
        log, planned = self.full_log(), f"{self.folder}/plans/{name}"
        if not storage.is_written(self.spark, planned):
            next_batches(log, feed_extents(self.read, jobs), most).repartition(1).write.mode("overwrite").parquet(planned)
        plan = self.spark.read.parquet(planned)

        summary_jobs = [feed for feed in jobs if feed.job in PARSERS]
        if summary_jobs:
            deltas = f"{self.folder}/deltas/{name}"
            batch_deltas(self.read, summary_jobs, plan).write.mode("overwrite").parquet(deltas)
            fold_deltas(self.table, self.spark.read.parquet(deltas))
            storage.remove(self.spark, deltas)
        if STORES in jobs:
            stored = _batch_rows(self.read, STORES, plan)
            C.in_ranges(stored, plan.select(*C.RANGE)).select(*ARCHIVE_COLUMNS).write.mode("overwrite").parquet(f"{self.folder}/archive/{name}")

        # The new rows are as many as there are batches and partitions, and are numbered in one task.
        numbered = F.row_number().over(Window.orderBy("query_name", "batch_id", "kafka_partition"))
        first = self.spark.createDataFrame([(log.agg(F.max("commit_id")).first()[0] or 0,)], "_before long")
        new = plan.withColumn("_n", numbered).join(F.broadcast(first)).withColumns(
            {"commit_id": F.col("_before") + F.col("_n"), "committed_at": F.current_timestamp()}
        )
        new.select(*LOG_COLUMNS).write.mode("overwrite").parquet(f"{self.folder}/log/{name}")
