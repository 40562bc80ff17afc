"""The streaming jobs' progress log: committed batches and their records.

``batch_commits`` has one row per committed micro-batch and topic partition,
with the offset range ``[start_offset, end_offset)`` it read.  A replayed
commit repeats a row under a new ``commit_id``; it must not count twice.

Finding the records of each batch is a range join of feed rows to offset
ranges.  It runs as an equi-join on ``(job, partition, offset block)``: each
range is listed once per block it touches, each record carries its offset's
block, and the exact range test runs on the few candidates of a block.  No
partition's rows meet in one task, however hot the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtally.sources.feeds import Feed

RANGE = ["query_name", "batch_id", "kafka_partition", "start_offset", "end_offset"]

# Offsets per block of the range join.  Larger blocks list each range fewer
# times; smaller ones give each record fewer candidate ranges.
OFFSET_BLOCK = 1 << 8


def committed_ranges(commits: DataFrame, jobs: Sequence[str] | None = None) -> DataFrame:
    """Distinct committed ranges ``(query_name, batch_id, kafka_partition, start, end)``.

    Replayed commit rows collapse into their first commit.
    """
    c = commits if jobs is None else commits.where(F.col("query_name").isin(list(jobs)))
    return c.select(*RANGE).distinct()


def in_ranges(rows: DataFrame, ranges: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Rows joined to every range of their job and partition holding their offset.

    ``rows`` need ``query_name``, ``kafka_partition`` and ``kafka_offset``;
    ``ranges`` need ``query_name``, ``kafka_partition``, ``start_offset`` and
    ``end_offset``.  Empty ranges hold nothing.
    """
    blocks = F.sequence(
        F.floor(F.col("start_offset") / block), F.floor((F.col("end_offset") - 1) / block)
    )
    r = ranges.where(F.col("end_offset") > F.col("start_offset")).withColumn("_blk", F.explode(blocks))
    f = rows.withColumn("_blk", F.floor(F.col("kafka_offset") / block))
    j = f.join(r, on=["query_name", "kafka_partition", "_blk"], how="inner")
    return j.where((F.col("kafka_offset") >= F.col("start_offset")) & (F.col("kafka_offset") < F.col("end_offset"))).drop("_blk")


def tag_job(rows: DataFrame, feed: Feed) -> DataFrame:
    """Adds the ``query_name`` of the job that reads ``feed``."""
    return rows.withColumn("query_name", F.lit(feed.job))


def first_commits(commits: DataFrame) -> DataFrame:
    """Per (query_name, batch_id, kafka_partition): first commit time and commit count."""
    return commits.groupBy("query_name", "batch_id", "kafka_partition").agg(
        F.min("committed_at").alias("committed_at"), F.count(F.lit(1)).alias("commit_count")
    )


def batch_commit_times(commits: DataFrame) -> DataFrame:
    """Per (query_name, batch_id): the least commit time over its rows."""
    return commits.groupBy("query_name", "batch_id").agg(F.min("committed_at").alias("committed_at"))


def replays(commits: DataFrame) -> DataFrame:
    """Commit rows that repeat an earlier commit of the same batch, partition and range.

    The first commit is the least ``committed_at``, ties by least
    ``commit_id``.  Each replay is returned with the first commit's id and its
    delay after it.
    """
    first = commits.groupBy(*RANGE).agg(
        F.min(F.struct("committed_at", "commit_id")).alias("_first")
    )
    j = commits.join(first, on=RANGE, how="inner")
    is_first = (F.col("committed_at") == F.col("_first.committed_at")) & (F.col("commit_id") == F.col("_first.commit_id"))
    delay = F.unix_millis(F.col("committed_at")) - F.unix_millis(F.col("_first.committed_at"))
    return j.where(~is_first).select(
        "commit_id", "committed_at", "query_name", "batch_id", "kafka_partition",
        F.col("_first.commit_id").alias("first_commit_id"), delay.alias("delay_ms"),
    )


def tiling(commits: DataFrame, first_offsets: DataFrame) -> DataFrame:
    """Checks that each job's batches tile a partition's offsets without gaps or overlaps.

    ``first_offsets`` has ``(query_name, kafka_partition, first_offset)``: the
    smallest captured offset of the job's feed partition.
    """
    from feedtally.operators.sequence import with_next

    d = commits.select("query_name", "kafka_partition", "batch_id", "start_offset", "end_offset").distinct()
    nxt = with_next(d, ["query_name", "kafka_partition"], "batch_id", ["start_offset", "end_offset"], block=1 << 12)
    per_batch = d.groupBy("query_name", "kafka_partition", "batch_id").agg(F.count(F.lit(1)).alias("_pairs"))
    conflicts = per_batch.groupBy("query_name", "kafka_partition").agg(
        F.count(F.lit(1)).alias("batches"), F.count_if(F.col("_pairs") > 1).alias("conflicts")
    )
    steps = nxt.groupBy("query_name", "kafka_partition").agg(
        F.count_if(F.col("next_start_offset") > F.col("end_offset")).alias("gaps"),
        F.count_if(F.col("next_start_offset") < F.col("end_offset")).alias("overlaps"),
        F.max("end_offset").alias("committed_end"),
        F.min(F.struct("batch_id", "start_offset")).alias("_least"),
    )
    j = steps.join(conflicts, ["query_name", "kafka_partition"]).join(
        first_offsets, ["query_name", "kafka_partition"], "left"
    )
    starts = F.coalesce(F.col("_least.start_offset") == F.col("first_offset"), F.lit(False))
    return j.select(
        "query_name", "kafka_partition", "batches", "conflicts", "gaps", "overlaps",
        starts.alias("starts_at_first"), "committed_end",
    )


def resume_offsets(commits: DataFrame, first_offsets: DataFrame) -> DataFrame:
    """Where a restart resumes each job's feed partition.

    The largest committed ``end_offset``, or the partition's smallest
    captured offset when the job never committed it.  ``first_offsets`` has
    ``(query_name, kafka_partition, first_offset)`` for every feed partition.
    """
    ends = commits.groupBy("query_name", "kafka_partition").agg(F.max("end_offset").alias("_end"))
    j = first_offsets.join(ends, ["query_name", "kafka_partition"], "left")
    return j.select(
        "query_name", "kafka_partition", F.coalesce(F.col("_end"), F.col("first_offset")).alias("resume_offset")
    )


def first_captured_offsets(rows: DataFrame) -> DataFrame:
    """``(query_name, kafka_partition, first_offset)`` of job-tagged feed rows."""
    return rows.groupBy("query_name", "kafka_partition").agg(F.min("kafka_offset").alias("first_offset"))


def backlog(rows: DataFrame, resume: DataFrame) -> DataFrame:
    """Job-tagged feed rows at or after their partition's resume offset.

    ``resume`` has one row per job and feed partition, so it is bounded by
    the topics' partition counts, not by data volume, and is broadcast.
    """
    j = rows.join(F.broadcast(resume), ["query_name", "kafka_partition"], "inner")
    return j.where(F.col("kafka_offset") >= F.col("resume_offset"))


def preview(rows: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` distinct positions of each batch, by partition then offset, numbered by ``position``.

    ``dense_rank() <= n`` lets Spark keep a partial top ``n`` per batch in
    every task before the shuffle, so a large batch never meets in one task.
    Rows repeated at one position are equal; one copy is kept.
    """
    w = Window.partitionBy("query_name", "batch_id").orderBy("kafka_partition", "kafka_offset")
    top = rows.withColumn("position", F.dense_rank().over(w)).where(F.col("position") <= n)
    return top.dropDuplicates(["query_name", "batch_id", "kafka_partition", "kafka_offset"]).select(
        "query_name", "batch_id", F.col("position").cast("int").alias("position"),
        "kafka_partition", "kafka_offset",
    )
