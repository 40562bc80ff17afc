"""Reviewing the quarantine: records that can be read after all are added to the stored summary.

A version of the summary table also says up to which batch each job's rejected
records were reviewed, and in which folder those lie that stayed rejected. So a
recovered record enters the summary and leaves the quarantine in the same step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.operators.hourly import exec_summary
from feedtally.operators.merge import apply_deltas
from feedtally.operators.records import keep_rejected
from feedtally.operators.recovery import read_again
from feedtally.sources import storage
from feedtally.sources.feeds import EU_SALES, TWEETS, US_SALES, WEB_CLICKS
from feedtally.sources.summary_table import SummaryTable
from feedtally.streaming.summary_jobs import PARSERS, QUARANTINE_SCHEMA


def _waiting(reviewed: DataFrame, quarantine: DataFrame) -> DataFrame:
    # One row per job.
    later = quarantine.join(F.broadcast(reviewed.select("job", "reviewed_batch")), "job", "left").where(
        F.col("reviewed_batch").isNull() | (F.col("batch_id") > F.col("reviewed_batch"))
    ).select(*QUARANTINE_SCHEMA.names)
    folders = [r.rest for r in reviewed.select("rest").distinct().collect()]
    return later.unionByName(quarantine.sparkSession.read.schema(QUARANTINE_SCHEMA).parquet(*folders)) if folders else later


def still_rejected(table: SummaryTable, quarantine: DataFrame) -> DataFrame:
    """The quarantine now: what stayed rejected in the last review, and the records of later batches."""
    return _waiting(table.reviewed(), quarantine)


def recover_rejected(table: SummaryTable, quarantine: DataFrame) -> int:
    """Adds what can be recovered from the ``quarantine`` of the summary jobs to ``table``; returns its version.

    Recovered are records whose member names are only in another letter case.
    All others stay in quarantine unchanged. Reviewing again adds nothing, also
    if batches are delivered again in between.
    """
    spark, written = table.spark, []

    def reviewed_all(summary: DataFrame, folded: DataFrame, reviewed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        waiting = _waiting(reviewed, quarantine)
        rest, parsed = (f"{table.folder}/rejected/{uuid.uuid4().hex}" for _ in range(2))
        written.extend([parsed, rest])
        rows = None
        for job, parse in PARSERS.items():
            read = read_again(waiting.where(F.col("job") == job), job, parse).withColumn("job", F.lit(job))
            rows = read if rows is None else rows.unionByName(read, allowMissingColumns=True)
        # Parsed once and stored, as both the summary and the quarantine need the outcome.
        rows.write.parquet(parsed)
        rows = spark.read.schema(rows.schema).parquet(parsed)
        keep_rejected(rows, ["record"]).select("record.*").hint("rebalance").write.parquet(rest)
        last = quarantine.groupBy("job").agg(F.max("batch_id").alias("reviewed_batch"))
        both = reviewed.select("job", "reviewed_batch").unionByName(last).groupBy("job").agg(F.max("reviewed_batch").alias("reviewed_batch"))
        added = exec_summary(*[rows.where(F.col("job") == f.job) for f in (US_SALES, EU_SALES, WEB_CLICKS, TWEETS)])
        return apply_deltas(summary, added), folded, both.withColumn("rest", F.lit(rest))

    try:
        version = table.change_all(reviewed_all)
    except BaseException:
        for folder in written:
            storage.remove(spark, folder)
        raise
    # Parsed records, and drafts that a rival writer made obsolete.
    for folder in written[:-1]:
        storage.remove(spark, folder)
    return version
