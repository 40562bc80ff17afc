"""The typed event archive: every valid record of the summary topics, parsed once.

Each job stores its events below ``job=<job>``, divided by event day and, within a
day, by batch. So a report on some days reads only those days, a record that is
late by months joins its own day, and a batch that is delivered again replaces
exactly what it wrote before.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedtally.functions.time import utc_wall_clock
from feedtally.operators.records import keep_rejected, keep_valid
from feedtally.sources.feeds import FEED_SCHEMA
from feedtally.streaming.runner import show_preview, transform_and_save
from feedtally.streaming.summary_jobs import PARSERS, QUARANTINED, BatchFolderSink, to_keep

# What events of some kinds have and others lack.
DETAILS = {
    "amount_usd": T.DecimalType(28, 10), "category": T.StringType(), "text": T.StringType(), "is_positive": T.BooleanType(),
}
EVENT_SCHEMA = T.StructType(
    [FEED_SCHEMA[c] for c in ("topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_key")]
    + [T.StructField("event_date", T.DateType()), T.StructField("event_ms", T.LongType())]
    + [T.StructField(name, kind) for name, kind in DETAILS.items()]
)


# What all parsed feeds have of an event.
COMMON = ["topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "event_ms"]


def typed_events(parsed: DataFrame) -> DataFrame:
    """The valid records of a parsed feed as events; details that their kind lacks are NULL."""
    own = [c for c in DETAILS if c in parsed.columns]
    valid = keep_valid(parsed, [*COMMON, *own])
    lacking = {name: F.lit(None).cast(kind) for name, kind in DETAILS.items() if name not in own}
    event_date = F.to_date(utc_wall_clock(F.col("event_ms")))
    return valid.withColumns({"event_date": event_date, **lacking}).select(*EVENT_SCHEMA.names)


def start_event_archive(
    stream: DataFrame, job: str, folder: str, quarantine: str, checkpoint: str, available_now: bool = False, preview=show_preview
) -> StreamingQuery:
    """Parses the feed that ``job`` reads into the archive in ``folder``; rejected records go to ``quarantine``, unchanged.

    Any number of jobs may write to one archive at once. Before they are
    written, events are brought together by day, in files of even size: busy
    days are cut up and quiet ones share a task. The parsed batch is kept between
    the two writes, with the raw values of the rejected records only.
    """
    rejected = BatchFolderSink(quarantine, job)

    def parse(batch: DataFrame) -> DataFrame:
        return to_keep(PARSERS[job](batch), [*COMMON, *DETAILS])

    def save(parsed: DataFrame, batch_id: int) -> None:
        rejected(keep_rejected(parsed, QUARANTINED).hint("rebalance"), batch_id)
        events = typed_events(parsed).hint("rebalance", "event_date").withColumn("batch_id", F.lit(batch_id).cast("long"))
        (
            events.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("event_date", "batch_id").parquet(f"{folder.rstrip('/')}/job={job}")
        )

    return transform_and_save(stream, parse, save, checkpoint, preview=preview, available_now=available_now, cache_output=True)


def read_event_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All archived events; filters on ``event_date`` leave out whole folders."""
    schema = T.StructType([*EVENT_SCHEMA.fields, T.StructField("job", T.StringType()), T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(schema).option("basePath", folder).parquet(folder).select(*EVENT_SCHEMA.names)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], EVENT_SCHEMA)
