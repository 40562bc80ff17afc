"""Running hourly totals kept in streaming query state.

The four parsed feeds are unioned into one stream of contributions and
aggregated per event hour with no watermark: a record of any age updates its
own hour and no hour is ever closed, as the summary requires.  The state
holds one row per hour, so it grows with time (about 8,760 rows a year), not
with data volume.

In ``update`` mode each trigger emits the new running totals of the hours it
touched - totals, never deltas, so they must not be fed to an additive sink.
:class:`LatestTotalsSink` keeps every trigger's output in its own folder and
:func:`read_latest_totals` takes, per hour, the row of the latest trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedtally.operators import hourly
from feedtally.sources.summary import MEASURES, SUMMARY_SCHEMA


def running_totals(
    us: DataFrame | None = None,
    eu: DataFrame | None = None,
    clicks: DataFrame | None = None,
    tweets: DataFrame | None = None,
    tz: str = "UTC",
) -> DataFrame:
    """Streaming hourly summary over parsed feed streams, with no lateness limit."""
    return hourly.exec_summary(us, eu, clicks, tweets, tz=tz)


class LatestTotalsSink:
    """Saves a trigger's updated totals to ``<folder>/batch_id=<id>``, replacing that folder only."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def __call__(self, totals: DataFrame, batch_id: int) -> None:
        totals.repartition(1).write.mode("overwrite").parquet(f"{self.folder}/batch_id={batch_id}")


def start_running_totals(
    totals: DataFrame, folder: str, checkpoint: str, available_now: bool = False, processing_time: str = "3 seconds"
) -> StreamingQuery:
    """Starts the stateful query in ``update`` mode, saving each trigger's output."""
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(LatestTotalsSink(folder))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_latest_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour, the totals of the latest trigger that updated it."""
    schema = T.StructType([*SUMMARY_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
    rows = spark.read.schema(schema).option("basePath", folder).parquet(folder)
    latest = rows.groupBy("report_date").agg(F.max_by(F.struct(*MEASURES), F.col("batch_id")).alias("_t"))
    return latest.select("report_date", *[F.col(f"_t.{m}").alias(m) for m in MEASURES])
