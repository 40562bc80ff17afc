"""Raw archives of a topic, appended batch by batch.

Both archives use Spark's file sink, which records each committed batch in
the folder's ``_spark_metadata`` log: a batch replayed after a failure is
not archived twice, and readers of the folder see committed files only.
Later batches add files and never replace earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedtally.functions.time import utc_wall_clock

ARCHIVE_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_value"]


def _start(writer, available_now: bool, processing_time: str, path: str) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start(path)


def start_text_archive(
    stream: DataFrame, path: str, checkpoint: str, available_now: bool = False, processing_time: str = "3 seconds"
) -> StreamingQuery:
    """Appends every record value, unparsed, as a line of text; NULL writes an empty line.

    Text is not lossless: a value holding line breaks reads back as several
    lines.  Use :func:`start_parquet_archive` where that matters.
    """
    writer = (
        stream.select(F.col("msg_value").alias("value"))
        .writeStream.format("text")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, available_now, processing_time, path)


def start_parquet_archive(
    stream: DataFrame, path: str, checkpoint: str, available_now: bool = False, processing_time: str = "3 seconds"
) -> StreamingQuery:
    """Appends every record losslessly with its position and arrival time.

    Files are partitioned by UTC arrival date, so reads of a time range
    prune whole folders.
    """
    arrival_date = F.to_date(utc_wall_clock(F.unix_millis(F.col("kafka_ts"))))
    out = stream.select(*ARCHIVE_COLUMNS, arrival_date.alias("arrival_date"))
    writer = (
        out.writeStream.format("parquet")
        .partitionBy("arrival_date")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, available_now, processing_time, path)


def read_text_archive(spark: SparkSession, path: str) -> DataFrame:
    """The text archive as lines, split at LF, CR LF or a lone CR."""
    return spark.read.text(path)


def read_parquet_archive(spark: SparkSession, path: str) -> DataFrame:
    """The columnar archive with its record columns."""
    return spark.read.parquet(path).select(*ARCHIVE_COLUMNS)
