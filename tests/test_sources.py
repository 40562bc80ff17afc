"""Source adapters: Kafka columns to capture columns, single-file and folder captures."""

from __future__ import annotations

import datetime

from pyspark.sql import types as T

from feedtally.operators import records
from feedtally.sources import feeds
from feedtally.sources.feeds import FEED_SCHEMA, from_kafka_columns, kafka_options

KAFKA_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)


def test_kafka_columns_become_capture_columns(spark):
    t = datetime.datetime(2024, 3, 1, 12, 0, 0)
    # Made-up Kafka records: a sale, a tombstone and a value with an invalid UTF-8 byte.
    rows = [
        (b"GS-0001", b'{"payload":{"SALES_DATE":1709294400000,"ORDER_VALUE":5}}', feeds.US_SALES.topic, 0, 7, t),
        (None, None, feeds.US_SALES.topic, 0, 8, t),
        (b"GS-0002", b'{"payload":{"SALES_DATE":1709294400000,"ORDER_VALUE":"\xff"}}', feeds.US_SALES.topic, 1, 3, t),
    ]
    df = from_kafka_columns(spark.createDataFrame(rows, KAFKA_SCHEMA))
    assert df.schema.fieldNames() == FEED_SCHEMA.fieldNames()
    got = {(r.kafka_partition, r.kafka_offset): r for r in df.collect()}
    assert got[(0, 7)].msg_key == "GS-0001"
    assert got[(0, 8)].msg_value is None
    assert "�" in got[(1, 3)].msg_value
    parsed = records.parse_us_sales(df)
    reasons = {(r.kafka_partition, r.kafka_offset): r.reject_reason for r in parsed.collect()}
    assert reasons == {(0, 7): None, (0, 8): "null_value", (1, 3): "bad_ORDER_VALUE"}


def test_kafka_options():
    opts = kafka_options("broker:9092", feeds.TWEETS.topic, max_offsets_per_trigger=1000, min_partitions=64)
    assert opts["subscribe"] == feeds.TWEETS.topic
    assert opts["startingOffsets"] == "earliest"
    assert opts["maxOffsetsPerTrigger"] == "1000"
    assert opts["minPartitions"] == "64"


def test_folder_and_single_file_captures_stream_alike(spark, small_dir, tmp_path):
    from feedtally.sources.feeds import read_feed, read_feed_stream

    rows = read_feed(spark, small_dir, feeds.STORES)
    rows.repartition(3).write.parquet(f"{tmp_path}/{feeds.STORES.table}.parquet")
    counts = []
    for root in (small_dir, str(tmp_path)):
        stream = read_feed_stream(spark, root, feeds.STORES)
        name = f"capture_{len(counts)}"
        q = stream.writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
        q.awaitTermination()
        counts.append(spark.table(name).count())
    assert counts == [rows.count(), rows.count()]
