"""Topic health: positions, gaps, duplicates, retries and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.operators.sequence import missing_runs
from feedtally.sources.feeds import POSITION

LAG_BUCKETS = (("ahead", None, 0), ("on_time", 0, 3_600_000), ("hours", 3_600_000, 86_400_000), ("days", 86_400_000, None))


def partition_ranges(rows: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct offsets, rows, arrival span, null values."""
    return rows.groupBy("topic", "kafka_partition").agg(
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        F.count_distinct("kafka_offset").alias("records"),
        F.count(F.lit(1)).alias("rows"),
        F.min("kafka_ts").alias("first_arrival"),
        F.max("kafka_ts").alias("last_arrival"),
        F.count_if(F.col("msg_value").isNull()).alias("null_values"),
    )


def drop_position_repeats(rows: DataFrame) -> DataFrame:
    """One row per topic position; rows repeated at one position are equal copies."""
    return rows.dropDuplicates(POSITION)


def offset_gaps(rows: DataFrame) -> DataFrame:
    """Runs of offsets missing between each partition's first and last captured offset."""
    runs = missing_runs(rows.select("topic", "kafka_partition", "kafka_offset"), ["topic", "kafka_partition"], "kafka_offset")
    return runs.select(
        "topic", "kafka_partition", "gap_start", "gap_end",
        (F.col("gap_end") - F.col("gap_start") + 1).alias("missing"),
    )


def repeated_values(rows: DataFrame) -> DataFrame:
    """Values a topic holds at two or more distinct positions, e.g. producer retries.

    Hashes held at more than one position are found first, over numbers alone;
    only the texts of those are shuffled and compared. Positions are reduced
    to one row each with map-side combining, so a value repeated very often is
    pre-aggregated before the shuffle on it.
    """
    hashed = rows.where(F.col("msg_value").isNotNull()).withColumn("_hash", F.xxhash64("topic", "msg_value"))
    spans = {c: F.max(c) != F.min(c) for c in ("kafka_partition", "kafka_offset")}
    repeated = hashed.groupBy("_hash").agg(*[s.alias(c) for c, s in spans.items()]).where("kafka_partition OR kafka_offset")
    pos = hashed.join(repeated, "_hash", "left_semi").groupBy("topic", "msg_value", "kafka_partition", "kafka_offset").agg(
        F.min("kafka_ts").alias("kafka_ts")
    )
    g = pos.groupBy("topic", "msg_value").agg(
        F.count(F.lit(1)).alias("positions"),
        F.min("kafka_ts").alias("first_arrival"),
        F.max("kafka_ts").alias("last_arrival"),
    )
    return g.where(F.col("positions") >= 2)


def lag_ms(arrival_ts: str = "kafka_ts", event_ms: str = "event_ms"):
    """Arrival time minus event time, in milliseconds (negative when ahead)."""
    return F.unix_millis(F.col(arrival_ts)) - F.col(event_ms)


def lag_bucket(lag):
    """Lateness class of a lag: ahead, on_time (< 1 h), hours (< 1 day) or days."""
    out = None
    for name, lo, hi in LAG_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (lag >= lo)
        if hi is not None:
            cond = cond & (lag < hi)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def late_records(valid: DataFrame) -> DataFrame:
    """Valid records per topic and lateness class, with the largest lag of each."""
    d = valid.select("topic", lag_ms().alias("lag"))
    return d.groupBy("topic", lag_bucket(F.col("lag")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("records"), F.max("lag").alias("max_lag_ms")
    )


def lag_quantiles(valid: DataFrame, quantiles=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000) -> DataFrame:
    """Approximate lag quantiles per topic, with the exact record count.

    ``percentile_approx`` keeps a bounded sketch per task and merges the
    sketches, so its memory does not grow with the data; ``accuracy`` 10000
    bounds the rank error by 1/10000 of the count.
    """
    d = valid.select("topic", lag_ms().alias("lag"))
    q = F.percentile_approx("lag", list(quantiles), accuracy)
    g = d.groupBy("topic").agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
    names = ["p50_ms", "p90_ms", "p99_ms", "p999_ms"]
    return g.select("topic", "records", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def latest_per_key(rows: DataFrame) -> DataFrame:
    """Per topic and message key, the latest record by arrival, as log compaction would keep it.

    Latest means greatest ``kafka_ts``, ties by partition then offset.  A
    NULL value (tombstone) as the latest record marks the key deleted.
    ``max_by`` is a partial aggregate, so a key with very many records is
    folded in every task before the shuffle.  Records without a key form
    the NULL key.
    """
    order = F.struct("kafka_ts", "kafka_partition", "kafka_offset")
    rec = F.struct("kafka_ts", "kafka_partition", "kafka_offset", "msg_value")
    g = rows.groupBy("topic", "msg_key").agg(F.max_by(rec, order).alias("_last"), F.count(F.lit(1)).alias("records"))
    return g.select(
        "topic", "msg_key",
        F.col("_last.msg_value").alias("msg_value"),
        F.col("_last.msg_value").isNull().alias("deleted"),
        F.col("_last.kafka_ts").alias("kafka_ts"),
        F.col("_last.kafka_partition").alias("kafka_partition"),
        F.col("_last.kafka_offset").alias("kafka_offset"),
        "records",
    )
