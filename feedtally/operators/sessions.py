"""Visits: a visitor's clicks with no long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_MS = 1_800_000


def visitor_sessions(clicks: DataFrame, gap_ms: int = GAP_MS, category: str = "firstPage") -> DataFrame:
    """One row per session of ``clicks`` (``visitor``, ``event_ms``, ``category``).

    A click that comes ``gap_ms`` or more after the visitor's one before it
    starts a session. Clicks without a visitor belong to none.

    Time is cut into blocks of ``gap_ms``. A visitor's clicks in one block are
    always of one session, so they are summed up first, wherever they are
    stored, and only the blocks are put in order. A visitor that makes a third
    of all clicks therefore costs one task no more rows than there are blocks.
    """
    block = F.floor(F.col("event_ms") / F.lit(gap_ms))
    blocks = clicks.where(F.col("visitor").isNotNull()).groupBy("visitor", block.alias("_block")).agg(
        F.min("event_ms").alias("start_ms"), F.max("event_ms").alias("end_ms"), F.count(F.lit(1)).alias("clicks"),
        F.count_if(F.col("category") == category).alias("landing_hits"),
    )
    in_order = Window.partitionBy("visitor").orderBy("_block")
    pause = F.col("start_ms") - F.lag("end_ms").over(in_order)
    joined = blocks.withColumn("_new", F.when(pause < gap_ms, 0).otherwise(1)).withColumn("_session", F.sum("_new").over(in_order))
    return joined.groupBy("visitor", "_session").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("clicks").alias("clicks"), F.sum("landing_hits").alias("landing_hits")
    ).drop("_session")
