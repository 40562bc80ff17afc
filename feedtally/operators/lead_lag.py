"""Which measures of the hourly summary run ahead of others."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.functions.time import MS_PER_HOUR, label_to_ms
from feedtally.sources.summary import MEASURES

WEEK_MS = 168 * MS_PER_HOUR


def lead_lag(summary: DataFrame, max_lag: int = 72) -> DataFrame:
    """The correlation of one measure's weekly change with another's ``lag_hours`` later.

    A change is the difference from the same hour a week before, which takes
    out the rhythm of day and week; it exists where both hours have a row.
    Returns ``leader``, ``follower``, ``lag_hours``, ``hours`` (pairs of
    changes) and ``correlation``, null if either side never varies.
    """
    hours = summary.select(label_to_ms(F.col("report_date")).alias("ms"), *MEASURES)
    before = hours.select((F.col("ms") + WEEK_MS).alias("ms"), *[F.col(m).alias(f"before_{m}") for m in MEASURES])
    changes = hours.join(before, "ms").select("ms", *[(F.col(m) - F.col(f"before_{m}")).cast("double").alias(m) for m in MEASURES])

    lags = F.sequence(F.lit(0), F.lit(max_lag))
    leading = changes.select(F.explode(lags).alias("lag_hours"), "ms", F.struct(*MEASURES).alias("a"))
    following = changes.select("ms", F.struct(*MEASURES).alias("b"))
    pairs = leading.withColumn("ms", F.col("ms") + F.col("lag_hours") * MS_PER_HOUR).join(following, "ms")

    varies = lambda c: F.min(c) != F.max(c)
    directed = list(permutations(MEASURES, 2))
    found = pairs.groupBy("lag_hours").agg(F.count(F.lit(1)).alias("hours"), *[
        F.when(varies(f"a.{x}") & varies(f"b.{y}"), F.round(F.corr(f"a.{x}", f"b.{y}"), 6)).alias(f"{x}>{y}") for x, y in directed
    ])
    rows = [F.struct(F.lit(x).alias("leader"), F.lit(y).alias("follower"), F.col(f"`{x}>{y}`").alias("correlation")) for x, y in directed]
    return found.select(F.inline(F.array(*rows)), "lag_hours", "hours").select("leader", "follower", "lag_hours", "hours", "correlation")
