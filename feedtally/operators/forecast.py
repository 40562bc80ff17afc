"""The coming week of the hourly summary, from its rhythm of days and weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtally.functions.time import MS_PER_HOUR, hour_label, label_to_ms
from feedtally.sources.summary import COUNT_MEASURES, MEASURES

DAY, WEEK = 24, 168


def week_forecast(summary: DataFrame, start_ms: int, weeks: int = 4) -> DataFrame:
    """Expected measures of the 168 hours from ``start_ms`` on, learned from the ``weeks`` before.

    An hour is expected to differ from the overall mean as its hour of the day
    does, and as its day of the week does. That takes 31 means instead of the 168
    that each hour of the week would need, so quiet topics are not forecast from
    noise. Hours without a row count as 0, and counts are never expected below 0.
    """
    ms = label_to_ms(F.col("report_date"))
    known = summary.where((ms >= start_ms - weeks * WEEK * MS_PER_HOUR) & (ms < start_ms))
    in_week = F.pmod(F.floor((ms - start_ms) / MS_PER_HOUR), F.lit(WEEK)).alias("hour")
    sums = known.groupBy(in_week).agg(*[F.sum(m).cast("double").alias(m) for m in MEASURES])
    # One row for each hour of a week, whatever the history holds.
    week = summary.sparkSession.range(WEEK).withColumnRenamed("id", "hour").join(sums, "hour", "left").fillna(0.0, MEASURES)

    all_hours = Window.partitionBy(F.lit(0))
    same_hour = Window.partitionBy(F.col("hour") % DAY)
    same_day = Window.partitionBy(F.floor(F.col("hour") / DAY))

    def expected(m: str):
        by_hour = F.sum(m).over(same_hour) / (weeks * WEEK // DAY)
        by_day = F.sum(m).over(same_day) / (weeks * DAY)
        value = by_hour + by_day - F.sum(m).over(all_hours) / (weeks * WEEK)
        return (F.greatest(value, F.lit(0.0)) if m in COUNT_MEASURES else value).alias(m)

    return week.select(hour_label(F.col("hour") * MS_PER_HOUR + start_ms).alias("report_date"), *[expected(m) for m in MEASURES])
