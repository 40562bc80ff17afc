"""Merging partial totals into the summary.

Summary tables have one row per ``report_date`` and the four measures.
Merges are unions followed by one grouped sum: every input side is reduced
to one row per hour before the shuffle, any number of deltas can be merged at
once, and merging deltas one after another equals merging their sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.functions.numbers import TOTAL_TYPE
from feedtally.functions.time import MS_PER_HOUR, hour_label, label_to_ms
from feedtally.operators.sequence import missing_runs
from feedtally.sources.summary import COUNT_MEASURES, MEASURES, conform


def apply_deltas(summary: DataFrame, *deltas: DataFrame) -> DataFrame:
    """Adds deltas to a summary: new hours start at 0; untouched hours are kept.

    A delta may carry any subset of the measures; missing ones add 0.
    """
    u = conform(summary)
    for d in deltas:
        u = u.unionByName(conform(d))
    g = u.groupBy("report_date").agg(
        F.sum("sales").cast(TOTAL_TYPE).alias("sales"),
        *[F.sum(m).cast("bigint").alias(m) for m in COUNT_MEASURES],
    )
    return g.select("report_date", *MEASURES)


def seed_missing_hours(summary: DataFrame, hours: DataFrame) -> DataFrame:
    """Zero rows for the hours in ``hours`` that the summary does not hold yet."""
    new = hours.select("report_date").distinct().join(summary.select("report_date"), "report_date", "left_anti")
    return conform(new)


def hour_lookup(summary: DataFrame, hours: DataFrame) -> DataFrame:
    """For each hour in ``hours``: how many summary rows it has and whether any."""
    counts = summary.groupBy("report_date").agg(F.count(F.lit(1)).alias("summary_rows"))
    j = hours.select("report_date").distinct().join(counts, "report_date", "left")
    rows = F.coalesce(F.col("summary_rows"), F.lit(0)).cast("bigint")
    return j.select("report_date", rows.alias("summary_rows"), (rows > 0).alias("in_summary"))


def missing_hours(summary: DataFrame) -> DataFrame:
    """Whole UTC hours between the first and last well-formed summary hour that have no row."""
    ms = summary.select(label_to_ms(F.col("report_date")).alias("hour_ms")).where(F.col("hour_ms").isNotNull())
    runs = missing_runs(ms.withColumn("_all", F.lit(0)), ["_all"], "hour_ms", step=MS_PER_HOUR, block=MS_PER_HOUR << 14)
    hours = runs.select(F.explode(F.sequence("gap_start", "gap_end", F.lit(MS_PER_HOUR))).alias("hour_ms"))
    return hours.select(hour_label(F.col("hour_ms")).alias("report_date"))


def _any(conds: Sequence[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def consistency_problems(summary: DataFrame) -> DataFrame:
    """Every (row, broken rule) of a stored summary.

    Rules: the key is a real UTC hour written ``yyyy-MM-dd HH:00:00``
    (``bad_key``); no measure is null (``null_measure``); counts are not
    negative (``negative_count``); positives do not exceed tweets
    (``positive_above_total``); no key repeats (``repeated_key``).
    """
    from pyspark.sql import Window

    w = Window.partitionBy("report_date")
    checks = [
        ("bad_key", F.col("report_date").isNull() | label_to_ms(F.col("report_date")).isNull()),
        ("null_measure", _any([F.col(m).isNull() for m in MEASURES])),
        ("negative_count", _any([F.coalesce(F.col(m) < 0, F.lit(False)) for m in COUNT_MEASURES])),
        ("positive_above_total", F.coalesce(F.col("tweets_positive") > F.col("tweets"), F.lit(False))),
        ("repeated_key", F.col("_key_rows") > 1),
    ]
    problems = F.filter(
        F.array(*[F.when(cond, F.lit(label)) for label, cond in checks]), lambda x: x.isNotNull()
    )
    counted = summary.withColumn("_key_rows", F.count(F.lit(1)).over(w))
    return counted.select("report_date", F.explode(problems).alias("problem"))


def reconcile(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Hours where a stored and a recomputed summary differ in any measure."""
    s = stored.select("report_date", *[F.col(m).alias(f"stored_{m}") for m in MEASURES])
    c = computed.select("report_date", *[F.col(m).alias(f"computed_{m}") for m in MEASURES])
    j = s.join(c, "report_date", "full_outer")

    def zero(col: str, m: str) -> Column:
        return F.coalesce(F.col(col), F.lit(0).cast(TOTAL_TYPE if m == "sales" else "bigint"))

    differs = F.lit(False)
    for m in MEASURES:
        differs = differs | (zero(f"stored_{m}", m) != zero(f"computed_{m}", m))
    diff = (zero("computed_sales", "sales") - zero("stored_sales", "sales")).cast("decimal(29,10)")
    return j.where(differs).select(
        "report_date",
        *[f"stored_{m}" for m in MEASURES],
        *[f"computed_{m}" for m in MEASURES],
        diff.alias("sales_diff"),
    )


def replace_hour_range(stored: DataFrame, computed: DataFrame, from_hour: str, to_hour: str) -> DataFrame:
    """Stored rows outside ``[from_hour, to_hour)`` plus recomputed rows inside it."""
    inside = (F.col("report_date") >= F.lit(from_hour)) & (F.col("report_date") < F.lit(to_hour))
    keep = conform(stored).where(~inside)
    return keep.unionByName(conform(computed).where(inside))
