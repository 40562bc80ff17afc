"""Queries that read, check, merge into or repair the stored summary table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.functions.numbers import TOTAL_TYPE
from feedtally.operators import hourly, merge
from feedtally.plans import parsed
from feedtally.plans.summary_queries import combined_hourly_sales, exec_summary_batch
from feedtally.sources.feeds import read_table
from feedtally.sources.summary_table import SummaryTable
from feedtally.streaming.workspace import run_folder

SUMMARY = "exec_summary"

# Default repair window of the range rebuild: [from, to).
REBUILD_FROM = "2024-03-01 00:00:00"
REBUILD_TO = "2024-03-04 00:00:00"


def _stored(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SUMMARY)


def additive_summary_merge(spark: SparkSession, root: str) -> DataFrame:
    """The stored summary with the feeds' combined hourly sales added."""
    return merge.apply_deltas(_stored(spark, root), combined_hourly_sales(spark, root))


def seed_missing_hours(spark: SparkSession, root: str) -> DataFrame:
    """Zero rows for hours the feeds contribute to but the summary lacks."""
    return merge.seed_missing_hours(_stored(spark, root), exec_summary_batch(spark, root))


def summary_hour_lookup(spark: SparkSession, root: str) -> DataFrame:
    """For each contributed hour, whether the stored summary already has it."""
    return merge.hour_lookup(_stored(spark, root), exec_summary_batch(spark, root))


def summary_missing_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours absent from the stored summary between its first and last hour."""
    return merge.missing_hours(_stored(spark, root))


def summary_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Every stored summary row that breaks a rule, with the rule."""
    return merge.consistency_problems(_stored(spark, root))


def summary_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Hours where the stored summary and a recomputation from the feeds differ."""
    return merge.reconcile(_stored(spark, root), exec_summary_batch(spark, root))


def summary_hour_range_rebuild(
    spark: SparkSession, root: str, from_hour: str = REBUILD_FROM, to_hour: str = REBUILD_TO
) -> DataFrame:
    """The stored summary after its hours in ``[from_hour, to_hour)`` were recomputed from the feeds.

    The table changes in one step: a run that fails leaves it as it was.
    """
    table = SummaryTable(spark, run_folder(spark, "summary_hour_range_rebuild").output("summary"))
    table.replace(lambda _: _stored(spark, root))
    computed = exec_summary_batch(spark, root)
    table.replace(lambda stored: merge.replace_hour_range(stored, computed, from_hour, to_hour))
    return table.read()


def sales_hour_map(spark: SparkSession, root: str) -> DataFrame:
    """Per sales topic, one map from event hour to USD total.

    Totals are reduced to one row per (topic, hour) before they are folded
    into a map, so a map holds one entry per hour however many orders there
    are.
    """
    parts = []
    for p in (parsed.us_sales(spark, root), parsed.eu_sales(spark, root)):
        from feedtally.operators.records import keep_valid

        parts.append(keep_valid(p, ["topic", "event_ms", "amount_usd"]))
    rows = parts[0].unionByName(parts[1])
    per_hour = hourly.by_hour(rows, [F.sum("amount_usd").cast(TOTAL_TYPE).alias("total")], keys=["topic"])
    return per_hour.groupBy("topic").agg(
        F.map_from_entries(F.collect_list(F.struct("report_date", "total"))).alias("hour_totals")
    )


def partial_totals_merge(spark: SparkSession, root: str) -> DataFrame:
    """Per-partition hourly sales of both sales topics, merged into one set of totals."""
    from feedtally.operators.records import keep_valid

    parts = []
    for p in (parsed.us_sales(spark, root), parsed.eu_sales(spark, root)):
        parts.append(keep_valid(p, ["topic", "kafka_partition", "event_ms", "amount_usd"]))
    rows = parts[0].unionByName(parts[1])
    partials = hourly.by_hour(rows, [F.sum("amount_usd").cast(TOTAL_TYPE).alias("sales")], keys=["topic", "kafka_partition"])
    merged = partials.groupBy("report_date").agg(
        F.sum("sales").cast(TOTAL_TYPE).alias("sales"), F.count(F.lit(1)).alias("partials")
    )
    return merged


# Reference SQL (DuckDB, over the tables as views named after them).

# A report_date that names a real UTC hour exactly.
_WELL_FORMED_HOUR = (
    "(regexp_full_match(report_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:00:00') "
    "AND strftime(try_strptime(report_date, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = report_date)"
)

SUMMARY_MISSING_HOURS_SQL = f"""
WITH h AS (SELECT DISTINCT CAST(strptime(report_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS t
           FROM exec_summary WHERE {_WELL_FORMED_HOUR}),
r AS (SELECT MIN(t) AS lo, MAX(t) AS hi FROM h),
g AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS t FROM r)
SELECT strftime(t, '%Y-%m-%d %H:00:00') AS report_date FROM g WHERE t NOT IN (SELECT t FROM h)
"""

SUMMARY_CONSISTENCY_CHECK_SQL = f"""
WITH s AS (SELECT *, COUNT(*) OVER (PARTITION BY report_date) AS key_rows FROM exec_summary)
SELECT report_date, 'bad_key' AS problem FROM s WHERE report_date IS NULL OR NOT coalesce({_WELL_FORMED_HOUR}, false)
UNION ALL SELECT report_date, 'null_measure' FROM s
  WHERE sales IS NULL OR web_hits IS NULL OR tweets IS NULL OR tweets_positive IS NULL
UNION ALL SELECT report_date, 'negative_count' FROM s WHERE web_hits < 0 OR tweets < 0 OR tweets_positive < 0
UNION ALL SELECT report_date, 'positive_above_total' FROM s WHERE tweets_positive > tweets
UNION ALL SELECT report_date, 'repeated_key' FROM s WHERE key_rows > 1
"""
