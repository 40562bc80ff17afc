"""The stored hourly summary table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedtally.functions.numbers import TOTAL_TYPE
from feedtally.sources.feeds import read_table

SUMMARY_TABLE = "exec_summary"
MEASURES = ["sales", "web_hits", "tweets", "tweets_positive"]
COUNT_MEASURES = ["web_hits", "tweets", "tweets_positive"]

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("report_date", T.StringType()),
        T.StructField("sales", T.DecimalType(28, 10)),
        T.StructField("web_hits", T.LongType()),
        T.StructField("tweets", T.LongType()),
        T.StructField("tweets_positive", T.LongType()),
    ]
)


def conform(df: DataFrame) -> DataFrame:
    """Summary columns in order and type; absent measures are 0."""
    cols = [F.col("report_date").cast("string").alias("report_date")]
    for m in MEASURES:
        typ = TOTAL_TYPE if m == "sales" else "bigint"
        val = F.col(m) if m in df.columns else F.lit(0)
        cols.append(F.coalesce(val.cast(typ), F.lit(0).cast(typ)).alias(m))
    return df.select(*cols)


def read_summary(spark: SparkSession, root: str) -> DataFrame:
    """The stored summary from a folder of Parquet tables."""
    return conform(read_table(spark, root, SUMMARY_TABLE))


def read_summary_jdbc(
    spark: SparkSession, url: str, table: str = SUMMARY_TABLE, properties: dict | None = None
) -> DataFrame:
    """The stored summary from a database table; filters on it reach the database."""
    return conform(spark.read.jdbc(url, table, properties=properties or {}))


def empty_summary(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SUMMARY_SCHEMA)
