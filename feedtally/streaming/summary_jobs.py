"""The four summary jobs: each topic's micro-batches added once into the summary.

Each job reads one topic as a stream and, per micro-batch, totals the batch
by event hour (its *delta*).  The delta of batch ``b`` of job ``j`` is
written to its own folder ``job=j/batch_id=b`` by overwriting it, so a batch
that Spark delivers again after a failure replaces its own output instead of
adding to the total a second time.  The summary is read as the stored base
table plus the sum of all delta folders: one grouped sum, shuffled on the
hour after map-side partial aggregation.

The jobs write disjoint folders, so any number of them can run at once
against one summary with no lost update, and the result does not depend on
the order in which they run or on where batches begin and end.

Each delta folder also tallies the batch's rejected records per reason, in
rows whose ``report_date`` is NULL. The rejected records themselves go,
unchanged and with their reason, to a quarantine folder laid out and replaced
in the same way, so a bad record neither stops a job nor is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedtally.functions.numbers import TOTAL_TYPE
from feedtally.operators import hourly, records
from feedtally.operators.merge import apply_deltas
from feedtally.sources import feeds, storage
from feedtally.sources.summary import MEASURES, empty_summary
from feedtally.sources.summary_table import SummaryTable
from feedtally.streaming.runner import show_preview, transform_and_save

DELTA_SCHEMA = T.StructType(
    [
        T.StructField("report_date", T.StringType()),
        T.StructField(records.REASON, T.StringType()),
        T.StructField("sales", T.DecimalType(28, 10)),
        T.StructField("web_hits", T.LongType()),
        T.StructField("tweets", T.LongType()),
        T.StructField("tweets_positive", T.LongType()),
        T.StructField("records", T.LongType()),
        T.StructField("job", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

QUARANTINED = ["topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "msg_value", records.REASON]

QUARANTINE_SCHEMA = T.StructType(
    [feeds.FEED_SCHEMA[c] for c in QUARANTINED[:-1]]
    + [DELTA_SCHEMA[c] for c in (records.REASON, "job", "batch_id")]
)

PARSERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    feeds.US_SALES.job: records.parse_us_sales,
    feeds.EU_SALES.job: records.parse_eu_sales,
    feeds.WEB_CLICKS.job: records.parse_clicks,
    feeds.TWEETS.job: records.parse_tweets,
}


# What :func:`contribution` and the hourly totals read of parsed records.
CONTRIBUTING = ["event_ms", "amount_usd", "category", "is_positive"]


def to_keep(parsed: DataFrame, cols: Sequence[str]) -> DataFrame:
    """What the writes of a parsed batch read: ``cols``, as far as it has them, and what the quarantine takes.

    Quarantined columns that are not in ``cols`` are NULL for valid records, so
    a batch that is kept between its writes doesn't hold every raw value.
    """
    rejected = F.col(records.REASON).isNotNull()
    rest = [F.when(rejected, F.col(c)).alias(c) for c in QUARANTINED if c not in (*cols, records.REASON)]
    return parsed.select(*[c for c in cols if c in parsed.columns], *rest, records.REASON)


def contribution(job: str, category: str = hourly.LANDING_CATEGORY) -> tuple[Column, dict[str, Column]]:
    """Which valid records of a job's parsed feed count, and what each adds to which measure."""
    if job in (feeds.US_SALES.job, feeds.EU_SALES.job):
        return F.lit(True), {"sales": F.col("amount_usd")}
    if job == feeds.WEB_CLICKS.job:
        return F.coalesce(F.col("category") == category, F.lit(False)), {"web_hits": F.lit(1)}
    if job == feeds.TWEETS.job:
        return F.lit(True), {"tweets": F.lit(1), "tweets_positive": F.col("is_positive").cast("bigint")}
    raise ValueError(f"not a summary job: {job}")


def batch_delta(parsed: DataFrame, job: str, tz: str = "UTC") -> DataFrame:
    """A parsed batch totalled by event hour, plus its rejected records per reason.

    Contributing records give rows keyed by ``report_date``; rejected
    records give rows with a NULL ``report_date`` and their reason; valid
    records that contribute nothing (clicks on other pages) are only counted
    in a row with neither.  One pass over the batch, no filter, so each
    record is parsed once.
    """
    counts, adds = contribution(job)
    counts = F.col(records.REASON).isNull() & counts
    keyed = parsed.select(
        F.when(counts, F.col("event_ms")).alias("_contrib_ms"),
        records.REASON,
        *[F.when(counts, v).alias(f"_{m}") for m, v in adds.items()],
    )
    aggs = []
    for m in MEASURES:
        typ = TOTAL_TYPE if m == "sales" else "bigint"
        s = F.sum(F.col(f"_{m}")).cast(typ) if m in adds else F.lit(None).cast(typ)
        aggs.append(F.coalesce(s, F.lit(0).cast(typ)).alias(m))
    aggs.append(F.count(F.lit(1)).alias("records"))
    g = hourly.by_hour(keyed, aggs, keys=[records.REASON], tz=tz, ms_col="_contrib_ms")
    return g.select("report_date", records.REASON, *MEASURES, "records")


class BatchFolderSink:
    """Saves a batch's rows to ``<folder>/job=<job>/batch_id=<id>``, replacing that folder only."""

    def __init__(self, folder: str, job: str):
        self.folder = folder.rstrip("/")
        self.job = job
        # The batches that this object wrote, and may remove again.
        self.written: set[int] = set()

    def path(self, batch_id: int) -> str:
        return f"{self.folder}/job={self.job}/batch_id={batch_id}"

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(self.path(batch_id))
        self.written.add(batch_id)

    def remove_until(self, spark: SparkSession, batch_id: int) -> None:
        """Removes what this object wrote for batches up to ``batch_id``."""
        for done in sorted(b for b in self.written if b <= batch_id):
            storage.remove(spark, self.path(done))
            self.written.remove(done)


def _read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Every row saved by a :class:`BatchFolderSink`; none before the first batch."""
    try:
        return spark.read.schema(schema).option("basePath", folder).parquet(folder)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Every saved delta row with its ``job`` and ``batch_id``."""
    return _read_batches(spark, folder, DELTA_SCHEMA)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every quarantined record with its reason, ``job`` and ``batch_id``."""
    return _read_batches(spark, folder, QUARANTINE_SCHEMA)


def read_delta_summary(
    spark: SparkSession, folder: str, base: DataFrame | None = None, jobs: list[str] | None = None
) -> DataFrame:
    """The summary as ``base`` plus the sum of every delta folder (of ``jobs``, default all)."""
    d = read_deltas(spark, folder).where(F.col("report_date").isNotNull())
    if jobs is not None:
        d = d.where(F.col("job").isin(jobs))
    return apply_deltas(base if base is not None else empty_summary(spark), d)


def unfolded_deltas(deltas: DataFrame, folded: DataFrame) -> DataFrame:
    """The ``deltas`` of batches that the stored summary does not hold yet."""
    # One row per job.
    known = deltas.join(F.broadcast(folded), "job", "left")
    later = known.where(F.col("folded_batch").isNull() | (F.col("batch_id") > F.col("folded_batch")))
    return later.where(F.col("report_date").isNotNull()).drop("folded_batch")


def read_folded_summary(table: SummaryTable, deltas: DataFrame) -> DataFrame:
    """The summary now: the stored table plus the deltas of later batches. A fold in between changes nothing."""
    version = table.version()
    return apply_deltas(table.read(version), unfolded_deltas(deltas, table.folded(version)))


def fold_deltas(table: SummaryTable, deltas: DataFrame) -> int:
    """Adds the ``deltas`` of all later batches to the stored summary; returns its version.

    The new version names the last batch of each job that it holds. So folding
    again adds nothing, and a batch that is delivered again after its fold
    is not read a second time. ``deltas`` has ``job``, ``batch_id``,
    ``report_date`` and measures; a job's batches are complete up to its last one.
    """
    last = deltas.groupBy("job").agg(F.max("batch_id").alias("folded_batch"))

    def added(summary: DataFrame, folded: DataFrame) -> tuple[DataFrame, DataFrame]:
        both = folded.unionByName(last).groupBy("job").agg(F.max("folded_batch").alias("folded_batch"))
        return apply_deltas(summary, unfolded_deltas(deltas, folded)), both

    return table.change(added)


def read_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per job and reason: rejected records over all saved batches."""
    d = read_deltas(spark, folder).where(F.col(records.REASON).isNotNull())
    return d.groupBy("job", records.REASON).agg(F.sum("records").alias("records"))


def start_summary_job(
    stream: DataFrame,
    job: str,
    folder: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = False,
    tz: str = "UTC",
    preview=show_preview,
    table: SummaryTable | None = None,
    fold_every: int = 1000,
) -> StreamingQuery:
    """Starts job ``job`` over a feed stream, adding each batch once into ``folder``.

    Rejected records go to ``quarantine``. Both outputs are replaced when a
    batch is delivered again, and the batch counts as done only once both are
    written. The parsed batch is kept between the two writes, so each record
    is parsed once: what counts of the valid records, and the rejected ones as they came.

    With a ``table``, the job folds its deltas into it after every
    ``fold_every`` batches and removes those that it wrote itself. Jobs may
    share a table. Without one, deltas stay until :func:`fold_deltas`.
    """
    deltas, rejected = BatchFolderSink(folder, job), BatchFolderSink(quarantine, job)

    def parse(batch: DataFrame) -> DataFrame:
        return to_keep(PARSERS[job](batch), CONTRIBUTING)

    def save(parsed: DataFrame, batch_id: int) -> None:
        # Few records are rejected, and they share as few files as they fill.
        rejected(records.keep_rejected(parsed, QUARANTINED).hint("rebalance"), batch_id)
        # One row per hour and reason makes one file; the totals are finished in as many tasks as the shuffle has.
        deltas(batch_delta(parsed, job, tz).repartition(1), batch_id)
        if table is not None and (batch_id + 1) % fold_every == 0:
            spark = table.spark
            fold_deltas(table, read_deltas(spark, folder).where((F.col("job") == job) & (F.col("batch_id") <= batch_id)))
            deltas.remove_until(spark, batch_id)

    return transform_and_save(
        stream, parse, save, checkpoint, preview=preview, available_now=available_now, cache_output=True
    )
