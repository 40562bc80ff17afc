"""A raw archive that can be tidied up: small files merged, and people's records erased.

The archive job gives each batch a folder of its own. Tidying writes the records
of the arrival days concerned anew, and then publishes a version that names the
folder of every day and the last batch that is part of them. Readers take those
folders and all later batches, so at any time they see every record exactly
once, and batches that arrive in the meantime are kept.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedtally.functions.time import utc_wall_clock
from feedtally.operators.records import BASE
from feedtally.sources import storage
from feedtally.sources.feeds import FEED_SCHEMA
from feedtally.sources.versions import Versions
from feedtally.streaming.runner import transform_and_save

DAY = "arrival_date"
BATCH = "batch_id="
# Merged files hold about this much, so that each is one task's work to write and to read.
FILE_BYTES = 256 << 20
# A person with very many records is spread over this many groups.
SALTS = 64

_ROWS = T.StructType([FEED_SCHEMA[c] for c in BASE] + [T.StructField(DAY, T.DateType())])


def without_deleted_people(rows: DataFrame, deletions: DataFrame) -> DataFrame:
    """``rows`` but for those that a deletion covers."""
    covered = _with_deletion(rows, deletions, "left")
    return covered.where(F.col("_until").isNull() | (F.col("kafka_ts") > F.col("_until"))).select(*rows.columns)


def deletion_records(rows: DataFrame) -> DataFrame:
    """Until when each person's records are to be erased: a record with a key but no value deletes all up to itself."""
    asked = rows.where(F.col("msg_key").isNotNull() & F.col("msg_value").isNull())
    return asked.groupBy("topic", "msg_key").agg(F.max("kafka_ts").alias("_until"))


def _with_deletion(rows: DataFrame, deletions: DataFrame, how: str) -> DataFrame:
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64("kafka_partition", "kafka_offset"), F.lit(SALTS)))
    copies = deletions.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    return salted.join(copies, ["topic", "msg_key", "_salt"], how)


class DailyArchive:
    """Topic records in ``folder``, unchanged, by the UTC day of their arrival. One archive belongs to one job."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.versions = Versions(spark, folder)
        self.folder = self.versions.folder
        # What this object wrote, and may remove once it is replaced.
        self._written: set[str] = set()

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = False) -> StreamingQuery:
        """Starts the job that appends the records of ``stream``."""
        return transform_and_save(stream, lambda batch: batch, self.save, checkpoint, preview=None, available_now=available_now)

    def save(self, batch: DataFrame, batch_id: int) -> None:
        """Appends a batch. One that is delivered again is left out, also after its records were merged or erased."""
        path = f"batches/{BATCH}{batch_id}"
        if batch_id <= self._contents(self.versions.current())[1] or storage.is_written(self.spark, f"{self.folder}/{path}"):
            return
        day = F.to_date(utc_wall_clock(F.unix_millis("kafka_ts")))
        batch.select(*BASE, day.alias(DAY)).write.mode("overwrite").partitionBy(DAY).parquet(f"{self.folder}/{path}")
        self._written.add(path)

    def _contents(self, version: int) -> tuple[list[str], int]:
        """The folder of each merged day, and the last batch that is part of them."""
        if not version:
            return [], -1
        rows = self.spark.read.parquet(self.versions.part(version, "contents")).collect()
        return sorted(r.day_folder for r in rows if r.day_folder), rows[0].last_batch

    def _later_batches(self, last: int) -> list[str]:
        found = [int(n.removeprefix(BATCH)) for n in storage.names(self.spark, f"{self.folder}/batches") if n.startswith(BATCH)]
        paths = [f"batches/{BATCH}{n}" for n in sorted(found) if n > last]
        return [p for p in paths if storage.is_written(self.spark, f"{self.folder}/{p}")]

    def _day_folders(self, path: str) -> list[str]:
        return [f"{path}/{n}" for n in storage.names(self.spark, f"{self.folder}/{path}") if n.startswith(DAY)]

    def _rows(self, day_folders: Iterable[str]) -> DataFrame:
        """The records in folders of single days, with the ``file`` that holds each."""
        rows = self.spark.createDataFrame([], _ROWS).withColumn("file", F.lit(""))
        for kind in ("merged", "batches"):
            paths = [f"{self.folder}/{p}" for p in day_folders if p.startswith(kind)]
            if paths:
                above = T.StructField("written" if kind == "merged" else "batch_id", T.StringType())
                found = self.spark.read.schema(T.StructType([*_ROWS.fields, above])).option("basePath", f"{self.folder}/{kind}").parquet(*paths)
                rows = rows.unionByName(found.select(*_ROWS.names, F.col("_metadata.file_path").alias("file")))
        return rows

    def _now(self) -> tuple[int, list[str], list[str]]:
        """The current version, its merged days, and the later batches."""
        version = self.versions.current()
        merged, last = self._contents(version)
        return version, merged, self._later_batches(last)

    def _all_rows(self) -> DataFrame:
        _, merged, batches = self._now()
        return self._rows(merged + [d for b in batches for d in self._day_folders(b)])

    def read(self) -> DataFrame:
        """All archived records."""
        return self._all_rows().select(*BASE)

    def days(self) -> DataFrame:
        """Per arrival day: its records and the files that hold them."""
        files = self._all_rows().groupBy(DAY, "file").agg(F.count(F.lit(1)).alias("records"))
        return files.groupBy(DAY).agg(F.sum("records").alias("records"), F.count(F.lit(1)).alias("files"))

    def compact(self) -> int:
        """Merges the files of all batches so far, day by day; returns the version. Days without new records stay as they are."""
        while True:
            version, merged, batches = self._now()
            if not batches or self._rewrite(version, merged, batches, set(), lambda rows: rows):
                return self.versions.current()

    def erase_deleted_people(self) -> int:
        """Erases the records of each person up to their last deletion record; returns the version.

        A person is a ``msg_key`` of one topic. Only days that hold such records,
        or new ones, are written anew. Call :meth:`remove_replaced` to remove the old files.
        """
        while True:
            version, merged, batches = self._now()
            rows = self._rows(merged + [d for b in batches for d in self._day_folders(b)]).drop("file")
            deletions = deletion_records(rows)
            covered = _with_deletion(rows, deletions, "inner").where(F.col("kafka_ts") <= F.col("_until"))
            # As many rows as there are days.
            days = {f"{DAY}={r[0]}" for r in covered.select(DAY).distinct().collect()}
            if not days or self._rewrite(version, merged, batches, days, lambda rows: without_deleted_people(rows, deletions)):
                return self.versions.current()

    def _rewrite(
        self, version: int, merged: list[str], batches: list[str], days: set[str], change: Callable[[DataFrame], DataFrame]
    ) -> bool:
        """Publishes ``days`` and those of ``batches`` with their records changed; False if another version came first."""
        name = lambda path: path.rsplit("/", 1)[1]
        new = [d for b in batches for d in self._day_folders(b)]
        days = days | {name(d) for d in new}
        old = [d for d in merged if name(d) in days]
        held = Counter()
        for path in old + new:
            held[name(path).removeprefix(f"{DAY}=")] += storage.size(self.spark, f"{self.folder}/{path}")
        pieces = {day: max(1, size // FILE_BYTES) for day, size in held.items()}

        # One row per day.
        cut = self.spark.createDataFrame([*pieces.items()], "day string, pieces long").select(F.col("day").cast("date").alias(DAY), "pieces")
        rows = change(self._rows(old + new).drop("file")).join(F.broadcast(cut), DAY)
        rows = rows.withColumn("_piece", F.pmod(F.xxhash64("kafka_partition", "kafka_offset"), F.col("pieces")))
        target = f"merged/written={uuid.uuid4().hex}"

        def write(draft: str) -> None:
            together = rows.repartition(sum(pieces.values()), DAY, "_piece").select(*_ROWS.names)
            together.write.partitionBy(DAY).parquet(f"{self.folder}/{target}")
            last = int(name(batches[-1]).removeprefix(BATCH)) if batches else self._contents(version)[1]
            kept = [None, *(d for d in merged if d not in old), *self._day_folders(target)]
            contents = self.spark.createDataFrame([(d, last) for d in kept], "day_folder string, last_batch long")
            contents.coalesce(1).write.parquet(f"{draft}/contents")

        published = False
        try:
            published = self.versions.publish(version, write)
        finally:
            if not published:
                storage.remove(self.spark, f"{self.folder}/{target}")
        self._written.update(self._day_folders(target))
        return published

    def replaced(self) -> list[str]:
        """The folders whose records were merged into others or erased, and which only older versions name."""
        merged, last = self._contents(self.versions.current())
        batches = [n for n in storage.names(self.spark, f"{self.folder}/batches") if n.startswith(BATCH) and int(n.removeprefix(BATCH)) <= last]
        written = [d for w in storage.names(self.spark, f"{self.folder}/merged") for d in self._day_folders(f"merged/{w}")]
        return [f"batches/{b}" for b in batches] + [d for d in written if d not in merged]

    def remove_replaced(self) -> list[str]:
        """Removes the replaced folders that this object wrote; returns the others, which earlier runs left.

        Call it when nobody reads an older version any more.
        """
        left = []
        for path in self.replaced():
            if path in self._written:
                storage.remove(self.spark, f"{self.folder}/{path}")
                self._written.remove(path)
            else:
                left.append(f"{self.folder}/{path}")
        return left
