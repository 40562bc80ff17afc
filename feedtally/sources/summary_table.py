"""The stored summary as a table that changes as a whole, or not at all.

A version holds the summary and, for each job, the last batch whose delta is
already part of it, and how far its rejected records were reviewed; so all
of them change in the same step, and no reader or restart can see one without the others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedtally.sources import storage
from feedtally.sources.summary import SUMMARY_SCHEMA, conform, empty_summary
from feedtally.sources.versions import Versions

FOLDED_SCHEMA = T.StructType([T.StructField("job", T.StringType()), T.StructField("folded_batch", T.LongType())])

# The last batch of each job whose rejected records were reviewed, and the folder of those that stayed rejected.
REVIEWED_SCHEMA = T.StructType(
    [T.StructField("job", T.StringType()), T.StructField("reviewed_batch", T.LongType()), T.StructField("rest", T.StringType())]
)


class SummaryTable:
    """A versioned summary in ``folder``; empty until the first version is published."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.versions = Versions(spark, folder)
        self.folder = self.versions.folder

    def version(self) -> int:
        """The number of the current version; 0 before the first."""
        return self.versions.current()

    def _part(self, version: int | None, name: str, schema: T.StructType) -> DataFrame:
        version = self.version() if version is None else version
        path = self.versions.part(version, name)
        if not version or not storage.is_written(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def read(self, version: int | None = None) -> DataFrame:
        """The summary, as of ``version`` (default: now). Later changes don't alter what this returns."""
        version = self.version() if version is None else version
        if not version:
            return empty_summary(self.spark)
        return self.spark.read.schema(SUMMARY_SCHEMA).parquet(self.versions.part(version, "summary"))

    def folded(self, version: int | None = None) -> DataFrame:
        """The last batch of each ``job`` that the summary holds, as ``folded_batch``; jobs without one are absent."""
        return self._part(version, "folded", FOLDED_SCHEMA)

    def reviewed(self, version: int | None = None) -> DataFrame:
        """How far each job's rejected records were reviewed; jobs without a review are absent."""
        return self._part(version, "reviewed", REVIEWED_SCHEMA)

    def change_all(self, make: Callable[[DataFrame, DataFrame, DataFrame], tuple[DataFrame, DataFrame, DataFrame]]) -> int:
        """Publishes what ``make`` returns for the current summary, folded and reviewed batches; returns the new version.

        If someone else publishes in the meantime, ``make`` is applied anew to
        what they left, so no change is lost. If anything fails, the table
        stays as it was. The summary has one row per hour and is written as one file.
        """
        while True:
            version = self.version()
            summary, folded, reviewed = make(self.read(version), self.folded(version), self.reviewed(version))

            def write(draft: str) -> None:
                conform(summary).repartition(1).write.parquet(f"{draft}/summary")
                folded.repartition(1).write.parquet(f"{draft}/folded")
                reviewed.repartition(1).write.parquet(f"{draft}/reviewed")

            if self.versions.publish(version, write):
                return version + 1

    def change(self, make: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]) -> int:
        """Publishes what ``make`` returns for the current summary and folded batches, as :meth:`change_all` does."""
        return self.change_all(lambda summary, folded, reviewed: (*make(summary, folded), reviewed))

    def replace(self, make: Callable[[DataFrame], DataFrame]) -> int:
        """Publishes what ``make`` returns for the current summary; the folded batches stay."""
        return self.change(lambda summary, folded: (make(summary), folded))
