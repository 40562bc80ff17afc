"""Files and folders on whatever file system the session reads and writes."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _file_system(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def names(spark: SparkSession, folder: str) -> list[str]:
    """The names in ``folder``, sorted; none if it doesn't exist."""
    files, at = _file_system(spark, folder), _path(spark, folder)
    return sorted(f.getPath().getName() for f in files.listStatus(at)) if files.exists(at) else []


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file."""
    return _file_system(spark, path).getFileStatus(_path(spark, path)).isFile()


def size(spark: SparkSession, folder: str) -> int:
    """The bytes of all files in ``folder``."""
    return _file_system(spark, folder).getContentSummary(_path(spark, folder)).getLength()


def is_written(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write into ``folder`` was completed."""
    return _file_system(spark, folder).exists(_path(spark, f"{folder}/_SUCCESS"))


def move_to_new(spark: SparkSession, source: str, target: str) -> bool:
    """Renames ``source`` to ``target`` in one step; False, with nothing changed, if ``target`` exists."""
    jvm = spark.sparkContext._jvm
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        _file_system(spark, target).getUri(), spark.sparkContext._jsc.hadoopConfiguration()
    )
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    if _file_system(spark, target).exists(_path(spark, target)):
        return False
    try:
        context.rename(_path(spark, source), _path(spark, target), options)
    except Exception:
        # Another writer may have taken the name since.
        if _file_system(spark, target).exists(_path(spark, target)) and names(spark, source):
            return False
        raise
    return True


def remove(spark: SparkSession, folder: str) -> None:
    """Deletes ``folder`` with all it holds. Callers pass only folders that they made themselves."""
    _file_system(spark, folder).delete(_path(spark, folder), True)
