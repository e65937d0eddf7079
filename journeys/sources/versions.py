"""Tables that are replaced as a whole while others read them.

Each version is a folder of its own below the table's root. It is marked as
complete once all its files are there, and readers take the latest complete
one. A run that stops midway leaves a folder that nobody reads; nothing is
deleted here, so a reader can finish with the version it began with.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from journeys.sources.sinks import shared_checkpoint_dir

MARK = "_COMPLETE"


def _located(spark: SparkSession, path: str):
    """The Hadoop path and its file system, as tables can lie in any store that Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it doesn't exist."""
    path, files = _located(spark, path)
    found = files.listStatus(path) if files.exists(path) else []
    return [status.getPath().getName() for status in found if status.isDirectory()]


class VersionedTable:
    """The versions below ``root``, numbered from 1."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def _numbers(self) -> list[int]:
        return sorted(int(name) for name in subfolders(self.spark, self.root) if name.isdigit())

    def current(self) -> str | None:
        """Folder of the latest complete version; None before the first."""
        for number in reversed(self._numbers()):
            mark, files = _located(self.spark, f"{self.root}/{number}/{MARK}")
            if files.exists(mark):
                return f"{self.root}/{number}"
        return None

    def publish(self, write: Callable[[str], None]) -> str:
        """Let ``write`` fill the folder of a new version, then switch readers to it."""
        folder = f"{self.root}/{max(self._numbers(), default=0) + 1}"
        write(folder)
        mark, files = _located(self.spark, f"{folder}/{MARK}")
        files.create(mark, False).close()
        return folder


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, for jobs that read it more than once."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_checkpoint_dir(df.sparkSession))
    return df.checkpoint()
