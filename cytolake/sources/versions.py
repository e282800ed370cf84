"""A versioned Parquet table that can be replaced atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cytolake.session import create_small_dataframe
from cytolake.sources.exports import write_parquet
from cytolake.sources.folders import Folder


class VersionedTable:
    """A table with numbered versions, where readers see the latest committed version.

    Each version is written to its own directory and then committed by adding a marker under
    ``_commits``. If a writer fails before committing, the previous version remains current. Concurrent
    writers are not supported. Old versions are retained because readers may still be using them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def committed(self) -> list[int]:
        return sorted(map(int, Folder(self.spark, f"{self.root}/_commits").names()))

    def latest(self) -> int | None:
        """Return the latest committed version number, or ``None`` before the first commit."""
        return max(self.committed(), default=None)

    def next_version(self) -> int:
        latest = self.latest()
        return 0 if latest is None else latest + 1

    def location(self, version: int) -> str:
        return f"{self.root}/v{version:08d}"

    def commit(self, version: int) -> None:
        """Mark a version as committed. Its files must already be fully written."""
        Folder(self.spark, f"{self.root}/_commits/{version:08d}").create()

    def publish(self, df: DataFrame, version: int | None = None) -> None:
        """Write and commit ``df``, by default as the next version."""
        version = self.next_version() if version is None else version
        write_parquet(df, self.location(version))
        self.commit(version)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the latest committed version. Passing ``schema`` avoids a schema inference job."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"{self.root} has no committed version")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.location(latest))

    def read_all(self, schema: StructType, subdir: str = "") -> DataFrame:
        """Read all committed versions, or the ``subdir`` of each, for tables used as an append-only log."""
        paths = [f"{self.location(version)}/{subdir}" for version in self.committed()]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_dataframe(self.spark, [], schema)
        )
