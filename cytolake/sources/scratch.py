"""Scratch space in the folder that all executors share, named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cytolake.sources.folders import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Codec for large staged tables: slightly slower than the default, but produces much smaller files.
HIGH_COMPRESSION_CODEC = "zstd"

StageFn = Callable[[DataFrame], DataFrame]


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, fall back to a temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cytolake-"))
    return sc.getCheckpointDir()


def generate_unique_name(purpose: str) -> str:
    """Return a unique name that is valid for a directory or a database."""
    return f"{purpose}_{uuid.uuid4().hex}"


def generate_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{shared_folder(spark)}/{generate_unique_name(purpose)}"


def stage(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``rows`` to shared storage and return a DataFrame over the written files.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics. The files are deleted on application exit.
    """
    return _write_into(create_temporary_folder(rows.sparkSession), rows, compression)


@contextmanager
def staging(spark: SparkSession, compression: str | None = None) -> Iterator[StageFn]:
    """Yield a ``stage`` function whose files are deleted on block exit, for repeated work in long-running jobs."""
    folder = create_temporary_folder(spark)
    try:
        yield lambda rows: _write_into(folder, rows, compression)
    finally:
        folder.remove()


def distribute_file(spark: SparkSession, purpose: str, content: bytes) -> str:
    """Distribute ``content`` as a file to all current and future executors, and return its ``SparkFiles`` name."""
    name = generate_unique_name(purpose)
    spark.sparkContext.addFile(create_temporary_folder(spark).add_file(name, content))
    return name


def create_temporary_folder(
    spark: SparkSession, purpose: str = "staged"
) -> TemporaryFolder:
    """Create a directory in shared scratch space that is deleted on application exit, unless removed earlier."""
    return TemporaryFolder(spark, generate_scratch_path(spark, purpose))


def _write_into(
    folder: TemporaryFolder, rows: DataFrame, compression: str | None
) -> DataFrame:
    path = f"{folder.path}/{generate_unique_name('table')}"
    writer = (
        rows.write.option("compression", compression) if compression else rows.write
    )
    writer.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
