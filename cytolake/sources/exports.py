"""Output writers. Each overwrites any previous output and returns a DataFrame over the written files."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cytolake.session import run_concurrently
from cytolake.sources.folders import Folder

log = logging.getLogger(__name__)

# Standard CSV: quotes are escaped by doubling, backslashes are literal, and whitespace is not trimmed.
# charToEscapeQuoteEscaping would otherwise default to NUL, which would drop NUL characters from the data.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": True,
}
# Name prefixes of Spark's data files, marker files, checksums and staging directories.
_SPARK_FILE_PREFIXES = ("part-", "_", ".part-", "._", ".spark-staging")


def write_csv(rows: DataFrame, path: str, split_by: Sequence[str] = ()) -> DataFrame:
    """Write CSV with a header, partitioned by the ``split_by`` columns.

    All values round-trip unchanged, except that empty strings are read back as null.
    """
    return _replace(rows, path, split_by, "csv", **CSV_DIALECT)


def write_parquet(
    rows: DataFrame, path: str, split_by: Sequence[str] = ()
) -> DataFrame:
    """Write Parquet, partitioned by the ``split_by`` columns."""
    return _replace(rows, path, split_by, "parquet")


def write_outputs(
    spark: SparkSession,
    writers: Mapping[str, Callable[[str], DataFrame]],
    output_dir: str,
) -> dict[str, DataFrame]:
    """Run the writers concurrently, each writing to ``<output_dir>/<name>``."""
    return run_concurrently(
        spark,
        {
            name: partial(write, f"{output_dir}/{name}")
            for name, write in writers.items()
        },
    )


def _replace(
    rows: DataFrame,
    path: str,
    split_by: Sequence[str],
    kind: str,
    **options: str | bool,
) -> DataFrame:
    """Overwrite the entire output, including stale partitions, regardless of the session's overwrite mode."""
    spark = rows.sparkSession
    _check_safe_to_overwrite(spark, path, split_by)
    rows.write.save(
        path,
        kind,
        "overwrite",
        list(split_by) or None,
        partitionOverwriteMode="static",
        **options,
    )
    log.info("wrote %s", path)
    written_df = spark.read.load(path, kind, rows.schema, **options)
    # Partition columns are read back last, so restore the original column order.
    return written_df.select(rows.columns) if split_by else written_df


def _check_safe_to_overwrite(
    spark: SparkSession, path: str, split_by: Sequence[str]
) -> None:
    """Raise if ``path`` holds anything but a complete or partial Spark output, since overwriting would delete it."""
    if Folder(spark, f"{path}/_SUCCESS").exists():
        return
    allowed_prefixes = (*_SPARK_FILE_PREFIXES, *(f"{column}=" for column in split_by))
    unexpected_names = [
        name
        for name in Folder(spark, path).names()
        if not name.startswith(allowed_prefixes)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} is not an earlier output: it holds {unexpected_names[0]}"
        )
