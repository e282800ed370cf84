"""Version history (SCD Type 2) for samples that are delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cytolake.operators.joins import join_lookup
from cytolake.schema import LONG, SAMPLE, TIMESTAMP, build_schema
from cytolake.sources.scratch import StageFn, stage

VERSION_SCHEMA = build_schema(
    sample_id=LONG,
    version_no=LONG,
    **{name: SAMPLE.schema[name].dataType for name in SAMPLE.attributes},
    src_row=LONG,
    valid_from=TIMESTAMP,
)
# A sample's rows are compared in blocks of 2^20 consecutive src_row values, which caps the window partition size.
BLOCK_BITS = 20
_SENTINEL_BLOCK = -(2**62)


def create_initial_versions(stored_samples: DataFrame) -> DataFrame:
    """Return the stored samples as version 1, with no known source row."""
    return stored_samples.withColumn("version_no", F.lit(1)).to(VERSION_SCHEMA)


def append_versions(
    current_versions: DataFrame, loadable_df: DataFrame, stage_fn: StageFn = stage
) -> DataFrame:
    """Return ``current_versions`` plus a new version for each later row that differs from its sample's previous row.

    Rows up to the current version's ``src_row`` were already processed and are skipped. Consecutive duplicates
    are dropped within each block. One summary row per block then determines whether its first row is a change
    and how many versions precede it, so a frequently redelivered sample never ends up in a single task.

    Each step is staged separately, so that no task holds several sorts at once and nothing is recomputed.
    """
    current_versions = stage_fn(current_versions)
    incoming_df = loadable_df.withColumnRenamed("received_at", "valid_from").to(
        VERSION_SCHEMA
    )
    high_water_marks = current_versions.select(
        "sample_id", F.col("src_row").alias("reached")
    )
    joined_df = join_lookup(
        incoming_df, high_water_marks, ["sample_id"], "left", spread_by="src_row"
    )
    combined_df = current_versions.union(
        joined_df.filter("reached is null or src_row > reached").select(
            current_versions.columns
        )
    )

    block_keys = ["sample_id", "block"]
    attributes = F.struct(*SAMPLE.attributes)
    block_window = Window.partitionBy(*block_keys).orderBy("src_row")
    changes = stage_fn(
        combined_df.withColumn(
            "block",
            F.coalesce(F.shiftright("src_row", BLOCK_BITS), F.lit(_SENTINEL_BLOCK)),
        )
        .withColumn(
            "repeats", attributes.eqNullSafe(F.lag(attributes).over(block_window))
        )
        .filter("not repeats")
        .withColumn("place", F.row_number().over(block_window))
    )
    block_summaries = changes.groupBy(block_keys).agg(
        F.min_by(attributes, "place").alias("opening"),
        F.max_by(attributes, "place").alias("closing"),
        # The current version counts for itself and all earlier versions.
        F.sum(F.coalesce("version_no", F.lit(1))).alias("versions"),
        F.max("place").alias("places"),
    )
    sample_window = Window.partitionBy("sample_id").orderBy("block")
    block_offsets = block_summaries.withColumn(
        "continues", F.col("opening").eqNullSafe(F.lag("closing").over(sample_window))
    ).select(
        *block_keys,
        "continues",
        (
            F.sum(F.expr("versions - int(continues)")).over(sample_window)
            - F.col("places")
        ).alias("offset"),
    )
    versions = changes.join(block_offsets.hint("merge"), block_keys).filter(
        "place > 1 or not continues"
    )
    return versions.withColumn("version_no", F.col("offset") + F.col("place")).select(
        VERSION_SCHEMA.names
    )


def with_valid_to(versions: DataFrame) -> DataFrame:
    """Add ``valid_to`` (the next version's ``valid_from``) and ``is_current`` (true for the latest version)."""
    next_versions = versions.selectExpr(
        "sample_id",
        "version_no - 1 as version_no",
        "valid_from as valid_to",
        "false as is_current",
    ).filter("version_no > 0")
    return versions.join(
        next_versions.hint("merge"), ["sample_id", "version_no"], "left"
    ).fillna({"is_current": True})
