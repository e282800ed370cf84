"""Normalize typed input rows into project, subject and sample tables, keeping the first row per id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cytolake.operators.pruning import near_ids
from cytolake.operators.tuning import broadcast_if_small, fits_broadcast
from cytolake.schema import SUBJECT, SUBJECT_TRAITS, Entity


def deduplicate_keep_first(
    df: DataFrame, keys: Sequence[str], order: str = "src_row"
) -> DataFrame:
    """Keep the whole row with the lowest ``order`` per key, including its nulls. ``order`` must be unique.

    This uses an aggregation, so each task reduces a hot key to one row before the shuffle.
    """
    value_fields = [field for field in df.schema if field.name not in keys]
    if all(isinstance(field.dataType, NumericType) for field in value_fields):
        # Fixed-width buffers allow hash aggregation; a struct would force sort aggregation.
        return df.groupBy(*keys).agg(
            *(F.min_by(field.name, order).alias(field.name) for field in value_fields)
        )
    row_struct = F.struct(*(field.name for field in value_fields))
    return (
        df.groupBy(*keys)
        .agg(F.min_by(row_struct, order).alias("first"))
        .select(*keys, "first.*")
    )


def extract_entity_rows(loadable_rows: DataFrame, entity: Entity) -> DataFrame:
    """Build the entity's deduplicated table from the input alone, keeping each row's ``src_row``."""
    entity_rows = loadable_rows.select(*entity.columns, "src_row")
    if not entity.attributes and isinstance(
        entity_rows.schema["src_row"].dataType, NumericType
    ):
        # Without attributes, duplicates differ only in spelling. Hash aggregate first to avoid sorting them all.
        entity_rows = entity_rows.groupBy(entity.columns).agg(
            F.min("src_row").alias("src_row")
        )
    return deduplicate_keep_first(entity_rows, [entity.key])


def find_new_rows(
    loadable_rows: DataFrame, existing: DataFrame, entity: Entity
) -> DataFrame:
    """Return the entity rows whose id is not yet in the ``existing`` table.

    The scan of a large table is pruned to ids near the input's. If the input is small, a broadcast
    semi join narrows it further to the input's ids without a shuffle.
    """
    input_ids = loadable_rows.select(entity.key).distinct()
    existing = near_ids(existing, loadable_rows, entity.key)
    if not fits_broadcast(existing.select(entity.key)) and fits_broadcast(input_ids):
        existing = existing.join(F.broadcast(input_ids), entity.key, "left_semi")
    return extract_entity_rows(loadable_rows, entity).join(
        existing, entity.key, "left_anti"
    )


def mark_added(table: DataFrame, new_ids: DataFrame, key: str) -> DataFrame:
    """Add an ``added`` flag that is true for the staged ``new_ids``, which are broadcast if small to avoid a shuffle."""
    added_flags = broadcast_if_small(new_ids.select(key, F.lit(True).alias("added")))
    return table.join(added_flags, key, "left").fillna({"added": False})


def get_subject_versions(loadable_rows: DataFrame) -> DataFrame:
    """Return each distinct version of a subject's attributes in the input, with its first source row and row count."""
    renamed = loadable_rows.withColumnsRenamed(
        {"subject_name": "subject", "project_name": "project"}
    )
    columns = ["subject", "project", *SUBJECT_TRAITS]
    return (
        renamed.groupBy(columns)
        .agg(F.min("src_row").alias("first_src_row"), F.count("*").alias("row_count"))
        .select("first_src_row", *columns, "row_count")
    )


def upsert_subjects(loadable_rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the subjects table with new subjects inserted and null responses backfilled from later rows.

    A response is often assessed weeks after the first sample, so an insert-only load would miss it.
    ``added`` flags new subjects and ``filled_from`` is the source row of a late-arriving response.
    """
    value_columns = [column for column in SUBJECT.columns if column != SUBJECT.key]
    response_src_row = F.when(F.col("response").isNotNull(), F.col("src_row"))
    incoming = loadable_rows.groupBy(SUBJECT.key).agg(
        F.min_by(F.struct(*value_columns), "src_row").alias("incoming"),
        F.min_by("response", response_src_row).alias("late_response"),
        F.min(response_src_row).alias("late_row"),
    )
    merged = existing.select(
        SUBJECT.key, F.struct(*value_columns).alias("stored")
    ).join(incoming, SUBJECT.key, "full")
    resolved = merged.withColumn("kept", F.coalesce("stored", "incoming"))
    return (
        resolved.select(
            SUBJECT.key,
            "kept.*",
            F.isnull("stored").alias("added"),
            "late_response",
            "late_row",
        )
        .withColumn("filled_from", F.when(F.isnull("response"), F.col("late_row")))
        .withColumn("response", F.coalesce("response", "late_response"))
        .drop("late_response", "late_row")
    )
