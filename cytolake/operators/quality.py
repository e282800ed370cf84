"""Data quality checks on the input and the store: what a load rejects, merges or silently ignores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytolake.functions.cells import (
    is_integral,
    parse_id,
    parse_number,
    null_if_missing,
)
from cytolake.functions.reshape import stack
from cytolake.operators.frequencies import filter_usable_samples
from cytolake.operators.grouping import aggregate_in_partitions
from cytolake.operators.joins import join_lookup
from cytolake.operators.normalize import deduplicate_keep_first
from cytolake.operators.tuning import filter_without_pushdown
from cytolake.schema import (
    ENTITIES,
    FLAT_COLUMNS,
    NUMERIC_COLUMNS,
    POPULATIONS,
    PROJECT,
    INTEGER_COLUMNS,
    Entity,
)
from cytolake.sources.scratch import stage
from cytolake.sources.store import Tables


def find_invalid_cells(raw_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return every cell that makes its row unloadable, with the ``reason`` and the raw value."""
    columns = [*(entity.name for entity in ENTITIES), *INTEGER_COLUMNS]
    cells = raw_df.unpivot(["src_row", *carry], columns, "column_name", "raw_value")
    raw_value = F.col("raw_value")
    reason = (
        F.when(
            F.col("column_name").isin(*INTEGER_COLUMNS),
            F.when(~is_integral(parse_number(raw_value)), "not_whole"),
        )
        .when(null_if_missing(raw_value).isNull(), "missing")
        .when(_is_unparseable(raw_value), "malformed")
    )
    validated_cells = cells.select(
        "src_row", "column_name", reason.alias("reason"), "raw_value", *carry
    )
    return filter_without_pushdown(validated_cells, F.isnotnull("reason"))


def profile_columns(flat_df: DataFrame) -> DataFrame:
    """Count missing cells, invalid cells (nulled by cleaning) and distinct values per project and flat column.

    Identical raw values are grouped first, so each is validated only once.
    """
    keyed_df = flat_df.withColumn(
        PROJECT.key, parse_id(F.col(PROJECT.name), PROJECT.prefix)
    )
    value_counts = (
        keyed_df.unpivot(PROJECT.key, list(FLAT_COLUMNS), "column_name", "raw_value")
        .groupBy(PROJECT.key, "column_name", "raw_value")
        .agg(F.count("*").alias("cells"))
        .withColumn("text", null_if_missing(F.col("raw_value")))
        .withColumn(
            "invalid", F.col("text").isNotNull() & _is_unparseable(F.col("text"))
        )
    )
    return value_counts.groupBy(PROJECT.key, "column_name").agg(
        F.sum("cells").alias("row_count"),
        F.expr("sum(if(text is null, cells, 0))").alias("missing_count"),
        F.expr("sum(if(invalid, cells, 0))").alias("invalid_count"),
        F.count("text").alias("distinct_values"),
    )


def _is_unparseable(raw_value: Column) -> Column:
    """Return whether a value fails to parse as the id or number expected for its ``column_name``."""
    parse_failed = F.when(
        F.col("column_name").isin(*NUMERIC_COLUMNS), parse_number(raw_value).isNull()
    )
    for entity in ENTITIES:
        parse_failed = parse_failed.when(
            F.col("column_name") == entity.name,
            parse_id(raw_value, entity.prefix).isNull(),
        )
    return parse_failed.otherwise(False)


def reconcile_deliveries(cleaned_df: DataFrame, samples: DataFrame) -> DataFrame:
    """Count the rejected, already stored, duplicate and inserted rows of each delivery.

    Rows are not classified individually. They are counted per delivery and sample id, each new sample
    is attributed to the delivery of its first row, and the remaining rows are the duplicates.
    """
    row_counts = cleaned_df.groupBy(
        "delivery_id", F.expr("if(loadable, sample_id, null)").alias("sample_id")
    ).agg(F.count("*").alias("lines"), F.min("src_row").alias("src_row"))
    row_counts = stage(
        row_counts.join(
            samples.selectExpr("sample_id", "true as stored"), "sample_id", "left"
        )
    )
    delivery_totals = row_counts.groupBy("delivery_id").agg(
        F.sum("lines").alias("row_count"),
        F.expr("sum(if(sample_id is null, lines, 0))").alias("rejected"),
        F.expr("sum(if(stored, lines, 0))").alias("already_stored"),
    )
    new_samples = row_counts.filter("sample_id is not null and stored is null").select(
        "sample_id", "delivery_id", "src_row"
    )
    insert_counts = (
        deduplicate_keep_first(new_samples, ["sample_id"])
        .groupBy("delivery_id")
        .agg(F.count("*").alias("inserted"))
    )
    return (
        delivery_totals.join(insert_counts, "delivery_id", "left")
        .fillna({"inserted": 0})
        .withColumn(
            "repeated", F.expr("row_count - rejected - already_stored - inserted")
        )
        .select(
            "delivery_id",
            "row_count",
            "rejected",
            "already_stored",
            "repeated",
            "inserted",
        )
    )


def find_spelling_collisions(loadable_df: DataFrame, tables: Tables) -> DataFrame:
    """Find ids with multiple spellings, such as ``sbj7`` and ``sbj007``, and the name that a load keeps."""

    def stack_names(*entities: Entity) -> Column:
        return stack(
            [f"'{e.name}', {e.key}, {e.label}" for e in entities],
            "entity",
            "entity_id",
            "name",
        )

    staged_df = stage(
        loadable_df.select(
            "src_row", *(column for e in ENTITIES for column in (e.key, e.label))
        )
    )
    mentions = staged_df.select(stack_names(*ENTITIES), "src_row")
    for entity in ENTITIES:
        mentions = mentions.unionByName(
            tables[entity].select(stack_names(entity)), allowMissingColumns=True
        )
    row_count = len(ENTITIES) * staged_df.count() + sum(
        tables[entity].count() for entity in ENTITIES
    )
    return aggregate_in_partitions(
        mentions, row_count, ["entity", "entity_id"], _find_colliding_names
    )


def _find_colliding_names(mentions: DataFrame) -> DataFrame:
    # Only stored names have a null src_row. A stored name takes precedence, then the earliest input row's.
    precedence = F.struct(F.every(F.isnotnull("src_row")), F.min("src_row"))
    spellings = mentions.groupBy("entity", "entity_id", "name").agg(
        F.count("src_row").alias("lines"), precedence.alias("precedence")
    )
    id_summary = spellings.groupBy("entity_id", "entity").agg(
        F.count("*").alias("spellings"),
        F.min_by("name", "precedence").alias("kept_name"),
        (F.sum("lines") - F.min_by("lines", "precedence")).alias("other_rows"),
    )
    return id_summary.filter("spellings > 1").select(
        "entity", "entity_id", "spellings", "kept_name", "other_rows"
    )


def find_ignored_updates(
    loadable_df: DataFrame, stored_tables: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Summarize, per id and column, the input values that a load ignores although they differ from the retained one."""
    compared_columns = dict.fromkeys(
        column
        for entity in stored_tables
        for column in (entity.key, *entity.attributes)
    )
    staged_df = stage(loadable_df.select("src_row", *compared_columns))
    return reduce(
        DataFrame.union,
        (
            _find_ignored_entity_updates(staged_df, table, entity)
            for entity, table in stored_tables.items()
        ),
    )


def _find_ignored_entity_updates(
    loadable_df: DataFrame, stored_df: DataFrame, entity: Entity
) -> DataFrame:
    input_df = loadable_df.select("src_row", entity.key, *entity.attributes)
    attributes = F.struct(*entity.attributes)
    # A new id with a single row is retained as is, so most ids need no comparison.
    retained_df = (
        input_df.groupBy(entity.key)
        .agg(
            F.min_by(attributes, "src_row").alias("first"), F.count("*").alias("lines")
        )
        .join(
            stored_df.select(entity.key, attributes.alias("stored")), entity.key, "left"
        )
        .filter("lines > 1 or stored is not null")
        .select(entity.key, F.coalesce("stored", "first").alias("kept"))
    )
    diff_conditions = {
        column: f"not {column} <=> kept.{column}" for column in entity.attributes
    }
    comparisons = [
        f"'{column}', {condition}, kept.{column} is null"
        for column, condition in diff_conditions.items()
    ]
    differences = (
        join_lookup(input_df, stage(retained_df), [entity.key], spread_by="src_row")
        .filter(" or ".join(diff_conditions.values()))
        .select(
            F.lit(entity.name).alias("entity"),
            F.col(entity.key).alias("entity_id"),
            "src_row",
            stack(comparisons, "column_name", "differs", "kept_is_null"),
        )
        .filter("differs")
    )
    return differences.groupBy("entity", "entity_id", "column_name").agg(
        F.count("*").alias("differing_rows"),
        F.min("src_row").alias("first_src_row"),
        F.max("src_row").alias("last_src_row"),
        F.max("kept_is_null").alias("kept_is_null"),
    )


def find_duplicate_profiles(samples: DataFrame) -> DataFrame:
    """Find usable samples whose five population counts match another sample's, which suggests copied rows."""
    usable_samples = filter_usable_samples(samples).select(
        "sample_id", "subject_id", *POPULATIONS
    )
    groups = usable_samples.groupBy(*POPULATIONS).agg(
        F.min("sample_id").alias("first_sample_id"),
        F.count("*").alias("group_size"),
        F.count_distinct("subject_id").alias("subject_count"),
    )
    return join_lookup(
        usable_samples,
        groups.filter("group_size > 1"),
        POPULATIONS,
        spread_by="sample_id",
    ).drop(*POPULATIONS)
