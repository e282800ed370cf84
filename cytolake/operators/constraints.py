"""Audit the schema's primary key, foreign key and not-null constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.functions.reshape import stack
from cytolake.operators.grouping import aggregate_in_partitions
from cytolake.schema import ENTITIES, STRING, Entity, build_schema
from cytolake.session import create_small_dataframe
from cytolake.sources.scratch import stage
from cytolake.sources.store import Tables

# SQL for each violation count per id, based on how many rows use it as primary key, have a null name, or reference it.
_VIOLATION_EXPRS = {
    "repeated": "if(id is not null and holders > 1, holders - 1, 0)",
    "unnamed": "unnamed_holders",
    "parentless": "if(id is null, children, 0)",
    "orphaned": "if(id is not null and holders = 0, children, 0)",
}
_RULES_SCHEMA = build_schema(
    scope=STRING,
    table_name=STRING,
    column_name=STRING,
    rule=STRING,
    entity=STRING,
    fault=STRING,
)


def audit_constraints(tables: Tables, cleaned: DataFrame | None = None) -> DataFrame:
    """Count the violations of each constraint, including constraints with none.

    Scope ``stored`` audits the existing tables. If ``cleaned`` input is given, scope ``staged``
    reports the violations after appending all of its rows to all three tables without validation.

    Every use of an id, as a primary or foreign key, goes through a single aggregation by that
    id. All ten rules for both scopes are derived from the result, so the tables are never joined.
    """
    scopes = ["stored"] if cleaned is None else ["stored", "staged"]
    uses = [
        _explode_id_usages(
            _select_audit_columns(tables[entity], [entity]), [entity], stored=True
        )
        for entity in ENTITIES
    ]
    estimated_rows = 2 * sum(tables[entity].count() for entity in ENTITIES)
    if cleaned is not None:
        staged = stage(_select_audit_columns(cleaned, ENTITIES))
        uses.append(_explode_id_usages(staged, ENTITIES, stored=False))
        estimated_rows += len(ENTITIES) * staged.count()
    violations = (
        aggregate_in_partitions(
            reduce(DataFrame.union, uses),
            estimated_rows,
            ["entity", "id"],
            _count_id_usages,
        )
        .groupBy("scope", "entity")
        .agg(
            *(
                F.expr(f"sum({count_sql}) as {violation_type}")
                for violation_type, count_sql in _VIOLATION_EXPRS.items()
            )
        )
        .unpivot(["scope", "entity"], list(_VIOLATION_EXPRS), "fault", "violations")
    )
    rules = create_small_dataframe(
        violations.sparkSession,
        [(scope, *rule) for scope in scopes for rule in _iter_rules()],
        _RULES_SCHEMA,
    )
    report = rules.join(violations, ["scope", "entity", "fault"], "left").fillna(
        {"violations": 0}
    )
    return report.select("scope", "table_name", "column_name", "rule", "violations")


def _iter_rules() -> Iterator[tuple[str, ...]]:
    """Yield each constraint's table, column and type, plus the entity and violation type it is counted under."""
    for entity in ENTITIES:
        yield entity.table, entity.key, "primary_key", entity.name, "repeated"
        yield entity.table, entity.label, "not_null", entity.name, "unnamed"
        if parent := entity.parent:
            yield entity.table, parent.key, "not_null", parent.name, "parentless"
            yield entity.table, parent.key, "foreign_key", parent.name, "orphaned"


def _select_audit_columns(df: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Select the key columns of ``df`` and a null-name flag for each of the ``entities``."""
    keys = [entity.key for entity in ENTITIES if entity.key in df.columns]
    return df.select(
        *keys,
        *(
            F.isnull(entity.label).alias(f"unnamed_{entity.name}")
            for entity in entities
        ),
    )


def _explode_id_usages(
    ids: DataFrame, entities: Sequence[Entity], stored: bool
) -> DataFrame:
    """Emit one row per id that an input row uses as a primary key, foreign key or both across the ``entities``."""
    parents = [entity.parent for entity in entities]
    primary_key_flags = {entity: f"true, unnamed_{entity.name}" for entity in entities}
    used_entities = (
        entity
        for entity in ENTITIES
        if entity in primary_key_flags or entity in parents
    )
    uses = [
        f"'{entity.name}', {entity.key}, {primary_key_flags.get(entity, 'false, false')}, {entity in parents}"
        for entity in used_entities
    ]
    return ids.select(
        stack(uses, "entity", "id", "own", "unnamed", "child"),
        F.lit(stored).alias("stored"),
    )


def _count_id_usages(uses: DataFrame) -> DataFrame:
    """Count primary key uses, null names and foreign key references per id, for both scopes in one aggregation."""
    flags = ("own", "unnamed", "child")
    scopes = {"stored": "stored", "staged": "true"}
    count_exprs = (
        f"count_if({flag} and {predicate}) as {scope}_{flag}"
        for scope, predicate in scopes.items()
        for flag in flags
    )
    scope_rows = [
        ", ".join([f"'{scope}'", *(f"{scope}_{flag}" for flag in flags)])
        for scope in scopes
    ]
    counts = uses.groupBy("entity", "id").agg(*map(F.expr, count_exprs))
    return counts.select(
        "entity",
        "id",
        stack(scope_rows, "scope", "holders", "unnamed_holders", "children"),
    )
