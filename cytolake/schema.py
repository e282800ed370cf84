"""Column names and schemas for the inputs and the three stored tables.

A project has subjects and a subject has samples. Laboratories deliver all three levels as one
denormalized row of strings per sample; the load normalizes these rows into one typed table per level.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Measured immune cell populations, in the order they are summed to compute totals.
POPULATIONS = ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")
TIME = "time_from_treatment_start"
SUBJECT_TRAITS = ("condition", "age", "sex", "treatment", "response")

# Required columns of the flat input, and the types they are parsed as.
FLAT_COLUMNS = (
    "project",
    "subject",
    *SUBJECT_TRAITS,
    "sample",
    "sample_type",
    TIME,
    *POPULATIONS,
)
TEXT_COLUMNS = ("condition", "sex", "treatment", "response", "sample_type")
INTEGER_COLUMNS = ("age", TIME)
NUMERIC_COLUMNS = (*INTEGER_COLUMNS, *POPULATIONS)

LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True, eq=False)
class Entity:
    """One level of the project, subject, sample hierarchy."""

    name: str
    prefix: str
    schema: StructType
    parent: Entity | None = None

    @property
    def table(self) -> str:
        return f"{self.name}s"

    @property
    def key(self) -> str:
        return f"{self.name}_id"

    @property
    def label(self) -> str:
        """The name column that the primary key is parsed from."""
        return f"{self.name}_name"

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def attributes(self) -> list[str]:
        """All columns except the primary key and name, including the foreign key to the parent."""
        return [
            column for column in self.columns if column not in (self.key, self.label)
        ]


PROJECT = Entity("project", "prj", build_schema(project_id=LONG, project_name=STRING))
SUBJECT = Entity(
    "subject",
    "sbj",
    build_schema(
        subject_id=LONG,
        project_id=LONG,
        subject_name=STRING,
        condition=STRING,
        age=LONG,
        sex=STRING,
        treatment=STRING,
        response=STRING,
    ),
    parent=PROJECT,
)
SAMPLE = Entity(
    "sample",
    "sample",
    build_schema(
        sample_id=LONG,
        subject_id=LONG,
        sample_name=STRING,
        sample_type=STRING,
        time_from_treatment_start=LONG,
        **dict.fromkeys(POPULATIONS, DOUBLE),
    ),
    parent=SUBJECT,
)
# Dependency order: a load must write parent tables before their children.
ENTITIES = (PROJECT, SUBJECT, SAMPLE)

CELL_COUNTS_SCHEMA = build_schema(
    src_row=LONG,
    delivery_id=LONG,
    received_at=TIMESTAMP,
    measured_at=TIMESTAMP,
    **dict.fromkeys(FLAT_COLUMNS, STRING),
    note=STRING,
)
COUNT_FILES_SCHEMA = build_schema(file_id=LONG, file_name=STRING, content=STRING)
COHORTS_SCHEMA = build_schema(
    cohort_id=LONG,
    project_names=ArrayType(STRING),
    condition=STRING,
    treatment=STRING,
    response=STRING,
    sample_type=STRING,
    time_point=LONG,
    min_age=LONG,
    max_age=LONG,
    sex=STRING,
    page=LONG,
)
