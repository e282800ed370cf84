"""Column expressions and join helpers shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.llm.arrays import WHITE_SPACE

# At this digest size, the probability of any collision among 100 billion values is below one in ten million.
DIGEST_BYTES = 12
# Broadcast up to this many 64-bit keys (about 100 MB as a hash table); larger key sets use a shuffle join.
MAX_BROADCAST_KEYS = 2_000_000
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already sets a size. This does not affect results.

    The JVM and the Python worker each hold several copies of a batch, all outside the executor heap.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))


def digest(text: Column) -> Column:
    """Return a truncated binary SHA-256 digest of ``text``. Never null: null input is hashed as an empty string."""
    hex_digest = F.sha2(F.coalesce(text, F.lit("")), 256).substr(1, 2 * DIGEST_BYTES)
    return F.coalesce(F.unhex(hex_digest), F.lit(b""))


def row_key() -> Column:
    """Return a digest of ``doc_id`` and ``text`` that identifies a document even if ids are null or duplicated."""
    return digest(
        F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text: Column) -> Column:
    """Split on ASCII whitespace, dropping empty tokens. Null input yields an empty array."""
    normalized = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE.strip(" "):
        normalized = F.replace(normalized, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(normalized, " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Catalyst may inline an intermediate column into a lambda that references it, re-evaluating it
    for every array element. Binding the value as a lambda argument prevents this.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating it once per row regardless of downstream filters."""
    name = unique_column_name(df, "_fields")
    with_struct = df.withColumn(name, F.explode(F.array(struct_col)))
    return with_struct.withColumns(
        {field: F.col(name)[field] for field in with_struct.schema[name].dataType.names}
    ).drop(name)


def join_findings(
    docs: DataFrame, findings: DataFrame, build_fields: Callable[[Column], Column]
) -> DataFrame:
    """Left-join ``findings`` to ``docs`` and add the fields of the struct ``build_fields(finding)`` as columns.

    ``findings`` must have at most one ``finding`` per ``row`` key. For unmatched documents, ``finding`` is null.
    """
    key_name = unique_column_name(docs, "_row")
    finding_name = unique_column_name(docs, "_finding")
    renamed = findings.select(
        F.col("row").alias(key_name), F.col("finding").alias(finding_name)
    )
    joined = docs.withColumn(key_name, row_key()).join(renamed, key_name, "left")
    return with_struct_fields(joined, build_fields(F.col(finding_name))).drop(
        key_name, finding_name
    )


def filter_by_keys(
    df: DataFrame, key_cols: Sequence[Column], keys: DataFrame, how: str
) -> DataFrame:
    """Keep the rows whose ``key_cols`` match (``"semi"``) or do not match (``"anti"``) the staged table ``keys``.

    Small key sets are broadcast to avoid shuffling the texts.
    """
    name = unique_column_name(df, "_key")
    lookup = keys.select(F.struct(*keys.columns).alias(name))
    if keys.count() * len(keys.columns) <= MAX_BROADCAST_KEYS:
        lookup = F.broadcast(lookup)
    join_key = F.struct(
        *(
            key_col.alias(column)
            for key_col, column in zip(key_cols, keys.columns, strict=True)
        )
    )
    return df.join(lookup, join_key == F.col(name), how)


def total(df: DataFrame, value: Column) -> int:
    """Return the sum of ``value`` over all rows, or 0 if ``df`` is empty."""
    return df.agg(F.sum(value)).first()[0] or 0
