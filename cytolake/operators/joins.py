"""Skew-tolerant lookup joins, using a broadcast or salting of hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytolake.functions.predicates import all_of
from cytolake.operators.tuning import fits_broadcast, get_shuffle_partitions
from cytolake.schema import LONG, build_schema
from cytolake.session import create_small_dataframe

HOT_KEY_ROWS_SETTING = "spark.cytolake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
SAMPLED_ROWS_PER_HOT_KEY = 100
# Salted keys are hash partitioned, so an even distribution needs several salts per partition.
SALTS_PER_PARTITION = 16


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key, as an inner, left, semi or anti join.

    The lookup is broadcast if it is small enough. Otherwise both sides are shuffled: the rows of each
    hot key are salted by the hash of their ``spread_by`` column to spread them across partitions, and
    the matching lookup rows are replicated for each salt. The salt is deterministic, so a retried
    task sends its rows to the same partitions.
    """
    join = join_matching_nulls if nulls_match else _join_unsalted
    if fits_broadcast(lookup):
        return join(df, F.broadcast(lookup), keys, how)
    salt_counts = compute_hot_key_salts(df, keys)
    if not salt_counts:
        return join(df, lookup, keys, how)
    hot_keys = F.broadcast(
        create_small_dataframe(
            df.sparkSession,
            salt_counts.items(),
            build_schema(_hot_key=LONG, _ways=LONG),
        )
    )
    num_salts = F.coalesce("_ways", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.join(
            hot_keys, F.xxhash64(*keys) == F.col("_hot_key"), "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_hot_key", "_ways")

    salted = add_salt(df, F.pmod(F.hash(spread_by), num_salts))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return join(salted, replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def join_matching_nulls(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join (null equals null, as in ``groupBy``), keeping the left key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        F.equal_null(key, right_key) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def compute_hot_key_salts(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return a mapping from the hash of each hot key to its number of salts.

    A key gets one salt for each of its rows in a small sample, so its replicated lookup rows are always
    far fewer than its input rows. A poor estimate affects performance, not results.

    The result size is bounded by the partition count rather than the data: a key outside the most frequent
    ``SALTS_PER_PARTITION`` per partition is no larger than one salt bucket, so it needs no salting.
    """
    hot_key_threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / hot_key_threshold)
    counts = (
        df.select(F.xxhash64(*keys).alias("key"))
        .sample(fraction, seed=0)
        .groupBy("key")
        .count()
    )
    hot_keys = counts.filter(F.col("count") >= hot_key_threshold * fraction).orderBy(
        F.desc("count"), "key"
    )
    max_salts = SALTS_PER_PARTITION * get_shuffle_partitions(df)
    return {
        key: min(sampled_count, max_salts)
        for key, sampled_count in hot_keys.take(max_salts)
    }


def _join_unsalted(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return left.join(right, list(keys), how)
