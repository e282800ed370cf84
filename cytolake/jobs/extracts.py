"""Extract a random subset of the store for auditing or for exploration on a smaller cluster."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.operators.hierarchy import filter_samples_by_subjects
from cytolake.operators.sampling import draw_stratified_sample
from cytolake.schema import SAMPLE, SUBJECT
from cytolake.sources.exports import write_parquet
from cytolake.sources.store import Store


def extract_subjects(
    store: Store,
    output_dir: str,
    fraction: Fraction,
    strata: Sequence[str] = ("project_id", "response"),
    seed: int = 0,
) -> DataFrame:
    """Write ``fraction`` of each stratum's subjects and all their samples under ``output_dir``, and return a manifest."""
    subjects_df = write_parquet(
        draw_stratified_sample(store.read(SUBJECT), strata, fraction, seed),
        f"{output_dir}/subjects.parquet",
    )
    samples_df = write_parquet(
        filter_samples_by_subjects(store.read(SAMPLE), subjects_df),
        f"{output_dir}/samples.parquet",
    )
    sample_counts_df = samples_df.groupBy("subject_id").agg(
        F.count("*").alias("sample_count")
    )
    manifest_df = subjects_df.join(sample_counts_df, "subject_id", "left").fillna(
        {"sample_count": 0}
    )
    return manifest_df.select(
        *strata, "draw_no", "stratum_size", "subject_id", "sample_count"
    )
