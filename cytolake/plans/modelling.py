"""Queries that fit models of treatment response, trends and immune profiles.

Queries that save artifacts write them to ``output``, which defaults to a new directory under the
shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cytolake.functions.predicates import equals, in_range
from cytolake.models.clusters import cluster_profiles
from cytolake.models.components import fit_pca
from cytolake.models.imputation import impute_counts
from cytolake.models.mixed import fit_trends
from cytolake.models.response import (
    cross_validate,
    evaluate_folds,
    estimate_response_odds,
)
from cytolake.models.specimens import predict_sample_types
from cytolake.operators.comparisons import filter_assessed_subjects
from cytolake.operators.frequencies import counts_to_percentages
from cytolake.operators.longitudinal import get_baseline_samples
from cytolake.operators.neighbors import find_similar_subjects
from cytolake.schema import POPULATIONS, SAMPLE, SUBJECT, TIME
from cytolake.sources.exports import write_parquet
from cytolake.sources.scratch import generate_scratch_path
from cytolake.sources.store import Store
from cytolake.study import (
    BASELINE_TIME,
    ENROLMENT_AGES,
    FINAL_TIME,
    MELANOMA,
    PBMC,
    STUDY_DRUG,
)


def response_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how age and baseline frequencies affect a melanoma patient's odds of responding to the study drug."""
    store = Store(spark, data_dir)
    treated_subjects = filter_assessed_subjects(
        store.read(SUBJECT), treatment=STUDY_DRUG
    ).filter(in_range("age", ENROLMENT_AGES))
    return estimate_response_odds(
        get_baseline_samples(store.read(SAMPLE), treated_subjects)
    )


def response_prediction(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return each melanoma patient's out-of-fold response probability and save the model and per-fold metrics."""
    store = Store(spark, data_dir)
    output = output or generate_scratch_path(spark, "response")
    patients = store.read(SUBJECT).filter(equals("condition", MELANOMA))
    model, predictions = cross_validate(
        get_baseline_samples(store.read(SAMPLE), patients)
    )
    model.save(spark, f"{output}/model")
    write_parquet(evaluate_folds(predictions), f"{output}/fold_quality")
    return predictions


def trend_mixed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether melanoma responders' frequencies change faster in the first two weeks, allowing for repeated measures."""
    store = Store(spark, data_dir)
    samples = store.read(SAMPLE).filter(
        equals("sample_type", PBMC) & in_range(TIME, (BASELINE_TIME, FINAL_TIME))
    )
    return fit_trends(samples, filter_assessed_subjects(store.read(SUBJECT)))


def immune_profile_clusters(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Assign each subject to one of four immune profile clusters and save the clusters' mean profiles and sizes."""
    store = Store(spark, data_dir)
    assignments, clusters = cluster_profiles(
        get_baseline_samples(store.read(SAMPLE), store.read(SUBJECT))
    )
    write_parquet(clusters, output or generate_scratch_path(spark, "clusters"))
    return assignments


def similar_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors by baseline frequencies for every subject with a baseline sample."""
    store = Store(spark, data_dir)
    return find_similar_subjects(
        counts_to_percentages(
            get_baseline_samples(store.read(SAMPLE), store.read(SUBJECT))
        ),
        POPULATIONS,
    )


def profile_components(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return each sample's scores on the first two principal components and save the components."""
    scores, components = fit_pca(Store(spark, data_dir).read(SAMPLE))
    write_parquet(components, output or generate_scratch_path(spark, "axes"))
    return scores


def sample_type_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sample's type from its counts and return it alongside the stored type."""
    return predict_sample_types(Store(spark, data_dir).read(SAMPLE))


def impute_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute single missing counts, along with held-out known counts for measuring accuracy."""
    return impute_counts(Store(spark, data_dir).read(SAMPLE))
