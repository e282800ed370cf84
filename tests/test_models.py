"""Test models against dense single-machine reference fits and by accuracy on held-out rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cytolake import Store
from cytolake.models import clusters, logistic
from cytolake.models.components import fit_pca
from cytolake.models.imputation import impute_counts
from cytolake.models.linear import ConvergenceError
from cytolake.models.logistic import fit_logistic
from cytolake.models.mixed import fit_trends
from cytolake.models.response import ResponseModel, cross_validate, evaluate_folds
from cytolake.models.specimens import predict_sample_types
from cytolake.operators.comparisons import filter_assessed_subjects
from cytolake.operators.longitudinal import get_baseline_samples
from cytolake.plans import modelling
from cytolake.schema import TIME
from cytolake.study import SPECIMEN_TYPES
from tests.support import (
    COUNT_COLUMNS,
    query_to_pandas,
    to_pandas,
    sample,
    subject,
    table,
    collect_sorted_tuples,
)

BASELINES_SQL = """SELECT * FROM samples JOIN subjects USING (subject_id)
    WHERE sample_id IN (SELECT sample_id FROM baseline_cells) AND {} ORDER BY subject_id"""
ASSESSED_FILTER = "condition = 'melanoma' AND response IN ('yes', 'no')"


def compute_percentages(pdf):
    counts = pdf[COUNT_COLUMNS].to_numpy()
    return counts * 100 / counts.sum(axis=1, keepdims=True)


def add_intercept(*columns):
    return np.column_stack([np.ones(len(columns[0])), *columns])


def fit_dense_logistic(design_matrix, labels):
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(15):
        p = 1 / (1 + np.exp(-design_matrix @ coefficients))
        information = design_matrix.T * (p * (1 - p)) @ design_matrix
        coefficients += np.linalg.solve(information, design_matrix.T @ (labels - p))
    return coefficients, information


def predict_out_of_fold_log_odds(pdf, labels, folds):
    """Return out-of-fold log-odds from a logistic regression on the population percentages."""
    design_matrix = add_intercept(compute_percentages(pdf)[:, :4])
    scores = np.zeros(len(pdf))
    for fold in range(5):
        scores[folds == fold] = (
            design_matrix[folds == fold]
            @ fit_dense_logistic(design_matrix[folds != fold], labels[folds != fold])[0]
        )
    return scores


def auc(scores, labels):
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def create_baselines_df(spark, subjects, samples):
    return get_baseline_samples(
        table(spark, "samples", samples), table(spark, "subjects", subjects)
    )


def test_odds_model_matches_dense_fit(spark, trial_dir):
    pdf = query_to_pandas(
        trial_dir,
        BASELINES_SQL.format(
            f"{ASSESSED_FILTER} AND treatment = 'miraclib' AND age BETWEEN 50 AND 79"
        ),
    )
    labels = (pdf.response == "yes").to_numpy()
    estimates, information = fit_dense_logistic(
        add_intercept(pdf.age, compute_percentages(pdf)[:, :4]), labels
    )
    actual = to_pandas(modelling.response_odds_model(spark, trial_dir))
    assert (
        actual.term.tolist() == ["intercept", "age", *COUNT_COLUMNS[:4]]
        and (actual.n == len(pdf)).all()
    )
    expected = np.column_stack(
        [estimates, np.sqrt(np.diag(np.linalg.inv(information))), np.exp(estimates)]
    )
    np.testing.assert_allclose(
        actual[["estimate", "std_error", "odds_ratio"]], expected, rtol=1e-7
    )


@pytest.mark.parametrize(
    ("x", "labels", "has_maximum"),
    [
        pytest.param([1, 2, 3, 4], [0, 1, 0, 1], True, id="overlapping"),
        pytest.param([1, 2, 3, 4, 9000], [0, 1, 0, 1, 1], True, id="far outlier"),
        pytest.param([1, 2, 3, 4], [0, 0, 1, 1], False, id="separated"),
        pytest.param([1, 2, 2, 3], [0, 0, 1, 1], False, id="separated but for a tie"),
        pytest.param([0, 0, 0, 1], [0, 1, 0, 1], False, id="one value decides"),
        pytest.param([5, 5, 5, 5], [0, 1, 0, 1], False, id="constant"),
        pytest.param([1, 2, 3, 4], [1, 1, 1, 1], False, id="one label"),
    ],
)
def test_logistic_fit_requires_unique_finite_maximum(spark, x, labels, has_maximum):
    df = spark.sql(f"VALUES {', '.join(map(str, zip(x, labels)))} AS t (x, label)")
    (fit,) = fit_logistic(df, ["x"])
    assert (fit is not None) == has_maximum


def test_response_prediction_auc_is_comparable_to_reference_regression(
    spark, trial_dir
):
    pdf = query_to_pandas(trial_dir, BASELINES_SQL.format(ASSESSED_FILTER))
    actual = pdf.merge(
        to_pandas(modelling.response_prediction(spark, trial_dir)), on="subject_id"
    )
    labels = actual.label.to_numpy()
    assert len(actual) > 1000
    assert (
        auc(actual.probability.to_numpy(), labels)
        > auc(predict_out_of_fold_log_odds(pdf, labels, actual.fold), labels) - 0.01
    )


def test_response_prediction_scores_every_patient(strained, awkward_dir):
    pdf = query_to_pandas(awkward_dir, BASELINES_SQL.format("condition = 'melanoma'"))
    actual = collect_sorted_tuples(modelling.response_prediction(strained, awkward_dir))
    labels = [{"yes": 1, "no": 0}.get(response) for response in pdf.response]
    assert [row[:3] for row in actual] == list(
        zip(pdf.subject_id, pdf.project_id % 5, labels)
    )
    assert all(0 <= row[3] <= 1 for row in actual)


def test_cross_validation_has_no_label_leakage_and_model_round_trips(
    spark, data_root, tmp_path
):
    tables = Store(spark, f"{data_root}/sf0.001").tables()
    patients_df = get_baseline_samples(
        tables.samples, filter_assessed_subjects(tables.subjects)
    )
    model, predictions_df = cross_validate(patients_df)
    _, relabelled_df = cross_validate(
        patients_df.withColumn(
            "response", F.expr("if(project_id % 5 = 1, 'no', response)")
        )
    )
    before, after = (
        to_pandas(df).sort_values("subject_id", ignore_index=True)
        for df in (predictions_df, relabelled_df)
    )
    assert ((before.probability == after.probability) == (before.fold == 1)).all()

    model.save(spark, str(tmp_path))
    assert ResponseModel.load(spark, str(tmp_path)) == model
    assert collect_sorted_tuples(
        ResponseModel.load(spark, str(tmp_path)).score(patients_df)
    ) == collect_sorted_tuples(model.score(patients_df))
    assert to_pandas(model.score(patients_df)).probability.mean() == pytest.approx(
        before.label.mean(), abs=1e-3
    )
    expected_aucs = [
        auc(fold.probability.round(4).to_numpy(), fold.label.to_numpy())
        for _, fold in before.groupby("fold")
    ]
    assert [
        row[1]
        for row in collect_sorted_tuples(evaluate_folds(predictions_df), "fold", "auc")
    ] == pytest.approx(expected_aucs)


def test_probability_is_half_when_training_folds_lack_a_label(spark):
    subjects = [
        subject(1),
        subject(2, response="no"),
        subject(3, project_id=2, age=None, sex=None, treatment=None),
    ]
    _, predictions_df = cross_validate(
        create_baselines_df(
            spark, subjects, [sample(n, n, (n, 1, 1, 1, 1)) for n in (1, 2, 3)]
        )
    )
    probabilities = [row[3] for row in collect_sorted_tuples(predictions_df)]
    assert probabilities[:2] == [0.5, 0.5] and probabilities[2] < 0.5


def test_rarest_of_six_treatments_affects_prediction(spark):
    arms = [(f"drug {n % 5}", ("yes", "no")[n // 25 % 2]) for n in range(200)] + [
        ("rare drug", "yes")
    ] * 20
    subjects = [
        subject(n, project_id=n // 5, treatment=drug, response=label)
        for n, (drug, label) in enumerate(arms)
    ]
    _, predictions_df = cross_validate(
        create_baselines_df(spark, subjects, [sample(n, n) for n in range(220)])
    )
    probabilities = [row[3] for row in collect_sorted_tuples(predictions_df)]
    assert min(probabilities[200:]) > max(probabilities[:200]) + 0.2


def test_raises_convergence_error_at_iteration_limit(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_PASSES", 1)
    monkeypatch.setattr(clusters, "MAX_STEPS", 1)
    for query in (modelling.response_prediction, modelling.immune_profile_clusters):
        with pytest.raises(ConvergenceError):
            query(spark, awkward_dir)


def compute_mixed_model_deviance(pdf, values, parameters):
    """Return -2 * log-likelihood, up to a constant, using each subject's full covariance matrix."""
    *coefficients, subject_var, residual_var = parameters
    time = pdf[TIME].to_numpy()
    responded = (pdf.response == "yes").to_numpy()
    residuals = values - add_intercept(time, responded, responded * time) @ coefficients
    deviance = 0
    for row_indices in pdf.groupby("subject_id").indices.values():
        subject_residuals = residuals[row_indices]
        covariance = subject_var + residual_var * np.eye(len(row_indices))
        deviance += np.linalg.slogdet(covariance)[
            1
        ] + subject_residuals @ np.linalg.solve(covariance, subject_residuals)
    return deviance


def test_mixed_model_fit_is_local_likelihood_maximum(case):
    pdf = query_to_pandas(
        case[1],
        f"""SELECT * FROM totalled_samples JOIN subjects USING (subject_id)
        WHERE {ASSESSED_FILTER} AND sample_type = 'PBMC' AND {TIME} BETWEEN 0 AND 14 AND total_count <> 0""",
    )
    fits = modelling.trend_mixed_model(*case).collect()
    assert [fit[:3] for fit in fits] == [
        (name, len(pdf), pdf.subject_id.nunique()) for name in COUNT_COLUMNS
    ]
    for fit, values in zip(fits, compute_percentages(pdf).T):
        fitted_params = np.array(fit[3:])
        fitted_deviance = compute_mixed_model_deviance(pdf, values, fitted_params)
        perturbations = np.diag(1e-4 * np.maximum(np.abs(fitted_params), 1))
        feasible_params = [
            params
            for params in fitted_params + [*perturbations, *-perturbations]
            if params[4] >= 0
        ]
        assert all(
            compute_mixed_model_deviance(pdf, values, params) >= fitted_deviance - 1e-9
            for params in feasible_params
        )


@pytest.mark.parametrize(
    ("times", "responses"),
    [
        pytest.param(lambda n: [n % 3], ("yes", "no"), id="one sample each"),
        pytest.param(
            lambda n: [0, 7] if n < 2 else [0],
            ("yes", "no"),
            id="slopes leave no noise",
        ),
        pytest.param(lambda n: [7, 7], ("yes", "no"), id="one time"),
        pytest.param(lambda n: [0, 7, 14], ("yes", "yes"), id="one response"),
    ],
)
def test_mixed_model_returns_no_rows_without_unique_maximum(spark, times, responses):
    rng = np.random.default_rng(0)
    visits = [(n, time) for n in range(12) for time in times(n)]
    samples = [
        sample(i, n, rng.uniform(1, 9, 5), time) for i, (n, time) in enumerate(visits)
    ]
    subjects_df = table(
        spark, "subjects", [subject(n, response=responses[n % 2]) for n in range(12)]
    )
    assert fit_trends(
        table(spark, "samples", samples), filter_assessed_subjects(subjects_df)
    ).isEmpty()


def compute_kmeans_cost(points, rng):
    centroids, assignments = rng.permutation(np.unique(points, axis=0))[:4], None
    while True:
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        if np.array_equal(assignments, assignments := squared_distances.argmin(axis=1)):
            return squared_distances.min(axis=1).sum()
        centroids = np.array(
            [
                points[assignments == cluster_id].mean(axis=0)
                for cluster_id in np.unique(assignments)
            ]
        )


def test_clusters_converge_with_cost_near_best_of_ten_runs(case):
    pdf = query_to_pandas(case[1], BASELINES_SQL.format("true"))
    actual = collect_sorted_tuples(modelling.immune_profile_clusters(*case))
    assert actual == collect_sorted_tuples(modelling.immune_profile_clusters(*case))
    assert [row[:2] for row in actual] == list(zip(pdf.subject_id, pdf.sample_id))
    points = compute_percentages(pdf)
    cluster_ids = np.array([row[2] for row in actual])
    assert pd.unique(cluster_ids).tolist() == [1, 2, 3, 4]
    centroids = [
        points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in (1, 2, 3, 4)
    ]
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), cluster_ids - 1]
    np.testing.assert_allclose(
        [row[3] for row in actual], assigned_distances, rtol=1e-9, atol=1e-9
    )
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.99
    rng = np.random.default_rng(0)
    assert (assigned_distances**2).sum() <= 1.03 * min(
        compute_kmeans_cost(points, rng) for _ in range(10)
    )


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_assigns_one_cluster_per_distinct_profile_up_to_k(spark, distinct):
    samples = [sample(n, n, (min(n, distinct - 1), 1, 1, 1, 1)) for n in range(300)]
    assignments_df, summary_df = clusters.cluster_profiles(
        create_baselines_df(spark, map(subject, range(300)), samples)
    )
    assert [row[2] for row in collect_sorted_tuples(assignments_df)] == [
        min(n + 1, distinct) for n in range(300)
    ]
    assert [row[1] for row in collect_sorted_tuples(summary_df)] == [1] * (
        distinct - 1
    ) + [301 - distinct]


def test_kmeans_restarts_do_not_explode_rows(spark, monkeypatch):
    points = [(100 * (n % 2) + n // 2, 0, 0, 0, 0) for n in range(6)]
    points_df = table(
        spark, "samples", [sample(n, n, point) for n, point in enumerate(points)]
    )
    plans = []
    original_collect = type(points_df).collect

    def record_plan_and_collect(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_collect(df)

    monkeypatch.setattr(type(points_df), "collect", record_plan_and_collect)
    centroids = clusters._init_centroids(
        points_df.selectExpr(*COUNT_COLUMNS, "1 as weight", "subject_id as first_id"),
        2,
        0,
    )
    assert sorted(centroids[:, 0]) == [1, 101]
    assert plans and not any("Generate" in plan for plan in plans)


def test_empty_cluster_is_reinitialized(spark):
    points_df = table(
        spark, "samples", [sample(n, n, (n**2, 0, 0, 0, 0)) for n in range(6)]
    )
    weighted_df = points_df.selectExpr(
        *COUNT_COLUMNS, "1 as weight", "subject_id as first_id"
    )
    _, fitted_clusters = clusters._run_lloyd(
        weighted_df, np.array([[0.0] * 5, [-99.0] * 5])
    )
    assert [cluster.size for cluster in fitted_clusters] == [4, 2]


def test_pca_scores_match_svd(case):
    pdf = query_to_pandas(case[1], "SELECT * FROM samples ORDER BY sample_id")
    pdf = pdf[(pdf[COUNT_COLUMNS] > 0).all(axis=1)]
    log_counts = np.log(pdf[COUNT_COLUMNS].to_numpy())
    profiles = log_counts - log_counts.mean(axis=1, keepdims=True)
    profiles -= profiles.mean(axis=0)
    axes = [
        axis * np.sign(axis[np.abs(axis).argmax()])
        for axis in np.linalg.svd(profiles, full_matrices=False)[2][:2]
    ]
    actual = collect_sorted_tuples(modelling.profile_components(*case))
    assert [row[0] for row in actual] == pdf.sample_id.tolist()
    np.testing.assert_allclose(
        [row[1:] for row in actual], profiles @ np.transpose(axes), atol=1e-9
    )


def test_pca_returns_no_components_for_two_samples(spark):
    scores_df, axes_df = fit_pca(
        table(spark, "samples", [sample(1), sample(2, counts=(1, 2, 3, 4, 5))])
    )
    assert (
        collect_sorted_tuples(scores_df) == [(1, None, None), (2, None, None)]
        and axes_df.isEmpty()
    )


def test_type_prediction_covers_every_sample_with_nonzero_total(case):
    pdf = query_to_pandas(
        case[1],
        "SELECT * FROM totalled_samples WHERE total_count <> 0 ORDER BY sample_id",
    )
    actual = collect_sorted_tuples(modelling.sample_type_prediction(*case))
    assert [row[:3] for row in actual] == list(
        zip(pdf.sample_id, pdf.sample_type, pdf.subject_id % 5)
    )
    assert {row[3] for row in actual} <= set(SPECIMEN_TYPES)


def test_type_prediction_accuracy_is_comparable_to_reference_regression(
    spark, trial_dir
):
    labelled_sql = f"SELECT * FROM totalled_samples WHERE total_count <> 0 AND sample_type IN {SPECIMEN_TYPES}"
    pdf = query_to_pandas(trial_dir, labelled_sql)
    actual = pdf.merge(to_pandas(modelling.sample_type_prediction(spark, trial_dir)))
    scores = [
        predict_out_of_fold_log_odds(
            pdf, (pdf.sample_type == sample_type).to_numpy(), actual.fold
        )
        for sample_type in SPECIMEN_TYPES
    ]
    reference_predictions = np.array(SPECIMEN_TYPES)[np.argmax(scores, axis=0)]
    assert (actual.predicted_type == actual.sample_type).mean() > (
        reference_predictions == pdf.sample_type
    ).mean() - 0.01


def test_type_prediction_uses_only_out_of_fold_labels(spark):
    samples = [
        sample(1, 1, sample_type="WB"),
        sample(2, 6, sample_type="pbmc"),
        sample(3, 2, sample_type=None),
    ]
    assert [
        row[3]
        for row in collect_sorted_tuples(
            predict_sample_types(table(spark, "samples", samples))
        )
    ] == [None, None, "WB"]


def test_imputation_covers_single_missing_and_held_out_counts(case):
    expected = query_to_pandas(
        case[1],
        """SELECT sample_id, population, count AS actual_count FROM sample_cells
        WINDOW own AS (PARTITION BY sample_id)
        QUALIFY count(*) FILTER (count > 0) OVER own = if(count IS NULL, 4, if(sample_id % 10 = 0, 5, NULL))""",
    )
    actual = to_pandas(modelling.impute_missing_counts(*case))
    assert len(actual.merge(expected)) == len(actual) == len(expected)
    assert (actual.estimated_count > 0).all() and np.isfinite(
        actual.estimated_count
    ).all()


def test_imputation_outperforms_fixed_ratio_on_held_out_counts(spark, trial_dir):
    complete_samples_sql = "SELECT * FROM sample_cells QUALIFY count(*) FILTER (count > 0) OVER (PARTITION BY sample_id) = 5"
    counts_pdf = query_to_pandas(trial_dir, complete_samples_sql).assign(
        ratio=lambda pdf: pdf["count"] / (pdf.total_count - pdf["count"])
    )
    median_ratio = (
        counts_pdf[counts_pdf.sample_id % 10 != 0].groupby("population").ratio.median()
    )
    actual = counts_pdf.merge(
        to_pandas(modelling.impute_missing_counts(spark, trial_dir))
    )
    fixed_ratio_error = (
        (actual.population.map(median_ratio) / actual.ratio - 1).abs().median()
    )
    assert (
        len(actual) > 1000
        and (actual.estimated_count / actual.actual_count - 1).abs().median()
        < 0.85 * fixed_ratio_error
    )


def test_imputation_excludes_held_out_samples_from_training(spark):
    estimates_df = impute_counts(
        table(spark, "samples", [sample(10), sample(3, counts=(None, 1, 1, 1, 1))])
    )
    assert [row[3] for row in collect_sorted_tuples(estimates_df)] == [None] * 6
