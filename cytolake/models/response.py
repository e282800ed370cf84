"""Treatment response models on baseline samples: per-population odds ratios and a cross-validated classifier."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.models.linear import (
    SQRT_PERCENTAGES,
    array_sql,
    dot_product_sql,
    round_coefficients,
)
from cytolake.models.logistic import fit_logistic
from cytolake.operators.comparisons import (
    compute_mann_whitney,
    build_response_histogram,
)
from cytolake.operators.frequencies import counts_to_percentages
from cytolake.operators.joins import join_lookup
from cytolake.schema import DOUBLE, LONG, POPULATIONS, STRING, build_schema
from cytolake.session import cached, create_small_dataframe
from cytolake.sources.exports import write_parquet
from cytolake.sources.scratch import stage
from cytolake.study import MALE, NON_RESPONDER, RESPONDER

NUM_FOLDS = 5
# The percentages sum to 100, so the last population is redundant as a feature.
FREE_POPULATIONS = POPULATIONS[:-1]
# Pseudo-count added to each response class per treatment, which shrinks rare treatments towards even odds.
PRIOR_SUBJECTS = 5

_ODDS_SCHEMA = build_schema(term=STRING, n=LONG, estimate=DOUBLE, std_error=DOUBLE)
_SAVED_MODEL_SCHEMA = build_schema(
    position=LONG, term=STRING, treatment=STRING, coefficient=DOUBLE
)
_FEATURES = {
    **{name: SQRT_PERCENTAGES[name] for name in FREE_POPULATIONS},
    "age": "if(age between 0 and 120, (age - 65) / 10, 0)",
    "sex": f"int(sex <=> '{MALE}')",
}


def estimate_response_odds(baselines: DataFrame) -> DataFrame:
    """Estimate unpenalised response odds ratios per year of age and per percentage point of each population.

    ``baselines`` must be limited to assessed subjects (see ``filter_assessed_subjects``). The result
    is empty if the likelihood has no unique finite maximum.
    """
    features = ["age", *FREE_POPULATIONS]
    with cached(
        counts_to_percentages(baselines).selectExpr(
            "int(responded) as label", *features
        )
    ) as training_df:
        (fit,) = fit_logistic(training_df, features)
    estimates = (
        zip(["intercept", *features], fit.coefficients, fit.std_errors) if fit else []
    )
    rows = [
        (term, fit.n, estimate, std_error) for term, estimate, std_error in estimates
    ]
    return create_small_dataframe(
        baselines.sparkSession, rows, _ODDS_SCHEMA
    ).withColumn("odds_ratio", F.exp("estimate"))


@dataclass(frozen=True)
class ResponseModel:
    """A logistic model of the response on baseline counts, age, sex and the ``effect`` of each ``treatment``."""

    coefficients: tuple[float, ...]
    treatments: DataFrame = field(compare=False)

    def score(self, baselines: DataFrame) -> DataFrame:
        """Predict each subject's response ``probability``. Unseen treatments get an effect of zero."""
        scored = _score(
            _join_treatments(counts_to_percentages(baselines), self.treatments),
            array_sql(self.coefficients),
            "effect",
        )
        return scored.select("subject_id", "probability")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to Parquet with one row per term, plus one row per treatment with a null ``position``."""
        terms = enumerate(
            zip(("intercept", *_FEATURES, "treatment"), self.coefficients)
        )
        terms_df = create_small_dataframe(
            spark,
            [(i, term, None, weight) for i, (term, weight) in terms],
            _SAVED_MODEL_SCHEMA,
        )
        write_parquet(
            terms_df.union(
                self.treatments.selectExpr("null", "'effect'", "treatment", "effect")
            ),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ResponseModel:
        model_df = spark.read.schema(_SAVED_MODEL_SCHEMA).parquet(path)
        terms = sorted(model_df.filter("position is not null").collect())
        treatments = model_df.filter("position is null").selectExpr(
            "treatment", "coefficient as effect"
        )
        return cls(tuple(row.coefficient for row in terms), treatments)


def cross_validate(
    baselines: DataFrame, ridge: float = 1.0
) -> tuple[ResponseModel, DataFrame]:
    """Return a model trained on all labelled subjects, and each subject's out-of-fold probability.

    Folds are grouped by project so that study-specific effects can't inflate the scores. A model
    whose training rows lack either class predicts 0.5.
    """
    label_sql = f"bigint(case response when '{RESPONDER}' then 1 when '{NON_RESPONDER}' then 0 end) as label"
    subjects = stage(
        counts_to_percentages(baselines).selectExpr(
            "subject_id",
            f"pmod(project_id, {NUM_FOLDS}) as fold",
            label_sql,
            "age",
            "sex",
            "treatment",
            *FREE_POPULATIONS,
        )
    )
    training_filters = [*(f"fold != {fold}" for fold in range(NUM_FOLDS)), "true"]
    treatments = stage(_target_encode_treatments(subjects, training_filters))
    encoded = _join_treatments(subjects, treatments)

    labelled = encoded.dropna(subset="label")
    features = _feature_expressions("effects[model]")
    fits = fit_logistic(
        labelled, features, training_filters, ridge=ridge, tolerance=1e-2
    )
    *fold_weights, final_weights = (
        round_coefficients(fit.coefficients) if fit else np.zeros(len(features) + 1)
        for fit in fits
    )
    scored = _score(encoded, f"{array_sql(fold_weights)}[fold]", "effects[fold]")
    model = ResponseModel(
        tuple(final_weights.tolist()),
        treatments.selectExpr("treatment", f"effects[{NUM_FOLDS}] as effect"),
    )
    return model, scored.select("subject_id", "fold", "label", "probability")


def evaluate_folds(predictions: DataFrame) -> DataFrame:
    """Compute the class counts, ROC AUC and Brier score for each fold.

    For the AUC, probabilities are rounded to four decimals to keep their histogram small.
    """
    labelled = predictions.dropna(subset="label").selectExpr(
        "*", "label = 1 as responded", "rint(probability * 1e4) as bin"
    )
    u_stats = compute_mann_whitney(
        build_response_histogram(labelled, ["fold"], "bin"), ["fold"]
    )
    brier_scores = labelled.groupBy("fold").agg(
        F.expr("avg(pow(probability - label, 2))").alias("brier_score")
    )
    return u_stats.join(brier_scores, "fold").selectExpr(
        "fold",
        "n_yes",
        "n_no",
        "try_divide(u_stat, double(n_yes) * n_no) as auc",
        "brier_score",
    )


def _target_encode_treatments(
    subjects: DataFrame, training_filters: Sequence[str]
) -> DataFrame:
    """Encode each treatment, including null, as ``effects``: its smoothed response log-odds in each training set."""
    count_template = "(count_if(label = {} and {}) + {})"
    odds_exprs = (
        " / ".join(
            count_template.format(label, predicate, PRIOR_SUBJECTS) for label in (1, 0)
        )
        for predicate in training_filters
    )
    return subjects.groupBy("treatment").agg(
        F.array(*(F.ln(F.expr(odds)) for odds in odds_exprs)).alias("effects")
    )


def _join_treatments(subjects: DataFrame, treatments: DataFrame) -> DataFrame:
    return join_lookup(
        subjects,
        treatments,
        ["treatment"],
        "left",
        spread_by="subject_id",
        nulls_match=True,
    )


def _feature_expressions(effect_sql: str) -> list[str]:
    return [*_FEATURES.values(), f"coalesce({effect_sql}, 0)"]


def _score(encoded: DataFrame, weights_sql: str, effect_sql: str) -> DataFrame:
    log_odds = dot_product_sql("weights", ["1", *_feature_expressions(effect_sql)])
    with_weights = encoded.selectExpr("*", f"{weights_sql} as weights")
    return with_weights.selectExpr("*", f"1 / (1 + exp(-({log_odds}))) as probability")
