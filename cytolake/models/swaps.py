"""Detection of samples assigned to the wrong subject.

A profile is the centred log-ratios of a sample's counts, adjusted for specimen type. Profiles vary less
within a subject than between subjects, but five counts are rarely enough to identify one subject among
thousands. A pairwise swap is much stronger evidence: two samples that each match the other's subject
instead of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.models.components import LOG_RATIOS, with_log_ratios
from cytolake.models.linear import (
    array_sql,
    cross_products,
    mean_and_scatter,
    round_coefficients,
)
from cytolake.operators.hierarchy import filter_samples_by_subjects
from cytolake.operators.joins import join_lookup
from cytolake.operators.neighbors import (
    TOLERANCE_FACTOR,
    RadiusSearch,
    iter_squared_distances,
)
from cytolake.operators.tuning import filter_without_pushdown
from cytolake.schema import POPULATIONS
from cytolake.sources.scratch import stage
from cytolake.study import SPECIMEN_TYPES

# A misfit is a squared distance scaled by the within-subject noise variance. For correctly assigned samples it is
# chi-squared with four degrees of freedom, so these thresholds correspond to p = 1e-5, 1e-3 and 1e-2.
SUSPECT_THRESHOLD = 28.5
PLAUSIBLE_THRESHOLD = 18.5
BORDERLINE_THRESHOLD = 13.3
# Prior penalties in misfit units: first for a wrong type label or a single bad count, then for a pairwise swap.
ALT_EXPLANATION_PENALTY = 12
EXCHANGE_PENALTY = 25
PSEUDO_COUNT = 0.5
MIN_NOISE_VARIANCE = 1e-6
# Clip exponents here: smaller odds vanish when added to 1, and underflow would only slow down the computation.
_MIN_EXPONENT = -600.0
_OTHER_MEAN_COLUMNS = tuple(f"others_{axis}" for axis in LOG_RATIOS)


def detect_swaps(samples: DataFrame, subjects: DataFrame) -> DataFrame:
    """Return samples that don't match their subject, with the likely ``owner_id`` and a ``confidence`` from 0 to 1.

    ``evidence`` gives the reason each row is reported:

    - ``identical_counts``: the owner has a non-suspect sample with exactly the same counts;
    - ``mutual``: one of the owner's samples also matches this sample's subject;
    - ``profile``: the sample matches the owner better than all other subjects combined;
    - ``no_owner``: the sample is suspect, but no owner has a probability above 0.5, so none is reported;
    - ``unscored``: the sample lacks a count, a stored subject, or another sample of that subject to compare with.

    The confidence is the owner's likelihood, normalised over the no-match hypothesis and all candidates
    that the sample matches better than its recorded subject.
    """
    profiles, offsets = _center_by_sample_type(
        filter_samples_by_subjects(samples, subjects)
    )
    centroids = stage(_compute_subject_centroids(profiles))
    scored = _score_samples(
        profiles, centroids, offsets, _estimate_noise_variance(centroids)
    )
    outliers = stage(
        filter_without_pushdown(scored, F.col("doubt") > BORDERLINE_THRESHOLD)
    )
    suspects = outliers.where("suspect")

    matches_by_evidence = {
        "identical_counts": _find_copied_samples(samples, subjects, suspects),
        "mutual": _find_pairwise_swaps(outliers),
        "profile": _match_to_centroids(suspects, centroids),
    }
    all_matches = suspects.selectExpr(
        "sample_id", "'no_owner' as evidence", f"{len(matches_by_evidence)} as rank"
    )
    for rank, (evidence, matches) in enumerate(matches_by_evidence.items()):
        ranked = matches.withColumns({"evidence": F.lit(evidence), "rank": F.lit(rank)})
        all_matches = all_matches.unionByName(ranked, allowMissingColumns=True)
    best_match = F.min_by(
        F.struct("owner_id", "owner_misfit", "confidence", "evidence"), "rank"
    ).alias("strongest")
    flagged = outliers.join(
        all_matches.groupBy("sample_id").agg(best_match), "sample_id"
    )
    unscored = samples.join(scored, "sample_id", "left_anti").withColumn(
        "evidence", F.lit("unscored")
    )
    return flagged.select(
        "sample_id", "subject_id", "own_misfit", "strongest.*"
    ).unionByName(
        unscored.select("sample_id", "subject_id", "evidence"), allowMissingColumns=True
    )


def _center_by_sample_type(samples: DataFrame) -> tuple[DataFrame, list[np.ndarray]]:
    """Return samples with log-ratios centred by specimen type, and the type means. Unknown types share one mean."""
    type_index = F.array_position(
        F.array(*map(F.lit, SPECIMEN_TYPES)), F.upper(F.trim("sample_type"))
    )
    positive_counts = samples.withColumns(
        {
            name: F.expr(f"if({name} <= 0, {PSEUDO_COUNT}, {name})")
            for name in POPULATIONS
        }
    )
    log_ratios_df = with_log_ratios(positive_counts).withColumn(
        "kind", F.coalesce(type_index, F.lit(0))
    )
    products = cross_products(log_ratios_df, ["1", *LOG_RATIOS], ["kind"])
    offsets = {
        kind: round_coefficients(mean_and_scatter(matrix)[0])
        for (kind,), matrix in sorted(products.items())
    }
    offset_lookup = [
        offsets.get(kind, np.zeros(len(LOG_RATIOS)))
        for kind in range(len(SPECIMEN_TYPES) + 1)
    ]
    centered_columns = {
        axis: F.expr(f"{axis} - offset[{i}]") for i, axis in enumerate(LOG_RATIOS)
    }
    return log_ratios_df.selectExpr(
        "*", f"{array_sql(offset_lookup)}[kind] as offset"
    ).withColumns(centered_columns), [*offsets.values()]


def _compute_subject_centroids(profiles: DataFrame) -> DataFrame:
    """Compute each subject's mean profile, trimming each axis's min and max so a single outlier can't skew it."""
    trimmed_mean_template = "if(count(*) > 2, (sum({0}) - min({0}) - max({0})) / (count(*) - 2), avg({0})) as centre_{0}"
    return profiles.groupBy("subject_id").agg(
        F.count("*").alias("draws"),
        F.expr(" + ".join(f"var_samp({axis})" for axis in LOG_RATIOS)).alias("spread"),
        *(F.expr(trimmed_mean_template.format(axis)) for axis in LOG_RATIOS),
        *(F.sum(axis).alias(f"sum_{axis}") for axis in LOG_RATIOS),
    )


def _estimate_noise_variance(centroids: DataFrame) -> float:
    """Estimate the median within-subject variance per degree of freedom. Only two significant digits are reliable."""
    (median_variance,) = centroids.agg(F.percentile_approx("spread", 0.5)).first()
    return max(
        float(f"{median_variance or 0:.2g}") / (len(LOG_RATIOS) - 1), MIN_NOISE_VARIANCE
    )


def _score_samples(
    profiles: DataFrame,
    centroids: DataFrame,
    offsets: Sequence[np.ndarray],
    noise_variance: float,
) -> DataFrame:
    """Compute each sample's ``own_misfit``, its ``doubt`` and the mean of its subject's other samples.

    ``doubt`` is the capped misfit that remains after allowing for a wrong type label or a single bad count.
    """
    residual_columns = [f"gap_{name}" for name in POPULATIONS]
    squared_residuals = [f"pow({residual}, 2)" for residual in residual_columns]
    rss_by_type = [
        " + ".join(
            f"pow({residual} + offset[{i}] - {array_sql(offset[i])}, 2)"
            for i, residual in enumerate(residual_columns)
        )
        for offset in offsets
    ]
    # Dropping one count removes both its residual and the shift it causes in the other four.
    rss_without_worst = f"{' + '.join(squared_residuals)} - greatest({', '.join(squared_residuals)}) * {len(residual_columns)} / {len(residual_columns) - 1}"
    return (
        join_lookup(
            profiles,
            centroids.where("draws > 1"),
            ["subject_id"],
            spread_by="sample_id",
        )
        .selectExpr(
            "*",
            *(
                f"(sum_{axis} - {axis}) / (draws - 1) as others_{axis}"
                for axis in LOG_RATIOS
            ),
        )
        .selectExpr(
            "*",
            *(
                f"{axis} - if(draws > 2, centre_{axis}, others_{axis}) as {residual}"
                for axis, residual in zip(LOG_RATIOS, residual_columns)
            ),
            f"{array_sql(noise_variance)} * (1 + 1 / (draws - 1)) as scale",
        )
        .selectExpr(
            *("sample_id", "subject_id", "scale", *LOG_RATIOS, *_OTHER_MEAN_COLUMNS),
            f"({' + '.join(squared_residuals)}) / scale as own_misfit",
            f"array_min(array({', '.join([rss_without_worst, *rss_by_type])})) / scale as excused",
        )
        .selectExpr(
            "*",
            f"least(own_misfit, excused + {ALT_EXPLANATION_PENALTY}, {SUSPECT_THRESHOLD}) as doubt",
            f"own_misfit > {SUSPECT_THRESHOLD} and excused > {PLAUSIBLE_THRESHOLD} as suspect",
        )
    )


def _find_pairwise_swaps(outliers: DataFrame) -> DataFrame:
    """Find swapped pairs by matching each sample's (profile, leave-one-out mean) to another's with the halves swapped."""
    axes = [*LOG_RATIOS, *_OTHER_MEAN_COLUMNS]
    swapped_axes = [*_OTHER_MEAN_COLUMNS, *LOG_RATIOS]
    candidates = outliers.select(
        "sample_id", "subject_id", "doubt", *swapped_axes
    ).toDF("point_id", "owner_id", "gain", *axes)
    return _find_likeliest_owners(
        outliers.withColumn("gain", F.col("doubt") - EXCHANGE_PENALTY), candidates, axes
    )


def _match_to_centroids(suspects: DataFrame, centroids: DataFrame) -> DataFrame:
    coordinate_exprs = (f"centre_{axis} as {axis}" for axis in LOG_RATIOS)
    candidates = centroids.selectExpr(
        "subject_id as point_id",
        "subject_id as owner_id",
        "0D as gain",
        *coordinate_exprs,
    )
    return _find_likeliest_owners(
        suspects.withColumn("gain", F.lit(BORDERLINE_THRESHOLD)), candidates, LOG_RATIOS
    )


def _find_likeliest_owners(
    samples: DataFrame, candidates: DataFrame, axes: Sequence[str]
) -> DataFrame:
    """Return each sample's owner with probability above 0.5, if any, among candidates closer than its own subject.

    The sample's ``gain`` plus the candidate's, minus their misfit, is twice the candidate's log-odds against no match.

    Odds are aggregated in two radius searches to avoid shuffling one row per (sample, owner) pair. The first is a
    weighted majority vote: each cell within the radius from ``_compute_search_radius`` votes for its top owner,
    weighted by that owner's margin over the cell's other owners combined. A negative margin counts against all
    owners. An owner with a majority of the total odds always wins more than half of the vote. Only samples with
    such a winner need the second search, which sums the odds over all their candidates.
    """
    axes, num_profiles = list(axes), len(axes) // len(LOG_RATIOS)

    def iter_odds(
        queries_pdf: pd.DataFrame, points_pdf: pd.DataFrame
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch's query slice and its query-by-point odds matrix, excluding the query's own gain."""
        subject_ids, scale, own_misfit = (
            queries_pdf[name].to_numpy()[:, None]
            for name in ("subject_id", "scale", "own_misfit")
        )
        owner_ids = points_pdf.owner_id.to_numpy()
        weights = np.exp(points_pdf.gain.to_numpy() / 2)
        max_sq_distance = num_profiles * own_misfit * scale / TOLERANCE_FACTOR
        exponent_factor = -0.5 / scale
        for batch, sq_distances in iter_squared_distances(
            queries_pdf[axes].to_numpy(), points_pdf[axes].to_numpy()
        ):
            is_eligible = (sq_distances < max_sq_distance[batch]) & (
                owner_ids != subject_ids[batch]
            )
            odds = np.multiply(sq_distances, exponent_factor[batch], out=sq_distances)
            np.exp(odds.clip(_MIN_EXPONENT, 0, out=odds), out=odds)
            odds *= weights
            odds *= is_eligible
            yield batch, odds

    def compute_cell_votes(
        queries_pdf: pd.DataFrame, points_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        # Sort owners with multiple candidates first, then sum each such owner's odds into its first column.
        points_pdf = points_pdf.assign(
            lone=~points_pdf.owner_id.duplicated(keep=False)
        ).sort_values(["lone", "owner_id"])
        owner_ids = points_pdf.owner_id.to_numpy()
        num_duplicated = (~points_pdf.lone).sum()
        group_starts = np.unique(owner_ids[:num_duplicated], return_index=True)[1]
        best_index = np.zeros(len(queries_pdf), dtype=int)
        best_odds = np.zeros(len(queries_pdf))
        total_odds = np.zeros(len(queries_pdf))
        for batch, odds in iter_odds(queries_pdf, points_pdf):
            total_odds[batch] = odds.sum(1)
            if num_duplicated:
                odds[:, group_starts] = np.add.reduceat(
                    odds[:, :num_duplicated], group_starts, axis=1
                )
            best_index[batch] = odds.argmax(1)
            best_odds[batch] = odds[np.arange(len(odds)), best_index[batch]]
        gain_factor = np.exp(queries_pdf.gain.to_numpy() / 2)
        other_odds = total_odds - best_odds
        return queries_pdf[["query_id"]].assign(
            owner_id=owner_ids[best_index],
            lead=gain_factor * (best_odds - other_odds),
            rivals=gain_factor * other_odds,
        )

    def sum_cell_odds(
        queries_pdf: pd.DataFrame, points_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        owner_ids = points_pdf.owner_id.to_numpy()
        majority_owner_ids = queries_pdf.owner_id.to_numpy()[:, None]
        query_coords = queries_pdf[axes].to_numpy()
        point_coords = points_pdf[axes].to_numpy()
        min_sq_distance = np.full(len(queries_pdf), np.inf)
        owner_odds = np.zeros(len(queries_pdf))
        total_odds = np.zeros(len(queries_pdf))
        for batch, odds in iter_odds(queries_pdf, points_pdf):
            total_odds[batch] = odds.sum(1)
            row, column = np.divmod(
                np.flatnonzero((owner_ids == majority_owner_ids[batch]) & (odds > 0)),
                len(owner_ids),
            )
            owner_odds[batch] = np.bincount(row, odds[row, column], len(odds))
            np.minimum.at(
                min_sq_distance[batch],
                row,
                ((query_coords[batch][row] - point_coords[column]) ** 2).sum(1),
            )
        gain_factor = np.exp(queries_pdf.gain.to_numpy() / 2)
        return queries_pdf[["query_id", "owner_id"]].assign(
            misfit=min_sq_distance / queries_pdf.scale.to_numpy(),
            odds=gain_factor * owner_odds,
            all_odds=gain_factor * total_odds,
        )

    search = RadiusSearch(candidates, axes)
    compute_votes = partial(
        search.summarise,
        summary=compute_cell_votes,
        schema="query_id long, owner_id long, lead double, rivals double",
    )
    radius_sql = f"{num_profiles} * own_misfit * scale as reach"
    queries = samples.selectExpr(
        "sample_id as query_id",
        "subject_id",
        "scale",
        "own_misfit",
        "gain",
        radius_sql,
        *axes,
    )
    majority_owners = _select_majority_owners(
        compute_votes(_compute_search_radius(queries, search.points, compute_votes))
    )
    odds_schema = (
        "query_id bigint, owner_id bigint, misfit double, odds double, all_odds double"
    )
    cell_odds = search.summarise(
        stage(queries.join(majority_owners, "query_id")), sum_cell_odds, odds_schema
    )
    matches = cell_odds.groupBy(F.col("query_id").alias("sample_id"), "owner_id").agg(
        F.expr(f"min(misfit) / {num_profiles} as owner_misfit"),
        F.expr("sum(odds) / (1 + sum(all_odds)) as confidence"),
    )
    return matches.where("confidence > 0.5")


def _compute_search_radius(
    queries: DataFrame,
    candidates: DataFrame,
    compute_votes: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Shrink each query's ``reach`` (squared search radius) and drop queries that can't have a likely owner.

    A likely owner's odds exceed all others combined by more than 1, and no owner's odds outside the radius sum
    to 1, so that owner still has the majority inside it. If every owner has a single candidate, that candidate
    must also outweigh the competing odds in the query's own cell. Denser regions therefore get a smaller
    radius, to the point where no candidate could be close enough.
    """
    owner_stats = candidates.groupBy("owner_id").agg(
        F.count("*").alias("points"), F.expr("sum(exp(gain / 2)) as weight")
    )
    max_points, max_weight = owner_stats.agg(F.max("points"), F.max("weight")).first()
    required_odds = F.lit(1.0)
    if max_points == 1:
        own_cell_odds = (
            compute_votes(queries.withColumn("reach", F.lit(0.0)))
            .groupBy("query_id")
            .agg(F.max("rivals").alias("rivals"))
        )
        queries = stage(queries.join(own_cell_odds, "query_id", "left"))
        required_odds = F.expr("1 + coalesce(rivals, 0)")
    max_sq_radius = (
        F.col("gain") + 2 * F.log((max_weight or 1.0) / required_odds)
    ) * F.col("scale")
    return (
        queries.withColumn("reach", F.least("reach", max_sq_radius))
        .where("reach >= 0")
        .drop("rivals")
    )


def _select_majority_owners(votes: DataFrame) -> DataFrame:
    """Return each query's weighted majority owner, if any. A negative ``lead`` counts as a vote for no owner."""
    voted_owner = F.expr("if(lead > 0, owner_id, null) as owner_id")
    vote_totals = votes.groupBy("query_id", voted_owner).agg(
        F.sum(F.abs("lead")).alias("lead")
    )
    majority_owners = vote_totals.groupBy("query_id").agg(
        F.expr("if(2 * max(lead) >= sum(lead), max_by(owner_id, lead), null) as top")
    )
    return majority_owners.dropna().toDF("query_id", "owner_id")


def _find_copied_samples(
    samples: DataFrame, subjects: DataFrame, suspects: DataFrame
) -> DataFrame:
    """Find suspects whose counts duplicate another subject's non-suspect sample. Ties go to the lowest subject id."""
    suspect_samples = samples.join(suspects, "sample_id", "left_semi")
    suspect_counts = stage(suspect_samples.select(*POPULATIONS).distinct())
    matching_samples = join_lookup(
        samples, suspect_counts, POPULATIONS, "left_semi", spread_by="sample_id"
    )
    candidate_owners = (
        matching_samples.join(suspects, "sample_id", "left_anti")
        .select("subject_id", *POPULATIONS)
        .distinct()
    )
    owners_by_counts = candidate_owners.join(
        subjects, "subject_id", "left_semi"
    ).groupBy(*POPULATIONS)
    owner_lookup = stage(
        owners_by_counts.agg(
            F.min("subject_id").alias("owner_id"), F.expr("1 / count(*) as confidence")
        )
    )
    duplicates = join_lookup(
        suspect_samples, owner_lookup, POPULATIONS, spread_by="sample_id"
    ).where("owner_id != subject_id")
    return duplicates.selectExpr(
        "sample_id", "owner_id", "0D as owner_misfit", "confidence"
    )
