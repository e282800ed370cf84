"""Longitudinal analysis per subject: visits, baselines, changes from baseline and drift detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cytolake.functions.reshape import stack
from cytolake.functions.statistics import sample_std, scaled_sum_of_squares
from cytolake.operators.frequencies import (
    counts_to_hundredths,
    unpivot_populations,
    filter_usable_samples,
)
from cytolake.operators.hierarchy import build_subject_view, join_projects
from cytolake.operators.joins import join_lookup
from cytolake.operators.normalize import deduplicate_keep_first
from cytolake.operators.numbering import with_global_row_numbers
from cytolake.schema import POPULATIONS, TIME
from cytolake.sources.scratch import stage
from cytolake.sources.store import Tables
from cytolake.study import BASELINE_TIME, PBMC, PLANNED_TIMES

DRIFT_BLOCK_ROWS = 2_000


def get_lowest_id_samples(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the id and counts of the usable sample with the lowest id for each non-null value of ``keys``."""
    candidates = (
        filter_usable_samples(samples)
        .dropna(subset=list(keys))
        .select(*keys, "sample_id", *POPULATIONS)
    )
    return deduplicate_keep_first(candidates, keys, order="sample_id")


def visits(samples: DataFrame, sample_type: str = PBMC) -> DataFrame:
    """Return one usable sample per subject and time point, so repeated draws aren't double counted."""
    return get_lowest_id_samples(
        samples.filter(F.col("sample_type") == sample_type), ["subject_id", TIME]
    )


def get_baseline_samples(
    samples: DataFrame, subjects: DataFrame, sample_type: str = PBMC
) -> DataFrame:
    """Join each subject to its usable sample at the start of treatment, dropping subjects without one."""
    baseline_samples = samples.filter(
        (F.col("sample_type") == sample_type) & (F.col(TIME) == BASELINE_TIME)
    )
    return get_lowest_id_samples(baseline_samples, ["subject_id"]).join(
        subjects, "subject_id"
    )


def count_visit_patterns(
    tables: Tables, planned_times: Sequence[int] = PLANNED_TIMES
) -> DataFrame:
    """Count subjects per study, grouped by which ``planned_times`` have a usable sample."""
    visit = F.when(F.col(TIME).isin(*planned_times), F.col(TIME)).alias("visit")
    draw_counts = (
        filter_usable_samples(tables.samples)
        .groupBy("subject_id", visit)
        .agg(F.count("*").alias("draws"))
    )
    visit_flags = {f"has_{time}": F.col("visit") == time for time in planned_times}
    flags = {
        **visit_flags,
        "repeats": F.expr("visit is not null and draws > 1"),
        "unplanned": F.isnull("visit"),
    }
    attendance = draw_counts.groupBy("subject_id").agg(
        *(F.bool_or(condition).alias(name) for name, condition in flags.items())
    )
    return (
        build_subject_view(tables.subjects, tables.projects)
        .join(attendance, "subject_id", "left")
        .fillna(False)
        .groupBy("project_name", *visit_flags)
        .agg(
            F.count("*").alias("subject_count"),
            F.count_if("repeats").alias("with_repeats"),
            F.count_if("unplanned").alias("with_unplanned"),
        )
    )


def compute_changes_from_baseline(samples: DataFrame) -> DataFrame:
    """Compare each usable follow-up sample with its subject's baseline of the same sample type, if any."""
    series_keys = ["subject_id", "sample_type"]
    baselines = get_lowest_id_samples(
        samples.filter(F.col(TIME) == BASELINE_TIME), series_keys
    )
    follow_ups = counts_to_hundredths(
        filter_usable_samples(samples).filter(F.col(TIME) > BASELINE_TIME)
    )
    paired = join_lookup(
        follow_ups,
        _to_baseline_columns(baselines),
        series_keys,
        "left",
        spread_by="sample_id",
    )
    return _unpivot_paired_samples(paired).selectExpr(
        *("sample_id", "population", "subject_id", TIME),
        "hundredths / 100 as percentage",
        "baseline_sample_id",
        "baseline / 100 as baseline_pct",
        "(hundredths - baseline) / 100 as change",
    )


def compute_visit_changes(samples: DataFrame, subjects: DataFrame) -> DataFrame:
    """Compute the ``change`` from baseline, in hundredths, per subject, follow-up visit and population.

    The result includes the subject columns.
    """
    follow_ups = counts_to_hundredths(
        visits(samples.filter(F.col(TIME) > BASELINE_TIME))
    )
    paired = follow_ups.join(
        _to_baseline_columns(get_baseline_samples(samples, subjects)), "subject_id"
    )
    return _unpivot_paired_samples(paired).withColumn(
        "change", F.expr("hundredths - baseline")
    )


def _to_baseline_columns(baselines: DataFrame) -> DataFrame:
    return counts_to_hundredths(baselines).withColumnsRenamed(
        {name: f"baseline_{name}" for name in ("sample_id", *POPULATIONS)}
    )


def _unpivot_paired_samples(paired: DataFrame) -> DataFrame:
    """Unpivot to one row per follow-up sample and population, with ``hundredths`` and ``baseline`` columns."""
    values = [f"'{name}', {name}, baseline_{name}" for name in POPULATIONS]
    return paired.select("*", stack(values, "population", "hundredths", "baseline"))


def run_paired_t_tests(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a paired t-test on the output of ``compute_visit_changes`` per ``keys``, time point and population."""
    group_keys = [*keys, TIME, "population"]
    stats = changes.groupBy(group_keys).agg(
        F.count("*").alias("n"),
        F.expr("count_if(change > 0)").alias("risers"),
        F.avg("change").alias("mean"),
        sample_std(F.count("*"), F.sum("change"), F.expr("sum(change * change)")).alias(
            "std"
        ),
        F.expr("min(change) < max(change)").alias("varies"),
    )
    return stats.selectExpr(
        *(*group_keys, "n", "risers"),
        "mean / 100 as mean_change",
        "if(varies or n = 1, std / 100, 0) as std_change",
        "if(varies, try_divide(mean * sqrt(n), std), null) as t_stat",
    )


def find_largest_changes(
    tables: Tables, top_n: int = 10, sample_type: str = PBMC
) -> DataFrame:
    """Return the ``top_n`` subjects per study and population by absolute change from first to last visit."""
    subject_changes = (
        counts_to_hundredths(visits(tables.samples, sample_type))
        .groupBy("subject_id")
        .agg(
            F.min(TIME).alias("first_time"),
            F.max(TIME).alias("last_time"),
            *(
                (F.max_by(name, TIME) - F.min_by(name, TIME)).alias(name)
                for name in POPULATIONS
            ),
        )
        .filter("first_time < last_time")
    )
    with_projects = join_projects(
        subject_changes.join(tables.subjects, "subject_id"), tables.projects
    )
    changes = unpivot_populations(
        with_projects,
        ["project_name", "subject_id", "first_time", "last_time"],
        "change",
    )
    # Spark plans a filtered row_number as a group limit: each task keeps its own top rows before the shuffle.
    rank_window = Window.partitionBy("project_name", "population").orderBy(
        F.abs("change").desc(), "subject_id"
    )
    top_changes = changes.withColumn(
        "position", F.row_number().over(rank_window)
    ).filter(F.col("position") <= top_n)
    return top_changes.selectExpr(
        *("project_name", "population", "bigint(position) as position"),
        *("subject_id", "first_time", "last_time", "change / 100 as change"),
    )


def detect_drift(
    loadable_rows: DataFrame,
    history: int = 20,
    sigmas: float = 3,
    block_rows: int = DRIFT_BLOCK_ROWS,
) -> DataFrame:
    """Build a control chart comparing each measurement with the previous ``history`` for its subject and sample type.

    A control donor's series is far too long for one task. All rows are therefore numbered and split
    into overlapping blocks, each with a copy of the last ``history`` rows of the previous block.
    """
    if not 2 <= history <= block_rows:
        raise ValueError("history must be at least 2 and at most block_rows")
    series_keys = ["subject_id", "sample_type"]
    sample_rows = loadable_rows.select(
        "sample_id", "src_row", *series_keys, "measured_at", *POPULATIONS
    )
    deduplicated = filter_usable_samples(
        deduplicate_keep_first(sample_rows, ["sample_id"])
    ).dropna(subset=["measured_at", "sample_type"])
    measurements = stage(counts_to_hundredths(deduplicated.drop("src_row")))
    long_series = (
        measurements.groupBy(series_keys)
        .count()
        .filter(F.col("count") > history)
        .select(series_keys)
    )
    eligible = join_lookup(
        measurements, long_series, series_keys, "left_semi", spread_by="sample_id"
    )

    primary_block_sql = f"row_no div {block_rows}"
    blocks = with_global_row_numbers(
        eligible, [*series_keys, "measured_at", "sample_id"]
    ).selectExpr(
        "*",
        f"explode(sequence({primary_block_sql}, (row_no + {history}) div {block_rows})) as block",
    )
    values = unpivot_populations(
        blocks.repartition("block"),
        ["block", "row_no", "sample_id", *series_keys],
        "hundredths",
    )
    trailing_window = (
        Window.partitionBy("block", *series_keys, "population")
        .orderBy("row_no")
        .rowsBetween(-history, -1)
    )
    value, origin, n, total, sum_squares = map(
        F.col, ("hundredths", "origin", "n", "total", "squares")
    )
    # Shifting by the window's first value keeps the sum of squares exact, however large the percentages are.
    rolling_stats = values.withColumn(
        "recent", F.collect_list(value).over(trailing_window)
    ).selectExpr(
        *("*", "get(recent, 0) as origin", "size(recent) as n"),
        "aggregate(recent, 0D, (so_far, each) -> so_far + (each - recent[0])) as total",
        "aggregate(recent, 0D, (so_far, each) -> so_far + pow(each - recent[0], 2)) as squares",
    )
    # Squaring and cross-multiplying avoids division, so the comparison is exact at a control limit.
    exceeds_limit = F.pow(n * (value - origin) - total, 2) * (
        n - 1
    ) > sigmas**2 * n * scaled_sum_of_squares(n, total, sum_squares)
    return rolling_stats.filter(
        f"n = {history} and block = {primary_block_sql}"
    ).select(
        *("sample_id", "population", *series_keys),
        (value / 100).alias("percentage"),
        ((n * origin + total) / (n * 100)).alias("mean_before"),
        (sample_std(n, total, sum_squares) / 100).alias("std_before"),
        exceeds_limit.alias("flagged"),
    )
