"""Build the dashboard sections for a single cohort or for all saved cohorts at once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.operators.browsing import (
    get_facet_values,
    get_page,
    get_requested_pages,
    with_page_bounds,
)
from cytolake.operators.cohorts import Cohort, tag_samples_with_cohorts
from cytolake.operators.frequencies import (
    compute_frequencies,
    compute_sorted_frequencies,
    select_wide_counts,
)
from cytolake.operators.responders import dashboard_panels, response_counts
from cytolake.operators.summaries import (
    compute_population_moments,
    summarize_populations,
    summarize_moments,
)
from cytolake.operators.trends import compute_box_plots_over_time
from cytolake.operators.tuning import partition_by_range
from cytolake.schema import POPULATIONS
from cytolake.session import cached
from cytolake.sources.exports import write_csv, write_outputs, write_parquet
from cytolake.sources.scratch import HIGH_COMPRESSION_CODEC, staging
from cytolake.sources.store import Store, Tables

COHORT_KEYS = ("cohort_id",)
SIZE_COLUMNS = (
    "cohort_id",
    "sample_count",
    "subject_count",
    "row_count",
    "total_pages",
    "first_row",
    "last_row",
)
COHORT_SECTIONS = (
    "summary",
    "counts",
    "download",
    "page",
    "caption",
    "boxes",
    "panels",
)


def build_cohort_section(
    tables: Tables, cohort: Cohort, section: str, page: int = 1
) -> DataFrame:
    """Build one of the ``COHORT_SECTIONS`` for an ad hoc cohort, sorted in display order."""
    match section:
        case "summary":
            return summarize_populations(cohort.samples(tables)).orderBy("population")
        case "counts":
            return select_wide_counts(cohort.samples(tables))
        case "download":
            return compute_sorted_frequencies(cohort.samples(tables))
        case "page":
            return get_page(cohort.samples(tables), page)
        case "caption":
            size_exprs = (
                "count(*) as sample_count",
                "count(distinct subject_id) as subject_count",
                f"{page:d}L as page",
            )
            return with_page_bounds(
                cohort.samples(tables).selectExpr(*size_exprs)
            ).drop("page")
        case "boxes":
            return compute_box_plots_over_time(cohort.samples(tables)).orderBy(
                "population", "time_position", "response"
            )
        case "panels":
            return dashboard_panels(response_counts(cohort.subjects(tables))).orderBy(
                "panel", F.desc("response")
            )
    raise ValueError(
        f"section must be one of {', '.join(COHORT_SECTIONS)}, not {section!r}"
    )


def refresh_dashboard(
    store: Store, cohorts_df: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite each section's table under ``output_dir`` and return cohort sizes and pagination bounds.

    Samples are joined to subjects once, and only samples that match a cohort are cached for the sections.
    """
    tables = store.tables()
    with (
        staging(store.spark) as stage_fn,
        cached(tag_samples_with_cohorts(tables, cohorts_df, stage_fn)) as tagged_df,
    ):
        samples_df = tagged_df.withColumn("cohort_id", F.explode("cohort_ids")).drop(
            "cohort_ids"
        )
        moments_df = compute_population_moments(samples_df, COHORT_KEYS)
        subjects_df = samples_df.select(
            "cohort_id", "subject_id", "project_name", "response"
        ).distinct()
        response_counts_df = response_counts(subjects_df, COHORT_KEYS)
        section_builders = {
            "filter_options": lambda: get_facet_values(tables),
            "cohort_summary": lambda: summarize_moments(moments_df, COHORT_KEYS),
            "cohort_page_rows": lambda: get_requested_pages(
                samples_df, cohorts_df, COHORT_KEYS
            ),
            "cohort_box_by_time": lambda: compute_box_plots_over_time(
                samples_df, COHORT_KEYS
            ),
            "cohort_responder_panels": lambda: dashboard_panels(
                response_counts_df, COHORT_KEYS
            ),
            "cohort_sizes": lambda: _compute_cohort_sizes(
                cohorts_df, moments_df, response_counts_df
            ),
        }

        def write_section(name: str, path: str) -> DataFrame:
            return write_parquet(section_builders[name](), path)

        with cached(moments_df), cached(response_counts_df):
            outputs = write_outputs(
                store.spark,
                {name: partial(write_section, name) for name in section_builders},
                output_dir,
            )
    return outputs["cohort_sizes"]


def export_downloads(
    tables: Tables, cohorts_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write each cohort's full sorted frequency table as CSV under ``output_dir/cohort_id=N`` and read it back.

    Each sample is shuffled once, regardless of how many cohorts it belongs to. Each task writes its
    range of sample ids to every matching cohort partition.
    """
    with staging(cohorts_df.sparkSession, HIGH_COMPRESSION_CODEC) as stage_fn:
        tagged_df = stage_fn(
            tag_samples_with_cohorts(tables, cohorts_df, stage_fn).select(
                "sample_id", *POPULATIONS, "cohort_ids"
            )
        )
        (match_count,) = tagged_df.agg(F.sum(F.size("cohort_ids"))).first()
        samples_df = partition_by_range(
            tagged_df, match_count or 0, "sample_id"
        ).withColumn("cohort_id", F.explode("cohort_ids"))
        frequencies_df = compute_frequencies(
            samples_df, COHORT_KEYS
        ).sortWithinPartitions(*COHORT_KEYS, "sample", "population")
        return write_csv(frequencies_df, output_dir, split_by=COHORT_KEYS)


def _compute_cohort_sizes(
    cohorts_df: DataFrame, moments_df: DataFrame, response_counts_df: DataFrame
) -> DataFrame:
    """Derive each cohort's size and pagination bounds from the small aggregates used for its summary and panels."""
    sample_counts_df = moments_df.groupBy("cohort_id").agg(
        F.max("sample_count").alias("sample_count")
    )
    subject_counts_df = response_counts_df.groupBy("cohort_id").agg(
        F.sum("subject_count").alias("subject_count")
    )
    sizes_df = cohorts_df.join(sample_counts_df, "cohort_id", "left").join(
        subject_counts_df, "cohort_id", "left"
    )
    return with_page_bounds(
        sizes_df.fillna(0, ["sample_count", "subject_count"])
    ).select(*SIZE_COLUMNS)
