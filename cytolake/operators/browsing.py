"""Queries for browsing the data: filter options and pagination of the frequency table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cytolake.functions.predicates import fill_nulls
from cytolake.operators.frequencies import FREQUENCY_COLUMNS, compute_frequencies
from cytolake.operators.numbering import (
    order_by_id,
    compute_slice_offsets,
    with_row_numbers,
)
from cytolake.operators.tuning import broadcast_if_small
from cytolake.schema import POPULATIONS, TIME
from cytolake.sources.scratch import stage
from cytolake.sources.store import Tables
from cytolake.study import PAGE_SIZE

ROWS_PER_SAMPLE = len(POPULATIONS)
# Pages within this many samples of the start are served by a single-pass top-k query.
MAX_TOP_SAMPLES = 10_000


def get_timepoints(samples: DataFrame) -> DataFrame:
    """Return the distinct timepoints with their ``position`` in ascending order, nulls first."""
    # An unpartitioned window is safe here: it only covers the values of one drop-down list.
    position = F.row_number().over(Window.orderBy(F.asc_nulls_first(TIME)))
    return (
        samples.select(TIME).distinct().withColumn("position", position.cast("bigint"))
    )


def get_facet_values(tables: Tables) -> DataFrame:
    """Return the options for each drop-down filter, taken from the unfiltered tables."""

    def unpivot_facets(df: DataFrame, *columns: str) -> DataFrame:
        return df.unpivot([], list(columns), "facet", "value")

    subjects = tables.subjects.withColumn("response", fill_nulls("response"))
    text_facets = (
        unpivot_facets(tables.projects, "project_name")
        .union(unpivot_facets(subjects, "condition", "treatment", "response", "sex"))
        .union(unpivot_facets(tables.samples, "sample_type"))
        .distinct()
    )
    time_facets = get_timepoints(tables.samples).select(
        F.lit(TIME).alias("facet"),
        F.col(TIME).cast("string").alias("value"),
        "position",
    )
    return text_facets.unionByName(time_facets, allowMissingColumns=True)


def with_page_bounds(df: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Add ``row_count``, ``total_pages``, ``first_row`` and ``last_row``, derived from ``sample_count`` and ``page``.

    An empty table has one page with bounds 1 and 0. Out-of-range pages have null bounds.
    """
    page = F.expr("if(page between 1 and total_pages, page, null)")
    return (
        df.withColumn("row_count", F.col("sample_count") * ROWS_PER_SAMPLE)
        .withColumn(
            "total_pages", F.expr(_page_number_sql("greatest(row_count, 1)", page_size))
        )
        .withColumn("first_row", (page - 1) * page_size + 1)
        .withColumn(
            "last_row", F.when(page.isNotNull(), F.least(page * page_size, "row_count"))
        )
    )


def get_requested_pages(
    samples: DataFrame,
    requests: DataFrame,
    keys: Sequence[str],
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """For each row of ``requests``, return the requested ``page`` of its group's sorted frequency table.

    Avoids a global sort. The first pass counts samples per id range to find the few ranges that
    overlap the page. The second pass joins and numbers only those ranges, so the cost doesn't
    depend on the page number.
    """
    slices = compute_slice_offsets(samples, keys, order_by_id("sample_id")).join(
        requests.select(*keys, "page"), list(keys)
    )
    return _fetch_page_rows(samples, slices, keys, page_size)


def get_page(samples: DataFrame, page: int, page_size: int = PAGE_SIZE) -> DataFrame:
    """A page of the samples' sorted frequency table, counted from 1. It is empty past the end."""
    if page < 1:
        raise ValueError(f"pages are counted from 1, not {page}")
    sample_limit = -(-page * page_size // ROWS_PER_SAMPLE)
    if sample_limit <= MAX_TOP_SAMPLES:
        # An unpartitioned window is safe here: it only covers the top-k rows.
        top_samples = (
            samples.select("sample_id", *POPULATIONS)
            .orderBy("sample_id")
            .limit(sample_limit)
        )
        numbered = top_samples.withColumns(
            {
                "row_no": F.row_number().over(Window.orderBy("sample_id")),
                "page": F.lit(page),
            }
        )
        return _select_page_from_numbered(numbered, [], page_size).orderBy("position")
    slices = compute_slice_offsets(samples, [], order_by_id("sample_id")).withColumn(
        "page", F.lit(page)
    )
    return _fetch_page_rows(samples, slices, [], page_size).orderBy("position")


def build_page_index(samples: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return the first and last row number and sample id for each page of the sorted frequency table.

    The index allows a page to be fetched with a range filter on the sample id.
    """
    numbered = with_row_numbers(
        samples.select("sample_id"), [], order_by_id("sample_id")
    ).selectExpr(
        "sample_id",
        f"(row_no - 1) * {ROWS_PER_SAMPLE} + 1 as starts",
        f"row_no * {ROWS_PER_SAMPLE} as ends",
    )
    pages_sql = f"sequence({_page_number_sql('starts', page_size)}, {_page_number_sql('ends', page_size)})"
    sample_pages = numbered.selectExpr(
        f"explode({pages_sql}) as page", "ends", "sample_id"
    )
    # A placeholder row ensures page 1 exists for empty input. It doesn't affect a non-empty page's aggregates.
    placeholder = samples.sparkSession.sql(
        "select 1L as page, 0L as ends, bigint(null) as sample_id"
    )
    return (
        sample_pages.union(placeholder)
        .groupBy("page")
        .agg(
            F.expr(f"(page - 1) * {page_size} + 1").alias("first_row"),
            F.expr(f"least(page * {page_size}, max(ends))").alias("last_row"),
            F.min("sample_id").alias("first_sample"),
            F.max("sample_id").alias("last_sample"),
        )
    )


def _fetch_page_rows(
    samples: DataFrame, slices: DataFrame, keys: Sequence[str], page_size: int
) -> DataFrame:
    order = order_by_id("sample_id")
    first_page = _page_number_sql(f"rows_before * {ROWS_PER_SAMPLE} + 1", page_size)
    last_page = _page_number_sql(
        f"(rows_before + slice_rows) * {ROWS_PER_SAMPLE}", page_size
    )
    page_slices = broadcast_if_small(
        stage(slices.filter(f"page between {first_page} and {last_page}"))
    )
    # This semi-join depends only on the sample id, so Catalyst pushes it below the joins that produced `samples`.
    pruned_samples = samples.join(
        page_slices.selectExpr("slice as touched"),
        order.slice == F.col("touched"),
        "left_semi",
    )
    return _select_page_from_numbered(
        with_row_numbers(pruned_samples, keys, order, page_slices), keys, page_size
    )


def _select_page_from_numbered(
    numbered: DataFrame, keys: Sequence[str], page_size: int
) -> DataFrame:
    frequencies = compute_frequencies(numbered, [*keys, "page", "row_no"])
    population_index = F.array_position(
        F.array(*map(F.lit, sorted(POPULATIONS))), F.col("population")
    )
    return (
        frequencies.withColumn(
            "position", (F.col("row_no") - 1) * ROWS_PER_SAMPLE + population_index
        )
        .filter(f"page = {_page_number_sql('position', page_size)}")
        .select(*keys, "position", *FREQUENCY_COLUMNS)
    )


def _page_number_sql(position: str, page_size: int) -> str:
    """Return a SQL expression for the page number of a 1-based row position."""
    return f"(({position}) - 1) div {page_size} + 1"
