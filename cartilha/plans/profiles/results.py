"""Distribution statistics and chart data for the 2025 municipal results.

These are exploratory, unweighted profiles of the targets spreadsheet, so they include all
networks, duplicate rows and out-of-range values.
"""

from pyspark.sql import DataFrame, SparkSession

from cartilha.operators import distributions
from cartilha.plans.layers.silver import get_silver_table

RESULT_COLUMN = "pc_alfabetizado_2025"
STATE_COLUMN = "sg_uf"


def _read_sheet_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_silver_table(spark, data_dir, "metas_municipios").select(
        STATE_COLUMN, RESULT_COLUMN
    )


def profile_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, exact median and standard deviation of the 2025 results."""
    return distributions.summary_stats(
        _read_sheet_results(spark, data_dir), RESULT_COLUMN
    )


def profile_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Return a histogram of the 2025 results, including empty bins."""
    return distributions.histogram(
        _read_sheet_results(spark, data_dir), RESULT_COLUMN, bins
    )


def profile_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Return a density estimate of the 2025 results to overlay on the histogram."""
    return distributions.density(
        _read_sheet_results(spark, data_dir), RESULT_COLUMN, points
    )


def groups_by_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by ascending median 2025 result, for ordering a chart axis."""
    results_df = _read_sheet_results(spark, data_dir).filter(
        f"{STATE_COLUMN} IS NOT NULL"
    )
    medians_df = distributions.exact_quantiles(
        results_df, [STATE_COLUMN], RESULT_COLUMN, median_value=0.5
    )
    return distributions.with_median_sort_position(medians_df, STATE_COLUMN)


def profile_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of the 2025 results for each state."""
    results_df = _read_sheet_results(spark, data_dir).filter(
        f"{STATE_COLUMN} IS NOT NULL"
    )
    stats_df = distributions.box_plot_stats(results_df, STATE_COLUMN, RESULT_COLUMN)
    ranked_df = distributions.with_median_sort_position(stats_df, STATE_COLUMN)
    return ranked_df.select(
        STATE_COLUMN, "sort_position", *stats_df.drop(STATE_COLUMN).columns
    )
