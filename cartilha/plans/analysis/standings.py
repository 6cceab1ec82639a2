"""Municipal rankings against targets, and changes in results and attainment."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions.metrics import percentage, ratio, reached
from cartilha.functions.sql import named
from cartilha.operators.grouping import top_n_per_group
from cartilha.operators.ordering import RankSpec, with_ranks
from cartilha.plans.layers.gold import get_municipal_table


def rank_by_gap(municipalities: DataFrame) -> DataFrame:
    """Compute national and state ranks by gap to target, largest shortfall first."""
    gaps = municipalities.select(
        "co_uf", "co_municipio", "no_municipio", "gap_meta_2025"
    )
    ranked_df = with_ranks(
        gaps.filter("gap_meta_2025 IS NOT NULL"),
        national_rank=RankSpec("gap_meta_2025"),
        state_rank=RankSpec("gap_meta_2025", within=("co_uf",)),
    )
    percent_rank = ratio("national_rank - 1", "national_rank_of - 1")
    return ranked_df.selectExpr(
        *gaps.columns,
        "national_rank",
        "state_rank",
        f"coalesce({percent_rank}, 0) AS national_fraction",
    )


def largest_changes(municipalities: DataFrame, n: int = 10) -> DataFrame:
    """Return each state's top ``n`` increases and decreases.

    Exact duplicates are removed; conflicting values for a municipality are ranked separately.
    """
    change_column = "evolucao_2023_2025"
    changes = (
        municipalities.select("co_uf", "co_municipio", change_column)
        .filter(
            f"co_uf IS NOT NULL AND co_municipio IS NOT NULL AND {change_column} != 0"
        )
        .distinct()
        .selectExpr("*", f"if({change_column} > 0, 'up', 'down') AS direction")
    )
    order_by = [f"abs({change_column}) DESC", "co_municipio"]
    top_changes = top_n_per_group(changes, ["co_uf", "direction"], order_by, n)
    return top_changes.select(
        "co_uf", "direction", "place", "co_municipio", change_column
    )


def _target_status_expr(result: str, target: str) -> str:
    cases = "WHEN true THEN 'reached' WHEN false THEN 'missed' ELSE 'unknown'"
    return f"CASE {reached(result, target)} {cases} END"


def count_status_transitions(municipalities: DataFrame) -> DataFrame:
    """Count municipalities by state, 2024 target status and 2025 target status."""
    statuses = named(
        status_2024=_target_status_expr("pc_alfabetizado_2024", "meta_2024"),
        status_2025=_target_status_expr("pc_alfabetizado_metas_2025", "meta_2025"),
    )
    counts = municipalities.groupBy("co_uf", *statuses).agg(
        *named(n_municipios="count(*)")
    )
    # Each state's window partition has at most nine rows.
    share_expr = percentage(
        "n_municipios", "sum(n_municipios) OVER (PARTITION BY co_uf)"
    )
    return counts.selectExpr("*", f"{share_expr} AS pct_of_state")


def gap_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank municipalities by their gap to the 2025 target, nationally and within each state."""
    return rank_by_gap(get_municipal_table(spark, data_dir))


def top_movers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's ten largest municipal increases and ten largest decreases since 2023."""
    return largest_changes(get_municipal_table(spark, data_dir))


def attainment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report municipal target status transitions from 2024 to 2025, by state."""
    return count_status_transitions(get_municipal_table(spark, data_dir))
