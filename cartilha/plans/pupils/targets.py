"""Pupil-level analysis of the 2025 target: confidence intervals and the size of shortfalls."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions.sql import literal, named
from cartilha.operators.grouping import deduplicate_and_drop_conflicts
from cartilha.operators.joins import lookup_join
from cartilha.operators.ordering import with_running_total
from cartilha.plans.layers.gold import MUNICIPAL_TARGET_FILTER
from cartilha.plans.layers.silver import get_silver_table
from cartilha.plans.pupils.records import (
    IN_MUNICIPAL_NETWORK,
    PERCENT_LITERATE,
    PUPIL_AGGREGATES,
    get_pupil_table,
)
from cartilha.sources.layouts import ASSESSMENT_YEAR
from cartilha.sources.scratch import checkpoint_reliably

# Standard normal critical value for a two-sided 95% confidence interval.
Z_95 = 1.959963984540054
# Floating-point tolerance for comparing weight sums, relative to a network's total weight.
_WEIGHT_TOLERANCE = 1e-11
_ELIGIBLE_PUPIL_FILTER = (
    f"nu_ano_avaliacao = {ASSESSMENT_YEAR} AND scored AND {IN_MUNICIPAL_NETWORK}"
)


def _get_consistent_targets(targets: DataFrame) -> DataFrame:
    """Return each municipality's 2025 target, dropping municipalities with conflicting values."""
    non_null_targets = targets.filter(
        f"{MUNICIPAL_TARGET_FILTER} AND meta_2025 IS NOT NULL"
    )
    return deduplicate_and_drop_conflicts(
        non_null_targets.select("co_municipio", "meta_2025"), "co_municipio"
    )


def compute_confidence_intervals(
    pupils: DataFrame, targets: DataFrame, z: float = Z_95
) -> DataFrame:
    """Compute each municipal network's result and Wilson interval, and compare with its target.

    The interval uses Kish's effective sample size because unequal weights reduce precision. Pupils
    are assumed to be independent, so clustering within schools is ignored.
    """
    n_effective = "pow(sum(vl_peso_aluno_lp), 2) / sum(pow(vl_peso_aluno_lp, 2))"
    networks = (
        pupils.filter(_ELIGIBLE_PUPIL_FILTER)
        .groupBy("co_municipio")
        .agg(*named(**PUPIL_AGGREGATES, n_effective=n_effective))
        .selectExpr(
            "*", "literate / weight AS p", f"{literal(z * z)} / n_effective AS k"
        )
    )
    centre = "100 * (p + k / 2)"
    margin = "100 * sqrt(k * p * (1 - p) + k * k / 4)"
    return networks.join(
        _get_consistent_targets(targets), "co_municipio", "left"
    ).selectExpr(
        "co_municipio",
        "n_scored",
        "n_effective",
        f"{PERCENT_LITERATE} AS pc_alfabetizado",
        f"round(({centre} - {margin}) / (1 + k), 6) AS pc_low",
        f"round(({centre} + {margin}) / (1 + k), 6) AS pc_high",
        "meta_2025",
        "CASE WHEN pc_low >= meta_2025 THEN 'reached' WHEN pc_high < meta_2025 THEN 'missed'"
        " WHEN meta_2025 IS NOT NULL THEN 'too_close' END AS verdict",
    )


def find_catch_up_groups(pupils: DataFrame, targets: DataFrame) -> DataFrame:
    """Count the additional literate pupils needed by each network below an attainable target.

    Pupils who are not yet literate are selected in descending score order, down to
    ``lowest_score``. Pupils with tied scores are included together.
    """
    agg_exprs = named(n="count(*)", weight="sum(vl_peso_aluno_lp)")
    score = named(score="CASE WHEN in_alfabetizado = 0 THEN vl_proficiencia_lp END")
    by_score = checkpoint_reliably(
        pupils.filter(_ELIGIBLE_PUPIL_FILTER)
        .groupBy("co_municipio", *score)
        .agg(*agg_exprs)
    )
    shortfall_expr = f"weight * (meta_2025 / 100 - {literal(_WEIGHT_TOLERANCE)}) - literate AS lacking"
    below_target = (
        by_score.groupBy("co_municipio")
        .agg(*named(weight="sum(weight)", literate="sum(if(score IS NULL, weight, 0))"))
        .join(
            _get_consistent_targets(targets).filter("meta_2025 <= 100"), "co_municipio"
        )
        .selectExpr(
            "co_municipio",
            f"{PERCENT_LITERATE} AS pc_alfabetizado",
            "meta_2025",
            shortfall_expr,
        )
        .filter("lacking > 0")
    )
    not_literate = by_score.filter("score IS NOT NULL").selectExpr(
        "*", "-score AS best_first"
    )
    cumulative_weights = with_running_total(
        not_literate, ["co_municipio"], ["best_first"], "weight"
    )
    return (
        lookup_join(cumulative_weights, below_target, ["co_municipio"], "inner")
        .filter("before < lacking")
        .groupBy("co_municipio")
        .agg(
            *named(
                pc_alfabetizado="max(pc_alfabetizado)",
                meta_2025="max(meta_2025)",
                n_pupils_needed="sum(n)",
                lowest_score="min(score)",
            )
        )
    )


def result_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each municipality's target as reached, missed or within the margin of error."""
    targets = get_silver_table(spark, data_dir, "metas_municipios")
    return compute_confidence_intervals(get_pupil_table(spark, data_dir), targets)


def pupils_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the additional literate pupils needed to meet each missed target."""
    targets = get_silver_table(spark, data_dir, "metas_municipios")
    return find_catch_up_groups(get_pupil_table(spark, data_dir), targets)
