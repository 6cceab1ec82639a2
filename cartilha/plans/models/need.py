"""Vulnerability clustering and intervention priority ranking for municipalities."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions.sql import all_not_null, named
from cartilha.operators.clustering import fit_kmeans, squared_distance_expr
from cartilha.operators.ordering import RankSpec, with_global_row_number, with_ranks
from cartilha.operators.regression import standardise
from cartilha.plans.layers.census import FACILITIES
from cartilha.plans.models.features import (
    CONTEXT_FEATURES,
    RESULT_COLUMN,
    municipality_features,
)
from cartilha.sources.scratch import checkpoint_reliably

N_CLUSTERS = 4
# Weight of each rank in the priority score. Integers keep tied scores exactly equal.
PRIORITY_WEIGHTS = {"gap_rank": 5, "progress_rank": 3, "facility_rank": 2}


def cluster_by_vulnerability(
    features: DataFrame, n_clusters: int = N_CLUSTERS
) -> DataFrame:
    """Run k-means on the standardised result and context. Cluster 1 has the lowest mean result.

    Municipalities with a missing feature are returned with a null cluster.
    """
    feature_columns = [RESULT_COLUMN, *CONTEXT_FEATURES]
    is_complete = all_not_null(*feature_columns)
    input_df = checkpoint_reliably(
        features.select(
            "co_municipio", *feature_columns, *named(is_complete=is_complete)
        )
    )
    complete_df = input_df.filter("is_complete")
    n_rows, scaled_exprs = standardise(complete_df, feature_columns)
    if not n_rows:
        null_columns = named(cluster_no="int(NULL)", distance="double(NULL)")
        return input_df.select("co_municipio", "is_complete", *null_columns)

    cluster_expr = fit_kmeans(complete_df, scaled_exprs, n_clusters)
    clustered_df = input_df.selectExpr(
        "*", f"CASE WHEN is_complete THEN {cluster_expr} END AS cluster"
    )
    centroid_expr = f"array({', '.join(f'avg({expr})' for expr in scaled_exprs)})"
    centroids = (
        clustered_df.filter("is_complete")
        .groupBy("cluster")
        .agg(*named(mean=centroid_expr))
        .collect()
    )
    centroids.sort(key=lambda row: row.mean)
    label_cases = (
        f"WHEN {row.cluster} THEN {cluster_no}"
        for cluster_no, row in enumerate(centroids, 1)
    )
    squared_distance_cases = (
        f"WHEN {row.cluster} THEN {squared_distance_expr(scaled_exprs, row.mean)}"
        for row in centroids
    )
    return clustered_df.selectExpr(
        "co_municipio",
        "is_complete",
        f"CASE cluster {' '.join(label_cases)} END AS cluster_no",
        f"sqrt(CASE cluster {' '.join(squared_distance_cases)} END) AS distance",
    )


def rank_by_priority(
    features: DataFrame, weights: Mapping[str, int] = PRIORITY_WEIGHTS
) -> DataFrame:
    """Rank municipalities by a weighted mean of their gap, progress and facility ranks.

    Unlike raw values, ranks share a scale and are robust to outliers. A municipality with the
    greatest need on all three metrics scores 1.
    """
    facility_index_expr = (
        f"round(({' + '.join(FACILITIES)}) / {len(FACILITIES)}, 5) AS facility_index"
    )
    metrics_df = features.selectExpr(
        "co_municipio", "gap_meta_2025", "evolucao_2023_2025", facility_index_expr
    )
    ranked_df = with_ranks(
        metrics_df.filter(all_not_null(*metrics_df.columns)),
        gap_rank=RankSpec("gap_meta_2025"),
        progress_rank=RankSpec("evolucao_2023_2025"),
        facility_rank=RankSpec("facility_index"),
    )
    weighted_rank_expr = " + ".join(
        f"{weight} * ({rank} - 1)" for rank, weight in weights.items()
    )
    scored_df = ranked_df.selectExpr(
        "co_municipio",
        "facility_index",
        *PRIORITY_WEIGHTS,
        f"1 - ({weighted_rank_expr}) / ({sum(weights.values())} * gap_rank_of) AS priority_score",
    )
    return with_global_row_number(
        scored_df, "priority_place", weighted_rank_expr, "co_municipio"
    )


def vulnerability_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group municipalities into four clusters by result and context, so support can be tailored."""
    return cluster_by_vulnerability(municipality_features(spark, data_dir))


def intervention_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank municipalities for intervention, with the greatest need ranked first."""
    return rank_by_priority(municipality_features(spark, data_dir))
