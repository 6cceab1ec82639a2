"""Feature table for the models: one row per municipality with school context and outcomes."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions.metrics import ratio
from cartilha.operators.grouping import deduplicate_and_drop_conflicts
from cartilha.plans.layers.census import FACILITIES
from cartilha.plans.layers.gold import get_municipal_table
from cartilha.sources.layouts import ASSESSMENT_YEAR

RESULT_COLUMN = "pc_alfabetizado_aeeb_2025"
CONTEXT_FEATURES = [
    *FACILITIES,
    "share_rural",
    "alunos_por_docente_ai",
    "log_enrolment",
]
# Literacy features available before the 2025 assessment.
HISTORY_FEATURES = ["pc_alfabetizado_2023", "pc_alfabetizado_2024", "meta_2025"]


def build_features(municipalities: DataFrame) -> DataFrame:
    """Build the 2025 features, keeping nulls and dropping municipalities with conflicting rows."""
    school_count_expr = "qtd_escolas_rurais + qtd_escolas_urbanas"
    features_df = municipalities.filter(
        f"nu_ano_avaliacao = {ASSESSMENT_YEAR}"
    ).selectExpr(
        "co_municipio",
        "co_uf",
        *FACILITIES,
        f"{ratio('qtd_escolas_rurais', school_count_expr)} AS share_rural",
        "alunos_por_docente_ai",
        "CASE WHEN total_mat_fund_ai >= 0 THEN ln(1D + total_mat_fund_ai) END AS log_enrolment",
        *HISTORY_FEATURES,
        RESULT_COLUMN,
        "gap_meta_2025",
        "evolucao_2023_2025",
        "NOT atingiu_meta_2025 AS missed_target",
    )
    return deduplicate_and_drop_conflicts(features_df, "co_municipio")


def municipality_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table shared by the risk, cluster, peer and priority jobs."""
    return build_features(get_municipal_table(spark, data_dir))
