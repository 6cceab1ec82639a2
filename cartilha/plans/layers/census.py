"""School context: census aggregates for schools that teach the early primary years."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions.metrics import total
from cartilha.functions.sql import named
from cartilha.plans.layers.silver import get_silver_table
from cartilha.sources.layouts import (
    MUNICIPAL_OWNER,
    PRIVATE_OWNER,
    RURAL,
    STATE_OWNER,
    URBAN,
)

TEACHES_EARLY_PRIMARY = "(in_fund_ai = 1 OR qt_mat_fund_ai > 0)"

# Maps each facility share column (a fraction from 0 to 1) to its source census flag.
FACILITIES = {
    "pct_escolas_com_internet": "in_internet",
    "pct_escolas_com_biblioteca": "in_biblioteca",
    "pct_escolas_com_lab_info": "in_lab_informatica",
    "pct_escolas_agua_potavel": "in_agua_potavel",
    "pct_escolas_energia": "in_energia_rede_publica",
}

MEASURES = {
    "qtd_escolas": "count(DISTINCT co_entidade)",
    "qtd_escolas_municipais": f"count_if(tp_dependencia = {MUNICIPAL_OWNER})",
    "qtd_escolas_estaduais": f"count_if(tp_dependencia = {STATE_OWNER})",
    "qtd_escolas_privadas": f"count_if(tp_dependencia = {PRIVATE_OWNER})",
    "qtd_escolas_urbanas": f"count_if(tp_localizacao = {URBAN})",
    "qtd_escolas_rurais": f"count_if(tp_localizacao = {RURAL})",
    "total_mat_fund_ai": total("qt_mat_fund_ai"),
    "total_mat_1_2_ano": f"{total('qt_mat_fund_ai_1')} + {total('qt_mat_fund_ai_2')}",
    "total_doc_fund_ai": total("qt_doc_fund_ai"),
    "total_tur_fund_ai": total("qt_tur_fund_ai"),
    **{
        column: f"round({total(flag)} / count(*), 4)"
        for column, flag in FACILITIES.items()
    },
}

STATE_MEASURES = [
    "qtd_escolas",
    "qtd_escolas_municipais",
    "total_mat_fund_ai",
    "total_doc_fund_ai",
    "pct_escolas_com_internet",
    "pct_escolas_com_biblioteca",
]


def aggregate_school_context(
    schools: DataFrame, group_key: str, measures: Iterable[str] = MEASURES
) -> DataFrame:
    """Aggregate the given measures by territory over schools that teach early primary.

    Only the school count is deduplicated; duplicate census rows contribute to all other measures.
    Null counts and flags are treated as 0.
    """
    eligible_schools = schools.filter(
        f"{group_key} IS NOT NULL AND {TEACHES_EARLY_PRIMARY}"
    )
    return eligible_schools.groupBy(group_key).agg(
        *named(**{name: MEASURES[name] for name in measures})
    )


def census_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the number, size and facilities of early-primary schools by municipality."""
    return aggregate_school_context(
        get_silver_table(spark, data_dir, "censo_escola"), "co_municipio"
    )


def census_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise early-primary schools by state, including those with no municipality code."""
    return aggregate_school_context(
        get_silver_table(spark, data_dir, "censo_escola"), "co_uf", STATE_MEASURES
    )
