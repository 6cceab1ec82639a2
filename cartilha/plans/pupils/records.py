"""Deduplicated inputs for the pupil-level jobs: one record per pupil and year, and per school."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions.metrics import percentage, ratio
from cartilha.operators.grouping import first_per_group
from cartilha.sources.layouts import MUNICIPAL_OWNER
from cartilha.sources.lineage import read_if_current, build_and_store
from cartilha.sources.tables import read_typed_bronze_table
from cartilha.sources.warehouse import Warehouse

PUPILS_TABLE = "silver.aeeb_aluno"
IN_MUNICIPAL_NETWORK = (
    f"tp_dependencia = {MUNICIPAL_OWNER} AND co_municipio IS NOT NULL"
)

SCHOOL_CONTEXT_COLUMNS = (
    "co_municipio",
    "tp_dependencia",
    "tp_localizacao",
    "in_internet",
    "in_biblioteca",
    "qt_mat_fund_ai",
    "qt_doc_fund_ai",
)

# These aggregates are additive, so a job can pre-aggregate pupils at a fine grain and then roll up
# far fewer rows.
PUPIL_AGGREGATES = {
    "n_pupils": "count(*)",
    "n_scored": "count_if(scored)",
    "weight": "sum(vl_peso_aluno_lp) FILTER (WHERE scored)",
    "literate": "sum(vl_peso_aluno_lp * in_alfabetizado) FILTER (WHERE scored)",
    "points": "sum(vl_peso_aluno_lp * vl_proficiencia_lp) FILTER (WHERE scored)",
}
ROLLUP_AGGREGATES = {name: f"sum({name})" for name in PUPIL_AGGREGATES}
PERCENT_LITERATE = percentage("literate", "weight")
MEAN_SCORE = ratio("points", "weight")

_ATTENDANCE_COLUMNS = (
    "co_uf",
    "co_municipio",
    "co_entidade",
    "tp_dependencia",
    "in_presenca_lp",
)
RECORD_COLUMNS = (
    "nu_ano_avaliacao",
    "id_aluno",
    *_ATTENDANCE_COLUMNS,
    "vl_peso_aluno_lp",
    "vl_proficiencia_lp",
    "in_alfabetizado",
)
_IS_SCORED = (
    "in_presenca_lp = 1 AND vl_peso_aluno_lp > 0"
    " AND vl_proficiencia_lp IS NOT NULL AND in_alfabetizado IN (0, 1)"
)


def clean_pupils(raw_pupils: DataFrame) -> DataFrame:
    """Deduplicate by pupil and year, keeping the record with the highest score.

    The other columns break ties, so the result is independent of row order. ``scored`` flags the
    records that count towards indicators.
    """
    tiebreakers = [*_ATTENDANCE_COLUMNS, "vl_peso_aluno_lp", "in_alfabetizado"]
    order_by = [
        "vl_proficiencia_lp DESC NULLS LAST",
        *(f"{column} NULLS LAST" for column in tiebreakers),
    ]
    keyed_pupils = raw_pupils.filter(
        "nu_ano_avaliacao IS NOT NULL AND id_aluno IS NOT NULL"
    )
    # Put the ID first: Spark sorts fastest when the leading column resolves most comparisons.
    return first_per_group(
        keyed_pupils, ["id_aluno", "nu_ano_avaliacao"], order_by
    ).selectExpr(*RECORD_COLUMNS, f"coalesce({_IS_SCORED}, false) AS scored")


def get_latest_school_records(schools: DataFrame) -> DataFrame:
    """Return the context columns from each school's latest census record."""
    order_by = [
        "nu_ano_censo DESC NULLS LAST",
        *(f"{c} NULLS LAST" for c in SCHOOL_CONTEXT_COLUMNS),
    ]
    return first_per_group(schools, ["co_entidade"], order_by).select(
        "co_entidade", *SCHOOL_CONTEXT_COLUMNS
    )


def _build_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_pupils(read_typed_bronze_table(spark, data_dir, "aeeb_ts_aluno"))


def get_pupil_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored Silver pupil table if it is current, otherwise derive it from Bronze."""
    stored = read_if_current(Warehouse(spark, data_dir), PUPILS_TABLE)
    return (
        _build_from_bronze(spark, data_dir)
        if stored is None
        else stored.select(*RECORD_COLUMNS, "scored")
    )


def silver_aeeb_aluno(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the Silver pupil table so that downstream jobs do not each have to deduplicate."""
    build = partial(_build_from_bronze, spark, data_dir)
    return build_and_store(spark, data_dir, PUPILS_TABLE, build, warehouse).rows
