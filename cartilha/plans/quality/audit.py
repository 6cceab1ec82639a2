"""Data quality audit: 27 Silver and Gold checks that gate a refresh, plus seven on raw pupil data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions.sql import named
from cartilha.operators.checks import (
    STATUS_COUNTS,
    Coverage,
    ForeignKey,
    InRange,
    MatchesFormula,
    MinRows,
    NotNull,
    Tables,
    Unique,
    run_checks,
    summarise,
)
from cartilha.plans.layers import gold
from cartilha.plans.layers.silver import CLEANING_SPECS, get_silver_table
from cartilha.sources.lineage import CURRENT, read_if_current, get_freshness
from cartilha.sources.scratch import checkpoint_reliably
from cartilha.sources.tables import read_typed_bronze_table
from cartilha.sources.warehouse import Warehouse

REPORT_TABLE = "auditoria"
HISTORY_TABLE = ("gold", "auditoria_historico")
GAP_TOLERANCE = 0.05

_RESULTS_TABLE = "silver.aeeb_municipio"
_SHEET_TABLE = "silver.metas_municipios"
_SCHOOLS_TABLE = "silver.censo_escola"
_STATE_RESULTS_TABLE = "silver.aeeb_estado"
_STATE_SHEET_TABLE = "silver.metas_ufs"
_MUNICIPAL_TABLE = "gold.indicador_municipio"
_COMPARISON_TABLE = "gold.metas_vs_resultados"
_STATES_TABLE = "gold.indicador_uf"
_RAW_PUPILS_TABLE = "bronze.aeeb_ts_aluno"
_RAW_SCHOOLS_TABLE = "bronze.censo_escola"
AUDITED_TABLES = (
    *(f"silver.{table}" for table in CLEANING_SPECS),
    _MUNICIPAL_TABLE,
    _COMPARISON_TABLE,
    _STATES_TABLE,
)

SILVER_RULES = (
    MinRows(_RESULTS_TABLE, 1000),
    NotNull(_RESULTS_TABLE, "co_municipio"),
    Unique(_RESULTS_TABLE, ("co_municipio", "id_tipo_rede")),
    InRange(_RESULTS_TABLE, "pc_aluno_alfabetizado"),
    MinRows(_SHEET_TABLE, 1000),
    NotNull(_SHEET_TABLE, "co_municipio"),
    Unique(_SHEET_TABLE, ("co_municipio", "tp_rede")),
    InRange(_SHEET_TABLE, "pc_alfabetizado_2025"),
    InRange(_SHEET_TABLE, "meta_2025"),
    MinRows(_SCHOOLS_TABLE, 10000),
    NotNull(_SCHOOLS_TABLE, "co_entidade"),
    Unique(_SCHOOLS_TABLE, ("co_entidade",)),
    NotNull(_STATE_RESULTS_TABLE, "co_uf"),
    NotNull(_STATE_SHEET_TABLE, "co_uf"),
)

# Names and descriptions are in Portuguese because report users already know them in that form.
GOLD_RULES = (
    MinRows(_MUNICIPAL_TABLE, 1000),
    MinRows(_COMPARISON_TABLE, 1000),
    MinRows(_STATES_TABLE, 20),
    NotNull(_MUNICIPAL_TABLE, "co_municipio"),
    Unique(_MUNICIPAL_TABLE, ("co_municipio",)),
    NotNull(_STATES_TABLE, "co_uf"),
    Unique(_STATES_TABLE, ("co_uf",)),
    InRange(_MUNICIPAL_TABLE, "pc_alfabetizado_aeeb_2025"),
    InRange(_MUNICIPAL_TABLE, "pc_alfabetizado_metas_2025"),
    Coverage(
        _MUNICIPAL_TABLE,
        "cobertura_join_metas",
        "% municípios com match em Metas",
        column="pc_alfabetizado_metas_2025",
    ),
    Coverage(
        _MUNICIPAL_TABLE,
        "cobertura_join_censo",
        "% municípios com match em Censo",
        column="qtd_escolas",
    ),
    ForeignKey(
        _MUNICIPAL_TABLE,
        "integridade_gold_em_aeeb_silver",
        "Municípios Gold sem correspondente em silver.aeeb_municipio (rede 3)",
        key="co_municipio",
        parent=_RESULTS_TABLE,
        parent_filter=gold.MUNICIPAL_RESULT_FILTER,
    ),
    MatchesFormula(
        _MUNICIPAL_TABLE,
        "consistencia_calculo_gap_meta_2025",
        f"Linhas com gap_meta_2025 inconsistente (tol. {GAP_TOLERANCE})",
        column="gap_meta_2025",
        formula="pc_alfabetizado_metas_2025 - meta_2025",
        tolerance=GAP_TOLERANCE,
    ),
)

PUPIL_RULES = (
    MinRows(_RAW_PUPILS_TABLE, 10000),
    NotNull(_RAW_PUPILS_TABLE, "id_aluno"),
    NotNull(_RAW_PUPILS_TABLE, "co_municipio"),
    Unique(_RAW_PUPILS_TABLE, ("nu_ano_avaliacao", "id_aluno")),
    InRange(_RAW_PUPILS_TABLE, "in_alfabetizado", 0, 1),
    ForeignKey(
        _RAW_PUPILS_TABLE,
        "integridade_aluno_em_censo",
        "Alunos sem escola no censo",
        key="co_entidade",
        parent=_RAW_SCHOOLS_TABLE,
    ),
    Coverage(
        _RAW_PUPILS_TABLE,
        "cobertura_proficiencia",
        "% alunos com proficiência",
        column="vl_proficiencia_lp",
        decimals=None,
    ),
)

_AUDITED_MUNICIPAL_COLUMNS = [
    "co_uf",
    "co_municipio",
    "pc_alfabetizado_aeeb_2025",
    "pc_alfabetizado_metas_2025",
    "meta_2025",
    "gap_meta_2025",
    "atingiu_meta_2025",
    "qtd_escolas",
]
_RESULT_COLUMNS = ["ordem", "camada", "tabela", "nome", "status", "valor"]
_MARKDOWN_HEADER = [
    "| Status | Camada | Tabela | Check | Detalhe | Valor |",
    "|---" * 6 + "|",
]
_MARKDOWN_ROW_EXPR = (
    "format_string('| %s | %s | `%s` | %s | %s | %s |',"
    " status, camada, tabela, nome, detalhe, valor_impresso)"
)


class NotCurrent(Exception):
    """Raised when an audited table is missing or stale relative to its inputs."""


@dataclass(frozen=True)
class Report:
    """A stored audit report: one row per check, each with the run's timestamp and status counts."""

    rows: DataFrame

    @property
    def exit_code(self) -> int:
        """1 if any check failed, else 0."""
        return summarise(self.rows).first().exit_code

    def markdown(self) -> str:
        """Render the report as Markdown."""
        utc_expr = "convert_timezone('UTC', CAST(gerado_em AS TIMESTAMP_NTZ)) AS utc"
        checks = sorted(
            self.rows.selectExpr("ordem", "linha", utc_expr, *STATUS_COUNTS).collect()
        )
        run = checks[0]
        counts = f"{run.n_pass} PASS, {run.n_warn} WARN, {run.n_fail} FAIL"
        title = [
            "# Auditoria de qualidade",
            "",
            f"{run.utc:%Y-%m-%d %H:%M:%S} UTC: {counts}",
            "",
        ]
        return "\n".join(
            [*title, *_MARKDOWN_HEADER, *(check.linha for check in checks), ""]
        )


def append_report_to_history(warehouse: Warehouse) -> int:
    """Idempotently append the stored report to the history and return its run number (0 if none)."""
    report_version = warehouse.version("gold", REPORT_TABLE)
    if report_version is None:
        return 0
    run_no = int(report_version.inputs.get("run_no", 1))
    if not warehouse.has_batch(*HISTORY_TABLE, run_no, "run"):
        report_df = warehouse.scan("gold", REPORT_TABLE, report_version)
        report_df = report_df.selectExpr(
            f"{run_no} AS run_no", *_RESULT_COLUMNS, "gerado_em"
        )
        warehouse.append_only(*HISTORY_TABLE, report_df.schema)
        warehouse.append_batch(*HISTORY_TABLE, report_df, run_no, "run")
    return run_no


def store_report(tables: Tables, warehouse: Warehouse) -> Report:
    """Run the Silver and Gold checks, overwrite the stored report, and append it to the history."""
    # This also backfills the previous run if it was interrupted between those two writes.
    run_no = append_report_to_history(warehouse) + 1
    results = run_checks(SILVER_RULES + GOLD_RULES, tables)
    check_struct = (
        f"struct({', '.join(_RESULT_COLUMNS)}, detalhe, {_MARKDOWN_ROW_EXPR} AS linha)"
    )
    # Aggregate the results (one row per check) to sort them and attach the run's status counts.
    run_summary = results.agg(
        *named(checks=f"sort_array(collect_list({check_struct}))", **STATUS_COUNTS)
    )
    report_df = run_summary.selectExpr(
        "inline(checks)", "current_timestamp() AS gerado_em", *STATUS_COUNTS
    )
    stored_report = warehouse.replace(
        "gold", REPORT_TABLE, report_df, inputs={"run_no": str(run_no)}
    )
    append_report_to_history(warehouse)
    return Report(stored_report.rows)


def read_stored_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the audited tables as stored. The quality gate must not pass on tables it derived."""
    freshness = {name: get_freshness(warehouse, name) for name in AUDITED_TABLES}
    if errors := [
        f"{name} is {status}" for name, status in freshness.items() if status != CURRENT
    ]:
        raise NotCurrent(", ".join(errors))
    return {name: warehouse.read(*name.split(".")) for name in AUDITED_TABLES}


def _get_silver_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        f"silver.{table}": get_silver_table(spark, data_dir, table)
        for table in CLEANING_SPECS
    }


def get_audited_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the Silver and Gold tables in ``data_dir``, deriving any that are missing or stale."""
    tables = _get_silver_tables(spark, data_dir)
    warehouse = Warehouse(spark, data_dir)
    for name in (_MUNICIPAL_TABLE, _COMPARISON_TABLE, _STATES_TABLE):
        tables[name] = read_if_current(warehouse, name)
    municipal = tables[_MUNICIPAL_TABLE]
    if municipal is None:
        municipal = gold.municipal_indicators(
            tables[_RESULTS_TABLE], tables[_SHEET_TABLE], tables[_SCHOOLS_TABLE]
        )
        # Several audit aggregations read this table, so checkpoint it to run its joins only once.
        tables[_MUNICIPAL_TABLE] = checkpoint_reliably(
            municipal.select(*_AUDITED_MUNICIPAL_COLUMNS)
        )
    if tables[_COMPARISON_TABLE] is None:
        tables[_COMPARISON_TABLE] = gold.targets_and_results(
            municipal, tables[_STATE_SHEET_TABLE]
        )
    if tables[_STATES_TABLE] is None:
        inputs = (
            tables[_STATE_RESULTS_TABLE],
            tables[_STATE_SHEET_TABLE],
            tables[_SCHOOLS_TABLE],
            tables[_MUNICIPAL_TABLE],
        )
        tables[_STATES_TABLE] = gold.state_indicators(*inputs)
    return tables


def audit_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run checks 1 to 14, which validate the Silver tables before they are joined."""
    return run_checks(SILVER_RULES, _get_silver_tables(spark, data_dir)).select(
        *_RESULT_COLUMNS
    )


def audit_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run checks 15 to 27, which detect rows dropped, duplicated or miscomputed by the joins."""
    results = run_checks(
        GOLD_RULES, get_audited_tables(spark, data_dir), len(SILVER_RULES) + 1
    )
    return results.select(*_RESULT_COLUMNS)


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the audit as counts by status and an exit code for the scheduler."""
    return summarise(
        run_checks(SILVER_RULES + GOLD_RULES, get_audited_tables(spark, data_dir))
    )


def audit_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the full timestamped audit report, with a Markdown table row for each check."""
    report = store_report(
        get_audited_tables(spark, data_dir), warehouse or Warehouse.scratch(spark)
    )
    return report.rows.drop(*STATUS_COUNTS)


def audit_pupils(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the raw pupil records before indicators are recomputed from them."""
    tables = {
        name: read_typed_bronze_table(spark, data_dir, name.removeprefix("bronze."))
        for name in (_RAW_PUPILS_TABLE, _RAW_SCHOOLS_TABLE)
    }
    return run_checks(PUPIL_RULES, tables).select("ordem", "nome", "status", "valor")
