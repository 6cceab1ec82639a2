"""Audit history: check trends across runs, and quality gate status as deliveries are ingested."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions.metrics import difference
from cartilha.functions.sql import literal
from cartilha.operators.checks import Coverage, MinRows, run_checks, summarise
from cartilha.plans.ingest.manifest import SOURCES, load_sources
from cartilha.plans.layers.rebuild import rebuild_stale
from cartilha.plans.layers.refresh import refresh
from cartilha.plans.quality import audit
from cartilha.sources.landing import open_landing
from cartilha.sources.lineage import TABLE_DEPENDENCIES, get_freshness
from cartilha.sources.tables import create_report_df
from cartilha.sources.warehouse import Warehouse

REVISED_SOURCES = ("metas_municipios", "aeeb_ts_aluno")
_RULES = audit.SILVER_RULES + audit.GOLD_RULES
_HIGHER_IS_BETTER = {
    rule.wording()[0] for rule in _RULES if isinstance(rule, MinRows | Coverage)
}


def compute_check_trends(history: DataFrame) -> DataFrame:
    """Compare each check result with its result in the previous run.

    A status change determines the trend. If the status is unchanged, the change in value is used,
    and an increase is an improvement only for row count and coverage checks.
    """
    # Window partitions are small: one row per run.
    check_window = "OVER (PARTITION BY camada, tabela, nome ORDER BY run_no)"
    status_rank = "array_position(array('FAIL', 'WARN', 'PASS'), {})"
    direction = (
        f"if(nome IN ({', '.join(map(literal, sorted(_HIGHER_IS_BETTER)))}), 1, -1)"
    )
    status_delta = f"nullif({status_rank.format('status')} - {status_rank.format('previous_status')}, 0)"
    return history.selectExpr(
        "*",
        f"lag(status) {check_window} AS previous_status",
        f"lag(valor) {check_window} AS previous_valor",
    ).selectExpr(
        "* EXCEPT (gerado_em)",
        f"{difference('valor', 'previous_valor')} AS delta",
        f"if(previous_status IS NULL, 'first', CASE sign(coalesce({status_delta}, delta * {direction}))"
        " WHEN 1 THEN 'better' WHEN -1 THEN 'worse' ELSE 'same' END) AS trend",
        "gerado_em",
    )


def audit_trend(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the audit before and after ingesting a delivery to show which checks improve or regress.

    Both runs are appended to any existing audit history in the warehouse.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    audit.store_report(audit.get_audited_tables(spark, data_dir), warehouse)
    refresh(open_landing(spark, data_dir), warehouse, data_dir)
    return compute_check_trends(warehouse.read(*audit.HISTORY_TABLE))


def _count_gate_failures(warehouse: Warehouse) -> int | None:
    try:
        return (
            summarise(run_checks(_RULES, audit.read_stored_tables(warehouse)))
            .first()
            .n_fail
        )
    except audit.NotCurrent:
        return None


def _rebuild_and_report(
    warehouse: Warehouse, extracts_dir: str, run_no: int
) -> list[tuple]:
    def get_row_count(name: str) -> int | None:
        version = warehouse.version(*name.split("."))
        return version and version.n_rows

    before_rebuild = {
        name: (get_freshness(warehouse, name), get_row_count(name))
        for name in TABLE_DEPENDENCIES
    }
    n_failures = _count_gate_failures(warehouse)
    rebuild_stale(warehouse, extracts_dir)
    return [
        (
            run_no,
            *name.split("."),
            *before_rebuild[name],
            get_row_count(name),
            n_failures,
        )
        for name in TABLE_DEPENDENCIES
    ]


def stale_table_rebuild(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    sources: tuple[str, ...] = REVISED_SOURCES,
) -> DataFrame:
    """Ingest the given sources from a delivery and rebuild only the tables that become stale.

    Run 1 rebuilds stale tables before the load, run 2 does so after it, and run 3 verifies that
    none remain. Each run reports every table's freshness and row counts, plus the number of audit
    failures, which is null while a missing or stale table blocks the quality gate.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    rows = _rebuild_and_report(warehouse, data_dir, 1)
    load_sources(
        open_landing(spark, data_dir), warehouse, [SOURCES[name] for name in sources]
    )
    rows += _rebuild_and_report(warehouse, data_dir, 2) + _rebuild_and_report(
        warehouse, data_dir, 3
    )
    return create_report_df(
        spark,
        rows,
        "run_no int, camada string, tabela string, freshness string,"
        " n_before bigint, n_after bigint, gate_failures bigint",
    )
