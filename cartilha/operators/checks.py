"""Declarative data-quality checks.

A rule defines a metric and how it maps to a status. Rules with the same input share one
aggregation, and all aggregations run as one query, so a failing check never hides another.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from cartilha.functions.metrics import is_out_of_range, percentage, total
from cartilha.functions.sql import explode_structs, literal, named, named_struct
from cartilha.operators.grouping import union_by_name
from cartilha.operators.joins import count_orphans

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]

STATUS_COUNTS = {
    "n_pass": "count_if(status = 'PASS')",
    "n_warn": "count_if(status = 'WARN')",
    "n_fail": "count_if(status = 'FAIL')",
}


@dataclass(frozen=True)
class Rule(ABC):
    """Base class for a check on table ``LAYER.NAME``. By default, it passes if its metric is 0."""

    table: str

    @abstractmethod
    def wording(self) -> tuple[str, str]:
        """Return the check's name and description for the report."""

    @abstractmethod
    def measure(self) -> str:
        """Return the SQL aggregate expression to evaluate over :meth:`subject`."""

    def subject(self, tables: Tables) -> DataFrame:
        return tables[self.table]

    def subject_id(self) -> Hashable:
        """Return a grouping key shared by rules with the same input DataFrame."""
        return self.table

    def status(self, metric: str) -> str:
        return f"if({metric} = 0, 'PASS', 'FAIL')"

    def reported(self, metric: str) -> str:
        return metric


@dataclass(frozen=True)
class MinRows(Rule):
    """Check that the table has at least ``minimum`` rows."""

    minimum: int

    def wording(self) -> tuple[str, str]:
        return "volume_minimo", f"Volume mínimo esperado >= {self.minimum}"

    def measure(self) -> str:
        return "count(*)"

    def status(self, metric: str) -> str:
        return f"if({metric} >= {self.minimum}, 'PASS', 'FAIL')"


@dataclass(frozen=True)
class NotNull(Rule):
    """Check that ``column`` contains no nulls."""

    column: str

    def wording(self) -> tuple[str, str]:
        return f"nulos_em_{self.column}", f"Registros com {self.column} nulo"

    def measure(self) -> str:
        return f"count_if({self.column} IS NULL)"


@dataclass(frozen=True)
class InRange(Rule):
    """Check that ``column`` is between ``low`` and ``high``, inclusive. Nulls pass."""

    column: str
    low: float = 0
    high: float = 100

    def wording(self) -> tuple[str, str]:
        name = f"range_{self.low}_{self.high}_{self.column}"
        return name, f"Valores de {self.column} fora de [{self.low}, {self.high}]"

    def measure(self) -> str:
        return f"count_if({is_out_of_range(self.column, self.low, self.high)})"


@dataclass(frozen=True)
class Unique(Rule):
    """Check key uniqueness. Counts duplicated keys rather than rows, and treats nulls as equal."""

    keys: tuple[str, ...]

    def wording(self) -> tuple[str, str]:
        name = f"duplicidade_{'+'.join(self.keys)}"
        return name, f"Grupos duplicados pela chave ({', '.join(self.keys)})"

    def measure(self) -> str:
        return "count_if(n_rows > 1)"

    def subject(self, tables: Tables) -> DataFrame:
        return tables[self.table].groupBy(*self.keys).agg(*named(n_rows="count(*)"))

    def subject_id(self) -> Hashable:
        return self


@dataclass(frozen=True)
class _NamedRule(Rule):
    name: str
    description: str

    def wording(self) -> tuple[str, str]:
        return self.name, self.description


@dataclass(frozen=True)
class Coverage(_NamedRule):
    """Check the non-null percentage of ``column`` (0 for an empty table). Can report WARN."""

    column: str
    pass_from: float = 95
    warn_from: float = 80
    decimals: int | None = 2

    def measure(self) -> str:
        return f"coalesce({percentage(f'count({self.column})', 'count(*)')}, 0)"

    def status(self, metric: str) -> str:
        return (
            f"CASE WHEN {metric} >= {self.pass_from} THEN 'PASS'"
            f" WHEN {metric} >= {self.warn_from} THEN 'WARN' ELSE 'FAIL' END"
        )

    def reported(self, metric: str) -> str:
        return metric if self.decimals is None else f"bround({metric}, {self.decimals})"


@dataclass(frozen=True)
class ForeignKey(_NamedRule):
    """Check that each row's ``key`` exists in the ``parent`` rows matching ``parent_filter``."""

    key: str
    parent: str
    parent_filter: str = "true"

    def measure(self) -> str:
        return total("n_rows")

    def subject(self, tables: Tables) -> DataFrame:
        parent_df = tables[self.parent].filter(self.parent_filter)
        return count_orphans(tables[self.table], parent_df, self.key)

    def subject_id(self) -> Hashable:
        return self


@dataclass(frozen=True)
class MatchesFormula(_NamedRule):
    """Check that ``column`` is within ``tolerance`` of ``formula``, unless either is null."""

    column: str
    formula: str
    tolerance: float

    def measure(self) -> str:
        return f"count_if(abs({self.column} - ({self.formula})) > {literal(self.tolerance)})"


def _build_result_struct(
    rule: Rule, rule_id: int, status_expr: str, value_expr: str
) -> str:
    layer, table = rule.table.split(".")
    name, description = rule.wording()
    return named_struct(
        ordem=str(rule_id),
        camada=literal(layer),
        tabela=literal(table),
        nome=literal(name),
        status=status_expr,
        valor=f"double({value_expr})",
        detalhe=literal(description),
        valor_impresso=f"coalesce(string({value_expr}), '')",
    )


def _evaluate_rules(rules: dict[int, Rule], tables: Tables) -> DataFrame:
    """Evaluate rules that share an input DataFrame, returning one result row per rule."""
    first_id, first_rule = next(iter(rules.items()))
    metric_exprs = [
        f"{rule.measure()} AS m{rule_id}" for rule_id, rule in rules.items()
    ]
    try:
        metrics_df = first_rule.subject(tables).selectExpr(*metric_exprs)
    except AnalysisException as error:
        if len(rules) > 1:
            return union_by_name(
                _evaluate_rules({rule_id: rule}, tables)
                for rule_id, rule in rules.items()
            )
        log.warning("cannot run %s: %s", first_rule, error)
        failed_result = explode_structs(
            [_build_result_struct(first_rule, first_id, "'FAIL'", "NULL")]
        )
        return tables[first_rule.table].sparkSession.range(1).select(failed_result)
    result_structs = [
        _build_result_struct(
            rule, rule_id, rule.status(f"m{rule_id}"), rule.reported(f"m{rule_id}")
        )
        for rule_id, rule in rules.items()
    ]
    return metrics_df.select(explode_structs(result_structs))


def run_checks(rules: Sequence[Rule], tables: Tables, first_id: int = 1) -> DataFrame:
    """Run the rules and return one result row per rule, numbered in input order by ``ordem``.

    A rule that cannot be resolved against its table (e.g. a missing column) fails with a null
    value.
    """
    rules_by_input: dict[Hashable, dict[int, Rule]] = {}
    for rule_id, rule in enumerate(rules, first_id):
        rules_by_input.setdefault(rule.subject_id(), {})[rule_id] = rule
    return union_by_name(
        _evaluate_rules(group, tables) for group in rules_by_input.values()
    )


def summarise(results: DataFrame) -> DataFrame:
    """Return one row of counts by status. ``exit_code`` is 1 on any FAIL and unaffected by WARN."""
    exit_code = f"if({STATUS_COUNTS['n_fail']} > 0, 1, 0)"
    return results.agg(
        *named(n_checks="count(*)", **STATUS_COUNTS, exit_code=exit_code)
    )
