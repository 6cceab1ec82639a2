import pytest

from cartilha.operators import checks
from cartilha.plans.quality.audit import audit_report, get_audited_tables, store_report
from cartilha.sources.warehouse import Warehouse
from tests.support import create_df, stated, collect_tuples


def collect_check_results(rules, **tables):
    qualified_tables = {f"silver.{name}": df for name, df in tables.items()}
    return collect_tuples(
        checks.run_checks(rules, qualified_tables).orderBy("ordem"), "status", "valor"
    )


def test_each_rule_type_can_fail_without_stopping_other_checks(spark):
    rows = [(1, 0.0, 0.04), (1, 100.0, 100.06), (1, None, 5.0), (None, -0.1, None)]
    rows += [(None, 100.1, 100.1), (2, 50.0, 50.0)]
    df = create_df(spark, "k int, pc double, stored double", rows)
    parent_df = create_df(
        spark, "k int, network int", [(1, 3), (1, 3), (2, 5), (None, 3)]
    )
    rules = [
        checks.MinRows("silver.t", 7),
        checks.MinRows("silver.t", 6),
        checks.NotNull("silver.t", "k"),
        checks.Unique("silver.t", ("k",)),
        checks.Unique("silver.t", ("k", "pc")),
        checks.InRange("silver.t", "pc"),
        checks.ForeignKey("silver.t", "parent", "", "k", "silver.p", "network = 3"),
        checks.MatchesFormula("silver.t", "formula", "", "stored", "pc", 0.05),
    ]
    assert collect_check_results(rules, t=df, p=parent_df) == [
        ("FAIL", 6),
        ("PASS", 6),
        ("FAIL", 2),
        ("FAIL", 2),
        ("PASS", 0),
        ("FAIL", 2),
        ("FAIL", 3),
        ("FAIL", 1),
    ]


def test_missing_column_fails_only_rules_that_reference_it(spark):
    rules = [checks.NotNull("silver.t", "gone"), checks.NotNull("silver.t", "id")]
    rules += [checks.Unique("silver.t", ("gone",))]
    assert collect_check_results(rules, t=spark.range(3)) == [
        ("FAIL", None),
        ("PASS", 0),
        ("FAIL", None),
    ]


@pytest.mark.parametrize(
    "covered, n_rows, expected",
    [
        (95, 100, ("PASS", 95.0)),
        (94_999, 100_000, ("WARN", 95.0)),
        (80, 100, ("WARN", 80.0)),
        (799, 1000, ("FAIL", 79.9)),
        (17, 800, ("FAIL", 2.12)),
        (0, 0, ("FAIL", 0.0)),
    ],
)
def test_coverage_status_uses_unrounded_value(spark, covered, n_rows, expected):
    df = spark.range(n_rows).selectExpr(f"if(id < {covered}, 1, NULL) AS x")
    assert collect_check_results(
        [checks.Coverage("silver.t", "coverage", "", "x")], t=df
    ) == [expected]


@pytest.mark.parametrize(
    "statuses, expected",
    [("PASS WARN", (2, 1, 1, 0, 0)), ("PASS WARN FAIL", (3, 1, 1, 1, 1))],
)
def test_only_failed_checks_set_nonzero_exit_code(spark, statuses, expected):
    results_df = create_df(
        spark, "status string", [(status,) for status in statuses.split()]
    )
    assert collect_tuples(checks.summarise(results_df)) == [expected]


def test_report_lists_all_checks_in_order(spark, typical_data):
    report = audit_report(spark, typical_data).toArrow()
    expected = collect_tuples(stated(typical_data, "audit_silver"))
    expected += collect_tuples(stated(typical_data, "audit_gold"))
    assert [row[:6] for row in collect_tuples(report)] == expected
    assert len(set(collect_tuples(report, "gerado_em"))) == 1

    lines = report["linha"].to_pylist()
    assert lines[2] == (
        "| FAIL | silver | `aeeb_municipio` | duplicidade_co_municipio+id_tipo_rede"
        f" | Grupos duplicados pela chave (co_municipio, id_tipo_rede) | {expected[2][5]:.0f} |"
    )
    assert lines[23].endswith(
        f"| % municípios com match em Metas | {expected[23][5]} |"
    )


def test_failing_report_is_stored_and_rendered_as_markdown(spark, empty_data, tmp_path):
    report = store_report(
        get_audited_tables(spark, empty_data), Warehouse(spark, tmp_path)
    )
    assert report.exit_code == 1
    assert spark.table("gold.auditoria").count() == 27
    ((run_time,),) = set(collect_tuples(report.rows, "gerado_em"))
    markdown = report.markdown()
    assert f"{run_time:%Y-%m-%d %H:%M:%S} UTC: 19 PASS, 0 WARN, 8 FAIL" in markdown
    assert "| Volume mínimo esperado >= 20 | 0 |" in markdown
    assert "| % municípios com match em Censo | 0.0 |" in markdown
