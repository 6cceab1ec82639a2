"""Test jobs against hand-computed results, covering ties, null groups and boundary values."""

import json
import math
from datetime import timedelta

import pytest

from cartilha.jobs import discover_jobs
from cartilha.plans.layers.census import FACILITIES
from cartilha.plans.layers.silver import LEVEL_SHARE_COLUMNS
from cartilha.plans.models.need import rank_by_priority
from cartilha.sources.warehouse import Warehouse
from tests.awkward import START
from tests.support import (
    assert_same_rows,
    create_df,
    make_sheet_row,
    collect_tuples,
    write_tables,
)

JOBS = discover_jobs()
ASSESSED = "pc_alfabetizado_aeeb_2025"
SHEET = "pc_alfabetizado_metas_2025"


@pytest.fixture
def on_raw(spark, tmp_path):
    """Run a job on the given raw tables, leaving the other raw tables empty."""
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_tables(tmp_path, **tables)
    )


@pytest.fixture
def on_gold(spark, tmp_path, on_raw):
    """Run a job on a gold municipality table containing only the columns in ``schema``."""

    def run_job(job_name, schema, rows, **tables):
        Warehouse(spark, tmp_path).replace(
            "gold", "indicador_municipio", create_df(spark, schema, rows)
        )
        return on_raw(job_name, **tables)

    return run_job


def make_double_schema(*columns):
    return ", ".join(f"{column} double" for column in columns)


def target(code, results=(), targets=(), label="MUNICIPAL", state="AV", name="Vila"):
    results = [*results, None, None, None][:3]
    return make_sheet_row(
        "2025", "1", state, code and str(code), name, label, *results, *targets
    )


def result(code, network, percent=None, year=2025, **overrides):
    keys = {"co_municipio": code, "id_tipo_rede": network, "nu_ano_avaliacao": year}
    return keys | {"pc_aluno_alfabetizado": percent} | overrides


def make_school(code, municipality=None, year=2024, **overrides):
    return {
        "co_entidade": code,
        "co_municipio": municipality,
        "nu_ano_censo": year,
    } | overrides


def pupils(*overrides):
    defaults = {"nu_ano_avaliacao": 2025, "tp_dependencia": 3, "in_presenca_lp": 1}
    defaults |= {
        "vl_peso_aluno_lp": 1.0,
        "vl_proficiencia_lp": 800.0,
        "in_alfabetizado": 1,
    }
    return [
        defaults | {"id_aluno": i} | override for i, override in enumerate(overrides)
    ]


def messages(*events):
    return [
        {
            "message_id": f"m{i}",
            "publish_ts": START,
            "payload": json.dumps(event).encode(),
        }
        for i, event in enumerate(events)
    ]


FAILING_STUDENT_FIELDS = {"vl_proficiencia_lp": 600.0, "in_alfabetizado": 0}
QUESTIONS = [
    {"co_item": item, "nu_ano_avaliacao": 2025, "co_bloco": 1, "nu_posicao": item}
    | {"tx_gabarito": answer_key, "ds_habilidade": skill}
    for item, answer_key, skill in [
        (1, "A", "ler"),
        (1, "A", "ler"),
        (2, "D", None),
        (3, None, "ler"),
        (4, "B", "ler"),
    ]
]
ANSWERS = pupils(
    *(
        {
            "co_uf": state,
            "co_bloco_1": 1,
            "tx_resposta_bloco_1": answers,
            "vl_proficiencia_lp": score,
        }
        for state, answers, score in [
            (1, "ABC", 600.0),
            (1, "AB", 600.0),
            (1, "B*", 800.0),
            (None, ".", 800.0),
        ]
    )
)


def test_duplicate_keys_ignore_years_and_group_nulls(on_raw):
    actual = on_raw(
        "duplicate_keys",
        aeeb_ts_municipio=[
            result(1, 3),
            result(1, 3),
            result(1, 3, year=2024),
            result(1, 5),
        ],
        metas_municipios=[
            target("x"),
            target("y"),
            target(2),
            target(2, label="Municipal"),
        ],
        censo_escola=[
            make_school(7),
            make_school(7),
            make_school(8),
            make_school(None),
            make_school(None),
        ],
    )
    expected = [
        ("aeeb_municipio", 1, "3", 3, 2),
        ("metas_municipios", None, "MUNICIPAL", 2, 1),
        ("censo_escola", 7, None, 2, 1),
    ]
    assert_same_rows(actual, expected)


def test_range_violations_exclude_boundary_values_and_keep_duplicates(on_raw):
    actual = on_raw(
        "range_violations",
        aeeb_ts_municipio=[
            result(1, 3, 100.0, vl_media_lp=700.0, pc_aluno_nivel_8_lp=-0.1)
        ]
        * 2,
        metas_municipios=[target(2, ["0", "100,01"], ["-1"], label=None)],
    )
    expected = [
        *[("aeeb_municipio", 1, "3", "pc_nivel_8", -0.1)] * 2,
        ("metas_municipios", 2, None, "pc_alfabetizado_2024", 100.01),
        ("metas_municipios", 2, None, "meta_2024", -1.0),
    ]
    assert_same_rows(actual, expected)


def test_coverage_pass_and_warn_thresholds_are_inclusive(on_gold):
    rows = [(1, 0.0 if n < 95 else None, 0 if n < 94 else None) for n in range(100)]
    rows += [(None, 0.0 if n < 80 else None, 0 if n < 79 else None) for n in range(100)]
    expected = [
        (1, "cobertura_join_metas", 100, 95, 95.0, "PASS"),
        (1, "cobertura_join_censo", 100, 94, 94.0, "WARN"),
        (None, "cobertura_join_metas", 100, 80, 80.0, "WARN"),
        (None, "cobertura_join_censo", 100, 79, 79.0, "FAIL"),
    ]
    schema = f"co_uf long, {SHEET} double, qtd_escolas long"
    assert_same_rows(on_gold("coverage_by_state", schema, rows), expected)


def test_unparsed_cells_are_counted_by_exact_text_in_retained_rows(on_raw):
    rows = [target(1, ["-", "", "7,5"])] * 2 + [
        target("N/D", [" -"]),
        target(None, ["-"]),
    ]
    expected = [
        ("pc_alfabetizado_2023", "-", 2),
        ("pc_alfabetizado_2023", " -", 1),
        ("pc_alfabetizado_2024", "", 2),
        ("co_municipio", "N/D", 1),
    ]
    assert_same_rows(
        on_raw("unparsed_cells", metas_municipios=rows).drop("tabela"), expected
    )


def test_layer_row_balance_accounts_for_every_bronze_row(on_raw):
    actual = on_raw(
        "layer_row_balance",
        aeeb_ts_municipio=[
            result(None, 3),
            result(1, 3),
            result(1, 3),
            result(1, None),
        ],
        censo_escola=[
            make_school(1, None, in_fund_ai=1),
            make_school(2, 1, qt_mat_fund_ai=1),
            make_school(3, 1, qt_mat_fund_ai=0),
        ],
        metas_municipios=[
            make_sheet_row("ANO"),
            target("x"),
            target(1),
            target(1, label="Municipal"),
        ],
        metas_ufs=[
            make_sheet_row("2025", "1", "AV", "Avelar", label)
            for label in ("ESTADUAL", None)
        ],
    )
    expected = [
        ("aeeb_municipio", 4, 1, 3, 0, 2, 1),
        ("aeeb_estado", 0, 0, 0, 0, 0, 0),
        ("censo_escola", 3, 0, 3, 1, 1, 1),
        ("metas_municipios", 4, 1, 3, 1, 1, 1),
        ("metas_ufs", 2, 0, 2, 0, 1, 1),
    ]
    assert_same_rows(actual, expected)


def test_result_reconciliation_uses_rounded_difference(on_gold):
    cases = {
        (70.054, 70.0, 70.0): (0.05, "agree", False),
        (70.055, 70.0, 70.055): (0.06, "differ", True),
        (69.95, 70.0, None): (-0.05, "agree", None),
        (70.0, None, 1.0): (None, "assessment_only", None),
        (None, 70.0, 1.0): (None, "sheet_only", None),
        (None, None, 1.0): (None, "neither", None),
    }
    schema = f"co_uf long, co_municipio long, {make_double_schema(ASSESSED, SHEET, 'meta_2025')}"
    actual = on_gold("result_reconciliation", schema, [(1, 1, *case) for case in cases])
    assert_same_rows(
        actual, [(1, 1, *case[:2], *expected) for case, expected in cases.items()]
    )


def test_name_conflicts_are_accent_sensitive_and_case_insensitive(on_raw):
    actual = on_raw(
        "hierarchy_conflicts",
        aeeb_ts_municipio=[
            result(1, 3, no_municipio=" são joão"),
            result(2, 3, no_municipio="Sé"),
        ],
        metas_municipios=[target(1, name="SÃO JOÃO"), target(2, name="Se")],
        censo_escola=[
            make_school(1, 3, co_uf=10),
            make_school(2, 3, co_uf=9),
            make_school(3, 3),
            make_school(4, co_uf=1),
        ],
    )
    assert_same_rows(actual, [(2, 1, 2, "1", "SE|SÉ"), (3, 2, 0, "9,10", "")])


def test_state_range_excludes_invalid_percentages(on_raw):
    state_results = [(3, 70.06), (5, 70.04), (2, 50.0)]
    actual = on_raw(
        "state_result_consistency",
        aeeb_ts_estado=[
            {
                "nu_ano_avaliacao": 2025,
                "co_uf": 1,
                "id_tipo_rede": network,
                "pc_aluno_alfabetizado": value,
            }
            for network, value in state_results
        ],
        aeeb_ts_municipio=[
            *(result(1, 3, value, co_uf=1) for value in (0.0, 70.0, 100.5, -3.0, None)),
            result(1, 5, 70.0, co_uf=1),
        ],
    )
    expected = [
        (2025, 1, 3, 70.06, 2, 2, 0.0, 35.0, 70.0, False),
        (2025, 1, 5, 70.04, 1, 0, 70.0, 70.0, 70.0, True),
        (2025, 1, 2, 50.0, 0, 0, None, None, None, None),
    ]
    assert_same_rows(actual, expected)


def test_municipality_code_recovery_requires_unique_name_match(on_raw):
    municipalities = [
        (1, 1, "São João d'Oeste"),
        (2, 1, "Sé"),
        (3, 1, "SE"),
        (4, 2, "Vila"),
        (5, None, "Vila"),
        (6, 1, "-"),
    ]
    actual = on_raw(
        "municipality_code_recovery",
        censo_escola=[
            make_school(1, code, co_uf=state, no_municipio=name)
            for code, state, name in municipalities * 2
        ],
        metas_municipios=[
            target("?", name=name)
            for name in ("sao-joao doeste", "sé", "sé", "Vila", " ", None)
        ],
        aeeb_ts_municipio=[result(None, 3, no_municipio="Vila")],
    )
    expected = [
        ("metas_municipios", 1, "sao-joao doeste", 1, 1, "matched", 1),
        ("metas_municipios", 1, "sé", 2, 2, "ambiguous", None),
        *(
            ("metas_municipios", 1, name, 1, 0, "unmatched", None)
            for name in ("Vila", " ", None)
        ),
        ("aeeb_ts_municipio", None, "Vila", 1, 0, "unmatched", None),
    ]
    assert_same_rows(actual, expected)


def test_shape_profile_lists_empty_tables_and_counts_all_null_rows(on_raw):
    actual = {
        row[0]: row[1:]
        for row in collect_tuples(on_raw("profile_shape", aeeb_ts_item=[{}, {}]))
    }
    columns = "co_item,nu_ano_avaliacao,co_bloco,nu_posicao,tx_gabarito,ds_habilidade"
    assert len(actual) == 7 and actual["censo_escola"][:2] == (0, 60)
    assert actual["aeeb_ts_item"] == (2, 6, columns)


def test_null_profile_counts_only_nulls_and_empty_strings(on_raw):
    rows = [
        QUESTIONS[0] | {"tx_gabarito": text} for text in (None, "", " ", "-", "NaN")
    ]
    assert collect_tuples(on_raw("profile_nulls", aeeb_ts_item=rows)) == [
        ("aeeb_ts_item", "tx_gabarito", 2, 5)
    ]


def test_density_of_two_values_matches_gaussian_kde(on_raw):
    rows = [target(1, [None, None, value], label=None) for value in ("0", "199", "-")]
    actual = sorted(collect_tuples(on_raw("profile_density", metas_municipios=rows)))
    bandwidth = 199 / math.sqrt(2) * 2**-0.2
    edge_density = (
        (1 + math.exp(-((199 / bandwidth) ** 2) / 2))
        / 2
        / (bandwidth * math.sqrt(2 * math.pi))
    )
    assert [row[1] for row in actual] == pytest.approx(range(200))
    assert_same_rows(
        actual[::199],
        [
            (n + 1, float(n), edge_density, edge_density * 2 * 199 / 30)
            for n in (0, 199)
        ],
    )


def test_states_are_ordered_by_median_then_name_with_nulls_last(on_raw):
    values = [
        ("B", "10"),
        ("B", "30"),
        ("A", "20"),
        ("a", "5"),
        ("0", "-"),
        (None, "1"),
    ]
    rows = [target(1, [None, None, value], state=state) for state, value in values]
    expected = [
        ("a", 1, 5.0, 1),
        ("A", 1, 20.0, 2),
        ("B", 2, 20.0, 3),
        ("0", 0, None, 4),
    ]
    assert_same_rows(on_raw("groups_by_median", metas_municipios=rows), expected)


def test_top_movers_are_limited_to_ten_and_break_ties_by_code(on_gold):
    rows = [(1, code, 2.0) for code in range(12)] * 2 + [
        (1, 50, 3.0),
        (1, 0, -1.0),
        (1, 60, -4.0),
    ]
    rows += [(2, 1, 0.0), (None, 1, 9.0), (2, None, 9.0), (2, 2, None)]
    actual = on_gold(
        "top_movers_by_state",
        "co_uf long, co_municipio long, evolucao_2023_2025 double",
        rows,
    )
    gains = [
        (1, "up", 1, 50, 3.0),
        *((1, "up", code + 2, code, 2.0) for code in range(9)),
    ]
    assert_same_rows(
        actual, [*gains, (1, "down", 1, 60, -4.0), (1, "down", 2, 0, -1.0)]
    )


def test_attainment_requires_unrounded_result_at_or_above_target(on_gold):
    rows = [(None, 60.0, 60.0, 69.999, 70.0)] * 3 + [
        (None, None, 1.0, 2.0, 1.0),
        (1, 1.0, 2.0, 3.0, None),
    ]
    schema = f"co_uf long, {make_double_schema('pc_alfabetizado_2024', 'meta_2024', SHEET, 'meta_2025')}"
    expected = [
        (None, "reached", "missed", 3, 75.0),
        (None, "unknown", "reached", 1, 25.0),
        (1, "missed", "unknown", 1, 100.0),
    ]
    assert_same_rows(on_gold("attainment_transitions", schema, rows), expected)


def test_yearly_series_includes_all_eight_years_without_filling_gaps(on_raw):
    rows = [
        target(5, [None, "69,999", "71,004"], ["70", "71,004", "80"]),
        target(6, label="ESTADUAL"),
    ]
    expected = [
        (2024, 69.999, 70.0, 0.0, False, None),
        (2025, 71.004, 71.004, 0.0, True, 1.01),
        (2026, None, 80.0, None, None, None),
        *((year, *[None] * 5) for year in (2023, 2027, 2028, 2029, 2030)),
    ]
    assert_same_rows(
        on_raw("yearly_series", metas_municipios=rows),
        [(1, 5, *row) for row in expected],
    )


def test_outlook_fits_linear_trend_and_clamps_projection(on_raw):
    results = [
        ["59", "65", "65"],
        ["40", None, "60"],
        ["30", "10", None],
        [None, None, "86"],
    ]
    rows = [
        target(code, history, [None] * 6 + ["81"])
        for code, history in enumerate(results, 1)
    ]
    expected = [
        (1, 1, 3, 3.0, 81.0, 81.0, 3.2, True),
        (1, 2, 2, 10.0, 100.0, 81.0, 4.2, True),
        (1, 3, 2, -20.0, 0.0, 81.0, None, False),
        (1, 4, 1, None, None, 81.0, -1.0, None),
    ]
    assert_same_rows(on_raw("target_2030_outlook", metas_municipios=rows), expected)


def test_target_path_breaks_flag_decreases_and_interior_gaps(on_raw):
    rows = [target(5, targets=[None, "60", "60", None, "59", "70", None])]
    expected = [
        (1, 5, 2027, None, 60.0, 59.0, "missing"),
        (1, 5, 2028, 59.0, 60.0, 70.0, "falls"),
    ]
    assert_same_rows(on_raw("target_path_breaks", metas_municipios=rows), expected)


def test_facility_bands_include_lower_bound(on_gold):
    rows = [
        (None, 1.0, True, 1),
        (0.2499, None, None, None),
        (0.25, 10.0, False, 2),
        (0.4999, 20.0, True, 3),
    ]
    rows += [(0.5, 5.0, None, 4), (0.75, 6.0, True, 5)]
    schema = f"{make_double_schema(*FACILITIES, ASSESSED)}, atingiu_meta_2025 boolean, total_mat_fund_ai long"
    actual = on_gold(
        "infrastructure_vs_result", schema, [(*row[:1] * 4, *row) for row in rows]
    )
    bands = [(0, 1, 1.0, 1, 1, 1), (1, 1, None, 0, 0, 0), (2, 2, 15.0, 2, 1, 5)]
    bands += [(3, 1, 5.0, 0, 0, 4), (4, 1, 6.0, 1, 1, 5)]
    assert_same_rows(
        actual, [(facility, *band) for facility in FACILITIES for band in bands]
    )


def test_correlations_use_pairwise_complete_rows(on_gold):
    factors = [
        *FACILITIES,
        "alunos_por_docente_ai",
        "total_mat_fund_ai",
        "pc_participacao",
    ]
    outcomes = {
        ASSESSED: (3, 0.5),
        "gap_meta_2025": (4, None),
        "evolucao_2023_2025": (1, None),
    }
    rows = [
        (1.0, 1.0, 7.0, None),
        (2.0, 3.0, 7.0, None),
        (3.0, 2.0, 7.0, 1.0),
        (4.0, None, 7.0, None),
    ]
    rows.append((None, 9.0, 8.0, 2.0))
    actual = on_gold(
        "context_correlations",
        make_double_schema(*factors, *outcomes),
        [(*row[:1] * 7, *row) for row in rows],
    )
    assert_same_rows(
        actual,
        [
            (outcome, factor, *outcomes[outcome])
            for outcome in outcomes
            for factor in factors
        ],
    )


def test_territory_rollup_uses_smallest_region_code_per_state(on_gold):
    schema = f"co_uf long, {ASSESSED} double, atingiu_meta_2025 boolean, total_mat_1_2_ano long"
    rows = [
        (1, 80.0, True, 30),
        (1, 40.0, False, 10),
        (2, 30.0, None, None),
        (None, None, None, 5),
    ]
    regions = [(1, 4), (1, 3), (1, None), (2, 3), (None, 1)]
    schools = [
        make_school(1, co_uf=state, co_regiao=region) for state, region in regions
    ]
    expected = [
        ("uf", 3, 1, 2, 1, 40, 10, 60.0, 70.0),
        ("uf", 3, 2, 1, 0, 0, 0, 30.0, None),
        ("uf", None, None, 1, 0, 5, 0, None, None),
        ("regiao", 3, None, 3, 1, 40, 10, 50.0, 70.0),
        ("regiao", None, None, 1, 0, 5, 0, None, None),
        ("pais", None, None, 4, 1, 45, 10, 50.0, 70.0),
    ]
    assert_same_rows(
        on_gold("territory_rollup", schema, rows, censo_escola=schools), expected
    )


def test_level_shares_are_weighted_over_complete_rows_and_not_rescaled(on_gold):
    rows = [
        (None, 3, *[4.0] * 9),
        (None, 1, *[8.0] * 9),
        (None, 5, *[50.0] * 8, None),
        (1, 0, *[9.0] * 9),
    ]
    actual = on_gold(
        "level_distribution",
        f"co_uf long, total_mat_1_2_ano long, {make_double_schema(*LEVEL_SHARE_COLUMNS)}",
        rows,
    )
    assert_same_rows(
        actual, [(None, level, 2, 5.0, 5.0 * (level + 1)) for level in range(9)]
    )


def test_leading_network_is_determined_by_rounded_difference(on_raw):
    rows = [
        result(1, 2, 50.0),
        result(1, 3, 40.0),
        result(1, 3, 70.0),
        result(1, 5, 52.0),
        result(2, 4, 1.0),
    ]
    rows += [
        result(1, 2, 50.0, None),
        result(1, 3, 50.0000004, None),
        result(3, 3, 1.0),
        result(3, 2),
    ]
    rows += [result(4, 2, 50.0000005), result(4, 3, 50.0)]
    expected = [
        (1, 2025, 50.0, 55.0, 52.0, 5.0, "municipal"),
        (1, None, 50.0, 50.0000004, None, 0.0, "tie"),
        (3, 2025, None, 1.0, None, None, None),
        (4, 2025, 50.0000005, 50.0, None, -0.000001, "state"),
    ]
    assert_same_rows(on_raw("network_comparison", aeeb_ts_municipio=rows), expected)


def test_participation_counts_each_municipal_school_once(on_raw):
    overrides = [
        {},
        {},
        {},
        {"in_presenca_lp": 0},
        {"tp_dependencia": 2},
        {"nu_ano_avaliacao": 2024},
    ]
    enrolments = [
        (1, 1, 2024, 3, 1),
        (1, 1, 2024, 3, 2),
        (2, 1, 2023, 3, 9),
        (3, 1, 2024, 2, 9),
        (4, 2, 2024, 3, 5),
    ]
    actual = on_raw(
        "assessment_participation",
        aeeb_ts_aluno=pupils(
            *({"co_municipio": 1} | override for override in overrides),
            {"co_municipio": 3},
        ),
        censo_escola=[
            make_school(*keys, tp_dependencia=network, qt_mat_fund_ai_2=n_enrolled)
            for *keys, network, n_enrolled in enrolments
        ],
    )
    assert_same_rows(
        actual,
        [(1, 4, 3, 2, 75.0, 150.0), (2, 0, 0, 5, None, 0.0), (3, 1, 1, 0, 100.0, None)],
    )


def test_published_and_recomputed_results_are_outer_joined_by_key(on_raw):
    actual = on_raw(
        "pupil_vs_published",
        aeeb_ts_aluno=pupils(
            {"co_municipio": 1, "vl_peso_aluno_lp": 3.0},
            {"co_municipio": 1} | FAILING_STUDENT_FIELDS,
        ),
        aeeb_ts_municipio=[
            result(1, 3, 70.0),
            result(1, 3, 72.0),
            result(2, 3),
            result(1, None, 5.0),
        ],
    )
    expected = [
        (2025, 1, 3, "both", 2, 71.0, 75.0, 4.0),
        (2025, 1, 5, "pupils_only", 2, None, 75.0, None),
        (2025, 2, 3, "published_only", 0, None, None, None),
    ]
    assert_same_rows(actual, expected)


SCHOOL_STUDENTS = pupils(
    {"co_entidade": 1, "vl_peso_aluno_lp": 3.0},
    {"co_entidade": 1} | FAILING_STUDENT_FIELDS,
    {"co_entidade": 2, "vl_peso_aluno_lp": 0.0},
    FAILING_STUDENT_FIELDS,
)
SCHOOL_RECORDS = [
    make_school(1, 4, 2023),
    make_school(1, None),
    make_school(1, 6, in_internet=0),
    make_school(1, 5, in_internet=1),
]


def test_school_indicator_uses_latest_record_and_breaks_ties_by_smallest_value(on_raw):
    expected = [
        (2025, 1, 2, 2, 75.0, 750.0, True, 5, None, None, 1, None, None, None),
        (2025, 2, 1, 0, None, None, False, *[None] * 7),
    ]
    assert_same_rows(
        on_raw(
            "school_indicator",
            aeeb_ts_aluno=SCHOOL_STUDENTS,
            censo_escola=SCHOOL_RECORDS,
        ),
        expected,
    )


def test_every_context_factor_counts_each_scored_student_once(on_raw):
    actual = on_raw(
        "inequality_by_school_context",
        aeeb_ts_aluno=SCHOOL_STUDENTS,
        censo_escola=SCHOOL_RECORDS,
    )
    expected = [
        (None, "in_internet", 1, 2, 75.0, 750.0, 15.0),
        (None, "in_internet", None, 1, 0.0, 600.0, -60.0),
        *(
            (None, factor, None, 3, 60.0, 720.0, 0.0)
            for factor in ("in_biblioteca", "tp_localizacao")
        ),
    ]
    assert_same_rows(actual, expected)


def test_item_statistics_skip_positions_beyond_answer_string(on_raw):
    expected = [
        (1, 4, 2, 1, 0.5, -1.0),
        (2, 3, 0, 0, 0.0, None),
        (4, 0, 0, 0, None, None),
    ]
    assert_same_rows(
        on_raw("item_statistics", aeeb_ts_aluno=ANSWERS, aeeb_ts_item=QUESTIONS),
        expected,
    )


def test_unselected_correct_option_is_reported_and_flags_item(on_raw):
    expected = [
        (1, "A", True, 2, 600.0, 0.5, False, False),
        (1, "B", False, 1, 800.0, 0.25, True, False),
        (1, ".", False, 1, 800.0, 0.25, True, False),
        (2, "D", True, 0, None, 0.0, False, True),
        (2, "B", False, 2, 600.0, 2 / 3, True, True),
        (2, "*", False, 1, 800.0, 1 / 3, True, True),
    ]
    assert_same_rows(
        on_raw("item_distractors", aeeb_ts_aluno=ANSWERS, aeeb_ts_item=QUESTIONS),
        expected,
    )


def test_state_skill_gap_is_relative_to_pooled_national_rate(on_raw):
    expected = [(1, "ler", 3, 2, 2 / 3, 1 / 6), (None, "ler", 1, 0, 0.0, -0.5)]
    assert_same_rows(
        on_raw("skill_mastery", aeeb_ts_aluno=ANSWERS, aeeb_ts_item=QUESTIONS), expected
    )


def test_priority_ties_share_ranks_and_are_ordered_by_code(spark):
    rows = [
        (9, -5.0, -1.0, 0.2),
        (4, -5.0, -1.0, 0.200004),
        (2, 3.0, -1.0, 0.9),
        (1, 3.0, 2.0, 0.9),
        (3, None, 0.0, 0.0),
    ]
    schema = f"co_municipio long, {make_double_schema('gap_meta_2025', 'evolucao_2023_2025', *FACILITIES)}"
    actual = rank_by_priority(
        create_df(spark, schema, [(*row, *row[-1:] * 4) for row in rows])
    ).orderBy("priority_place")
    expected = [
        (4, 0.2, 1, 1, 1, 1),
        (9, 0.2, 1, 1, 1, 2),
        (2, 0.9, 3, 1, 3, 3),
        (1, 0.9, 3, 4, 3, 4),
    ]
    assert collect_tuples(actual.drop("priority_score")) == expected
    first, second, third, last = (row.priority_score for row in actual.collect())
    assert 1 == first == second > third > last >= 0


def test_delay_percentiles_are_interpolated_and_can_be_negative(on_raw):
    def make_event(sender, delay_seconds):
        return {
            "fonte": sender,
            "event_ts": (START - timedelta(seconds=delay_seconds)).isoformat(),
        }

    queue = messages(
        make_event("a", 0),
        make_event("a", 100),
        {"fonte": "a"},
        make_event(None, -2.5),
        {"fonte": []},
    )
    actual = on_raw("event_delays", queue_messages=queue)
    expected = [("a", 0.0, 50.0, 95.0, 99.0, 100.0), (None, *[-2.5] * 5)]
    assert_same_rows(
        collect_tuples(actual, "fonte", "min_s", "median_s", "p95_s", "p99_s", "max_s"),
        expected,
    )


def test_event_id_conflicts_only_when_known_fields_differ(on_raw):
    retried = [
        {"event_id": "retried", "meta_2025": 1},
        {"event_id": "retried", "meta_2025": "1.0", "x": 1},
    ]
    reused = [{"event_id": "reused", "meta_2025": 1}] * 2 + [{"event_id": "reused"}]
    queue = messages(*retried, *reused, {"meta_2025": 1}, {"meta_2025": 2})
    assert collect_tuples(on_raw("event_id_conflicts", queue_messages=queue)) == [
        ("reused", 3, 2)
    ]
