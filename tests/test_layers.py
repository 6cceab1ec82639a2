"""Tests for the Silver and Gold layers against hand-computed results."""

import pytest

from cartilha.plans.layers import census, gold, silver
from cartilha.sources.layouts import BRONZE_LAYOUTS
from tests.support import (
    assert_same_rows,
    create_df,
    make_sheet_row,
    collect_tuples,
    write_tables,
)


def make_municipal_sheet_row(code, result, target, label="MUNICIPAL", year="2025"):
    return make_sheet_row(
        year, "11", "AV", code, "Vila", label, "60", None, result, None, target
    )


def make_state_sheet_row(code, label, result, target):
    return make_sheet_row(
        "2025", code, "AV", "Alto", label, None, None, result, None, target
    )


def make_school(code, municipality=1, **overrides):
    return (
        dict(co_entidade=code, co_municipio=municipality, co_uf=11, in_fund_ai=1)
        | overrides
    )


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    duplicate_school = make_school(
        1, tp_dependencia=3, qt_mat_fund_ai=50, qt_doc_fund_ai=1, in_internet=1
    )
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        aeeb_ts_municipio=[
            {"co_uf": 11, "co_municipio": code, "id_tipo_rede": network}
            for code, network in [(1, 3), (2, 3), (3, 3), (4, 5), (None, 3)]
        ],
        aeeb_ts_estado=[
            {"co_uf": code, "id_tipo_rede": 5} for code in (11, 12, 13, None)
        ],
        metas_municipios=[
            make_municipal_sheet_row("1", "70", "70,0"),
            make_municipal_sheet_row(" 02 ", "69,999", "70"),
            make_municipal_sheet_row("3", "90", "70", label="Municipal"),
            make_municipal_sheet_row("abc", "90", "70"),
            make_municipal_sheet_row("1", "90", "70", year="ANO"),
            make_municipal_sheet_row("1", "90", "70", year=None),
            make_municipal_sheet_row("", "90", "70"),
        ],
        metas_ufs=[
            make_state_sheet_row("11", "Rede pública", "60", None),
            make_state_sheet_row("11", "ESTADUAL", "50", "55"),
            make_state_sheet_row("12", None, "40", "45"),
            make_state_sheet_row("12", "ESTADUAL", "50", "55"),
            make_state_sheet_row("CÓDIGO UF", "REDE", "-", "-"),
        ],
        censo_escola=[
            duplicate_school,
            duplicate_school,
            make_school(2, qt_doc_fund_ai=1),
            make_school(3, 2, in_fund_ai=None, qt_mat_fund_ai=5, qt_doc_fund_ai=0),
            make_school(4, 3, in_fund_ai=0, qt_mat_fund_ai=0),
            make_school(5, None),
        ],
    )


def test_drops_junk_rows_and_keeps_unparseable_key_as_null(spark, data):
    targets_df = silver.get_silver_table(spark, data, "metas_municipios")
    assert_same_rows(
        collect_tuples(targets_df, "co_municipio"), [(1,), (2,), (3,), (None,)]
    )


def test_duplicate_school_counts_once_in_school_count_and_twice_in_other_measures(
    spark, data
):
    census_df = census.census_by_municipality(spark, data)
    measures = ["qtd_escolas", "qtd_escolas_municipais", "total_mat_fund_ai"]
    measures += ["pct_escolas_com_internet"]
    assert_same_rows(
        collect_tuples(census_df, *measures), [(2, 2, 100, 0.6667), (1, 0, 5, 0.0)]
    )


def test_target_is_met_by_equal_result_but_not_by_near_miss(spark, data):
    columns = [
        "co_municipio",
        "gap_meta_2025",
        "atingiu_meta_2025",
        "alunos_por_docente_ai",
    ]
    assert_same_rows(
        collect_tuples(gold.get_municipal_table(spark, data), *columns),
        [(1, 0.0, True, 33.33), (2, 0.0, False, None), (3, None, None, None)],
    )


def test_states_fall_back_to_other_networks_and_count_null_outcomes(spark, data):
    columns = ["co_uf", "meta_2025", "gap_meta_2025", "qtd_escolas"]
    columns += ["pct_municipios_atingiram_meta"]
    assert_same_rows(
        collect_tuples(gold.gold_indicador_uf(spark, data), *columns),
        [
            (11, 55.0, 5.0, 4, 33.33),
            (12, 45.0, -5.0, None, None),
            (13, None, None, None, None),
        ],
    )


def test_target_comparison_keeps_all_labelled_state_rows(spark, data):
    assert_same_rows(
        collect_tuples(gold.gold_metas_vs_resultados(spark, data), "nivel", "codigo"),
        [
            ("municipio", "1"),
            ("municipio", "2"),
            ("uf", "11"),
            ("uf", "11"),
            ("uf", "12"),
        ],
    )


def test_silver_enforces_schema_regardless_of_bronze_types(spark):
    mismatched_schema = (
        "CO_UF string, TP_SERIE double, ID_TIPO_REDE int, VL_MEDIA_LP string, SG_UF int"
    )
    raw_df = create_df(
        spark,
        mismatched_schema,
        [("N/D", 2.5, 5, "N/D", 7), ("11", 2.0, 3, "750", None)],
    )
    filler_exprs = [
        f"1 AS {c}"
        for c in BRONZE_LAYOUTS["aeeb_ts_estado"]
        if c.upper() not in raw_df.columns
    ]
    cleaned_df = silver.clean("aeeb_estado", raw_df.selectExpr("*", *filler_exprs))
    assert [dtype for _, dtype in cleaned_df.dtypes] == list(
        BRONZE_LAYOUTS["aeeb_ts_estado"].values()
    )
    assert_same_rows(
        collect_tuples(cleaned_df, "co_uf", "tp_serie", "vl_media_lp", "sg_uf"),
        [(None, None, None, "7"), (11, 2, 750.0, None)],
    )


def test_missing_bronze_column_raises_error_with_column_name(spark):
    with pytest.raises(ValueError, match="id_tipo_rede"):
        silver.clean("aeeb_estado", create_df(spark, "co_uf bigint", []))
