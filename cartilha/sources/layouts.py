"""Raw table schemas: column names in file order, with their Spark types."""

Layout = dict[str, str]

LEVELS = range(9)
ASSESSMENT_YEAR = 2025
CENSUS_YEAR = 2024
RESULT_YEARS = range(2023, 2026)
TARGET_YEARS = range(2024, 2031)

# Codes of id_tipo_rede (school network), tp_dependencia (owner) and tp_localizacao (location).
STATE_NETWORK = 2
MUNICIPAL_NETWORK = 3
PUBLIC_NETWORK = 5
FEDERAL_OWNER = 1
STATE_OWNER = 2
MUNICIPAL_OWNER = 3
PRIVATE_OWNER = 4
URBAN, RURAL = 1, 2

# Prefixes set the type: string for names, abbreviations and text; double for percentages and values.
_TEXT_PREFIXES = ("no_", "sg_", "ds_", "tx_")
_DOUBLE_PREFIXES = ("pc_", "vl_")


def _column_type_from_name(column: str) -> str:
    if column.startswith(_TEXT_PREFIXES):
        return "string"
    return "double" if column.startswith(_DOUBLE_PREFIXES) else "bigint"


def _build_layout(*groups: str) -> Layout:
    return {
        column: _column_type_from_name(column)
        for group in groups
        for column in group.split()
    }


def positional_layout(n_columns: int) -> Layout:
    """Build a layout of positional string columns, for sheets without machine-readable headers."""
    return {f"string_field_{position}": "string" for position in range(n_columns)}


def to_ddl(layout: Layout) -> str:
    """Convert a layout to a DDL schema string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in layout.items())


_PUBLISHED_RESULT_COLUMNS = (
    "tp_serie id_tipo_rede pc_aluno_alfabetizado vl_media_lp",
    *(f"pc_aluno_nivel_{level}_lp" for level in LEVELS),
)

BRONZE_LAYOUTS: dict[str, Layout] = {
    "aeeb_ts_aluno": _build_layout(
        "id_aluno nu_ano_avaliacao co_uf sg_uf co_municipio co_entidade tp_serie tp_dependencia",
        "in_presenca_lp in_preenchimento_lp co_caderno_lp",
        "co_bloco_1 tx_resposta_bloco_1 co_bloco_2 tx_resposta_bloco_2",
        "vl_peso_aluno_lp vl_proficiencia_lp in_alfabetizado",
    ),
    "aeeb_ts_item": _build_layout(
        "co_item nu_ano_avaliacao co_bloco nu_posicao tx_gabarito ds_habilidade"
    ),
    "aeeb_ts_municipio": _build_layout(
        "nu_ano_avaliacao co_uf sg_uf co_municipio no_municipio",
        *_PUBLISHED_RESULT_COLUMNS,
    ),
    "aeeb_ts_estado": _build_layout(
        "nu_ano_avaliacao co_uf sg_uf", *_PUBLISHED_RESULT_COLUMNS
    ),
    "censo_escola": _build_layout(
        "nu_ano_censo no_regiao co_regiao no_uf sg_uf co_uf no_municipio co_municipio",
        "no_entidade co_entidade",
        "tp_dependencia tp_localizacao tp_localizacao_diferenciada tp_situacao_funcionamento",
        "qt_mat_bas qt_mat_fund qt_mat_fund_ai",
        *(f"qt_mat_fund_ai_{grade}" for grade in range(1, 6)),
        "qt_tur_bas qt_tur_fund_ai qt_doc_bas qt_doc_fund_ai",
        "in_agua_potavel in_energia_rede_publica in_esgoto_rede_publica in_banheiro in_biblioteca",
        "in_laboratorio_informatica in_internet in_alimentacao in_acessibilidade_inexistente",
        "in_inf in_fund_ai in_regular in_eja",
        *(f"in_recurso_{resource:02d}" for resource in range(1, 19)),
        "vl_area_m2 ds_endereco ds_observacao",
    ),
    "metas_municipios": positional_layout(18),
    "metas_ufs": positional_layout(16),
}

LANDING_LINES: Layout = {
    "file_path": "string",
    "line_no": "bigint",
    "line_bytes": "binary",
}

QUEUE_MESSAGES: Layout = {
    "message_id": "string",
    "publish_ts": "timestamp",
    "payload": "binary",
    "attrs": "struct<event_type: string, sg_uf: string, fonte: string>",
}
