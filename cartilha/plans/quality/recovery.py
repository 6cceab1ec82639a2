"""Recover missing municipality codes by matching on state and municipality name."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions.sql import literal, named
from cartilha.operators.grouping import union_by_name
from cartilha.operators.joins import lookup_join
from cartilha.plans.layers.silver import get_silver_table
from cartilha.sources.tables import read_typed_bronze_table

# Name normalization: accented Portuguese capitals, their ASCII forms, and characters to strip.
_ACCENTED = "ÁÀÂÃÉÊÍÓÔÕÚÜÇ"
_PLAIN = "AAAAEEIOOOUUC"
_OPTIONAL = " -'"
_NAME_KEY = f"nullif(translate(upper(no_municipio), {literal(_ACCENTED + _OPTIONAL)}, '{_PLAIN}'), '')"


def propose_codes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Propose a municipality code for each table, state and name where the code is missing.

    Names are matched within a state, ignoring case, accents, spaces, hyphens and apostrophes.
    No code is proposed for ambiguous matches.
    """
    municipalities_df = union_by_name(
        df.selectExpr(
            f"{literal(name)} AS tabela", "co_uf", "no_municipio", "co_municipio"
        )
        for name, df in tables.items()
    )
    known_codes_df = (
        municipalities_df.filter("co_municipio IS NOT NULL").drop("tabela").distinct()
    )
    candidates_df = known_codes_df.groupBy("co_uf", *named(name_key=_NAME_KEY)).agg(
        *named(n="count(DISTINCT co_municipio)", code="min(co_municipio)")
    )
    missing_codes_df = (
        municipalities_df.filter("co_municipio IS NULL")
        .groupBy("tabela", "co_uf", "no_municipio")
        .count()
    )
    keyed_df = missing_codes_df.select("*", *named(name_key=_NAME_KEY))
    return lookup_join(keyed_df, candidates_df, ["co_uf", "name_key"]).selectExpr(
        "tabela",
        "co_uf",
        "no_municipio",
        "count AS n_rows",
        "coalesce(n, 0) AS n_candidates",
        "CASE WHEN n = 1 THEN 'matched' WHEN n > 1 THEN 'ambiguous' ELSE 'unmatched' END AS status",
        "if(n = 1, code, NULL) AS proposed_municipio",
    )


def municipality_code_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose codes for results, targets and schools excluded from Gold by a missing code."""
    silver_tables = {
        name: get_silver_table(spark, data_dir, name)
        for name in ("metas_municipios", "censo_escola")
    }
    # Read results from Bronze, because Silver has already dropped those without a code.
    results_df = read_typed_bronze_table(spark, data_dir, "aeeb_ts_municipio")
    return propose_codes({"aeeb_ts_municipio": results_df, **silver_tables})
