"""Item-level analysis of the assessment, computed from pupil responses.

A booklet has two blocks of items. A pupil's responses to a block are stored as a string with one
character per position. Positions beyond the end of a truncated string have no response.
"""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions.metrics import pearson, ratio
from cartilha.functions.sql import all_not_null, explode_structs, named, named_struct
from cartilha.operators.grouping import union_by_name
from cartilha.operators.joins import lookup_join
from cartilha.operators.planning import repartition_if_small
from cartilha.operators.rasch import fit_difficulties
from cartilha.sources.scratch import checkpoint_reliably
from cartilha.sources.tables import read_typed_bronze_table

BLOCKS = (1, 2)
BLANK_ANSWER = "."
_BLOCK_KEY = ["nu_ano_avaliacao", "co_bloco"]


def build_answer_key(items: DataFrame) -> DataFrame:
    """Return distinct, complete answer key entries. Annulled items have no key and are excluded."""
    columns = ["co_item", "nu_ano_avaliacao", "co_bloco", "nu_posicao", "tx_gabarito"]
    return items.select(*columns).filter(all_not_null(*columns)).distinct()


def marked_answers(pupils: DataFrame, answer_key: DataFrame) -> DataFrame:
    """Return one row per response with its item, the pupil's state and score, and a correct flag."""
    block_structs = [
        named_struct(co_bloco=f"co_bloco_{b}", answers=f"tx_resposta_bloco_{b}")
        for b in BLOCKS
    ]
    return (
        repartition_if_small(pupils)
        .select(
            "nu_ano_avaliacao",
            "co_uf",
            "vl_proficiencia_lp",
            explode_structs(block_structs),
        )
        .selectExpr("*", "length(answers) AS n_given")
        .join(answer_key, _BLOCK_KEY)
        .filter("nu_posicao BETWEEN 1 AND n_given")
        .selectExpr(
            "co_item",
            "co_uf",
            "vl_proficiencia_lp",
            "substring(answers, nu_posicao, 1) AS answer",
            "int(answer = tx_gabarito) AS correct",
        )
    )


def question_statistics(pupils: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each item's proportion correct and discrimination (correlation with pupil scores)."""
    answer_key = build_answer_key(items)
    count_exprs = {
        "n_answers": "count(*)",
        "n_correct": "sum(correct)",
        "n_blank": f"count_if(answer = '{BLANK_ANSWER}')",
    }
    item_stats = (
        marked_answers(pupils, answer_key)
        .groupBy("co_item")
        .agg(
            *named(
                **count_exprs, discrimination=pearson("correct", "vl_proficiencia_lp")
            )
        )
    )
    item_ids = answer_key.select("co_item").distinct()
    return item_ids.join(item_stats, "co_item", "left").selectExpr(
        "co_item",
        *(f"coalesce({name}, 0) AS {name}" for name in count_exprs),
        f"{ratio('n_correct', 'n_answers')} AS share_correct",
        "discrimination",
    )


def option_statistics(pupils: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the response count and mean test score for each item and option.

    ``beats_key`` flags a distractor whose mean score exceeds the correct option's. The correct
    option has a row even if nobody chose it; in that case ``key_unchosen`` is true and every
    distractor is flagged.
    """
    agg_exprs = named(
        is_key="max(correct) = 1",
        n_answers="count(given)",
        mean_score="avg(vl_proficiencia_lp)",
    )
    answer_key = build_answer_key(items)
    responses = marked_answers(pupils, answer_key).selectExpr("*", "true AS given")
    options = union_by_name(
        [
            responses,
            answer_key.selectExpr("co_item", "tx_gabarito AS answer", "1 AS correct"),
        ]
    )
    # Window partitions are small: one row per distinct response character.
    item_window = "OVER (PARTITION BY co_item)"
    window_exprs = named(
        n_question=f"sum(n_answers) {item_window}",
        key_score=f"max(if(is_key, mean_score, NULL)) {item_window}",
        key_unchosen=f"sum(if(is_key, n_answers, 0)) {item_window} = 0",
    )
    option_stats = options.groupBy("co_item", "answer").agg(*agg_exprs)
    answered_item_stats = option_stats.select("*", *window_exprs).filter(
        "n_question > 0"
    )
    return answered_item_stats.selectExpr(
        *option_stats.columns,
        "n_answers / n_question AS share",
        "if(key_unchosen, NOT is_key, mean_score > key_score) AS beats_key",
        "key_unchosen",
    )


def skill_results(pupils: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the proportion correct by state and reading skill, and its gap to the national rate."""
    skills = (
        items.select("co_item", "ds_habilidade")
        .filter("ds_habilidade IS NOT NULL")
        .distinct()
    )
    state_counts = (
        marked_answers(pupils, build_answer_key(items))
        .groupBy("co_uf", "co_item")
        .agg(*named(n_answers="count(*)", n_correct="sum(correct)"))
        .join(skills, "co_item")
        .groupBy("co_uf", "ds_habilidade")
        .agg(*named(n_answers="sum(n_answers)", n_correct="sum(n_correct)"))
    )
    # Window partitions are small: one row per state.
    skill_window = "OVER (PARTITION BY ds_habilidade)"
    national_share = f"sum(n_correct) {skill_window} / sum(n_answers) {skill_window}"
    return state_counts.selectExpr(
        "*",
        "n_correct / n_answers AS share_correct",
        f"n_correct / n_answers - {national_share} AS gap_to_country",
    )


def build_score_groups(pupils: DataFrame, answer_key: DataFrame) -> DataFrame:
    """Count pupils grouped by the items they answered and their raw score.

    Each group has an ``items`` array and a parallel ``correct`` array of correct response counts.
    Responses are scored within the pupil's row against both blocks' keys to avoid shuffling them.
    """
    entry_struct = (
        "struct(co_item, nu_posicao, nullif(tx_gabarito, '') AS right_answer)"
    )
    blocks = answer_key.filter("nu_posicao >= 1").groupBy(*_BLOCK_KEY)
    key_entries = checkpoint_reliably(
        blocks.agg(*named(entries=f"collect_list({entry_struct})"))
    )
    max_block_size = key_entries.selectExpr(
        "coalesce(max(size(entries)), 1)"
    ).collect()[0][0]

    def join_key_entries(df: DataFrame) -> DataFrame:
        for b in BLOCKS:
            block_lookup = key_entries.toDF(
                "nu_ano_avaliacao", f"co_bloco_{b}", f"entries_{b}"
            )
            df = lookup_join(df, block_lookup, ["nu_ano_avaliacao", f"co_bloco_{b}"])
        return df

    correct_flags, count_structs = {}, []
    for b, index in product(BLOCKS, range(max_block_size)):
        key_entry, flag_column = f"get(entries_{b}, {index})", f"right_{b}_{index}"
        is_answered = f"{key_entry}.nu_posicao <= n_given_{b}"
        answer = f"substring(tx_resposta_bloco_{b}, {key_entry}.nu_posicao, 1)"
        correct_flags[flag_column] = (
            f"if({is_answered} AND {answer} = {key_entry}.right_answer, 1, 0)"
        )
        count_structs.append(
            f"CASE WHEN {is_answered} THEN struct({key_entry}.co_item AS item, {flag_column} AS n) END"
        )
    length_exprs = {f"n_given_{b}": f"length(tx_resposta_bloco_{b})" for b in BLOCKS}
    booklet_columns = [
        "nu_ano_avaliacao",
        *(f"co_bloco_{b}" for b in BLOCKS),
        *length_exprs,
    ]
    score_groups = (
        join_key_entries(
            repartition_if_small(pupils).select("*", *named(**length_exprs))
        )
        .select(*booklet_columns, *named(**correct_flags))
        .groupBy(*booklet_columns, *named(score=" + ".join(correct_flags)))
        .agg(
            *named(
                n="count(*)",
                **{flag_column: f"sum({flag_column})" for flag_column in correct_flags},
            )
        )
    )
    return (
        join_key_entries(score_groups)
        .selectExpr(
            "score", "n", f"array_compact(array({', '.join(count_structs)})) AS tallies"
        )
        .selectExpr("tallies.item AS items", "tallies.n AS correct", "score", "n")
    )


def fit_question_difficulties(pupils: DataFrame, items: DataFrame) -> DataFrame:
    """Estimate each answered item's Rasch difficulty and an average pupil's success probability."""
    return fit_difficulties(
        build_score_groups(pupils, build_answer_key(items))
    ).selectExpr(
        "item AS co_item",
        "n_answers",
        "difficulty",
        "1 / (1 + exp(difficulty)) AS p_average",
    )


def _read_bronze_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_typed_bronze_table(spark, data_dir, t)
        for t in ("aeeb_ts_aluno", "aeeb_ts_item")
    ]


def item_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the proportion correct and discrimination of each test item."""
    return question_statistics(*_read_bronze_tables(spark, data_dir))


def item_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate item difficulties so that items from different booklets are comparable."""
    return fit_question_difficulties(*_read_bronze_tables(spark, data_dir))


def item_distractors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a distractor analysis to detect incorrect answer keys and misleading options."""
    return option_statistics(*_read_bronze_tables(spark, data_dir))


def skill_mastery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's performance with the national result for each reading skill."""
    return skill_results(*_read_bronze_tables(spark, data_dir))
