"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots, each holding one block of words. A slot is assigned to the source
whose cumulative weight range contains its van der Corput point, so every part of the schedule stays
close to the target proportions. Each source's documents are reshuffled every epoch and split into
equal blocks, and its k-th block goes to its k-th slot. Only DataFrame operations are used, and the
result depends on the seed but not on the partitioning.

A null source is treated as a regular source. Sources without a positive weight and documents
without words are excluded. Rows are deduplicated by id, text and source.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cartilha.functions.sql import literal, named
from cartilha.llm.frames import (
    DOCUMENT_KEY,
    wrap_in_struct,
    document_key,
    ensure_parallelism,
    deduplicate_by_key,
    stored,
    with_cumulative_weight,
)
from cartilha.operators.joins import lookup_join, skew_aware_lookup_join
from cartilha.operators.ordering import with_running_total, with_global_row_number

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 1024
# Bucket width in bits. Bucketing points and source ranges turns a range join into an equi-join.
_CELL_BITS = 10


def _member_key(prefix: str = "") -> str:
    key_type = f"STRUCT<document: {DOCUMENT_KEY}, source: STRING>"
    return f"CAST(struct({document_key(prefix)}, {prefix}source) AS {key_type})"


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each document's ``member`` key, ``doc_id``, ``source`` and ``size`` in words."""
    size_expr = f"bigint(regexp_count(coalesce(text, ''), {literal(WORD_PATTERN)}))"
    texts = ensure_parallelism(docs.select("doc_id", "text", "source"))
    sizes = texts.select(*named(member=_member_key(), size=size_expr)).distinct()
    return stored(sizes, "sizes").select(
        "member", "member.document.doc_id", "member.source", "size"
    )


def assign_round_robin_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` to the sources round-robin, in code point order with nulls last."""
    ranked = with_global_row_number(
        sizes.select("source").distinct(), "place", "source IS NULL", "source"
    )
    weight_literals = ", ".join(literal(float(weight)) for weight in weights)
    return ranked.selectExpr(
        "source",
        f"array({weight_literals})[int((place - 1) % {len(weights)})] AS weight",
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, fraction: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Allocate ``fraction`` of all words by ``weights``, which has a ``weight`` per ``source``.

    Returns ``source_size`` and ``target`` for each ``source``. Targets are capped at ``max_epochs``
    times the source size, and any shortfall is redistributed to the other sources by weight.
    """
    totals = sizes.groupBy("source").agg(*named(source_size="sum(size)"))
    sources = lookup_join(
        totals, weights.select("source", "weight"), ["source"], nulls_match=True
    )
    limits = named(
        weight="greatest(double(weight), 0D)", most=f"source_size * {max_epochs}"
    )
    sources = stored(sources.select("source", "source_size", *limits), "sources")
    n_words = sources.selectExpr("coalesce(sum(source_size), 0)").first()[0]

    # Water-filling: sources reach their cap in order of cap / weight. Capping each prefix of that
    # order gives a candidate level (words per unit weight) for the rest; the maximum is correct.
    breakpoints = (
        sources.filter("weight > 0")
        .groupBy(*named(dry_at="most / weight"))
        .agg(*named(most="double(sum(most))", weight="sum(weight)"))
        .unpivot("dry_at", ["most", "weight"], "measure", "amount")
    )
    words_left = f"{literal(float(fraction * n_words))} - max(if(measure = 'most', before, NULL))"
    weight_left = "max(if(measure = 'weight', greatest(total - before, amount), NULL))"
    levels = with_running_total(breakpoints, ["measure"], ["dry_at"], "amount").groupBy(
        "dry_at"
    )
    levels = levels.agg(*named(level=f"({words_left}) / {weight_left}"))
    level = levels.selectExpr("coalesce(max(level), 0D)").first()[0]
    target_expr = f"least(double(most), weight * {literal(level)})"
    return sources.select("source", "source_size", *named(target=target_expr))


def build_source_schedule(block_counts: DataFrame) -> DataFrame:
    """Interleave each source's ``n_blocks``, returning a ``source`` and ``block`` per ``slot``.

    The first 2^k van der Corput points hit each multiple of 2^-k once, so a source gets exactly
    ``n_blocks`` slots. Points beyond the last source are skipped, leaving gaps in the slot numbers.
    """
    ranges = with_running_total(
        block_counts.filter("n_blocks > 0"), [], ["source"], "n_blocks"
    )
    n_slots = block_counts.selectExpr("coalesce(sum(n_blocks), 0)").first()[0]
    bits = max(1, (n_slots - 1).bit_length())
    point_expr = " | ".join(
        f"shiftleft(id >> {bit} & 1, {bits - 1 - bit})" for bit in range(bits)
    )
    points = block_counts.sparkSession.range(2**bits).select(
        *named(slot="id", point=point_expr)
    )
    buckets_expr = (
        f"sequence(before >> {_CELL_BITS}, (before + n_blocks - 1) >> {_CELL_BITS})"
    )
    slots = (
        points.selectExpr("*", f"point >> {_CELL_BITS} AS cell")
        .join(
            ranges.selectExpr("*", f"explode({buckets_expr}) AS cell").hint("merge"),
            "cell",
        )
        .filter("point >= before AND point < before + n_blocks")
        .selectExpr("slot", "struct(source) AS pool")
    )
    ranked = with_cumulative_weight(
        stored(slots, "slots"), ["pool"], ["slot"], "1", bits
    )
    return ranked.selectExpr("slot", "pool.source", "before AS block")


def build_mix_plan(
    sizes: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0
) -> DataFrame:
    """Assign document segments (``first_word``, ``n_words``) to a ``slot`` and ``offset``.

    ``epoch`` counts the document's earlier occurrences. Each source supplies its target, rounded to
    a whole word, so only its last block can be partial and only its last document is truncated.
    """
    quotas = targets.selectExpr(
        "source", "source_size", "bigint(round(target)) AS quota"
    )
    quotas = quotas.filter("quota > 0")
    doc_epochs = (
        skew_aware_lookup_join(
            sizes.filter("size > 0"), quotas, "source", "inner", nulls_match=True
        )
        .selectExpr(
            "*", "explode(sequence(0, int((quota - 1) DIV source_size))) AS epoch"
        )
        .selectExpr(
            "*", "struct(source) AS pool", f"xxhash64({seed}, epoch, member) AS draw"
        )
    )
    segments = (
        with_cumulative_weight(
            doc_epochs, ["pool", "epoch"], ["draw", "member"], "size"
        )
        .selectExpr("*", "epoch * source_size + before AS start")
        .filter("start < quota")
        .selectExpr("*", "least(start + size, quota) AS stop")
        .selectExpr(
            "*",
            f"explode(sequence(start DIV {block_words}, (stop - 1) DIV {block_words})) AS block",
        )
        .selectExpr("*", f"greatest(start, block * {block_words}) AS enters")
    )
    n_blocks_expr = f"(quota + {block_words - 1}) DIV {block_words} AS n_blocks"
    schedule = build_source_schedule(quotas.selectExpr("source", n_blocks_expr))
    slots = schedule.selectExpr("slot", "struct(source) AS pool", "block")
    return segments.join(slots, ["pool", "block"]).selectExpr(
        "slot",
        f"enters - block * {block_words} AS offset",
        "member",
        "doc_id",
        "source",
        "size",
        "epoch",
        "enters - start AS first_word",
        f"least(stop, (block + 1) * {block_words}) - enters AS n_words",
    )


def apply_mix_plan(
    docs: DataFrame, plan: DataFrame, slot_column: str | None = None
) -> DataFrame:
    """Return the rows of ``docs``, repeated once per occurrence in the plan.

    Texts are never truncated: a partially used document (at most one per source) is included if the
    plan uses at least half of it. If set, ``slot_column`` names an output column holding each
    occurrence's starting slot, for use as a sort key.
    """
    doc_epochs = (
        plan.groupBy("member", "epoch", "size")
        .agg(*named(slot="min(slot)", n_words="sum(n_words)"))
        .filter("2 * n_words >= size")
    )
    unique_docs = deduplicate_by_key(
        wrap_in_struct(docs).select("row", *named(member=_member_key("row."))), "member"
    )
    mixed = unique_docs.join(doc_epochs.select("member", "slot"), "member")
    if slot_column:
        mixed = mixed.withColumn(
            "row", mixed["row"].withField(slot_column, mixed["slot"])
        )
    return mixed.select("row.*")
