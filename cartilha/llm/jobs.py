"""Jobs that run each operator on a data directory's ``documents`` table and report per document."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions.sql import named
from cartilha.llm import mixing, pii
from cartilha.llm.exact_dedup import group_exact_duplicates, normalise_case
from cartilha.llm.language import fit_language_filters, identify_languages
from cartilha.llm.lm_scoring import fit_language_model, score_texts
from cartilha.llm.packing import pack_pieces
from cartilha.llm.quality import fit_prose_model, evaluate_quality
from cartilha.llm.repeats import remove_repeats
from cartilha.llm.simhash import simhash_groups
from cartilha.llm.tokenizing import tokenize_documents
from cartilha.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from cartilha.operators.joins import skew_aware_lookup_join

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1
# Predicates selecting the documents held out from each model's training for evaluation.
LM_HELD_OUT = "crc32(string(doc_id)) % 5 <=> 1"
TOXICITY_HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"
LANGUAGE_HELD_OUT = "crc32(string(doc_id)) % 5 <=> 0"

# Independent DuckDB reference query for ``exact_duplicates``.
EXACT_DUPLICATES_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY text)
"""


def documents_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte passages and report how much was removed per document."""
    return remove_repeats(documents_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking SimHashes within Hamming distance 4."""
    return simhash_groups(documents_table(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "component_size",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and flag the one to keep."""
    digest_expr = f"sha2({normalise_case('text')}, 256) AS text_sha256"
    docs = documents_table(spark, data_dir).selectExpr("doc_id", "text", digest_expr)
    return group_exact_duplicates(docs, carry=["text_sha256"])


def standard_targets(sizes: DataFrame) -> DataFrame:
    """Compute word targets from round-robin 5:2:1 weights, capped at three epochs per source."""
    return mixing.compute_source_targets(
        sizes, mixing.assign_round_robin_weights(sizes, SOURCE_WEIGHTS)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources to meet their targets and report how many words each document contributes."""
    sizes = mixing.compute_document_sizes(documents_table(spark, data_dir))
    targets = standard_targets(sizes)
    contributions = mixing.build_mix_plan(sizes, targets).groupBy("member")
    contributions = contributions.agg(
        *named(taken="sum(n_words)", first_slot="min(slot)")
    )
    joined = skew_aware_lookup_join(sizes, targets, "source", nulls_match=True).join(
        contributions, "member", "left"
    )
    return joined.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "nvl(taken, 0) AS taken",
        "source",
        "first_slot",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII: email and IP addresses, card and phone numbers, plus spans from the tagger."""
    docs = documents_table(spark, data_dir)
    detections = pii.find_personal_data(
        docs, pii.fit_tagger(pii.build_weak_labels(docs))
    )
    spans_template = (
        "array_join(transform({}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"
    )
    return detections.selectExpr(
        "*", "filter(spans, s -> s.by_pattern) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in pii.PII_KINDS
        ),
        f"sha2({spans_template.format('base')}, 256) AS base_sha256",
        f"{spans_template.format('spans')} AS spans",
    )


def standard_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces of at most 4,096 token ids, each with a checksum.

    ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    pieces = tokenize_documents(docs, str(tokenizer_path), SEQUENCE_TOKENS, END_ID)
    return pieces.selectExpr("*", "crc32(ids) AS ids_crc32")


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and report the position of each piece."""
    pieces = standard_pieces(documents_table(spark, data_dir), tokenizer_dir)
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with language models trained on 80% of the corpus."""
    docs = documents_table(spark, data_dir)
    scores = score_texts(docs, fit_language_model(docs.filter(f"NOT {LM_HELD_OUT}")))
    return scores.selectExpr(
        "doc_id", f"{LM_HELD_OUT} AS held_out", "* EXCEPT (doc_id)"
    )


def standard_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the documents in ``data_dir`` and 75% of their labels."""
    labels = labels_table(spark, data_dir).filter(f"NOT {TOXICITY_HELD_OUT}")
    return fit_toxicity(documents_table(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity after deobfuscating its text."""
    model = standard_toxicity_model(spark, data_dir)
    return score_toxicity(documents_table(spark, data_dir), model).selectExpr(
        "doc_id", f"{TOXICITY_HELD_OUT} AS held_out", "score", "int(toxic) AS predicted"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with Bloom filters built from 80% of the corpus."""
    docs = documents_table(spark, data_dir)
    filters = fit_language_filters(docs.filter(f"NOT {LANGUAGE_HELD_OUT}"))
    return identify_languages(docs, filters).selectExpr(
        "doc_id", f"{LANGUAGE_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the heuristic rules and its language's perplexity range."""
    docs = documents_table(spark, data_dir)
    return evaluate_quality(docs, fit_prose_model(docs))
