import zlib

import numpy as np
import pyarrow as pa

from cartilha.llm import jobs
from cartilha.llm.language import fit_language_filters, identify_languages
from tests.llm.corpus import Doc, to_multiset, create_docs_df, generate_text


def generate_shifted_text(seed: int, language_id: int, n_words: int = 80) -> str:
    """Generate text in a synthetic language by rotating the alphabet by ``language_id``."""
    translation_table = {97 + n: 97 + (n + language_id) % 26 for n in range(26)}
    return generate_text(seed, n_words).lower().translate(translation_table)


def test_supports_more_languages_than_fit_in_one_mask_byte(spark):
    docs = [Doc(n, generate_shifted_text(n, n % 11), f"l{n % 11}") for n in range(55)]
    filters = fit_language_filters(create_docs_df(spark, docs))
    predictions = filters.predict(
        pa.array(
            [generate_shifted_text(100, language_id, 10) for language_id in range(11)]
        )
    )
    assert predictions["lang_pred"].to_pylist() == [
        f"l{language_id}" for language_id in range(11)
    ]


def test_scores_are_corrected_for_high_false_positive_rate(spark):
    docs = [Doc(n, generate_shifted_text(n, n, 500), "busy") for n in range(6)]
    filters = fit_language_filters(create_docs_df(spark, docs), cell_bits=12)
    unseen_text = "".join(
        map(chr, np.random.default_rng(1).integers(0x4E00, 0x9000, 5000))
    )
    scores, _ = filters.shares(pa.array([unseen_text, docs[0].text]))
    assert filters.false_positives[0] > 0.3
    assert abs(scores[0, 0]) < 0.08 and scores[1, 0] > 0.99


def test_identify_languages_handles_edge_cases(spark, unusual_docs):
    docs = create_docs_df(spark, unusual_docs)
    filters = fit_language_filters(docs)
    rows = identify_languages(docs, filters).collect()
    expected_undetermined = [
        (d.doc_id, not any(map(str.isalpha, d.text or ""))) for d in unusual_docs
    ]
    assert to_multiset(
        (row.doc_id, row.lang_pred == "und") for row in rows
    ) == to_multiset(expected_undetermined)
    assert all(
        0 <= row.score <= 1 and row.lang_pred in ("north", "south", "und")
        for row in rows
    )
    unseen = identify_languages(
        create_docs_df(spark, [Doc(1, generate_text(1, 5, "east"))]), filters
    ).first()
    assert (unseen.lang_pred == "und", unseen.score) == (not unusual_docs, 0)


def test_held_out_accuracy_on_typical_documents(spark, typical_data, typical_docs):
    rows_by_id = {
        row.doc_id: row
        for row in jobs.document_languages(spark, typical_data).collect()
    }
    held_out = [doc for doc in typical_docs if zlib.crc32(b"%d" % doc.doc_id) % 5 == 0]
    assert len(rows_by_id) == len(typical_docs)
    assert {doc_id for doc_id, row in rows_by_id.items() if row.held_out} == {
        doc.doc_id for doc in held_out
    }
    assert (
        np.mean([rows_by_id[doc.doc_id].lang_pred == doc.lang for doc in held_out])
        > 0.99
    )
