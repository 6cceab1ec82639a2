"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output. All but the last preserve the input schema and leave
row values unchanged. Null text is treated as empty, a null ID is treated as a regular ID, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from cartilha.llm import jobs, mixing
from cartilha.llm.exact_dedup import drop_exact_duplicates
from cartilha.llm.frames import stored
from cartilha.llm.packing import pack_pieces
from cartilha.llm.simhash import drop_near_duplicates
from cartilha.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, jobs.standard_toxicity_model(spark, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest ID."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the row with the smallest ID in each cluster."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size, emitting each document zero to three times."""
    sizes = mixing.compute_document_sizes(docs)
    return mixing.apply_mix_plan(
        docs, mixing.build_mix_plan(sizes, jobs.standard_targets(sizes))
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every chunk of every row, including duplicate rows, into 4,096-token sequences."""
    return pack_pieces(jobs.standard_pieces(docs).drop("ids"), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("simhash_near_dedup", without_near_copies),
    ("source_mixing", mixed),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each to Parquet in shared storage."""
    docs = jobs.documents_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
