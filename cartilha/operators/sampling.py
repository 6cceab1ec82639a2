"""Deterministic random sampling of a fixed number of rows."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cartilha.functions.sql import named

_UNIFORM_BITS = 52
_HASH_BUCKETS = 2**14


def hashed_exponential_expr(*keys: str) -> str:
    """Return SQL for a standard exponential variate, hashed from the keys to be stable on retry."""
    bits = f"shiftrightunsigned(xxhash64({', '.join(keys)}), {64 - _UNIFORM_BITS})"
    return f"-ln(({bits} + 0.5D) / {2**_UNIFORM_BITS})"


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Sample ``n`` rows uniformly without replacement, treating duplicates as separate rows.

    Rows are hashed into a fixed number of buckets to define a global order. The first pass counts
    rows per bucket, ``n`` row indices are sampled, and the second pass shuffles only the buckets
    that contain a sampled index. The result is independent of partitioning and task retries.
    """
    bucketed_df = df.selectExpr("*", "to_json(struct(*)) AS _text").selectExpr(
        "*", f"pmod(xxhash64({seed}L, _text), {_HASH_BUCKETS}) AS _cell"
    )
    bucket_counts = bucketed_df.groupBy("_cell").count().toArrow().sort_by("_cell")
    bucket_ids, sizes = (column.to_numpy() for column in bucket_counts.columns)
    n_rows = int(sizes.sum())
    offsets = np.cumsum(sizes) - sizes
    row_idx = np.array(
        random.Random(seed).sample(range(n_rows), min(n, n_rows)), np.int64
    )
    bucket_idx = np.searchsorted(offsets, row_idx, "right") - 1
    samples = {
        "_cell": bucket_ids[bucket_idx],
        "_place": row_idx - offsets[bucket_idx],
        "_turn": np.arange(len(row_idx)),
    }

    running_count = (
        "sum(_copies) OVER (PARTITION BY _cell ORDER BY _text ROWS UNBOUNDED PRECEDING)"
    )
    return (
        bucketed_df.filter(col("_cell").isin(np.unique(samples["_cell"]).tolist()))
        .groupBy(*bucketed_df.columns)
        .agg(*named(_copies="count(*)"))
        .select("*", *named(_end=running_count))
        .join(df.sparkSession.createDataFrame(pa.table(samples)), "_cell")
        .filter("_place >= _end - _copies AND _place < _end")
        .orderBy("_turn")
        .limit(n)
        .select(*df.columns)
    )
