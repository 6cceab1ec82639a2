"""Helpers for running NumPy code on Spark partitions in bounded-size Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartilha.functions.sql import named
from cartilha.llm.arrays import is_run_start
from cartilha.llm.frames import ensure_parallelism
from cartilha.sources.scratch import scratch_folder

Columns = Mapping[str, object]
# Bytes of text per slice, small enough for the derived arrays to fit in the CPU cache.
SLICE_BYTES = 512 * 1024
# Number of keys a task buffers before emitting partial counts.
COUNT_BUFFER_SIZE = 4 * 1024 * 1024


@cache
def _ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, unless it was already submitted as an archive."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for file in package_dir.rglob("*.py"):
            archive.writestr(
                str(file.relative_to(package_dir.parent)), file.read_bytes()
            )
    scratch_dir = scratch_folder(spark, package_dir.name)
    zip_path = scratch_dir / f"{Path(scratch_dir.path).name}.zip"
    zip_path.write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri())


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to the non-empty Arrow batches of each partition.

    ``func`` yields mappings of column name to values. Each must contain the pass-through columns
    listed in ``carried`` and the new columns defined in ``schema``.
    """
    _ship_library(df.sparkSession)
    spark_schema = StructType(
        [*(df.schema[name] for name in carried), *StructType.fromDDL(schema)]
    )
    spark_schema = spark_schema.toNullable()
    arrow_schema = to_arrow_schema(spark_schema)

    def to_arrow_array(values, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if len(batch)):
            arrays = [
                to_arrow_array(columns[field.name], field.type)
                for field in arrow_schema
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``slice_bytes`` of ``text``, not counting each slice's last row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64) + 1
        )
        starts = np.flatnonzero(
            is_run_start((np.cumsum(sizes) - sizes) // slice_bytes)
        ).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns that ``func`` computes for each row of a slice."""
    passthrough_cols = [name for name in df.columns if name != "text"]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, slice_bytes):
            yield {name: batch[name] for name in passthrough_cols} | dict(func(batch))

    return map_partitions(
        ensure_parallelism(df), process_partition, schema, passthrough_cols
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group is split across batches.

    Once the buffer reaches ``target_bytes``, all complete groups are emitted as one batch. The
    caller is responsible for bounding the size of each group.
    """
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(chunk.nbytes for chunk in buffer) >= target_bytes:
            combined = pa.concat_batches(buffer)
            last_group_start = int(
                np.flatnonzero(is_run_start(combined[key].to_numpy()))[-1]
            )
            buffer = [combined.slice(last_group_start)]
            if last_group_start:
                yield combined.slice(0, last_group_start)
    if buffer:
        yield pa.concat_batches(buffer)


def count_keys(
    df: DataFrame,
    key_func: Callable[[pa.RecordBatch], np.ndarray],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Count the 64-bit keys that ``key_func`` extracts from the texts, returning ``key`` and ``n``.

    Counts are pre-aggregated in each task, so frequent keys do not skew the shuffle.
    """

    def flush_counts(buffer: list[np.ndarray]) -> Columns:
        keys = np.concatenate(buffer).view(np.int64)
        buffer.clear()
        keys.sort()
        run_starts = np.flatnonzero(is_run_start(keys))
        return {"key": keys[run_starts], "n": np.diff(run_starts, append=len(keys))}

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for batch in slice_batches(batches, slice_bytes):
            buffer.append(key_func(batch))
            if sum(map(len, buffer)) >= COUNT_BUFFER_SIZE:
                yield flush_counts(buffer)
        if buffer:
            yield flush_counts(buffer)

    partial_counts = map_partitions(
        ensure_parallelism(df), count_partition, "key long, n long"
    )
    return partial_counts.groupBy("key").agg(*named(n="sum(n)"))


def collect_as_numpy(df: DataFrame) -> list[np.ndarray]:
    """Collect each column to the driver as a NumPy array. The caller must bound the result size."""
    return [column.to_numpy() for column in df.toArrow().columns]
