"""Exact substring deduplication using suffix arrays over shards of the corpus.

A *window* is any substring of length ``window_bytes``, and its *anchor* (minimizer) is the minimum
hash of the shorter substrings it contains. Equal windows have equal anchors regardless of position,
so the corpus can be sharded by anchor without losing a match. Consecutive windows with the same
anchor are shuffled together as a *fragment*.

1. Fragments are first shuffled without their text and reduced on both the map and reduce sides:
   they are deduplicated by anchor and 64-bit digest, keeping the earliest, and anchors that occur
   only once are dropped.
2. The remaining fragments are joined to their text and sharded by anchor. Each shard's suffix array
   makes equal windows adjacent, and its longest common prefixes mark the group boundaries.
3. Fragments of hot anchors (those with too many bytes, as in boilerplate) repeat step 1 with longer
   anchors. At worst this ends with single windows, so the work stays linear in the text size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, struct

from cartilha.functions.sql import named
from cartilha.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    read_uint64_windows,
    lengths_to_offsets,
    is_run_start,
    owners,
    expand_ranges,
    shift_values,
    find_true_runs,
    xxh64,
)
from cartilha.llm.frames import ensure_parallelism, stored
from cartilha.llm.suffix_array import permuted_lcp, build_suffix_array
from cartilha.llm.tasks import Columns, map_partitions, slice_batches, rebatch_by_key
from cartilha.llm.texts import Texts, binary_array
from cartilha.operators.grouping import union_by_name
from cartilha.operators.joins import skew_aware_lookup_join

WINDOW_BYTES = 100
SHARD_BYTES = 1024 * 1024
MAX_ANCHOR_BYTES = 128 * 1024
# Anchor length for each successive pass, as a fraction of the window size.
_ANCHOR_FRACTIONS = (0.32, 0.84, 1.0)
_MAX_RUN = 512
_HASH_BLOCK = 16 * 1024
_COMBINE_BYTES = 4 * 1024 * 1024

_DOCUMENT_COLUMNS = ["rank", "text_hash"]
_SOURCE_COLUMNS = [*_DOCUMENT_COLUMNS, "origin"]
_POSITION_COLUMNS = [*_DOCUMENT_COLUMNS, "start"]
_RUN_SCHEMA = "rank long, text_hash long, start int, n_windows int"
# A fragment's origin is the offset of its source text within the document.
_FRAGMENT_SCHEMA = f"{_RUN_SCHEMA}, origin int, anchor long, state tinyint"
_EXCERPT_SCHEMA = f"{_RUN_SCHEMA}, anchor long, text binary"
# Fragment state flags. _COPY: duplicates an earlier fragment. _CONTESTED: its anchor has other windows
# to compare against. _LEADS: represents its anchor, so one row per batch reaches the anchor's task.
_COPY, _CONTESTED, _LEADS = 1, 2, 4

Fragments = dict[str, np.ndarray]


def _find_anchor_runs(
    data: np.ndarray, window: int, anchor_bytes: int
) -> list[np.ndarray]:
    """Return the positions where the anchor changes, the new anchors, and where an anchor recurs."""
    block_results = []
    hashes_per_window = window - anchor_bytes + 1
    padded = np.pad(data, (0, window))
    for block_start in range(0, len(data), _HASH_BLOCK):
        hashes = mix64(
            read_uint64_windows(
                padded[block_start : block_start + _HASH_BLOCK + window]
            )[:-8]
        )
        span = 8
        while step := min(span, anchor_bytes - span):
            factor = GOLDEN_RATIO_64 + np.uint64(2 * span)
            hashes = hashes[:-step] * factor + hashes[step:]
            span = span + step
        min_hashes, span = hashes, 1
        while step := min(span, hashes_per_window - span):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        run_starts = np.flatnonzero(is_run_start(min_hashes))[block_start > 0 :]
        recurrences = np.flatnonzero(hashes[hashes_per_window:] == min_hashes[:-1]) + 1
        block_results.append(
            (
                block_start + run_starts,
                min_hashes[run_starts].view(np.int64),
                block_start + recurrences,
            )
        )
    return [np.concatenate(column) for column in zip(*block_results, strict=True)]


def _extract_fragments(
    batch: pa.RecordBatch, window: int, anchor_bytes: int
) -> Fragments:
    texts = Texts.of(batch["text"])
    run_starts, anchors, recurrences = _find_anchor_runs(
        texts.data, window, anchor_bytes
    )
    boundaries = np.sort(
        np.concatenate([run_starts[run_starts < len(texts.data)], texts.offsets])
    )
    row_idx = np.searchsorted(texts.offsets, boundaries[:-1], "right") - 1
    run_ends = np.minimum(boundaries[1:], texts.offsets[row_idx + 1] - window)
    n_fragments = np.maximum(-((boundaries[:-1] - run_ends) // _MAX_RUN), 0)
    run_idx = owners(n_fragments)
    starts, row_idx = (
        boundaries[run_idx] + _MAX_RUN * expand_ranges(0, n_fragments),
        row_idx[run_idx],
    )
    ends = np.minimum(starts + _MAX_RUN, run_ends[run_idx])
    has_recurring_anchor = np.searchsorted(recurrences, starts) < np.searchsorted(
        recurrences, ends
    )
    source = {name: batch[name].to_numpy()[row_idx] for name in _SOURCE_COLUMNS}
    return source | {
        "start": source["origin"] + starts - texts.offsets[row_idx],
        "n_windows": ends - starts,
        "anchor": anchors[np.searchsorted(run_starts, starts, "right") - 1],
        "digest": xxh64(texts.data, starts, ends + window - 1).view(np.int64),
        "state": has_recurring_anchor * np.int8(_CONTESTED),
        "at": starts,
    }


def _filter_fragments(fragments: Fragments, rows: np.ndarray) -> Fragments:
    return {name: column[rows] for name, column in fragments.items()}


def _resolve_fragment_states(fragments: Fragments) -> Fragments:
    """Update the state flags by comparing fragments that share an anchor."""
    sort_keys = ["anchor", "digest", *_POSITION_COLUMNS]
    rows = _filter_fragments(
        fragments, np.lexsort([fragments[name] for name in reversed(sort_keys)])
    )
    is_group_start = is_run_start(rows["anchor"])
    is_original = is_run_start(rows["anchor"], rows["digest"])
    group_ids = np.cumsum(is_group_start)
    needs_comparison = np.isin(
        group_ids,
        group_ids[is_original & ~is_group_start | (rows["state"] & _CONTESTED > 0)],
    )
    rows["state"] = np.where(
        is_original, needs_comparison * _CONTESTED + is_group_start * _LEADS, _COPY
    )
    # Duplicate input rows are the same document, which must not count as a copy of itself.
    return _filter_fragments(rows, is_run_start(*(rows[name] for name in sort_keys)))


def _merge_adjacent_duplicates(duplicates: Fragments) -> Fragments:
    """Merge adjacent duplicates into runs, partitioned by document as they need no more comparison."""
    rows = _filter_fragments(duplicates, np.argsort(duplicates["at"]))
    run_starts = np.flatnonzero(
        rows["at"] != shift_values(rows["at"] + rows["n_windows"], 1, -1)
    )
    runs = _filter_fragments(rows, run_starts)
    return runs | {
        "n_windows": np.add.reduceat(rows["n_windows"], run_starts),
        "anchor": np.zeros(len(run_starts), np.int64),
        "digest": runs["rank"] ^ runs["text_hash"],
    }


def _map_fragments(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[Columns]:
    for batch in slice_batches(
        batches, _COMBINE_BYTES * (window - anchor_bytes + 8) // window
    ):
        fragments = _resolve_fragment_states(
            _extract_fragments(batch, window, anchor_bytes)
        )
        yield _filter_fragments(fragments, fragments["state"] != _COPY)
        yield _merge_adjacent_duplicates(
            _filter_fragments(fragments, fragments["state"] == _COPY)
        )


def _reduce_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in rebatch_by_key(batches, "route", SHARD_BYTES):
        fragments = {name: batch[name].to_numpy() for name in batch.schema.names}
        is_group_start = is_run_start(fragments["route"])
        is_resolved = is_group_start & shift_values(is_group_start, -1, True) | (
            fragments["state"] == _COPY
        )
        for subset in _filter_fragments(
            fragments, is_resolved
        ), _resolve_fragment_states(_filter_fragments(fragments, ~is_resolved)):
            yield _filter_fragments(subset, subset["state"] & (_COPY | _CONTESTED) > 0)


def _prefilter_fragments(
    texts_df: DataFrame, window: int, share: float
) -> tuple[DataFrame, DataFrame]:
    """Split texts into fragments. Return known duplicates, and candidates with text for suffix sorting."""
    mapper = partial(
        _map_fragments, window=window, anchor_bytes=max(8, int(share * window))
    )
    partition_key = expr(f"if((state & {_LEADS}) != 0, anchor, digest)")
    fragments_df = map_partitions(
        ensure_parallelism(texts_df), mapper, f"{_FRAGMENT_SCHEMA}, digest long"
    )
    partitioned_df = (
        fragments_df.repartition(partition_key)
        .withColumn("route", partition_key)
        .sortWithinPartitions("route")
    )
    reduced_df = stored(
        map_partitions(partitioned_df, _reduce_fragments, _FRAGMENT_SCHEMA), "fragments"
    )

    candidate_runs_df = _group_runs_by_text(
        reduced_df.filter(f"state != {_COPY}"),
        _SOURCE_COLUMNS,
        "start",
        "n_windows",
        "anchor",
    )
    sources_df = texts_df.join(candidate_runs_df.hint("shuffle_hash"), _SOURCE_COLUMNS)
    excerpts_df = map_partitions(
        sources_df, partial(_extract_excerpts, window=window), _EXCERPT_SCHEMA
    )
    return reduced_df.filter(f"state = {_COPY}"), stored(excerpts_df, "excerpts")


def _group_runs_by_text(
    runs_df: DataFrame, key_columns: list[str], *fields: str
) -> DataFrame:
    """Collect each text's runs into a list, whose size is bounded by the text's length in bytes."""
    return runs_df.groupBy(*key_columns).agg(
        collect_list(struct(*fields)).alias("runs")
    )


def _flatten_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, Fragments]:
    runs = batch["runs"].flatten()
    row_idx = owners(pc.list_value_length(batch["runs"]).fill_null(0).to_numpy())
    return row_idx, {
        field.name: runs.field(field.name).to_numpy() for field in runs.type
    }


def _extract_excerpts(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        texts, (row_idx, runs) = Texts.of(batch["text"]), _flatten_runs(batch)
        starts = (texts.offsets[:-1] - batch["origin"].to_numpy())[row_idx] + runs[
            "start"
        ]
        lengths = runs["n_windows"] + window - 1
        excerpts = binary_array(
            texts.data[expand_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )
        yield runs | {name: batch[name].take(row_idx) for name in _DOCUMENT_COLUMNS} | {
            "text": excerpts
        }


def _find_repeats_in_shard(shard: pa.RecordBatch, window: int) -> Columns:
    """Return the runs of windows that duplicate an earlier window in the shard."""
    shard = shard.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
    shard = shard.filter(
        is_run_start(*(shard[name].to_numpy() for name in _POSITION_COLUMNS))
    )
    data, offsets = Texts.of(shard["text"])
    suffix_array = build_suffix_array(data)
    group_ids = np.cumsum(permuted_lcp(data, suffix_array).take(suffix_array) < window)
    window_mask = np.zeros(len(data), bool)
    window_mask[expand_ranges(offsets[:-1], shard["n_windows"].to_numpy())] = True
    suffix_mask = window_mask.take(suffix_array)
    first_occurrences = np.minimum.reduceat(
        suffix_array[suffix_mask], np.flatnonzero(is_run_start(group_ids[suffix_mask]))
    )
    window_mask[first_occurrences] = False
    starts, ends = find_true_runs(window_mask)
    row_idx = np.searchsorted(offsets, starts, "right") - 1
    return {name: shard[name].take(row_idx) for name in _DOCUMENT_COLUMNS} | {
        "start": shard["start"].to_numpy()[row_idx] + starts - offsets[row_idx],
        "n_windows": ends - starts,
    }


def _find_repeats_in_partition(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[Columns]:
    for shard in rebatch_by_key(
        slice_batches(batches, SHARD_BYTES // 4), "anchor", SHARD_BYTES
    ):
        yield _find_repeats_in_shard(shard, window)


def _find_repeated_windows(
    texts_df: DataFrame, window: int, max_anchor_bytes: int
) -> DataFrame:
    """Return the runs of windows that also occur earlier in the corpus."""
    sources_df = texts_df.selectExpr(*_DOCUMENT_COLUMNS, "0 AS origin", "text")
    duplicate_dfs = []
    candidate_dfs = []
    for anchor_fraction in _ANCHOR_FRACTIONS:
        duplicates_df, excerpts_df = _prefilter_fragments(
            sources_df, window, anchor_fraction
        )
        duplicate_dfs.append(duplicates_df.select(*_POSITION_COLUMNS, "n_windows"))
        anchor_sizes_df = excerpts_df.groupBy("anchor").agg(
            *named(n_bytes=f"sum(n_windows + {window})")
        )
        hot_anchors_df = anchor_sizes_df.filter(f"n_bytes > {max_anchor_bytes}").select(
            "anchor"
        )
        # A full-window anchor has at most one fragment per possible run length.
        if (
            anchor_fraction == 1
            or (hot_anchors_df := stored(hot_anchors_df, "hot-anchors")).isEmpty()
        ):
            candidate_dfs.append(excerpts_df)
            break
        candidate_dfs.append(
            skew_aware_lookup_join(excerpts_df, hot_anchors_df, "anchor", "left_anti")
        )
        skewed_df = skew_aware_lookup_join(
            excerpts_df, hot_anchors_df, "anchor", "left_semi"
        )
        # Fragments are deduplicated per batch, so a retried task must receive the same batches.
        sources_df = skewed_df.selectExpr(*_DOCUMENT_COLUMNS, "start AS origin", "text")
        sources_df = sources_df.sortWithinPartitions(*_SOURCE_COLUMNS)

    shards_df = (
        union_by_name(candidate_dfs)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return union_by_name(
        [
            map_partitions(
                shards_df,
                partial(_find_repeats_in_partition, window=window),
                _RUN_SCHEMA,
            ),
            *duplicate_dfs,
        ]
    )


def _remove_repeated_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        (data, offsets), (row_idx, runs) = Texts.of(batch["text"]), _flatten_runs(batch)
        starts = offsets[row_idx] + runs["start"]
        starts, ends = np.sort(starts), np.sort(starts + runs["n_windows"] + window - 1)
        is_span_start = starts > shift_values(ends, 1, -1)
        starts = starts[is_span_start]
        ends = ends[shift_values(is_span_start, -1, True)]
        keep_mask = np.ones(len(data), bool)
        keep_mask[expand_ranges(starts, ends - starts)] = keep_mask[offsets[1:] - 1] = (
            False
        )
        span_offsets = np.searchsorted(starts, offsets)
        doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        cumulative_removed = lengths_to_offsets(ends - starts)[
            span_offsets
        ] + np.arange(len(offsets))
        yield {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets) - 1,
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": binary_array(data[keep_mask], offsets - cumulative_removed),
        }


def remove_repeats(
    docs: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    max_anchor_bytes: int = MAX_ANCHOR_BYTES,
) -> DataFrame:
    """Remove every byte covered by a window that already occurred in this or an earlier document.

    Returns each row's ``doc_id``, ``n_bytes``, ``removed`` byte spans and ``kept`` bytes. A span may
    start mid-character, leaving a partial character in ``kept``. Documents are ordered by ID, nulls
    last, with ties broken by text hash. Duplicate rows get the same result, and texts shorter than
    a window are unchanged. ``window_bytes`` must be at least 8.
    """
    if window_bytes < 8:
        raise ValueError("a window has at least 8 bytes")
    text_expr = "binary(coalesce(string(text), ''))"
    texts_df = docs.select(
        *named(
            doc_id="bigint(doc_id)",
            rank=f"coalesce(bigint(doc_id), {2**63 - 1})",
            text_hash=f"xxhash64({text_expr})",
            text=text_expr,
        )
    )
    repeats_df = _find_repeated_windows(texts_df, window_bytes, max_anchor_bytes)
    runs_df = _group_runs_by_text(repeats_df, _DOCUMENT_COLUMNS, "start", "n_windows")
    return map_partitions(
        texts_df.join(runs_df.hint("shuffle_hash"), _DOCUMENT_COLUMNS, "left"),
        partial(_remove_repeated_spans, window=window_bytes),
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )
