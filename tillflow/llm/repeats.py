"""Exact substring deduplication across documents, using suffix arrays.

A corpus-wide suffix array would be eight times the corpus size and need a global sort. Only
suffixes sharing a ``width``-byte prefix matter here, so they are bucketed twice: across the cluster
by the anchor of that prefix (see ``snippets``), and within a shard by bucket-pointer refinement
(see ``suffix_sort``). Hashes are only used for partitioning; matches compare the actual bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    crc32,
    length,
    lit,
    pmod,
    shiftleft,
    struct,
    xxhash64,
)

from tillflow.llm import arrays, cluster, frames, snippets, suffix_sort
from tillflow.llm.snippets import Snippets

_RANGE_SCHEMA = "doc_id long, version long, start int, end int"
_RESULT_SCHEMA = "repeated_spans array<struct<start: int, end: int>>, kept_bytes binary"

_SNIPPET_BYTES_PER_BYTE = 4.5
_BYTES_PER_SORT = 2**18
_HOT_ANCHOR_SLOTS = 2**20
_SAMPLING_INTERVAL = 64


def remove_repeats(
    docs: DataFrame, width: int = 50, shard_bytes: int = 2**24, waves: int = 3
) -> DataFrame:
    """Remove every ``width``-byte window that also occurs in a document with a smaller id.

    Adds ``repeated_spans``, the maximal removed spans as UTF-8 byte offsets with exclusive ends,
    and ``kept_bytes``, the remaining content, which is binary since a span can end mid-character.
    Matches never cross document boundaries and are computed on the original input; a passage that
    only repeats within one document is kept.

    Rows with the same id are not deduplicated against each other; each gets its own text's spans.
    Rows with a null id are excluded from matching and keep all their bytes.

    A task buffers about ``shard_bytes`` of snippets at a time. The texts are scanned in ``waves``
    passes, and only one wave's shuffle is on disk at a time. Neither setting affects the result.
    """
    if min(width, shard_bytes, waves) < 1:
        raise ValueError("width, shard_bytes and waves must be positive")
    spark = docs.sparkSession
    cluster.prepare_session(spark)
    texts = docs.select(_key().alias("key"), _content().alias("content")).select(
        "key.*", "content"
    )
    texts = texts.filter(col("doc_id").isNotNull() & (length("content") >= width))
    total_bytes = texts.agg(F.sum(length("content"))).first()[0] or 0
    num_shards = math.ceil(total_bytes * _SNIPPET_BYTES_PER_BYTE / waves / shard_bytes)
    num_shards = max(num_shards, spark.sparkContext.defaultParallelism)
    hot_slots = spark.sparkContext.broadcast(
        _find_hot_anchor_slots(texts, width, shard_bytes // 4)
    )

    with cluster.scratch_tables(spark) as materialize:
        ranges_per_wave = []
        for wave in range(waves):
            sharded = _shard_snippets(texts, width, wave, waves, num_shards, hot_slots)
            ranges_per_wave.append(
                materialize(
                    _find_repeated_ranges(sharded, width, num_shards, shard_bytes)
                )
            )
        spans = cluster.checkpoint_table(
            _merge_spans_by_document(reduce(DataFrame.union, ranges_per_wave)),
            "repeats",
        )

    spans_col = frames.unique_column_name(docs, "_spans")
    join_key = frames.unique_column_name(docs, "_key")
    joined = docs.withColumn(join_key, _key()).join(
        spans.toDF(join_key, spans_col), join_key, "left"
    )
    result = frames.batch_udf(_remove_spans, _RESULT_SCHEMA)(_content(), spans_col)
    return frames.with_struct_fields(joined, result).drop(join_key, spans_col)


def _content() -> Column:
    return coalesce(col("text"), lit("")).cast("binary")


def _key() -> Column:
    """Like ``frames.row_key``, with a version compact enough to shuffle with every snippet."""
    return struct(frames.doc_id(), crc32(_content()).alias("version"))


def _anchors_to_slots(anchors: np.ndarray) -> np.ndarray:
    return (anchors % np.uint64(_HOT_ANCHOR_SLOTS)).astype(np.int64)


def _find_hot_anchor_slots(texts: DataFrame, width: int, max_bytes: int) -> np.ndarray:
    """Return a fixed-size mask flagging the slots of anchors whose snippets would overload a shard.

    This skew comes from phrases that occur across much of the corpus in varying contexts.
    Hot anchors are estimated from a sample of the documents. The mask only affects partitioning.
    """

    def measure_snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for extracted, anchors in snippets.extract_snippets(batch, width):
                is_candidate = ~extracted.is_later_copy()
                lengths = extracted.heads["length"][is_candidate].astype(np.int64)
                yield pa.record_batch(
                    {"anchor": anchors[is_candidate].view(np.int64), "bytes": lengths}
                )

    sample = texts.filter(pmod(xxhash64("doc_id"), lit(_SAMPLING_INTERVAL)) == 0)
    anchor_sizes = (
        sample.mapInArrow(measure_snippets, "anchor long, bytes long")
        .groupBy("anchor")
        .sum("bytes")
    )
    hot_anchors = anchor_sizes.filter(
        col("sum(bytes)") * _SAMPLING_INTERVAL > max_bytes
    )
    slots = hot_anchors.select(pmod("anchor", lit(_HOT_ANCHOR_SLOTS))).distinct()
    is_hot = np.zeros(_HOT_ANCHOR_SLOTS, bool)
    is_hot[slots.toArrow().column(0).to_numpy()] = True
    return is_hot


def _shard_snippets(
    texts: DataFrame,
    width: int,
    wave: int,
    waves: int,
    num_shards: int,
    hot_slots: Broadcast,
) -> DataFrame:
    """Extract one wave's snippets and pack them by shard.

    To avoid skew, two cases are not partitioned by anchor. Of identical snippets in a batch, only
    the earliest document's are searched; the rest are known duplicates and pass through shards
    with negative ids. Snippets with a hot anchor are split into windows and partitioned by hash.
    """

    def hash_to_shard(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) % np.uint64(num_shards)).astype(np.int64)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_deduplicate_batch, batches):
            for extracted, anchors in snippets.extract_snippets(
                batch, width, wave, waves
            ):
                is_duplicate = extracted.is_later_copy()
                is_hot = hot_slots.value[_anchors_to_slots(anchors)] & ~is_duplicate
                regular_indices = np.flatnonzero(~(is_duplicate | is_hot))
                yield snippets.pack_snippets(
                    extracted.take(regular_indices),
                    hash_to_shard(anchors[regular_indices]),
                )
                windows, hashes = extracted.take(np.flatnonzero(is_hot)).as_windows(
                    width
                )
                yield snippets.pack_snippets(windows, hash_to_shard(hashes))
                duplicates = extracted.take(np.flatnonzero(is_duplicate))
                passthrough_shard = hash_to_shard(
                    arrays.mix_hashes(duplicates.heads["doc_id"][:1].astype(np.uint64))
                )
                yield snippets.pack_snippets(
                    duplicates, np.repeat(-1 - passthrough_shard, len(duplicates))
                )

    # Shard assignment depends on batch contents, so a retried task must see the same batches.
    sorted_texts = texts.sortWithinPartitions("doc_id", "version")
    return sorted_texts.mapInArrow(
        assign_shards, "shard long, heads binary, texts binary"
    )


def _deduplicate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    keys = np.column_stack([batch["doc_id"], batch["version"]])
    return batch.take(np.unique(keys, axis=0, return_index=True)[1])


def _find_repeated_ranges(
    sharded: DataFrame, width: int, num_shards: int, shard_bytes: int
) -> DataFrame:
    """Return the byte ranges of windows that also occur in an earlier document."""

    def process_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        snippet_batches = map(snippets.unpacked, batches)
        if key[0].as_py() < 0:
            yield from (_headers_to_ranges(batch.heads) for batch in snippet_batches)
        else:
            yield from _search_shard(snippet_batches, width, shard_bytes)

    return (
        sharded.repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(process_shard, _RANGE_SCHEMA)
    )


def _search_shard(
    snippet_batches: Iterator[Snippets], width: int, budget_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in snippet_batches:
        buffer.append(batch)
        buffered_bytes += batch.texts.nbytes
        if buffered_bytes > 2 * budget_bytes:
            candidates = yield from _deduplicate_snippets(
                snippets.concat_snippets(buffer)
            )
            buffer = [candidates]
            buffered_bytes = candidates.texts.nbytes
            budget_bytes = max(budget_bytes, buffered_bytes)
    candidates = yield from _deduplicate_snippets(
        _filter_multi_document_buckets(snippets.concat_snippets(buffer))
    )
    candidates = _filter_multi_document_buckets(candidates)
    bucket_offsets = arrays.run_offsets(candidates.heads["anchor"])
    byte_offsets = arrays.lengths_to_offsets(candidates.heads["length"])[bucket_offsets]
    for start, end in pairwise(
        arrays.coarsen_offsets(bucket_offsets, byte_offsets, _BYTES_PER_SORT)
    ):
        yield _find_repeated_windows(candidates.take(np.arange(start, end)), width)


def _deduplicate_snippets(candidates: Snippets) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of duplicate snippets and return the rest, so each is sorted only once."""
    is_duplicate = candidates.is_later_copy()
    yield _headers_to_ranges(candidates.heads[is_duplicate])
    return candidates.take(np.flatnonzero(~is_duplicate))


def _filter_multi_document_buckets(candidates: Snippets) -> Snippets:
    """Sort snippets by anchor and drop buckets that contain only one document."""
    order = np.argsort(candidates.heads["anchor"])
    bucket_offsets = arrays.run_offsets(candidates.heads["anchor"][order])
    doc_run_ids = np.cumsum(arrays.run_starts(candidates.heads["doc_id"][order]))
    is_shared = doc_run_ids[bucket_offsets[1:] - 1] > doc_run_ids[bucket_offsets[:-1]]
    return candidates.take(order[np.repeat(is_shared, np.diff(bucket_offsets))])


def _find_repeated_windows(candidates: Snippets, width: int) -> pa.RecordBatch:
    """Group equal windows with a suffix array; return ranges for all but the earliest document."""
    data, offsets = arrays.byte_view(candidates.texts)
    snippet_ids = arrays.offsets_to_segment_ids(offsets)
    is_window_start = np.arange(len(data)) + width <= offsets[snippet_ids + 1]
    suffix_array = suffix_sort.build_suffix_array(data, width)
    window_starts = suffix_array[is_window_start[suffix_array]]
    group_offsets = suffix_sort.find_equal_prefix_runs(data, window_starts, width)
    doc_ids = candidates.heads["doc_id"][snippet_ids[window_starts]]
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids, group_offsets[:-1]), np.diff(group_offsets)
    )
    repeated_starts = np.sort(window_starts[doc_ids > min_doc_ids])
    run_offsets = arrays.run_offsets(
        repeated_starts - np.arange(len(repeated_starts)), snippet_ids[repeated_starts]
    )
    range_starts = repeated_starts[run_offsets[:-1]]
    headers = candidates.heads[snippet_ids[range_starts]]
    headers["start"] = (
        headers["start"] + range_starts - offsets[snippet_ids[range_starts]]
    )
    headers["length"] = np.diff(run_offsets) + width - 1
    return _headers_to_ranges(headers)


def _headers_to_ranges(headers: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": headers["doc_id"].astype(np.int64),
            "version": headers["version"].astype(np.int64),
            "start": headers["start"].astype(np.int32),
            "end": (headers["start"] + headers["length"]).astype(np.int32),
        }
    )


def _merge_spans_by_document(ranges: DataFrame) -> DataFrame:
    """Merge each document's ranges into maximal spans. A document has fewer ranges than bytes."""
    packed_range = shiftleft(col("start").cast("long"), 32) + col("end")
    ranges_by_doc = ranges.groupBy("doc_id", "version").agg(
        collect_set(packed_range).alias("ranges")
    )
    merge_udf = frames.batch_udf(_merged, "array<struct<start: int, end: int>>")
    return ranges_by_doc.select(
        struct("doc_id", "version").alias("key"), merge_udf("ranges").alias("spans")
    )


def _merged(ranges: pa.ListArray) -> pa.Array:
    row_ids = ranges.value_parent_indices().to_numpy().astype(np.int64)
    packed_ranges = ranges.flatten().to_numpy()
    starts = np.sort(row_ids << 32 | packed_ranges >> 32)
    ends = np.sort(row_ids << 32 | packed_ranges & 0xFFFFFFFF)
    is_gap = starts[1:] > ends[:-1]
    starts = np.append(starts[:1], starts[1:][is_gap])
    ends = np.append(ends[:-1][is_gap], ends[-1:])
    spans = arrays.to_struct_array(
        start=starts.astype(np.int32), end=ends.astype(np.int32)
    )
    return arrays.group_by_row(spans, starts >> 32, len(ranges))


def _remove_spans(contents: pa.Array, spans: pa.ListArray) -> pa.Array:
    data, offsets = arrays.byte_view(contents)
    span_offsets = arrays.lengths_to_offsets(
        spans.value_lengths().fill_null(0).to_numpy()
    )
    flat_spans = spans.flatten()
    starts, ends = (
        field.to_numpy() + offsets[arrays.offsets_to_segment_ids(span_offsets)]
        for field in flat_spans.flatten()
    )
    coverage_deltas = np.zeros(len(data) + 1, np.int8)
    coverage_deltas[starts] += 1
    coverage_deltas[ends] -= 1
    kept_data = data[np.cumsum(coverage_deltas[:-1], dtype=np.int8) == 0]
    kept_bytes = arrays.to_binary_array(
        kept_data, offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets]
    )
    return arrays.to_struct_array(
        repeated_spans=arrays.to_list_array(flat_spans, span_offsets),
        kept_bytes=kept_bytes.cast(pa.binary()),
    )
