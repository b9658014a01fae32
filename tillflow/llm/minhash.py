"""Near-duplicate document detection with bottom-k MinHash.

1. Hash each document's shingles with a single hash function and keep the k smallest as its sketch.
   Documents with identical shingle sets collapse into one node, so exact duplicates add no work.
2. Build an inverted index on the sketch hashes to find overlapping nodes. Posting lists with the
   same minimum node id form a candidate *pool*.
3. Compare each pool in tiles of bounded size. Estimate a pair's similarity from the sketch of its
   union, then verify the pairs that may meet the threshold on their full shingle sets.
4. Emit only enough edges per tile to connect its components, never all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillflow.llm import arrays, cluster, frames, shingles
from tillflow.llm.cluster import Materializer
from tillflow.llm.components import connected_components, with_component

_CANDIDATE_SCHEMA = (
    "pool long, block long, other_block long, node long, slot int, partners binary"
)
_EDGE_SCHEMA = "node long, other long"


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity and tiling parameters for near-duplicate detection.

    Two documents match if the Jaccard similarity of their sets of ``shingle_words``-word shingles
    is at least ``threshold``. With sketches of ``sketch_size`` hashes, the false negative
    probability is at most ``miss_chance`` at the threshold and far lower for more similar pairs.
    A tile compares two blocks of about ``block_size`` nodes and ``block_shingles`` shingles;
    neither setting affects the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_chance: float = 1e-7
    block_size: int = 256
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )
        if self.agreement < 1:
            raise ValueError(
                "sketch_size is too small for this threshold and miss_chance"
            )

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), for exact comparisons at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @cached_property
    def agreement(self) -> int:
        """The minimum number of shared hashes in a full union sketch for a pair to be verified."""
        return shingles.min_shared_hashes(
            self.sketch_size, self.threshold, self.miss_chance
        )

    def reached(self, overlap: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Return whether ``overlap / total`` is at least the threshold."""
        return overlap * self.ratio[1] >= total * self.ratio[0]


def near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the minimum id in the connected component and identifies the document to
    keep. A text without words has no shingles and matches nothing. Each row is classified by its
    own text, even if ids are duplicated. Rows with a null id are compared too, but are kept only if
    every id in their component is null.
    """
    return _classify_documents(docs, settings).drop("key")


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``near_duplicates`` keeps, deduplicating repeated rows."""
    key_counts = (
        _classify_documents(docs, settings).filter("kept").groupBy("key").count()
    )
    key_counts = cluster.checkpoint_table(key_counts, "kept")
    key_col = frames.unique_column_name(docs, "_key")

    def filter_by_keys(keys: DataFrame) -> DataFrame:
        join_keys = keys.select(col("key").alias(key_col)).hint("shuffle_hash")
        return docs.withColumn(key_col, frames.row_key()).join(
            join_keys, key_col, "left_semi"
        )

    # dropDuplicates sorts rows with their full text, so apply it only to duplicated keys.
    result = filter_by_keys(key_counts.filter(col("count") == 1))
    duplicate_keys = key_counts.filter(col("count") > 1)
    if not duplicate_keys.isEmpty():
        result = result.unionByName(
            filter_by_keys(duplicate_keys).dropDuplicates([key_col])
        )
    return result.drop(key_col)


def _classify_documents(docs: DataFrame, settings: MinHashConfig) -> DataFrame:
    spark = docs.sparkSession
    cluster.prepare_session(spark)
    texts = docs.select(frames.row_key().alias("key"), frames.text().alias("text"))
    sketch_udf = frames.batch_udf(
        partial(_compute_sketches, settings),
        "n_shingles long, digest binary, sketch array<long>",
    )
    with cluster.scratch_tables(spark) as keep:
        sketches = keep(
            frames.with_struct_fields(texts, sketch_udf("text")).drop("text")
        )
        nodes = keep(
            sketches.filter(col("n_shingles") > 0)
            .groupBy("digest", "n_shingles")
            .agg(
                F.min("key").alias("key"),
                F.min("key.doc_id").alias("first_id"),
                first("sketch").alias("sketch"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        labels = _find_components(
            texts,
            nodes,
            keep(_build_candidate_pools(nodes, settings, keep)),
            settings,
            keep,
        )
        components = with_component(nodes.select("node", "digest", "first_id"), labels)
        components = frames.with_group_aggregates(
            components, "component", keep, leader=F.min("first_id")
        )
        component_id = coalesce("leader", "key.doc_id")
        result = sketches.join(
            components.select("digest", "leader"), "digest", "left"
        ).select(
            "key.doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("key.doc_id")).alias("kept"),
            "key",
        )
        return cluster.checkpoint_table(result, "near-duplicates")


def _compute_sketches(settings: MinHashConfig, texts: pa.Array) -> pa.Array:
    hashes, offsets = shingles.build_shingle_sets(texts, settings.shingle_words)
    digests = [
        xxhash.xxh3_128_digest(hashes[start:end]) for start, end in pairwise(offsets)
    ]
    sketch_sizes = np.minimum(np.diff(offsets), settings.sketch_size)
    min_hashes = hashes[arrays.concat_ranges(offsets[:-1], sketch_sizes)].view(np.int64)
    return arrays.to_struct_array(
        n_shingles=np.diff(offsets),
        digest=pa.array(digests, pa.binary()),
        sketch=arrays.to_list_array(
            min_hashes, arrays.lengths_to_offsets(sketch_sizes)
        ),
    )


def _build_candidate_pools(
    nodes: DataFrame, settings: MinHashConfig, keep: Materializer
) -> DataFrame:
    """Group nodes into pools so that any pair with enough sketch overlap shares a pool.

    Uses prefix filtering: two sketches with ``min_overlap`` common hashes still share one after
    each drops its ``min_overlap - 1`` most frequent. Boilerplate, which has the longest posting
    lists, is therefore rarely indexed.
    """
    numerator, denominator = settings.ratio
    min_set_overlap = expr(
        f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}"
    )
    min_overlap = (
        least(min_set_overlap, lit(settings.agreement)).cast("int").alias("needed")
    )
    postings = nodes.select("node", min_overlap, explode("sketch").alias("value"))
    hash_counts = keep(postings.groupBy("value").count().filter(col("count") > 1))
    rarest_first = sort_array(collect_list(struct("count", "value"))).alias("entries")
    by_node = (
        postings.join(hash_counts, "value").groupBy("node", "needed").agg(rarest_first)
    )
    prefix_length = greatest(F.size("entries") - col("needed") + 1, lit(0))
    prefix = F.slice("entries.value", 1, prefix_length)
    index = keep(by_node.select("node", explode(prefix).alias("value")))
    index = frames.with_group_aggregates(
        index, "value", keep, pool=F.min("node"), length=count("*")
    )
    return index.filter(col("length") > 1).select("pool", "node").distinct()


def _find_components(
    texts: DataFrame,
    nodes: DataFrame,
    pools: DataFrame,
    settings: MinHashConfig,
    keep: Materializer,
) -> DataFrame:
    """Label connected components in two passes over the candidate pools.

    The first pass compares within blocks, which fully resolves small pools and connects most of a
    large duplicate cluster in linear time. The second compares the remaining nodes that could still
    have a match against their whole pool.
    """
    pooled_nodes = keep(
        nodes.join(pools, "node", "left_semi").drop("digest", "first_id")
    )
    shingle_udf = frames.batch_udf(
        partial(_compute_shingle_sets, settings), "array<long>"
    )
    pooled_texts = texts.join(
        cluster.broadcast_if_small(pooled_nodes.select("key", "node")), "key"
    )
    shingle_sets = keep(
        pooled_texts.dropDuplicates(["node"]).select(
            "node", shingle_udf("text").alias("hashes")
        )
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        sketches = tiles.join(pooled_nodes.select("node", "sketch"), "node")
        generate = partial(_generate_candidates, settings)
        verify = partial(_verify_candidates, settings)
        candidates = frames.map_groups(
            sketches, frames.TILE_KEY_COLUMNS, generate, _CANDIDATE_SCHEMA
        )
        return frames.map_groups(
            candidates.join(shingle_sets, "node"),
            frames.TILE_KEY_COLUMNS,
            verify,
            _EDGE_SCHEMA,
        )

    members = pools.join(pooled_nodes.select("node", "n_shingles"), "node")
    members = keep(
        frames.with_group_aggregates(
            members, "pool", keep, blocks=_count_blocks(settings)
        )
    )
    labels = connected_components(find_edges(_build_intra_block_tiles(members)), keep)
    large_pools = keep(
        with_component(members.filter(col("blocks") > 1).drop("blocks"), labels)
    )
    if large_pools.isEmpty():
        return labels
    matchable = keep(
        _prune_unmatchable_members(large_pools, shingle_sets, settings, keep)
    )
    extra_edges = find_edges(_stray_tiles(matchable, settings, keep))
    return connected_components(labels.toDF("node", "other").union(extra_edges), keep)


def _count_blocks(settings: MinHashConfig, among: Column | None = None) -> Column:
    """Return an aggregate for the number of blocks in a pool, optionally filtered by ``among``."""
    sizes = col("n_shingles") if among is None else when(among, col("n_shingles"))
    load = greatest(
        count(sizes) / settings.block_size, F.sum(sizes) / settings.block_shingles
    )
    return ceil(load)


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block. Large pools are hashed with two salts so that blocks overlap."""
    salts = explode(sequence(lit(0), (col("blocks") > 1).cast("int")))
    block = pmod(xxhash64("pool", "node", "deal"), "blocks") + col("deal") * col(
        "blocks"
    )
    return members.withColumn("deal", salts).select(
        "pool",
        block.alias("block"),
        block.alias("other_block"),
        "node",
        "n_shingles",
        col("node").alias("component"),
    )


def _prune_unmatchable_members(
    members: DataFrame,
    shingle_sets: DataFrame,
    settings: MinHashConfig,
    keep: Materializer,
) -> DataFrame:
    """Drop the ``members`` that have too many unique shingles to match any other node.

    This prunes templated pages and copies with slightly too many edits in linear time. Sets of
    sizes n and m need ``t / (1 + t) * (n + m)`` common shingles at threshold t. The number of
    non-unique shingles in a node therefore bounds the size of its matches, and the smaller node of
    every matching pair must be able to match a set of its own size.
    """
    postings = shingle_sets.join(members, "node", "left_semi").select(
        "node", explode("hashes").alias("hash")
    )
    hash_counts = postings.groupBy("hash").agg(
        F.min("node").alias("node"), count("*").alias("holders")
    )
    unique_counts = (
        hash_counts.filter(col("holders") == 1)
        .groupBy("node")
        .agg(count("*").alias("own"))
    )
    numerator, denominator = settings.ratio
    size = col("n_shingles")

    def can_match(other_size: Column) -> Column:
        return (size - zeroifnull("own")) * (numerator + denominator) >= (
            size + other_size
        ) * numerator

    members = keep(members.join(unique_counts, "node", "left"))
    members = frames.with_group_aggregates(
        members, "pool", keep, smallest=F.min(when(can_match(size), size))
    )
    return members.filter(can_match(col("smallest"))).drop("own", "smallest")


def _stray_tiles(
    members: DataFrame, settings: MinHashConfig, keep: Materializer
) -> DataFrame:
    """Build tiles pairing each node outside a pool's largest component with the rest of the pool."""
    sizes = members.groupBy("pool", "component").count()
    largest = sizes.groupBy("pool").agg(
        F.max(struct("count", "component")).alias("largest")
    )
    is_outlier = col("component") != col("largest.component")
    members = members.join(keep(largest), "pool")
    tiles = frames.tile_outlier_pairs(
        keep(members), is_outlier, partial(_count_blocks, settings), keep
    )
    return tiles.select(*frames.TILE_KEY_COLUMNS, "node", "n_shingles", "component")


def _compute_shingle_sets(settings: MinHashConfig, texts: pa.Array) -> pa.Array:
    hashes, offsets = shingles.build_shingle_sets(texts, settings.shingle_words)
    return arrays.to_list_array(hashes.view(np.int64), offsets)


def _unpack_hash_sets(hash_sets: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    hash_sets = arrays.to_contiguous_array(hash_sets)
    lengths = hash_sets.value_lengths().to_numpy()
    return hash_sets.flatten().to_numpy().view(np.uint64), arrays.lengths_to_offsets(
        lengths
    )


def _generate_candidates(
    settings: MinHashConfig, rows: pa.Table, tiles: Sequence[slice]
) -> Iterator[pa.RecordBatch]:
    """Yield the nodes in each tile's candidate pairs, each with a bitmap of its candidates."""
    values, offsets = _unpack_hash_sets(rows["sketch"])
    sizes = rows["n_shingles"].to_numpy()
    components = rows["component"].to_numpy()
    row_indices, slots, bitmaps = [], [], []
    for tile in tiles:
        tile_offsets = offsets[tile.start : tile.stop + 1]
        is_candidate = _compute_candidate_mask(
            settings, values, tile_offsets, sizes[tile], components[tile]
        )
        local_indices = np.flatnonzero(
            is_candidate.any(axis=0) | is_candidate.any(axis=1)
        )
        row_indices.extend(local_indices + tile.start)
        slots.extend(range(len(local_indices)))
        bitmaps.extend(
            map(
                bytes,
                np.packbits(is_candidate[np.ix_(local_indices, local_indices)], axis=1),
            )
        )
    candidates = rows.select([*frames.TILE_KEY_COLUMNS, "node"]).take(
        pa.array(row_indices, pa.int64())
    )
    candidates = candidates.append_column("slot", pa.array(slots, pa.int32()))
    yield from candidates.append_column(
        "partners", pa.array(bitmaps, pa.binary())
    ).to_batches()


def _compute_candidate_mask(
    settings: MinHashConfig,
    values: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
    groups: np.ndarray,
) -> np.ndarray:
    """Return an upper-triangular mask of pairs across ``groups`` that pass the sketch filter."""
    overlap = shingles.count_pairwise_overlaps(values, offsets)
    is_eligible = np.triu(groups[:, None] != groups, 1)
    is_eligible &= settings.reached(
        np.minimum.outer(sizes, sizes), np.maximum.outer(sizes, sizes)
    )
    union_size = np.add.outer(sizes, sizes) - overlap
    is_candidate = (
        is_eligible
        & (union_size <= settings.sketch_size)
        & settings.reached(overlap, union_size)
    )
    left, right = np.nonzero(
        is_eligible
        & (union_size > settings.sketch_size)
        & (overlap >= settings.agreement)
    )
    shared_counts = shingles.count_shared_hashes(
        values, offsets, left, right, settings.sketch_size
    )
    is_candidate[left, right] = shared_counts >= settings.agreement
    return is_candidate


def _verify_candidates(
    settings: MinHashConfig, rows: pa.Table, tiles: Sequence[slice]
) -> Iterator[pa.RecordBatch]:
    """Verify candidates on full shingle sets and emit an edge from each node to its component root."""
    slot_order = np.concatenate(
        [tile.start + np.argsort(rows["slot"][tile]) for tile in tiles]
    )
    rows = rows.take(slot_order)
    hashes, offsets = _unpack_hash_sets(rows["hashes"])
    bitmaps, bitmap_offsets = arrays.byte_view(rows["partners"])
    nodes = rows["node"].to_numpy()
    roots = np.arange(len(nodes))
    for tile in tiles:
        tile_offsets = offsets[tile.start : tile.stop + 1]
        sizes = np.diff(tile_offsets)
        packed = bitmaps[
            bitmap_offsets[tile.start] : bitmap_offsets[tile.stop]
        ].reshape(len(sizes), -1)
        left, right = np.nonzero(np.unpackbits(packed, axis=1))
        overlap = shingles.count_pairwise_overlaps(hashes, tile_offsets)[left, right]
        is_match = settings.reached(overlap, sizes[left] + sizes[right] - overlap)
        roots[tile] = tile.start + arrays.label_components(
            len(sizes), left[is_match], right[is_match]
        )
    yield pa.record_batch({"node": nodes, "other": nodes[roots]})
