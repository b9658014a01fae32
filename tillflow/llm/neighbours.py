"""Per-task comparison and merge operations on NN-descent neighbour lists."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillflow.llm import arrays, vectors

NEIGHBOUR_LIST_SCHEMA = (
    "node long, links int, neighbours array<struct<other: long, cosine: double, copies: long>>, "
    "roots array<long>"
)

_NUM_HYPERPLANES = 63


@dataclass(frozen=True)
class NNDescentConfig:
    """Similarity threshold and search parameters for NN-descent.

    Two vectors match if their cosine similarity is at least ``threshold``. A neighbour list starts
    with capacity ``neighbours`` and doubles whenever it fills with matches, up to
    ``max_neighbours``. Each round also builds ``trees`` new random-projection trees and compares
    within their leaves of ``leaf_size`` vectors. The search stops after ``max_rounds``, or earlier
    once a round adds few matches and a brute-force audit of at most ``audit_size`` vectors reaches
    ``target_recall``. Both early stopping conditions must also hold for vectors with few matches.
    """

    threshold: float = 0.98
    neighbours: int = 8
    max_neighbours: int = 64
    trees: int = 4
    leaf_size: int = 512
    audit_size: int = 2_000
    target_recall: float = 0.98
    max_rounds: int = 20

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or not 1 <= self.neighbours <= self.max_neighbours
        ):
            raise ValueError(
                "threshold must be in (0, 1], and neighbours from 1 to max_neighbours"
            )
        if min(self.trees, self.leaf_size, self.audit_size, self.max_rounds) < 1:
            raise ValueError(
                "trees, leaf_size, audit_size and max_rounds must be positive"
            )

    def places(self, match_counts: np.ndarray) -> np.ndarray:
        """Return the neighbour list capacity for each match count."""
        doublings = np.ceil(np.log2((match_counts + 1) / self.neighbours)).clip(0)
        return np.minimum(self.neighbours * 2**doublings, self.max_neighbours).astype(
            int
        )


def unit_vectors(raw: pa.ListArray) -> pa.Array:
    """L2-normalise vectors without overflow or underflow. Zero vectors are left unchanged."""
    row_indices = raw.value_parent_indices().to_numpy()
    values = raw.flatten().to_numpy()
    max_abs = np.full(len(raw), np.finfo(float).smallest_subnormal)
    np.maximum.at(max_abs, row_indices, np.abs(values))
    values = values / max_abs[row_indices]
    norms = np.sqrt(np.bincount(row_indices, values**2, len(raw))).clip(1)
    return arrays.group_by_row(values / norms[row_indices], row_indices, len(raw))


def tree_paths(trees: int, seed: int, units: pa.Array) -> pa.Array:
    """Encode each vector's path in each tree as an integer with one bit per random hyperplane."""
    points = vectors.to_padded_matrix(units)
    planes = np.random.default_rng(seed).standard_normal(
        (points.shape[1], trees * _NUM_HYPERPLANES)
    )
    paths = (points @ planes > 0).reshape(-1, _NUM_HYPERPLANES) @ (
        1 << np.arange(_NUM_HYPERPLANES)
    )
    return arrays.to_list_array(paths, np.arange(len(units) + 1) * trees)


def compare_leaves(
    settings: NNDescentConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare within leaves of ``leaf_size`` rows. Input must be sorted by space, tree and path."""
    for batch in filter(len, batches):
        tree_offsets = arrays.run_offsets(
            batch["space"].to_numpy(), batch["tree"].to_numpy()
        )
        leaves = [
            slice(start, min(start + settings.leaf_size, tree_end))
            for tree_start, tree_end in pairwise(tree_offsets)
            for start in range(tree_start, tree_end, settings.leaf_size)
        ]
        yield from compare(settings, pa.Table.from_batches([batch]), leaves)


def compare(
    settings: NNDescentConfig, rows: pa.Table, groups: Sequence[slice]
) -> Iterator[pa.RecordBatch]:
    """Yield each vector's nearest neighbours within its ``groups`` as candidates.

    A full neighbour list cannot hold every match, so each vector also records a *root* per group:
    the representative of its connected component in that group. This preserves connectivity when
    a list is truncated.
    """
    points = vectors.to_padded_matrix(rows["unit"])
    nodes = rows["node"].to_numpy()
    roots = np.arange(len(nodes))
    left = [roots[:0]]
    right = [roots[:0]]
    cosines = [np.zeros(0)]
    for group in (group for group in groups if group.stop - group.start > 1):
        similarity = points[group] @ points[group].T
        np.fill_diagonal(similarity, -np.inf)
        is_match = similarity >= settings.threshold
        k = settings.neighbours
        if is_match.any():
            roots[group] = group.start + arrays.label_components(
                len(similarity), *np.nonzero(is_match)
            )
            k = settings.places(is_match.sum(axis=1).max())
        k = min(k, len(similarity) - 1)
        neighbour_indices = np.argpartition(similarity, -k)[:, -k:].ravel()
        row_indices = np.arange(len(similarity)).repeat(k)
        left.append(row_indices + group.start)
        right.append(neighbour_indices + group.start)
        cosines.append(similarity[row_indices, neighbour_indices])
    left = np.concatenate(left)
    right = np.concatenate(right)
    copies = rows["copies"].to_numpy()[right]
    candidates = arrays.to_struct_array(
        other=nodes[right], cosine=np.concatenate(cosines), copies=copies
    )
    yield _build_neighbour_lists(
        settings, np.unique(nodes), nodes[left], candidates, nodes, nodes[roots]
    )


def merge(
    settings: NNDescentConfig, rows: pa.Table, groups: Sequence[slice]
) -> Iterator[pa.RecordBatch]:
    """Merge each node's neighbour lists into a single ``NEIGHBOUR_LIST_SCHEMA`` row."""
    nodes = rows["node"].to_numpy()
    candidates = arrays.to_contiguous_array(rows["neighbours"])
    roots = arrays.to_contiguous_array(rows["roots"])
    yield _build_neighbour_lists(
        settings,
        nodes[[group.start for group in groups]],
        nodes[candidates.value_parent_indices().to_numpy()],
        candidates.flatten(),
        nodes[roots.value_parent_indices().to_numpy()],
        roots.flatten().to_numpy(),
    )


def count_in_tiles(
    threshold: float, rows: pa.Table, tiles: Sequence[slice]
) -> Iterator[pa.RecordBatch]:
    """Count each node's matching vectors in the opposite block of each tile."""
    points = vectors.to_padded_matrix(rows["unit"])
    copies = rows["copies"].to_numpy()
    own_block = rows["own_block"].to_numpy()
    block_masks = (
        own_block == rows["block"].to_numpy(),
        own_block == rows["other_block"].to_numpy(),
    )
    match_counts = np.zeros(len(rows), np.int64)
    for tile in tiles:
        left, right = (tile.start + np.flatnonzero(mask[tile]) for mask in block_masks)
        is_match = (points[left] @ points[right].T >= threshold) & (
            left[:, None] != right
        )
        match_counts[right] = copies[left] @ is_match
        match_counts[left] = is_match @ copies[right]
    pools = rows["pool"].to_numpy()
    nodes = rows["node"].to_numpy()
    yield pa.record_batch({"pool": pools, "node": nodes, "linked": match_counts})


def within_reach(rows: pa.Table, tiles: Sequence[slice]) -> Iterator[pa.RecordBatch]:
    """Yield (pool, node) pairs where the node's cosine to the pool centre is at least ``reach``.

    A node with a ``home`` pool is paired only with higher pool ids, so no pair is compared twice.
    """
    points = vectors.to_padded_matrix(rows["unit"])
    nodes = rows["node"].to_numpy()
    min_cosines = rows["reach"].to_numpy()
    is_centre = rows["reach"].is_valid().to_numpy()
    pool_ids = rows["home"].fill_null(0).to_numpy()
    has_pool = rows["home"].is_valid().to_numpy()
    for tile in tiles:
        masks = is_centre[tile], ~is_centre[tile]
        centres, candidates = (tile.start + np.flatnonzero(mask) for mask in masks)
        is_near = points[centres] @ points[candidates].T >= min_cosines[centres, None]
        is_near &= ~has_pool[candidates] | (
            pool_ids[candidates] < pool_ids[centres, None]
        )
        left, right = np.nonzero(is_near)
        yield pa.record_batch(
            {"pool": pool_ids[centres[left]], "node": nodes[candidates[right]]}
        )


def count_for_audit(
    threshold: float, audited: pa.Table, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Count the nodes and vectors in ``batch`` that match each ``audited`` node."""
    queries = vectors.to_padded_matrix(audited["unit"])
    points = vectors.to_padded_matrix(batch["unit"])
    dim = min(queries.shape[1], points.shape[1])
    spaces = audited["space"].to_numpy()
    nodes = audited["node"].to_numpy()
    node_counts, vector_counts = np.zeros((2, len(audited)), np.int64)
    for start in range(0, len(batch), 2**10):
        chunk = slice(start, start + 2**10)
        is_match = queries[:, :dim] @ points[chunk, :dim].T >= threshold
        is_match &= spaces[:, None] == batch["space"].to_numpy()[chunk]
        is_match &= nodes[:, None] != batch["node"].to_numpy()[chunk]
        node_counts += is_match.sum(axis=1)
        vector_counts += is_match @ batch["copies"].to_numpy()[chunk]
    result = pa.record_batch(
        {"node": nodes, "true_links": node_counts, "true_linked": vector_counts}
    )
    return result.filter(pa.array(node_counts > 0))


def _build_neighbour_lists(
    settings: NNDescentConfig,
    nodes: np.ndarray,
    candidate_sources: np.ndarray,
    candidates: pa.StructArray,
    root_sources: np.ndarray,
    roots: np.ndarray,
) -> pa.RecordBatch:
    """Build neighbour lists for the sorted ``nodes`` from their top distinct candidates and roots."""
    targets = candidates.field("other").to_numpy()
    cosines = candidates.field("cosine").to_numpy()
    order = _distinct_pair_indices(candidate_sources, targets)
    order = order[np.lexsort([-cosines[order], candidate_sources[order]])]
    rows = nodes.searchsorted(candidate_sources[order])
    match_counts = np.bincount(
        rows[cosines[order] >= settings.threshold], minlength=len(nodes)
    )
    is_top_k = (
        np.arange(len(rows)) - rows.searchsorted(rows)
        < settings.places(match_counts)[rows]
    )
    root_indices = _distinct_pair_indices(root_sources, roots)
    root_indices = root_indices[root_sources[root_indices] != roots[root_indices]]
    return pa.record_batch(
        {
            "node": nodes,
            "links": np.minimum(match_counts, settings.max_neighbours).astype(np.int32),
            "neighbours": arrays.group_by_row(
                candidates.take(order[is_top_k]), rows[is_top_k], len(nodes)
            ),
            "roots": arrays.group_by_row(
                roots[root_indices],
                nodes.searchsorted(root_sources[root_indices]),
                len(nodes),
            ),
        }
    )


def _distinct_pair_indices(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return one index per distinct (left, right) pair, sorted by pair."""
    order = np.lexsort([right, left])
    return order[arrays.run_starts(left[order], right[order])]
