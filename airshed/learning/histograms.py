"""Task-level routines for tree models: feature binning, tree traversal, and label aggregation by node and bin.

A *block* is a tuple of bin pairs (pairs, rows), row hashes and labels (labels, rows). A *pair* packs the bins of two
features into one integer, so that one addition counts a row for both. Each histogram cell is a complex number, so that
one addition updates both the label sum (real part) and the row count (imaginary part).
"""

import gc
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32
# A tree is an array of nodes, root first. A row goes to ``left`` if its bin for feature index ``place`` is at most
# ``cut``, otherwise to ``left + 1``. A leaf has ``cut == LEAF`` and points to itself.
NODE_DTYPE = np.dtype(
    [("value", "f8"), ("left", "i4"), ("place", "i2"), ("cut", "i1"), ("depth", "i1")]
)
LEAF = BINS
# Process nodes in batches of this size so that their histograms fit in the CPU cache.
_NODE_BATCH_SIZE = 64
# Near the root, a boolean mask over all rows is cheaper than gathering each node's rows by index.
_MASKED_LEVELS = 4
# For trees with up to this many nodes, masking is cheaper at every level unless row indices are needed.
_SMALL_TREE_NODES = 511
_OBJECT_COUNT_THRESHOLD = 20_000
_RETAINED_BYTES = 31 * 2**20

Block = tuple[np.ndarray, np.ndarray, np.ndarray]
# The partial tree, the requested nodes, the label index, and the two parameters that rehash rows for sampling.
HistogramRequest = tuple[np.ndarray, np.ndarray, int, np.ndarray]


def as_matrix(values: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix of shape (rows, width)."""
    return values.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def as_arrays(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array; the inverse of ``as_matrix``."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the interior edges of roughly equal-frequency bins, placed midway between distinct values."""
    distinct, counts = np.unique(values[np.isfinite(values)], return_counts=True)
    edges, rows_per_bin = [], counts.sum() / BINS
    for midpoint, cum_count, next_count in zip(
        (distinct[:-1] + distinct[1:]) / 2, counts.cumsum(), counts[1:]
    ):
        if len(distinct) <= BINS or cum_count + next_count / 2 > rows_per_bin * (
            len(edges) + 1
        ):
            edges.append(midpoint)
    return np.array([*edges, *[np.inf] * BINS][: BINS - 1])


def to_bins(values: pa.Array, edges: np.ndarray) -> np.ndarray:
    """Convert a column of feature arrays to bin indices."""
    columns = as_matrix(values, len(edges)).T
    return np.stack(
        [
            col_edges.searchsorted(col).astype(np.int8)
            for col_edges, col in zip(edges, columns)
        ],
        axis=1,
    )


def pack_bin_pairs(bins: np.ndarray) -> np.ndarray:
    """Pack bins of shape (rows, features) into shape (pairs, rows). An unpaired last feature is padded with bin 0."""
    pairs = bins[:, ::2].T.astype(np.uint16, order="C") * BINS
    pairs[: bins.shape[1] // 2] += bins[:, 1::2].T.view(np.uint8)
    return pairs


def quantize(values: np.ndarray, step: float) -> np.ndarray:
    """Round to multiples of ``step``, a power of two, so that sums are exact and order-independent."""
    return np.rint(values / step) * step


def find_leaves(
    tree: np.ndarray, bins: np.ndarray, row_indices: np.ndarray | None = None
) -> np.ndarray:
    """Return the leaf index for each row, optionally restricted to ``row_indices``."""
    feature = tree["place"].astype(np.intp)
    split_bin = tree["cut"].copy()
    left = tree["left"].astype(np.intp)
    row_offsets = (
        np.arange(len(bins)) if row_indices is None else row_indices
    ) * bins.shape[1]
    node = np.zeros(len(row_offsets), np.intp)
    for _ in range(tree["depth"].max()):
        node = left.take(node) + (
            bins.take(row_offsets + feature.take(node)) > split_bin.take(node)
        )
    return node


def output(trees: Iterable[np.ndarray], bins: np.ndarray) -> np.ndarray:
    """Return each row's prediction, the sum of its leaf values across all trees."""
    return sum(tree["value"].take(find_leaves(tree, bins)) for tree in trees)


def without_outputs(rounds: Sequence[Sequence[np.ndarray]], block: Block) -> Block:
    """Return the block with its labels replaced by the residuals after ``rounds``, each with one tree per label."""
    pairs, row_hashes, labels = block
    residuals = labels.copy()
    for trees in rounds:
        for label_residuals, tree in zip(residuals, trees):
            leaves = np.flatnonzero(tree["cut"] == LEAF)
            label_residuals -= tree["value"][leaves].take(
                _assign_slots(tree, leaves, pairs) - 1
            )
    return pairs, row_hashes, residuals


def count_nodes(
    questions: Sequence[HistogramRequest],
    steps: np.ndarray,
    width: int,
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    """Yield one partition's histograms for all requested nodes, with shape (nodes, features, bins)."""
    # Workers run GC after every task, and scanning all imported modules takes as long as the task itself.
    if len(gc.get_objects()) > _OBJECT_COUNT_THRESHOLD:
        gc.collect()
        gc.freeze()
    # Freeing a large array makes the allocator retain that much memory instead of remapping it for every task.
    np.empty(_RETAINED_BYTES, np.uint8)
    histograms = np.zeros(
        (sum(len(request[1]) for request in questions), width, BINS), complex
    )
    for block in blocks:
        offset = 0
        for block_histograms in _build_block_histograms(questions, steps, block):
            histograms[offset : offset + len(block_histograms)] += block_histograms[
                :, :width
            ]
            offset += len(block_histograms)
    yield histograms


def deal_rows(
    questions: Sequence[HistogramRequest], steps: np.ndarray, width: int, block: Block
) -> Iterator[tuple]:
    """Yield a block's bins, labels and sample weights for each requested node, keyed by (request index, node)."""
    pairs, row_hashes, labels = block
    bins = np.empty((len(row_hashes), width), np.int8)
    bins[:, ::2], bins[:, 1::2] = pairs.T // BINS, pairs[: width // 2].T & (BINS - 1)
    for request_idx, (tree, nodes, label_idx, hash_params) in enumerate(questions):
        weights = _sample_weights(row_hashes, hash_params, steps)
        for node, rows in zip(
            nodes.tolist(), _rows_per_leaf(tree, nodes, pairs, weights > 0)
        ):
            if len(rows):
                yield (request_idx, node), (
                    bins.take(rows, axis=0),
                    labels[label_idx].take(rows),
                    weights.take(rows),
                )


def grow_subtree(
    chunks: Iterable[tuple], max_depth: int, n_candidates: int, seed: Sequence[int]
) -> np.ndarray:
    """Train a subtree of up to ``max_depth`` levels from all the chunks that ``deal_rows`` emitted for one node."""
    bins, labels, weights = map(np.concatenate, zip(*chunks))
    row_stats = (labels + 1j) * weights
    rng = np.random.default_rng(seed)
    width = bins.shape[1]
    tree = make_single_leaf_tree()
    nodes = np.zeros(1, np.intp)
    sizes = np.array([len(bins)])
    for remaining_depth in reversed(range(max_depth)):
        candidates = sample_candidate_features(rng, len(nodes), width, n_candidates)
        splits = []
        ends = sizes.cumsum()
        for start in range(0, len(nodes), _NODE_BATCH_SIZE):
            batch = slice(start, start + _NODE_BATCH_SIZE)
            rows = slice(ends[start] - sizes[start], ends[batch][-1])
            splits.append(
                find_best_splits(
                    _build_candidate_histograms(
                        bins[rows], row_stats[rows], sizes[batch], candidates[batch]
                    ),
                    candidates[batch],
                )
            )
        tree, is_split = apply_splits(tree, nodes, *map(np.concatenate, zip(*splits)))
        if not (remaining_depth and is_split.any()):
            break
        # Keep rows sorted by node. Rows in nodes that were not split sort last and are dropped.
        n_children = 2 * is_split.sum()
        slots = np.where(is_split, 2 * (is_split.cumsum() - 1), n_children).astype(
            np.min_scalar_type(n_children)
        )
        feature_bins = bins.take(
            np.arange(0, bins.size, width) + tree["place"][nodes].repeat(sizes)
        )
        slots = slots.repeat(sizes) + (feature_bins > tree["cut"][nodes].repeat(sizes))
        nodes = np.arange(len(tree) - n_children, len(tree))
        sizes = np.bincount(slots)[:n_children]
        order = slots.argsort(kind="stable")[: sizes.sum()]
        bins = bins.take(order, axis=0)
        row_stats = row_stats.take(order)
    return tree


def make_single_leaf_tree() -> np.ndarray:
    """Create a tree with a single leaf."""
    return np.array([(0, 0, 0, LEAF, 0)], NODE_DTYPE)


def sample_candidate_features(
    rng: np.random.Generator, n_nodes: int, width: int, n_candidates: int
) -> np.ndarray:
    """Sample the candidate feature indices for each node's split."""
    features = np.tile(np.arange(width), (n_nodes, 1))
    return (
        features
        if n_candidates == width
        else rng.permuted(features, axis=1)[:, :n_candidates].copy()
    )


def find_best_splits(
    histograms: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each node's lowest squared-error split as (feature, split bin, left child stats, node stats)."""
    left_stats = histograms.cumsum(axis=2).reshape(len(histograms), -1)
    total = left_stats[:, -1:]
    centered_sum = left_stats.real - left_stats.imag * _mean(total)
    best = (
        centered_sum
        * centered_sum
        / np.maximum(left_stats.imag * (total.imag - left_stats.imag), 1)
    ).argmax(axis=1)
    node_idx = np.arange(len(histograms))
    return (
        candidates[node_idx, best // BINS],
        best % BINS,
        left_stats[node_idx, best],
        total[:, 0].copy(),
    )


def apply_splits(
    tree: np.ndarray,
    nodes: np.ndarray,
    feature: np.ndarray,
    split_bin: np.ndarray,
    left: np.ndarray,
    total: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Split each of ``nodes`` that has positive gain, and return the new tree and a mask of the split nodes."""
    child_stats = np.stack([left, total - left], axis=1)
    means = _mean(child_stats)
    is_split = (child_stats.imag > 0).all(axis=1) & (means[:, 0] != means[:, 1])
    parents = nodes[is_split]
    leaves = make_single_leaf_tree().repeat(2 * len(parents))
    leaves["value"], leaves["depth"] = (
        means[is_split].ravel(),
        tree["depth"][parents].repeat(2) + 1,
    )
    leaves["left"] = len(tree) + np.arange(len(leaves))
    tree = np.concatenate([tree, leaves])
    tree["value"][nodes], tree["left"][parents] = _mean(total), leaves["left"][::2]
    tree["place"][parents], tree["cut"][parents] = (
        feature[is_split],
        split_bin[is_split],
    )
    return tree, is_split


def _mean(stats: np.ndarray) -> np.ndarray:
    return stats.real / np.maximum(stats.imag, 1)


def _sample_weights(
    row_hashes: np.ndarray, hash_params: Sequence[int], steps: np.ndarray
) -> np.ndarray:
    """Return the number of times each row is sampled for a tree."""
    multiplier, offset = hash_params
    return (
        (row_hashes * multiplier + offset >= steps[:, None])
        .view(np.uint8)
        .sum(axis=0, dtype=np.uint8)
    )


def _goes_right(codes: np.ndarray, feature: int, split_bin: int) -> np.ndarray:
    return (
        (codes & (BINS - 1)) > split_bin
        if feature % 2
        else codes >= (split_bin + 1) * BINS
    )


def _assign_slots(tree: np.ndarray, nodes: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Return each row's slot: the 1-based index of its leaf in ``nodes``, or 0 for any other leaf."""
    slots = np.zeros(pairs.shape[1], np.min_scalar_type(len(nodes)))
    if len(tree) > _SMALL_TREE_NODES:
        for slot, rows in enumerate(
            _rows_per_leaf(tree, nodes, pairs, np.ones(len(slots), bool)), start=1
        ):
            slots[rows] = slot
        return slots
    default_slot, *slot_ids = np.arange(len(nodes) + 1, dtype=slots.dtype)
    return slots + _assign_subtree_slots(
        tree.tolist(), 0, dict(zip(nodes.tolist(), slot_ids)), default_slot, pairs
    )


def _assign_subtree_slots(
    tree_nodes: list,
    node: int,
    slot_by_leaf: dict,
    default_slot: np.integer,
    pairs: np.ndarray,
) -> np.ndarray:
    """Return each row's slot when traversing from ``node``, or a scalar if every path leads to the same slot."""
    _, left, feature, split_bin, _ = tree_nodes[node]
    if split_bin == LEAF:
        return slot_by_leaf.get(node, default_slot)
    left_slots, right_slots = (
        _assign_subtree_slots(tree_nodes, child, slot_by_leaf, default_slot, pairs)
        for child in (left, left + 1)
    )
    if left_slots is right_slots:
        return default_slot
    # Branchless equivalent of ``np.where``.
    return left_slots ^ (left_slots ^ right_slots) * _goes_right(
        pairs[feature // 2], feature, split_bin
    ).view(np.uint8)


def _rows_per_leaf(
    tree: np.ndarray, nodes: np.ndarray, pairs: np.ndarray, is_sampled: np.ndarray
) -> list[np.ndarray]:
    """Return the sampled row indices for each leaf in ``nodes``, skipping subtrees with no requested leaf."""
    tree_nodes = tree.tolist()
    rows_by_leaf = dict.fromkeys(nodes.tolist())
    required_nodes = set(rows_by_leaf)
    for node in np.flatnonzero(tree["cut"] != LEAF)[::-1].tolist():
        if (
            left := tree_nodes[node][1]
        ) in required_nodes or left + 1 in required_nodes:
            required_nodes.add(node)
    stack = [(0, is_sampled)] if required_nodes else []
    while stack:
        node, rows = stack.pop()
        _, left, feature, split_bin, depth = tree_nodes[node]
        if rows.dtype == bool and (node in rows_by_leaf or depth >= _MASKED_LEVELS):
            rows = rows.nonzero()[0]
        if node in rows_by_leaf:
            rows_by_leaf[node] = rows
            continue
        codes = (
            pairs[feature // 2]
            if rows.dtype == bool
            else pairs[feature // 2].take(rows)
        )
        goes_right = _goes_right(codes, feature, split_bin)
        for child in required_nodes.intersection((left, left + 1)):
            child_mask = ~goes_right if child == left else goes_right
            stack.append(
                (
                    child,
                    (
                        rows & child_mask
                        if rows.dtype == bool
                        else rows.compress(child_mask)
                    ),
                )
            )
    return list(rows_by_leaf.values())


def _build_block_histograms(
    questions: Sequence[HistogramRequest], steps: np.ndarray, block: Block
) -> Iterator[np.ndarray]:
    """Yield a block's histograms in request order. Root nodes with the same sample weights are aggregated together."""
    pairs, row_hashes, labels = block
    for hash_params, requests in groupby(
        questions, lambda request: request[3].tolist()
    ):
        weights = _sample_weights(row_hashes, hash_params, steps)
        for is_root, group in groupby(requests, lambda request: len(request[0]) == 1):
            for batch in [list(group)] if is_root else ([request] for request in group):
                tree, nodes, *_ = batch[0]
                slots = _assign_slots(tree, nodes, pairs) * (weights > 0).view(np.uint8)
                yield from _build_pair_histograms(
                    pairs,
                    slots,
                    len(nodes),
                    [labels[request[2]] for request in batch],
                    weights,
                )


def _build_pair_histograms(
    pairs: np.ndarray,
    slots: np.ndarray,
    n_nodes: int,
    labels: Sequence[np.ndarray],
    weights: np.ndarray,
) -> np.ndarray:
    """Build histograms of shape (labels, nodes, features, bins), where ``slots`` maps rows to nodes."""
    rows = np.flatnonzero(slots > 0)
    # Pack weights and labels into real and imaginary parts so that they are summed two at a time.
    row_stats = np.zeros((len(labels) // 2 + 1, len(rows)), complex)
    row_weights, *weighted_labels = _split_complex(row_stats)
    row_weights[:] = weights.take(rows)
    for part, label_values in zip(weighted_labels, labels):
        np.multiply(label_values.take(rows), row_weights, out=part)
    selected_pairs = (
        pairs if len(rows) == len(weights) else (codes.take(rows) for codes in pairs)
    )
    counts, *sums = _split_complex(
        _marginal_sums(selected_pairs, slots.take(rows) - 1, n_nodes, row_stats)
    )
    return np.stack(sums[: len(labels)]) + 1j * counts


def _split_complex(arrays: np.ndarray) -> list[np.ndarray]:
    return [part for array in arrays for part in (array.real, array.imag)]


def _marginal_sums(
    pairs: Iterable[np.ndarray], node_idx: np.ndarray, n_nodes: int, stats: np.ndarray
) -> np.ndarray:
    """Return sums of shape (stats, nodes, features, bins) by marginalizing each feature pair's joint histogram."""
    marginals = []
    for sums in _sum_by_code(pairs, BINS**2, node_idx, n_nodes, stats):
        joint = sums.reshape(len(stats), n_nodes, BINS, BINS)
        marginals += [joint.sum(axis=3), joint.view(float).sum(axis=2).view(complex)]
    return np.stack(marginals, axis=2)


def _sum_by_code(
    columns: Iterable,
    n_codes: int,
    node_idx: np.ndarray,
    n_nodes: int,
    stats: np.ndarray,
) -> Iterator:
    """Yield sums of shape (stats, nodes, codes) for each column. ``node_idx`` holds each row's 0-based node index."""
    n_cells = n_nodes * n_codes
    offsets = node_idx.astype(np.min_scalar_type(n_cells - 1)) * n_codes
    for codes in columns:
        cell_idx = (codes + offsets).astype(np.intp)
        sums = np.zeros((len(stats), n_cells), complex)
        for acc, values in zip(sums, stats):
            # ``add.at`` only takes its fast path if both arrays share the same dtype object.
            np.add.at(acc, cell_idx, values.view(acc.dtype))
        yield sums.reshape(len(stats), n_nodes, n_codes)


def _build_candidate_histograms(
    bins: np.ndarray, row_stats: np.ndarray, sizes: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Build histograms of shape (nodes, candidates, bins). Rows must be sorted by node, with counts in ``sizes``."""
    candidate_bins = np.empty((candidates.shape[1], len(bins)), np.int8)
    for features, (start, end) in zip(
        candidates, pairwise([0, *sizes.cumsum().tolist()])
    ):
        candidate_bins[:, start:end] = bins[start:end].T[features]
    agg_args = (
        np.arange(len(sizes), dtype=np.min_scalar_type(len(sizes))).repeat(sizes),
        len(sizes),
        row_stats[None],
    )
    # A joint histogram has far more cells than two separate ones, so it only pays off with enough rows to fill them.
    if len(bins) > len(sizes) * BINS**2:
        return _marginal_sums(pack_bin_pairs(candidate_bins.T), *agg_args)[
            0, :, : len(candidate_bins)
        ]
    return np.stack(
        [
            sums[0]
            for sums in _sum_by_code(candidate_bins.view(np.uint8), BINS, *agg_args)
        ],
        axis=1,
    )
