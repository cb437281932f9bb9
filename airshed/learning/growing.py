"""Distributed training of random forests and gradient-boosted trees with squared-error loss.

Training rows are binned once, to one byte per feature, and cached. Each Spark job adds a level to many trees: one per
label and, for forests, across several rounds. Only the smaller child of each split is aggregated; its sibling comes
from histogram subtraction. Deep forest levels have more histogram cells than rows, so they group rows by node instead.
Hyperparameters follow Spark ML's names and semantics.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from airshed.errors import AirshedError, EmptyStoreError
from airshed.learning.histograms import (
    BINS,
    HistogramRequest,
    as_matrix,
    find_best_splits,
    compute_bin_edges,
    count_nodes,
    deal_rows,
    grow_subtree,
    quantize,
    make_single_leaf_tree,
    to_bins,
    pack_bin_pairs,
    sample_candidate_features,
    apply_splits,
    without_outputs,
)
from airshed.operators.sampling import lot
from airshed.session import run_concurrently
from airshed.settings import SEED

# As in Spark ML, bin edges are computed from a sample of about this many rows. Training still uses all rows.
_ROWS_FOR_EDGES = 10_000
# Every task sends a full set of histograms for every tree level, so partitions should be few and large.
_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 1_500_000
_ROWS_PER_BLOCK = 200_000
# Limit on the total size of the histograms that a job's tasks send to a single reducer.
_HISTOGRAM_BYTES = 64 * 2**20
# In deeper forests, a node with at most ``_BRANCH_ROWS`` sampled rows has its subtree trained locally in one task.
_SHALLOW_DEPTH, _BRANCH_ROWS = 8, 100_000
_DEALT_ROWS_PER_TASK = 500_000
_DEALT_ROWS_PER_JOB = 12_000_000
_ROUNDS_PER_ANCHOR = 12
# Number of tree batches a forest trains concurrently, so aggregation for one overlaps split selection for another.
_LANES = 2
_CACHED = StorageLevel.MEMORY_AND_DISK_DESER

# For each round, one tree per label.
BoostingRounds = list[list[np.ndarray]]


@dataclass(frozen=True)
class BinnedDataset:
    """Cached blocks of ``size`` training rows, with per-feature bin edges and the label quantization step ``grid``."""

    spark: SparkSession
    blocks: RDD
    size: int
    n_labels: int
    edges: np.ndarray
    grid: float


@contextmanager
def binned(
    train: DataFrame, values: str, labels: Sequence[str], tasks: int
) -> Iterator[BinnedDataset]:
    """Bin and cache ``train`` for up to ``tasks`` concurrent tasks, using the SQL array ``values`` as features."""
    array_cols = (
        expr(sql).cast("array<double>")
        for sql in (values, f"array({', '.join(labels)})")
    )
    df = train.select(*array_cols, lot("trees")).toDF("inputs", "labels", "lot")
    abs_sum_sql = f"sum(coalesce({' + '.join(f'abs(double({name}))' for name in labels)}, double('NaN')))"
    n_rows, abs_sum = train.selectExpr("count(*)", abs_sum_sql).first()
    if not n_rows:
        raise EmptyStoreError("No stored series is long enough to train on.")
    if not math.isfinite(abs_sum):
        raise AirshedError("Trees cannot be fitted to null or infinite targets.")
    sample = (
        df.filter(f"pmod(shiftright(lot, 16), {n_rows}) < {_ROWS_FOR_EDGES}")
        .select("inputs")
        .toArrow()[0]
    )
    edges = np.stack(
        [
            compute_bin_edges(column)
            for column in as_matrix(sample.combine_chunks(), len(sample[0])).T
        ]
    )
    # Reserve four of a double's 53 significand bits as headroom for rows sampled more than once.
    quantization_step = math.ldexp(1, math.frexp(abs_sum)[1] - 49)
    n_labels = len(labels)
    record_dtype = np.dtype(
        [("bins", "i1", (len(edges),)), ("lot", "u4"), ("labels", "f8", (n_labels,))]
    )

    def encode_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = np.empty(len(batch), record_dtype)
            records["bins"], records["lot"] = to_bins(batch["inputs"], edges), batch[
                "lot"
            ].to_numpy().astype("u4")
            records["labels"] = quantize(
                as_matrix(batch["labels"], n_labels), quantization_step
            )
            buffer = pa.py_buffer(records.tobytes())
            encoded = pa.Array.from_buffers(
                pa.binary(record_dtype.itemsize), len(batch), [None, buffer]
            )
            yield pa.record_batch({"records": encoded.cast(pa.binary())})

    def concat_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"records": [b"".join(batch[0].to_pylist())]})
            for batch in batches
        )

    def decode_blocks(partition: Iterable) -> Iterator[tuple]:
        records = np.frombuffer(b"".join(row[0] for row in partition), record_dtype)
        for chunk in np.array_split(records, len(records) // _ROWS_PER_BLOCK + 1):
            yield pack_bin_pairs(chunk["bins"]), chunk["lot"].copy(), chunk[
                "labels"
            ].T.copy()

    parallelism = max(
        min(
            n_rows // _MIN_ROWS_PER_TASK,
            tasks,
            train.sparkSession.sparkContext.defaultParallelism,
        ),
        1,
    )
    n_partitions = parallelism * math.ceil(n_rows / parallelism / _MAX_ROWS_PER_TASK)
    encoded_df = (
        df.mapInArrow(encode_records, "records binary")
        .repartition(n_partitions)
        .mapInArrow(concat_records, "records binary")
    )
    blocks = encoded_df.rdd.mapPartitions(decode_blocks).persist(_CACHED)
    try:
        blocks.count()
        yield BinnedDataset(
            train.sparkSession, blocks, n_rows, n_labels, edges, quantization_step
        )
    finally:
        blocks.unpersist()


@dataclass(frozen=True)
class Forest:
    """Random forest estimator that averages trees trained on bootstrap samples."""

    numTrees: int = 20
    maxDepth: int = 5
    subsamplingRate: float = 1.0
    featureSubsetStrategy: str = "onethird"
    seed: int = SEED

    def grow(self, dataset: BinnedDataset) -> BoostingRounds:
        """Train the trees and scale them so that their outputs sum to the prediction."""
        width = len(dataset.edges)
        rate = self.subsamplingRate
        thresholds = _sampling_thresholds(
            [math.exp(-rate) * rate**k / math.factorial(k) for k in range(12)]
        )
        max_nodes, max_subtree_rows, max_rounds = (
            2 ** max(self.maxDepth - 2, 0),
            0,
            self.numTrees,
        )
        if self.maxDepth > _SHALLOW_DEPTH:
            max_nodes, max_subtree_rows = (
                min(max_nodes, dataset.size // _BRANCH_ROWS + 1),
                _BRANCH_ROWS,
            )
            max_rounds = _DEALT_ROWS_PER_JOB // (dataset.size * dataset.n_labels)
        bytes_per_round = _estimate_histogram_bytes(
            dataset.blocks, max_nodes * dataset.n_labels, width
        )
        rounds_per_batch = max(min(max_rounds, _HISTOGRAM_BYTES // bytes_per_round), 1)

        def grow_batches(batch_starts: range) -> list[_PartialTree]:
            trained = []
            for start in batch_starts:
                partial_trees = [
                    _PartialTree(self, round_idx, label_idx, width, max_subtree_rows)
                    for round_idx in range(self.numTrees)[
                        start : start + rounds_per_batch
                    ]
                    for label_idx in range(dataset.n_labels)
                ]
                _grow_levels(dataset.blocks, partial_trees, thresholds, width)
                _grow_subtrees(dataset, partial_trees, thresholds)
                trained += partial_trees
            return trained

        starts = range(0, self.numTrees, rounds_per_batch)
        results = run_concurrently(
            dataset.spark,
            *(partial(grow_batches, starts[i::_LANES]) for i in range(_LANES)),
        )
        trees = [
            partial_tree.tree
            for partial_tree in sorted(chain(*results), key=lambda t: (t.seed, t.label))
        ]
        for tree in trees:
            tree["value"] /= self.numTrees
        return [
            trees[start : start + dataset.n_labels]
            for start in range(0, len(trees), dataset.n_labels)
        ]


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting estimator. The first tree fits the labels; later trees take gradient steps on squared error."""

    maxIter: int = 20
    maxDepth: int = 5
    stepSize: float = 0.1
    subsamplingRate: float = 1.0
    featureSubsetStrategy: str = "all"
    seed: int = SEED

    def grow(self, dataset: BinnedDataset) -> BoostingRounds:
        """Train the trees and scale them so that their outputs sum to the prediction.

        Each round's residuals are cached. Every few rounds they are recomputed from a base RDD rather than from the
        previous round, and become the new base. This keeps the lineage short without checkpointing.
        """
        width = len(dataset.edges)
        thresholds = _sampling_thresholds([1 - self.subsamplingRate])
        rounds = []
        base_rdd = dataset.blocks
        blocks = dataset.blocks
        cached_rdds = set()
        try:
            for round_idx in range(self.maxIter):
                if round_idx % _ROUNDS_PER_ANCHOR:
                    cached_rdds.add(
                        blocks := blocks.map(
                            partial(without_outputs, rounds[-1:])
                        ).persist(_CACHED)
                    )
                elif round_idx:
                    base_rdd = blocks = _compute_residuals(
                        base_rdd,
                        base_rdd.context.broadcast(rounds[-_ROUNDS_PER_ANCHOR:]),
                    )
                    cached_rdds.add(base_rdd)
                partial_trees = [
                    _PartialTree(self, round_idx, label_idx, width)
                    for label_idx in range(dataset.n_labels)
                ]
                _grow_levels(blocks, partial_trees, thresholds, width)
                rounds.append([partial_tree.tree for partial_tree in partial_trees])
                for tree in rounds[-1]:
                    # The negative gradient of squared error is twice the residual.
                    tree["value"] = quantize(
                        tree["value"] * (2 * self.stepSize if round_idx else 1),
                        dataset.grid,
                    )
                for stale_rdd in cached_rdds - {base_rdd, blocks}:
                    cached_rdds.remove(stale_rdd.unpersist())
        finally:
            for residuals in cached_rdds:
                residuals.unpersist()
        return rounds


class _PartialTree:
    """A tree in training. Nodes in ``asked`` need histograms; those in ``parked`` are deferred to local training."""

    def __init__(
        self,
        estimator: Forest | Boosting,
        round_idx: int,
        label_idx: int,
        width: int,
        max_subtree_rows: int = 0,
    ):
        self.depth = estimator.maxDepth
        self.label = label_idx
        self.branch_rows = max_subtree_rows
        self.n_tried = _feature_subset_size(estimator.featureSubsetStrategy, width)
        self.seed = (estimator.seed % 2**64, round_idx)
        self.tree = make_single_leaf_tree()
        self.asked = np.zeros(1, np.intp)
        self.parked = np.zeros(0, np.intp)
        self._random = np.random.default_rng(self.seed)
        self._mixer = self._random.integers(2**32, size=2, dtype=np.uint32) | 1
        self._siblings = self._parent_cells = None

    def question(self, nodes: np.ndarray) -> HistogramRequest:
        return self.tree, nodes, self.label, self._mixer

    def add_level(self, histograms: np.ndarray) -> None:
        nodes = self.asked
        if self._siblings is not None:
            nodes = np.concatenate([nodes, self._siblings])
            histograms = np.concatenate([histograms, self._parent_cells - histograms])
            is_active = ~np.isin(nodes, self.parked)
            nodes = nodes[is_active]
            histograms = histograms[is_active]
        candidates = sample_candidate_features(
            self._random, len(nodes), histograms.shape[1], self.n_tried
        )
        feature, split_bin, left, total = find_best_splits(
            histograms[np.arange(len(nodes))[:, None], candidates], candidates
        )
        self.tree, is_split = apply_splits(
            self.tree, nodes, feature, split_bin, left if self.depth else total, total
        )

        sizes = np.stack([left.imag, total.imag - left.imag], axis=1)
        children = self.tree["left"][nodes, None] + np.arange(2)
        can_grow = is_split & (self.tree["depth"][nodes] + 1 < self.depth)
        self.parked = np.concatenate(
            [self.parked, children[can_grow[:, None] & (sizes <= self.branch_rows)]]
        )
        to_expand = np.flatnonzero(can_grow & (sizes.max(axis=1) > self.branch_rows))
        smaller_child = sizes[to_expand].argmin(axis=1)
        self.asked, self._siblings = (
            children[to_expand, smaller_child],
            children[to_expand, 1 - smaller_child],
        )
        self._parent_cells = histograms[to_expand]

    def graft(self, node: int, subtree: np.ndarray) -> None:
        if len(subtree) > 1:
            subtree["left"] += len(self.tree) - 1
            subtree["depth"] += self.tree["depth"][node]
            self.tree = np.concatenate([self.tree, subtree[1:]])
            self.tree[node] = subtree[0]


def _grow_levels(
    blocks: RDD, saplings: Sequence[_PartialTree], steps: np.ndarray, width: int
) -> None:
    """Grow the trees level by level, running one shared Spark job per level."""
    while active_trees := [tree for tree in saplings if len(tree.asked)]:
        end_offsets = np.cumsum([len(tree.asked) for tree in active_trees])
        requests = [tree.question(tree.asked) for tree in active_trees]
        histogram_rdd = blocks.mapPartitions(
            partial(count_nodes, requests, steps, width)
        )
        exceeds_limit = (
            _estimate_histogram_bytes(blocks, end_offsets[-1], width) > _HISTOGRAM_BYTES
        )
        histograms = (
            histogram_rdd.treeReduce(np.add)
            if exceeds_limit
            else histogram_rdd.reduce(np.add)
        )
        for tree, tree_histograms in zip(
            active_trees, np.split(histograms, end_offsets[:-1])
        ):
            tree.add_level(tree_histograms)


def _grow_subtrees(
    dataset: BinnedDataset, saplings: Sequence[_PartialTree], steps: np.ndarray
) -> None:
    """Group rows by tree and deferred node, then train a subtree locally on each size-bounded group."""
    subtree_args = {
        (tree_idx, node): (
            partial_tree.depth - int(partial_tree.tree["depth"][node]),
            partial_tree.n_tried,
            (*partial_tree.seed, node),
        )
        for tree_idx, partial_tree in enumerate(saplings)
        for node in partial_tree.parked.tolist()
    }
    if not subtree_args:
        return
    tasks = max(
        dataset.blocks.context.defaultParallelism,
        dataset.size * len(saplings) // _DEALT_ROWS_PER_TASK,
    )
    requests = [partial_tree.question(partial_tree.parked) for partial_tree in saplings]
    keyed_rows = dataset.blocks.flatMap(
        partial(deal_rows, requests, steps, len(dataset.edges))
    )
    subtrees = keyed_rows.groupByKey(tasks).map(
        lambda kv: (kv[0], grow_subtree(kv[1], *subtree_args[kv[0]]))
    )
    for (tree_idx, node), subtree in sorted(subtrees.collect(), key=lambda kv: kv[0]):
        saplings[tree_idx].graft(node, subtree)
    subtrees.cleanShuffleDependencies()


def _compute_residuals(blocks: RDD, rounds: Broadcast) -> RDD:
    return blocks.map(lambda block: without_outputs(rounds.value, block)).persist(
        _CACHED
    )


def _estimate_histogram_bytes(blocks: RDD, n_nodes: int, width: int) -> int:
    return (
        blocks.getNumPartitions() * n_nodes * width * BINS * np.dtype(complex).itemsize
    )


def _sampling_thresholds(probabilities: Sequence[float]) -> np.ndarray:
    """Convert the probabilities of sampling a row 0, 1, ... times into cumulative 32-bit hash thresholds."""
    return np.minimum(np.cumsum(probabilities) * 2.0**32, 2**32 - 1).astype(np.uint32)


def _feature_subset_size(strategy: str, width: int) -> int:
    presets = {
        "all": width,
        "onethird": width / 3,
        "sqrt": math.sqrt(width),
        "log2": math.log2(width),
    }
    subset_size = (
        presets[strategy]
        if strategy in presets
        else float(strategy) * (1 if strategy.isdigit() else width)
    )
    return min(max(math.ceil(subset_size), 1), width)
