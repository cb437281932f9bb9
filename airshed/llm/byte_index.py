"""Link 64-bit fingerprints within a small Hamming distance using an inverted index of their bytes.

Fingerprints within distance d have matching bytes in at least 8 - d positions. The index therefore builds a posting
list per (position, byte), counts the lists that each pair shares, keeps pairs with at least 8 - d matches as
candidates, and verifies their exact Hamming distance.

A posting list holds 1/256 of all fingerprints, which is too large for one task, so lists are intersected first: a
*shard* holds the fingerprints with given bytes at m positions. The first m matching positions of a pair within distance
d are among the first m + d, so only those combinations need shards. m grows with the number of fingerprints, and an
oversized shard is split on one more position. This bounds the work per fingerprint without missing any pair. Each task
then indexes the remaining positions of its shards to complete the match counts.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, map_from_arrays

from airshed.llm.components import union_components
from airshed.operators.lookup import Lookup

FINGERPRINT_BYTES = 8
MAX_DISTANCE = FINGERPRINT_BYTES - 2

# ``mask`` selects the shard's byte positions, and ``shared`` holds its fingerprints' bytes at those positions.
_SHARD_KEY = ["mask", "shared"]
# Approximate number of byte matches that a task holds in memory at once.
_TALLY_ENTRIES = 2**20


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_rows: int = 2_048
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must have distinct ``fingerprint`` values and is scanned several times. Each task returns a
    spanning forest of its verified pairs, so a cluster of n near-duplicates yields about n edges rather than n^2.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must lie between 0 and {MAX_DISTANCE} bits.")

    def link_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for masks, values in _rebatch_by_shard(batches):
            roots = _find_shard_components(masks, values, max_distance)
            is_non_root = roots != np.arange(len(roots))
            yield pa.record_batch(
                {"one": values[is_non_root], "other": values[roots[is_non_root]]}
            )

    entries = _assign_shards(
        fingerprints.select("fingerprint"), max_distance, shard_rows
    )
    sorted_entries = entries.repartition(*_SHARD_KEY).sortWithinPartitions(
        *_SHARD_KEY, "fingerprint"
    )
    return sorted_entries.mapInArrow(link_shards, "one long, other long")


def _assign_shards(
    fingerprints: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Return one row per (fingerprint, shard), such that every pair within ``max_distance`` shares a shard."""
    # Candidate pairs are found by a matching byte outside the shard key, so reserve one guaranteed match for that.
    max_depth = FINGERPRINT_BYTES - max_distance - 1
    count = fingerprints.count()
    initial_depth = next(
        (m for m in range(1, max_depth) if 2 * count <= shard_rows * 256**m), max_depth
    )

    def position_combinations(depth: int) -> list[tuple[int, ...]]:
        return list(combinations(range(depth + max_distance), depth))

    def explode_shard_keys(df: DataFrame, masks: Column) -> DataFrame:
        masked = df.select("fingerprint", explode(masks).alias("mask"))
        return masked.withColumn("shared", col("fingerprint").bitwiseAND(col("mask")))

    finalized = []
    current = explode_shard_keys(
        fingerprints, array(*map(_byte_mask, position_combinations(initial_depth)))
    )
    for depth in range(initial_depth, max_depth):
        oversized = Lookup.of(
            current.groupBy(*_SHARD_KEY).count().filter(col("count") > shard_rows),
            _SHARD_KEY,
        )
        if oversized.values.isEmpty():
            break
        with_counts = oversized.attach(current, "left", spread_by="fingerprint")
        finalized.append(with_counts.filter(col("count").isNull()).drop("count"))
        child_masks = [
            array(
                *(
                    _byte_mask((*prefix, position))
                    for position in range(prefix[-1] + 1, depth + 1 + max_distance)
                )
            )
            for prefix in position_combinations(depth)
        ]
        children_by_mask = map_from_arrays(
            array(*map(_byte_mask, position_combinations(depth))), array(*child_masks)
        )
        current = explode_shard_keys(
            with_counts.filter(col("count").isNotNull()), children_by_mask[col("mask")]
        )
    return reduce(DataFrame.unionByName, finalized, current)


def _byte_mask(positions: tuple[int, ...]) -> Column:
    pattern = bytes(
        0xFF * (position in positions) for position in range(FINGERPRINT_BYTES)
    )
    return lit(int.from_bytes(pattern, "little", signed=True)).cast("long")


def _shard_numbers(masks: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a zero-based shard id for each entry. Entries must be sorted by shard key."""
    shared = masks & values
    return np.cumsum(
        np.r_[False, (masks[1:] != masks[:-1]) | (shared[1:] != shared[:-1])]
    )


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup batches of sorted entries into (masks, fingerprints) arrays aligned to shard boundaries."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["mask"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        shard_ids = _shard_numbers(*buffer)
        complete_shards, buffer = np.hsplit(
            buffer, [np.searchsorted(shard_ids, shard_ids[-1])]
        )
        if complete_shards.size:
            yield complete_shards
    if buffer.size:
        yield buffer


def _find_shard_components(
    masks: np.ndarray, values: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the smallest index in each entry's connected component within its shard. Shards must be complete."""
    n = len(values)
    shifts = 8 * np.arange(FINGERPRINT_BYTES)
    is_unmasked = (masks[:, None] >> shifts) & 1 == 0
    min_matches = is_unmasked.sum(axis=1) - max_distance

    # Build the inverted index: one posting per entry and unmasked position, sorted by shard, position and byte.
    entry, position = np.nonzero(is_unmasked)
    byte = values[entry] >> shifts[position] & 0xFF
    term = (
        _shard_numbers(masks, values)[entry] * FINGERPRINT_BYTES + position
    ) * 256 + byte
    order = np.argsort(term, kind="stable")
    postings, terms = entry[order], term[order]
    rank = np.argsort(order)
    n_successors = (
        np.searchsorted(terms, terms, side="right") - np.arange(len(terms)) - 1
    )[rank]

    roots = np.arange(n)
    batch_ids = np.cumsum(np.bincount(entry, n_successors, n))[entry] // _TALLY_ENTRIES
    for probes in np.split(
        np.arange(len(entry)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        counts = n_successors[probes]
        successors = np.repeat(
            rank[probes] + 1 - (np.cumsum(counts) - counts), counts
        ) + np.arange(counts.sum())
        pairs, n_matches = np.unique(
            np.repeat(entry[probes], counts) * n + postings[successors],
            return_counts=True,
        )
        src, dst = np.divmod(pairs[n_matches >= min_matches[pairs // n]], n)
        is_within_distance = (
            np.bitwise_count((values[src] ^ values[dst]).view(np.uint64))
            <= max_distance
        )
        union_components(roots, src[is_within_distance], dst[is_within_distance])
    return roots
