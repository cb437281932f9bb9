"""Apply a vocabulary's BPE merges to fragments, lowest rank first, breaking ties by leftmost position."""

from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from airshed.llm.vocabulary import Vocabulary

# Fragments of up to this many bytes use the vectorized merge, which is O(n^2) per fragment.
_SHORT_BYTES = 48
_NO_MERGE = np.iinfo(np.uint32).max


class BpeMerger:
    """Encodes fragments as token ids by applying BPE merges."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._pairs = pd.Index(_pair_keys(*vocabulary.merges.T[:2]))

    def encode(self, fragments: pa.LargeBinaryArray) -> pa.ListArray:
        """Return the token ids of each fragment. Fragments must be non-empty."""
        lengths = pc.binary_length(fragments).to_numpy()
        is_special = pc.is_in(
            fragments, pa.array(self.vocabulary.special_ids, fragments.type)
        )
        is_unbatched = (lengths > _SHORT_BYTES) | is_special.to_numpy(
            zero_copy_only=False
        )

        indices = [np.flatnonzero(is_unbatched)]
        encoded = [
            pa.array(
                [self._merge_one(fragments[row].as_py()) for row in indices[0]],
                pa.list_(pa.int32()),
            )
        ]
        for rows, ids in self._merge_together(
            fragments, np.where(is_unbatched, 0, lengths)
        ):
            indices.append(rows)
            encoded.append(
                pa.FixedSizeListArray.from_arrays(ids.ravel(), ids.shape[1]).cast(
                    encoded[0].type
                )
            )
        return pa.concat_arrays(encoded).take(np.argsort(np.concatenate(indices)))

    def _merge_together(
        self, fragments: pa.Array, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge a batch of fragments, yielding their indices and token ids grouped by final token count.

        Each iteration stacks the fragments with ``width`` tokens into a matrix and applies one merge per row, which
        reduces the width by one. Fragments whose byte length equals the new width are added in the next iteration.
        """
        max_len = lengths.max(initial=0)
        indices, ids, ranks = (
            np.empty(0, np.intp),
            np.empty((0, max_len), np.int32),
            np.empty((0, max_len), np.uint32),
        )
        for width in range(max_len, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            data = np.frombuffer(
                fragments.take(new_rows).buffers()[2], np.uint8, len(new_rows) * width
            )
            new_ids = self.vocabulary.byte_ids[data].reshape(-1, width)
            # Each column holds the rank of the pair starting there, so the last column has no rank.
            new_ranks = np.full(new_ids.shape, _NO_MERGE, np.uint32)
            new_ranks[:, :-1] = self._ranks(new_ids[:, :-1], new_ids[:, 1:])
            indices, ids, ranks = (
                np.r_[indices, new_rows],
                np.vstack([ids, new_ids]),
                np.vstack([ranks, new_ranks]),
            )

            positions = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(ids)), positions]
            can_merge = min_ranks != _NO_MERGE
            yield indices[~can_merge], ids[~can_merge]

            keep_mask = can_merge[:, None] & (
                np.arange(width) != positions[:, None] + 1
            )
            indices, positions, rows = (
                indices[can_merge],
                positions[can_merge],
                np.arange(can_merge.sum()),
            )
            ids, ranks = (
                matrix[keep_mask].reshape(len(rows), width - 1)
                for matrix in (ids, ranks)
            )
            ids[rows, positions] = self.vocabulary.merges[min_ranks[can_merge], 2]
            for start in (positions - 1, positions):
                is_pair = (start >= 0) & (start < width - 2)
                pair_ranks = self._ranks(
                    ids[rows, start], ids[rows, np.where(is_pair, start + 1, 0)]
                )
                ranks[rows, start] = np.where(is_pair, pair_ranks, _NO_MERGE)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. Unknown pairs get -1, which wraps around to ``_NO_MERGE`` as a uint32."""
        return (
            self._pairs.get_indexer(_pair_keys(left, right).ravel())
            .astype(np.uint32)
            .reshape(left.shape)
        )

    def _merge_one(self, fragment: bytes) -> list[int]:
        """Encode a special token, or a single fragment of any length in O(n log n) time."""
        if fragment in self.vocabulary.special_ids:
            return [self.vocabulary.special_ids[fragment]]
        get_merge = self._merge_by_pair.get
        # Doubly linked list of token ids. None is the sentinel at both ends and also marks nodes removed by a merge.
        ids = [None, *self.vocabulary.byte_ids[list(fragment)].tolist(), None]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))
        heap = [
            (merge, pos)
            for pos, merge in enumerate(map(get_merge, zip(ids, ids[1:])))
            if merge
        ]
        heapify(heap)
        while heap:
            merge, pos = heappop(heap)
            pair_end = next_pos[pos]
            if get_merge((ids[pos], ids[pair_end])) != merge:
                continue
            left = prev_pos[pos]
            right = next_pos[pair_end]
            merged_id = merge[1]
            ids[pos], ids[pair_end], next_pos[pos], prev_pos[right] = (
                merged_id,
                None,
                right,
                pos,
            )
            if merge := get_merge((ids[left], merged_id)):
                heappush(heap, (merge, left))
            if merge := get_merge((merged_id, ids[right])):
                heappush(heap, (merge, pos))
        return [token_id for token_id in ids if token_id is not None]

    @cached_property
    def _merge_by_pair(self) -> dict[tuple[int, int], tuple[int, int]]:
        merges = enumerate(self.vocabulary.merges.tolist())
        return {
            (left, right): (rank, merged_id)
            for rank, (left, right, merged_id) in merges
        }


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
