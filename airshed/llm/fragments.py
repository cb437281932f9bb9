"""Pre-tokenization: split texts into fragments that BPE can encode independently.

Three kinds of boundary are safe to split on. No merge can join two bytes that are never adjacent in any token: these
*forced boundaries* keep fragments short even in text without spaces. No merge crosses a special token boundary.
Finally, a byte-level vocabulary never merges across the pieces matched by its split pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

All three are computed for a whole batch of texts at once.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airshed.llm.vocabulary import Vocabulary

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Arrow treats these four separators as whitespace, but Unicode does not.
_INFORMATION_SEPARATORS = range(0x1C, 0x20)


def split_fragments(
    texts: Sequence[bytes], vocabulary: Vocabulary
) -> tuple[pa.Array, np.ndarray]:
    """Split valid UTF-8 texts, returning the fragments in order and the fragment offsets of the text boundaries."""
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    special_spans = _find_special_spans(texts, text_offsets, vocabulary)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = is_boundary[special_spans.ravel()] = True
    character_starts = np.flatnonzero(data & 0xC0 != 0x80)
    code_points = np.frombuffer(joined.decode().encode("utf-32-le"), np.uint32)
    is_boundary[character_starts] = _find_piece_starts(
        code_points, is_boundary[character_starts]
    )
    is_boundary[1:-1] |= vocabulary.never_adjacent[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    for start, end in special_spans:
        is_boundary[start + 1 : end] = False

    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(joined)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ), np.searchsorted(offsets, text_offsets)


def _find_special_spans(
    texts: Sequence[bytes], text_offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the (start, end) byte offsets of special tokens in the joined texts, using leftmost-longest matching."""
    longest_first = sorted(vocabulary.special_ids, key=len, reverse=True)
    pattern = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
    spans = [
        (offset + match.start(), offset + match.end())
        for text, offset in zip(texts, text_offsets)
        for match in pattern.finditer(text)
    ]
    return np.array(spans, np.intp).reshape(-1, 2)


def _find_piece_starts(
    code_points: np.ndarray, is_segment_start: np.ndarray
) -> np.ndarray:
    """Return a mask of the code points that start a split-pattern match. Matching restarts at each segment start."""
    categories = _classify_code_points(code_points)
    starts = is_segment_start.copy()
    starts[1:] |= categories[1:] != categories[:-1]

    # Split off the last whitespace character before non-whitespace. If it is a plain space, it prefixes the next piece.
    is_last_space = (
        (categories[:-1] == _SPACE) & (categories[1:] != _SPACE) & ~is_segment_start[1:]
    )
    starts[:-1] |= is_last_space
    starts[1:] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

    # A piece that starts with an apostrophe and a contraction suffix ends right after the suffix.
    apostrophes = np.flatnonzero((code_points == ord("'")) & starts)
    for suffix in _CONTRACTIONS:
        matches = apostrophes[apostrophes + len(suffix) < len(code_points)]
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_segment_start[matches + offset]
            ]
        match_ends = matches + len(suffix) + 1
        starts[matches + 1] = False
        starts[match_ends[match_ends < len(code_points)]] = True
    return starts


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify each code point as letter, number, whitespace or other."""
    alphabet = np.union1d(
        np.arange(128), np.flatnonzero(np.bincount(code_points[code_points >= 128]))
    )
    characters = pa.array(map(chr, alphabet), pa.string())
    lookup_table = np.full(alphabet[-1] + 1, _OTHER, np.uint8)
    for category, predicate in (
        (_LETTER, pc.utf8_is_alpha),
        (_NUMBER, pc.utf8_is_numeric),
        (_SPACE, pc.utf8_is_space),
    ):
        lookup_table[alphabet[predicate(characters).to_numpy(zero_copy_only=False)]] = (
            category
        )
    lookup_table[_INFORMATION_SEPARATORS] = _OTHER
    return lookup_table[code_points]
