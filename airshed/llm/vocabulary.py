"""Loader for byte-level BPE vocabularies in the ``tokenizers`` library's JSON format."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np

from airshed.errors import AirshedError

DEFAULT_FILE = "byte_bpe_50k.json"

# The file maps these bytes to the same code points, and all other bytes, in order, to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for BPE encoding and decoding, a few megabytes in total."""

    # Token bytes indexed by id, and the token id of each single byte.
    tokens: list[bytes]
    byte_ids: np.ndarray
    # Merge rules in ascending rank order, as (left id, right id, merged id).
    merges: np.ndarray
    # Ids of special tokens, such as the end-of-text marker, which always encode as a single token.
    special_ids: dict[bytes, int]
    # Entry 256 * a + b is true if no token contains byte a followed by byte b.
    never_adjacent: np.ndarray


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a vocabulary from ``path``, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise AirshedError(
            "Name a tokenizer file, or set TOKENIZER_DIR to the folder that holds one."
        )
    config = json.loads(
        Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_bytes()
    )
    _validate_byte_level_config(config)

    ids = config["model"]["vocab"]
    non_printable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    byte_decoder = {256 + index: byte for index, byte in enumerate(non_printable_bytes)}
    regular_ids = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in ids.items()
    }
    special_ids = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    id_to_token = {
        token_id: token
        for token, token_id in [*regular_ids.items(), *special_ids.items()]
    }

    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    ranks = {
        (ids[left], ids[right], ids[left + right]): rank
        for rank, (left, right) in enumerate(pairs)
    }
    never_adjacent = np.ones(2**16, bool)
    never_adjacent[
        [256 * a + b for token in regular_ids for a, b in zip(token, token[1:])]
    ] = False
    return Vocabulary(
        tokens=[
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
        ],
        byte_ids=np.array(
            [regular_ids[bytes([byte])] for byte in range(256)], np.int32
        ),
        merges=np.array(sorted(ranks, key=ranks.get), np.int32).reshape(-1, 3),
        special_ids=special_ids,
        never_adjacent=never_adjacent,
    )


def _validate_byte_level_config(config: dict) -> None:
    """Reject options for which this package would produce different token ids than the ``tokenizers`` library."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = {
        "a model other than BPE": model.get("type") != "BPE",
        "a normalizer": config["normalizer"],
        "another split pattern": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "a prefix space": pre_tokenizer.get("add_prefix_space"),
        "dropout, word marks or whole-word lookup": any(map(model.get, model_options)),
        "added tokens that depend on their surroundings": any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    }
    if found := [feature for feature, is_present in unsupported.items() if is_present]:
        raise AirshedError(
            f"Only plain byte-level BPE is supported, but the file has {' and '.join(found)}."
        )
