"""Detect near-duplicate documents using SimHash fingerprints of their word shingles."""

from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lower,
    lpad,
    struct,
    to_json,
    xxhash64,
)

from airshed.llm.batches import text_bytes, with_batch_columns
from airshed.llm.byte_index import link_fingerprints
from airshed.llm.components import find_connected_components
from airshed.llm.frames import pack_rows, unpack_rows
from airshed.operators.lookup import Lookup
from airshed.session import materialize

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SHINGLE_BATCH_SIZE = 2**15


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``, the 64-bit SimHash of the full ``text``, as a long.

    A shingle is ``shingle_words`` consecutive words joined by spaces, with ASCII letters lowercased; a shorter text is
    a single shingle. A bit is 1 if it is set in the XXH64 hash of more than half the shingles, counting duplicates.
    Null texts and texts without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def fingerprint_batch(texts: pa.Array) -> dict:
        return {
            "fingerprint": [
                _fingerprint(text, shingle_words) for text in texts.to_pylist()
            ]
        }

    return with_batch_columns(docs, text_bytes(), fingerprint_batch, "fingerprint long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row of ``docs``.

    Documents are linked if the Hamming distance between their fingerprints is at most ``max_distance``.
    ``component_id`` is the smallest ``doc_id`` in the connected component, including the document's own. Rows with a
    null id are linked like any others; a component of only such rows has a null ``component_id``. Texts without words
    all have fingerprint 0.

    Texts are read once and never shuffled. Fingerprints are deduplicated before searching for pairs.
    """
    fingerprints = materialize(
        with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text")
    )
    return _with_component_min(fingerprints, "doc_id", max_distance).select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        col("least").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one unchanged row per group from ``find_near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept. Null ids sort last, and a row hash breaks ties between different rows
    with the same id.
    """
    keyed = with_fingerprints(
        docs.select(_row_key(docs).alias("key"), "text"), shingle_words
    )
    grouped = _with_component_min(materialize(keyed.drop("text")), "key", max_distance)
    min_keys = grouped.filter(col("key") == col("least")).select("key").distinct()
    return unpack_rows(
        pack_rows(docs, key=_row_key(docs))
        .dropDuplicates(["key"])
        .join(min_keys, "key", "left_semi")
    )


def _row_key(docs: DataFrame) -> Column:
    """Build a key that sorts rows by id, nulls last, and is shared only by duplicate rows."""
    digest = xxhash64(
        "text", isnull("text"), to_json(struct(docs["*"]).dropFields("text"))
    )
    return struct(isnull("doc_id").alias("lacks_id"), "doc_id", digest.alias("digest"))


def _with_component_min(df: DataFrame, key_col: str, max_distance: int) -> DataFrame:
    """Add ``least``, the minimum of ``key_col`` in each row's connected component. Requires a ``fingerprint`` column."""
    nodes = materialize(
        df.groupBy("fingerprint").agg(
            F.min(key_col).alias("least"), count("*").alias("n_rows")
        )
    )
    roots = find_connected_components(link_fingerprints(nodes, max_distance)).toDF(
        "fingerprint", "root"
    )

    # Most documents are singleton components, which need no entry in either lookup.
    members = nodes.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    components = members.groupBy("root").agg(
        F.min("least").alias("least"), F.sum("n_rows").alias("n_rows")
    )
    by_root = Lookup.of(components.filter("n_rows > 1").drop("n_rows"), ["root"])
    members_with_min = by_root.attach(
        members.select("fingerprint", "root"), spread_by="fingerprint"
    )
    by_fingerprint = Lookup.of(members_with_min.drop("root"), ["fingerprint"])
    return by_fingerprint.attach(df, "left", spread_by=key_col).withColumn(
        "least", coalesce("least", key_col)
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for hashes in batched(
        map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED)),
        _SHINGLE_BATCH_SIZE,
    ):
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )
