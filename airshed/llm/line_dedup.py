"""Remove boilerplate lines shared by many documents, such as menus, footers and licence notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    unhex,
    xxhash64,
)

from airshed.llm.frames import ROW_COLUMN, expand_struct_once, pack_rows, unpack_rows
from airshed.llm.text import WHITESPACE, ascii_lower, split_lines
from airshed.operators.lookup import Lookup
from airshed.session import materialize


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove common lines from ``text``, adding ``n_lines`` (the original line count) and ``n_dropped``.

    Lines are normalized for comparison by trimming whitespace and lowercasing ASCII letters. If a normalized line has
    at least ``min_length`` code points and appears in at least ``min_documents`` documents, every occurrence is
    removed. The remaining lines keep their content and order.

    Documents are identified by (``doc_id``, ``text``) with null-safe equality. Duplicate rows are counted once, but
    each appears in the output. A null or empty text counts as one empty line and is returned as an empty string. A
    text whose lines are all removed also becomes an empty string.

    Counting shuffles only 128-bit hashes and line positions, after map-side aggregation. Text is shuffled at most once.
    """
    lines = materialize(_hash_lines(docs, min_length))
    doc_counts = lines.groupBy("line_hash").agg(
        count_distinct("document").alias("n_documents")
    )
    common_hashes = Lookup.of(
        doc_counts.filter(col("n_documents") >= min_documents).select("line_hash"),
        ["line_hash"],
    )
    lines_to_drop = common_hashes.attach(lines, spread_by="document")
    dropped_by_doc = Lookup.of(
        lines_to_drop.groupBy("document").agg(collect_set("position").alias("dropped")),
        ["document"],
    )

    joined = dropped_by_doc.attach(
        pack_rows(docs, document=_document_key()), "left", spread_by="document"
    )
    dropped_positions = coalesce("dropped", array().cast("array<int>"))
    with_lines = joined.select(
        ROW_COLUMN,
        expand_struct_once(
            struct(
                split_lines(f"{ROW_COLUMN}.text").alias("lines"),
                dropped_positions.alias("gone"),
            )
        ),
    )
    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "gone")
    return unpack_rows(
        with_lines,
        text=array_join(
            transform(retained_positions, lambda position: col("lines")[position]), "\n"
        ),
        n_lines=size("lines").cast("long"),
        n_dropped=size("gone").cast("long"),
    )


def _document_key() -> Column:
    """Return a null-safe document join key. Structs with null fields compare equal in joins, unlike bare nulls."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return ``document``, zero-based ``position`` and ``line_hash`` per line with trimmed length >= ``min_length``."""
    lines = docs.select(_document_key().alias("document"), "text").select(
        "document", posexplode(split_lines("text")).alias("position", "line")
    )
    stripped = btrim("line", lit(WHITESPACE))
    return lines.filter(length(stripped) >= min_length).select(
        "document", "position", unhex(md5(ascii_lower(stripped))).alias("line_hash")
    )
