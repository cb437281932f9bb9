"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Each task splits its texts into fragments at boundaries that no merge can cross, encodes each distinct fragment once,
and concatenates the token ids. No shuffle is needed, and the vocabulary is serialized in the task closure.
"""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from airshed.llm.batches import with_batch_columns
from airshed.llm.fragments import split_fragments
from airshed.llm.merging import BpeMerger
from airshed.llm.text import null_to_empty
from airshed.llm.vocabulary import Vocabulary


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full ``text`` of each document, adding ``token_ids`` and ``n_tokens``.

    No extra tokens are inserted, and there is no truncation or padding. Special token strings in the text are encoded
    as those tokens. Null and empty texts have no tokens, and invalid UTF-8 is treated as the replacement character.
    """
    return _with_encoding(docs, vocabulary, "token_ids array<int>, n_tokens long")


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens`` as computed by ``encode_documents``, without returning the token ids from the UDF."""
    return _with_encoding(docs, vocabulary, "n_tokens long")


def decode_documents(encoded_docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, keeping special tokens.

    Null and unknown ids are skipped, and a null array decodes to null. Incomplete UTF-8 sequences decode to the
    replacement character.
    """
    tokens = pa.array([*vocabulary.tokens, b""], pa.large_binary())

    def decode_batch(ids: pa.ListArray) -> dict:
        is_known = pc.and_(
            pc.greater_equal(ids.values, 0), pc.less(ids.values, len(tokens))
        )
        token_bytes = tokens.take(
            pc.if_else(is_known, ids.values, None).fill_null(len(tokens) - 1)
        )
        raw_texts = pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, token_bytes), tokens[-1]
        ).to_pylist()
        texts = pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )
        return {"decoded": pc.if_else(ids.is_valid(), texts, None)}

    return with_batch_columns(
        encoded_docs, col("token_ids"), decode_batch, "decoded string"
    )


def encode_texts(texts: Sequence[bytes], merger: BpeMerger) -> pa.ListArray:
    """Return the token ids of each text. The texts must be valid UTF-8."""
    fragments, text_offsets = split_fragments(texts, merger.vocabulary)
    dict_encoded = fragments.dictionary_encode()
    ids_per_fragment = merger.encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(
        ids_per_fragment.offsets.take(text_offsets), ids_per_fragment.values
    )


def _with_encoding(
    docs: DataFrame, vocabulary: Vocabulary, schema_ddl: str
) -> DataFrame:
    merger = BpeMerger(vocabulary)

    def encode_batch(texts: pa.Array) -> dict:
        ids = encode_texts(texts.to_pylist(), merger)
        return {"token_ids": ids, "n_tokens": ids.value_lengths()}

    return with_batch_columns(
        docs,
        make_valid_utf8(null_to_empty("text")).cast("binary"),
        encode_batch,
        schema_ddl,
    )
