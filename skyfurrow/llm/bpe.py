"""Byte-level BPE encoding (speculative, with verification) and decoding."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfurrow.llm.batches import (
    make_batch_udf,
    to_list_array,
    counts_to_offsets,
    iter_slices,
    to_struct_array,
    utf8_bytes,
)
from skyfurrow.llm.columns import to_valid_utf8, with_struct_fields
from skyfurrow.llm.merges import Vocabulary
from skyfurrow.llm.pretokens import character_classes, split_words

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Within a batch of up to this many bytes of text, each distinct word is encoded only once.
_TEXT_AT_ONCE = 8 << 20


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """Read a tokenizer file from any path that Spark can open.

    Defaults to `DEFAULT_TOKENIZER` in the local directory given by ``TOKENIZER_DIR``.
    """
    if path is None:
        with open(
            os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER), "rb"
        ) as file:
            return Vocabulary(file.read())
    return Vocabulary(bytes(spark.read.format("binaryFile").load(path).first().content))


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column matching the tokenizers library's output for the full text.

    The distinct words in a batch are tokenized speculatively by greedy longest match. A vectorized
    check verifies every adjacent token pair, and only words that fail fall back to iterative
    merging. Special tokens in the text map to their ids, but none are inserted.

    Null and empty texts produce no tokens. Duplicate rows are each encoded, empty input gives empty
    output, and an existing ``token_ids`` column is replaced.
    """
    encoder = _make_encoder(vocabulary)
    encode_udf = make_batch_udf(
        docs.sparkSession,
        lambda texts: to_struct_array(token_ids=encoder(texts)),
        "token_ids array<int>",
        _TEXT_AT_ONCE,
    )
    return with_struct_fields(docs, encode_udf(to_valid_utf8(text_col)))


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids, including special tokens, into a ``decoded`` text column.

    Null and unknown ids are skipped, invalid UTF-8 is replaced with U+FFFD, and a null array
    decodes to an empty string.
    """
    decoder = _make_decoder(vocabulary)
    decode_udf = make_batch_udf(
        df.sparkSession,
        lambda ids: to_struct_array(decoded=decoder(ids)),
        "decoded string",
    )
    return with_struct_fields(df, decode_udf(F.col(ids_col)))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Run `encode` and then `decode`, using one Python worker per task instead of two."""
    encoder = _make_encoder(vocabulary)
    decoder = _make_decoder(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return to_struct_array(
            token_ids=ids, decoded=pa.concat_arrays(map(decoder, iter_slices(ids)))
        )

    return_type = "token_ids array<int>, decoded string"
    udf = make_batch_udf(
        docs.sparkSession, encode_and_decode, return_type, _TEXT_AT_ONCE
    )
    return with_struct_fields(docs, udf(to_valid_utf8(text_col)))


def _make_encoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.ListArray]:
    char_classes = character_classes()

    def encode_batch(texts: pa.Array) -> pa.ListArray:
        parts = (
            split_words(part, char_classes, vocabulary.special)
            for part in iter_slices(texts)
        )
        words, word_counts = zip(*parts)
        word_dict = pc.dictionary_encode(pa.concat_arrays(words))
        id_chunks = [
            vocabulary.encode_words(part) for part in iter_slices(word_dict.dictionary)
        ]
        ids = (
            pa.chunked_array(id_chunks, pa.list_(pa.int32()))
            .combine_chunks()
            .take(word_dict.indices)
        )
        text_offsets = ids.offsets.to_numpy()[
            counts_to_offsets(np.concatenate(word_counts))
        ]
        return to_list_array(ids.values, np.diff(text_offsets))

    return encode_batch


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.ListArray], pa.Array]:
    token_bytes = pa.array([*vocabulary.spellings, b""], pa.binary())
    unknown_id = len(token_bytes) - 1

    def decode_batch(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        lookup_ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, offsets = utf8_bytes(token_bytes.take(lookup_ids))
        bounds = offsets[
            counts_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        texts = (
            text.tobytes().decode(errors="replace")
            for text in np.split(data, bounds[1:-1])
        )
        return pa.array(texts, pa.string())

    return decode_batch
