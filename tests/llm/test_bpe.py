"""Tests comparing speculative BPE with the tokenizers library."""

import json
import os
import random
from itertools import pairwise, product

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from skyfurrow.llm import bpe
from skyfurrow.llm.merges import Vocabulary
from tests.llm.corpus import (
    make_document,
    create_df,
    make_edge_case_documents,
    add_conflicting_columns,
)


def get_tokenizer_path(name: str = bpe.DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.load_vocabulary(spark, get_tokenizer_path())


def test_encoding_matches_reference_tokenizer_and_round_trips(
    spark, vocabulary, library
):
    rng = random.Random(8)
    fragments = [*"   \n\t'sa1.!é漢\U0001f681\u00a0\x85\x1c\0٣"]
    fragments += ["'ll", "the", "<|endoftext|>", "<|", "да"]
    random_docs = [
        make_document(i, "".join(rng.choices(fragments, k=i % 40))) for i in range(3000)
    ]
    docs = add_conflicting_columns(
        create_df(spark, make_edge_case_documents() + random_docs),
        "Token_Ids",
        "decoded",
    )
    rows = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(make_edge_case_documents()) + len(random_docs)
    for row in rows:
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (row.text or "") and row.row == "mine"


@pytest.mark.parametrize(
    "texts", [[None, ""], ["'"], ["<|endof", "text|>", "a'", "s ", "b"]]
)
def test_tokens_do_not_cross_document_boundaries(spark, vocabulary, library, texts):
    docs = create_df(spark, [make_document(1, text) for text in texts]).coalesce(1)
    actual = bpe.round_trip(docs, vocabulary).select("token_ids", "decoded").collect()
    assert actual == [(library.encode(text or "").ids, text or "") for text in texts]


def test_verification_rejects_exactly_the_incorrect_proposals(vocabulary):
    rng = random.Random(9)
    words = [
        bytes(rng.choices(b"aaeehnrst", k=rng.randint(1, 12))) for _ in range(4000)
    ]
    words += [char * n for char in (b"a", b"=", b"0") for n in range(1, 70)]
    tokens, offsets = vocabulary.propose(pa.array(words))
    proposals = [tokens[start:end].tolist() for start, end in pairwise(offsets)]
    expected_ids = vocabulary.merge_exactly(pa.array(words)).to_pylist()
    incorrect_indices = [i for i, ids in enumerate(expected_ids) if proposals[i] != ids]
    assert vocabulary.refuted(tokens, offsets).tolist() == incorrect_indices
    assert 0 < len(incorrect_indices) < 0.7 * len(words)


def test_tokens_unreachable_by_merges_are_never_proposed(library):
    config = json.loads(library.to_str())
    byte_vocab = {token: i for token, i in config["model"]["vocab"].items() if i < 256}
    merges = [["b", "c"], ["a", "b"], ["ab", "c"], ["a", "a"], ["a", "aa"]]
    merged_vocab = {a + b: 256 + i for i, (a, b) in enumerate(merges)}
    config["model"] |= {"vocab": byte_vocab | merged_vocab, "merges": merges}
    config_json = json.dumps(config | {"added_tokens": []})
    words = ["".join(word) for n in range(1, 6) for word in product("abc", repeat=n)]
    encoded = Vocabulary(config_json).encode_words(pa.array(words, pa.binary()))
    expected = Tokenizer.from_str(config_json).encode_batch(words)
    assert encoded.to_pylist() == [encoding.ids for encoding in expected]


def test_decode_skips_unknown_ids_and_replaces_truncated_utf8(
    spark, vocabulary, library
):
    truncated_ids = library.encode("a \U0001f681").ids[:-1]
    rows = [(None,), ([],), ([64, None, -5, 999_999, 50256],), (truncated_ids,)]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "token_ids array<int>").coalesce(1), vocabulary
    )
    expected = ["", "", "a<|endoftext|>", library.decode(truncated_ids)]
    assert [row.decoded for row in decoded.collect()] == expected


def test_load_vocabulary_rejects_non_byte_level_tokenizers(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(spark, get_tokenizer_path("word_bpe_49k.json"))
