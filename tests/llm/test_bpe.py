"""Tests for prefix-table BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from segmill.errors import SettingsError
from segmill.llm import bpe
from segmill.llm.bpe import (
    SPLIT_PATTERN,
    PrefixTable,
    Vocabulary,
    decode_documents,
    encode_documents,
)
from segmill.llm.queries import bpe_round_trip
from segmill.llm.tokens import TextEncoder, resolve_tokenizer_path
from segmill.runtime import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    get_physical_plan,
    generate_text,
    read_table_rows,
    collect_sorted_tuples,
)

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(vocabulary):
    return encoding(vocabulary.ranks, SPLIT_PATTERN)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return TextEncoder(lambda: bpe._make_word_encoder(vocabulary))


def encoding(ranks, pattern=r"[\s\S]+"):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def pack_token_ids(ids) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def test_query_matches_tiktoken(spark, corpus_dir, library):
    expected = []
    for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text"):
        ids = library.encode_ordinary(text or "")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), (text or "").encode())
        )
        expected.append((doc_id, len(ids), *digests))
    result_df = bpe_round_trip(spark, corpus_dir)
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("ArrowEvalPython") == 1
    )
    assert collect_sorted_tuples(result_df) == sort_rows(expected)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text(
            st.sampled_from("a's1 \n\t\r\x1c\x85\xa0 　é。.")
            | st.characters(codec="utf-8")
        )
    )
)
def test_encoder_matches_tiktoken_on_arbitrary_text(library, encoder, texts):
    ids = encoder(
        pa.array([text.encode() for text in ["", *texts]], pa.binary())[1:]
    ).to_pylist()
    assert ids == [pack_token_ids(library.encode_ordinary(text)) for text in texts]


@pytest.mark.parametrize("seed", range(20))
def test_overlapping_merges_match_tiktoken(seed):
    rng, ranks = random.Random(seed), dict(BYTE_VOCAB)
    while len(ranks) < 290:
        tokens = encoding(ranks).decode_tokens_bytes(
            encoding(ranks).encode("".join(rng.choices("aab", k=40)))
        )
        idx = rng.randrange(len(tokens) - 1)
        ranks.setdefault(tokens[idx] + tokens[idx + 1], len(ranks))
    table = PrefixTable(Vocabulary.of(ranks))
    reference = encoding(ranks)
    for _ in range(100):
        text = "".join(rng.choices("aab", k=rng.randrange(60)))
        assert table.encode(text.encode()) == reference.encode(text)


def test_incremental_append_matches_tiktoken(vocabulary):
    table = PrefixTable(vocabulary)
    reference = encoding(vocabulary.ranks)
    text = ""
    for character in "internationalization " + generate_text(1, 20):
        table.append(character.encode())
        text += character
        assert table.ids() == reference.encode(text)


def test_replace_reencodes_only_near_the_edit(vocabulary):
    rng = random.Random(0)
    reference = encoding(vocabulary.ranks)
    text = generate_text(2, 1000).encode("ascii", "ignore")
    table = PrefixTable(vocabulary)
    table.append(text)
    for _ in range(60):
        start = rng.choice(
            [0, len(text), rng.randrange(len(text)), rng.randrange(len(text))]
        )
        stop = min(len(text), start + rng.randrange(9))
        replacement = rng.choice([b"", b"the", b" tion"])
        text = text[:start] + replacement + text[stop:]
        assert table.replace(start, stop, replacement) < 100
        assert table.ids() == reference.encode(text.decode())


def test_encode_decode_round_trip(spark, vocabulary):
    decoded_df = decode_documents(
        encode_documents(documents(spark, EDGE_CASE_ROWS), vocabulary), vocabulary
    )
    assert collect_sorted_tuples(decoded_df) == sort_rows(
        (doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS
    )


def test_decode_returns_empty_for_null_ids_and_raises_on_unknown_ids(spark):
    vocabulary = Vocabulary.of(BYTE_VOCAB)
    schema = "doc_id long, ids binary"
    assert collect_sorted_tuples(
        decode_documents(create_small_df(spark, [(1, None)], schema), vocabulary)
    ) == [(1, b"")]
    with pytest.raises(Exception, match="not in the vocabulary"):
        decode_documents(
            create_small_df(spark, [(1, pack_token_ids([300]))], schema), vocabulary
        ).collect()


@pytest.mark.parametrize("ranks", [{b"a": 0}, BYTE_VOCAB | {b"abc": 256}])
def test_rejects_invalid_bpe_vocabularies(ranks):
    with pytest.raises(SettingsError):
        Vocabulary.of(ranks)
