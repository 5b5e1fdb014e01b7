"""Tests for sequence packing: token coverage, padding and load balancing across ranks."""

import random
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from segmill.errors import SettingsError
from segmill.llm import ranges
from segmill.llm.packing import (
    assemble_sequences,
    iter_balanced_steps,
    pack_documents,
    plan_tiers,
)
from segmill.llm.queries import packed_pieces
from segmill.llm.tokens import load_huggingface_encoder, resolve_tokenizer_path
from tests.llm.corpora import (
    documents,
    generate_text,
    read_table_rows,
    collect_sorted_tuples,
)

CONTEXT_LENGTHS = (128, 512, 2048)


@pytest.fixture(scope="module")
def tokenizer():
    hf_tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


@pytest.fixture(scope="module")
def local_encoder():
    return load_huggingface_encoder(resolve_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture
def encoder():
    return load_huggingface_encoder(resolve_tokenizer_path("byte_bpe_50k.json"))


def encode_to_bytes(tokenizer, text) -> bytes:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids)


def check_and_count_padded_sequences(pieces) -> int:
    """Assert that every sequence is contiguous and fits its context length, then count those that need padding."""
    token_counts, context_lengths = Counter(), {}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id] and piece.length > 0
        assert (
            context_lengths.setdefault(piece.sequence_id, piece.context)
            == piece.context
        )
        token_counts[piece.sequence_id] += piece.length
    assert all(
        token_counts[sequence_id] <= context
        for sequence_id, context in context_lengths.items()
    )
    return sum(
        token_counts[sequence_id] < context
        for sequence_id, context in context_lengths.items()
    )


def test_query_packs_every_token_exactly_once(spark, corpus_dir, tokenizer):
    ids_by_doc = defaultdict(list)
    for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text"):
        ids = encode_to_bytes(tokenizer, text) + struct.pack("<I", 1)
        ids_by_doc[doc_id, len(ids) // 4].append(ids)
    pieces = packed_pieces(spark, corpus_dir).collect()
    coverage = Counter()
    for piece in pieces:
        doc_key, stop = (piece.doc_id, piece.doc_tokens), piece.start + piece.length
        assert piece.ids_crc32 in {
            zlib.crc32(ids[4 * piece.start : 4 * stop]) for ids in ids_by_doc[doc_key]
        }
        coverage.update((doc_key, pos) for pos in range(piece.start, stop))
    assert coverage == {
        (key, pos): len(encodings)
        for key, encodings in ids_by_doc.items()
        for pos in range(key[1])
    }
    assert check_and_count_padded_sequences(pieces) <= 1


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.text(
        st.sampled_from("a's1 \n\t\r\x1c\x85\xa0 　é。.") | st.characters(codec="utf-8")
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, local_encoder, text):
    assert local_encoder(pa.array([text.encode()])).to_pylist() == [
        encode_to_bytes(tokenizer, text)
    ]


@pytest.mark.parametrize("seed", range(5))
def test_plan_uses_all_tiers_and_splits_few_documents(seed):
    rng = random.Random(seed)
    lengths = [1 + int(rng.lognormvariate(5.5, 1.3)) for _ in range(3000)]
    plan = dict(plan_tiers(lengths, CONTEXT_LENGTHS))
    pieces = [
        piece
        for sequences in plan.values()
        for sequence in sequences
        for piece in sequence
    ]
    assert all(plan.values()) and sum(piece.length for piece in pieces) == sum(lengths)
    padding = [
        size - sum(piece.length for piece in sequence)
        for size in plan
        for sequence in plan[size]
    ]
    assert min(padding) == 0 and sum(map(bool, padding)) <= 1
    assert any(
        lengths[piece.document] <= 512 for sequence in plan[2048] for piece in sequence
    )
    assert len(pieces) < 1.35 * sum(-(-length // 2048) for length in lengths)


def test_steps_balance_attention_cost_across_ranks():
    rng = random.Random(0)
    sequences = dict(
        plan_tiers([rng.randint(1, 2000) for _ in range(4000)], CONTEXT_LENGTHS)
    )[2048]
    steps = list(iter_balanced_steps(sequences, 2, 4))
    cost_with_idle = 0
    compute_cost = 0
    for step in steps:
        costs = Counter()
        for rank, sequence in step:
            costs[rank] += sum(piece.length**2 for piece in sequence)
        cost_with_idle = cost_with_idle + 4 * max(costs.values())
        compute_cost = compute_cost + sum(costs.values())
    assert (
        sum(map(len, steps)) == len(sequences) and cost_with_idle < 1.01 * compute_cost
    )


def test_result_is_independent_of_partitioning(spark, encoder):
    rows = [(n, generate_text(n, 40)) for n in range(200)] + [
        (7, generate_text(7, 40))
    ] * 9
    results = [
        pack_documents(documents(spark, rows, n), encoder, 1, (16, 64), 2, 20_000)
        for n in (1, 5)
    ]
    assert collect_sorted_tuples(results[0]) == collect_sorted_tuples(results[1])


@pytest.mark.parametrize("partitions", [1, 8])
def test_hot_key_follows_input_partitioning_and_packs_into_bounded_blocks(
    spark, encoder, partitions
):
    rows = [(n, generate_text(n, 40)) for n in range(60)] + [
        (None, generate_text(7, 40))
    ] * 200
    pieces = pack_documents(
        documents(spark, rows, partitions), encoder, 1, (16, 64), 2, 20_000
    ).collect()
    assert check_and_count_padded_sequences(pieces) <= 8 and sum(
        piece.start == 0 for piece in pieces
    ) == len(rows)
    assert len(
        {piece.sequence_id >> 32 for piece in pieces if piece.doc_id is None}
    ) >= min(partitions, 3)


def test_packs_all_tokens_when_blocks_and_hot_keys_outnumber_partitions(
    spark, encoder, tokenizer, monkeypatch
):
    monkeypatch.setattr(ranges, "MOST_RANGES", 2)
    rows = [(n, generate_text(n, 40)) for n in range(100)] + [
        (n, generate_text(n, 40)) for n in range(4)
    ] * 20
    packed_df = pack_documents(documents(spark, rows), encoder, 1, (16, 64), 2, 4_000)
    pieces = packed_df.collect()
    actual_counts = Counter()
    expected_counts = Counter()
    for piece in pieces:
        actual_counts[piece.doc_id] += piece.length
    for doc_id, text in rows:
        expected_counts[doc_id] += len(encode_to_bytes(tokenizer, text)) // 4 + 1
    assert actual_counts == expected_counts and packed_df.rdd.getNumPartitions() == 2
    assert check_and_count_padded_sequences(pieces) < 0.03 * len(
        {piece.sequence_id for piece in pieces}
    )


def test_assembles_and_pads_sequences(spark, encoder, tokenizer):
    pieces_df = pack_documents(
        documents(spark, [(1, "hello world"), (2, None)]), encoder, 1, tiers=(8,)
    )
    (sequence,) = assemble_sequences(pieces_df, pad_id=9).collect()
    assert sequence.ids == encode_to_bytes(tokenizer, "hello world") + struct.pack(
        "<6I", 1, 1, 9, 9, 9, 9
    )
    assert sequence.lengths == [3, 1]


def test_rejects_tokenizers_with_incompatible_pre_tokenization():
    with pytest.raises(SettingsError):
        load_huggingface_encoder(resolve_tokenizer_path("word_bpe_49k.json"))
