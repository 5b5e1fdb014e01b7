"""Test SimHash near-duplicate detection against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from segmill import limits
from segmill.llm import simhash
from segmill.llm.queries import simhash_components
from segmill.llm.simhash import (
    Variant,
    drop_near_duplicates,
    find_similar_pairs,
    find_near_duplicates,
)
from segmill.operators.relational import graphs
from segmill.runtime import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    sort_rows,
    generate_text,
    read_table_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
    split_words,
)


def fingerprint(text) -> int:
    words = split_words(ascii_lower(text))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def expected_components(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2 and labels[a] != labels[
            b
        ]:
            labels = [labels[a] if label == labels[b] else label for label in labels]
    min_id_by_label = {}
    for doc_id, label in sorted(
        (row[0], label)
        for row, label in zip(rows, labels, strict=True)
        if row[0] is not None
    ):
        min_id_by_label.setdefault(label, doc_id)
    return [
        (row[0], f"{fingerprints[i]:016x}", min_id_by_label.get(labels[i]))
        for i, row in enumerate(rows)
    ]


def test_simhash_components_match_brute_force(spark, corpus_dir):
    rows = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    assert collect_sorted_tuples(simhash_components(spark, corpus_dir)) == sort_rows(
        expected_components(rows)
    )


@pytest.mark.parametrize("distance", range(7))
def test_variants_cover_pairs_within_hamming_distance_at_every_depth(distance):
    rng = random.Random(distance)
    for _ in range(100):
        diff_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, distance))
        )
        variant = Variant()
        for _ in range(3):
            matching_variants = [
                v
                for v in variant.refined(distance)
                if diff_mask & (v.equal | v.wild) == v.wild
            ]
            variant = rng.choice(matching_variants)


@pytest.mark.parametrize(
    ("distance", "bucket"), [(0, 1024), (1, 1024), (2, 1024), (2, 6), (3, 20)]
)
def test_finds_all_similar_pairs_in_skewed_buckets(
    spark, monkeypatch, distance, bucket
):
    monkeypatch.setattr(simhash, "BUCKET_FINGERPRINTS", bucket)
    rng = random.Random(1)
    bits = [0, 1, 5, 17, 31, 32, 33, 40, 50, 62, 63]
    unsigned_values = {
        center ^ sum(1 << b for b in rng.sample(bits, rng.randint(0, 4)))
        for center in (0, 99) * 150
    }
    signed_values = sorted(value - (value >> 63 << 64) for value in unsigned_values)
    pairs_df = find_similar_pairs(
        create_small_df(spark, zip(signed_values), "fingerprint long"), distance
    )
    expected_pairs = [
        (a, b)
        for a, b in combinations(signed_values, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    assert collect_sorted_tuples(pairs_df) == sort_rows(expected_pairs)


def test_edges_are_contracted_until_they_fit_a_single_partition(spark, monkeypatch):
    original_contract = graphs.between_components
    remaining_edge_dfs = []

    def contract_spy(edges, labels):
        remaining_edge_dfs.append(original_contract(edges, labels))
        return remaining_edge_dfs[-1]

    monkeypatch.setattr(graphs, "between_components", contract_spy)
    monkeypatch.setattr(limits, "SINGLE_PARTITION_ROWS", 10)
    rows = [
        (n, f"{generate_text(n % 3, 900)} {generate_text(n, 3)}") for n in range(120)
    ]
    components_df = find_near_duplicates(documents(spark, rows))
    assert remaining_edge_dfs and remaining_edge_dfs[-1].distinct().count() <= 10
    assert collect_sorted_tuples(components_df, "doc_id", "component_id") == sort_rows(
        row[::2] for row in expected_components(rows)
    )


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark, either_route):
    rows = [
        *EDGE_CASE_ROWS[:-2],
        *(
            (100 + n, f"{generate_text(7, 900)} {generate_text(n, 3)}")
            for n in range(25)
        ),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    components = {component for _, _, component in expected_components(rows)}
    assert len(components) < 25
    assert deduplicated_df.dtypes == docs.dtypes
    # Two different texts share doc_id 11, so it appears twice.
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == sort_rows(
        zip([*components, 11])
    )
