"""Near-duplicate detection by SimHash fingerprints (Charikar, 2002) and deletion-variant signatures."""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnull,
    lit,
    struct,
)

from segmill import limits
from segmill.errors import SettingsError
from segmill.llm.batches import apply_text_kernel
from segmill.llm.documents import doc_id, with_join_hint, filter_by_verdicts, text_hash
from segmill.operators.relational.graphs import connected_components
from segmill.operators.relational.joins import lookup_join
from segmill.runtime import Sized, checkpoint, create_small_df, materialize, union_all

# Maximum fingerprints per signature bucket to compare pairwise. Larger buckets are split by longer signatures.
BUCKET_FINGERPRINTS = 1_024

# Expected number of rows sampled from a full bucket during skew detection.
_DRAWS_PER_BUCKET = 32

_BITS = 64
_SEED = 42

# Row n holds the eight bits of the byte n, least significant first.
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


class Variant(NamedTuple):
    """Bit masks matching the fingerprint pairs that agree on the ``equal`` bits and differ on the ``wild`` bits."""

    equal: int = 0
    wild: int = 0

    def refined(self, max_distance: int) -> Iterator["Variant"]:
        """Yield more selective variants that together cover all matching pairs within ``max_distance``.

        If d more bits may differ, then by the pigeonhole principle one of d // 2 + 1 segments of the remaining
        bits differs in at most one bit, so it matches exactly or with one wildcard bit. For even d, the last
        segment needs no wildcards: if every other segment differs in two bits, it must match exactly.
        """
        remaining_distance = max_distance - self.wild.bit_count()
        free_bits = [
            bit for bit in range(_BITS) if not (self.equal | self.wild) >> bit & 1
        ]
        for index, segment in enumerate(
            np.array_split(free_bits, remaining_distance // 2 + 1)
        ):
            bit_masks = [1 << int(bit) for bit in segment]
            equal_mask = self.equal | sum(bit_masks)
            yield Variant(equal_mask, self.wild)
            if 2 * index < remaining_distance:
                yield from (
                    Variant(equal_mask ^ bit, self.wild | bit) for bit in bit_masks
                )

    def signed(self) -> tuple[int, int]:
        """Return both masks as signed 64-bit integers, matching Spark's long type."""
        return tuple(np.array(self, np.uint64).view(np.int64).tolist())


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components of fingerprints within Hamming distance ``max_distance``.

    For every row, returns ``doc_id``, its 64-bit ``fingerprint``, ``component_id`` (the smallest id in its
    group), ``kept`` (true for the row with that id), and ``text_hash``. No matching pair is missed.

    A text shorter than a shingle counts as one shingle. Null, empty and blank texts get fingerprint 0 and are
    matched like any other. Null ids sort last, so ``component_id`` is null only if all ids in the group are null.
    Duplicate rows get identical results, other columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1 or not 0 <= max_distance < _BITS:
        raise SettingsError(
            "Shingles need at least one word, and the distance must be from 0 to 63."
        )
    fingerprint = apply_text_kernel(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )
    rank = struct(isnull("doc_id").alias("nameless"), doc_id(), text_hash())
    fingerprinted = checkpoint(
        docs.select(rank.alias("rank"), fingerprint.alias("node"))
    )
    nodes = checkpoint(
        fingerprinted.groupBy("node").agg(
            F.min("rank").alias("best"), count("*").alias("rows")
        )
    )
    edges = materialize(
        find_similar_pairs(nodes.select("node"), max_distance).selectExpr(
            "0L AS group", "a", "b"
        )
    )
    # All edges belong to one graph, so contract it with joins until it is small enough to label in a single task.
    labels = materialize(
        connected_components(edges, limits.SINGLE_PARTITION_ROWS).drop("group")
    )

    def with_component(df):
        labeled = lookup_join(df, labels, ["node"], "left", width=2)
        return labeled.withColumn("component", coalesce("component", "node"))

    groups = with_component(nodes).groupBy("component")
    groups = groups.agg(F.min("best").alias("best"), F.sum("rows").alias("rows"))
    representatives = materialize(groups.filter("rows > 1").drop("rows"))
    return lookup_join(
        with_component(fingerprinted), representatives, ["component"], "left"
    ).selectExpr(
        "rank.doc_id",
        "node AS fingerprint",
        "coalesce(best, rank).doc_id AS component_id",
        "coalesce(best = rank, true) AS kept",
        "rank.text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_near_duplicates` group, with all its columns."""
    return filter_by_verdicts(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def find_similar_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return all pairs ``a`` < ``b`` within ``max_distance`` bits, given one column of distinct fingerprints.

    Candidates come from an equi-join on signatures and are verified in the join condition, so false
    positives are never emitted. Skewed signatures are excluded from the join: their fingerprints get longer
    signatures from the remaining bits until every bucket is small.
    """
    spark = fingerprints.sparkSession
    initial_masks = [
        struct(*(lit(mask).cast("long") for mask in variant.signed()))
        for variant in Variant().refined(max_distance)
    ]
    entries = fingerprints.select("*", inline(array(*initial_masks))).toDF(
        "fingerprint", "equal", "wild"
    )
    unskewed_dfs = []
    while True:
        entries = entries.selectExpr(
            "*", "xxhash64(equal, wild, fingerprint & equal) AS signature"
        )
        skewed_keys = _find_skewed_signatures(entries, max_distance)
        if not skewed_keys.rows:
            return _join_and_verify_pairs(
                union_all([*unskewed_dfs, entries]), max_distance
            )
        join_keys = ["signature", "equal", "wild"]
        unskewed_dfs.append(
            entries.join(with_join_hint(skewed_keys, 3), join_keys, "left_anti")
        )
        skewed_df = checkpoint(
            entries.join(with_join_hint(skewed_keys, 3), join_keys, "left_semi")
        )
        refinements = [
            (*masks, *variant.signed())
            for masks in skewed_keys.df.select("equal", "wild").distinct().collect()
            for variant in Variant(*(mask % 2**_BITS for mask in masks)).refined(
                max_distance
            )
        ]
        lookup_df = create_small_df(
            spark, refinements, "equal long, wild long, next_equal long, next_wild long"
        )
        entries = lookup_join(
            skewed_df, Sized(lookup_df, len(refinements)), ["equal", "wild"], width=4
        ).selectExpr("fingerprint", "next_equal AS equal", "next_wild AS wild")


def _find_skewed_signatures(entries: DataFrame, max_distance: int) -> Sized:
    """Return the signatures to refine. Bucket sizes are sampled, which affects performance but not results."""
    fraction = min(1.0, _DRAWS_PER_BUCKET / BUCKET_FINGERPRINTS)
    splittable = entries.filter(f"{_BITS} - bit_count(equal) > {max_distance}")
    bucket_counts = (
        splittable.sample(fraction, seed=0)
        .groupBy("signature", "equal", "wild")
        .count()
    )
    return materialize(
        bucket_counts.filter(col("count") > fraction * BUCKET_FINGERPRINTS).drop(
            "count"
        )
    )


def _join_and_verify_pairs(entries: DataFrame, max_distance: int) -> DataFrame:
    """Self-join on signature and return the distinct pairs within ``max_distance``.

    Matching entries have complementary wildcard bits, so an entry with wildcards is needed on only one join side.
    """
    wild_bits = expr("fingerprint & wild")
    flipped_bits = expr("~fingerprint & wild")
    left = entries.filter(wild_bits <= flipped_bits).selectExpr(
        "signature", "fingerprint AS a", "wild = 0 AS mutual"
    )
    right = entries.filter(wild_bits >= flipped_bits).selectExpr(
        "signature", "fingerprint AS b"
    )
    candidates = left.join(right.hint("merge"), "signature")
    matches = candidates.filter(
        f"bit_count(a ^ b) BETWEEN 1 AND {max_distance} AND (a < b OR NOT mutual)"
    )
    return matches.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash: the bits set in over half of the XXH64 hashes of its lowercased shingles."""
    majority_bits = np.zeros((len(texts), _BITS), bool)
    bin_offsets = 256 * np.arange(8)
    for row, text in enumerate(texts.to_pylist()):
        words = text.lower().split()
        shifted_words = [
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
        shingles = map(b" ".join, zip(*shifted_words, strict=False))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        byte_counts = np.bincount(
            (hashes.view(np.uint8).reshape(-1, 8) + bin_offsets).ravel(),
            minlength=8 * 256,
        )
        majority_bits[row] = 2 * (
            byte_counts.reshape(8, 256) @ _BITS_OF_BYTE
        ).ravel() > len(hashes)
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )
