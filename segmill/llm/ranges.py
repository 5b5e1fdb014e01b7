"""Range partitioning with split points chosen from a weighted sample of hexadecimal keys."""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    get,
    lit,
    lpad,
    split,
    when,
    xxhash64,
)

# Target number of bytes for one task to sort.
RANGE_BYTES = 64 << 20

# Maximum number of ranges. Beyond this, ranges grow instead, which bounds the sample size and split point count.
MOST_RANGES = 100_000

# Number of keys to sample per output range.
DRAWS_PER_RANGE = 20


def hex_hash(*columns: Column | str) -> Column:
    """Return a 64-bit hash of ``columns`` as 16 hexadecimal digits."""
    return lpad(F.hex(xxhash64(*columns)), 16, "0")


def weighted_quantiles(
    sample: Sequence[tuple[str, float]], num_ranges: int
) -> list[str]:
    """Return ``num_ranges - 1`` keys that split a (key, weight) sample evenly by weight. Heavy keys may repeat."""
    if not sample:
        return []
    keys, weights = zip(*sorted(sample), strict=True)
    cum_weights = list(accumulate(weights))
    return [
        keys[bisect_right(cum_weights, cum_weights[-1] * i / num_ranges)]
        for i in range(1, num_ranges)
    ]


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array of numbers or hexadecimal keys, sent to Spark as a single literal regardless of length."""
    if not values:
        return array().cast(f"array<{element_type}>")
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def search_sorted(
    key: Column, split_points: Sequence[str], or_equal: bool = True
) -> Column:
    """Count the ascending ``split_points`` that are <= ``key`` (< if ``or_equal`` is false) using binary search."""
    split_array = array_literal(split_points, "string")
    strides = [1 << bit for bit in reversed(range(len(split_points).bit_length()))]

    def advance(index, stride):
        split_point = get(split_array, index + stride - 1)
        return when(
            split_point <= key if or_equal else split_point < key, index + stride
        ).otherwise(index)

    return aggregate(array_literal(strides, "int"), lit(0), advance)
