"""Shards of nearly equal bytes, cut at splitters from size-weighted samples. Only built-in functions run."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    monotonically_increasing_id,
    rand,
    row_number,
    substring,
)

from segmill.errors import SettingsError
from segmill.llm import ranges
from segmill.llm.documents import doc_id, record, text_bytes
from segmill.runtime import checkpoint, materialize, target_parallelism

# A key is the hash of the text, which names the group of equal texts, followed by the hash of the id.
_GROUP_DIGITS = 16

# Sorts after every hexadecimal digit, so it turns a group's name into a splitter just behind the group.
_GROUP_END_SENTINEL = "G"

# An overfull range is cut into at least so many parts.
_MIN_RANGES = 32

# Less data than this is not worth a task of its own.
_MIN_RANGE_BYTES = 1 << 20


@dataclass
class _KeyRange:
    """The records from key ``low`` to key ``high``, after ``start`` bytes of records with lower keys."""

    low: str
    high: str
    rows: int
    size: int
    start: int

    @property
    def is_one_group(self) -> bool:
        return self.low[:_GROUP_DIGITS] == self.high[:_GROUP_DIGITS]

    def shard(self, shard_bytes: float) -> int:
        return int((self.start + self.size / 2) / shard_bytes)

    def overhang(self, shard_bytes: float) -> float:
        """How far the range reaches out of its shard's ideal share, in bytes."""
        begin = self.shard(shard_bytes) * shard_bytes
        return max(begin - self.start, self.start + self.size - begin - shard_bytes)


def assign_shards(
    docs: DataFrame,
    shards: int,
    tolerance: float = 0.001,
    group_tolerance: float = 0.02,
) -> DataFrame:
    """Deal the documents into ``shards`` ranges of a pseudo-random order, with nearly equal bytes.

    Returns each row as the struct ``record``, with its ``size`` (bytes of text plus one; null counts as
    empty), its ``shard`` and its ``slot`` there, numbered from 0 without gaps. Each partition of the result
    is a bounded, sorted stretch of one shard. An empty table gives no rows.

    A shard boundary misses its ideal place by at most ``tolerance`` of a shard, unless it would part equal
    texts. These stay together if that moves it by at most ``group_tolerance`` of a shard or half the largest
    record; heavier groups are cut between ids, and even between repeats of one row if need be. Null ids
    are placed like any other.

    Splitters are quantiles of a sample drawn in proportion to size. The ranges are then weighed exactly, and
    those that are too large for a task or overhang a boundary are sampled and subdivided in turn.
    """
    if shards < 1:
        raise SettingsError("There must be at least one shard.")
    key = concat(ranges.hex_hash(text_bytes()), ranges.hex_hash(doc_id())).alias("key")
    keyed = docs.select(
        record(), key, (length(text_bytes()).cast("long") + 1).alias("size")
    )
    return _balance_shards(keyed, shards, tolerance, group_tolerance)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new folder, as Parquet files under ``shard=<n>``."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _balance_shards(
    keyed: DataFrame, shards: int, tolerance: float, group_tolerance: float
) -> DataFrame:
    ledger = materialize(
        keyed.drop("record"), total=F.sum("size"), largest=F.max("size")
    )
    total = ledger.figures["total"] or 1
    largest = ledger.figures["largest"] or 1
    shard_bytes = total / shards
    task_bytes = min(
        ranges.RANGE_BYTES,
        max(_MIN_RANGE_BYTES, total / target_parallelism(keyed.sparkSession)),
    )
    task_bytes = max(task_bytes, total / ranges.MOST_RANGES)

    def parts_needed(part: _KeyRange) -> int:
        slack = (
            max(group_tolerance * shard_bytes, largest / 2)
            if part.is_one_group
            else tolerance * shard_bytes
        )
        overfull = part.size > 2 * task_bytes or part.overhang(shard_bytes) > slack
        return (
            max(_MIN_RANGES, math.ceil(part.size / task_bytes))
            if overfull and part.rows > 1
            else 0
        )

    parts = _compute_range_sizes(ledger.df, [])
    while any(
        needed := [parts_needed(part) if part.low < part.high else 0 for part in parts]
    ):
        parts = _compute_range_sizes(
            ledger.df, _subdivide_ranges(ledger.df, parts, needed)
        )
    if not (repeated := [part.low for part in parts if parts_needed(part)]):
        return _assign_positions(keyed, parts, shard_bytes, task_bytes)

    # What is still overfull are repeats of one row. They are stored under keys of their own, which then hold.
    is_repeat = col("key").isin(repeated)
    own_key = concat(
        substring("key", 1, _GROUP_DIGITS),
        ranges.hex_hash("key", monotonically_increasing_id()),
    )
    repeats = checkpoint(keyed.filter(is_repeat).withColumn("key", own_key))
    return _balance_shards(
        keyed.filter(~is_repeat).unionByName(repeats),
        shards,
        tolerance,
        group_tolerance,
    )


def _compute_range_sizes(ledger: DataFrame, splitters: list[str]) -> list[_KeyRange]:
    """The ranges between the splitters that hold any records, in order."""
    loads = ledger.groupBy(ranges.search_sorted(col("key"), splitters)).agg(
        F.min("key"), F.max("key"), F.count("*"), F.sum("size")
    )
    parts, start = [], 0
    for _, low, high, rows, size in sorted(loads.collect()):
        parts.append(_KeyRange(low, high, rows, size, start))
        start += size
    return parts


def _subdivide_ranges(
    ledger: DataFrame, parts: list[_KeyRange], needed: list[int]
) -> list[str]:
    """The splitters between the ranges, plus sampled ones that cut each range into its ``needed`` parts."""
    splitters = [part.low for part in parts[1:]]
    rates = [
        ranges.DRAWS_PER_RANGE * count / part.size
        for part, count in zip(parts, needed, strict=True)
    ]
    ranged = ledger.withColumn("range", ranges.search_sorted(col("key"), splitters))
    rated = ranged.withColumn(
        "rate", get(ranges.array_literal(rates, "double"), "range")
    )
    drawn = rated.filter(rand(len(parts)) < col("size") * col("rate"))
    samples = {number: [] for number, count in enumerate(needed) if count}
    for number, key, weight in drawn.selectExpr(
        "range", "key", "greatest(size, 1 / rate)"
    ).collect():
        samples[number].append((key, weight))

    for number, sample in samples.items():
        # Cutting at the highest key as well makes progress even if the sample is empty.
        keys = [*ranges.weighted_quantiles(sample, needed[number]), parts[number].high]
        if parts[number].is_one_group:
            splitters += keys
        else:
            splitters += [
                key[:_GROUP_DIGITS] + end
                for key in keys
                for end in ("", _GROUP_END_SENTINEL)
            ]
    return sorted(set(splitters))


def _assign_positions(
    keyed: DataFrame, parts: list[_KeyRange], shard_bytes: float, task_bytes: float
) -> DataFrame:
    """Give neighboring ranges of a shard to one task until it is full, and number the records there."""
    splitters = []
    shards = [parts[0].shard(shard_bytes) if parts else 0]
    first_slots = [0]
    load = slot = 0
    for part in parts:
        shard = part.shard(shard_bytes)
        if shard != shards[-1] or (load and load + part.size > task_bytes):
            load, slot = 0, slot if shard == shards[-1] else 0
            splitters.append(part.low)
            shards.append(shard)
            first_slots.append(slot)
        load, slot = load + part.size, slot + part.rows

    ranged = keyed.withColumn("range", ranges.search_sorted(col("key"), splitters))
    position = row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    return ranged.repartitionById(len(shards), "range").select(
        "record",
        "size",
        get(ranges.array_literal(shards, "int"), "range").alias("shard"),
        (get(ranges.array_literal(first_slots, "long"), "range") + position).alias(
            "slot"
        ),
    )
