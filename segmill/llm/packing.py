"""Pack documents into training sequences of multiple context sizes (based on Yao et al., 2025)."""

import math
from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, count
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    desc,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from segmill.errors import SettingsError
from segmill.llm import ranges
from segmill.llm.batches import map_batches, iter_slices
from segmill.llm.documents import doc_id, text_bytes
from segmill.llm.tokens import ID_TYPE, TextEncoder
from segmill.runtime import materialize

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, context int, step_id long, rank int"
)

# Bytes counted per document, in addition to its text, when sizing a block.
_ROW_OVERHEAD_BYTES = 64

# Number of pieces per output record batch.
_PIECES_PER_BATCH = 256


class Piece(NamedTuple):
    """A span of ``length`` tokens of a document, beginning at ``start``. Pieces sort by length."""

    length: int
    document: int
    start: int

    def cut(self, offset: int) -> tuple["Piece", "Piece"]:
        return Piece(offset, self.document, self.start), Piece(
            self.length - offset, self.document, self.start + offset
        )


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    end_id: int,
    tiers: Sequence[int] = (128, 512, 2048),
    ranks: int = 8,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Pack each document's token ids, followed by ``end_id``, into sequences of the context sizes in ``tiers``.

    Returns one row per piece: ``doc_id``, its ``start`` in the document, its ``length`` and ``ids``,
    ``doc_tokens``, the ``sequence_id``, its ``offset`` in that sequence, the sequence's ``context`` size, and
    the training ``step_id`` and ``rank`` (out of ``ranks``). Every token belongs to exactly one piece.

    Documents are hash-partitioned into blocks of about ``block_bytes``. This mixes the sources and makes the
    result independent of the input partitioning, unless duplicates of a single row fill a whole block. At most
    one sequence per block is not completely full. The shuffle has at most ``ranges.MOST_RANGES`` partitions;
    beyond that, each task packs several blocks sequentially.

    A null or empty text is encoded as just ``end_id``. Null ids and duplicate rows are packed like any other
    document, extra columns are ignored, and empty input returns no rows.
    """
    if not tiers or min(*tiers, ranks, block_bytes) < 1:
        raise SettingsError("Tiers, ranks and the block size must be positive.")
    schema = to_arrow_schema(StructType.fromDDL(_PIECES_SCHEMA))
    end_token = end_id.to_bytes(ID_TYPE.itemsize, "little")

    def pack_partition(batches):
        sequence_ids, step_ids = (
            count(TaskContext.get().partitionId() << 32) for _ in range(2)
        )
        # Token ids take at most four times the bytes of their text, so only oversized partitions have multiple blocks.
        for block in _iter_encoded_blocks(
            batches, encoder, end_token, ID_TYPE.itemsize * block_bytes
        ):
            for pieces in batched(
                _iter_piece_rows(block, tiers, ranks, sequence_ids, step_ids),
                _PIECES_PER_BATCH,
            ):
                yield pa.record_batch(
                    list(map(list, zip(*pieces, strict=True))), schema=schema
                )

    return map_batches(
        _partition_into_blocks(docs, block_bytes), pack_partition, _PIECES_SCHEMA
    )


def assemble_sequences(pieces: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to the context size and ``lengths`` for the attention mask."""
    sequences = pieces.groupBy("sequence_id", "context", "step_id", "rank").agg(
        sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padding = lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))
    padded = call_function("rpad", ids, col("context") * ID_TYPE.itemsize, padding)
    return sequences.withColumns({"ids": padded, "lengths": col("pieces.length")}).drop(
        "pieces"
    )


def plan_tiers(
    lengths: Sequence[int], tiers: Sequence[int]
) -> Iterator[tuple[int, list[list[Piece]]]]:
    """Yield each context size, longest first, with its packed sequences for the given document lengths.

    Each piece is assigned to the shortest tier it fits in. Each tier uses best-fit bin packing, and its
    remaining gaps are filled with pieces from the shorter tiers.
    """
    sizes = sorted(set(tiers), reverse=True)
    pending = [Piece(length, document, 0) for document, length in enumerate(lengths)]
    for size, next_size in zip(sizes, [*sizes[1:], 0], strict=True):
        pieces = sorted(
            Piece(min(size, length - offset), document, start + offset)
            for length, document, start in pending
            for offset in range(0, length, size)
        )
        pending = [piece for piece in pieces if piece.length <= next_size]
        sequences = _fill_gaps(
            _pack_best_fit(reversed(pieces[len(pending) :]), size), pending
        )
        # The shortest tier cannot defer leftovers from a sequence it unpacked, so they form a final sequence.
        yield size, [*sequences, pending] if pending and not next_size else sequences


def iter_balanced_steps(
    sequences: list[list[Piece]], per_rank: int, ranks: int
) -> Iterator[list[tuple[int, list]]]:
    """Yield steps of (rank, sequence) pairs, with ``per_rank`` sequences per rank. The last step may be partial.

    Attention cost is quadratic in the length of each piece. Each step takes sequences of similar cost and
    assigns them to ranks in snake order to avoid stragglers.
    """
    rank_order = [*range(ranks), *reversed(range(ranks))]
    by_cost = sorted(
        sequences, key=lambda pieces: -sum(piece.length**2 for piece in pieces)
    )
    for step in batched(by_cost, per_rank * ranks):
        yield [
            (rank_order[i % len(rank_order)], sequence)
            for i, sequence in enumerate(step)
        ]


def _partition_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Repartition into one or more blocks per partition, sorted in a deterministic pseudo-random order."""
    rows = docs.select(doc_id(), text_bytes().alias("text")).withColumn(
        "order", xxhash64("doc_id", "text")
    )
    key_sizes = rows.groupBy("order").agg(
        F.sum(F.length("text") + _ROW_OVERHEAD_BYTES).alias("size")
    )
    # Skewed keys, whose rows exceed one block, keep their own totals; all other keys are summed under null.
    skewed_key = when(col("size") > block_bytes, col("order")).alias("order")
    key_sizes = materialize(
        key_sizes.groupBy(skewed_key).agg(F.sum("size").alias("size")),
        total=F.sum("size"),
        heavy=F.count("order"),
    )
    num_partitions = min(
        math.ceil((key_sizes.figures["total"] or 1) / block_bytes), ranges.MOST_RANGES
    )
    if key_sizes.figures["heavy"]:
        # Salt only the ``num_partitions`` largest keys; any other key is smaller than an average partition.
        hot_keys = [
            row.order
            for row in key_sizes.df.dropna()
            .orderBy(desc("size"), "order")
            .take(num_partitions)
        ]
        salted = xxhash64("order", spark_partition_id())
        rows = rows.withColumn(
            "order", when(col("order").isin(hot_keys), salted).otherwise(col("order"))
        )
    return (
        rows.repartition(num_partitions, "order")
        .sortWithinPartitions("order", "doc_id")
        .drop("order")
    )


def _pack_best_fit(
    pieces: Iterable[Piece], size: int
) -> deque[tuple[int, list[Piece]]]:
    """Add each piece to the fullest sequence it fits in. Return (gap, sequence) pairs, fullest first."""
    sequences, gaps = [], []
    for piece in pieces:
        gap_index = bisect_left(gaps, (piece.length,))
        if gap_index == len(gaps):
            gaps.append((size, len(sequences)))
            sequences.append([])
        gap, sequence_index = gaps.pop(gap_index)
        sequences[sequence_index].append(piece)
        insort(gaps, (gap - piece.length, sequence_index))
    return deque((gap, sequences[sequence_index]) for gap, sequence_index in gaps)


def _fill_gaps(
    unfinished: deque[tuple[int, list[Piece]]], fillers: list[Piece]
) -> list[list[Piece]]:
    """Fill each gap with the longest ``fillers`` that fit, splitting a piece only if none fits.

    When the fillers run out, the emptiest sequence is unpacked to supply more.
    """
    finished = []
    while unfinished:
        gap, sequence = unfinished.popleft()
        while gap and (fillers or unfinished):
            if not fillers:
                fillers += sorted(unfinished.pop()[1])
            num_fitting = bisect_right(fillers, gap, key=lambda piece: piece.length)
            if num_fitting:
                piece = fillers.pop(num_fitting - 1)
            else:
                piece, remainder = fillers.pop().cut(gap)
                insort(fillers, remainder)
            sequence.append(piece)
            gap -= piece.length
        finished.append(sequence)
    return finished


def _iter_encoded_blocks(
    batches, encoder: TextEncoder, end_token: bytes, max_bytes: int
) -> Iterator[list[tuple]]:
    """Tokenize a partition and yield size-bounded blocks of (document id, token ids) pairs."""
    block, size = [], 0
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            encoded = encoder(batch["text"][row_slice]).to_pylist()
            for document_id, ids in zip(
                batch["doc_id"][row_slice].to_pylist(), encoded, strict=True
            ):
                if size > max_bytes:
                    yield block
                    block, size = [], 0
                block.append((document_id, ids + end_token))
                size += len(ids) + _ROW_OVERHEAD_BYTES
    yield block


def _iter_piece_rows(
    block: list[tuple], tiers, ranks: int, sequence_ids, step_ids
) -> Iterator[tuple]:
    itemsize = ID_TYPE.itemsize
    for context, sequences in plan_tiers(
        [len(ids) // itemsize for _, ids in block], tiers
    ):
        for step in iter_balanced_steps(sequences, max(tiers) // context, ranks):
            step_id = next(step_ids)
            for rank, sequence in step:
                sequence_id, offset = next(sequence_ids), 0
                for length, document, start in sequence:
                    document_id, ids = block[document]
                    piece = (
                        document_id,
                        start,
                        length,
                        ids[itemsize * start : itemsize * (start + length)],
                    )
                    yield *piece, len(
                        ids
                    ) // itemsize, sequence_id, offset, context, step_id, rank
                    offset += length
