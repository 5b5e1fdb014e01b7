"""Shared column expressions and filtering helpers for document tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    xxhash64,
)

from segmill import limits
from segmill.runtime import Sized, materialize


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return col("doc_id").cast("long").alias("doc_id")


def text_string() -> Column:
    """Return the ``text`` column as a string, treating null as empty."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_string().cast("binary")


def text_hash() -> Column:
    """Return a hash of the text, used to distinguish rows with duplicate or null ids."""
    return xxhash64(text_bytes()).alias("text_hash")


def record() -> Column:
    """Pack the whole row into a struct so that its column names cannot collide with an operator's own."""
    return struct("*").alias("record")


def get_good_doc_ids(labels: DataFrame) -> DataFrame:
    """Return each ``doc_id`` labelled with ``quality`` 1 and never with 0. Null labels are ignored."""
    min_quality_df = (
        labels.filter("doc_id IS NOT NULL")
        .groupBy(doc_id())
        .agg(F.min("quality").alias("quality"))
    )
    return min_quality_df.filter("quality = 1").select("doc_id")


def with_join_hint(table: Sized, width: int) -> DataFrame:
    """Hint a broadcast join if the table (``width`` values per row) fits the limit, else a sort-merge join."""
    can_broadcast = table.rows * width <= limits.BROADCAST_VALUES
    return broadcast(table.df) if can_broadcast else table.df.hint("merge")


def filter_by_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked ``kept`` in ``verdicts``, matched on ``doc_id`` and ``text_hash``.

    At most one row is kept per join key. Only rejected or duplicate keys are joined, so texts are not shuffled
    unless those keys exceed the broadcast limit.
    """
    key_verdicts_df = verdicts.groupBy(struct("doc_id", "text_hash").alias("key")).agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    flagged_keys = materialize(
        key_verdicts_df.filter("rows > 1 OR NOT kept").drop("rows"),
        repeated=count_if("kept"),
    )
    keyed_df = docs.select(record(), struct(doc_id(), text_hash()).alias("key"))
    kept_df = keyed_df.join(with_join_hint(flagged_keys, 4), "key", "left_anti")
    if num_duplicate_keys := flagged_keys.figures["repeated"]:
        duplicates_df = keyed_df.join(
            with_join_hint(
                Sized(flagged_keys.df.filter("kept"), num_duplicate_keys), 4
            ),
            "key",
            "left_semi",
        )
        kept_df = kept_df.unionByName(duplicates_df.dropDuplicates(["key"]))
    return kept_df.select("record.*")
