"""Test that shards are complete, contiguous and balanced, and co-locate identical texts where possible."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from segmill.errors import SettingsError
from segmill.llm import ranges
from segmill.llm.queries import balanced_shards
from segmill.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    documents,
    sort_rows,
    get_physical_plan,
    generate_text,
    read_table_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def check_and_get_shard_sizes(rows) -> list[int]:
    """Assert that each shard's slots are contiguous from zero and return the shard sizes in bytes."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += row["size"]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return list(sizes.values())


def test_query_assigns_each_row_once_to_balanced_shards(spark, corpus_dir):
    texts = [
        (doc_id, (text or "").encode())
        for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    rows = balanced_shards(spark, corpus_dir).collect()
    assert sort_rows(row[:3] for row in rows) == sort_rows(
        (n, len(text) + 1, zlib.crc32(text)) for n, text in texts
    )
    assert all(
        row.law == "bytes" and row.grown_shard is None and 0 <= row.shard < 8
        for row in rows
    )
    sizes = check_and_get_shard_sizes(rows)
    tolerance = max([0.04 * sum(sizes) / 8, *(row["size"] for row in rows)])
    assert all(abs(size - sum(sizes) / 8) <= tolerance for size in sizes)


@pytest.mark.parametrize("hot_ids", [True, False])
def test_small_groups_are_colocated_and_hot_key_is_split(spark, hot_ids):
    rows = [
        (
            (n, generate_text(n // 6 + 1, 20))
            if n % 3
            else (n if hot_ids else None, generate_text(0, 20))
        )
        for n in range(6000)
    ]
    sharded_rows = assign_shards(documents(spark, rows), 8).collect()
    sizes = check_and_get_shard_sizes(sharded_rows)
    assert (
        len(sharded_rows) == len(rows)
        and len(sizes) == 8
        and max(sizes) <= 1.04 * sum(sizes) / 8
    )
    shards_by_text = defaultdict(set)
    for row in sharded_rows:
        shards_by_text[row.record.text].add(row.shard)
    assert len(shards_by_text.pop(generate_text(0, 20))) >= 3
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_range_partition_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(ranges, "RANGE_BYTES", 20_000)
    sharded_df = assign_shards(
        documents(spark, [(n, generate_text(n % 2 * n, 30)) for n in range(2000)]), 2
    )
    rows = sharded_df.withColumn("task", spark_partition_id()).collect()
    bytes_per_task = Counter()
    for row in rows:
        bytes_per_task[row.task] += row["size"]
    assert (
        max(bytes_per_task.values()) <= 40_000
        and len(check_and_get_shard_sizes(rows)) == 2
    )


def test_shards_are_written_with_all_columns_and_without_python_udfs(spark, tmp_path):
    docs = with_conflicting_columns(
        documents(spark, [(n, generate_text(n)) for n in range(50)])
    )
    sharded_df = assign_shards(docs, 3)
    assert not any(
        keyword in get_physical_plan(sharded_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_tuples(
        written_df.select("record.*")
    ) == collect_sorted_tuples(docs)
    assert len(check_and_get_shard_sizes(written_df.collect())) == 3


def test_rejects_zero_shards(spark):
    with pytest.raises(SettingsError):
        assign_shards(documents(spark, []), 0)
