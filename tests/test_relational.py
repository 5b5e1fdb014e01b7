"""Tests for salted joins, exact quantiles and graph operators on both small- and large-data code paths."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from segmill.functions.arrays import component_roots
from segmill.operators.relational.graphs import (
    connected_components,
    single_linkage_edges,
)
from segmill.operators.relational.joins import count_duplicates, lookup_join
from segmill.operators.relational.quantiles import describe
from segmill.runtime import create_small_df, materialize
from tests.comparing import assert_same_rows, collect_rows


def expected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_duplicate_counts_are_exact_with_hot_key(spark, either_route, hot):
    df = spark.range(900).selectExpr(
        f"if(id % 3 = 0, {hot}, id % 400) AS key", "nullif(id % 4, 1) AS value"
    )
    assert_same_rows(
        collect_rows(count_duplicates(df, "key")),
        collect_rows(df.groupBy("key", "value").count()),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_standard_join(spark, either_route, how):
    facts_df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 7, nullif(id % 50, 1)) AS key", "id"
    )
    lookup_df = spark.range(60).selectExpr("id % 40 AS key", "id AS value")
    joined_df = lookup_join(facts_df, materialize(lookup_df), ["key"], how)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(facts_df.join(lookup_df, "key", how))
    )


def test_lookup_join_salts_hot_key_across_partitions(spark, large_data_routes):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    facts_df = session.range(900).selectExpr("7L AS key", "id")
    joined_df = lookup_join(
        materialize(facts_df).df, materialize(session.range(10).toDF("key")), ["key"]
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 900
    assert max(partition_sizes) < 400


def test_describe_is_exact_with_nulls_duplicates_and_constants(spark, either_route):
    rng = np.random.default_rng(0)
    groups = {
        "smooth": rng.normal(1e6, 1, 401).tolist(),
        "hot": [5.0] * 300 + rng.normal(5, 9, 200).tolist() + [None] * 9,
        "constant": [0.1] * 7,
        "steps": [10.0, 20.0, 30.0, 40.0, 50.0],
        "empty": [None],
    }
    rows = [(key, x) for key, values in groups.items() for x in values]
    df = create_small_df(spark, rows, "key string, x double")
    stats_by_key = {row.key: row for row in describe(df, ["x"], ["key"]).collect()}
    assert stats_by_key.pop("empty")[2:] == (0, 1, *[None] * 7)
    assert (stats_by_key["constant"].mean, stats_by_key["constant"].squares) == (0.1, 0)
    for key, row in stats_by_key.items():
        non_null = np.array([x for x in groups[key] if x is not None])
        assert (row.present, row.missing) == (len(non_null), groups[key].count(None))
        assert [row.min, row.q1, row.median, row.q3, row.max] == pytest.approx(
            np.percentile(non_null, [0, 25, 50, 75, 100]), rel=1e-14
        )
        assert (row.mean, row.squares) == pytest.approx(
            (non_null.mean(), non_null.var() * len(non_null))
        )


def test_component_roots_of_shuffled_chains():
    rng = np.random.default_rng(1)
    for _ in range(50):
        chain = rng.permutation(60)
        edge_mask = rng.random(59) < 0.9
        a, b = chain[:-1][edge_mask], chain[1:][edge_mask]
        expected = expected_components(range(60), zip(a, b, strict=True))
        assert component_roots(60, a, b).tolist() == list(expected.values())


def test_connected_components_of_chain_star_and_random_graphs(spark, either_route):
    rng = np.random.default_rng(2)
    chain = rng.permutation(120).tolist()
    graphs = {
        0: list(zip(chain, chain[1:], strict=False)),
        1: [(50, leaf) for leaf in range(-40, 100)],
        2**40: [*map(tuple, rng.integers(0, 90, (50, 2)).tolist()), (500, 500)],
    }
    rows = [(group, *edge) for group, edges in graphs.items() for edge in edges]
    expected = [
        (group, *node_and_root)
        for group, edges in graphs.items()
        for node_and_root in expected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    ]
    components_df = connected_components(
        materialize(create_small_df(spark, rows, "group long, a long, b long"))
    )
    assert sorted(components_df.collect()) == sorted(expected)


def test_single_linkage_stops_after_requested_merges(spark, either_route):
    a, b = np.triu_indices(16, 1)
    distances = np.random.default_rng(3).random(len(a)) + np.where(b >= 10, b, 0)
    edges_df = spark.createDataFrame(pa.table({"a": a, "b": b, "distance": distances}))
    linkage_edges = single_linkage_edges(edges_df, merges=13).collect()
    assert list(expected_components(range(16), linkage_edges).values()) == [0] * 14 + [
        14,
        15,
    ]
