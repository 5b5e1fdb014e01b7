"""Tests for Spark physical plans (column pruning, predicate pushdown, shuffles) and checkpoint directories."""

import re
from types import SimpleNamespace

import pytest

from segmill import limits
from segmill.errors import SettingsError
from segmill.operators.quality import audit_labels
from segmill.queries import evaluation, features, quality, scoring, segments
from segmill.queries.inputs import Inputs
from segmill.runtime import get_shared_dir, target_parallelism, new_scratch_path
from segmill.sources.uploads import extract_customer_rows, validate_files


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize(
    "query",
    [
        evaluation.run_agreement,
        features.transform_new_customers,
        scoring.centers_in_original_units,
        scoring.model_change_impact,
        scoring.score_with_model_in_force,
        segments.persona_profiles,
    ],
)
def test_plans_prune_notes_and_avoid_nested_loop_joins_and_python_udfs(
    spark, small_dir, plan_of, query
):
    assert not re.findall(
        "notes|Cartesian|NestedLoop|Python|Arrow", plan_of(query(spark, small_dir))
    )


def test_filters_are_pushed_down_to_scan(spark, small_dir, plan_of):
    assert "EqualTo(run_key," in plan_of(
        Inputs(spark, small_dir).members([], active_only=True)
    )
    assert "LessThanOrEqual(age,100)" in plan_of(
        scoring.score_with_model_in_force(spark, small_dir)
    )


def test_uploaded_files_are_split_into_lines_once(spark, small_dir, plan_of):
    customers_df = extract_customer_rows(
        validate_files(Inputs(spark, small_dir).table("upload_files"))
    )
    filtered_df = customers_df.select("mall_id", "customer_id").filter(
        "customer_id IS NOT NULL"
    )
    assert [
        plan_of(df).count("regexp_replace(content")
        for df in (customers_df, filtered_df)
    ] == [1, 1]


def test_members_join_shuffles_each_side_once(spark, small_dir, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    keys = re.findall(
        r"hashpartitioning\((.*?), \d+\)",
        plan_of(segments.feature_separation(session, small_dir)),
    )
    assert [re.sub(r"#\w+", "", key) for key in keys if "customer_id" in key] == [
        "customer_id"
    ] * 2


@pytest.mark.parametrize("rows", [20_000, 60_000])
def test_label_audit_partition_count_scales_with_row_count(
    spark, plan_of, monkeypatch, rows
):
    monkeypatch.setattr(limits, "TASK_ROWS", 200)
    labels_df = spark.range(rows).selectExpr(
        "id DIV 4 AS customer_id", "string(id % 4) AS run_key"
    )
    shoppers_df = spark.range(50).toDF("customer_id")
    runs_df = spark.range(4).selectExpr("string(id) AS run_key")
    shuffles = re.findall(
        r"hashpartitioning\((.*?), (\d+)\)",
        plan_of(audit_labels(shoppers_df, labels_df, runs_df)),
    )
    assert {
        int(partitions) for keys, partitions in shuffles if "customer_id" in keys
    } == {max(rows // 200, target_parallelism(spark))}


@pytest.mark.parametrize("query", [quality.validate_configs, quality.config_labels])
def test_config_queries_avoid_shuffles_local_scans_and_python_udfs(
    spark, small_dir, plan_of, query
):
    plan = plan_of(query(spark, small_dir))
    assert "candidate_configs" in plan and not re.findall(
        "Exchange|LocalTableScan|Python|Arrow", plan
    )


def test_scratch_path_uses_session_checkpoint_dir(spark, tmp_path):
    get_shared_dir(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert new_scratch_path(session, "job").startswith(f"{tmp_path}/job-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_master_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
