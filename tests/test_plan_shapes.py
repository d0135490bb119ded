"""Test the physical plan properties that queries need to scale to large tables."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.helpers import get_physical_plan, collect_rows
from topicloom.operators.ranking import add_global_rank
from topicloom.plans import fits, models, scores, stories, vectors, words
from topicloom.runtime import get_shared_dir, ensure_min_partitions


@pytest.mark.parametrize(
    "query",
    [
        scores.log_density,
        scores.responsibilities,
        scores.mahalanobis,
        vectors.vector_file_audit,
        models.collapse_audit,
        models.kmeans_mixture_agreement,
        words.multi_topic_words,
        stories.topic_keywords,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_single_arrow_udf_eval_and_no_cross_join(spark, data_dir, query):
    plan = get_physical_plan(query(spark, data_dir))
    assert plan.count("ArrowEvalPython") == 1
    assert not any(
        node in plan for node in ("BatchEvalPython", "NestedLoop", "Cartesian")
    )


def test_scoring_prunes_columns_and_pushes_down_filters_without_shuffle(
    spark, data_dir
):
    plan = get_physical_plan(scores.soft_scores(spark, data_dir))
    assert "ReadSchema: struct<point_id:bigint,word:string,x:double,y:double>" in plan
    assert "GreaterThan(x,-Infinity)" in plan and "Exchange" not in plan


def test_score_filter_does_not_duplicate_udf_or_block_predicate_pushdown(
    spark, data_dir
):
    assigned_df = scores.hard_assign(spark, data_dir)
    plan = get_physical_plan(assigned_df.filter("component = 3 AND vector_id = 7"))
    above_udf, below_udf = plan.split("ArrowEvalPython")
    assert "= 3" in above_udf and "= 7" in below_udf


def test_weighted_moments_shuffles_only_partial_sums(spark, data_dir):
    plan = get_physical_plan(fits.weighted_moments(spark, data_dir))
    assert "Exchange" not in plan[plan.index("MapInArrow") :]


@pytest.mark.parametrize("query", [words.topic_top_words, stories.topic_top_stories])
def test_top_n_applies_partial_limit_before_shuffle(spark, data_dir, query):
    assert "row_number(), 10, Partial" in get_physical_plan(query(spark, data_dir))


def test_ensure_min_partitions_repartitions_only_when_too_few(spark):
    assert "Exchange" in get_physical_plan(
        ensure_min_partitions(spark.range(100, numPartitions=1))
    )
    assert "Exchange" not in get_physical_plan(
        ensure_min_partitions(spark.range(100, numPartitions=64))
    )


def test_global_ranks_are_consecutive_across_range_partitions(spark):
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    try:
        ranked_df = add_global_rank(spark.range(500), [F.desc("id")])
    finally:
        spark.conf.unset(conf_key)
    assert sorted(collect_rows(ranked_df)) == [(i, 500 - i) for i in range(500)]
    assert collect_rows(add_global_rank(spark.range(0), ["id"])) == []


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:/shared/"}, sparkContext=yarn_context
    )
    assert get_shared_dir(configured_session) == "hdfs:/shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=yarn_context))
