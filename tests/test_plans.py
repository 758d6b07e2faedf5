"""The physical plans have the shape the jobs rely on at scale."""

from playlens.operators import factors as Fa
from playlens.operators import stats
from playlens.plans.aliases import load_alias_map, load_resolved_plays
from playlens.plans.statistics import load_plays
from playlens.sources.plays import valid_plays
from playlens.sources.tables import read_table
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_alias_lookup_is_a_broadcast_join(spark):
    text = plan(load_resolved_plays(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text and "LeftOuter" in text
    assert "SortMergeJoin" not in text


def test_parsing_stays_in_the_jvm_and_scans_only_needed_columns(spark):
    lines = read_table(spark, data_dir("sf0.001"), "play_lines")
    text = plan(stats.plays_by_user(valid_plays(lines)))
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "landed_at" not in text.split("ReadSchema")[1].split("\n")[0]
    assert "HashAggregate" in text and "partial_sum" in text


def test_user_total_histogram_aggregates_partially_twice(spark):
    text = plan(stats.user_total_histogram(load_plays(spark, data_dir("sf0.001"))))
    assert text.count("partial_") >= 2


def test_top_k_is_a_per_task_top_k(spark):
    # Made-up factors.
    users = spark.createDataFrame([(1, [1.0, 0.0])], "id INT, features ARRAY<FLOAT>")
    items = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(20)], "id INT, features ARRAY<FLOAT>")
    text = plan(Fa.top_k_for_user(users, items, 1, 3))
    assert "TakeOrderedAndProject" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_alias_map_aggregates_before_the_shuffle(spark):
    text = plan(load_alias_map(spark, data_dir("sf0.001")))
    assert "partial_max_by" in text
