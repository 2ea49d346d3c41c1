"""Physical plans keep the properties the engine relies on at scale."""

from pyspark.sql import functions as F

from marquee.plans import dashboard, ingest, recommendations, trailers


def executed_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_n_keeps_a_partial_limit_before_the_shuffle(spark, sf001):
    plan = dashboard.top_view_rate(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2


def test_top_comments_never_ship_a_whole_thread(spark, sf001):
    plan = trailers.video_top_comments(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2


def test_first_copies_combine_on_the_map_side(spark, sf001):
    plan = ingest.catalog(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "partial_min_by" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    df = dashboard.weekly_trend(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "episode_launch_details" not in plan and "run_time" not in plan


def test_neighbour_search_forms_no_pairs(spark, odd):
    plan = executed_plan(recommendations.movie_neighbors(spark, odd))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert plan.count("FlatMapCoGroupsInPandas") == 1


def test_period_table_is_broadcast_once_measured(spark, sf001):
    df = dashboard.latest_chart_row(spark, sf001).select(F.count(F.lit(1)))
    assert "BroadcastHashJoin" in executed_plan(df)
