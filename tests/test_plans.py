"""Plan checks: filters reach the scan, and statistics and scoring stay in the JVM."""

from __future__ import annotations

import pytest

from cinerank.plans import saved_model, statistics


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    statistics.item_rating_stats, statistics.dataset_counts, statistics.item_yearly_counts,
    saved_model.join_actual_predicted, saved_model.rmse_saved_model, saved_model.pick_best_rank,
    
])
def test_no_python_evaluation(spark, sf001, job):
    plan = physical_plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_star_filter_and_columns_reach_the_scan(spark, sf001):
    plan = physical_plan(statistics.item_rating_stats(spark, sf001))
    assert "GreaterThanOrEqual(rating,1)" in plan and "LessThanOrEqual(rating,5)" in plan
    assert "ReadSchema: struct<item_id:bigint,rating:int>" in plan


def test_scoring_joins_both_vector_tables(spark, sf001):
    plan = physical_plan(saved_model.join_actual_predicted(spark, sf001))
    assert plan.count("Join") >= 2
