"""Plan shape of every batch job: no Python UDFs, no cartesian products, pruned scans."""

from __future__ import annotations

import re

import pytest

from tavola import jobs

# Jobs that run actions while building their result (writes, merges, streams, model fits).
ACTING = (
    "ingest_", "clean_customer_orders", "clean_runner_orders", "clean_delivery_types", "delivery_quarantine",
    "sink_", "ratings_table", "ratings_upsert", "ratings_delivery_report", "members_enrolment_merge",
    "stream_", "_model", "customer_segments", "dish_recommendations", "_batch_run",
    "order_history_build", "topping_demand_forecast",
)
PLAIN = sorted(
    name[: -len("_job")]
    for name in dir(jobs)
    if name.endswith("_job") and not any(tag in name for tag in ACTING)
)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN)
def test_plan_has_no_python_or_cartesian_steps(spark, small, name):
    plan = plan_text(getattr(jobs, f"{name}_job")(spark, small))
    for step in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert step not in plan, f"{name} plans {step}"


def test_scans_are_pruned(spark, small):
    plan = jobs.orders_volume_by_hour_job(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<pizza_id:int,order_time:timestamp_ntz>" in plan
    plan = jobs.promo_points_job(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(order_date,2021-01-31)" in plan


def test_nightly_delivery_run_deals_tables_by_order_only_once(spark, small, monkeypatch):
    plans = {}
    monkeypatch.setattr(jobs, "_publish", lambda spark, store, results: plans.update((name, plan_text(df)) for name, df in results.items()))
    jobs.delivery_batch_run_job(spark, small)
    for name in ("orders_max_delivered_size", "orders_change_split", "delivery_speed", "pricing_revenue"):
        assert not re.search(r"hashpartitioning\(order_id#\d+L, \d+\), ENSURE_REQUIREMENTS", plans[name]), f"{name} shuffles by order again"
    assert not re.search(r"Exchange hashpartitioning\(coalesce\(pizza_id", plans["ingredient_line_labels"]), "lines are sent to their labels"
