"""Stored tables, keyed merges, landing loads and stream restarts."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tavola import jobs, schemas
from tavola.plans import loyalty
from tavola.plans.cleansing import clean_customer_orders
from tavola.sources.feeds import Feeds, SchemaMismatch, check_schema
from tavola.sources.landing import LandingLoader
from tavola.sources.store import TableStore
from tavola.sources.text_rows import inline_table


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_replace_is_versioned_and_append_matches_by_name(spark):
    store = TableStore(spark, "store_test")
    first = spark.createDataFrame([(1, "a")], "id int, v string")
    store.replace(first, "t")
    location = store.location("t")
    store.replace(spark.createDataFrame([(2, "b")], "id int, v string"), "t")
    assert rows(store.table("t")) == [(2, "b")]
    assert store.location("t") != location
    assert rows(spark.read.parquet(location)) == [(1, "a")]
    store.append(spark.createDataFrame([("c", 3)], "v string, id int"), "t")
    assert rows(store.table("t")) == [(2, "b"), (3, "c")]


def test_failed_replace_all_keeps_previous_tables(spark):
    store = TableStore(spark, "store_test")
    store.replace(spark.createDataFrame([(1,)], "id int"), "kept")
    bad = spark.createDataFrame([(0,)], "id int").select(F.raise_error(F.lit("boom")).alias("id"))
    with pytest.raises(Exception):
        store.replace_all({"kept": spark.createDataFrame([(9,)], "id int"), "broken": bad})
    assert rows(store.table("kept")) == [(1,)]


def test_landing_loader_survives_restart(spark, small, scratch):
    folder = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    landing = os.path.join(folder, "in")
    lines = Feeds(spark, small).customer_orders
    part = F.coalesce(F.pmod("order_id", F.lit(10)), F.lit(0))
    loader = LandingLoader(
        spark, "customer_orders", landing, os.path.join(folder, "out"), os.path.join(folder, "ck"), clean_customer_orders
    )
    for n in range(4):
        lines.where(part == n).coalesce(1).write.mode("append").parquet(landing)
    loader.run()
    loaded_first = loader.read().count()
    for n in range(4, 10):
        lines.where(part == n).coalesce(1).write.mode("append").parquet(landing)
    loader.run()
    loader.run()
    assert loaded_first == lines.where(part < 4).count()
    assert rows(loader.read()) == rows(clean_customer_orders(lines))


def test_streams_rerun_without_doubling(spark, small):
    spark.conf.set(jobs.ENVIRONMENT_SETTING, "rerun")
    first = rows(jobs.stream_order_lines_ingest_job(spark, small))
    assert rows(jobs.stream_order_lines_ingest_job(spark, small)) == first
    counts = rows(jobs.stream_runner_delivered_counts_job(spark, small))
    assert rows(jobs.stream_runner_delivered_counts_job(spark, small)) == counts
    assert counts == rows(jobs.orders_delivered_by_runner_job(spark, small))
    spark.conf.unset(jobs.ENVIRONMENT_SETTING)


KEPT_STREAMS = {
    "stream_runner_delivered_counts": "runner_orders", "stream_hourly_pizza_counts": "customer_orders",
    "stream_loyalty_points": "purchases", "stream_daily_active_cards": "purchases", "stream_latest_ratings": "runner_ratings",
}


def test_a_late_line_corrects_its_alert(spark, scratch):
    root = tempfile.mkdtemp(prefix="feeds-", dir=scratch)
    order = lambda time: inline_table(spark, [("1", "5", "1", None, None, f"2021-01-01 {time}:00")], schemas.CUSTOMER_ORDERS)
    order("10:00").write.parquet(f"{root}/customer_orders.parquet")
    delivery = [("1", "7", "2021-01-01 10:45:00", "5km", "9", None)]
    inline_table(spark, delivery, schemas.RUNNER_ORDERS).write.parquet(f"{root}/runner_orders.parquet")
    for minutes in (45, 75):
        (alert,) = jobs.stream_slow_pickup_alerts_job(spark, root).collect()
        assert alert.minutes_late == minutes
        order("09:30").write.mode("append").parquet(f"{root}/customer_orders.parquet")


def test_rows_that_wait_for_the_other_stream_take_no_memory(spark, scratch):
    """Lines and deliveries match whichever comes first, and waiting rows are kept in files instead of streaming state."""
    root = tempfile.mkdtemp(prefix="feeds-", dir=scratch)
    for orders_in, deliveries_in in (((1, 1), (2,)), ((2,), (1, 1)), ((3,), (3,))):
        lines = [(str(i), "5", "1", None, None, "2021-01-01 10:00:00") for i in orders_in]
        inline_table(spark, lines, schemas.CUSTOMER_ORDERS).write.mode("append").parquet(f"{root}/customer_orders.parquet")
        sent = [(str(i), "7", "2021-01-01 10:45:00", "5km", "9", None) for i in deliveries_in]
        inline_table(spark, sent, schemas.RUNNER_ORDERS).write.mode("append").parquet(f"{root}/runner_orders.parquet")
        matched = jobs.stream_order_delivery_match_job(spark, root)
        alerts = jobs.stream_slow_pickup_alerts_job(spark, root)
    assert sorted(r.order_id for r in matched.collect()) == [1, 1, 2, 3]
    assert sorted(r.order_id for r in alerts.collect()) == [1, 2, 3]
    for job, query in (("order_delivery_match", "matched_deliveries"), ("slow_pickups", "ordered_pickups")):
        checkpoint = jobs._stream_paths(spark, job, root).checkpoint(query)
        assert os.path.isdir(f"{checkpoint}/commits") and not os.path.exists(f"{checkpoint}/state")


def test_declared_schema_is_enforced(spark, scratch):
    path = os.path.join(tempfile.mkdtemp(prefix="feeds-", dir=scratch), "menu.parquet")
    spark.createDataFrame([("1", "sushi", "10")], "product_id string, product_name string, price string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        check_schema(spark.read.parquet(path).schema, schemas.MENU, "menu")
    with pytest.raises(SchemaMismatch):
        Feeds(spark, os.path.dirname(path), strict=True).menu


def test_points_and_fees_follow_their_parameters(spark):
    bought = spark.createDataFrame([("a", datetime.date(2021, 1, 1), 1), ("a", datetime.date(2021, 1, 2), 2)], "customer_id string, order_date date, product_id bigint")
    menu = spark.createDataFrame([(1, "soup", 3), (2, "rice", 5)], "product_id bigint, product_name string, price bigint")
    assert loyalty.loyalty_points(bought, menu, ("soup",), rate=2, multiplier=4).first().points == 3 * 2 * 4 + 5 * 2
    members = spark.createDataFrame([("a", datetime.date(2021, 1, 2))], "customer_id string, join_date date")
    assert loyalty.promo_points(bought, menu, members, bonus_dishes=("none",), rate=2, multiplier=4).first().points == 3 * 2 + 5 * 2 * 4
