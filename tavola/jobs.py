"""Runnable jobs: every query bound to a folder of feeds.

Each job takes a SparkSession and the folder holding the feeds (one Parquet
dataset per table, named after the table) and returns the query's result as a
DataFrame.  Jobs that keep a table (cleaned feeds, reports, merged tables)
write it to the session catalog through `TableStore` in the `delivery` or
`loyalty` namespace and return the stored table read back.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola import schemas
from tavola.operators.layout import dealt_by, tasks_for
from tavola.plans import cleansing, delivery, forecast, history, ingredients, loyalty, orders, pricing, ratings, receipts, reports, what_if
from tavola.sources.feeds import Feeds, read_feed
from tavola.sources.keyed import source_tag
from tavola.sources.store import TableStore

log = logging.getLogger(__name__)

DELIVERY = "delivery"
LOYALTY = "loyalty"

# Optional session setting naming the environment (dev, test, prod...) whose
# stored tables a job reads and writes; it suffixes the namespaces so that
# environments sharing a warehouse keep separate tables.
ENVIRONMENT_SETTING = "spark.tavola.environment"


def namespace(spark: SparkSession, base: str) -> str:
    env = spark.conf.get(ENVIRONMENT_SETTING, "") or ""
    return f"{base}_{env}" if env else base


def _store(spark: SparkSession, base: str) -> TableStore:
    return TableStore(spark, namespace(spark, base))


def _counts(spark: SparkSession, tables: dict[str, DataFrame], parallelism: int = 4) -> DataFrame:
    """One row per stored table with its row count (counts run as concurrent jobs)."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        counts = list(pool.map(lambda df: df.count(), tables.values()))
    return spark.createDataFrame(list(zip(tables, counts)), "table_name string, row_count bigint")


# Loyalty answers.


def customer_spend_job(spark, root):
    f = Feeds(spark, root)
    return loyalty.customer_spend(f.purchases, f.menu)


def visit_days_job(spark, root):
    return loyalty.visit_days(Feeds(spark, root).purchases)


def first_items_job(spark, root):
    f = Feeds(spark, root)
    return loyalty.first_items(f.purchases, f.menu)


def top_product_job(spark, root):
    f = Feeds(spark, root)
    return loyalty.top_product(f.purchases, f.menu)


def favourite_products_job(spark, root):
    f = Feeds(spark, root)
    return loyalty.favourite_products(f.purchases, f.menu)


def favourite_products_by_max_job(spark, root):
    f = Feeds(spark, root)
    return loyalty.favourite_products_by_max(f.purchases, f.menu)


def first_after_join_job(spark, root):
    f = Feeds(spark, root)
    return loyalty.first_after_join(f.purchases, f.menu, f.members)


def first_on_or_after_join_job(spark, root):
    f = Feeds(spark, root)
    return loyalty.first_on_or_after_join(f.purchases, f.menu, f.members)


def last_before_join_job(spark, root):
    f = Feeds(spark, root)
    return loyalty.last_before_join(f.purchases, f.menu, f.members)


def pre_join_totals_job(spark, root):
    f = Feeds(spark, root)
    return loyalty.pre_join_totals(f.purchases, f.menu, f.members)


def pre_join_item_count_job(spark, root):
    f = Feeds(spark, root)
    return loyalty.pre_join_item_count(f.purchases, f.menu, f.members)


def loyalty_points_job(spark, root):
    f = Feeds(spark, root)
    return loyalty.loyalty_points(f.purchases, f.menu)


def promo_points_job(spark, root):
    f = Feeds(spark, root)
    return loyalty.promo_points(f.purchases, f.menu, f.members)


def promo_points_seven_days_job(spark, root):
    f = Feeds(spark, root)
    return loyalty.promo_points_seven_days(f.purchases, f.menu, f.members)


def top_spenders_job(spark, root):
    f = Feeds(spark, root)
    return loyalty.top_spenders(f.purchases, f.menu)


def customer_profile_job(spark, root):
    f = Feeds(spark, root)
    return loyalty.customer_profile(f.purchases, f.menu, f.members)


def member_spend_comparison_job(spark, root):
    f = Feeds(spark, root)
    return loyalty.member_spend_comparison(f.purchases, f.menu, f.members)


def visit_gap_days_job(spark, root):
    return loyalty.visit_gap_days(Feeds(spark, root).purchases)


def approx_heavy_cards_job(spark, root):
    return loyalty.approx_heavy_cards(Feeds(spark, root).purchases)


def purchase_reference_check_job(spark, root):
    from tavola.plans.quality import purchase_reference_check

    f = Feeds(spark, root)
    return purchase_reference_check(f.purchases, f.menu)


def members_enrolment_merge_job(spark, root):
    from tavola.plans.upserts import members_table

    return members_table(_store(spark, LOYALTY), f"members_current_{source_tag(root)}").merge(Feeds(spark, root).members)


# Cleansing and storage of the order feeds.


def source_table_scan_job(spark, root):
    return read_feed(spark, root, "customer_orders")


def clean_customer_orders_job(spark, root):
    lines = cleansing.clean_customer_orders(Feeds(spark, root).customer_orders)
    return _store(spark, DELIVERY).replace(lines, "customer_orders_clean")


def sink_replace_table_job(spark, root):
    return clean_customer_orders_job(spark, root)


def clean_delivery_text_job(spark, root):
    return cleansing.clean_delivery_text(Feeds(spark, root).runner_orders)


def delivery_quarantine_job(spark, root):
    quarantine = cleansing.delivery_quarantine(Feeds(spark, root).runner_orders)
    return _store(spark, DELIVERY).replace(quarantine, "runner_orders_quarantine")


def clean_delivery_types_job(spark, root):
    raw = Feeds(spark, root).runner_orders
    delivery_quarantine_job(spark, root)
    return cleansing.clean_delivery_types(cleansing.clean_delivery_text(raw))


def clean_delivery_types_strict_job(spark, root):
    """Replace the typed delivery table only if every measure can be read; one row tells the outcome."""
    raw = Feeds(spark, root).runner_orders
    unreadable, stored_rows = cleansing.delivery_quarantine(raw).count(), 0
    if unreadable:
        log.error("delivery feed: %d unreadable values, the typed table keeps its earlier content", unreadable)
    else:
        typed = cleansing.clean_delivery_types(cleansing.clean_delivery_text(raw), strict=True)
        stored_rows = _store(spark, DELIVERY).replace(typed, "runner_orders_typed").count()
    return spark.createDataFrame([(not unreadable, unreadable, stored_rows)], "retyped boolean, unreadable bigint, stored_rows bigint")


def store_deliveries(spark: SparkSession, runner_orders: DataFrame) -> dict[str, DataFrame]:
    """Write the deliveries table and its quarantine together; report the quarantined count."""
    store = _store(spark, DELIVERY)
    stored = store.replace_all(
        {
            "runner_orders_clean": cleansing.clean_runner_orders(runner_orders),
            "runner_orders_quarantine": cleansing.delivery_quarantine(runner_orders),
        }
    )
    log.warning("delivery feed: %d quarantined values", stored["runner_orders_quarantine"].count())
    return stored


def clean_runner_orders_job(spark, root):
    return store_deliveries(spark, Feeds(spark, root).runner_orders)["runner_orders_clean"]


def delivery_feed_validation_job(spark, root):
    return cleansing.delivery_feed_validation(Feeds(spark, root).runner_orders)


def order_reference_check_job(spark, root):
    f = Feeds(spark, root)
    return ingredients.order_reference_check(f.lines, f.pizza_names, f.pizza_toppings)


def ingest_order_feeds_job(spark, root):
    store = _store(spark, DELIVERY)
    stored = {name: store.replace(read_feed(spark, root, name, strict=True), name) for name in schemas.ORDER_FEEDS}
    return _counts(spark, stored)


def ingest_loyalty_feeds_job(spark, root):
    store = _store(spark, LOYALTY)
    stored = {name: store.replace(read_feed(spark, root, name, strict=True), name) for name in schemas.LOYALTY_FEEDS}
    return _counts(spark, stored)


# Reference SQL (DuckDB) for the ingest jobs: the row count of each stored feed.
INGEST_ORDER_FEEDS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in schemas.ORDER_FEEDS
)
INGEST_LOYALTY_FEEDS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in schemas.LOYALTY_FEEDS
)


# Order metrics.


def orders_item_count_job(spark, root):
    return orders.orders_item_count(Feeds(spark, root).customer_orders)


def orders_unique_count_job(spark, root):
    return orders.orders_unique_count(Feeds(spark, root).customer_orders)


def orders_delivered_by_runner_job(spark, root):
    return orders.orders_delivered_by_runner(Feeds(spark, root).deliveries)


def orders_delivered_by_type_job(spark, root):
    f = Feeds(spark, root)
    return orders.orders_delivered_by_type(f.lines, f.deliveries, f.pizza_names)


def orders_by_customer_type_job(spark, root):
    f = Feeds(spark, root)
    return orders.orders_by_customer_type(f.customer_orders, f.pizza_names)


def orders_max_delivered_size_job(spark, root):
    f = Feeds(spark, root)
    return orders.orders_max_delivered_size(f.lines, f.deliveries)


def orders_change_split_job(spark, root):
    f = Feeds(spark, root)
    return orders.orders_change_split(f.lines, f.deliveries)


def orders_both_changes_job(spark, root):
    f = Feeds(spark, root)
    return orders.orders_both_changes(f.lines, f.deliveries)


def orders_volume_by_hour_job(spark, root):
    return orders.orders_volume_by_hour(Feeds(spark, root).customer_orders)


def orders_volume_by_weekday_job(spark, root):
    return orders.orders_volume_by_weekday(Feeds(spark, root).customer_orders)


def orders_volume_by_weekday_orders_job(spark, root):
    return orders.orders_volume_by_weekday_orders(Feeds(spark, root).customer_orders)


def order_hour_weekday_grid_job(spark, root):
    return orders.order_hour_weekday_grid(Feeds(spark, root).customer_orders)


# Delivery performance.


def delivery_signups_by_week_job(spark, root):
    return delivery.delivery_signups_by_week(Feeds(spark, root).runners)


def delivery_signups_by_anchored_week_job(spark, root):
    return delivery.delivery_signups_by_anchored_week(Feeds(spark, root).runners)


def delivery_avg_pickup_minutes_job(spark, root):
    f = Feeds(spark, root)
    return delivery.delivery_avg_pickup_minutes(f.lines, f.deliveries)


def delivery_avg_pickup_minutes_per_order_job(spark, root):
    f = Feeds(spark, root)
    return delivery.delivery_avg_pickup_minutes_per_order(f.lines, f.deliveries)


def delivery_prep_time_by_size_job(spark, root):
    f = Feeds(spark, root)
    return delivery.delivery_prep_time_by_size(f.lines, f.deliveries)


def delivery_avg_distance_job(spark, root):
    f = Feeds(spark, root)
    return delivery.delivery_avg_distance(f.lines, f.deliveries)


def delivery_avg_distance_per_order_job(spark, root):
    f = Feeds(spark, root)
    return delivery.delivery_avg_distance_per_order(f.lines, f.deliveries)


def delivery_duration_range_job(spark, root):
    return delivery.delivery_duration_range(Feeds(spark, root).deliveries)


def delivery_speed_job(spark, root):
    f = Feeds(spark, root)
    return delivery.delivery_speed(f.lines, f.deliveries)


def delivery_success_rate_job(spark, root):
    return delivery.delivery_success_rate(Feeds(spark, root).deliveries)


def delivery_success_rate_exact_job(spark, root):
    return delivery.delivery_success_rate_exact(Feeds(spark, root).deliveries)


def cancellation_reasons_job(spark, root):
    return delivery.cancellation_reasons(Feeds(spark, root).deliveries)


def approx_duration_quantiles_job(spark, root):
    return delivery.approx_duration_quantiles(Feeds(spark, root).deliveries)


# Ingredients.


def ingredient_recipes_job(spark, root):
    f = Feeds(spark, root)
    return ingredients.ingredient_recipes(f.pizza_recipes, f.pizza_names, f.pizza_toppings)


def ingredient_extras_ranking_job(spark, root):
    f = Feeds(spark, root)
    return ingredients.ingredient_extras_ranking(f.lines, f.pizza_toppings)


def ingredient_exclusions_ranking_job(spark, root):
    f = Feeds(spark, root)
    return ingredients.ingredient_exclusions_ranking(f.lines, f.pizza_toppings)


def ingredient_top_extra_job(spark, root):
    f = Feeds(spark, root)
    return ingredients.ingredient_top_extra(f.lines, f.pizza_toppings)


def ingredient_top_exclusion_job(spark, root):
    f = Feeds(spark, root)
    return ingredients.ingredient_top_exclusion(f.lines, f.pizza_toppings)


def ingredient_line_labels_job(spark, root):
    f = Feeds(spark, root)
    return ingredients.ingredient_line_labels(f.lines, f.pizza_names, f.pizza_toppings)


def line_first_two_changes_job(spark, root):
    f = Feeds(spark, root)
    return ingredients.line_first_two_changes(f.lines, f.pizza_toppings)


def ingredient_line_lists_job(spark, root):
    f = Feeds(spark, root)
    return ingredients.ingredient_line_lists(f.lines, f.pizza_names, f.pizza_recipes, f.pizza_toppings)


def ingredient_usage_job(spark, root):
    f = Feeds(spark, root)
    return ingredients.ingredient_usage(f.lines, f.deliveries, f.pizza_recipes, f.pizza_toppings)


def monthly_topping_usage_job(spark, root):
    f = Feeds(spark, root)
    return ingredients.monthly_topping_usage(f.lines, f.deliveries, f.pizza_recipes, f.pizza_toppings)


# Pricing and ratings.


def pricing_revenue_job(spark, root):
    f = Feeds(spark, root)
    return pricing.pricing_revenue(f.lines, f.deliveries, f.pizza_prices)


def pricing_revenue_with_extras_job(spark, root):
    f = Feeds(spark, root)
    return pricing.pricing_revenue_with_extras(f.lines, f.deliveries, f.pizza_prices)


def pricing_net_after_runner_pay_job(spark, root):
    f = Feeds(spark, root)
    return pricing.pricing_net_after_runner_pay(f.lines, f.deliveries, f.pizza_prices)


def ratings_table_job(spark, root):
    f = Feeds(spark, root)
    return _store(spark, DELIVERY).replace(ratings.ratings_table(f.runner_ratings, f.deliveries), "runner_ratings_clean")


def ratings_upsert_job(spark, root):
    from tavola.plans.upserts import ratings_keyed_table

    f = Feeds(spark, root)
    table = ratings_keyed_table(_store(spark, DELIVERY), f"runner_ratings_current_{source_tag(root)}")
    current = table.merge(ratings.ratings_table(f.runner_ratings, f.deliveries))
    # A stored rating whose order has been cancelled since doesn't count.
    return current.join(orders.delivered(f.deliveries).select("order_id"), "order_id", "left_semi")


def ratings_delivery_report_job(spark, root):
    f = Feeds(spark, root)
    report = ratings.ratings_delivery_report(f.lines, f.deliveries, f.runner_ratings)
    return _store(spark, DELIVERY).replace(report, "ratings_delivery_report")


def rating_comment_words_job(spark, root):
    f = Feeds(spark, root)
    return ratings.rating_comment_words(f.runner_ratings, f.deliveries)


# Orders over all feeds.


def _delivery_rows(f: Feeds) -> DataFrame:
    """Cleaned delivery rows with their re-sent copies, for answers that copies don't change."""
    return cleansing.clean_delivery_types(cleansing.clean_delivery_text(f.runner_orders))


def order_history_build_job(spark, root):
    f = Feeds(spark, root)
    orders_so_far = history.order_history(f.lines, f.deliveries, f.dispatch_log, f.runner_ratings, f.pizza_prices)
    return _store(spark, DELIVERY).replace(orders_so_far, "order_history")


def order_feeds_reconciliation_job(spark, root):
    f = Feeds(spark, root)
    return history.order_feeds_reconciliation(f.lines, _delivery_rows(f), f.dispatch_log, f.runner_ratings)


def pickup_wait_breakdown_job(spark, root):
    f = Feeds(spark, root)
    return history.pickup_wait_breakdown(f.lines, _delivery_rows(f), f.dispatch_log)


def kitchen_load_job(spark, root):
    f = Feeds(spark, root)
    return history.kitchen_load(f.lines, f.dispatch_log)


def promise_time_table_job(spark, root):
    f = Feeds(spark, root)
    orders_so_far = history.order_history(f.lines, f.deliveries, f.dispatch_log, f.runner_ratings, f.pizza_prices)
    return history.promise_time_table(orders_so_far, f.dispatch_log)


def order_receipts_job(spark, root):
    f = Feeds(spark, root)
    return receipts.order_receipts(f.lines, _delivery_rows(f), f.pizza_names, f.pizza_toppings, f.pizza_prices)


def usual_orders_job(spark, root):
    f = Feeds(spark, root)
    return receipts.usual_orders(f.lines, f.pizza_names, f.pizza_recipes, f.pizza_toppings)


# Planning.


def points_statement_job(spark, root):
    f = Feeds(spark, root)
    return loyalty.points_statement(f.purchases, f.menu)


def policy_what_if_job(spark, root):
    f = Feeds(spark, root)
    return what_if.policy_what_if(f.purchases, f.menu, f.lines, f.deliveries, f.pizza_prices)


def topping_demand_forecast_job(spark, root):
    """Store the daily usage and the errors of the backtest, report these, and return the forecast."""
    f = Feeds(spark, root)
    store = _store(spark, DELIVERY)
    usage = store.replace(forecast.daily_topping_usage(f.lines, f.deliveries, f.pizza_recipes, f.pizza_toppings), "daily_topping_usage")
    expected = forecast.topping_demand_forecast(usage)
    errors = store.replace(forecast.backtest_errors(expected), "topping_forecast_errors").first()
    log.warning("topping forecast: absolute errors of the backtest %.0f, of repeating the last week %.0f", *errors)
    return expected.drop("repeated")


# Reports.


def daily_order_kpis_job(spark, root):
    f = Feeds(spark, root)
    return reports.daily_order_kpis(f.lines, f.deliveries, f.pizza_prices)


def rolling_week_revenue_job(spark, root):
    f = Feeds(spark, root)
    return reports.rolling_week_revenue(f.lines, f.deliveries, f.pizza_prices)


def runner_scorecard_job(spark, root):
    f = Feeds(spark, root)
    return reports.runner_scorecard(f.runners, f.deliveries, f.runner_ratings)


def customer_order_cohorts_job(spark, root):
    return reports.customer_order_cohorts(Feeds(spark, root).customer_orders)


def monthly_pizza_rank_job(spark, root):
    f = Feeds(spark, root)
    return reports.monthly_pizza_rank(f.lines, f.deliveries, f.pizza_names)


def approx_daily_customers_job(spark, root):
    return reports.approx_daily_customers(Feeds(spark, root).customer_orders)


# Streaming jobs: each drains what has arrived in the feed folder and returns its result table.


def _stream_paths(spark, job: str, root: str, base: str = DELIVERY):
    from tavola.streaming.io import StreamPaths

    return StreamPaths(spark, namespace(spark, base), job, source=root)


def _deduped_deliveries_stream(spark, root):
    """Run the delivery deduplication stream and stream its output onwards."""
    from tavola.streaming.io import feed_stream
    from tavola.streaming.running import dedup_deliveries

    folders = dedup_deliveries(feed_stream(spark, root, "runner_orders"), _stream_paths(spark, "deliveries", root))
    stream = spark.readStream.schema(schemas.DELIVERIES).parquet(folders["deliveries"])
    return stream, folders


def stream_order_lines_ingest_job(spark, root):
    from tavola.streaming.io import feed_stream
    from tavola.streaming.running import ingest_order_lines

    return ingest_order_lines(feed_stream(spark, root, "customer_orders"), _stream_paths(spark, "order_lines", root))


def stream_delivery_dedup_job(spark, root):
    _, folders = _deduped_deliveries_stream(spark, root)
    return spark.read.parquet(folders["deliveries"])


def stream_runner_delivered_counts_job(spark, root):
    from tavola.streaming.running import delivered_counts

    stream, _ = _deduped_deliveries_stream(spark, root)
    return delivered_counts(stream, _store(spark, DELIVERY), _stream_paths(spark, "runner_counts", root))


def stream_hourly_pizza_counts_job(spark, root):
    from tavola.streaming.io import feed_stream
    from tavola.streaming.running import hourly_pizza_counts

    lines = feed_stream(spark, root, "customer_orders")
    return hourly_pizza_counts(lines, _store(spark, DELIVERY), _stream_paths(spark, "hourly_counts", root))


def stream_loyalty_points_job(spark, root):
    from tavola.streaming.io import feed_stream
    from tavola.streaming.running import running_loyalty_points

    paths = _stream_paths(spark, "points", root, LOYALTY)
    purchases = feed_stream(spark, root, "purchases")
    return running_loyalty_points(purchases, Feeds(spark, root).menu, _store(spark, LOYALTY), paths)


def stream_daily_active_cards_job(spark, root):
    from tavola.streaming.io import feed_stream
    from tavola.streaming.running import daily_active_cards

    paths = _stream_paths(spark, "daily_cards", root, LOYALTY)
    return daily_active_cards(feed_stream(spark, root, "purchases"), _store(spark, LOYALTY), paths)


def stream_order_delivery_match_job(spark, root):
    from tavola.streaming.io import feed_stream
    from tavola.streaming.running import match_orders_to_deliveries

    deliveries, _ = _deduped_deliveries_stream(spark, root)
    lines = feed_stream(spark, root, "customer_orders")
    return match_orders_to_deliveries(lines, deliveries, _stream_paths(spark, "order_delivery_match", root))


def stream_slow_pickup_alerts_job(spark, root):
    from tavola.streaming.io import feed_stream
    from tavola.streaming.running import slow_pickup_alerts

    deliveries, _ = _deduped_deliveries_stream(spark, root)
    lines = feed_stream(spark, root, "customer_orders")
    return slow_pickup_alerts(lines, deliveries, _stream_paths(spark, "slow_pickups", root))


def stream_latest_ratings_job(spark, root):
    from tavola.streaming.io import feed_stream
    from tavola.streaming.running import latest_ratings

    _, folders = _deduped_deliveries_stream(spark, root)
    ratings_stream = feed_stream(spark, root, "runner_ratings")
    deliveries = spark.read.parquet(folders["deliveries"])
    return latest_ratings(ratings_stream, deliveries, _store(spark, DELIVERY), _stream_paths(spark, "latest_ratings", root))


# Learned answers.


def cancellation_risk_model_job(spark, root):
    from tavola.plans import models

    f = Feeds(spark, root)
    return models.cancellation_risk_model(f.lines, f.deliveries)


def delivery_minutes_model_job(spark, root):
    from tavola.plans import models

    f = Feeds(spark, root)
    return models.delivery_minutes_model(f.lines, f.deliveries)


def rating_prediction_model_job(spark, root):
    from tavola.plans import models

    f = Feeds(spark, root)
    return models.rating_prediction_model(f.runner_ratings, f.deliveries, f.lines)


def customer_segments_job(spark, root):
    from tavola.plans import models

    f = Feeds(spark, root)
    return models.customer_segments(f.purchases, f.menu)


def dish_recommendations_job(spark, root):
    from tavola.plans import models

    f = Feeds(spark, root)
    return models.dish_recommendations(f.purchases, f.menu)


# Nightly batch runs: every answer of an area, stored as one table per query.


def _publish(spark: SparkSession, store: TableStore, results: dict[str, DataFrame]) -> DataFrame:
    """Write all results, then move every catalog entry: earlier results stay readable if any write fails."""
    return _counts(spark, store.replace_all(results))


def loyalty_batch_run_job(spark, root):
    """Load the loyalty feeds, compute the loyalty answers on the stored tables and store each one."""
    store = _store(spark, LOYALTY)
    stored = {
        name: store.replace(read_feed(spark, root, name, strict=True), name) for name in schemas.LOYALTY_FEEDS
    }
    p, m, e = stored["purchases"], stored["menu"], stored["members"]
    results = {
        "customer_spend": loyalty.customer_spend(p, m),
        "visit_days": loyalty.visit_days(p),
        "first_items": loyalty.first_items(p, m),
        "top_product": loyalty.top_product(p, m),
        "favourite_products": loyalty.favourite_products(p, m),
        "first_after_join": loyalty.first_after_join(p, m, e),
        "last_before_join": loyalty.last_before_join(p, m, e),
        "pre_join_totals": loyalty.pre_join_totals(p, m, e),
        "loyalty_points": loyalty.loyalty_points(p, m),
        "promo_points": loyalty.promo_points(p, m, e),
    }
    return _publish(spark, store, results)


def delivery_batch_run_job(spark, root):
    """Clean both order feeds, compute the order, delivery, ingredient, pricing and rating answers, store each."""
    f = Feeds(spark, root, strict=True)
    store = _store(spark, DELIVERY)
    lines = store.replace(cleansing.clean_customer_orders(f.customer_orders), "customer_orders_clean")
    cleaned = store_deliveries(spark, f.runner_orders)
    d = cleaned["runner_orders_clean"]
    # Most answers group or join by order: deal the tables out by order once, not once for each answer.
    tasks = tasks_for(lines, d, f.runner_ratings)
    by_order = [dealt_by(df, "order_id", tasks).persist(StorageLevel.DISK_ONLY) for df in (lines, d, f.runner_ratings)]
    dictionaries = [
        ingredients.combo_labels(by_order[0], f.pizza_names, f.pizza_toppings).persist(),
        ingredients.combo_ingredients(by_order[0], f.pizza_names, f.pizza_recipes, f.pizza_toppings).persist(),
    ]
    try:
        # Spark sends a dictionary to the lines, not the lines to it, if it knows beforehand that the dictionary is small.
        log.info("order lines: %d distinct labels, %d distinct ingredient lists", *[df.count() for df in dictionaries])
        return _publish(spark, store, _delivery_answers(f, store, *by_order, cleaned["runner_orders_quarantine"]))
    finally:
        for df in (*by_order, *dictionaries):
            df.unpersist()


def _delivery_answers(f, store, lines, d, runner_ratings, quarantine) -> dict[str, DataFrame]:
    """Every answer of the nightly delivery run by name, from cleaned lines, deliveries `d` and the other feeds."""
    from tavola.plans import models, upserts

    status = upserts.delivery_status_table(store, f"delivery_status_{source_tag(f.root)}")
    names, recipes, tops, prices = f.pizza_names, f.pizza_recipes, f.pizza_toppings, f.pizza_prices
    return {
        "orders_item_count": orders.orders_item_count(lines),
        "orders_unique_count": orders.orders_unique_count(lines),
        "orders_delivered_by_runner": orders.orders_delivered_by_runner(d),
        "orders_delivered_by_type": orders.orders_delivered_by_type(lines, d, names),
        "orders_by_customer_type": orders.orders_by_customer_type(lines, names),
        "orders_max_delivered_size": orders.orders_max_delivered_size(lines, d),
        "orders_change_split": orders.orders_change_split(lines, d),
        "orders_both_changes": orders.orders_both_changes(lines, d),
        "orders_volume_by_hour": orders.orders_volume_by_hour(lines),
        "orders_volume_by_weekday": orders.orders_volume_by_weekday(lines),
        "orders_volume_by_weekday_orders": orders.orders_volume_by_weekday_orders(lines),
        "delivery_signups_by_week": delivery.delivery_signups_by_week(f.runners),
        "delivery_signups_by_anchored_week": delivery.delivery_signups_by_anchored_week(f.runners),
        "delivery_avg_pickup_minutes": delivery.delivery_avg_pickup_minutes(lines, d),
        "delivery_avg_pickup_minutes_per_order": delivery.delivery_avg_pickup_minutes_per_order(lines, d),
        "delivery_prep_time_by_size": delivery.delivery_prep_time_by_size(lines, d),
        "delivery_avg_distance": delivery.delivery_avg_distance(lines, d),
        "delivery_avg_distance_per_order": delivery.delivery_avg_distance_per_order(lines, d),
        "delivery_duration_range": delivery.delivery_duration_range(d),
        "delivery_speed": delivery.delivery_speed(lines, d),
        "delivery_success_rate": delivery.delivery_success_rate(d),
        "delivery_success_rate_exact": delivery.delivery_success_rate_exact(d),
        "delivery_feed_validation": cleansing.delivery_feed_validation(f.runner_orders),
        "delivery_minutes_model": models.delivery_minutes_model(lines, d),
        "delivery_status_upsert": status.merge(d),
        "delivery_quarantine": quarantine,
        "ingredient_recipes": ingredients.ingredient_recipes(recipes, names, tops),
        "ingredient_extras_ranking": ingredients.ingredient_extras_ranking(lines, tops),
        "ingredient_exclusions_ranking": ingredients.ingredient_exclusions_ranking(lines, tops),
        "ingredient_top_extra": ingredients.ingredient_top_extra(lines, tops),
        "ingredient_top_exclusion": ingredients.ingredient_top_exclusion(lines, tops),
        "ingredient_line_labels": ingredients.ingredient_line_labels(lines, names, tops),
        "ingredient_line_lists": ingredients.ingredient_line_lists(lines, names, recipes, tops),
        "ingredient_usage": ingredients.ingredient_usage(lines, d, recipes, tops),
        "pricing_revenue": pricing.pricing_revenue(lines, d, prices),
        "pricing_revenue_with_extras": pricing.pricing_revenue_with_extras(lines, d, prices),
        "pricing_net_after_runner_pay": pricing.pricing_net_after_runner_pay(lines, d, prices),
        "ratings_table": ratings.ratings_table(runner_ratings, d),
        "ratings_upsert": ratings.ratings_upsert_result(runner_ratings, d),
        "ratings_delivery_report": ratings.ratings_delivery_report(lines, d, runner_ratings),
    }


def runner_weekly_utilisation_job(spark, root):
    return reports.runner_weekly_utilisation(Feeds(spark, root).deliveries)


def runner_monthly_ratings_job(spark, root):
    f = Feeds(spark, root)
    return reports.runner_monthly_ratings(f.deliveries, f.runner_ratings)


def lapsed_cards_job(spark, root):
    return reports.lapsed_cards(Feeds(spark, root).purchases)
