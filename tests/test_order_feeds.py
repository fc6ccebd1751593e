"""Answers over several order feeds, on small made-up rows worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from tavola import jobs, schemas
from tavola.plans import forecast, history, loyalty
from tavola.sources.text_rows import inline_table

DAY = "2021-03-01 "


def feed(spark, name, rows):
    return inline_table(spark, rows, schemas.FEEDS[name])


def lines(spark, *rows):
    """Order lines (order, customer, pizza, extras, time of day)."""
    return feed(spark, "customer_orders", [(o, c, p, None, x, t and DAY + t) for o, c, p, x, t in rows])


def deliveries(spark, *rows):
    """Delivery rows (order, runner, time of day, minutes, cancellation), already clean."""
    return inline_table(spark, [(o, r, t and DAY + t, "5", d, c) for o, r, t, d, c in rows], schemas.DELIVERIES)


def logged(spark, *rows):
    """Dispatch log rows (order, promised, ready, km)."""
    return feed(spark, "dispatch_log", [(o, "card", p and DAY + p, r and DAY + r, km) for o, p, r, km in rows])


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def at(time: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(DAY + time)


def test_every_disagreement_of_the_feeds_is_found(spark):
    ordered = lines(
        spark, ("1", "5", "1", None, "10:00:00"), ("2", "5", "1", None, "10:00:00"), ("2", "6", "1", None, "10:05:00"),
        ("3", "5", "1", None, "10:00:00"), ("4", None, "1", None, None), (None, "5", "1", None, "10:00:00"),
    )
    sent = deliveries(
        spark, ("1", "7", "10:20:00", "9", None), ("2", "7", "09:59:59", "9", None), ("2", "7", None, None, "late"),
        ("3", "7", None, None, "closed"), ("8", "7", None, None, "closed"), (None, "7", None, None, None),
    )
    log = logged(spark, ("1", "10:30:00", "10:10:00", "1"), ("2", None, None, None), ("3", None, None, None), ("9", None, None, None))
    rated = feed(spark, "runner_ratings", [("3", "9", None, None), ("1", "5", None, None), ("10", None, None, None)])
    wanted = [
        (2, "delivered_and_cancelled"), (2, "early_pickup"), (2, "several_customers"), (2, "several_times"), (3, "rated_undelivered"),
        (4, "no_delivery"), (4, "not_logged"), (8, "no_lines"), (9, "no_lines"), (10, "no_lines"),
    ]
    feeds = (ordered, sent, log, rated)
    assert sorted(rows(history.order_feeds_reconciliation(*feeds))) == wanted
    assert sorted(rows(history.order_feeds_reconciliation(*[x.union(x) for x in feeds]))) == wanted
    assert history.order_feeds_reconciliation(*[x.limit(0) for x in feeds]).count() == 0


def test_order_history_resolves_one_row_per_order(spark):
    ordered = lines(spark, ("1", "6", "1", None, "10:05:00"), ("1", "5", "1", None, "10:00:00"), ("1", "5", None, None, None), ("2", "5", "9", None, "10:00:00"), ("3", "5", "2", None, "10:00:00"))
    sent = deliveries(spark, ("1", "8", "10:30:00", "9", None), ("1", "7", "10:20:00", "15", None), ("1", "6", None, "1", None), ("2", "7", None, None, "closed"), ("4", "7", "11:00:00", None, None))
    log = logged(spark, ("1", "10:40:00", None, None), ("1", "10:33:00", None, None), ("5", "10:00:00", None, None))
    rated = feed(spark, "runner_ratings", [("1", "2", DAY + "12:00:00", None), ("1", "4", DAY + "13:00:00", None), ("1", "9", DAY + "14:00:00", None), ("2", "5", None, None)])
    prices = feed(spark, "pizza_prices", [("1", "12"), ("1", "1"), ("2", None)])
    wanted = [
        (1, "delivered", 5, at("10:00:00"), 2, 26, 7, at("10:20:00"), 15, at("10:33:00"), 2.0, 4),
        (2, "cancelled", 5, at("10:00:00"), 1, 0, None, None, None, None, None, None),
        (3, "open", 5, at("10:00:00"), 1, 0, None, None, None, None, None, None),
        (4, "delivered", None, None, 0, 0, 7, at("11:00:00"), None, None, None, None),
    ]
    assert rows(history.order_history(ordered, sent, log, rated, prices)) == wanted
    assert rows(history.order_history(ordered, sent.union(sent), log.union(log), rated.union(rated), prices)) == wanted


def test_waits_add_up_and_ignore_repeats(spark):
    ordered = lines(spark, ("1", "5", "1", None, "10:00:00"), ("1", "5", "1", None, "10:30:00"), ("2", "5", "1", None, "10:50:00"), ("3", "5", "1", None, None))
    sent = deliveries(spark, ("1", "7", "10:25:00", "9", None), ("2", "7", "11:00:00", "9", None), ("3", "7", "11:00:00", "9", None))
    log = logged(spark, ("1", None, "10:10:00", None), ("2", None, "11:10:00", None), ("3", None, "11:10:00", None))
    for some in (log, log.union(log)):
        assert rows(history.pickup_wait_breakdown(ordered, sent, some)) == [(10, 2, 15.0, 2.5)]


def test_kitchen_load_is_carried_over_midnight(spark):
    ordered = feed(spark, "customer_orders", [("1", "5", "1", None, None, "2021-03-01 23:00:00")] * 2 + [("2", "5", "1", None, None, "2021-03-01 23:30:00")])
    log = feed(spark, "dispatch_log", [("1", None, None, "2021-03-03 01:00:00", None), ("2", None, None, "2021-03-01 23:45:00", None)])
    days = rows(history.kitchen_load(ordered, log))
    assert [(str(day), peak, str(first)) for day, peak, first, _ in days] == [
        ("2021-03-01", 3, "2021-03-01 23:30:00"), ("2021-03-02", 2, "2021-03-02 00:00:00"), ("2021-03-03", 2, "2021-03-03 00:00:00"),
    ]
    assert sum(mean * 24 for *_, mean in days) == pytest.approx(2 * 26 + 0.25)
    assert history.kitchen_load(ordered.limit(0), log).count() == 0


def test_last_balance_equals_all_points(spark, small):
    f = jobs.Feeds(spark, small)
    last = {}
    for card, month, opening, earned, closing in loyalty.points_statement(f.purchases, f.menu).orderBy("customer_id", "statement_month").collect():
        assert opening + earned == closing and (card not in last or opening == last[card])
        last[card] = closing
    points = {card: total or 0 for card, total in loyalty.loyalty_points(f.purchases, f.menu).collect()}
    assert last and all(points[card] == balance for card, balance in last.items())


def test_forecast_beats_repeating_the_last_week(spark, small):
    f = jobs.Feeds(spark, small)
    usage = forecast.daily_topping_usage(f.lines, f.deliveries, f.pizza_recipes, f.pizza_toppings)
    known = {(r.topping_name, r.usage_day): r.quantity for r in usage.collect()}
    last = max(day for _, day in known)
    expected = forecast.topping_demand_forecast(usage)
    errors = forecast.backtest_errors(expected).first()
    assert errors.forecast_error <= 0.9 * errors.repeat_error
    found = expected.collect()
    assert len(found) == 56 * len({name for name, _ in known})
    for r in found:
        assert r.backtest == (r.usage_day <= last) and r.actual == (known.get((r.topping_name, r.usage_day), 0) if r.backtest else None)
        day = r.usage_day
        while day > last - datetime.timedelta(28 if r.backtest else 0):
            day -= datetime.timedelta(7)
        past = sorted(known.get((r.topping_name, day - datetime.timedelta(7 * week)), 0) for week in range(12))
        assert r.forecast == (past[5] + past[6]) / 2 and r.repeated == known.get((r.topping_name, day), 0)


def test_strict_retyping_stores_all_or_nothing(spark, scratch):
    import tempfile

    good = ("1", "7", DAY + "10:00:00", "5km", "9 mins", None)
    outcomes = []
    for batch in ([good, good], [good, ("2", "7", "soon", "far", None, None)], []):
        root = tempfile.mkdtemp(prefix="feeds-", dir=scratch)
        feed(spark, "runner_orders", batch).write.parquet(f"{root}/runner_orders.parquet")
        outcomes.append(tuple(jobs.clean_delivery_types_strict_job(spark, root).first()))
        if len(batch) == 2:
            assert spark.table(f"{jobs.namespace(spark, jobs.DELIVERY)}.runner_orders_typed").count() == 2
    assert outcomes == [(True, 0, 2), (False, 2, 0), (True, 0, 0)]
