"""Cases the seed rows miss, laws between queries, and plan shape."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tavola import schemas
from tavola.plans import cleansing, delivery, ingredients, loyalty, orders, reports
from tavola.sources.feeds import Feeds
from tavola.sources.text_rows import inline_table


def table(spark, name, rows):
    return inline_table(spark, rows, schemas.FEEDS[name])


TOPPINGS = [("1", "Bacon"), ("2", "BBQ Sauce"), ("4", "Cheese"), ("5", "Chicken"), ("6", "Mushrooms")]


def test_delivery_text_rules(spark):
    # Made-up delivery rows covering every unit spelling and junk value.
    raw = table(
        spark,
        "runner_orders",
        [
            ("1", "1", "2020-01-01 10:00:00", "23.4 km", "25 MINUTES", "NaN"),
            ("2", "1", " 2020-01-01 11:00:00 ", "12.5 miles", "about 20", ""),
            ("3", "2", "null", "", "0", "null"),
            ("4", "2", "2020-02-30 10:00:00", "n/a", "10minutes", None),
            ("5", None, None, "10", "15 minute", " Restaurant Cancellation "),
        ],
    )
    typed = {r.order_id: r for r in cleansing.clean_delivery_types(cleansing.clean_delivery_text(raw)).collect()}
    assert typed[1].distance == 23.4 and typed[1].duration is None and typed[1].cancellation == "NaN"
    assert typed[2].pickup_time is not None and typed[2].distance is None and typed[2].cancellation is None
    assert typed[3].pickup_time is None and typed[3].duration == 0 and typed[3].cancellation is None
    assert typed[4].pickup_time is None and typed[4].duration == 10
    assert typed[5].duration == 15
    quarantine = sorted(tuple(r) for r in cleansing.delivery_quarantine(raw).collect())
    assert quarantine == [
        (1, "duration", "25 MINUTES"),
        (2, "distance", "12.5 miles"),
        (2, "duration", "about 20"),
        (3, "distance", ""),
        (4, "distance", "n/a"),
        (4, "pickup_time", "2020-02-30 10:00:00"),
    ]
    counts = {r.column_name: tuple(r)[1:] for r in cleansing.delivery_feed_validation(raw).collect()}
    assert counts["distance"] == (0, 0, 3, 2)
    assert all(sum(v) == 5 for v in counts.values())
    with pytest.raises(Exception, match="unreadable"):
        cleansing.clean_delivery_types(cleansing.clean_delivery_text(raw), strict=True).collect()
    good = raw.where(F.col("order_id") == 5)
    assert cleansing.clean_delivery_types(cleansing.clean_delivery_text(good), strict=True).count() == 1


def test_zero_duration_and_all_cancelled_runner(spark):
    lines = cleansing.clean_customer_orders(
        table(spark, "customer_orders", [("1", "7", "1", None, None, "2020-01-01 10:00:00"),
                                         ("2", "7", "1", None, None, "2020-01-01 11:00:00")])
    )
    d = cleansing.clean_runner_orders(
        table(spark, "runner_orders", [("1", "1", "2020-01-01 10:10:00", "5", "0", None),
                                       ("2", "2", "null", "null", "null", "Customer Cancellation")])
    )
    assert [tuple(r) for r in delivery.delivery_speed(lines, d).collect()] == [(1, 1, None)]
    rates = dict(tuple(r) for r in delivery.delivery_success_rate(d).collect())
    assert rates == {1: 100, 2: 0}
    assert {r.runner_id for r in orders.orders_delivered_by_runner(d).collect()} == {1}


def test_two_of_three_truncates(spark):
    d = cleansing.clean_runner_orders(
        table(spark, "runner_orders", [("1", "1", "2020-01-01 10:10:00", "5", "10", None),
                                       ("2", "1", "2020-01-01 11:10:00", "5", "10", None),
                                       ("3", "1", "null", "null", "null", "Customer Cancellation")])
    )
    assert delivery.delivery_success_rate(d).first().success_pct == 66
    assert math.isclose(delivery.delivery_success_rate_exact(d).first().success_pct, 200 / 3)


def test_lists_with_unknown_and_repeated_ids(spark):
    tops = table(spark, "pizza_toppings", TOPPINGS)
    names = table(spark, "pizza_names", [("1", "Meatlovers")])
    recipes = table(spark, "pizza_recipes", [("1", "1, 2, 4")])
    lines = cleansing.clean_customer_orders(
        table(
            spark,
            "customer_orders",
            [
                ("1", "1", "1", "null", "99, 1", "2020-01-01 10:00:00"),
                ("2", "1", "1", "4", "1, 4, 5", "2020-01-01 10:00:00"),
                ("2", "1", "1", "4", "1, 4, 5", "2020-01-01 10:00:00"),
                ("3", "1", "9", "x, 2", "", "2020-01-01 10:00:00"),
                ("4", "1", None, None, None, None),
            ],
        )
    )
    labels = sorted(tuple(r) for r in ingredients.ingredient_line_labels(lines, names, tops).collect())
    assert labels == [
        (1, "Meatlovers - Extra Bacon"),
        (2, "Meatlovers - Exclude Cheese - Extra Bacon, Cheese, Chicken"),
        (2, "Meatlovers - Exclude Cheese - Extra Bacon, Cheese, Chicken"),
        (3, " - Exclude BBQ Sauce"),
        (4, ""),
    ]
    lists = dict(tuple(r) for r in ingredients.ingredient_line_lists(lines, names, recipes, tops).collect())
    assert lists[1] == "Meatlovers: 2xBacon, BBQ Sauce, Cheese"
    assert lists[2] == "Meatlovers: 2xBacon, BBQ Sauce, Cheese, Chicken"
    assert lists[3] == ": " and lists[4] == ": "
    ranking = [tuple(r) for r in ingredients.ingredient_extras_ranking(lines, tops).collect()]
    assert ranking == [(1, "Bacon", 3), (4, "Cheese", 2), (5, "Chicken", 2)]
    problems = sorted(tuple(r) for r in ingredients.order_reference_check(lines, names, tops).collect())
    assert problems == [("extra", 99, 1), ("pizza_id", 9, 1), ("unreadable", None, 1)]


def test_null_dates_and_unknown_dishes(spark):
    purchases = table(spark, "purchases", [("A", None, "1"), ("A", "2021-01-02", "9"), ("B", None, "1")])
    menu = table(spark, "menu", [("1", "sushi", "10")])
    assert sorted(tuple(r) for r in loyalty.visit_days(purchases).collect()) == [("A", 1), ("B", 0)]
    assert sorted(tuple(r) for r in loyalty.first_items(purchases, menu).collect()) == [("A", "sushi"), ("B", "sushi")]
    assert sorted(tuple(r) for r in loyalty.customer_spend(purchases, menu).collect()) == [("A", 10), ("B", 10)]


@pytest.fixture(scope="module")
def odd_feeds(spark, odd):
    return Feeds(spark, odd)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_results_survive_repartitioning(odd_feeds):
    f = odd_feeds
    shuffled = f.purchases.repartition(7, "order_date")
    assert _rows(loyalty.first_items(shuffled, f.menu)) == _rows(loyalty.first_items(f.purchases, f.menu))
    lines = f.lines.repartition(5)
    assert _rows(ingredients.ingredient_line_labels(lines, f.pizza_names, f.pizza_toppings)) == _rows(
        ingredients.ingredient_line_labels(f.lines, f.pizza_names, f.pizza_toppings)
    )


def test_approximate_answers_within_bounds(spark, small):
    f = Feeds(spark, small)
    exact = dict(
        tuple(r)
        for r in f.customer_orders.where(F.col("order_time").isNotNull())
        .groupBy(F.to_date("order_time"))
        .agg(F.count_distinct("customer_id"))
        .collect()
    )
    estimate = dict(tuple(r) for r in reports.approx_daily_customers(f.customer_orders).collect())
    assert estimate.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(estimate[day] - n) <= max(5, 0.05 * n)
    rows = orders.delivered(f.deliveries).where(F.col("duration").isNotNull())
    durations = {}
    for runner, duration in rows.select("runner_id", "duration").collect():
        durations.setdefault(runner, []).append(duration)
    for r in delivery.approx_duration_quantiles(f.deliveries).collect():
        values = sorted(durations[r.runner_id])
        assert r.n == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(values))
            tolerance = max(1, 0.01 * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(rank - target) <= tolerance for rank in ranks)
    n = f.purchases.count()
    counts = dict(tuple(r) for r in f.purchases.where("customer_id is not null").groupBy("customer_id").count().collect())
    heavy = dict(tuple(r) for r in loyalty.approx_heavy_cards(f.purchases).collect())
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= heavy.keys()
    assert all(counts[c] >= 0.009 * n and abs(heavy[c] - counts[c]) <= 0.001 * n for c in heavy)


def _nearest_by_hand(facts, anchors, direction, inclusive):
    """Brute force: per key, the fact rows on the nearest qualifying date over all of the key's anchors."""
    out = set()
    for key in {k for k, _ in anchors if k is not None}:
        dates = [a for k, a in anchors if k == key]
        def qualifies(d):
            if direction == "after":
                return any(d > a or (inclusive and d == a) for a in dates)
            return any(d < a or (inclusive and d == a) for a in dates)
        rows = [(k, d, item) for k, d, item in facts if k == key and d is not None and qualifies(d)]
        if rows:
            best = (min if direction == "after" else max)(d for _, d, _ in rows)
            out |= {r for r in rows if r[1] == best}
    return out


@pytest.mark.parametrize("direction,inclusive", [("after", False), ("after", True), ("before", False), ("before", True)])
def test_nearest_dated_rows_matches_brute_force(spark, direction, inclusive):
    import datetime as dt

    from tavola.operators.asof import nearest_dated_rows

    def d(day):
        return dt.date(2021, 1, day)

    # Made-up facts: ties on one date, a fact on an anchor day, a null date, a key without anchors.
    facts = [
        ("a", d(1), "x"), ("a", d(5), "x"), ("a", d(5), "y"), ("a", d(9), "z"), ("a", d(3), "w"),
        ("b", d(2), "x"), ("b", d(7), "y"), ("b", None, "z"),
        ("c", d(4), "x"),
        (None, d(6), "x"),
    ]
    # Made-up anchors: key a enrolled twice, key b repeated, a null key, key d with no facts.
    anchors = [("a", d(3)), ("a", d(8)), ("b", d(7)), ("b", d(7)), (None, d(1)), ("d", d(1))]
    fdf = spark.createDataFrame(facts, "k string, day date, item string")
    adf = spark.createDataFrame(anchors, "k string, joined date")
    got = {tuple(r) for r in nearest_dated_rows(fdf, adf, "k", "day", "joined", direction, inclusive).collect()}
    assert got == _nearest_by_hand(facts, anchors, direction, inclusive)


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9))


def test_line_delivery_pair_measures_match_brute_force(spark):
    import datetime as dt

    from tavola.plans import delivery as dl

    def t(hour, minute=0):
        return dt.datetime(2021, 1, 1, hour, minute)

    # Made-up cleaned lines: order 1 is large and has an odd order time and a null one; order 3 is never dispatched.
    lines_rows = [
        (1, 100, 1, None, None, t(10)), (1, 100, 2, "4", None, t(10)), (1, 100, 1, None, "1", t(10)),
        (1, 100, None, None, None, t(10)), (1, 100, 1, "2", "6", t(10, 5)), (1, 101, 2, None, None, None),
        (2, 200, 1, None, None, t(12)), (2, 200, 2, None, "5", t(12)),
        (3, 300, 1, None, None, t(13)),
        (None, 400, 1, None, None, t(14)),
    ]
    # Made-up delivery rows: order 1 dispatched three times with differing rows, order 2 once delivered and
    # once cancelled, order 4 has no lines.
    delivery_rows = [
        (1, 10, t(10, 20), 5.0, 20, None), (1, 10, t(10, 40), 7.5, 0, None), (1, 11, None, None, None, None),
        (2, 10, t(12, 30), 3.0, 15, None), (2, 12, None, None, None, "Customer Cancellation"),
        (4, 12, t(15), 9.0, 30, None),
    ]
    lines = spark.createDataFrame(lines_rows, schemas.CUSTOMER_ORDERS)
    deliveries = spark.createDataFrame(delivery_rows, schemas.DELIVERIES)
    pairs = [(l, d) for l in lines_rows for d in delivery_rows if l[0] is not None and l[0] == d[0]]
    done = [(l, d) for l, d in pairs if d[5] is None]

    def mean(values):
        values = [v for v in values if v is not None]
        return sum(values) / len(values) if values else None

    def grouped(rows, key, value):
        out = {}
        for r in rows:
            out.setdefault(key(r), []).append(value(r))
        return out

    def minutes(start, end):
        return None if start is None or end is None else (end - start).total_seconds() / 60

    want = {k: mean(v) for k, v in grouped(pairs, lambda p: p[1][1], lambda p: minutes(p[0][5], p[1][2])).items()}
    got = dict(tuple(r) for r in dl.delivery_avg_pickup_minutes(lines, deliveries).collect())
    assert got.keys() == want.keys() and all(_close(got[k], want[k]) for k in want)

    want = {k: mean(v) for k, v in grouped(pairs, lambda p: p[0][1], lambda p: p[1][3]).items()}
    got = dict(tuple(r) for r in dl.delivery_avg_distance(lines, deliveries).collect())
    assert got.keys() == want.keys() and all(_close(got[k], want[k]) for k in want)

    want = {}
    for k, v in grouped([p for p in pairs if p[1][3] is not None], lambda p: (p[1][1], p[0][0]), lambda p: p[1]).items():
        durations = [d[4] for d in v if d[4] is not None]
        total = sum(durations) if durations else None
        want[k] = None if not total else sum(d[3] * 60 for d in v) / total
    got = {(r.runner_id, r.order_id): r.avg_speed for r in dl.delivery_speed(lines, deliveries).collect()}
    assert got.keys() == want.keys() and all(_close(got[k], want[k]) for k in want)

    sizes = grouped(done, lambda p: (p[0][0], p[1][2], p[0][5]), lambda p: p[0][2] is not None)
    by_size = grouped(sizes.items(), lambda kv: sum(kv[1]), lambda kv: minutes(kv[0][2], kv[0][1]))
    want = {k: mean(v) for k, v in by_size.items()}
    got = dict(tuple(r) for r in dl.delivery_prep_time_by_size(lines, deliveries).collect())
    assert got.keys() == want.keys() and all(_close(got[k], want[k]) for k in want)

    def changed(pair):
        return pair[0][3] is not None or pair[0][4] is not None

    want = {k: (sum(v), len(v) - sum(v)) for k, v in grouped(done, lambda p: p[0][1], changed).items()}
    got = {r[0]: (r[1], r[2]) for r in orders.orders_change_split(lines, deliveries).collect()}
    assert got == want

    per_order = grouped(done, lambda p: p[0][0], lambda p: p[0][2] is not None)
    assert orders.orders_max_delivered_size(lines, deliveries).first()[0] == max(sum(v) for v in per_order.values())
    assert orders.orders_both_changes(lines, deliveries).first()[0] == sum(
        1 for l, _ in done if l[3] is not None and l[4] is not None
    )
