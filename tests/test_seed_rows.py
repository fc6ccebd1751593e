"""Every query on the case studies' seed rows, against results worked out by hand."""

from __future__ import annotations

import pytest

from tavola.plans import cleansing, delivery, ingredients, loyalty, orders
from tests.seed import Seed


@pytest.fixture(scope="module")
def seed(spark):
    return Seed(spark)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def approx_rows(df, digits=4):
    return sorted(tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_customer_spend(seed):
    assert rows(loyalty.customer_spend(seed.purchases, seed.menu)) == [("A", 76), ("B", 74), ("C", 36)]


def test_visit_days(seed):
    assert rows(loyalty.visit_days(seed.purchases)) == [("A", 4), ("B", 6), ("C", 2)]


def test_first_items(seed):
    assert rows(loyalty.first_items(seed.purchases, seed.menu)) == [
        ("A", "curry"), ("A", "sushi"), ("B", "curry"), ("C", "ramen")
    ]


def test_top_product(seed):
    assert rows(loyalty.top_product(seed.purchases, seed.menu)) == [("ramen", 8)]


def test_favourites_both_forms(seed):
    expected = [("A", "ramen", 3), ("B", "curry", 2), ("B", "ramen", 2), ("B", "sushi", 2), ("C", "ramen", 3)]
    assert rows(loyalty.favourite_products(seed.purchases, seed.menu)) == expected
    assert rows(loyalty.favourite_products_by_max(seed.purchases, seed.menu)) == expected


def test_around_enrolment(seed):
    p, m, e = seed.purchases, seed.menu, seed.members
    assert rows(loyalty.first_after_join(p, m, e)) == [("A", "ramen"), ("B", "sushi")]
    assert rows(loyalty.first_on_or_after_join(p, m, e)) == [("A", "curry"), ("B", "sushi")]
    assert rows(loyalty.last_before_join(p, m, e)) == [("A", "curry"), ("A", "sushi"), ("B", "sushi")]
    assert rows(loyalty.pre_join_totals(p, m, e)) == [("A", 2, 25), ("B", 2, 40)]
    assert rows(loyalty.pre_join_item_count(p, m, e)) == [("A", 2, 25), ("B", 3, 40)]


def test_points(seed):
    p, m, e = seed.purchases, seed.menu, seed.members
    assert rows(loyalty.loyalty_points(p, m)) == [("A", 860), ("B", 940), ("C", 360)]
    assert rows(loyalty.promo_points(p, m, e)) == [("A", 1370), ("B", 940)]
    assert rows(loyalty.promo_points_seven_days(p, m, e)) == [("A", 1370), ("B", 820)]


def test_cleansing(seed):
    lines = seed.lines.collect()
    assert len(lines) == 14
    assert sum(r.exclusions is not None for r in lines) == 5
    assert sum(r.extras is not None for r in lines) == 4
    text = {r.order_id: r for r in cleansing.clean_delivery_text(seed.runner_orders).collect()}
    assert text[1].duration == "32 " and text[8].distance == "23.4 " and text[7].cancellation is None
    deliveries = seed.deliveries.collect()
    assert len(deliveries) == 10
    assert {r.order_id for r in deliveries if r.pickup_time is None} == {6, 9}
    assert round(sum(r.distance or 0 for r in deliveries), 6) == 145.2
    assert sum(r.duration or 0 for r in deliveries) == 184


def test_order_metrics(seed):
    co, lines, d, names = seed.customer_orders, seed.lines, seed.deliveries, seed.pizza_names
    assert rows(orders.orders_item_count(co)) == [(14,)]
    assert rows(orders.orders_unique_count(co)) == [(10,)]
    assert rows(orders.orders_delivered_by_runner(d)) == [(1, 4), (2, 3), (3, 1)]
    assert rows(orders.orders_delivered_by_type(lines, d, names)) == [("Meatlovers", 9), ("Vegetarian", 3)]
    assert rows(orders.orders_by_customer_type(co, names)) == [
        (101, "Meatlovers", 2), (101, "Vegetarian", 1), (102, "Meatlovers", 2), (102, "Vegetarian", 1),
        (103, "Meatlovers", 3), (103, "Vegetarian", 1), (104, "Meatlovers", 3), (105, "Vegetarian", 1),
    ]
    assert rows(orders.orders_max_delivered_size(lines, d)) == [(3,)]
    assert rows(orders.orders_change_split(lines, d)) == [
        (101, 0, 2), (102, 0, 3), (103, 3, 0), (104, 2, 1), (105, 1, 0)
    ]
    assert rows(orders.orders_both_changes(lines, d)) == [(1,)]
    assert rows(orders.orders_volume_by_hour(co)) == [(11, 1), (13, 3), (18, 3), (19, 1), (21, 3), (23, 3)]
    by_day = {k.strip(): v for k, v in rows(orders.orders_volume_by_weekday(co))}
    assert by_day == {"wednesday": 5, "thursday": 3, "friday": 1, "saturday": 5}
    by_day_orders = {k.strip(): v for k, v in rows(orders.orders_volume_by_weekday_orders(co))}
    assert by_day_orders == {"wednesday": 5, "thursday": 2, "friday": 1, "saturday": 2}
    assert all(len(k) == 9 for k, _ in rows(orders.orders_volume_by_weekday(co)))


def test_delivery_performance(seed):
    lines, d = seed.lines, seed.deliveries
    assert rows(delivery.delivery_signups_by_week(seed.runners)) == [("1", 2), ("2", 1), ("3", 1)]
    assert approx_rows(delivery.delivery_avg_pickup_minutes(lines, d)) == [(1, 15.6778), (2, 23.72), (3, 10.4667)]
    assert approx_rows(delivery.delivery_avg_pickup_minutes_per_order(lines, d)) == [
        (1, 14.3292), (2, 20.0111), (3, 10.4667)
    ]
    assert approx_rows(delivery.delivery_prep_time_by_size(lines, d)) == [(1, 12.3567), (2, 18.375), (3, 29.2833)]
    assert approx_rows(delivery.delivery_avg_distance(lines, d)) == [
        (101, 20.0), (102, 16.7333), (103, 23.4), (104, 10.0), (105, 25.0)
    ]
    assert approx_rows(delivery.delivery_avg_distance_per_order(lines, d)) == [
        (101, 20.0), (102, 18.4), (103, 23.4), (104, 10.0), (105, 25.0)
    ]
    assert rows(delivery.delivery_duration_range(d)) == [(30,)]
    assert approx_rows(delivery.delivery_speed(lines, d)) == [
        (1, 1, 37.5), (1, 2, 44.4444), (1, 3, 40.2), (1, 10, 60.0), (2, 4, 35.1), (2, 7, 60.0), (2, 8, 93.6), (3, 5, 40.0)
    ]
    assert rows(delivery.delivery_success_rate(d)) == [(1, 100), (2, 75), (3, 50)]


def test_ingredients(seed):
    lines, tops = seed.lines, seed.pizza_toppings
    recipes = rows(ingredients.ingredient_recipes(seed.pizza_recipes, seed.pizza_names, tops))
    assert len(recipes) == 14 and sum(r[0] == "Meatlovers" for r in recipes) == 8
    assert [tuple(r) for r in ingredients.ingredient_extras_ranking(lines, tops).collect()] == [
        (1, "Bacon", 4), (4, "Cheese", 1), (5, "Chicken", 1)
    ]
    assert [tuple(r) for r in ingredients.ingredient_exclusions_ranking(lines, tops).collect()] == [
        (4, "Cheese", 4), (2, "BBQ Sauce", 1), (6, "Mushrooms", 1)
    ]
    assert rows(ingredients.ingredient_top_extra(lines, tops)) == [(1, "Bacon", 4)]
    labels = rows(ingredients.ingredient_line_labels(lines, seed.pizza_names, tops))
    assert len(labels) == 14
    assert [x for o, x in labels if o == 4] == [
        "Meatlovers - Exclude Cheese", "Meatlovers - Exclude Cheese", "Vegetarian - Exclude Cheese"
    ]
    assert [x for o, x in labels if o == 10] == [
        "Meatlovers", "Meatlovers - Exclude BBQ Sauce, Mushrooms - Extra Bacon, Cheese"
    ]
    lists = rows(ingredients.ingredient_line_lists(lines, seed.pizza_names, seed.pizza_recipes, tops))
    assert len(lists) == 14
    assert (5, "Meatlovers: 2xBacon, BBQ Sauce, Beef, Cheese, Chicken, Mushrooms, Pepperoni, Salami") in lists
    assert (10, "Meatlovers: 2xBacon, Beef, 2xCheese, Chicken, Pepperoni, Salami") in lists
    usage = [tuple(r) for r in ingredients.ingredient_usage(lines, seed.deliveries, seed.pizza_recipes, tops).collect()]
    assert usage == [
        ("Bacon", 12), ("Mushrooms", 11), ("Cheese", 10), ("Beef", 9), ("Chicken", 9), ("Pepperoni", 9),
        ("Salami", 9), ("BBQ Sauce", 8), ("Onions", 3), ("Peppers", 3), ("Tomato Sauce", 3), ("Tomatoes", 3),
    ]
