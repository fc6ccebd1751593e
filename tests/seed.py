"""The two case studies' seed rows, typed from their text literals."""

from __future__ import annotations

from tavola import schemas
from tavola.sources.text_rows import inline_table

SALES = [
    ("A", "2021-01-01", "1"), ("A", "2021-01-01", "2"), ("A", "2021-01-07", "2"), ("A", "2021-01-10", "3"),
    ("A", "2021-01-11", "3"), ("A", "2021-01-11", "3"), ("B", "2021-01-01", "2"), ("B", "2021-01-02", "2"),
    ("B", "2021-01-04", "1"), ("B", "2021-01-11", "1"), ("B", "2021-01-16", "3"), ("B", "2021-02-01", "3"),
    ("C", "2021-01-01", "3"), ("C", "2021-01-01", "3"), ("C", "2021-01-07", "3"),
]
MENU = [("1", "sushi", "10"), ("2", "curry", "15"), ("3", "ramen", "12")]
MEMBERS = [("A", "2021-01-07"), ("B", "2021-01-09")]
RUNNERS = [("1", "2021-01-01"), ("2", "2021-01-03"), ("3", "2021-01-08"), ("4", "2021-01-15")]
CUSTOMER_ORDERS = [
    ("1", "101", "1", "", "", "2020-01-01 18:05:02"),
    ("2", "101", "1", "", "", "2020-01-01 19:00:52"),
    ("3", "102", "1", "", "", "2020-01-02 23:51:23"),
    ("3", "102", "2", "", None, "2020-01-02 23:51:23"),
    ("4", "103", "1", "4", "", "2020-01-04 13:23:46"),
    ("4", "103", "1", "4", "", "2020-01-04 13:23:46"),
    ("4", "103", "2", "4", "", "2020-01-04 13:23:46"),
    ("5", "104", "1", "null", "1", "2020-01-08 21:00:29"),
    ("6", "101", "2", "null", "null", "2020-01-08 21:03:13"),
    ("7", "105", "2", "null", "1", "2020-01-08 21:20:29"),
    ("8", "102", "1", "null", "null", "2020-01-09 23:54:33"),
    ("9", "103", "1", "4", "1, 5", "2020-01-10 11:22:59"),
    ("10", "104", "1", "null", "null", "2020-01-11 18:34:49"),
    ("10", "104", "1", "2, 6", "1, 4", "2020-01-11 18:34:49"),
]
RUNNER_ORDERS = [
    ("1", "1", "2020-01-01 18:15:34", "20km", "32 minutes", ""),
    ("2", "1", "2020-01-01 19:10:54", "20km", "27 minutes", ""),
    ("3", "1", "2020-01-03 00:12:37", "13.4km", "20 mins", None),
    ("4", "2", "2020-01-04 13:53:03", "23.4", "40", None),
    ("5", "3", "2020-01-08 21:10:57", "10", "15", None),
    ("6", "3", "null", "null", "null", "Restaurant Cancellation"),
    ("7", "2", "2020-01-08 21:30:45", "25km", "25mins", "null"),
    ("8", "2", "2020-01-10 00:15:02", "23.4 km", "15 minute", "null"),
    ("9", "2", "null", "null", "null", "Customer Cancellation"),
    ("10", "1", "2020-01-11 18:50:20", "10km", "10minutes", "null"),
]
PIZZA_NAMES = [("1", "Meatlovers"), ("2", "Vegetarian")]
PIZZA_RECIPES = [("1", "1, 2, 3, 4, 5, 6, 8, 10"), ("2", "4, 6, 7, 9, 11, 12")]
PIZZA_TOPPINGS = [
    ("1", "Bacon"), ("2", "BBQ Sauce"), ("3", "Beef"), ("4", "Cheese"), ("5", "Chicken"), ("6", "Mushrooms"),
    ("7", "Onions"), ("8", "Pepperoni"), ("9", "Peppers"), ("10", "Salami"), ("11", "Tomatoes"),
    ("12", "Tomato Sauce"),
]
PIZZA_PRICES = [("1", "12"), ("2", "10")]
# Made up for the tests: one rating per order, rating = order_id % 5 + 1.
RUNNER_RATINGS = [(str(o), str(o % 5 + 1), f"2020-02-01 10:00:{o:02d}", None) for o in range(1, 11)]


class Seed:
    """Typed seed tables, built once per session."""

    def __init__(self, spark):
        def t(rows, name):
            return inline_table(spark, rows, schemas.FEEDS[name])

        self.purchases = t(SALES, "purchases")
        self.menu = t(MENU, "menu")
        self.members = t(MEMBERS, "members")
        self.runners = t(RUNNERS, "runners")
        self.customer_orders = t(CUSTOMER_ORDERS, "customer_orders")
        self.runner_orders = t(RUNNER_ORDERS, "runner_orders")
        self.pizza_names = t(PIZZA_NAMES, "pizza_names")
        self.pizza_recipes = t(PIZZA_RECIPES, "pizza_recipes")
        self.pizza_toppings = t(PIZZA_TOPPINGS, "pizza_toppings")
        self.pizza_prices = t(PIZZA_PRICES, "pizza_prices")
        self.runner_ratings = t(RUNNER_RATINGS, "runner_ratings")
        from tavola.plans.cleansing import clean_customer_orders, clean_runner_orders

        self.lines = clean_customer_orders(self.customer_orders)
        self.deliveries = clean_runner_orders(self.runner_orders)
