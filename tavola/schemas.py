"""Declared schemas of the raw feeds and of the cleaned tables.

No field is declared NOT NULL: the feeds enforce no key or constraint, so every
column may hold nulls and every query must cope with them.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Loyalty scheme feeds.
PURCHASES = _schema(("customer_id", StringType()), ("order_date", DateType()), ("product_id", IntegerType()))
MENU = _schema(("product_id", IntegerType()), ("product_name", StringType()), ("price", IntegerType()))
MEMBERS = _schema(("customer_id", StringType()), ("join_date", DateType()))

# Pizza delivery feeds.
RUNNERS = _schema(("runner_id", LongType()), ("registration_date", DateType()))
CUSTOMER_ORDERS = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("pizza_id", IntegerType()),
    ("exclusions", StringType()),
    ("extras", StringType()),
    ("order_time", TimestampNTZType()),
)
RUNNER_ORDERS = _schema(
    ("order_id", LongType()),
    ("runner_id", LongType()),
    ("pickup_time", StringType()),
    ("distance", StringType()),
    ("duration", StringType()),
    ("cancellation", StringType()),
)
RUNNER_RATINGS = _schema(
    ("order_id", LongType()), ("rating", IntegerType()), ("rated_at", TimestampNTZType()), ("comment", StringType())
)
DISPATCH_LOG = _schema(
    ("order_id", LongType()),
    ("payment", StringType()),
    ("promised_at", TimestampNTZType()),
    ("ready_at", TimestampNTZType()),
    ("quoted_km", DoubleType()),
)
PIZZA_NAMES = _schema(("pizza_id", IntegerType()), ("pizza_name", StringType()))
PIZZA_RECIPES = _schema(("pizza_id", IntegerType()), ("toppings", StringType()))
PIZZA_TOPPINGS = _schema(("topping_id", IntegerType()), ("topping_name", StringType()))
PIZZA_PRICES = _schema(("pizza_id", IntegerType()), ("price", IntegerType()))

# Cleaned delivery rows: measures retyped from text.
DELIVERIES = _schema(
    ("order_id", LongType()),
    ("runner_id", LongType()),
    ("pickup_time", TimestampNTZType()),
    ("distance", DoubleType()),
    ("duration", IntegerType()),
    ("cancellation", StringType()),
)

FEEDS = {
    "purchases": PURCHASES,
    "menu": MENU,
    "members": MEMBERS,
    "runners": RUNNERS,
    "customer_orders": CUSTOMER_ORDERS,
    "runner_orders": RUNNER_ORDERS,
    "runner_ratings": RUNNER_RATINGS,
    "dispatch_log": DISPATCH_LOG,
    "pizza_names": PIZZA_NAMES,
    "pizza_recipes": PIZZA_RECIPES,
    "pizza_toppings": PIZZA_TOPPINGS,
    "pizza_prices": PIZZA_PRICES,
}

LOYALTY_FEEDS = ("purchases", "menu", "members")
ORDER_FEEDS = ("customer_orders", "runner_orders")
