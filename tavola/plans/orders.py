"""Order metrics over cleaned lines and deliveries.

A line is one pizza; an order is delivered when a delivery row of it has a null
cancellation.  The counts below weigh a line once per delivered row of its
order, which is how an order dispatched twice with differing rows is counted.

Scale notes.  Pairing every line with every delivered row of its order would
emit lines x rows for an order that is both large and dispatched many times.
Instead the delivered rows are first counted per order (a partial aggregate, so
a hot order costs one row per task), and each line is joined to that single
per-order row and carries the count as a weight (`_copies`).  The join is
many-to-one and every count is a sum of weights.  Customers and runners can be
hot too, but every per-customer or per-runner answer is a plain aggregate whose
partial step runs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.calendar import iso_weekday, weekday_name
from tavola.plans.cleansing import DELIVERIES_CTE, LINES_CTE


def delivered(deliveries: DataFrame) -> DataFrame:
    """Delivery rows of delivered orders."""
    return deliveries.where(F.col("cancellation").isNull())


def delivered_copies(deliveries: DataFrame) -> DataFrame:
    """Per delivered order: how many delivered rows it has (`_copies`, usually 1)."""
    return delivered(deliveries).where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count("*").alias("_copies")
    )


def delivered_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each cleaned line of a delivered order, weighted by the delivered rows of its order (`_copies`).

    Summing `_copies` over lines counts what pairing each line with every
    delivered row of its order would count, without emitting those pairs.
    """
    return lines.join(delivered_copies(deliveries), "order_id")


def weighted_count(condition: F.Column | None = None) -> F.Column:
    """Sum of line weights (where `condition` holds); 0 over no rows, like a count."""
    weight = F.col("_copies") if condition is None else F.when(condition, F.col("_copies")).otherwise(F.lit(0))
    return F.coalesce(F.sum(weight), F.lit(0)).cast("bigint")


def orders_item_count(customer_orders: DataFrame) -> DataFrame:
    """Pizzas ordered, cancelled orders included."""
    return customer_orders.agg(F.count("pizza_id").alias("pizza_count"))


def orders_unique_count(customer_orders: DataFrame) -> DataFrame:
    """Distinct orders placed."""
    return customer_orders.agg(F.count_distinct("order_id").alias("order_count"))


def orders_delivered_by_runner(deliveries: DataFrame) -> DataFrame:
    """Delivered orders per runner; runners without a delivery are absent."""
    return delivered(deliveries).groupBy("runner_id").agg(F.count("order_id").alias("delivered_orders"))


def orders_delivered_by_type(lines: DataFrame, deliveries: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Delivered pizzas per pizza name."""
    return (
        delivered_lines(lines, deliveries)
        .groupBy("pizza_id")
        .agg(weighted_count().alias("_n"))
        .join(pizza_names, "pizza_id")
        .groupBy("pizza_name")
        .agg(F.sum("_n").cast("bigint").alias("pizza_count"))
    )


def orders_by_customer_type(customer_orders: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Pizzas ordered per customer and pizza name, long form, cancelled orders included."""
    return (
        customer_orders.join(pizza_names, "pizza_id")
        .groupBy("customer_id", "pizza_name")
        .agg(F.count("*").alias("pizza_count"))
    )


def orders_max_delivered_size(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The most pizzas delivered in one order (null when nothing is delivered)."""
    per_order = delivered_lines(lines, deliveries).groupBy("order_id").agg(
        weighted_count(F.col("pizza_id").isNotNull()).alias("_n")
    )
    return per_order.agg(F.max("_n").alias("max_pizzas"))


def _changed() -> F.Column:
    return F.col("exclusions").isNotNull() | F.col("extras").isNotNull()


def orders_change_split(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per customer: delivered pizzas with at least one change, and with none."""
    return delivered_lines(lines, deliveries).groupBy("customer_id").agg(
        weighted_count(_changed()).alias("no_of_orders_atleast_1_change"),
        weighted_count(~_changed()).alias("no_of_orders_no_change"),
    )


def orders_both_changes(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered pizzas with both exclusions and extras."""
    both = F.col("exclusions").isNotNull() & F.col("extras").isNotNull()
    return delivered_lines(lines, deliveries).agg(weighted_count(both).alias("pizza_count"))


def orders_volume_by_hour(customer_orders: DataFrame) -> DataFrame:
    """Pizzas ordered per hour of the day (0-23); hours without orders are absent."""
    return customer_orders.groupBy(F.hour("order_time").alias("hour_of_day")).agg(
        F.count("pizza_id").alias("total_volume")
    )


def orders_volume_by_weekday(customer_orders: DataFrame) -> DataFrame:
    """Pizzas ordered per weekday name (lower case, blank-padded to 9 characters)."""
    return customer_orders.groupBy(weekday_name("order_time").alias("day_of_week")).agg(
        F.count("pizza_id").alias("total_volume")
    )


def orders_volume_by_weekday_orders(customer_orders: DataFrame) -> DataFrame:
    """Distinct orders placed per weekday name."""
    return customer_orders.groupBy(weekday_name("order_time").alias("day_of_week")).agg(
        F.count_distinct("order_id").alias("total_volume")
    )


def order_hour_weekday_grid(customer_orders: DataFrame) -> DataFrame:
    """Pizzas ordered per ISO weekday (1 Monday .. 7 Sunday) and hour, for staffing."""
    return (
        customer_orders.where(F.col("order_time").isNotNull())
        .groupBy(iso_weekday("order_time").alias("day_of_week"), F.hour("order_time").alias("hour_of_day"))
        .agg(F.count("pizza_id").alias("total_volume"))
    )


def order_facts(lines: DataFrame) -> DataFrame:
    """Per order with lines: pizzas, earliest order time and smallest customer id."""
    return lines.groupBy("order_id").agg(
        F.count("pizza_id").alias("pizza_count"),
        F.min("order_time").alias("order_time"),
        F.min("customer_id").alias("customer_id"),
    )


# Reference SQL (DuckDB) for the order metrics, over views named after the feeds.
PAIRS_CTE = "pairs AS (SELECT l.*, d.runner_id, d.pickup_time, d.distance, d.duration FROM lines l "\
            "JOIN deliveries d ON l.order_id = d.order_id WHERE d.cancellation IS NULL)"
WITH_PAIRS = f"WITH {LINES_CTE}, {DELIVERIES_CTE}, {PAIRS_CTE}"
WEEKDAY_SQL = "rpad(lower(dayname(order_time)), 9, ' ')"

ORDERS_ITEM_COUNT_SQL = "SELECT count(pizza_id) AS pizza_count FROM customer_orders"
ORDERS_UNIQUE_COUNT_SQL = "SELECT count(DISTINCT order_id) AS order_count FROM customer_orders"
ORDERS_DELIVERED_BY_RUNNER_SQL = f"""
WITH {DELIVERIES_CTE}
SELECT runner_id, count(order_id) AS delivered_orders FROM deliveries WHERE cancellation IS NULL GROUP BY runner_id
"""
ORDERS_DELIVERED_BY_TYPE_SQL = f"""
{WITH_PAIRS}
SELECT n.pizza_name, count(*) AS pizza_count FROM pairs p JOIN pizza_names n ON p.pizza_id = n.pizza_id
GROUP BY n.pizza_name
"""
ORDERS_BY_CUSTOMER_TYPE_SQL = """
SELECT c.customer_id, n.pizza_name, count(*) AS pizza_count
FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id GROUP BY c.customer_id, n.pizza_name
"""
ORDERS_MAX_DELIVERED_SIZE_SQL = f"""
{WITH_PAIRS}
SELECT max(n) AS max_pizzas FROM (SELECT order_id, count(pizza_id) AS n FROM pairs GROUP BY order_id)
"""
ORDERS_CHANGE_SPLIT_SQL = f"""
{WITH_PAIRS}
SELECT customer_id,
       count(*) FILTER (WHERE exclusions IS NOT NULL OR extras IS NOT NULL) AS no_of_orders_atleast_1_change,
       count(*) FILTER (WHERE exclusions IS NULL AND extras IS NULL) AS no_of_orders_no_change
FROM pairs GROUP BY customer_id
"""
ORDERS_BOTH_CHANGES_SQL = f"""
{WITH_PAIRS}
SELECT count(*) FILTER (WHERE exclusions IS NOT NULL AND extras IS NOT NULL) AS pizza_count FROM pairs
"""
ORDERS_VOLUME_BY_HOUR_SQL = """
SELECT CAST(hour(order_time) AS INTEGER) AS hour_of_day, count(pizza_id) AS total_volume
FROM customer_orders GROUP BY 1
"""
ORDERS_VOLUME_BY_WEEKDAY_SQL = f"""
SELECT {WEEKDAY_SQL} AS day_of_week, count(pizza_id) AS total_volume FROM customer_orders GROUP BY 1
"""
ORDERS_VOLUME_BY_WEEKDAY_ORDERS_SQL = f"""
SELECT {WEEKDAY_SQL} AS day_of_week, count(DISTINCT order_id) AS total_volume FROM customer_orders GROUP BY 1
"""
ORDER_HOUR_WEEKDAY_GRID_SQL = """
SELECT CAST(isodow(order_time) AS INTEGER) AS day_of_week, CAST(hour(order_time) AS INTEGER) AS hour_of_day,
       count(pizza_id) AS total_volume
FROM customer_orders WHERE order_time IS NOT NULL GROUP BY 1, 2
"""
