"""Courier (runner) performance over cleaned lines and deliveries.

Times are without zone; a pickup after midnight is simply a later time.
Minutes are computed from exact microsecond differences, and means of them
are exact integer sums divided once, so results do not depend on how rows are
split across tasks.

Scale notes.  Line-weighted answers are defined over every (line, delivery
row) pair of an order, but never emit those pairs: each side is first reduced
to one row per order (or per order and time), a partial aggregate, and the
pair sums are rebuilt from the per-order sums (a sum over pairs of
pickup - order time is count(lines) * pickup - sum(order times)).  The joins
are then many-to-one on order_id, so an order that is both large and
dispatched many times stays cheap.  Per-order answers likewise reduce lines to
one row per order before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.calendar import MICROS_PER_MINUTE, elapsed_micros, week_of_month, weeks_since
from tavola.plans.cleansing import DELIVERIES_CTE, LINES_CTE
from tavola.plans.orders import WITH_PAIRS, delivered

SIGNUP_ANCHOR = "2021-01-01"


def _mean_minutes(micros: F.Column) -> F.Column:
    """Mean of microsecond spans, in minutes; null when no span is known."""
    return F.try_divide(F.sum(micros), F.count(micros) * F.lit(float(MICROS_PER_MINUTE)))


def speed_kmh(distance: F.Column, duration_minutes: F.Column) -> F.Column:
    """Kilometres per hour; null when the duration is zero or unknown."""
    return F.try_divide(distance * 60, duration_minutes)


def delivery_signups_by_week(runners: DataFrame) -> DataFrame:
    """Runner sign-ups per week of the month (weeks of different months are counted together)."""
    return runners.groupBy(week_of_month("registration_date").alias("signup_week")).agg(
        F.count("runner_id").alias("no_of_runner_signups")
    )


def delivery_signups_by_anchored_week(runners: DataFrame, anchor: str = SIGNUP_ANCHOR) -> DataFrame:
    """Runner sign-ups per seven-day period counted from `anchor`."""
    return runners.groupBy(weeks_since("registration_date", anchor).cast("bigint").alias("signup_week")).agg(
        F.count("runner_id").alias("no_of_runner_signups")
    )


EXACT = "decimal(38,0)"


def _micros_since_epoch(c: str) -> F.Column:
    """Exact microseconds of a zone-less time since 1970-01-01 00:00:00, as a wide decimal."""
    return elapsed_micros(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c).cast(EXACT)


def delivery_avg_pickup_minutes(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean order-to-pickup minutes per runner over line/delivery pairs, no cancellation filter.

    Per order, the timed lines are counted and their order times summed (as
    exact microseconds); each delivery row then stands for all its pairs:
    `timed * pickup - summed` microseconds over `timed` pairs.
    """
    per_order = lines.groupBy("order_id").agg(
        F.count("order_time").alias("_timed"),
        F.sum(_micros_since_epoch("order_time")).alias("_summed"),
    )
    rows = deliveries.join(per_order, "order_id")
    picked = F.col("pickup_time").isNotNull()
    span = F.col("_timed").cast(EXACT) * _micros_since_epoch("pickup_time") - F.col("_summed")
    return rows.groupBy("runner_id").agg(
        F.try_divide(
            F.sum(F.when(picked & (F.col("_timed") > 0), span)).cast("double"),
            F.sum(F.when(picked, F.col("_timed"))) * F.lit(float(MICROS_PER_MINUTE)),
        ).alias("avg_time_to_arrive")
    )


def order_start_times(lines: DataFrame) -> DataFrame:
    """Earliest known order time of each order that has lines."""
    return lines.groupBy("order_id").agg(F.min("order_time").alias("order_time"))


def delivery_avg_pickup_minutes_per_order(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean order-to-pickup minutes per runner, each (order, runner, pickup) counted once."""
    pickups = (
        deliveries.where(F.col("pickup_time").isNotNull())
        .select("order_id", "runner_id", "pickup_time")
        .distinct()
    )
    joined = pickups.join(order_start_times(lines).where(F.col("order_time").isNotNull()), "order_id")
    return joined.groupBy("runner_id").agg(
        _mean_minutes(elapsed_micros("order_time", "pickup_time")).alias("avg_time_to_arrive")
    )


def delivery_prep_time_by_size(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean preparation minutes of delivered orders by the number of pizzas in them.

    Groups are (order, pickup time, order time) over line/delivery pairs; a
    group's pizza count is (lines with that order time) x (delivered rows with
    that pickup time), so both sides are counted per order and time first.
    """
    line_times = lines.groupBy("order_id", "order_time").agg(F.count("pizza_id").alias("_pizzas"))
    pickups = (
        delivered(deliveries)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id", "pickup_time")
        .agg(F.count("*").alias("_rows"))
    )
    per_order = line_times.join(pickups, "order_id").select(
        "order_id", "pickup_time", "order_time", (F.col("_pizzas") * F.col("_rows")).alias("no_of_pizzas")
    )
    return per_order.groupBy("no_of_pizzas").agg(
        _mean_minutes(elapsed_micros("order_time", "pickup_time")).alias("avg_prep_minutes")
    )


def delivery_avg_distance(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean km per customer over line/delivery pairs (an order counts once per pizza).

    Lines are counted per (order, customer) and distances summed per order, so
    a pair sum is (lines) x (order's summed km) over (lines) x (order's known km).
    """
    per_customer_order = lines.groupBy("order_id", "customer_id").agg(F.count("*").alias("_lines"))
    per_order = deliveries.groupBy("order_id").agg(
        F.sum("distance").alias("_km"), F.count("distance").alias("_known")
    )
    rows = per_customer_order.join(per_order, "order_id")
    return rows.groupBy("customer_id").agg(
        F.try_divide(
            F.sum(F.col("_lines") * F.col("_km")).cast("double"), F.sum(F.col("_lines") * F.col("_known"))
        ).alias("avg_distance")
    )


def delivery_avg_distance_per_order(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean km per customer with each (order, distance) counted once."""
    distances = deliveries.where(F.col("distance").isNotNull()).select("order_id", "distance").distinct()
    customers = lines.select("order_id", "customer_id").distinct()
    return (
        distances.join(customers, "order_id")
        .groupBy("customer_id")
        .agg(F.avg("distance").alias("avg_distance"))
    )


def delivery_duration_range(deliveries: DataFrame) -> DataFrame:
    """Longest minus shortest known delivery duration, in minutes."""
    return deliveries.agg((F.max("duration") - F.min("duration")).cast("int").alias("delivery_time_diff"))


def delivery_speed(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """km/h per runner and order: summed distance * 60 over summed duration; null for zero duration.

    Over line/delivery pairs both sums are (lines of the order) times the sums
    over its delivery rows, so the ratio only needs the order to have a line.
    """
    ordered = lines.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    rows = deliveries.where(F.col("distance").isNotNull()).join(ordered, "order_id", "left_semi")
    return rows.groupBy("runner_id", "order_id").agg(
        F.try_divide(F.sum(F.col("distance") * 60), F.sum("duration")).alias("avg_speed")
    )


def _success_counts(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy("runner_id").agg(
        F.count_if(F.col("cancellation").isNull()).alias("_delivered"),
        F.count("order_id").alias("_dispatched"),
    )


def delivery_success_rate(deliveries: DataFrame) -> DataFrame:
    """Percentage of each runner's orders delivered, truncated to a whole number (2 of 3 gives 66)."""
    pct = F.when(F.col("_dispatched") > 0, F.expr("(100 * _delivered) div _dispatched"))
    return _success_counts(deliveries).select("runner_id", pct.cast("bigint").alias("success_pct"))


def delivery_success_rate_exact(deliveries: DataFrame) -> DataFrame:
    """Percentage of each runner's orders delivered, as a fraction."""
    pct = F.try_divide(F.col("_delivered") * 100.0, F.col("_dispatched"))
    return _success_counts(deliveries).select("runner_id", pct.alias("success_pct"))


def cancellation_reasons(deliveries: DataFrame) -> DataFrame:
    """Cancellation reasons, spellings differing only by case or outer blanks merged, with distinct orders."""
    reason = F.lower(F.trim(F.col("cancellation")))
    return (
        deliveries.where(F.col("cancellation").isNotNull())
        .groupBy(reason.alias("reason"))
        .agg(F.count_distinct("order_id").alias("orders"))
    )


def approx_duration_quantiles(deliveries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of delivered durations per runner, with exact counts.

    The quantile sketch is merged partially per task, so a busy runner costs a
    sketch, not all its rows; `accuracy` bounds the rank error at n / accuracy.
    """
    rows = delivered(deliveries).where(F.col("duration").isNotNull())
    return rows.groupBy("runner_id").agg(
        F.count("*").alias("n"),
        F.percentile_approx("duration", 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx("duration", 0.9, accuracy).cast("int").alias("p90"),
    )


# Reference SQL (DuckDB) for courier performance, over views named after the feeds.
ALL_PAIRS_CTE = "allpairs AS (SELECT l.*, d.runner_id, d.pickup_time, d.distance, d.duration, d.cancellation "\
                "FROM lines l JOIN deliveries d ON l.order_id = d.order_id)"
MICROS_SQL = "date_diff('microsecond', {start}, {end})"

DELIVERY_SIGNUPS_BY_WEEK_SQL = """
SELECT CAST(CAST(floor((day(registration_date) - 1) / 7) + 1 AS BIGINT) AS VARCHAR) AS signup_week,
       count(runner_id) AS no_of_runner_signups
FROM runners GROUP BY 1
"""
DELIVERY_SIGNUPS_BY_ANCHORED_WEEK_SQL = """
SELECT CAST(floor(date_diff('day', DATE '2021-01-01', registration_date) / 7) + 1 AS BIGINT) AS signup_week,
       count(runner_id) AS no_of_runner_signups
FROM runners GROUP BY 1
"""
DELIVERY_AVG_PICKUP_MINUTES_SQL = f"""
WITH {LINES_CTE}, {DELIVERIES_CTE}, {ALL_PAIRS_CTE}
SELECT runner_id, avg({MICROS_SQL.format(start='order_time', end='pickup_time')}) / 60000000.0 AS avg_time_to_arrive
FROM allpairs GROUP BY runner_id
"""
DELIVERY_AVG_PICKUP_MINUTES_PER_ORDER_SQL = f"""
WITH {LINES_CTE}, {DELIVERIES_CTE},
starts AS (SELECT order_id, min(order_time) AS order_time FROM lines GROUP BY order_id),
pickups AS (SELECT DISTINCT order_id, runner_id, pickup_time FROM deliveries WHERE pickup_time IS NOT NULL)
SELECT p.runner_id, avg({MICROS_SQL.format(start='s.order_time', end='p.pickup_time')}) / 60000000.0
       AS avg_time_to_arrive
FROM pickups p JOIN starts s ON p.order_id = s.order_id WHERE s.order_time IS NOT NULL GROUP BY p.runner_id
"""
DELIVERY_PREP_TIME_BY_SIZE_SQL = f"""
{WITH_PAIRS},
per_order AS (SELECT order_id, pickup_time, order_time, count(pizza_id) AS no_of_pizzas
              FROM pairs GROUP BY order_id, pickup_time, order_time)
SELECT no_of_pizzas, avg({MICROS_SQL.format(start='order_time', end='pickup_time')}) / 60000000.0 AS avg_prep_minutes
FROM per_order GROUP BY no_of_pizzas
"""
DELIVERY_AVG_DISTANCE_SQL = f"""
WITH {LINES_CTE}, {DELIVERIES_CTE}, {ALL_PAIRS_CTE}
SELECT customer_id, avg(distance) AS avg_distance FROM allpairs GROUP BY customer_id
"""
DELIVERY_AVG_DISTANCE_PER_ORDER_SQL = f"""
WITH {LINES_CTE}, {DELIVERIES_CTE}
SELECT c.customer_id, avg(d.distance) AS avg_distance
FROM (SELECT DISTINCT order_id, distance FROM deliveries WHERE distance IS NOT NULL) d
JOIN (SELECT DISTINCT order_id, customer_id FROM lines) c ON d.order_id = c.order_id
GROUP BY c.customer_id
"""
DELIVERY_DURATION_RANGE_SQL = f"""
WITH {DELIVERIES_CTE} SELECT CAST(max(duration) - min(duration) AS INTEGER) AS delivery_time_diff FROM deliveries
"""
DELIVERY_SPEED_SQL = f"""
WITH {LINES_CTE}, {DELIVERIES_CTE}, {ALL_PAIRS_CTE}
SELECT runner_id, order_id,
       CASE WHEN sum(duration) <> 0 THEN sum(distance * 60) / sum(duration) END AS avg_speed
FROM allpairs WHERE distance IS NOT NULL GROUP BY runner_id, order_id
"""
DELIVERY_SUCCESS_RATE_SQL = f"""
WITH {DELIVERIES_CTE}
SELECT runner_id,
       CASE WHEN count(order_id) > 0
            THEN CAST((100 * count(*) FILTER (WHERE cancellation IS NULL)) // count(order_id) AS BIGINT) END
       AS success_pct
FROM deliveries GROUP BY runner_id
"""
DELIVERY_SUCCESS_RATE_EXACT_SQL = f"""
WITH {DELIVERIES_CTE}
SELECT runner_id,
       CASE WHEN count(order_id) > 0
            THEN 100.0 * count(*) FILTER (WHERE cancellation IS NULL) / count(order_id) END AS success_pct
FROM deliveries GROUP BY runner_id
"""
CANCELLATION_REASONS_SQL = f"""
WITH {DELIVERIES_CTE}
SELECT lower(trim(cancellation)) AS reason, count(DISTINCT order_id) AS orders
FROM deliveries WHERE cancellation IS NOT NULL GROUP BY 1
"""
