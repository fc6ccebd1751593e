"""Business reports built on the cleaned tables: daily KPIs, rolling revenue, scorecards, cohorts.

Calendar-shaped answers (days, months, hours) have at most a few thousand
groups; everything per line or per order is aggregated before it is joined.
The rolling seven-day sum is computed without a window over all days: each
day's revenue is sent to the seven days it counts for, and those are summed
per day, which parallelises like any aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions.calendar import month_start, months_between_starts
from tavola.plans.delivery import speed_kmh
from tavola.plans.cleansing import DELIVERIES_CTE
from tavola.plans.orders import WITH_PAIRS, delivered, delivered_lines
from tavola.plans.pricing import price_per_pizza
from tavola.plans.ratings import current_ratings, ratings_table


def _order_dispatch(deliveries: DataFrame) -> DataFrame:
    """Per order: how many delivered and how many cancelled delivery rows it has."""
    return deliveries.groupBy("order_id").agg(
        F.count_if(F.col("cancellation").isNull()).alias("_delivered_rows"),
        F.count_if(F.col("cancellation").isNotNull()).alias("_cancelled_rows"),
    )


def _daily_lines(lines: DataFrame, deliveries: DataFrame, pizza_prices: DataFrame) -> DataFrame:
    """Per (day, order): pizzas, dispatch flags and delivered revenue of the day's lines."""
    per_order_day = (
        lines.where(F.col("order_time").isNotNull())
        .join(price_per_pizza(pizza_prices), "pizza_id", "left")
        .groupBy(F.to_date("order_time").alias("order_day"), "order_id")
        .agg(F.count("pizza_id").alias("_pizzas"), F.sum("_price").alias("_line_revenue"))
    )
    return per_order_day.join(_order_dispatch(deliveries), "order_id", "left")


def daily_order_kpis(lines: DataFrame, deliveries: DataFrame, pizza_prices: DataFrame) -> DataFrame:
    """Per order day: pizzas, orders, delivered and cancelled orders, delivered revenue."""
    rows = _daily_lines(lines, deliveries, pizza_prices)
    has_delivery = F.coalesce(F.col("_delivered_rows"), F.lit(0)) > 0
    has_cancel = F.coalesce(F.col("_cancelled_rows"), F.lit(0)) > 0
    revenue = F.col("_line_revenue") * F.col("_delivered_rows")
    return rows.groupBy("order_day").agg(
        F.sum("_pizzas").cast("bigint").alias("pizzas"),
        # There is one row for each day and order.
        F.count("order_id").alias("orders"),
        F.count_if(has_delivery & F.col("order_id").isNotNull()).alias("delivered_orders"),
        F.count_if(has_cancel & F.col("order_id").isNotNull()).alias("cancelled_orders"),
        F.coalesce(F.sum(revenue), F.lit(0)).cast("bigint").alias("revenue"),
    )


def rolling_week_revenue(lines: DataFrame, deliveries: DataFrame, pizza_prices: DataFrame, days: int = 7) -> DataFrame:
    """Delivered revenue per order day and over the `days` days ending that day; idle days show 0."""
    rows = _daily_lines(lines, deliveries, pizza_prices)
    daily = rows.groupBy("order_day").agg(
        F.coalesce(F.sum(F.col("_line_revenue") * F.col("_delivered_rows")), F.lit(0)).cast("bigint").alias("revenue")
    )
    span = daily.agg(F.min("order_day").alias("_first"), F.max("order_day").alias("_last"))
    calendar = span.select(F.explode(F.sequence("_first", "_last")).alias("order_day"))
    spread = daily.select(
        F.explode(F.sequence("order_day", F.date_add("order_day", days - 1))).alias("order_day"), "revenue"
    )
    trailing = spread.groupBy("order_day").agg(F.sum("revenue").cast("bigint").alias("revenue_7d"))
    return (
        calendar.join(daily, "order_day", "left")
        .join(trailing, "order_day", "left")
        .select(
            "order_day",
            F.coalesce("revenue", F.lit(0)).cast("bigint").alias("revenue"),
            F.coalesce("revenue_7d", F.lit(0)).cast("bigint").alias("revenue_7d"),
        )
    )


def runner_scorecard(runners: DataFrame, deliveries: DataFrame, runner_ratings: DataFrame) -> DataFrame:
    """Per runner: registration, delivered orders, success rate, km, mean speed and mean rating."""
    done = F.col("cancellation").isNull()
    speed = speed_kmh(F.col("distance"), F.col("duration"))
    work = deliveries.where(F.col("runner_id").isNotNull()).groupBy("runner_id").agg(
        F.count_if(done).alias("delivered_orders"),
        F.try_divide(F.count_if(done) * 100.0, F.count("order_id")).alias("success_pct"),
        F.coalesce(F.sum(F.when(done, F.col("distance"))), F.lit(0.0)).alias("total_km"),
        F.avg(F.when(done, speed)).alias("avg_speed"),
    )
    rated_orders = current_ratings(ratings_table(runner_ratings, deliveries)).select("order_id", "rating")
    runner_orders = delivered(deliveries).where(F.col("runner_id").isNotNull()).select("runner_id", "order_id").distinct()
    rating = runner_orders.join(rated_orders, "order_id").groupBy("runner_id").agg(F.avg("rating").alias("avg_rating"))
    registered = runners.where(F.col("runner_id").isNotNull()).groupBy("runner_id").agg(
        F.min("registration_date").alias("registration_date")
    )
    return (
        registered.join(work, "runner_id", "full")
        .join(rating, "runner_id", "left")
        .select(
            "runner_id",
            "registration_date",
            F.coalesce("delivered_orders", F.lit(0)).cast("bigint").alias("delivered_orders"),
            "success_pct",
            F.coalesce("total_km", F.lit(0.0)).alias("total_km"),
            "avg_speed",
            "avg_rating",
        )
    )


def customer_order_cohorts(customer_orders: DataFrame) -> DataFrame:
    """Customers by month of first order, and how many of them order in each later month."""
    months = (
        customer_orders.where(F.col("customer_id").isNotNull() & F.col("order_time").isNotNull())
        .select("customer_id", month_start("order_time").alias("_month"))
        .distinct()
    )
    cohort = F.min("_month").over(Window.partitionBy("customer_id"))
    return (
        months.withColumn("cohort_month", cohort)
        .groupBy("cohort_month", months_between_starts("cohort_month", "_month").alias("months_since"))
        .agg(F.count("*").alias("customers"))
    )


def monthly_pizza_rank(lines: DataFrame, deliveries: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Delivered pizzas per month and pizza name, dense-ranked by count within the month."""
    per_pizza = (
        delivered_lines(lines, deliveries)
        .where(F.col("order_time").isNotNull())
        .groupBy(month_start("order_time").alias("order_month"), "pizza_id")
        .agg(F.sum("_copies").alias("_n"))
    )
    counts = (
        per_pizza.join(pizza_names, "pizza_id")
        .groupBy("order_month", "pizza_name")
        .agg(F.sum("_n").cast("bigint").alias("pizza_count"))
    )
    rank = F.dense_rank().over(Window.partitionBy("order_month").orderBy(F.desc("pizza_count")))
    return counts.withColumn("rank_in_month", rank.cast("int"))


def approx_daily_customers(customer_orders: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct customers per order day (HyperLogLog++, merged per task)."""
    return (
        customer_orders.where(F.col("order_time").isNotNull())
        .groupBy(F.to_date("order_time").alias("order_day"))
        .agg(F.approx_count_distinct("customer_id", relative_error).alias("customers_estimate"))
    )


# Reference SQL (DuckDB) for the reports, over views named after the feeds.
DAILY_REVENUE_CTE = (
    "daily_rev AS (SELECT CAST(p.order_time AS DATE) AS order_day, sum(pr.price) AS revenue FROM pairs p "
    "JOIN pizza_prices pr ON p.pizza_id = pr.pizza_id WHERE p.order_time IS NOT NULL GROUP BY 1)"
)

DAILY_ORDER_KPIS_SQL = f"""
{WITH_PAIRS}, {DAILY_REVENUE_CTE},
flags AS (SELECT order_id, bool_or(cancellation IS NULL) AS dlv, bool_or(cancellation IS NOT NULL) AS cnc
          FROM deliveries GROUP BY order_id),
days AS (SELECT CAST(l.order_time AS DATE) AS order_day, count(l.pizza_id) AS pizzas,
                count(DISTINCT l.order_id) AS orders,
                count(DISTINCT CASE WHEN f.dlv THEN l.order_id END) AS delivered_orders,
                count(DISTINCT CASE WHEN f.cnc THEN l.order_id END) AS cancelled_orders
         FROM lines l LEFT JOIN flags f ON l.order_id = f.order_id WHERE l.order_time IS NOT NULL GROUP BY 1)
SELECT d.*, coalesce(r.revenue, 0) AS revenue FROM days d LEFT JOIN daily_rev r USING (order_day)
"""

ROLLING_WEEK_REVENUE_SQL = f"""
{WITH_PAIRS}, {DAILY_REVENUE_CTE},
span AS (SELECT min(CAST(order_time AS DATE)) AS lo, max(CAST(order_time AS DATE)) AS hi FROM lines),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS order_day FROM span),
filled AS (SELECT c.order_day, coalesce(r.revenue, 0) AS revenue FROM cal c LEFT JOIN daily_rev r USING (order_day))
SELECT order_day, revenue,
       sum(revenue) OVER (ORDER BY order_day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS revenue_7d
FROM filled
"""

RUNNER_SCORECARD_SQL = f"""
WITH {DELIVERIES_CTE}, valid AS (SELECT * FROM runner_ratings r WHERE rating BETWEEN 1 AND 5 AND EXISTS
     (SELECT 1 FROM deliveries d WHERE d.order_id = r.order_id AND d.cancellation IS NULL)),
current AS (SELECT order_id, rating FROM (SELECT *, row_number() OVER (PARTITION BY order_id
            ORDER BY rated_at DESC NULLS LAST, rating DESC, comment ASC NULLS LAST) AS rn FROM valid) WHERE rn = 1),
ids AS (SELECT runner_id FROM runners WHERE runner_id IS NOT NULL
        UNION SELECT runner_id FROM deliveries WHERE runner_id IS NOT NULL),
reg AS (SELECT runner_id, min(registration_date) AS registration_date FROM runners GROUP BY runner_id),
work AS (SELECT runner_id, count(*) FILTER (WHERE cancellation IS NULL) AS delivered_orders,
                CASE WHEN count(order_id) > 0
                     THEN 100.0 * count(*) FILTER (WHERE cancellation IS NULL) / count(order_id) END AS success_pct,
                coalesce(sum(distance) FILTER (WHERE cancellation IS NULL), 0) AS total_km,
                avg(CASE WHEN duration <> 0 THEN distance * 60 / duration END)
                    FILTER (WHERE cancellation IS NULL) AS avg_speed
         FROM deliveries GROUP BY runner_id),
rate AS (SELECT o.runner_id, avg(c.rating) AS avg_rating
         FROM (SELECT DISTINCT runner_id, order_id FROM deliveries WHERE cancellation IS NULL) o
         JOIN current c ON o.order_id = c.order_id GROUP BY o.runner_id)
SELECT i.runner_id, g.registration_date, coalesce(w.delivered_orders, 0) AS delivered_orders, w.success_pct,
       coalesce(w.total_km, 0) AS total_km, w.avg_speed, r.avg_rating
FROM ids i LEFT JOIN reg g USING (runner_id) LEFT JOIN work w USING (runner_id) LEFT JOIN rate r USING (runner_id)
"""

CUSTOMER_ORDER_COHORTS_SQL = """
WITH c AS (SELECT customer_id, CAST(date_trunc('month', order_time) AS DATE) AS m FROM customer_orders
           WHERE customer_id IS NOT NULL AND order_time IS NOT NULL),
f AS (SELECT customer_id, min(m) AS cohort_month FROM c GROUP BY customer_id)
SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, c.m) AS INTEGER) AS months_since,
       count(DISTINCT c.customer_id) AS customers
FROM c JOIN f USING (customer_id) GROUP BY 1, 2
"""

MONTHLY_PIZZA_RANK_SQL = f"""
{WITH_PAIRS},
counts AS (SELECT CAST(date_trunc('month', p.order_time) AS DATE) AS order_month, n.pizza_name,
                  count(*) AS pizza_count
           FROM pairs p JOIN pizza_names n ON p.pizza_id = n.pizza_id WHERE p.order_time IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(dense_rank() OVER (PARTITION BY order_month ORDER BY pizza_count DESC) AS INTEGER) AS rank_in_month
FROM counts
"""

# Exact distinct customers per day, the figure the estimate is held against.
EXACT_DAILY_CUSTOMERS_SQL = """
SELECT CAST(order_time AS DATE) AS order_day, count(DISTINCT customer_id) AS customers_estimate
FROM customer_orders WHERE order_time IS NOT NULL GROUP BY 1
"""


def runner_weekly_utilisation(deliveries: DataFrame) -> DataFrame:
    """Per runner and week of pickup (weeks start on Monday): delivered orders, km and minutes on the road."""
    rows = delivered(deliveries).where(F.col("pickup_time").isNotNull() & F.col("runner_id").isNotNull())
    return rows.groupBy("runner_id", F.to_date(F.date_trunc("week", "pickup_time")).alias("week_start")).agg(
        F.count_distinct("order_id").alias("delivered_orders"),
        F.coalesce(F.sum("distance"), F.lit(0.0)).alias("total_km"),
        F.coalesce(F.sum("duration"), F.lit(0)).cast("bigint").alias("minutes_on_road"),
    )


def lapsed_cards(purchases: DataFrame, factor: float = 3.0) -> DataFrame:
    """Cards whose time since their last visit exceeds `factor` times their usual gap between visits.

    "Now" is the last purchase date in the feed (a scalar subquery), so the
    answer is reproducible on a fixed feed.  Only cards with two or more visit
    days have a usual gap.
    """
    days = purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    now = days.select(F.max("order_date")).scalar()
    per_card = days.groupBy("customer_id").agg(
        F.count_distinct("order_date").alias("visit_days"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("last_visit"),
    ).where("visit_days >= 2")
    avg_gap = F.datediff("last_visit", "_first") / (F.col("visit_days") - 1)
    since = F.datediff(now, F.col("last_visit"))
    return per_card.select(
        "customer_id",
        "last_visit",
        avg_gap.alias("avg_gap_days"),
        since.alias("days_since_last"),
        (since > avg_gap * factor).alias("lapsed"),
    )


def runner_monthly_ratings(deliveries: DataFrame, runner_ratings: DataFrame) -> DataFrame:
    """Per runner and month of pickup: rated delivered orders, their mean current rating, and those rated 1 or 2.

    Each order's current rating (one row per order) is joined to the distinct
    (runner, order, month) trips, so the join is many-to-one and a busy
    runner is a plain aggregate with its partial step before the shuffle.
    """
    rated = current_ratings(ratings_table(runner_ratings, deliveries)).select("order_id", "rating")
    trips = (
        delivered(deliveries)
        .where(F.col("runner_id").isNotNull() & F.col("pickup_time").isNotNull())
        .select("runner_id", "order_id", month_start("pickup_time").alias("pickup_month"))
        .distinct()
    )
    return trips.join(rated, "order_id").groupBy("runner_id", "pickup_month").agg(
        F.count("*").alias("rated_orders"),
        F.avg("rating").alias("avg_rating"),
        F.count_if(F.col("rating") <= 2).alias("low_ratings"),
    )


RUNNER_WEEKLY_UTILISATION_SQL = f"""
WITH {DELIVERIES_CTE}
SELECT runner_id, CAST(date_trunc('week', pickup_time) AS DATE) AS week_start,
       count(DISTINCT order_id) AS delivered_orders, coalesce(sum(distance), 0) AS total_km,
       coalesce(sum(duration), 0) AS minutes_on_road
FROM deliveries WHERE cancellation IS NULL AND pickup_time IS NOT NULL AND runner_id IS NOT NULL
GROUP BY 1, 2
"""

LAPSED_CARDS_SQL = """
WITH d AS (SELECT customer_id, order_date FROM purchases WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, count(DISTINCT order_date) AS n, min(order_date) AS first, max(order_date) AS last_visit
      FROM d GROUP BY customer_id HAVING count(DISTINCT order_date) >= 2)
SELECT customer_id, last_visit, (last_visit - first) / (n - 1) AS avg_gap_days,
       (SELECT max(order_date) FROM d) - last_visit AS days_since_last,
       (SELECT max(order_date) FROM d) - last_visit > 3.0 * (last_visit - first) / (n - 1) AS lapsed
FROM c
"""

RUNNER_MONTHLY_RATINGS_SQL = f"""
WITH {DELIVERIES_CTE}, valid AS (SELECT * FROM runner_ratings r WHERE rating BETWEEN 1 AND 5 AND EXISTS
     (SELECT 1 FROM deliveries d WHERE d.order_id = r.order_id AND d.cancellation IS NULL)),
current AS (SELECT order_id, rating FROM (SELECT *, row_number() OVER (PARTITION BY order_id
            ORDER BY rated_at DESC NULLS LAST, rating DESC, comment ASC NULLS LAST) AS rn
            FROM valid WHERE order_id IS NOT NULL) WHERE rn = 1),
trips AS (SELECT DISTINCT runner_id, order_id, CAST(date_trunc('month', pickup_time) AS DATE) AS pickup_month
          FROM deliveries WHERE cancellation IS NULL AND runner_id IS NOT NULL AND pickup_time IS NOT NULL)
SELECT t.runner_id, t.pickup_month, count(*) AS rated_orders, avg(c.rating) AS avg_rating,
       count(*) FILTER (WHERE c.rating <= 2) AS low_ratings
FROM trips t JOIN current c ON t.order_id = c.order_id
GROUP BY 1, 2
"""
