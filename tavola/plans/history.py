"""What became of each order, from all delivery feeds together.

Every answer here needs several feeds per order.  They are not joined one after
the other: each feed is reduced to the few columns an answer needs, the feeds are
stacked, and one aggregation per order resolves them.  Its partial step runs before
the shuffle, so an order that fills a feed costs one row per task, repeated rows
change nothing, and orders that only some feeds know need no outer joins.  `order_history`
takes several steps per order in each feed; it deals the feeds out by order first, over as
many tasks as their rows need, so that a task's memory doesn't grow with the feeds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions.calendar import MICROS_PER_MINUTE, elapsed_micros
from tavola.operators.layout import dealt_by, tasks_for
from tavola.operators.ranking import first_by
from tavola.plans.cleansing import DELIVERIES_CTE, LINES_CTE
from tavola.plans.orders import delivered
from tavola.plans.pricing import order_takings
from tavola.plans.ratings import CURRENT_RATINGS_CTE, RATINGS_TABLE_CTE, current_ratings, ratings_table

#: Promised minutes and quoted distances are rounded to multiples of this.
PROMISE_STEP = 5


def stacked(*parts: DataFrame) -> DataFrame:
    """The rows of all `parts` with a known order_id; columns that a part lacks are null."""
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return together.where(F.col("order_id").isNotNull())


def order_history(
    lines: DataFrame, deliveries: DataFrame, dispatch_log: DataFrame, runner_ratings: DataFrame, pizza_prices: DataFrame
) -> DataFrame:
    """One row per order with its outcome, size, list value, delivery, lateness and current rating.

    Orders known only from a delivery row have no pizzas and no value.  Of several
    delivered rows, the one picked up first counts, then the quickest, then the smallest runner.
    """
    tasks = tasks_for(lines, dispatch_log, runner_ratings)
    lines, deliveries, dispatch_log, runner_ratings = (dealt_by(df, "order_id", tasks) for df in (lines, deliveries, dispatch_log, runner_ratings))
    took = ["runner_id", "pickup_time", "duration"]
    order = [x for name in ("pickup_time", "duration", "runner_id") for x in (F.col(name).isNull(), F.col(name))]
    taken = first_by(delivered(deliveries), ["order_id"], order, took).withColumn("delivered", F.lit(True))
    known = stacked(
        order_takings(lines, pizza_prices).select("order_id", "customer_id", "order_time", F.col("pizza_count").alias("pizzas"), F.col("revenue").alias("list_value")),
        deliveries.select("order_id", F.lit(True).alias("dispatched")),
        taken,
        current_ratings(ratings_table(runner_ratings, deliveries)).select("order_id", "rating"),
        dispatch_log.groupBy("order_id").agg(F.min("promised_at").alias("promised_at")),
    )
    # No part has two values of a column for one order, so any known value is the value.
    names = [c for c in known.columns if c != "order_id"]
    orders = known.groupBy("order_id").agg(*[F.max(c).alias(c) for c in names])
    status = F.when(F.col("delivered"), "delivered").when(F.col("dispatched"), "cancelled").otherwise("open")
    late = elapsed_micros("promised_at", "pickup_time") + F.col("duration").cast("bigint") * MICROS_PER_MINUTE
    return orders.where(F.col("pizzas").isNotNull() | F.col("dispatched")).select(
        "order_id",
        status.alias("status"),
        "customer_id",
        "order_time",
        F.coalesce("pizzas", F.lit(0)).alias("pizzas"),
        F.coalesce("list_value", F.lit(0)).alias("list_value"),
        *took,
        "promised_at",
        (late / float(MICROS_PER_MINUTE)).alias("minutes_late"),
        "rating",
    )


def order_feeds_reconciliation(
    lines: DataFrame, deliveries: DataFrame, dispatch_log: DataFrame, runner_ratings: DataFrame
) -> DataFrame:
    """Every order that a feed lacks or on which the feeds disagree, one row per order and problem.

    `deliveries` may hold re-sent copies; they change nothing.
    """
    yes = F.lit(True)
    done = F.col("cancellation").isNull()
    rows = stacked(
        lines.select("order_id", "customer_id", "order_time", yes.alias("ordered")),
        deliveries.select("order_id", "pickup_time", yes.alias("dispatched"), F.when(done, yes).alias("delivered"), F.when(~done, yes).alias("cancelled")),
        dispatch_log.select("order_id", yes.alias("logged")),
        runner_ratings.select("order_id", yes.alias("rated")),
    )
    flags = ["ordered", "dispatched", "delivered", "cancelled", "logged", "rated"]
    orders = rows.groupBy("order_id").agg(
        *[F.coalesce(F.max(c), F.lit(False)).alias(c) for c in flags],
        *[f(c).alias(f"{name}_{c}") for c in ("customer_id", "order_time") for name, f in (("first", F.min), ("last", F.max))],
        F.min("pickup_time").alias("pickup_time"),
    )
    ordered, is_delivered = F.col("ordered"), F.col("delivered")
    problems: dict[str, Column] = {
        "no_lines": ~ordered,
        "no_delivery": ordered & ~F.col("dispatched"),
        "not_logged": ordered & ~F.col("logged"),
        "rated_undelivered": ordered & F.col("rated") & ~is_delivered,
        "delivered_and_cancelled": is_delivered & F.col("cancelled"),
        "several_customers": F.col("first_customer_id") < F.col("last_customer_id"),
        "several_times": F.col("first_order_time") < F.col("last_order_time"),
        "early_pickup": F.col("pickup_time") < F.col("first_order_time"),
    }
    found = F.array_compact(F.array(*[F.when(problem, F.lit(name)) for name, problem in problems.items()]))
    return orders.select("order_id", F.explode(found).alias("problem"))


def _moments(lines: DataFrame, dispatch_log: DataFrame, *more: DataFrame) -> DataFrame:
    """Per order: earliest order_time, ready_at and pickup_time, and its pizzas."""
    one = F.when(F.col("pizza_id").isNotNull(), 1)
    rows = stacked(lines.select("order_id", "order_time", one.alias("pizza")), dispatch_log.select("order_id", "ready_at"), *more)
    times = [c for c in ("order_time", "ready_at", "pickup_time") if c in rows.columns]
    return rows.groupBy("order_id").agg(*[F.min(c).alias(c) for c in times], F.count("pizza").alias("pizzas"))


def pickup_wait_breakdown(lines: DataFrame, deliveries: DataFrame, dispatch_log: DataFrame) -> DataFrame:
    """Mean minutes from order to ready pizzas and from there to the runner's pickup, per hour of ordering.

    Each order counts once, whatever its size; `deliveries` may hold re-sent copies.
    """
    orders = _moments(lines, dispatch_log, delivered(deliveries).select("order_id", "pickup_time")).dropna(subset=["order_time", "ready_at", "pickup_time"])
    mean = lambda start, end: F.avg(elapsed_micros(start, end)) / float(MICROS_PER_MINUTE)
    return orders.groupBy(F.hour("order_time").alias("order_hour")).agg(
        F.count("*").alias("orders"), mean("order_time", "ready_at").alias("avg_prep_minutes"), mean("ready_at", "pickup_time").alias("avg_wait_minutes")
    )


def kitchen_load(lines: DataFrame, dispatch_log: DataFrame) -> DataFrame:
    """Pizzas in preparation at once, per day: the peak, when it was first reached, and the mean.

    The load is a running sum of pizzas started and finished.  It is summed within each
    hour, on top of the load carried into that hour; only the totals of the hours go through
    one task, and their number is that of the hours on the calendar.
    """
    orders = _moments(lines, dispatch_log).where(F.col("ready_at") > F.col("order_time"))
    change = F.array(
        F.struct(F.col("order_time").alias("at"), F.col("pizzas").alias("change")), F.struct(F.col("ready_at").alias("at"), (-F.col("pizzas")).alias("change"))
    )
    changes = orders.where("pizzas > 0").select(F.inline(change)).groupBy("at").agg(F.sum("change").alias("change"))
    hour = lambda at: F.date_trunc("hour", at).cast("timestamp_ntz")
    # Every hour of every day gets a row at its start, so that quiet hours and days carry their load on.
    first, last = F.date_trunc("day", F.min("at")).cast("timestamp_ntz"), F.date_trunc("day", F.max("at")).cast("timestamp_ntz")
    hours = changes.agg(first.alias("first"), last.alias("last")).where("first is not null")
    hours = hours.select(F.explode(F.expr("sequence(first, last + INTERVAL 23 HOURS, INTERVAL 1 HOUR)")).alias("at"), F.lit(0).cast("bigint").alias("change"))
    steps = changes.unionByName(hours).groupBy("at").agg(F.sum("change").alias("change")).withColumn("hour", hour("at"))
    so_far = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    carried = steps.groupBy("hour").agg(F.sum("change").alias("net")).select("hour", (F.sum("net").over(so_far) - F.col("net")).alias("carried"))
    within = Window.partitionBy("hour").orderBy("at")
    until = F.coalesce(F.lead("at").over(within), F.col("hour") + F.expr("INTERVAL 1 HOUR"))
    load = (F.col("carried") + F.sum("change").over(within)).alias("load")
    loads = steps.join(carried, "hour").select("at", load, elapsed_micros("at", until).alias("width"))
    best = F.min(F.struct((-F.col("load")).alias("less"), "at"))
    days = loads.groupBy(F.to_date("at").alias("load_day")).agg(best.alias("peak"), (F.sum(F.col("load") * F.col("width")) / (24 * 60.0 * MICROS_PER_MINUTE)).alias("avg_pizzas"))
    return days.where("peak.less < 0").select("load_day", (-F.col("peak.less")).alias("peak_pizzas"), F.col("peak.at").alias("peak_at"), "avg_pizzas")


def promise_time_table(history: DataFrame, dispatch_log: DataFrame, kept_share: int = 90) -> DataFrame:
    """The delivery time to promise by hour of ordering and distance, so that `kept_share` percent arrive in time.

    `history` is the result of `order_history`.  Minutes are whole steps of five; how often the
    promise given at the time was kept stands beside them.
    """
    km = dispatch_log.groupBy("order_id").agg(F.min("quoted_km").alias("quoted_km"))
    orders = history.where("status = 'delivered'").join(km, "order_id").dropna(subset=["order_time", "pickup_time", "duration", "quoted_km"])
    micros = elapsed_micros("order_time", "pickup_time") + F.col("duration").cast("bigint") * MICROS_PER_MINUTE
    needed = F.greatest(F.lit(0), F.ceil(micros / F.lit(PROMISE_STEP * MICROS_PER_MINUTE)) * PROMISE_STEP)
    keys = ["order_hour", "from_km"]
    counts = orders.groupBy(
        F.hour("order_time").alias("order_hour"), (F.floor(F.col("quoted_km") / PROMISE_STEP) * PROMISE_STEP).cast("int").alias("from_km"), needed.cast("int").alias("minutes")
    ).agg(F.count("*").alias("n"), F.count("minutes_late").alias("promised"), F.count_if(F.col("minutes_late") <= 0).alias("kept"))
    # At most one row per step of minutes is left of a group.
    whole = Window.partitionBy(*keys)
    counts = counts.withColumns({"orders": F.sum("n").over(whole), "so_far": F.sum("n").over(whole.orderBy("minutes"))})
    enough = F.when(100 * F.col("so_far") >= kept_share * F.col("orders"), F.col("minutes"))
    return counts.groupBy(*keys).agg(
        F.sum("n").alias("orders"), F.min(enough).alias("promise_minutes"), F.try_divide(100.0 * F.sum("kept"), F.sum("promised")).alias("kept_pct")
    )


# Reference SQL (DuckDB), over views named after the feeds.
HISTORY_CTES = f"""{LINES_CTE}, {DELIVERIES_CTE}, {RATINGS_TABLE_CTE}, {CURRENT_RATINGS_CTE},
facts AS (SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS order_time, count(pizza_id) AS pizzas
          FROM lines WHERE order_id IS NOT NULL GROUP BY order_id),
worth AS (SELECT l.order_id, sum(p.price) AS list_value FROM lines l JOIN pizza_prices p USING (pizza_id) GROUP BY 1),
took AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pickup_time NULLS LAST,
         duration NULLS LAST, runner_id NULLS LAST) AS rn FROM deliveries WHERE cancellation IS NULL) WHERE rn = 1),
promise AS (SELECT order_id, min(promised_at) AS promised_at, min(quoted_km) AS quoted_km, min(ready_at) AS ready_at
            FROM dispatch_log GROUP BY order_id),
ids AS (SELECT order_id FROM facts UNION SELECT order_id FROM deliveries WHERE order_id IS NOT NULL),
history AS (SELECT i.order_id,
       CASE WHEN t.order_id IS NOT NULL THEN 'delivered'
            WHEN i.order_id IN (SELECT order_id FROM deliveries WHERE order_id IS NOT NULL) THEN 'cancelled' ELSE 'open' END AS status,
       f.customer_id, f.order_time, coalesce(f.pizzas, 0) AS pizzas, coalesce(w.list_value, 0) AS list_value,
       t.runner_id, t.pickup_time, t.duration, p.promised_at,
       date_diff('microsecond', p.promised_at, t.pickup_time + to_minutes(t.duration)) / 60000000.0 AS minutes_late, c.rating
FROM ids i LEFT JOIN facts f USING (order_id) LEFT JOIN worth w USING (order_id) LEFT JOIN took t USING (order_id)
LEFT JOIN promise p USING (order_id) LEFT JOIN current c USING (order_id))"""

ORDER_HISTORY_BUILD_SQL = f"WITH {HISTORY_CTES} SELECT * FROM history"

ORDER_FEEDS_RECONCILIATION_SQL = f"""
WITH {LINES_CTE}, {DELIVERIES_CTE},
l AS (SELECT order_id, count(DISTINCT customer_id) AS customers, count(DISTINCT order_time) AS times, min(order_time) AS order_time
      FROM lines WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT DISTINCT order_id, 'no_lines' AS problem FROM (SELECT order_id FROM deliveries UNION ALL SELECT order_id FROM dispatch_log
       UNION ALL SELECT order_id FROM runner_ratings) WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM l)
UNION ALL SELECT order_id, 'no_delivery' FROM l ANTI JOIN deliveries USING (order_id)
UNION ALL SELECT order_id, 'not_logged' FROM l ANTI JOIN dispatch_log USING (order_id)
UNION ALL SELECT order_id, 'rated_undelivered' FROM l SEMI JOIN runner_ratings USING (order_id)
       WHERE order_id NOT IN (SELECT order_id FROM deliveries WHERE order_id IS NOT NULL AND cancellation IS NULL)
UNION ALL SELECT order_id, 'delivered_and_cancelled' FROM deliveries WHERE order_id IS NOT NULL
       GROUP BY order_id HAVING bool_or(cancellation IS NULL) AND bool_or(cancellation IS NOT NULL)
UNION ALL SELECT order_id, 'several_customers' FROM l WHERE customers > 1
UNION ALL SELECT order_id, 'several_times' FROM l WHERE times > 1
UNION ALL SELECT DISTINCT l.order_id, 'early_pickup' FROM l JOIN deliveries d USING (order_id) WHERE d.pickup_time < l.order_time
"""

PICKUP_WAIT_BREAKDOWN_SQL = f"""
WITH {HISTORY_CTES}
SELECT CAST(hour(f.order_time) AS INTEGER) AS order_hour, count(*) AS orders,
       avg(date_diff('microsecond', f.order_time, p.ready_at)) / 60000000.0 AS avg_prep_minutes,
       avg(date_diff('microsecond', p.ready_at, t.pickup_time)) / 60000000.0 AS avg_wait_minutes
FROM facts f JOIN promise p USING (order_id) JOIN took t USING (order_id)
WHERE f.order_time IS NOT NULL AND p.ready_at IS NOT NULL AND t.pickup_time IS NOT NULL GROUP BY 1
"""

KITCHEN_LOAD_SQL = f"""
WITH {HISTORY_CTES},
jobs AS (SELECT f.order_time, p.ready_at, f.pizzas FROM facts f JOIN promise p USING (order_id) WHERE p.ready_at > f.order_time AND f.pizzas > 0),
days AS (SELECT unnest(generate_series(date_trunc('day', min(order_time)), date_trunc('day', max(ready_at)), INTERVAL 1 DAY)) AS moment FROM jobs),
changes AS (SELECT order_time AS moment, pizzas AS n FROM jobs UNION ALL SELECT ready_at, -pizzas FROM jobs UNION ALL SELECT moment, 0 FROM days),
loads AS (SELECT moment, sum(sum(n)) OVER (ORDER BY moment) AS load FROM changes GROUP BY moment),
peaks AS (SELECT CAST(moment AS DATE) AS load_day, max(load) AS peak_pizzas, arg_min(moment, (-load, moment)) AS peak_at FROM loads GROUP BY 1 HAVING max(load) > 0)
SELECT load_day, CAST(peak_pizzas AS BIGINT) AS peak_pizzas, peak_at,
       (SELECT sum(pizzas * date_diff('microsecond', greatest(order_time, CAST(load_day AS TIMESTAMP)), least(ready_at, load_day + INTERVAL 1 DAY)))
        FROM jobs WHERE order_time < load_day + INTERVAL 1 DAY AND ready_at > load_day) / 86400000000.0 AS avg_pizzas
FROM peaks
"""

PROMISE_TIME_TABLE_SQL = f"""
WITH {HISTORY_CTES},
o AS (SELECT CAST(hour(h.order_time) AS INTEGER) AS order_hour, CAST(floor(p.quoted_km / 5) * 5 AS INTEGER) AS from_km, h.minutes_late,
             greatest(0, CAST(ceil(date_diff('microsecond', h.order_time, h.pickup_time + to_minutes(h.duration)) / 300000000.0) * 5 AS INTEGER)) AS need
      FROM history h JOIN promise p USING (order_id) WHERE h.status = 'delivered' AND h.order_time IS NOT NULL
      AND h.pickup_time IS NOT NULL AND h.duration IS NOT NULL AND p.quoted_km IS NOT NULL)
SELECT order_hour, from_km, count(*) AS orders, quantile_disc(need, 0.9) AS promise_minutes,
       100.0 * count(*) FILTER (WHERE minutes_late <= 0) / nullif(count(minutes_late), 0) AS kept_pct
FROM o GROUP BY order_hour, from_km
"""
