"""Spend and loyalty answers over purchases, the menu and enrolments.

Purchases are a bag: identical rows are separate purchases and are never
collapsed.  A purchase is priced by joining the menu on product_id; purchases
of unknown dishes drop out of every priced answer.  Dishes are reported by
name, so dishes that share a name merge.

Scale notes.  The menu is a small dimension that Spark broadcasts by its size
statistics (the join falls back to a shuffle when it is not small).  Purchases
are skewed by card, so every answer aggregates them first: per-card groups are
merged partially on each task, and enrolments are joined only to the
pre-aggregated (card, day, dish) rows, whose number per card is bounded by
days times dishes however many purchases the card makes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions.calendar import month_start
from tavola.operators.asof import nearest_dated_rows
from tavola.operators.ranking import keep_group_max, keep_top_ties, numbered, top_k

# Dish that earns double points all year.
BONUS_DISHES = ("sushi",)
POINTS_PER_DOLLAR = 10
BONUS_MULTIPLIER = 2
PROMO_CUTOFF = "2021-01-31"
# The promotion's "first week" runs from the join day to 7 days later, both included.
PROMO_DAYS_AFTER_JOIN = 7


def priced_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases matched to every menu row of their product_id; unmatched purchases dropped."""
    return purchases.join(menu, "product_id")


def enrolments(members: DataFrame) -> DataFrame:
    """Distinct (customer_id, join_date) enrolments with both values present."""
    return members.where(F.col("customer_id").isNotNull() & F.col("join_date").isNotNull()).distinct()


def _dish_days(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Distinct (customer_id, order_date, product_name) of priced purchases."""
    return priced_purchases(purchases, menu).select("customer_id", "order_date", "product_name").distinct()


def _points(price: str, doubled, rate: int = POINTS_PER_DOLLAR, multiplier: int = BONUS_MULTIPLIER) -> F.Column:
    base = F.col(price) * rate
    return F.when(doubled, base * multiplier).otherwise(base)


def customer_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Total spent per customer at menu prices."""
    return (
        priced_purchases(purchases, menu)
        .groupBy("customer_id")
        .agg(F.sum("price").cast("bigint").alias("total_spent"))
    )


def visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct purchase days per customer (0 when every date is missing)."""
    return purchases.groupBy("customer_id").agg(F.count_distinct("order_date").alias("visit_count"))


def first_items(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Dishes bought on each customer's earliest purchase day; undated rows only when nothing is dated."""
    days = _dish_days(purchases, menu)
    first_day = F.min("order_date").over(Window.partitionBy("customer_id"))
    return (
        days.withColumn("_first", first_day)
        .where(F.col("order_date").eqNullSafe(F.col("_first")))
        .select("customer_id", "product_name")
    )


def _dish_counts(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    return (
        priced_purchases(purchases, menu)
        .groupBy("customer_id", "product_name")
        .agg(F.count("*").alias("no_of_ordered_times"))
    )


def top_product(purchases: DataFrame, menu: DataFrame, k: int = 1) -> DataFrame:
    """The most purchased dish name with its count; ties go to the name first in code-point order."""
    counts = (
        priced_purchases(purchases, menu)
        .groupBy("product_name")
        .agg(F.count("*").alias("times_purchased"))
    )
    return top_k(counts, k, [F.desc("times_purchased"), F.asc_nulls_last("product_name")])


def favourite_products(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most bought dish names by rank, ties kept."""
    counts = _dish_counts(purchases, menu)
    return keep_top_ties(counts, ["customer_id"], [F.desc("no_of_ordered_times")])


def favourite_products_by_max(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """The same answer as favourite_products, by comparing each count with the customer's maximum."""
    counts = _dish_counts(purchases, menu)
    return keep_group_max(counts, ["customer_id"], "no_of_ordered_times")


def first_after_join(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, include_join_day: bool = False
) -> DataFrame:
    """Dishes on each member's first purchase day after enrolling (the join day itself only if asked)."""
    rows = nearest_dated_rows(
        _dish_days(purchases, menu), enrolments(members), "customer_id", "order_date", "join_date",
        "after", include_join_day,
    )
    return rows.select("customer_id", "product_name").distinct()


def first_on_or_after_join(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Dishes on each member's first purchase day on or after the join day."""
    return first_after_join(purchases, menu, members, include_join_day=True)


def last_before_join(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Dishes on each member's last purchase day strictly before enrolling."""
    rows = nearest_dated_rows(
        _dish_days(purchases, menu), enrolments(members), "customer_id", "order_date", "join_date", "before"
    )
    return rows.select("customer_id", "product_name").distinct()


def _pre_join(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Per (card, day, dish id): purchase rows and money, for days before each enrolment of the card."""
    per_day = (
        priced_purchases(purchases, menu)
        .groupBy("customer_id", "order_date", "product_id")
        .agg(F.count("*").alias("_rows"), F.sum("price").alias("_amount"))
    )
    return per_day.join(enrolments(members), "customer_id").where(F.col("order_date") < F.col("join_date"))


def pre_join_totals(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Per member: distinct dishes bought and money spent before enrolling."""
    return _pre_join(purchases, menu, members).groupBy("customer_id").agg(
        F.count_distinct("product_id").alias("total_items"),
        F.sum("_amount").cast("bigint").alias("amount_spent"),
    )


def pre_join_item_count(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Per member: every purchase counted, and money spent, before enrolling."""
    return _pre_join(purchases, menu, members).groupBy("customer_id").agg(
        F.sum("_rows").cast("bigint").alias("total_items"),
        F.sum("_amount").cast("bigint").alias("amount_spent"),
    )


def loyalty_points(
    purchases: DataFrame,
    menu: DataFrame,
    bonus_dishes=BONUS_DISHES,
    rate: int = POINTS_PER_DOLLAR,
    multiplier: int = BONUS_MULTIPLIER,
) -> DataFrame:
    """Points per customer: `rate` per dollar, times `multiplier` for the bonus dishes; members or not."""
    points = _points("price", F.col("product_name").isin(*bonus_dishes), rate, multiplier)
    return (
        priced_purchases(purchases, menu)
        .groupBy("customer_id")
        .agg(F.sum(points).cast("bigint").alias("points"))
    )


def points_statement(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Per card and month with purchases: opening balance, points earned and closing balance.

    Points of undated purchases are in the first opening balance.  Purchases are summed per
    card and month before the balances run on, so a card has at most one row per month there.
    """
    points = _points("price", F.col("product_name").isin(*BONUS_DISHES))
    months = (
        priced_purchases(purchases, menu)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", month_start("order_date").alias("statement_month"))
        .agg(F.coalesce(F.sum(points), F.lit(0)).cast("bigint").alias("earned"))
    )
    so_far = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("statement_month"))
    closing = F.sum("earned").over(so_far)
    return months.withColumn("closing_balance", closing).where(F.col("statement_month").isNotNull()).select(
        "customer_id", "statement_month", (F.col("closing_balance") - F.col("earned")).alias("opening_balance"), "earned", "closing_balance"
    )


def promo_points(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    cutoff: str = PROMO_CUTOFF,
    promo_days_after_join: int = PROMO_DAYS_AFTER_JOIN,
    bonus_dishes=BONUS_DISHES,
    rate: int = POINTS_PER_DOLLAR,
    multiplier: int = BONUS_MULTIPLIER,
) -> DataFrame:
    """Members' points up to `cutoff`, every dish earning `multiplier` times as many from the join day to `promo_days_after_join` later.

    Purchases before joining earn too.  The two bonuses do not stack.
    """
    per_day = (
        priced_purchases(purchases, menu)
        .where(F.col("order_date") <= F.lit(cutoff).cast("date"))
        .groupBy("customer_id", "order_date", "product_name")
        .agg(F.sum("price").alias("_amount"))
    )
    in_promo = F.col("order_date").between(
        F.col("join_date"), F.date_add(F.col("join_date"), promo_days_after_join)
    )
    doubled = F.col("product_name").isin(*bonus_dishes) | in_promo
    return (
        per_day.join(enrolments(members), "customer_id")
        .groupBy("customer_id")
        .agg(F.sum(_points("_amount", doubled, rate, multiplier)).cast("bigint").alias("points"))
    )


def promo_points_seven_days(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """promo_points with a double-points week of exactly seven days (join day plus six)."""
    return promo_points(purchases, menu, members, promo_days_after_join=6)


def top_spenders(purchases: DataFrame, menu: DataFrame, k: int = 10) -> DataFrame:
    """The `k` cards that spent most; ties at the cut go to the smaller card number."""
    spend = customer_spend(purchases, menu).where(
        F.col("customer_id").isNotNull() & F.col("total_spent").isNotNull()
    )
    order = [F.desc("total_spent"), F.asc("customer_id")]
    return numbered(top_k(spend, k, order), order).select(
        F.col("rank").cast("int"), "customer_id", "total_spent"
    )


def customer_profile(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """One row per card in purchases or members: spend, visit days, points, membership, join date."""
    doubled = F.col("product_name").isin(*BONUS_DISHES)
    activity = (
        purchases.where(F.col("customer_id").isNotNull())
        .join(menu, "product_id", "left")
        .groupBy("customer_id")
        .agg(
            F.sum("price").cast("bigint").alias("total_spent"),
            F.count_distinct("order_date").alias("visit_count"),
            F.sum(_points("price", doubled)).cast("bigint").alias("points"),
        )
    )
    enrolled = (
        members.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("join_date").alias("join_date"), F.lit(True).alias("is_member"))
    )
    return activity.join(enrolled, "customer_id", "full").select(
        "customer_id",
        "total_spent",
        F.coalesce("visit_count", F.lit(0)).cast("bigint").alias("visit_count"),
        "points",
        F.coalesce("is_member", F.lit(False)).alias("is_member"),
        "join_date",
    )


def member_spend_comparison(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Cards, purchases and money of member cards against guest cards; always both rows."""
    per_card = (
        priced_purchases(purchases, menu)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count("*").alias("_rows"), F.sum("price").alias("_spent"))
    )
    member_cards = members.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    flagged = per_card.join(member_cards.withColumn("_member", F.lit(True)), "customer_id", "left")
    is_member = F.coalesce("_member", F.lit(False))

    def side(cond):
        return [
            F.count_if(cond),
            F.coalesce(F.sum(F.when(cond, F.col("_rows"))), F.lit(0)),
            F.coalesce(F.sum(F.when(cond, F.col("_spent"))), F.lit(0)),
        ]

    m, g = side(is_member), side(~is_member)
    totals = flagged.agg(*[c.cast("bigint").alias(f"m{i}") for i, c in enumerate(m)],
                         *[c.cast("bigint").alias(f"g{i}") for i, c in enumerate(g)])
    return totals.selectExpr(
        "stack(2, 'member', m0, m1, m2, 'guest', g0, g1, g2) as (segment, cards, purchases, spent)"
    )


def visit_gap_days(purchases: DataFrame) -> DataFrame:
    """Per card with two or more visit days: visit days, mean and largest gap in days between visits."""
    days = purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "customer_id", "order_date"
    ).distinct()
    previous = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    gaps = days.withColumn("_gap", F.datediff("order_date", previous))
    return (
        gaps.groupBy("customer_id")
        .agg(
            F.count("*").alias("visit_days"),
            F.min("order_date").alias("_first"),
            F.max("order_date").alias("_last"),
            F.max("_gap").cast("int").alias("max_gap_days"),
        )
        .where("visit_days >= 2")
        .select(
            "customer_id",
            "visit_days",
            (F.datediff("_last", "_first") / (F.col("visit_days") - 1)).alias("avg_gap_days"),
            "max_gap_days",
        )
    )


def approx_heavy_cards(purchases: DataFrame, share: float = 0.01) -> DataFrame:
    """Cards holding at least `share` of all purchase rows, with their row counts.

    Counts are exact: the per-card count is merged partially on each task, so a
    hot card costs one row per task, and the total is a scalar subquery rather
    than a join.
    """
    total = purchases.select(F.count("*")).scalar()
    return (
        purchases.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count("*").alias("purchases_estimate"))
        .where(F.col("purchases_estimate") >= total * F.lit(share))
    )


# Reference SQL (DuckDB) for the loyalty answers, over views named after the feeds.
PRICED_CTE = "priced AS (SELECT p.customer_id, p.order_date, p.product_id, m.product_name, m.price "\
             "FROM purchases p JOIN menu m ON p.product_id = m.product_id)"
ENROLMENTS_CTE = "enrolled AS (SELECT DISTINCT customer_id, join_date FROM members "\
                 "WHERE customer_id IS NOT NULL AND join_date IS NOT NULL)"

CUSTOMER_SPEND_SQL = f"WITH {PRICED_CTE} SELECT customer_id, sum(price) AS total_spent FROM priced GROUP BY customer_id"

VISIT_DAYS_SQL = "SELECT customer_id, count(DISTINCT order_date) AS visit_count FROM purchases GROUP BY customer_id"

FIRST_ITEMS_SQL = f"""
WITH {PRICED_CTE},
ranked AS (SELECT customer_id, product_name,
                  dense_rank() OVER (PARTITION BY customer_id ORDER BY order_date ASC NULLS LAST) AS r FROM priced)
SELECT DISTINCT customer_id, product_name FROM ranked WHERE r = 1
"""

TOP_PRODUCT_SQL = f"""
WITH {PRICED_CTE}
SELECT product_name, count(*) AS times_purchased FROM priced GROUP BY product_name
ORDER BY times_purchased DESC, product_name ASC NULLS LAST LIMIT 1
"""

FAVOURITE_PRODUCTS_SQL = f"""
WITH {PRICED_CTE},
counts AS (SELECT customer_id, product_name, count(*) AS n FROM priced GROUP BY customer_id, product_name),
ranked AS (SELECT *, dense_rank() OVER (PARTITION BY customer_id ORDER BY n DESC) AS r FROM counts)
SELECT customer_id, product_name, n AS no_of_ordered_times FROM ranked WHERE r = 1
"""


def _member_day_sql(condition: str, pick: str) -> str:
    return f"""
WITH {PRICED_CTE}, {ENROLMENTS_CTE},
kept AS (SELECT p.customer_id, p.order_date, p.product_name FROM priced p JOIN enrolled e
         ON p.customer_id = e.customer_id WHERE {condition}),
ranked AS (SELECT *, {pick}(order_date) OVER (PARTITION BY customer_id) AS d FROM kept)
SELECT DISTINCT customer_id, product_name FROM ranked WHERE order_date = d
"""


FIRST_AFTER_JOIN_SQL = _member_day_sql("p.order_date > e.join_date", "min")
FIRST_ON_OR_AFTER_JOIN_SQL = _member_day_sql("p.order_date >= e.join_date", "min")
LAST_BEFORE_JOIN_SQL = _member_day_sql("p.order_date < e.join_date", "max")


def _pre_join_sql(items: str) -> str:
    return f"""
WITH {PRICED_CTE}, {ENROLMENTS_CTE}
SELECT p.customer_id, {items} AS total_items, sum(p.price) AS amount_spent
FROM priced p JOIN enrolled e ON p.customer_id = e.customer_id
WHERE p.order_date < e.join_date GROUP BY p.customer_id
"""


PRE_JOIN_TOTALS_SQL = _pre_join_sql("count(DISTINCT p.product_id)")
PRE_JOIN_ITEM_COUNT_SQL = _pre_join_sql("count(*)")

LOYALTY_POINTS_SQL = f"""
WITH {PRICED_CTE}
SELECT customer_id, sum(CASE WHEN product_name = 'sushi' THEN price * 20 ELSE price * 10 END) AS points
FROM priced GROUP BY customer_id
"""


def _promo_sql(days: int) -> str:
    return f"""
WITH {PRICED_CTE}, {ENROLMENTS_CTE}
SELECT p.customer_id,
       sum(CASE WHEN p.product_name = 'sushi'
                  OR p.order_date BETWEEN e.join_date AND e.join_date + INTERVAL {days} DAY
                THEN p.price * 20 ELSE p.price * 10 END) AS points
FROM priced p JOIN enrolled e ON p.customer_id = e.customer_id
WHERE p.order_date <= DATE '2021-01-31' GROUP BY p.customer_id
"""


PROMO_POINTS_SQL = _promo_sql(7)
PROMO_POINTS_SEVEN_DAYS_SQL = _promo_sql(6)

TOP_SPENDERS_SQL = f"""
WITH {PRICED_CTE},
spend AS (SELECT customer_id, sum(price) AS total_spent FROM priced WHERE customer_id IS NOT NULL
          GROUP BY customer_id HAVING sum(price) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id) AS INTEGER) AS rank, customer_id, total_spent
FROM spend ORDER BY total_spent DESC, customer_id LIMIT 10
"""

CUSTOMER_PROFILE_SQL = f"""
WITH {PRICED_CTE},
cards AS (SELECT customer_id FROM purchases WHERE customer_id IS NOT NULL
          UNION SELECT customer_id FROM members WHERE customer_id IS NOT NULL),
spend AS (SELECT customer_id, sum(price) AS total_spent,
                 sum(CASE WHEN product_name = 'sushi' THEN price * 20 ELSE price * 10 END) AS points
          FROM priced GROUP BY customer_id),
visits AS (SELECT customer_id, count(DISTINCT order_date) AS visit_count FROM purchases GROUP BY customer_id),
joined AS (SELECT customer_id, min(join_date) AS join_date FROM members GROUP BY customer_id)
SELECT c.customer_id, s.total_spent, coalesce(v.visit_count, 0) AS visit_count, s.points,
       j.customer_id IS NOT NULL AS is_member, j.join_date
FROM cards c LEFT JOIN spend s USING (customer_id) LEFT JOIN visits v USING (customer_id)
LEFT JOIN joined j USING (customer_id)
"""

MEMBER_SPEND_COMPARISON_SQL = f"""
WITH {PRICED_CTE},
flagged AS (SELECT p.*, p.customer_id IN (SELECT customer_id FROM members WHERE customer_id IS NOT NULL) AS m
            FROM priced p WHERE p.customer_id IS NOT NULL),
segments AS (SELECT 'member' AS segment, true AS m UNION ALL SELECT 'guest', false)
SELECT s.segment, count(DISTINCT f.customer_id) AS cards, count(f.customer_id) AS purchases,
       coalesce(sum(f.price), 0) AS spent
FROM segments s LEFT JOIN flagged f ON f.m = s.m GROUP BY s.segment
"""

VISIT_GAP_DAYS_SQL = """
WITH days AS (SELECT DISTINCT customer_id, order_date FROM purchases
              WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
gaps AS (SELECT customer_id, order_date,
                order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM days)
SELECT customer_id, count(*) AS visit_days, (max(order_date) - min(order_date)) / (count(*) - 1) AS avg_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM gaps GROUP BY customer_id HAVING count(*) >= 2
"""

APPROX_HEAVY_CARDS_SQL = """
SELECT customer_id, count(*) AS purchases_estimate FROM purchases WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(*) >= 0.01 * (SELECT count(*) FROM purchases)
"""

POINTS_STATEMENT_SQL = """
WITH earned AS (SELECT p.customer_id, CAST(date_trunc('month', p.order_date) AS DATE) AS statement_month,
                       CAST(coalesce(sum(CASE WHEN m.product_name = 'sushi' THEN m.price * 20 ELSE m.price * 10 END), 0) AS BIGINT) AS earned
                FROM purchases p JOIN menu m USING (product_id) WHERE p.customer_id IS NOT NULL GROUP BY 1, 2),
running AS (SELECT *, CAST(sum(earned) OVER (PARTITION BY customer_id ORDER BY statement_month NULLS FIRST) AS BIGINT) AS closing_balance FROM earned)
SELECT customer_id, statement_month, closing_balance - earned AS opening_balance, earned, closing_balance
FROM running WHERE statement_month IS NOT NULL
"""
