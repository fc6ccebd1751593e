"""What other rules would have yielded, before one is changed.

All settings come out of one pass over each feed: the points and revenue of every value are
sums of a few totals that don't depend on the rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.plans.loyalty import BONUS_DISHES, BONUS_MULTIPLIER, POINTS_PER_DOLLAR, priced_purchases
from tavola.plans.pricing import delivered_takings
from tavola.plans.orders import WITH_PAIRS

RATES, MULTIPLIERS, FEES = (5, 10, 20), (1, 2, 3), (0, 1, 2)
#: A cancellation text that may stand for a missing value.
DOUBTFUL = "NaN"


def _settings(totals: DataFrame, results: dict[tuple[str, int], F.Column]) -> DataFrame:
    """The single row of `totals` as one row per setting and value."""
    rows = [F.struct(F.lit(name).alias("setting"), F.lit(value).alias("value"), result.cast("bigint").alias("result")) for (name, value), result in results.items()]
    return totals.select(F.inline(F.array(*rows)))


def policy_what_if(
    purchases: DataFrame, menu: DataFrame, lines: DataFrame, deliveries: DataFrame, pizza_prices: DataFrame
) -> DataFrame:
    """Points, revenue and delivered orders under each value of each rule, the other rules as they are."""
    total = lambda x: F.coalesce(F.sum(x), F.lit(0))
    bonus = F.coalesce(F.col("product_name").isin(*BONUS_DISHES), F.lit(False))
    spent = priced_purchases(purchases, menu).agg(total(F.when(~bonus, F.col("price"))).alias("plain"), total(F.when(bonus, F.col("price"))).alias("bonus"))
    points = lambda rate, multiplier: rate * (F.col("plain") + multiplier * F.col("bonus"))
    takings = delivered_takings(lines, deliveries, pizza_prices, extra_fee=1).agg(total("revenue").alias("revenue"), total("extras_fee").alias("extras"))
    reason = F.col("cancellation")
    orders = deliveries.agg(
        F.count_distinct(F.when(reason.isNull(), F.col("order_id"))).alias("as_reason"),
        F.count_distinct(F.when(reason.isNull() | (reason == DOUBTFUL), F.col("order_id"))).alias("as_missing"),
    )
    loyalty = {("points_per_dollar", rate): points(rate, BONUS_MULTIPLIER) for rate in RATES}
    loyalty |= {("sushi_multiplier", multiplier): points(POINTS_PER_DOLLAR, multiplier) for multiplier in MULTIPLIERS}
    fees = {("extra_fee", fee): F.col("revenue") + fee * F.col("extras") for fee in FEES}
    missing = {("nan_is_missing", 0): F.col("as_reason"), ("nan_is_missing", 1): F.col("as_missing")}
    return _settings(spent, loyalty).unionByName(_settings(takings, fees)).unionByName(_settings(orders, missing))


# Reference SQL (DuckDB), over views named after the feeds.
POLICY_WHAT_IF_SQL = f"""
{WITH_PAIRS},
bought AS (SELECT m.price, coalesce(m.product_name = 'sushi', false) AS sushi FROM purchases p JOIN menu m USING (product_id)),
revenue AS (SELECT coalesce(sum(pr.price), 0) AS r FROM pairs p JOIN pizza_prices pr ON p.pizza_id = pr.pizza_id),
extras AS (SELECT coalesce(sum(len(list_filter(list_transform(string_split(extras, ','), lambda x: trim(x)), lambda x: x <> ''))), 0) AS n FROM pairs)
SELECT 'points_per_dollar' AS setting, v AS value, CAST((SELECT coalesce(sum(price * v * CASE WHEN sushi THEN 2 ELSE 1 END), 0) FROM bought) AS BIGINT) AS result
FROM unnest([5, 10, 20]) t(v)
UNION ALL SELECT 'sushi_multiplier', v, (SELECT coalesce(sum(price * 10 * CASE WHEN sushi THEN v ELSE 1 END), 0) FROM bought) FROM unnest([1, 2, 3]) t(v)
UNION ALL SELECT 'extra_fee', v, (SELECT r + v * n FROM revenue, extras) FROM unnest([0, 1, 2]) t(v)
UNION ALL SELECT 'nan_is_missing', v, (SELECT count(DISTINCT order_id) FROM deliveries WHERE cancellation IS NULL OR (v = 1 AND cancellation = 'NaN'))
FROM unnest([0, 1]) t(v)
"""
