"""How much of each topping to order for the coming weeks.

A topping's quantity on a day is forecast as the median of the same weekday over the
last twelve weeks.  The median keeps one busy Saturday from raising all that follow, and twelve weeks
smooth out the noise that repeating last week would carry on.  The last four weeks are
forecast as well, from what was known before them, to show how far off the forecasts are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.plans.ingredients import usage_by
from tavola.plans.orders import delivered_lines

HORIZON_DAYS, SEASON_WEEKS = 28, 12


def daily_topping_usage(
    lines: DataFrame, deliveries: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame
) -> DataFrame:
    """Quantity of each topping on delivered pizzas per day of ordering; days without any are absent."""
    weighted = delivered_lines(lines, deliveries).where(F.col("order_time").isNotNull())
    usage = usage_by(weighted.withColumn("usage_day", F.to_date("order_time")), ["usage_day"], pizza_recipes, pizza_toppings)
    return usage.where(F.col("topping_name").isNotNull())


def topping_demand_forecast(usage: DataFrame, horizon: int = HORIZON_DAYS, weeks: int = SEASON_WEEKS) -> DataFrame:
    """Per topping and day, the `horizon` days up to the last one (backtest, with the actual quantity) and as many after it.

    `usage` has one row per topping_name and usage_day with its quantity.  Forecasts use the same
    weekday of the last `weeks` weeks, or of as many as there are; without any, they are 0.
    repeated is what the weekday had in the last week known, the plain forecast to compare with.
    """
    span = usage.agg(F.min("usage_day").alias("first"), F.max("usage_day").alias("last"))
    toppings = usage.select("topping_name").distinct().withColumns({"first": span.select("first").scalar(), "last": span.select("last").scalar()})
    days = toppings.select("*", F.explode(F.sequence(F.date_sub("last", horizon - 1), F.date_add("last", horizon))).alias("usage_day"))
    days = days.withColumn("backtest", F.col("usage_day") <= F.col("last"))
    known = F.when(F.col("backtest"), F.date_sub("last", horizon)).otherwise(F.col("last"))
    weeks_ahead = F.ceil(F.datediff("usage_day", known) / 7).cast("int")
    days = days.withColumn("latest", F.date_sub("usage_day", 7 * weeks_ahead))
    # A few hundred rows per topping, however much was sold.
    past = days.select("topping_name", "usage_day", "first", "latest", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("week"))
    past = past.withColumn("day", F.date_sub("latest", F.col("week") * 7)).where(F.col("day") >= F.col("first"))
    sold = usage.select("topping_name", F.col("usage_day").alias("day"), "quantity")
    quantity = F.coalesce("quantity", F.lit(0))
    learned = past.join(sold, ["topping_name", "day"], "left").groupBy("topping_name", "usage_day").agg(
        F.median(quantity).alias("forecast"), F.max(F.when(F.col("week") == 0, quantity)).alias("repeated")
    )
    actual = usage.select("topping_name", "usage_day", "quantity")
    return days.join(learned, ["topping_name", "usage_day"], "left").join(actual, ["topping_name", "usage_day"], "left").select(
        "topping_name",
        "usage_day",
        "backtest",
        F.when(F.col("backtest"), F.coalesce("quantity", F.lit(0))).cast("bigint").alias("actual"),
        F.coalesce("forecast", F.lit(0.0)).cast("double").alias("forecast"),
        F.coalesce("repeated", F.lit(0)).cast("bigint").alias("repeated"),
    )


def backtest_errors(forecast: DataFrame) -> DataFrame:
    """Absolute errors over the backtest, of the forecast and of repeating the last week known."""
    tested = forecast.where("backtest")
    off = lambda guess: F.coalesce(F.sum(F.abs(F.col("actual") - F.col(guess))), F.lit(0)).cast("double")
    return tested.agg(off("forecast").alias("forecast_error"), off("repeated").alias("repeat_error"))
