"""As-of matching: the facts on the nearest date after (or before) each key's anchor date.

Each key's anchors are first reduced to the one that decides the match (a fact
is after some anchor exactly when it is after the earliest, and before some
anchor exactly when it is before the latest), so the join is many-to-one and
never multiplies facts by repeated anchors.  Facts are kept when strictly (or
inclusively) on the requested side of that anchor, and the rows on the nearest
such date per key are returned with all ties.  The caller passes facts already reduced to one
row per (key, date, item), so the window sees at most dates × items rows per
key however skewed the raw facts are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_dated_rows(
    facts: DataFrame,
    anchors: DataFrame,
    key: str,
    fact_date: str,
    anchor_date: str,
    direction: str = "after",
    inclusive: bool = False,
) -> DataFrame:
    """Fact rows on the first date after (`direction="after"`) or last date before each anchor, ties kept.

    A key with several anchor dates qualifies a fact against any of them; the
    nearest date is then taken per key.
    """
    f, a = F.col(fact_date), F.col(anchor_date)
    if direction == "after":
        side, pick, decisive = (f >= a) if inclusive else (f > a), F.min, F.min
    elif direction == "before":
        side, pick, decisive = (f <= a) if inclusive else (f < a), F.max, F.max
    else:
        raise ValueError(f"direction must be 'after' or 'before', not {direction!r}")
    one_anchor = anchors.where(F.col(key).isNotNull()).groupBy(key).agg(decisive(anchor_date).alias(anchor_date))
    kept = facts.join(one_anchor, key).where(side).drop(anchor_date)
    nearest = pick(fact_date).over(Window.partitionBy(key))
    return kept.withColumn("_nearest", nearest).where(f == F.col("_nearest")).drop("_nearest")
