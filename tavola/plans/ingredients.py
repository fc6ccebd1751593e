"""Recipes, toppings asked for or left out, per-pizza labels and ingredient use.

Exclusions and extras are comma lists of topping ids inside text.  Elements are
trimmed and read as integers; anything else is skipped, and ids unknown to the
topping table drop out.  Per-line answers are computed once per distinct list
text (see `tavola.operators.lists`) and joined back to the lines, so the line
table itself is never exploded and regrouped.

Where a dimension repeats an id with different names, per-line labels use one
name per id (the smallest), so each line keeps exactly one label; rankings and
recipe rows pair every distinct (id, name).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.calendar import month_start
from tavola.functions.text import id_at, id_list, list_elements, parse_long
from tavola.operators.lists import (
    count_labels,
    distinct_pairs,
    ids_or_empty,
    keyed_items,
    names_in_order,
    one_name_per_id,
)
from tavola.plans.cleansing import DELIVERIES_CTE, LINES_CTE
from tavola.plans.orders import delivered_lines

COMBO = ["pizza_id", "exclusions", "extras"]


def null_safe_join(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on `keys` treating null as an ordinary value; keeps the left key columns."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def ingredient_recipes(pizza_recipes: DataFrame, pizza_names: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """One row per pizza type and standard topping (an id listed twice gives two rows)."""
    items = pizza_recipes.select("pizza_id", F.explode(id_list("toppings")).alias("topping_id"))
    return (
        items.join(pizza_names, "pizza_id")
        .join(pizza_toppings, "topping_id")
        .select("pizza_name", "topping_name")
    )


def _change_ranking(lines: DataFrame, pizza_toppings: DataFrame, column: str, count_name: str) -> DataFrame:
    texts = lines.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("_lines"))
    items = texts.select("_lines", F.explode(id_list(column)).alias("topping_id"))
    return (
        items.join(distinct_pairs(pizza_toppings, "topping_id", "topping_name"), "topping_id")
        .groupBy("topping_id", "topping_name")
        .agg(F.sum("_lines").cast("bigint").alias(count_name))
        .orderBy(F.desc(count_name), F.asc("topping_id"))
    )


def ingredient_extras_ranking(lines: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Every known extra topping with how often it was added, most frequent first (cancelled included)."""
    return _change_ranking(lines, pizza_toppings, "extras", "no_of_times_ordered")


def ingredient_exclusions_ranking(lines: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Every known excluded topping with how often it was left out, most frequent first."""
    return _change_ranking(lines, pizza_toppings, "exclusions", "no_of_times_excluded")


def ingredient_top_extra(lines: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """The most often added extra; ties go to the smallest topping id."""
    return ingredient_extras_ranking(lines, pizza_toppings).limit(1)


def ingredient_top_exclusion(lines: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """The most often excluded topping; ties go to the smallest topping id."""
    return ingredient_exclusions_ranking(lines, pizza_toppings).limit(1)


def _combos(lines: DataFrame) -> DataFrame:
    return lines.select(*COMBO).distinct()


def _changes_by_combo(combos: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Per distinct (pizza, exclusions, extras): the known topping names of each list, in list order."""
    lists = {"exclusions": ids_or_empty("exclusions"), "extras": ids_or_empty("extras")}
    items = keyed_items(combos, COMBO, lists)
    named = items.join(one_name_per_id(pizza_toppings, "topping_id", "topping_name"), "topping_id")
    return named.groupBy(*COMBO).agg(
        F.array_sort(F.collect_list(F.struct("list", "pos", "topping_name"))).alias("_entries")
    )


def _with_pizza_name(df: DataFrame, pizza_names: DataFrame) -> DataFrame:
    return df.join(one_name_per_id(pizza_names, "pizza_id", "pizza_name"), "pizza_id", "left")


def _section(prefix: str, names) -> F.Column:
    return F.when(F.size(names) > 0, F.concat(F.lit(prefix), F.array_join(names, ", ")))


def combo_labels(lines: DataFrame, pizza_names: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """'Name - Exclude a, b - Extra c' as order_item for every distinct (pizza, exclusions, extras) of `lines`."""
    combos = _combos(lines)
    changes = null_safe_join(combos, _changes_by_combo(combos, pizza_toppings), COMBO, "left")
    entries = F.coalesce("_entries", F.array().cast("array<struct<list:string,pos:int,topping_name:string>>"))
    return _with_pizza_name(changes, pizza_names).select(
        *COMBO,
        F.concat_ws(
            "",
            F.coalesce("pizza_name", F.lit("")),
            _section(" - Exclude ", names_in_order(entries, "exclusions")),
            _section(" - Extra ", names_in_order(entries, "extras")),
        ).alias("order_item"),
    )


def ingredient_line_labels(lines: DataFrame, pizza_names: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """'Name - Exclude a, b - Extra c' for every line, identical lines kept, toppings in list order."""
    labels = combo_labels(lines, pizza_names, pizza_toppings)
    return null_safe_join(lines.select("order_id", *COMBO), labels, COMBO).select("order_id", "order_item")


def line_first_two_changes(lines: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Names of the 1st and 2nd exclusion and extra of every line, looked up by list position."""
    names = one_name_per_id(pizza_toppings, "topping_id", "topping_name")
    out = lines.select(
        "order_id",
        "pizza_id",
        *[id_at(c, i).alias(f"_{c}_{i}") for c in ("exclusions", "extras") for i in (1, 2)],
    )
    for c, label in (("exclusions", "exclusion"), ("extras", "extra")):
        for i in (1, 2):
            lookup = names.select(F.col("topping_id").alias(f"_{c}_{i}"), F.col("topping_name").alias(f"{label}_{i}"))
            out = out.join(lookup, f"_{c}_{i}", "left")
    return out.select("order_id", "pizza_id", "exclusion_1", "exclusion_2", "extra_1", "extra_2")


def _one_recipe_per_pizza(pizza_recipes: DataFrame) -> DataFrame:
    return (
        pizza_recipes.where(F.col("pizza_id").isNotNull())
        .groupBy("pizza_id")
        .agg(F.min("toppings").alias("_recipe"))
    )


def _ingredient_ids(combos: DataFrame, pizza_recipes: DataFrame) -> DataFrame:
    """Per combo: recipe ids minus every excluded id, then one id per extra occurrence."""
    with_recipe = combos.join(_one_recipe_per_pizza(pizza_recipes), "pizza_id", "left")
    excluded = ids_or_empty("exclusions")
    kept = F.filter(ids_or_empty("_recipe"), lambda x: ~F.array_contains(excluded, x))
    return with_recipe.select("*", F.concat(kept, ids_or_empty("extras")).alias("_ids"))


def _ingredient_items(combos: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """One row per used topping occurrence of each combo, with its name (unknown ids dropped)."""
    keys = [c for c in combos.columns]
    ids = _ingredient_ids(combos, pizza_recipes)
    items = ids.select(*keys, F.explode("_ids").alias("topping_id"))
    return items.join(one_name_per_id(pizza_toppings, "topping_id", "topping_name"), "topping_id")


def combo_ingredients(
    lines: DataFrame, pizza_names: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame
) -> DataFrame:
    """'Name: 2xBacon, Beef, ...' as ingredient_list for every distinct (pizza, exclusions, extras) of `lines`."""
    combos = _combos(lines)
    items = _ingredient_items(combos, pizza_recipes, pizza_toppings)
    sorted_names = items.groupBy(*COMBO).agg(
        F.array_sort(F.collect_list(F.struct(F.lower("topping_name").alias("k"), F.col("topping_name").alias("n")))).alias(
            "_sorted"
        )
    )
    listed = null_safe_join(combos, sorted_names, COMBO, "left")
    names = F.transform(F.coalesce("_sorted", F.array().cast("array<struct<k:string,n:string>>")), lambda e: e["n"])
    return _with_pizza_name(listed, pizza_names).select(
        *COMBO,
        F.concat(F.coalesce("pizza_name", F.lit("")), F.lit(": "), count_labels(names)).alias("ingredient_list"),
    )


def ingredient_line_lists(
    lines: DataFrame, pizza_names: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame
) -> DataFrame:
    """'Name: 2xBacon, Beef, ...' per line: recipe minus exclusions plus extras, sorted ignoring case."""
    lists = combo_ingredients(lines, pizza_names, pizza_recipes, pizza_toppings)
    return null_safe_join(lines.select("order_id", *COMBO), lists, COMBO).select("order_id", "ingredient_list")


def usage_by(weighted: DataFrame, extra_keys, pizza_recipes: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Topping use over delivered lines, each line counted once per delivered row of its order (`_copies`)."""
    keys = [*extra_keys, *COMBO]
    combos = weighted.groupBy(*keys).agg(F.sum("_copies").alias("_pairs"))
    items = _ingredient_items(combos, pizza_recipes, pizza_toppings)
    return items.groupBy(*extra_keys, "topping_name").agg(F.sum("_pairs").cast("bigint").alias("quantity")).where(
        "quantity > 0"
    )


def ingredient_usage(
    lines: DataFrame, deliveries: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame
) -> DataFrame:
    """Total use of each topping over delivered pizzas, most used first."""
    weighted = delivered_lines(lines, deliveries)
    return usage_by(weighted, [], pizza_recipes, pizza_toppings).orderBy(F.desc("quantity"), F.asc("topping_name"))


def monthly_topping_usage(
    lines: DataFrame, deliveries: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame
) -> DataFrame:
    """Use of each topping over delivered pizzas per month of ordering."""
    weighted = delivered_lines(lines, deliveries).where(F.col("order_time").isNotNull())
    weighted = weighted.withColumn("order_month", month_start("order_time"))
    return usage_by(weighted, ["order_month"], pizza_recipes, pizza_toppings)


def order_reference_check(lines: DataFrame, pizza_names: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """References that point nowhere: unknown pizza ids, unknown topping ids, unreadable list elements."""
    pizzas = (
        lines.where(F.col("pizza_id").isNotNull())
        .join(pizza_names.select("pizza_id"), "pizza_id", "left_anti")
        .groupBy(F.col("pizza_id").cast("bigint").alias("ref_id"))
        .agg(F.count("*").alias("occurrences"))
        .select(F.lit("pizza_id").alias("problem"), "ref_id", "occurrences")
    )
    known = pizza_toppings.where(F.col("topping_id").isNotNull()).select(
        F.col("topping_id").cast("bigint").alias("ref_id")
    ).distinct()
    parts = [pizzas]
    for column, problem in (("exclusions", "exclusion"), ("extras", "extra")):
        texts = lines.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("_lines"))
        elements = texts.select("_lines", F.explode(F.split(column, ",")).alias("_e"))
        elements = elements.select("_lines", parse_long("_e").alias("ref_id"))
        unknown = elements.where(F.col("ref_id").isNotNull()).join(known, "ref_id", "left_anti")
        unknown = unknown.select(F.lit(problem).alias("problem"), "ref_id", "_lines")
        unreadable = elements.where(F.col("ref_id").isNull()).select(
            F.lit("unreadable").alias("problem"), "ref_id", "_lines"
        )
        parts += [unknown, unreadable]
    lists = parts[1].unionByName(parts[2]).unionByName(parts[3]).unionByName(parts[4])
    lists = lists.groupBy("problem", "ref_id").agg(F.sum("_lines").cast("bigint").alias("occurrences"))
    return pizzas.unionByName(lists)


def extras_fee_items(extras) -> F.Column:
    """Number of non-empty elements in an extras list (0 for none)."""
    return F.coalesce(F.size(list_elements(extras)), F.lit(0))


# Reference SQL (DuckDB) for the ingredient answers, over views named after the feeds.
INT_SQL = "CASE WHEN regexp_full_match(trim({e}), '[+-]?[0-9]+') THEN try_cast(trim({e}) AS {t}) END"
ONE_NAME_CTES = (
    "tnames AS (SELECT topping_id, min(topping_name) AS topping_name FROM pizza_toppings "
    "WHERE topping_id IS NOT NULL GROUP BY topping_id), "
    "pnames AS (SELECT pizza_id, min(pizza_name) AS pizza_name FROM pizza_names "
    "WHERE pizza_id IS NOT NULL GROUP BY pizza_id)"
)

INGREDIENT_RECIPES_SQL = f"""
WITH items AS (SELECT pizza_id, {INT_SQL.format(e='e', t='INTEGER')} AS topping_id
               FROM (SELECT pizza_id, unnest(string_split(toppings, ',')) AS e FROM pizza_recipes))
SELECT n.pizza_name, t.topping_name FROM items i
JOIN pizza_names n ON i.pizza_id = n.pizza_id JOIN pizza_toppings t ON i.topping_id = t.topping_id
"""


def _ranking_sql(column: str, count_name: str, limit: str = "") -> str:
    return f"""
WITH {LINES_CTE},
items AS (SELECT {INT_SQL.format(e='e', t='INTEGER')} AS topping_id
          FROM (SELECT unnest(string_split({column}, ',')) AS e FROM lines WHERE {column} IS NOT NULL))
SELECT t.topping_id, t.topping_name, count(*) AS {count_name}
FROM items i JOIN (SELECT DISTINCT topping_id, topping_name FROM pizza_toppings) t ON i.topping_id = t.topping_id
GROUP BY t.topping_id, t.topping_name ORDER BY {count_name} DESC, t.topping_id {limit}
"""


INGREDIENT_EXTRAS_RANKING_SQL = _ranking_sql("extras", "no_of_times_ordered")
INGREDIENT_EXCLUSIONS_RANKING_SQL = _ranking_sql("exclusions", "no_of_times_excluded")
INGREDIENT_TOP_EXTRA_SQL = _ranking_sql("extras", "no_of_times_ordered", "LIMIT 1")
INGREDIENT_TOP_EXCLUSION_SQL = _ranking_sql("exclusions", "no_of_times_excluded", "LIMIT 1")


def _named_list_sql(column: str) -> str:
    return f"""
SELECT rid, string_agg(n.topping_name, ', ' ORDER BY pos) AS names
FROM (SELECT rid, unnest(string_split({column}, ',')) AS e,
             generate_subscripts(string_split({column}, ','), 1) AS pos FROM numbered) x
JOIN tnames n ON n.topping_id = {INT_SQL.format(e='x.e', t='INTEGER')}
GROUP BY rid
"""


INGREDIENT_LINE_LABELS_SQL = f"""
WITH {LINES_CTE}, {ONE_NAME_CTES},
numbered AS (SELECT row_number() OVER () AS rid, * FROM lines),
ex AS ({_named_list_sql('exclusions')}),
xt AS ({_named_list_sql('extras')})
SELECT l.order_id,
       coalesce(p.pizza_name, '') || coalesce(' - Exclude ' || ex.names, '') || coalesce(' - Extra ' || xt.names, '')
       AS order_item
FROM numbered l LEFT JOIN pnames p ON l.pizza_id = p.pizza_id
LEFT JOIN ex ON ex.rid = l.rid LEFT JOIN xt ON xt.rid = l.rid
"""

LINE_FIRST_TWO_CHANGES_SQL = f"""
WITH {LINES_CTE}, {ONE_NAME_CTES}
SELECT l.order_id, l.pizza_id, a.topping_name AS exclusion_1, b.topping_name AS exclusion_2,
       c.topping_name AS extra_1, d.topping_name AS extra_2
FROM lines l
LEFT JOIN tnames a ON a.topping_id = {INT_SQL.format(e="split_part(l.exclusions, ',', 1)", t='INTEGER')}
LEFT JOIN tnames b ON b.topping_id = {INT_SQL.format(e="split_part(l.exclusions, ',', 2)", t='INTEGER')}
LEFT JOIN tnames c ON c.topping_id = {INT_SQL.format(e="split_part(l.extras, ',', 1)", t='INTEGER')}
LEFT JOIN tnames d ON d.topping_id = {INT_SQL.format(e="split_part(l.extras, ',', 2)", t='INTEGER')}
"""

# Used toppings per numbered row: recipe ids not excluded, then every extra id; unknown ids dropped.
USED_TOPPINGS_CTES = f"""
recipes AS (SELECT pizza_id, min(toppings) AS toppings FROM pizza_recipes WHERE pizza_id IS NOT NULL GROUP BY pizza_id),
rec AS (SELECT n.rid, {INT_SQL.format(e='e', t='INTEGER')} AS id
        FROM (SELECT n.rid, unnest(string_split(r.toppings, ',')) AS e FROM numbered n
              JOIN recipes r ON n.pizza_id = r.pizza_id) n),
exc AS (SELECT rid, {INT_SQL.format(e='e', t='INTEGER')} AS id
        FROM (SELECT rid, unnest(string_split(exclusions, ',')) AS e FROM numbered)),
ext AS (SELECT rid, {INT_SQL.format(e='e', t='INTEGER')} AS id
        FROM (SELECT rid, unnest(string_split(extras, ',')) AS e FROM numbered)),
used AS (SELECT rid, id FROM rec r WHERE NOT EXISTS (SELECT 1 FROM exc x WHERE x.rid = r.rid AND x.id = r.id)
         UNION ALL SELECT rid, id FROM ext),
named AS (SELECT u.rid, t.topping_name FROM used u JOIN tnames t ON u.id = t.topping_id)
"""

INGREDIENT_LINE_LISTS_SQL = f"""
WITH {LINES_CTE}, {ONE_NAME_CTES},
numbered AS (SELECT row_number() OVER () AS rid, * FROM lines),
{USED_TOPPINGS_CTES},
counted AS (SELECT rid, topping_name, count(*) AS n FROM named GROUP BY rid, topping_name),
listed AS (SELECT rid, string_agg(CASE WHEN n >= 2 THEN n || 'x' || topping_name ELSE topping_name END, ', '
                                  ORDER BY lower(topping_name), topping_name) AS items
           FROM counted GROUP BY rid)
SELECT l.order_id, coalesce(p.pizza_name, '') || ': ' || coalesce(s.items, '') AS ingredient_list
FROM numbered l LEFT JOIN pnames p ON l.pizza_id = p.pizza_id LEFT JOIN listed s ON s.rid = l.rid
"""

INGREDIENT_USAGE_SQL = f"""
WITH {LINES_CTE}, {DELIVERIES_CTE}, {ONE_NAME_CTES},
numbered AS (SELECT row_number() OVER () AS rid, l.* FROM lines l JOIN deliveries d ON l.order_id = d.order_id
             WHERE d.cancellation IS NULL),
{USED_TOPPINGS_CTES}
SELECT topping_name, count(*) AS quantity FROM named GROUP BY topping_name ORDER BY quantity DESC, topping_name
"""

MONTHLY_TOPPING_USAGE_SQL = f"""
WITH {LINES_CTE}, {DELIVERIES_CTE}, {ONE_NAME_CTES},
numbered AS (SELECT row_number() OVER () AS rid, l.* FROM lines l JOIN deliveries d ON l.order_id = d.order_id
             WHERE d.cancellation IS NULL AND l.order_time IS NOT NULL),
{USED_TOPPINGS_CTES}
SELECT CAST(date_trunc('month', l.order_time) AS DATE) AS order_month, n.topping_name, count(*) AS quantity
FROM named n JOIN numbered l ON n.rid = l.rid GROUP BY 1, 2
"""

ORDER_REFERENCE_CHECK_SQL = f"""
WITH {LINES_CTE},
elements AS (SELECT 'exclusion' AS kind, unnest(string_split(exclusions, ',')) AS e FROM lines
             UNION ALL SELECT 'extra', unnest(string_split(extras, ',')) FROM lines),
parsed AS (SELECT kind, {INT_SQL.format(e='e', t='BIGINT')} AS ref_id FROM elements)
SELECT 'pizza_id' AS problem, CAST(pizza_id AS BIGINT) AS ref_id, count(*) AS occurrences FROM lines
WHERE pizza_id IS NOT NULL AND pizza_id NOT IN (SELECT pizza_id FROM pizza_names WHERE pizza_id IS NOT NULL)
GROUP BY pizza_id
UNION ALL
SELECT CASE WHEN ref_id IS NULL THEN 'unreadable' ELSE kind END, ref_id, count(*) FROM parsed
WHERE ref_id IS NULL OR ref_id NOT IN (SELECT topping_id FROM pizza_toppings WHERE topping_id IS NOT NULL)
GROUP BY 1, 2
"""
