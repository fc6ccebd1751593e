"""Interpretable quality rules, learned as an ordered decision list.

Texts are described by a few statistics.  Rules that reject a text are learned one after
the other from labelled statistics by sequential covering: grow a conjunction of
thresholds until it covers almost only bad texts, prune it on rows kept apart, take away
the texts it covers, and go on.  The list becomes one Spark conditional expression.

Statistics and rules are built-in column functions; the learner sees a bounded number of
labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.common import table

SYMBOLS = "[#*$%&|<>]"
#: What the rules may look at, each one counted column over another, or a count itself.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "capitals": ("n_capitals", "word_chars"),
    "shouts_per_word": ("n_shouts", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "words": ("n_words", None),
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counted columns of `text` beside doc_id, and each row of `docs` itself as `row`.

    A null text has no words.  Repeated words are those in windows of three words that are
    found at least twice in the text.  One row per row of `docs`.
    """
    plain = docs.select("doc_id", F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    without = lambda pattern: F.length("text") - F.length(F.regexp_replace("text", pattern, ""))
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    lines = F.array_remove(F.split("text", r"\n(?:[\x20\x09-\x0D]*\n)*"), "")
    lines = F.filter(lines, lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = plain.select("doc_id", "row", "text", words.alias("words"), lines.alias("lines")).select(
        "doc_id",
        "row",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        without(SYMBOLS).alias("n_symbols"),
        (F.length("text") - F.length(F.replace("text", F.lit("!"), F.lit("")))).alias("n_shouts"),
        without(r"\p{Lu}+").alias("n_capitals"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.size(F.array_distinct("words")).alias("n_distinct_words"),
        F.when(F.size("words") < 3, F.array().cast("array<bigint>"))
        .otherwise(F.transform(F.slice("words", 3, F.greatest(F.size("words") - 2, F.lit(0))), lambda w, i: F.xxhash64(F.get("words", i), F.get("words", i + 1), w)))
        .alias("windows"),
    )
    # Windows sorted by hash; those equal to a neighbour are repeated.
    in_order = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    some = counted.withColumn("sorted", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), in_order))
    twice = F.filter("sorted", lambda x, i: (x["hash"] == F.get("sorted", i + 1)["hash"]).eqNullSafe(True) | ((i > 0) & (x["hash"] == F.get("sorted", F.greatest(i - 1, F.lit(0)))["hash"])))
    starts = some.withColumn("starts", F.array_sort(F.transform(twice, lambda x: x["at"])))
    zero = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    covered = F.aggregate(
        "starts", zero, lambda a, x: F.struct((a["words"] + x + 3 - F.greatest(a["end"], x)).alias("words"), (x + 3).alias("end")), lambda a: a["words"]
    )
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).drop("windows", "sorted", "starts")


def with_features(statistics: DataFrame) -> DataFrame:
    """`statistics` with the columns of FEATURES; shares of nothing are 0."""
    share = lambda over, of: F.coalesce(F.try_divide(over, of), F.lit(0.0)) if of else F.col(over).cast("double")
    return statistics.withColumns({name: share(*how) for name, how in FEATURES.items()})


@dataclass(frozen=True)
class Condition:
    """`feature` above (or at most) `threshold`."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return F.col(self.feature) > self.threshold if self.above else F.col(self.feature) <= self.threshold


def learn_rules(rows: list[dict], precision: float = 0.9, most_rules: int = 12, most_conditions: int = 3, cuts: int = 40) -> list[list[Condition]]:
    """Rules that reject bad rows; each row has the FEATURES and `bad`.

    Sets of rows are bit masks.  Every third row is kept apart for pruning, and a rule is
    accepted only if at least `precision` of what it covers there is bad too.
    """
    mask = lambda holds: sum(1 << i for i, x in enumerate(rows) if holds(x))
    bad, apart = mask(lambda x: x["bad"]), sum(1 << i for i in range(0, len(rows), 3))
    conditions = {}
    for feature in FEATURES:
        values = sorted(x[feature] for x in rows)
        for cut in sorted({values[len(values) * i // cuts] for i in range(1, cuts)} | {values[len(values) * i // 1000] for i in (5, 10, 985, 990, 995)}) if values else []:
            over = int("0" + "".join("1" if x[feature] > cut else "0" for x in reversed(rows)), 2)
            conditions[Condition(feature, True, cut)] = over
            conditions[Condition(feature, False, cut)] = ((1 << len(rows)) - 1) & ~over

    def share(covered: int) -> float:
        return (covered & bad).bit_count() / max(1, covered.bit_count())

    rules, left = [], (1 << len(rows)) - 1
    while len(rules) < most_rules and left & bad:
        rule, covered = [], left & ~apart
        while len(rule) < most_conditions and share(covered) < 0.995:
            # Weighs how pure a condition makes the rule by the bad rows that stay covered.
            gain = lambda c: (covered & conditions[c] & bad).bit_count() * (share(covered & conditions[c]) - share(covered))
            best = max(conditions, key=gain)
            if gain(best) <= 0:
                break
            rule.append(best)
            covered &= conditions[best]
        covers = lambda rule: _all(conditions[c] for c in rule) & left
        while len(rule) > 1 and share(covers(rule[:-1]) & apart) >= share(covers(rule) & apart):
            rule.pop()
        held = covers(rule) & apart if rule else 0
        if held.bit_count() < 3 or share(held) < precision:
            break
        rules.append(rule)
        left &= ~covers(rule)
    return rules


def _all(masks) -> int:
    out = -1
    for x in masks:
        out &= x
    return out


def verdict(rules: list[list[Condition]]) -> Column:
    """The decision list as an ordered conditional expression: false where a rule rejects, else true."""
    out = F
    for rule in rules:
        holds = rule[0].column()
        for condition in rule[1:]:
            holds = holds & condition.column()
        out = out.when(holds, False)
    return out.otherwise(True) if rules else F.lit(True)


def judge_texts(docs: DataFrame, labels: DataFrame, sample: int = 8000) -> DataFrame:
    """Statistics of every text of `docs` (doc_id, text), with base_failed and kept; `row` holds the row itself.

    base_failed: fewer than 50 words, or over half of them repeated.  kept: neither that nor
    rejected by the rules, which are learned from at most `sample` rows of `labels` (doc_id,
    quality), chosen by a hash of doc_id.  Without usable labels there are no rules.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    fit = with_features(text_statistics(docs.join(F.broadcast(known), "doc_id", "left_semi"))).join(F.broadcast(known), "doc_id")
    rows = [x.asDict() for x in fit.select(*FEATURES, "bad").limit(2 * sample).collect() if x.words >= 50]
    rules = learn_rules(sorted(rows, key=lambda x: tuple(x.values())))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = with_features(text_statistics(docs)).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~failed & verdict(rules))


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = judge_texts(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.select("doc_id", *[F.col(x).cast("long") for x in counts], "base_failed", "kept")
