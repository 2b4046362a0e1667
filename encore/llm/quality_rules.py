"""Readable quality rules for documents, learned from labelled ones as a decision list.

Sequential covering: a rule starts empty and grows by the threshold that best
parts bad documents from good ones, is pruned back to the length that does best
on documents it was not grown on, and takes the bad documents it covers out of
the next rule's sight. Every step asks Spark for one table of counts by measure
and bin, so labelled documents never leave the executors. The list becomes one
conditional Spark expression.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.sources.workspace import materialize

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 8

#: Ratios that rules may test, as SQL over the counts of `measure_texts`.
MEASURES = {
    "n_words": "cast(n_words as double)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
}


def _joined(width: int) -> Callable[[Column, Column], Column]:
    return lambda window, at: F.xxhash64(window, F.get("_codes", at + width))


def _same(placed: str, at: Column, window: Column) -> Column:
    return F.coalesce(F.get(placed, at)["g"] == window["g"], F.lit(False))


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` without its text, with counts of the whole text.

    n_words, word_chars (code points in words), n_symbols, n_marks (question and
    exclamation marks), n_distinct_words, n_lines (with a word), n_dup_lines (equal
    to an earlier line), n_repeat_words (words in eight-word windows found twice or
    more). All are 0 for a null or empty text. Columns of
    these names in `docs` are replaced.
    """
    made = ["n_words", "word_chars", "n_symbols", "n_marks", "n_distinct_words", "n_lines",
            "n_dup_lines", "n_repeat_words"]
    kept = [c for c in docs.columns if c not in (text, *made)]
    body = F.coalesce(F.col(text), F.lit(""))
    first = docs.select(
        *kept, F.array_remove(F.split(body, SPACES), "").alias("_words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD)).alias("_lines"),
        F.regexp_count(body, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.regexp_count(body, F.lit("[?!]")).cast("long").alias("n_marks"))
    second = first.select(
        *kept, "n_symbols", "n_marks", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_codes"))
    third = second.select("*", F.size(F.array_distinct("_codes")).cast("long").alias("n_distinct_words"))
    for width in (1, 2, 4):  # a window of twice the width is one window and the one that follows it
        third = third.withColumn("_codes", F.transform("_codes", _joined(width)))
    third = third.withColumn("_grams", F.slice(
        "_codes", F.lit(1), F.greatest(F.size("_codes") - (WINDOW - 1), F.lit(0)))).drop("_codes")
    # Windows sorted by fingerprint stand beside their copies. Each step reads the array of the one before.
    placed = third.withColumn("_placed", F.when(
        F.size(F.array_distinct("_grams")) < F.size("_grams"),
        F.sort_array(F.transform("_grams", lambda g, i: F.struct(g.alias("g"), i.alias("i")))))).drop("_grams")
    twice = placed.withColumn("_twice", F.sort_array(F.transform(F.filter(
        "_placed", lambda x, k: _same("_placed", k - 1, x) | _same("_placed", k + 1, x)), lambda x: x["i"]))).drop("_placed")
    steps = F.transform("_twice", lambda at, k: F.when(k == 0, F.lit(WINDOW)).otherwise(
        F.least(F.lit(WINDOW), at - F.get("_twice", k - 1))))
    return twice.withColumn("n_repeat_words", F.coalesce(F.aggregate(
        steps, F.lit(0).cast("long"), lambda total, step: total + step), F.lit(0).cast("long"))).drop("_twice")


@dataclass(frozen=True)
class Condition:
    """One threshold: the measure is at least, or below, the bound."""

    measure: str
    at_least: bool
    bound: float

    def sql(self) -> str:
        return f"{MEASURES[self.measure]} {'>=' if self.at_least else '<'} {self.bound!r}D"


Rule = tuple[Condition, ...]


def rule_sql(rule: Rule) -> str:
    return " and ".join(c.sql() for c in rule)


def learn_rules(measured: DataFrame, good: str = "good", key: str = "doc_id", most_rules: int = 8,
                most_conditions: int = 3, precision: float = 0.9, least_covered: int = 5, bins: int = 40) -> list[Rule]:
    """Rules that reject bad documents, best first.

    `measured` holds the counts of `measure_texts` and a boolean `good`; rows where
    it is null are left out. Two thirds of the rows grow rules, the rest prune
    them. A rule is kept when at least `precision` of what it covers is bad, on
    both parts, and it covers at least `least_covered` bad rows. Without bad rows
    the list is empty.
    """
    cuts = measured.where(F.col(good).isNotNull()).agg(*[
        F.percentile_approx(F.expr(sql), [k / bins for k in range(1, bins)], 10_000).alias(m)
        for m, sql in MEASURES.items()]).first()
    if cuts[0] is None:
        return []
    bounds = {m: sorted(set(cuts[m])) for m in MEASURES}
    binned = materialize(measured.where(F.col(good).isNotNull()).select(
        F.col(good).alias("good"), (F.pmod(F.xxhash64(F.lit("prune"), key), F.lit(3)) == 0).alias("prune"),
        *[reduce(lambda a, b: a + b, [(F.expr(MEASURES[m]) >= c).cast("int") for c in bounds[m]]).alias(m)
          for m in MEASURES]).groupBy("good", "prune", *MEASURES).agg(F.count(F.lit(1)).alias("n")), "rule_statistics")
    rules: list[Rule] = []
    left = binned
    for _ in range(most_rules):
        grown = _grow(left, bounds, most_conditions)
        if not grown:
            break
        value = [(bad - good) / max(bad + good, 1) for _, _, (bad, good) in grown]
        length = 1 + max(range(len(grown)), key=lambda i: (value[i], -i))
        rule = tuple(c for c, _, _ in grown[:length])
        _, (bad, good_), (held_bad, held_good) = grown[length - 1]
        if (bad + held_bad < least_covered or bad < precision * (bad + good_)
                or held_bad < precision * (held_bad + held_good)):
            break
        rules.append(rule)
        left = left.where(~_holds(rule, bounds))
    return rules


def _holds(rule: Rule, bounds: dict[str, list[float]]) -> Column:
    """The rule over bin numbers: a measure's bin number counts the bounds it has reached."""
    tests = [(F.col(c.measure) > bounds[c.measure].index(c.bound)) == F.lit(c.at_least) for c in rule]
    return reduce(lambda a, b: a & b, tests, F.lit(True))


def _grow(left: DataFrame, bounds: dict[str, list[float]], most: int) -> list[tuple]:
    """(condition, (bad, good) it leaves on growing rows, the same on pruning rows), condition by condition."""
    grown: list[tuple] = []
    while len(grown) < most:
        rule = tuple(c for c, _, _ in grown)
        counts: dict = defaultdict(lambda: defaultdict(int))
        total: dict = defaultdict(int)
        pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("m"), F.col(m).alias("bin")) for m in MEASURES]))
        for r in (left.where(_holds(rule, bounds)).select("good", "prune", "n", pairs.alias("p"))
                  .groupBy("p.m", "p.bin", "good", "prune").agg(F.sum("n").alias("n")).collect()):
            counts[r["m"]][r["bin"], r["prune"], r["good"]] = r["n"]
            if r["m"] == "n_words":
                total[r["prune"], r["good"]] += r["n"]
        bad, good = total[False, False], total[False, True]
        if not bad or (grown and not good):
            break
        before = math.log2(bad / (bad + good))
        best = None
        for m, cuts in bounds.items():
            for k, bound in enumerate(cuts):
                for at_least in (True, False):
                    inside = [[sum(n for (b, p, g), n in counts[m].items() if (b > k) == at_least and (p, g) == (part, kind))
                               for kind in (False, True)] for part in (False, True)]
                    b, g = inside[0]
                    gain = b * (math.log2(b / (b + g)) - before) if b else 0.0
                    if gain > 1e-9 and (best is None or gain > best[0]):
                        best = (gain, (Condition(m, at_least, bound), tuple(inside[0]), tuple(inside[1])))
        if best is None:
            break
        grown.append(best[1])
    return grown


def verdict(rules: list[Rule]) -> Column:
    """True for documents to keep: the decision list as one conditional expression."""
    listed = None
    for rule in rules:
        listed = (F if listed is None else listed).when(F.expr(rule_sql(rule)), F.lit(False))
    return F.lit(True) if listed is None else listed.otherwise(F.lit(True))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The counts of `measure_texts` for every document, `base_failed` and `kept`.

    `base_failed`: under 20 words, or more than 30 % of the words in repeated
    windows. `kept` is false then, and else what the rules learned from `labels`
    (doc_id, quality 0 or 1) say; without labels every other document is kept.
    Texts are read once. Documents without words fail; repeated rows are judged
    alike.
    """
    measured = materialize(measure_texts(docs).drop("base_failed", "kept"), "text_measures")
    marked = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    rules = learn_rules(measured.join(marked, "doc_id"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(verdict(rules)))
