"""Quality verdicts by a decision list learnt from labelled documents.

Each rule is a conjunction of thresholds on measures that a reader can check, such as
"symbols per word at least 0.4 and words at least 30". Rules are found one after the
other. A rule grows by the threshold that best parts low from good documents among
those that no earlier rule takes, and then loses its last conditions if other labelled
documents don't bear them out. The list becomes one ordered Spark expression.

Labelled documents never leave the cluster: each step asks Spark for a histogram of
the measures, at most ``CUTS`` bins for each, and picks the threshold from it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.session import ensure_checkpoint_dir

BLANKS = r"[\x20\x09-\x0D]+"
WINDOW = 5
#: Thresholds tried for each measure, half of them from low documents.
CUTS = 32
#: Share of low documents that a rule must have among those it takes; good documents matter more than missed low ones.
PRECISION = 0.95
MOST_RULES = 16
MOST_CONDITIONS = 4
#: Low documents that a rule must take among those it was grown on.
LEAST_FOUND = 5


@dataclass(frozen=True)
class Condition:
    measure: str
    at_least: bool
    threshold: float

    def holds(self) -> Column:
        value = F.col(self.measure)
        return value >= self.threshold if self.at_least else value < self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>=' if self.at_least else '<'} {self.threshold:g}"


Rule = Sequence[Condition]


def repeated_words(docs: DataFrame, words: str, name: str) -> DataFrame:
    """Adds ``name``: how many of the ``words`` lie in windows of five that occur twice or more in them.

    Windows are compared by a 64-bit hash. Only rows where some hash repeats go on to
    sort theirs, so equal windows are neighbours.
    """
    last = F.size("_h") - WINDOW

    def neighbour(i: Column, step: int) -> Column:
        return F.get("_sorted", i + step)["h"]

    def extend(state: Column, at: Column) -> Column:
        end = at + WINDOW
        return F.struct((state["n"] + end - F.greatest(at, state["end"])).cast("long").alias("n"), end.cast("int").alias("end"))

    none = F.array().cast("array<bigint>")
    docs = docs.withColumn("_h", F.transform(words, lambda w: F.xxhash64(w)))
    docs = docs.withColumn(
        "_windows",
        F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get("_h", i + k) for k in range(WINDOW))))).otherwise(none),
    )
    docs = docs.withColumn("_windows", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.col("_windows")).otherwise(none))
    docs = docs.withColumn("_sorted", F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    repeats = F.filter("_sorted", lambda s, i: F.coalesce(s["h"] == neighbour(i, -1), F.lit(False)) | F.coalesce(s["h"] == neighbour(i, 1), F.lit(False)))
    docs = docs.withColumn("_at", F.sort_array(F.transform(repeats, lambda s: s["i"])))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    return docs.withColumn(name, F.aggregate("_at", start, extend, lambda s: s["n"])).drop("_h", "_windows", "_sorted", "_at")


def measure_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measures of every whole text; a NULL text has no words.

    Counts: ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier one) and
    ``n_repeat_words`` (words in five-word windows that the text holds twice or more).
    Shares: ``symbols_per_word``, ``word_length``, ``capitals`` (A-Z among the
    characters of words), ``distinct_words``, ``repeat_words`` and ``dup_lines``, all 0 without words.
    """
    docs = docs.select(F.col("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    text = F.col("text")
    docs = docs.withColumn("_words", F.array_remove(F.split(text, BLANKS), ""))
    docs = docs.withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    docs = docs.select(
        "doc_id",
        "_words",
        F.size("_words").cast("long").alias("n_words"),
        F.size(F.array_distinct("_words")).alias("_distinct"),
        F.length(F.regexp_replace(text, BLANKS, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, "[^A-Z]+", "")).alias("_capitals"),
        F.size("_lines").alias("_n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
    )
    docs = repeated_words(docs, "_words", "n_repeat_words")

    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)

    return docs.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("n_symbols", "n_words").alias("symbols_per_word"),
        share("word_chars", "n_words").alias("word_length"),
        share("_capitals", "word_chars").alias("capitals"),
        share("_distinct", "n_words").alias("distinct_words"),
        share("n_repeat_words", "n_words").alias("repeat_words"),
        share("n_dup_lines", "_n_lines").alias("dup_lines"),
    )


MEASURES = ("n_words", "symbols_per_word", "word_length", "capitals", "distinct_words", "repeat_words", "dup_lines")


def _thresholds(labelled: DataFrame, measures: Sequence[str]) -> dict[str, list[float]]:
    """Values halfway between neighbouring quantiles of low and of good documents, ascending for each measure."""
    points = [i / (CUTS // 2 - 1) for i in range(CUTS // 2)]
    rows = labelled.groupBy("low").agg(*(F.percentile_approx(F.col(m).cast("double"), points, 10_000).alias(m) for m in measures)).collect()
    values = {m: sorted({v for r in rows for v in r[m] or ()}) for m in measures}
    return {m: [(a + b) / 2 for a, b in pairwise(v)] for m, v in values.items()}


def _bin(measure: str, cuts: Sequence[float]) -> Column:
    """How many of the thresholds a document reaches."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda c: c <= F.col(measure)))


def _takes(rule: Sequence[tuple[int, bool, int]]) -> Column:
    """Whether a binned row meets every condition: a measure's place, the side and the bin."""
    held = F.lit(True)
    for m, at_least, b in rule:
        value = F.get("bins", F.lit(m))
        held = held & (value >= b if at_least else value < b)
    return held


def _gain(low: int, good: int, all_low: int, all_good: int) -> float:
    """Bits saved in telling the low documents taken, against before the condition."""
    return low * (math.log2(low / (low + good)) - math.log2(all_low / (all_low + all_good))) if low else 0.0


def _best_condition(rows: DataFrame) -> tuple[tuple[int, bool, int] | None, int, int]:
    """The threshold with the highest gain over ``rows``, and the low and good documents that meet it."""
    bins = rows.select(F.posexplode("bins").alias("m", "b"), "low").groupBy("m", "b")
    found = bins.agg(F.count_if("low").alias("low"), F.count_if(~F.col("low")).alias("good")).collect()
    best, most, taken = None, 1e-9, (0, 0)
    for m in sorted({r["m"] for r in found}):
        counts = sorted((r["b"], r["low"], r["good"]) for r in found if r["m"] == m)
        all_low, all_good = sum(c[1] for c in counts), sum(c[2] for c in counts)
        below_low = below_good = 0
        for b, low, good in counts:
            for at_least, p, n in ((True, all_low - below_low, all_good - below_good), (False, below_low, below_good)):
                gain = _gain(p, n, all_low, all_good)
                if gain > most + 1e-9:
                    best, most, taken = (m, at_least, b), gain, (p, n)
            below_low, below_good = below_low + low, below_good + good
    return best, *taken


def _prune(rule: list, held_back: DataFrame) -> tuple[list, int, int]:
    """The shortest beginning of ``rule`` that does best on other documents, with the low and good ones it takes."""
    cuts = range(1, len(rule) + 1)
    counts = held_back.agg(*(F.count_if(_takes(rule[:k]) & side).alias(f"{s}{k}") for k in cuts for s, side in (("low", F.col("low")), ("good", ~F.col("low"))))).first()
    k = max(cuts, key=lambda k: ((counts[f"low{k}"] - counts[f"good{k}"]) / max(1, counts[f"low{k}"] + counts[f"good{k}"]), -k))
    return rule[:k], counts[f"low{k}"], counts[f"good{k}"]


def learn_rules(labelled: DataFrame, measures: Sequence[str] = MEASURES) -> list[Rule]:
    """An ordered list of rules that take low documents and leave good ones.

    ``labelled`` needs ``doc_id``, a boolean ``low`` and the ``measures``. Two thirds
    of the rows grow rules, the others prune and test them. Learning ends when a rule
    fails its test or finds too little; without low or good rows there are no rules.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    cuts = _thresholds(labelled, measures)
    bins = [_bin(m, cuts[m]) for m in measures]
    rows = labelled.select("low", F.array(*bins).alias("bins"), (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("grows")).checkpoint()
    rules: list[list] = []
    while len(rules) < MOST_RULES:
        left = rows
        for rule in rules:
            left = left.where(~_takes(rule))
        rule, low, good = [], 0, 1
        while good and len(rule) < MOST_CONDITIONS:
            condition, p, n = _best_condition(left.where("grows").where(_takes(rule)))
            if condition is None:
                break
            rule.append(condition)
            low, good = p, n
        if not rule or low < LEAST_FOUND:
            break
        rule, low, good = _prune(rule, left.where("not grows"))
        if low < PRECISION * (low + good) or not low:
            break
        rules.append(rule)
    return [[Condition(measures[m], at_least, cuts[measures[m]][b - 1]) for m, at_least, b in rule] for rule in rules]


def first_rule(rules: Sequence[Rule]) -> Column:
    """Number from 1 of the first rule that takes a row, or NULL."""
    found = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        held = F.lit(True)
        for condition in rule:
            held = held & condition.holds()
        found = F.when(held, F.lit(i)).otherwise(found)
    return found


def label_quality(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """Measured documents that have a quality label, with ``low``: true if any of the labels is 0."""
    marks = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") == 0).alias("low"))
    return measured.join(marks, "doc_id")


def judge_documents(docs: DataFrame, labels: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """The measures of every document, whether the base limits fail it, and whether it is kept.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``quality``; other columns are ignored. ``base_failed`` is true for fewer than ten
    words or more than a fifth of them in repeated windows. ``rule`` is the number of
    the first rule that takes the document, and ``kept`` is true if neither it nor the
    base does. Rules are learnt from the labels unless given.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    measured = measure_texts(docs).checkpoint()
    if rules is None:
        rules = learn_rules(label_quality(measured, labels))
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.withColumns({"base_failed": base, "rule": first_rule(rules)}).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
