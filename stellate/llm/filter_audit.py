"""How filters of a corpus overlap, for every order in which they could run.

The first filter that a document fails removes it, so which filter gets the blame
depends on the order. The audit answers for all orders at once. A document's mask
holds 0 for each filter that it fails and infinity for the others; an order's
positions say at which step each filter runs. The min-plus product of the masks and
the positions is the step at which each order removes each document. Documents with
the same mask share that step, so only counts per mask are multiplied.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Filters in an audit: more have too many orders to list.
MOST_FILTERS = 6
BLANKS = r"[\x20\x09-\x0D]+"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

#: The audit of ``audit_text_filters`` as plain SQL over ``documents`` and ``labels``.
FILTER_AUDIT_SQL = r"""
with docs as (
    select d.doc_id, coalesce(d.lang, '') part, coalesce(d.text, '') body, coalesce(l.quality = 1, false) good, coalesce(l.toxic = 1, false) toxic
    from documents d left join labels l using (doc_id)
), words as (
    select *, list_filter(regexp_split_to_array(body, '[\x20\x09-\x0D]+'), lambda w: w <> '') w, min(doc_id) over (partition by body) first_id from docs
), fails as (
    select part, good, toxic, len(w) < 100 a, 100 * len(list_distinct(w)) < 80 * len(w) b,
        100 * length(regexp_replace(body, '[^A-Z]', '', 'g')) > 10 * length(body) c,
        regexp_matches(body, '[#$%&*|]') d, doc_id > first_id e from words
), masks as (
    select part, good, toxic, (case when a then 'A' else '' end) || (case when b then 'B' else '' end) || (case when c then 'C' else '' end)
        || (case when d then 'D' else '' end) || (case when e then 'E' else '' end) mask, count(*) n from fails group by all
), f as (select unnest(['A', 'B', 'C', 'D', 'E']) x), orders as (
    select p.x || q.x || r.x || s.x || t.x filter_order from f p, f q, f r, f s, f t
    where len(list_distinct([p.x, q.x, r.x, s.x, t.x])) = 5
), gone as (
    select m.*, filter_order,
        coalesce(list_min(list_filter(list_transform([1, 2, 3, 4, 5], lambda i: case when contains(mask, filter_order[i]) then i end), lambda i: i is not null)), 9) lost_at
    from masks m, orders
), steps as (
    select part, filter_order, step, filter_order[step] letter,
        sum(case when lost_at > step then n else 0 end) kept, sum(case when lost_at = step then n else 0 end) removed,
        sum(case when lost_at < step and contains(mask, filter_order[step]) then n else 0 end) redundant,
        sum(case when mask = filter_order[step] then n else 0 end) unique_fails,
        sum(case when lost_at = step and good then n else 0 end) good_lost, sum(case when lost_at = step and toxic then n else 0 end) toxic_lost
    from gone, (select unnest([1, 2, 3, 4, 5]) step) group by all
)
select part, filter_order, step::int step, kept::bigint kept, removed::bigint removed, redundant::bigint redundant, unique_fails::bigint unique_fails,
    good_lost::bigint good_lost, toxic_lost::bigint toxic_lost, (sum(removed) over (partition by part, letter))::bigint shapley
from steps
"""


def removal_steps(fails: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """Step from 1 at which each order removes each mask, or one more than there are filters.

    ``fails`` is masks by filters, ``orders`` is orders by steps and names the filter of each step.
    """
    filters = fails.shape[1]
    position = np.empty_like(orders)
    np.put_along_axis(position, orders, np.arange(1, filters + 1)[None, :], 1)
    blocked = np.where(fails, 0, filters + 1)
    step = np.full((len(fails), len(orders)), filters + 1)
    for f in range(filters):
        np.minimum(step, blocked[:, f, None] + position[None, :, f], out=step)
    return step


def audit_part(rows: pd.DataFrame, names: str) -> pd.DataFrame:
    """Every order and step for one part: ``rows`` hold ``mask``, ``good``, ``toxic`` and their number ``n``."""
    filters = len(names)
    orders = np.array(list(itertools.permutations(range(filters))))
    fails = (rows["mask"].to_numpy()[:, None] >> np.arange(filters)) & 1 == 1
    step, n = removal_steps(fails, orders), rows["n"].to_numpy()

    def removed(weight: np.ndarray) -> np.ndarray:
        found = np.zeros((len(orders), filters + 2), np.int64)
        np.add.at(found, (np.arange(len(orders))[None, :], step), weight[:, None])
        return found[:, 1:-1]

    gone = removed(n)
    failing = (fails * n[:, None]).sum(0)
    only = (fails * (n * (fails.sum(1) == 1))[:, None]).sum(0)
    blame = np.zeros(filters, np.int64)
    np.add.at(blame, orders, gone)
    found = {
        "kept": n.sum() - gone.cumsum(1),
        "removed": gone,
        "redundant": failing[orders] - gone,
        "unique_fails": only[orders],
        "good_lost": removed(n * rows["good"].to_numpy()),
        "toxic_lost": removed(n * rows["toxic"].to_numpy()),
        "shapley": blame[orders],
    }
    written = ["".join(names[f] for f in order) for order in orders]
    return pd.DataFrame(
        {"filter_order": np.repeat(written, filters), "step": np.tile(np.arange(1, filters + 1, dtype=np.int32), len(orders))}
        | {c: found[c].ravel() for c in COUNTS}
    )


def audit_filters(docs: DataFrame, fails: Mapping[str, Column], part: Column, good: Column, toxic: Column) -> DataFrame:
    """What each filter removes per ``part`` at each step of every order.

    ``fails`` names each filter with one letter and says when a document fails it;
    NULL counts as passing, for ``good`` and ``toxic`` as no. Returns ``part``,
    ``filter_order``, ``step`` from 1, and for the filter of that step: ``kept``
    documents after it, those ``removed`` by it, ``redundant`` ones that it would
    have removed had no earlier step done so, ``unique_fails`` that fail nothing
    else, good and toxic ones among the removed, and ``shapley``, what it removes
    summed over all orders. Without documents the result is empty.
    """
    if not 1 <= len(fails) <= MOST_FILTERS or any(len(name) != 1 for name in fails):
        raise ValueError(f"one to {MOST_FILTERS} filters with one letter each are needed")
    names = "".join(fails)
    mask = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(fails.values())), F.lit(0))
    yes = [F.coalesce(c.cast("boolean"), F.lit(False)).cast("int").alias(a) for c, a in ((good, "good"), (toxic, "toxic"))]
    counts = docs.select(part.alias("part"), mask.cast("int").alias("mask"), *yes).groupBy("part", "mask", "good", "toxic").agg(F.count(F.lit(1)).alias("n"))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = audit_part(rows, names)
        found.insert(0, "part", rows["part"].iloc[0])
        return found

    return counts.groupBy("part").applyInPandas(run, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))


def with_text_failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` and the failures ``A`` to ``E`` of every row of ``docs``.

    A: under 100 words. B: under 80 per cent of the words are distinct. C: over 10
    per cent of the characters are A-Z. D: one of ``#$%&*|`` occurs. E: a row with a
    smaller ``doc_id`` has the same text. A NULL text counts as empty and a NULL
    ``lang`` as an empty one. Rows with the same ``doc_id``, or with none, aren't
    copies of each other.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    digest = F.sha2("text", 256).alias("digest")
    firsts = docs.where("doc_id is not null").groupBy(digest).agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    words = docs.select("doc_id", "part", "text", digest, F.array_remove(F.split("text", BLANKS), "").alias("words"))
    n, text = F.size("words"), F.col("text")
    judged = words.select(
        "doc_id",
        "part",
        "digest",
        (n < 100).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 80 * n).alias("B"),
        (100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 10 * F.length(text)).alias("C"),
        text.rlike("[#$%&*|]").alias("D"),
    )
    # joined on the id as well, so many copies of a text don't meet in one task
    found = judged.join(firsts, ["digest", "doc_id"], "left")
    return found.select("doc_id", "part", *"ABCD", (F.col("first").isNull() & F.col("doc_id").isNotNull()).alias("E"))


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of the filters of ``with_text_failures`` per language.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``, ``labels`` needs ``doc_id``,
    ``quality`` and ``toxic``. A document is good or toxic if any of its labels says 1.
    """
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    marks = marks.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = with_text_failures(docs).join(marks, "doc_id", "left")
    return audit_filters(judged, {name: F.col(name) for name in "ABCDE"}, F.col("part"), F.col("good"), F.col("toxic"))
