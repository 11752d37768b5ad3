"""Phrase mining, quality rules and the filter audit against plain Python and SQL.

All texts and labels here are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stellate.llm import collocations, filter_audit, quality_rules

ODD_TEXTS = [None, "", " \t\n ", "a", "A.b,C;d", " x  Ünïcödé 漢字 😀", "one two three four five " * 40, "line\nline\n\nLINE\n line\nline", "#$%&*|" * 5]
SCHEMA = "doc_id long, text string, lang string, n int, w1 string, mask int, kept boolean"


def documents(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, 7, "x", 3, None) for i, t, lang in rows], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(25)] + ["The", "the", "von", "A", "été"]
    made = [" ".join(rng.choices(words, k=rng.randrange(1, 90))) for _ in range(120)]
    made = [re.sub("w3 ", "w3. ", t.replace("w7 ", "New York City ").replace("w9 ", "at\tthe\nend of ")) for t in made]
    made += [made[5]] * 9 + ODD_TEXTS
    return [(i, t, ["en", "de", None, ""][i % 4]) for i, t in enumerate(made)]


def phrases_by_hand(rows, limit, least):
    counts, total = {}, Counter()
    for _, text, lang in rows:
        found = counts.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = [w for w in re.split("[ \t]+", piece) if w]
            total["und" if lang is None else lang] += len(words)
            found.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in phrases.items():
            inside = [b for q, b in phrases.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= 80 * a for b in inside):
                score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        ranked.sort()
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(ranked[:limit], 1)]
    return sorted(out)


@pytest.mark.parametrize(("limit", "least"), [(1, 2), (12, 3), (1000, 2)])
def test_phrases_equal_a_full_count(spark, texts, limit, least):
    found = collocations.mine_phrases(documents(spark, texts).repartition(3), limit, least)
    assert sorted(map(tuple, found.collect())) == phrases_by_hand(texts, limit, least)


def test_phrases_of_nothing(spark):
    assert collocations.mine_phrases(documents(spark, []), 5, 1).collect() == []
    assert collocations.mine_phrases(documents(spark, [(1, None, None), (2, "", "en")]), 5, 1).collect() == []


def test_words_are_found_across_segments(monkeypatch):
    rng = random.Random(2)
    made = ["".join(rng.choices("abCé😀 \t\n.,", k=rng.randrange(60))) for _ in range(200)] + ["x" * 500, "", "y"]
    whole = collocations.Words(pa.array(made))
    monkeypatch.setattr(collocations, "SEGMENT", 16)
    parts = collocations.Words(pa.array(["skipped", *made]).slice(1))
    want = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in made for w in re.findall(r"[^\s.,]+", t)]
    assert parts.written(np.arange(len(parts.hash))).to_pylist() == want
    assert (parts.hash == whole.hash).all() and (np.diff(parts.piece) == np.diff(whole.piece)).all()
    assert len(set(want)) == len(set(whole.hash.tolist()))


def measures_by_hand(text):
    words = [w for w in re.split("[ \t-\r]+", text or "") if w]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if re.search("[^ \t-\r]", line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_text_measures(spark, texts):
    found = quality_rules.measure_texts(documents(spark, texts)).collect()
    assert {r[0]: tuple(r[1:6]) for r in found} == {i: measures_by_hand(t) for i, t, _ in texts}


def test_rules_find_what_low_documents_have_in_common(spark):
    rng = random.Random(8)
    clean = [" ".join(f"{rng.choice('abcdef')}{rng.randrange(900)}" for _ in range(rng.randrange(12, 80))) for _ in range(600)]
    low = {i for i in range(600) if i % 5 == 0}
    rows = [(i, (t.upper() if i % 10 else t.replace(" ", " ### ")) if i in low else t, "en") for i, t in enumerate(clean)]
    labels = spark.createDataFrame([(i, int(i not in low), 0) for i in range(400)] + [(1, None, 0), (None, 0, 0)], "doc_id long, quality int, toxic int")
    judged = {r.doc_id: r for r in quality_rules.judge_documents(documents(spark, rows), labels).collect()}
    assert {i for i, r in judged.items() if not r.kept} == low
    assert not any(r.base_failed for r in judged.values())


def test_documents_without_labels_are_judged_by_the_base_alone(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = [(1, None, None), (2, "few words", "en"), (3, " ".join(map(str, range(30))), "en"), (3, " ".join(map(str, range(30))), "en"), (4, "a b c d e " * 3, "en")]
    found = quality_rules.judge_documents(documents(spark, rows), labels).select("doc_id", "base_failed", "kept").collect()
    assert sorted(map(tuple, found)) == [(1, True, False), (2, True, False), (3, False, True), (3, False, True), (4, True, False)]
    assert quality_rules.judge_documents(documents(spark, []), labels).collect() == []


def test_audit_equals_sql(spark, texts):
    labels = [(i, i % 3 % 2, i % 7 % 2) for i in range(0, len(texts), 2)]
    long_text = " ".join(f"v{i}" for i in range(150))
    rows = [*texts, (900, long_text, "en"), (901, long_text, "de"), (902, long_text.upper(), "en")]
    found = filter_audit.audit_text_filters(documents(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    db = duckdb.connect()
    db.execute("create table documents (doc_id bigint, text varchar, lang varchar)")
    db.executemany("insert into documents values (?, ?, ?)", rows)
    db.execute("create table labels (doc_id bigint, quality int, toxic int)")
    db.executemany("insert into labels values (?, ?, ?)", labels)
    assert sorted(map(tuple, found.collect())) == sorted(db.sql(filter_audit.FILTER_AUDIT_SQL).fetchall())


def test_removal_steps_of_every_order():
    orders = np.array(list(itertools.permutations(range(3))))
    fails = np.array(list(itertools.product([False, True], repeat=3)))
    steps = filter_audit.removal_steps(fails, orders)
    for m, p in itertools.product(range(8), range(6)):
        assert steps[m, p] == next((s for s, f in enumerate(orders[p], 1) if fails[m, f]), 4)


def test_copies_and_missing_ids(spark):
    rows = [(5, "same", "en"), (3, "same", None), (3, "same", "en"), (None, "same", "en"), (4, None, "en"), (6, "", "en")]
    found = filter_audit.with_text_failures(documents(spark, rows)).select("doc_id", "part", "E")
    assert {(r.doc_id, r.part) for r in found.where(F.col("E")).collect()} == {(5, "en"), (6, "en")}
    empty = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_text_filters(documents(spark, []), empty).collect() == []
