"""Toxicity scores from confirmed toxic examples and unlabelled text.

Only toxic examples are taken as certain; everything else is a mixture. The
classifier minimises the non-negative positive-unlabelled risk: with ``prior``,
the share of toxic text, the loss of calling unlabelled text clean is corrected
by the part that the toxic documents in it cause, and that difference is kept
from falling below zero, where a flexible model would start to overfit.

The model is linear in the distinct words of a text, their beginnings, and the
beginnings that several of its words share: where words are inflected or
compounded, one such word can be chance and several are a sign. Each Python
worker works out a word's features once.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.llm.caches import claim

WORDS = re.compile(r"[^\W\d_]+")
FEATURES = 1 << 18
STEMS = (4, 5, 6)
CACHED_WORDS = 400_000
#: Likelihood ratio statistic from which a feature tells; about one in 30,000 reaches it by chance.
SIGNIFICANT = 16


def word_features(word: str) -> list[int]:
    """Hashed features of a word: itself and its first letters."""
    parts = [f"={word}", *(f"{n}{word[:n]}" for n in STEMS if len(word) >= n)]
    return [zlib.crc32(p.encode("utf-8", "surrogatepass")) % FEATURES for p in parts]


def text_features(text: str) -> np.ndarray:
    """Features of the distinct words of a text, each once; those of several words also count ``FEATURES`` higher."""
    found, n = np.unique(np.array([f for w in set(WORDS.findall(text.lower())) for f in word_features(w)], np.int32), return_counts=True)
    return np.concatenate([found, found[n > 1] + np.int32(FEATURES)])


def softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, z)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -60, 60)))


def without_copies(rows: list[np.ndarray]) -> list[np.ndarray]:
    """Leaves out documents whose least hashes agree with an earlier one's in one of four bands, as copies' mostly do.

    Else the words of a text that was copied often would pass for signs of its label.
    """
    factors = np.random.default_rng(7).integers(1, 1 << 62, (16, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    kept, seen = [], set()
    for r in rows:
        if len(r):
            least = ((r.astype(np.uint64) + np.uint64(1)) * factors).min(axis=1).reshape(4, 4)
            keys = {(i, band.tobytes()) for i, band in enumerate(least)}
            if not keys & seen:
                kept.append(r)
            seen |= keys
    return kept


def significance(toxic: np.ndarray, other: np.ndarray, positive: int, unlabelled: int) -> np.ndarray:
    """Likelihood ratio statistic of each feature's counts against equal shares in toxic and unlabelled documents."""
    n, share = toxic + other, positive / (positive + unlabelled)
    return 2 * (toxic * np.log(np.maximum(toxic, 1) / (n * share)) + other * np.log(np.maximum(other, 1) / (n * (1 - share))))


def fit(
    positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, lift: float = 5, steps: int = 600, rate: float = 0.1, decay: float = 1e-3
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled logistic risk.

    Only features count that are ``lift`` times as frequent in toxic documents
    as in unlabelled ones, by more than chance explains. How many of all toxic
    documents have them doesn't matter, so signs of a rare language or kind of abuse
    count too. A word that only toxic documents have is 1 / ``prior`` times as
    frequent; half of that is enough.
    """
    positive, unlabelled = without_copies(positive), without_copies(unlabelled)
    if not positive or not unlabelled:
        return np.zeros(2 * FEATURES), -60.0
    lift = min(lift, 0.5 / prior)
    rows = [*positive, *unlabelled]
    toxic, other = (np.bincount(np.concatenate(part), minlength=2 * FEATURES) for part in (positive, unlabelled))
    telling = (toxic > 0) & (toxic / len(positive) >= lift * other / len(unlabelled))
    telling[telling] = significance(toxic[telling], other[telling], len(positive), len(unlabelled)) >= SIGNIFICANT
    kept = np.flatnonzero(telling)
    used = [r[telling[r]] for r in rows]
    doc = np.repeat(np.arange(len(rows)), list(map(len, used)))
    at = np.searchsorted(kept, np.concatenate(used))
    pull = decay * toxic[kept] / len(positive)  # in proportion, else rare features would hardly get a weight
    n, p, w, bias = len(kept), len(positive), np.zeros(len(kept)), float(np.log(prior / (1 - prior)))
    first, second = np.zeros(n + 1), np.zeros(n + 1)
    for t in range(1, steps + 1):
        z = np.bincount(doc, w[at], len(rows)) + bias
        s = sigmoid(z)
        clean_risk = softplus(z[p:]).mean() - prior * softplus(z[:p]).mean()
        g = np.zeros(len(rows))
        if clean_risk >= 0:
            g[:p] = prior * ((s[:p] - 1) - s[:p]) / p
            g[p:] = s[p:] / (len(rows) - p)
        else:  # step back up until the estimate is a possible risk again
            g[:p] = prior * s[:p] / p
            g[p:] = -s[p:] / (len(rows) - p)
        slope = np.append(np.bincount(at, g[doc], n) + pull * w, g.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-8)
        w, bias = w - move[:-1], bias - float(move[-1])
    weights = np.zeros(2 * FEATURES)
    weights[kept] = w
    return weights, bias


def _sample(docs: DataFrame, rows: int, total: int) -> list[np.ndarray]:
    """Features of about ``rows`` documents picked by a hash of their id; made on the executors."""
    share = min(1.0, rows / max(total, 1))
    picked = docs.where(F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [text_features(t.as_py() or "").tobytes() for t in b.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["features"])

    return [np.frombuffer(r[0], np.int32) for r in picked.select("text").mapInArrow(run, "features binary").collect()]


def learn_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, positives: int = 3000, unlabelled: int = 9000) -> tuple[np.ndarray, float]:
    """Fits the classifier on a bounded sample: about ``positives`` toxic and ``unlabelled`` other documents.

    ``usable`` says, from ``doc_id``, which rows may be learnt from. The prior is
    the toxic share of all usable labelled rows. Without any toxic row every
    text scores 0.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic")).where(usable & F.col("toxic").isNotNull()).dropDuplicates(["doc_id"])
    toxic, marked = known.agg(F.coalesce(F.sum((F.col("toxic") == 1).cast("long")), F.lit(0)), F.count(F.lit(1))).first()
    if not toxic:
        return np.zeros(2 * FEATURES), -60.0
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(usable)
    share = min(1.0, positives / toxic)
    ids = known.where((F.col("toxic") == 1) & (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))))
    bad = _sample(texts.join(F.broadcast(ids.select("doc_id")), "doc_id", "left_semi"), 1, 1)
    rest = _sample(texts, unlabelled, texts.count())
    return fit(bad, rest, min(max(toxic / marked, 1e-4), 0.9))


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """Toxicity of every whole text: ``doc_id`` and ``score`` from 0 to 1.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. One row
    per input row; a NULL text scores as an empty one.
    """
    sent = docs.sparkSession.sparkContext.broadcast((model[0].astype(np.float32), model[1]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        claim()
        weights, bias = sent.value
        known: dict[str, tuple[int, ...]] = {}
        for b in batches:
            scores = []
            for t in b.column(1):
                found: set[int] = set()
                shared: set[int] = set()
                for w in set(WORDS.findall((t.as_py() or "").lower())):
                    telling = known.get(w)
                    if telling is None:
                        telling = known[w] = tuple(f for f in word_features(w) if weights[f] or weights[f + FEATURES])
                    for f in telling:
                        if f in found:
                            shared.add(f + FEATURES)
                        found.add(f)
                scores.append(float(sigmoid(np.float64(weights[sorted(found | shared)].sum(dtype=np.float64) + bias))))
            if len(known) > CACHED_WORDS:
                known.clear()
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(run, "doc_id long, score double")
