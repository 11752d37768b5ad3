"""Language identification by cross-parsing against suffix automata.

For each language, a suffix automaton holds every substring of the words of some
labelled text. A new text is cut, from left to right, into the longest phrases
that the automaton knows. Text in the automaton's own language needs few
phrases, other text needs many. A phrase costs the bits of a pointer into the
labelled text, so languages with more text gain nothing by it, and the language
with the lowest cost wins.

Phrases end with their word. So a word's cost doesn't depend on its place, and
each Python worker parses a word once.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellate.llm.caches import claim, keep

WORDS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
CACHED_WORDS = 300_000

_profiles: dict[int, LanguageProfiles] = keep({})


class SuffixAutomaton:
    """All substrings of a text, as transitions between states."""

    def __init__(self, text: str):
        self.next: list[dict[str, int]] = [{}]
        link, length, last = [-1], [0], 0
        for c in text:
            new = len(self.next)
            self.next.append({})
            link.append(0)
            length.append(length[last] + 1)
            at = last
            while at >= 0 and c not in self.next[at]:
                self.next[at][c] = new
                at = link[at]
            if at >= 0:
                to = self.next[at][c]
                if length[to] == length[at] + 1:
                    link[new] = to
                else:
                    copy = len(self.next)
                    self.next.append(dict(self.next[to]))
                    link.append(link[to])
                    length.append(length[at] + 1)
                    while at >= 0 and self.next[at].get(c) == to:
                        self.next[at][c] = copy
                        at = link[at]
                    link[to] = link[new] = copy
            last = new

    def phrases(self, text: str) -> int:
        """Longest known phrases that make up ``text``; an unknown character is a phrase."""
        count, state, steps = 0, 0, self.next
        for c in text:
            to = steps[state].get(c)
            if to is None:
                count += 1
                state = steps[0].get(c, 0)
            else:
                state = to
        return count + (1 if text else 0)


class LanguageProfiles:
    """The automata of all languages, with the cost of each word seen so far."""

    def __init__(self, samples: dict[str, list[tuple[str, int]]]):
        self.languages = sorted(samples)
        self._automata = [SuffixAutomaton("\n".join(f" {w} " for w, _ in samples[k])) for k in self.languages]
        letters = [sum(len(w) + 2 for w, _ in samples[k]) for k in self.languages]
        self._pointer = np.array([math.log2(n + 2) for n in letters])
        self._known: dict[str, np.ndarray] = {}

    def _cost(self, word: str) -> np.ndarray:
        """Bits for a word in each language: a pointer for each phrase."""
        found = self._known.get(word)
        if found is None:
            found = self._pointer * [a.phrases(f" {word} ") for a in self._automata]
            if len(self._known) > CACHED_WORDS:
                self._known.clear()
            self._known[word] = found
        return found

    def predict(self, text: str) -> tuple[str, float, float]:
        """Language, its share of belief, and its bits for each letter."""
        words = WORDS.findall(text.lower())
        # signs such as "½" and "²" make up words, but are no letters
        if not self.languages or not any(c.isalpha() for w in words for c in w):
            return UNKNOWN, 0.0, 0.0
        bits = np.zeros(len(self.languages))
        for word, n in Counter(words).items():
            bits += self._cost(word) * n
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()), float(bits[best] / sum(map(len, words)))


def sample_languages(
    docs: DataFrame, usable: Column, docs_per_language: int = 300, letters_per_language: int = 150_000
) -> dict[str, list[tuple[str, int]]]:
    """Words with their counts from a bounded sample of the labelled rows.

    At most ``docs_per_language`` documents of each language, picked by a hash of
    their id, and of those as many words as make ``letters_per_language``
    letters. Only rows for which ``usable`` holds are looked at.
    """
    rows = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull()).select(
        F.col("lang"), F.xxhash64(F.col("doc_id").cast("string")).alias("pick"), "doc_id", "text"
    )
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return {}
    # Pre-select about twice the sample by the hash alone, so that the ranking below sorts few rows.
    share = F.lit(1.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, (2 * docs_per_language + 50) / n)).otherwise(share)
    few = rows.where(F.pmod("pick", F.lit(1 << 30)) < share * (1 << 30))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("pick", "doc_id"))
    few = few.withColumn("rank", rank).where(F.col("rank") <= docs_per_language)
    counts: dict[str, Counter] = {k: Counter() for k in sizes}
    room = dict.fromkeys(sizes, letters_per_language)
    for r in few.select("lang", F.substring("text", 1, letters_per_language).alias("text")).orderBy("lang", "rank").toLocalIterator():
        for w in WORDS.findall(r["text"].lower()):
            if room[r["lang"]] <= 0:
                break
            counts[r["lang"]][w] += 1
            room[r["lang"]] -= len(w)
    return {k: sorted(c.items()) for k, c in counts.items() if c}


def _profiles_of(samples: dict[str, list[tuple[str, int]]], key: int) -> LanguageProfiles:
    claim(_profiles)
    if key not in _profiles:
        _profiles.clear()
        _profiles[key] = LanguageProfiles(samples)
    return _profiles[key]


def identify_languages(docs: DataFrame, samples: dict[str, list[tuple[str, int]]], whole_rows: bool = False) -> DataFrame:
    """Language of every document from its whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``lang_pred`` (a language of ``samples``,
    or ``und`` for a NULL text or one without letters, and for all texts when
    there are no samples), ``score`` (0 to 1, the belief in it against the
    others; 0 for ``und``) and ``bits_per_letter``, the cost that is high for
    text in no known language. Equal costs go to the language first in order.
    With ``whole_rows``, a struct ``document`` of all columns takes the place of ``doc_id``, so
    the rows need no join to get their language, not even where ids repeat.
    """
    key = hash(str(sorted(samples.items())))
    if whole_rows:  # the text goes to Python once, within its row
        rows = docs.select(F.struct("*").alias("document"))
        place = docs.columns.index("text")
    else:
        rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    first = rows.columns[0]
    sent = docs.sparkSession.sparkContext.broadcast(samples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiles = _profiles_of(sent.value, key)
        for b in batches:
            texts = b.column(0).field(place) if whole_rows else b.column(1)
            found = [profiles.predict(t.as_py() or "") for t in texts]
            cols = list(zip(*found, strict=True)) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(cols[0], pa.string()), pa.array(cols[1], pa.float64()), pa.array(cols[2], pa.float64())],
                names=[first, "lang_pred", "score", "bits_per_letter"],
            )

    found = T.StructType([rows.schema[0]]).add("lang_pred", "string").add("score", "double").add("bits_per_letter", "double")
    return rows.mapInArrow(run, found)
