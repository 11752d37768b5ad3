"""The strongest fixed phrases of each language, found best first.

A phrase scores high when its words occur together more than apart. Counting every
phrase of up to four words is the costly part, so phrases grow from their beginnings:
no continuation of a phrase occurs more often than the phrase itself, and so none can
score above ``2 * n / (first + n)``, with ``n`` the phrase's count and ``first`` that of
its first word. Each turn reads the texts once and counts the continuations of those
phrases whose bound reaches a language's threshold. A language is settled when the
phrases that survive at its threshold fill its list, ties included: whatever was never
counted has a lower bound. Otherwise the threshold falls and the search goes on.

What to count is told to the tasks by filters of fixed size. A chance hit in a filter
costs a needless count, never a wrong one, since every occurrence of a phrase meets the
same filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stellate.session import ensure_checkpoint_dir

LONGEST = 4
#: A perfect phrase, whose words never occur apart, has this score.
PERFECT = 1_000_000
#: A phrase is dropped when a longer one around it has this share of its count, in per cent.
ABSORBED = 80
UNKNOWN = "und"
#: Bytes of text that a task counts, and takes apart, at a time; both only bound memory.
SLICE = 1 << 21
SEGMENT = 1 << 20
#: Bits of a filter: 16 MB, whatever the corpus.
FILTER_BITS = 1 << 27
#: The first threshold lets this many times the wanted phrases through.
SPARE = 4

#: Texts that reach a Python worker together.
BATCH_TEXTS = 1000

PARTS = [f"w{i}" for i in range(1, LONGEST + 1)]
_WORD, _BLANK, _BREAK = 0, 1, 2
_kind = np.zeros(256, np.uint8)
_kind[[9, 32]] = _BLANK
_kind[[*range(10, 14), *b".,;:!?"]] = _BREAK
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(4)
def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


_values = _mix(np.arange(1, 257, dtype=np.uint64))
_values[65:91] = _values[97:123]  # A-Z count as a-z


class Words:
    """The words of whole texts in order: the ``hash``, ``text`` and ``piece`` of each, and where it stands in ``data``."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        data = texts.buffers()[2]
        self.data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        none = np.zeros(0, np.int64)
        found, at, breaks = [(none, none, none.astype(np.uint64), none)], int(offsets[0]), 0
        while at < offsets[-1]:
            end = self._segment_end(at, int(offsets[-1]))
            found.append(self._take_apart(at, end, offsets, breaks))
            breaks += np.count_nonzero(_kind[self.data[at:end]] == _BREAK)
            at = end
        self.start, self.end, self.hash, before = (np.concatenate(c) for c in zip(*found, strict=True))
        self.text = np.searchsorted(offsets, self.start, "right") - 1
        self.piece = before + self.text

    def _segment_end(self, at: int, last: int) -> int:
        """A place from ``at + SEGMENT`` on that cuts no word."""
        end = min(at + SEGMENT, last)
        while end < last:
            gaps = np.flatnonzero(_kind[self.data[end : end + 4096]] != _WORD)
            if len(gaps):
                return min(end + int(gaps[0]), last)
            end += 4096
        return last

    def _take_apart(self, at: int, end: int, offsets: np.ndarray, breaks: int) -> tuple[np.ndarray, ...]:
        data = self.data[at:end]
        kind = _kind[data]
        word = kind == _WORD
        starts, ends = word.copy(), word.copy()
        starts[1:] &= ~word[:-1]
        ends[:-1] &= ~word[1:]
        first, last = np.searchsorted(offsets, [at, end])
        edges = offsets[first:last] - at  # where texts begin, even in the middle of letters
        starts[edges] = word[edges]
        edges = edges[edges > 0] - 1
        ends[edges] = word[edges]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        # A word's hash is the difference of two running sums, moved back to where the segment starts.
        size = -(-len(data) // SEGMENT) * SEGMENT
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_values[data] * _powers(_FACTOR, size)[: len(data)], out=sums[1:])
        hashes = _mix((sums[ends] - sums[starts]) * _powers(_INVERSE, size)[starts])
        return starts + at, ends + at, hashes, breaks + np.cumsum(kind == _BREAK)[starts]

    def written(self, which: np.ndarray) -> pa.Array:
        """The chosen words with A-Z as a-z."""
        size = self.end[which] - self.start[which]
        offsets = np.concatenate([[0], np.cumsum(size)])
        data = self.data[np.repeat(self.start[which] - offsets[:-1], size) + np.arange(offsets[-1])]
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        return pa.LargeStringArray.from_buffers(len(which), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def extend_keys(keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The number of each phrase with one more word; a phrase without words has its language's number."""
    return _mix(keys * np.uint64(_FACTOR) + hashes)


def language_keys(languages: pa.Array) -> np.ndarray:
    coded = languages.dictionary_encode()
    keys = np.array([xxh64_intdigest(v.encode()) for v in coded.dictionary.to_pylist()], np.uint64)
    return keys[coded.indices.to_numpy()]


class PhraseFilter:
    """A set of phrases that takes 16 MB whatever their number, and may answer yes for others."""

    def __init__(self, phrases: DataFrame):
        """``phrases`` has ``lang`` and the hashes ``w1`` to ``w4`` of the words, 0 where there are fewer."""

        def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                keys = language_keys(b.column(0))
                for i in range(1, LONGEST + 1):
                    word = b.column(i).to_numpy().view(np.uint64)
                    keys = np.where(word != 0, extend_keys(keys, word), keys)
                yield pa.RecordBatch.from_arrays([pa.array((keys % np.uint64(FILTER_BITS)).astype(np.int64) + 1)], names=["place"])

        bits = phrases.select("lang", *PARTS).mapInArrow(places, "place long")
        parts = bits.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
        table = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
        for part, found in parts.collect():  # one row of 4 kB for each row of the table, at most
            table[part - 1] = np.frombuffer(found, np.uint8)
        self._sent = phrases.sparkSession.sparkContext.broadcast(table.ravel())

    def has(self, keys: np.ndarray) -> np.ndarray:
        place = keys % np.uint64(FILTER_BITS)
        return (self._sent.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def release(self) -> None:
        """Frees the executors' memory; a task that still needs the filter gets it again."""
        self._sent.unpersist()


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Words]]:
    """Languages and words of the texts, about ``SLICE`` bytes at a time; one text is never cut."""
    for b in batches:
        size = np.cumsum(pc.binary_length(b.column(1)).to_numpy(), dtype=np.int64)
        at = 0
        while at < b.num_rows:
            end = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + SLICE, "right")))
            yield b.column(0).slice(at, end - at), Words(b.column(1).slice(at, end - at))
            at = end


def _counted(langs: pa.Array, words: Words, keys: np.ndarray, at: np.ndarray, size: int) -> pa.RecordBatch:
    """Each distinct phrase of ``size`` words that starts at one of ``at``, with how often it does."""
    _, first, n = np.unique(keys[at], return_index=True, return_counts=True)
    first = at[first]
    parts = [pa.array(words.hash[first + i].view(np.int64) if i < size else np.zeros(len(first), np.int64)) for i in range(LONGEST)]
    return pa.RecordBatch.from_arrays([langs.take(pa.array(words.text[first])), *parts, pa.array(n)], names=["lang", *PARTS, "n"])


_SCHEMA = "lang string, " + ", ".join(f"{p} long" for p in PARTS) + ", n long"


def count_words(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """The words with at least ``least`` occurrences in their language, and the number of all words per language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, words in _slices(batches):
            if len(words.hash):
                keys = extend_keys(language_keys(langs)[words.text], words.hash)
                _, first, n = np.unique(keys, return_index=True, return_counts=True)
                lang = langs.take(pa.array(words.text[first]))
                yield pa.RecordBatch.from_arrays([lang, pa.array(words.hash[first].view(np.int64)), words.written(first), pa.array(n)], names=["lang", "w1", "word", "n"])

    counts = texts.mapInArrow(run, "lang string, w1 long, word string, n long").groupBy("lang", "w1", "word").agg(F.sum("n").alias("n"))
    # the rare words of a language go into one row, for its total
    rare = F.col("n") < least
    kept = counts.groupBy("lang", *(F.when(~rare, F.col(c)).alias(c) for c in ("w1", "word"))).agg(F.sum("n").alias("n")).checkpoint()
    return kept.where("w1 is not null"), kept.groupBy("lang").agg(F.sum("n").alias("n"))


def count_pairs(texts: DataFrame, frequent: PhraseFilter, least: int) -> DataFrame:
    """Pairs of neighbouring ``frequent`` words with at least ``least`` occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, words in _slices(batches):
            keys = extend_keys(language_keys(langs)[words.text], words.hash)
            often = frequent.has(keys)
            at = np.flatnonzero(often[:-1] & often[1:] & (words.piece[:-1] == words.piece[1:]))
            yield _counted(langs, words, extend_keys(keys[:-1], words.hash[1:]), at, 2)

    return _summed(texts.mapInArrow(run, _SCHEMA), least)


def count_longer(texts: DataFrame, frequent: PhraseFilter, grown: PhraseFilter, asked: PhraseFilter | None, least: int) -> DataFrame:
    """Phrases of three and four words that continue a ``grown`` pair, or have one word before that; or else those ``asked`` for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, words in _slices(batches):
            keys = extend_keys(language_keys(langs)[words.text], words.hash)
            pairs = extend_keys(keys[:-1], words.hash[1:])
            linked = np.flatnonzero(words.piece[:-1] == words.piece[1:])
            often, grows = np.zeros(len(pairs), bool), np.zeros(len(pairs), bool)
            often[linked] = frequent.has(pairs[linked])
            linked = linked[often[linked]]
            grows[linked] = grown.has(pairs[linked])
            triples = extend_keys(pairs[:-1], words.hash[2:])
            whole = often[:-1] & often[1:]
            if asked is not None:
                at = np.flatnonzero(whole)
                yield _counted(langs, words, triples, at[asked.has(triples[at])], 3)
                continue
            yield _counted(langs, words, triples, np.flatnonzero(whole & (grows[:-1] | grows[1:])), 3)
            at = np.flatnonzero(whole[:-1] & whole[1:] & (grows[:-2] | grows[1:-1]))
            yield _counted(langs, words, extend_keys(triples[:-1], words.hash[3:]), at, 4)

    return _summed(texts.mapInArrow(run, _SCHEMA), least)


def _summed(counts: DataFrame, least: int) -> DataFrame:
    return counts.groupBy("lang", *PARTS).agg(F.sum("n").alias("n")).where(F.col("n") >= least).checkpoint()


def _part(first: int, last: int) -> list:
    """The columns ``w1`` to ``w4`` of the part of a phrase from word ``first`` to ``last``."""
    return [F.col(f"w{first + i}").alias(f"w{i + 1}") if first + i <= last else F.lit(0).cast("long").alias(f"w{i + 1}") for i in range(LONGEST)]


def _score(a: str, l: str, r: str) -> str:
    """Twice the phrase's count by those of its parts, of ``PERFECT``; exact for any count."""
    return f"cast({2 * PERFECT} * cast({a} as decimal(20)) div ({l} + {r}) as bigint)"


def score_cuts(phrases: DataFrame, counts: DataFrame, size: int) -> DataFrame:
    """Adds ``a``, ``l``, ``r`` and ``score`` of the weakest cut to phrases of ``size`` words; a part that wasn't counted leaves the others to decide."""
    scored = phrases.where((F.col(f"w{size}") != 0) & (F.col(f"w{size + 1}") == 0 if size < LONGEST else F.lit(True)))
    cuts = []
    for k in range(1, size):
        for side, (first, last) in {"l": (1, k), "r": (k + 1, size)}.items():
            part = counts.select("lang", *(F.col(p).alias(f"_{p}") for p in PARTS), F.col("n").alias(f"{side}{k}"))
            on = [F.col(f"_w{i + 1}") == (F.col(f"w{first + i}") if first + i <= last else 0) for i in range(LONGEST)]
            scored = scored.alias("p").join(part.alias("c"), [F.col("p.lang") == F.col("c.lang"), *on], "left").select("p.*", f"{side}{k}")
        cuts.append(F.expr(f"case when l{k} is not null and r{k} is not null then named_struct('score', {_score('n', f'l{k}', f'r{k}')}, 'k', {k}, 'l', l{k}, 'r', r{k}) end"))
    weakest = F.array_min(F.array_compact(F.array(*cuts)))
    whole = F.lit(True)
    for c in cuts:
        whole = whole & c.isNotNull()
    return scored.select("lang", *PARTS, F.col("n").alias("a"), weakest.alias("cut"), whole.alias("whole")).select("lang", *PARTS, "a", "cut.l", "cut.r", "cut.score", "whole")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run meanwhile hand ``BATCH_TEXTS`` rows at a time to Python, so long texts don't pile up."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(BATCH_TEXTS))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def mine_phrases(docs: DataFrame, limit: int = 2000, least: int = 30) -> DataFrame:
    """The ``limit`` best phrases of two to four words of every language.

    ``docs`` needs ``text`` and ``lang``; NULL texts count as empty and a NULL ``lang``
    as ``und``. A-Z count as a-z, words are what blanks and tabs part, and no phrase
    goes across one of ``.,;:!?`` or a line's end. A phrase needs ``least``
    occurrences; its ``score`` is that of its weakest cut into a first part and a
    rest, ``2,000,000 * a / (l + r)`` rounded down, with ``a``, ``l`` and ``r`` the
    counts of the phrase and the two parts. Phrases are left out when a longer one
    around them occurs at least ``ABSORBED`` per cent as often. Returns ``lang``,
    ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and
    ``score``, ordered by score, then count, then the phrase's bytes.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    with small_batches(docs.sparkSession):
        words, totals = count_words(texts, least)
        top = _best_phrases(texts, words, limit, least)
    return _written(top, words, totals, limit)


def _best_phrases(texts: DataFrame, words: DataFrame, limit: int, least: int) -> DataFrame:
    """Each language's first ``limit`` phrases as hashes of their words, and those that tie with the last."""
    single = words.select("lang", "w1", *(F.lit(0).cast("long").alias(p) for p in PARTS[1:]), "n")
    common = PhraseFilter(single)
    pairs = count_pairs(texts, common, least)
    common.release()
    frequent = PhraseFilter(pairs)
    waiting = score_cuts(pairs, single, 2).withColumn("bound", F.expr(_score("a", "l", "a"))).checkpoint()
    settled, through = [], SPARE * limit
    while not waiting.isEmpty():
        best = waiting.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score")))).where(F.col("place") <= through)
        thresholds = best.groupBy("lang").agg(F.when(F.max("place") == through, F.min("score")).otherwise(0).alias("threshold")).checkpoint()
        found = _survivors(texts, waiting, thresholds, single.union(pairs), frequent, least)
        enough = found.groupBy("lang").count().where(F.col("count") >= limit).select("lang")
        done = enough.union(thresholds.where("threshold = 0").select("lang")).distinct().checkpoint()
        place = F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a")))
        settled.append(found.join(done, "lang", "left_semi").withColumn("place", place).where(F.col("place") <= limit).drop("place"))
        waiting = waiting.join(done, "lang", "left_anti").checkpoint()
        through *= SPARE
    frequent.release()
    top = waiting.select("lang", *PARTS, "a", "l", "r", "score")
    for part in settled:
        top = top.union(part.select(top.columns))
    return top


def _survivors(texts: DataFrame, pairs: DataFrame, thresholds: DataFrame, known: DataFrame, frequent: PhraseFilter, least: int) -> DataFrame:
    """All phrases whose score reaches their language's threshold and that no longer phrase absorbs."""
    reaches = F.col("score") >= F.col("threshold")
    grown = PhraseFilter(pairs.join(thresholds, "lang").where(F.col("bound") >= F.col("threshold")))
    longer = count_longer(texts, frequent, grown, None, least)
    counts = known.union(longer)
    fours = score_cuts(longer, counts, 4).join(thresholds, "lang").where(reaches)
    # Where only the first pair of a phrase was grown, the count of its last three words is still open.
    unknown = fours.where("not whole").select("lang", *_part(2, 4)).distinct().checkpoint()
    if not unknown.isEmpty():
        counts = known.union(longer.union(count_longer(texts, frequent, grown, PhraseFilter(unknown), least)).distinct())
        fours = score_cuts(longer, counts, 4).join(thresholds, "lang").where(reaches)
    scored = pairs.drop("bound").union(score_cuts(longer, counts, 3)).join(thresholds, "lang").where(reaches).union(fours)
    size = F.when(F.col("w4") != 0, 4).otherwise(3)
    inner = longer.where(size == 3).select("lang", "n", F.explode(F.array(F.struct(*_part(1, 2)), F.struct(*_part(2, 3)))).alias("p"))
    inner = inner.union(longer.where(size == 4).select("lang", "n", F.explode(F.array(F.struct(*_part(1, 3)), F.struct(*_part(2, 4)))).alias("p")))
    around = inner.groupBy("lang", *(F.col(f"p.{p}").alias(p) for p in PARTS)).agg(F.max("n").alias("around"))
    kept = scored.join(around, ["lang", *PARTS], "left").where(F.col("around").isNull() | (100 * F.col("around") < ABSORBED * F.col("a")))
    return kept.select("lang", *PARTS, "a", "l", "r", "score").checkpoint()


def _written(top: DataFrame, words: DataFrame, totals: DataFrame, limit: int) -> DataFrame:
    """The phrases in words and in their final order."""
    spelled = top.select("*", F.posexplode(F.array(*PARTS)).alias("at", "part")).where("part != 0")
    spelled = spelled.join(words.select("lang", F.col("w1").alias("part"), "word"), ["lang", "part"])
    spelled = spelled.groupBy("lang", *PARTS, "a", "l", "r", "score").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
    phrases = spelled.withColumn("phrase", F.array_join(F.col("words.word"), " "))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    phrases = phrases.withColumn("rank", rank.cast("long")).where(F.col("rank") <= limit)
    return phrases.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
