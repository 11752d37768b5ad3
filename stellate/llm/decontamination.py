"""Benchmark passages in documents, also reworded ones, ranked in a latent semantic space.

Words get coordinates from a singular value decomposition of TF-IDF passages,
worked out on the executors by randomised subspace iteration. A passage is the
sum of its words, so windows as long as a benchmark item can be compared with it
at little cost, whatever its length. Windows that have enough of the item's most
telling words, or its answer's, are checked from the closest on: the longest
common subsequence of their words and the item's must cover most of the item, and
the item's answer, or else half of its most telling words, must be there too.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.llm.caches import claim, keep
from stellate.session import ensure_checkpoint_dir

COLUMNS = 1 << 14
DIMENSIONS = 48
PASSAGE = 40
ITEMS_AT_ONCE = 10_000
_EDGES = re.compile(r"^\W+|\W+$")


def clean_word(word: str) -> str:
    return word if word.isalnum() else _EDGES.sub("", word)


class WordIds(dict):
    """A 32-bit number for each word met so far, without signs at its edges; 0 for mere signs."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        bare = clean_word(word)
        found = self[word] = zlib.crc32(bare.encode("utf-8", "surrogatepass")) | 1 if bare else 0
        return found


_ids = keep(WordIds())


def word_ids(text: str | None) -> np.ndarray:
    words = (text or "").lower().split()
    return np.fromiter(map(_ids.__getitem__, words), np.int64, len(words))


def columns_of(ids: np.ndarray) -> np.ndarray:
    """TF-IDF columns of word ids; mere signs have the last one, which weighs nothing."""
    return np.where(ids > 0, (ids >> 1) % (COLUMNS - 1), COLUMNS - 1)


def common_subsequence(item: list[str], words: list[str]) -> int:
    """Length of the longest common subsequence, a machine word's worth of columns at a time."""
    masks: dict[str, int] = {}
    for i, w in enumerate(item):
        masks[w] = masks.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for w in words:
        both = row & masks.get(w, 0)
        row = ((row + both) | (row - both)) & full
    return len(item) - row.bit_count()


def word_columns(texts: DataFrame) -> DataFrame:
    """The TF-IDF column of each word of ``text``, two bytes a word; stored, so that texts are split into words only once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        claim(_ids)
        for b in batches:
            found = [columns_of(word_ids(t.as_py())).astype(np.uint16).tobytes() for t in b.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["columns"])

    return texts.select("text").mapInArrow(run, "columns binary").checkpoint()


def _stored(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(c.as_buffer(), np.uint16) for c in batch.column(0)]


def inverse_frequencies(words: DataFrame) -> np.ndarray:
    """Inverse document frequency of each column, over all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, rows = np.zeros(COLUMNS, np.int64), 0
        for b in batches:
            for columns in _stored(b):
                has = np.zeros(COLUMNS, bool)
                has[columns] = True
                counts += has
            rows += len(b)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(COLUMNS + 1)), pa.array(np.append(counts, rows))], names=["at", "n"])

    found = words.mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    counts = np.zeros(COLUMNS + 1)
    counts[found["at"]] = found["n"]
    idf = np.log((1 + counts[-1]) / (1 + counts[:-1]))
    idf[-1] = 0
    return idf


def passages(texts: list[np.ndarray]) -> np.ndarray:
    """Passages of the texts, one a row; a text's last one is filled up with mere signs."""
    parts = [p for t in texts for p in (t, np.full(-len(t) % PASSAGE, COLUMNS - 1, np.uint16))]
    return np.concatenate([np.zeros(0, np.uint16), *parts]).reshape(-1, PASSAGE)


def squared_lengths(rows: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Squared length of each passage's TF-IDF vector; 1 for passages of mere signs."""
    keys = (np.sort(rows, axis=1) + np.arange(len(rows))[:, None] * COLUMNS).ravel()
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    n = np.diff(first, append=len(keys))
    found = np.bincount(first // PASSAGE, (n * idf[keys[first] % COLUMNS]) ** 2, len(rows))
    return np.where(found > 0, found, 1)


def _multiply(words: DataFrame, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The TF-IDF passages' matrix, transposed, times itself and ``basis``.

    Each task sends a matrix of ``COLUMNS`` by ``DIMENSIONS``, whatever the corpus, and
    the executors add them up.
    """
    spark = words.sparkSession
    sent = spark.sparkContext.broadcast((idf, (idf[:, None] * basis).astype(np.float32)))
    names = [f"d{k}" for k in range(DIMENSIONS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, weighted = sent.value
        total = np.zeros((DIMENSIONS, COLUMNS))
        for b in batches:
            rows = passages(_stored(b))
            for i in range(0, len(rows), 2000):
                at = rows[i : i + 2000].astype(np.intp)
                points = weighted[at].sum(1) / squared_lengths(at, idf)[:, None]
                for k, along in enumerate(points.T):
                    total[k] += np.bincount(at.ravel(), np.repeat(along, PASSAGE), COLUMNS)
        total *= idf
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(COLUMNS)), *(pa.array(t.astype(np.float32)) for t in total)], names=["at", *names])

    tasks = max(32, 2 * spark.sparkContext.defaultParallelism)
    parts = words.coalesce(tasks).mapInArrow(run, ", ".join(["at long", *(f"{n} float" for n in names)]))
    found = parts.groupBy("at").agg(*(F.sum(n).alias(n) for n in names)).orderBy("at").toArrow()
    return np.column_stack([found[n].to_numpy() for n in names])


def latent_space(words: DataFrame, benchmark: DataFrame, idf: np.ndarray, turns: int = 3) -> np.ndarray:
    """Coordinates of each column: the leading right singular vectors of TF-IDF passages.

    ``words`` and ``benchmark`` hold the word columns of all documents and of the
    benchmark. The vectors start from those of the benchmark's passages, found in
    ``turns`` turns, with some noise to reach words that it lacks. The last turn
    fits them to every passage of every document and of the benchmark.
    """
    noise = np.linalg.qr(np.random.default_rng(3).standard_normal((COLUMNS, DIMENSIONS)))[0]
    basis = noise
    for _ in range(turns):
        basis = np.linalg.qr(_multiply(benchmark, idf, basis))[0]
    basis, spread = np.linalg.qr(_multiply(words.union(benchmark), idf, np.linalg.qr(basis + noise)[0]))
    weight = np.sqrt(np.abs(np.diag(spread)))
    # Equal weight for all directions: else the few that tell languages apart would outweigh the rest.
    # Directions in which a small corpus does not spread are noise and get none.
    scale = np.where(weight > 0.01 * weight.max(), 1 / np.maximum(weight, 1e-12), 0)
    return (basis * scale * idf[:, None]).astype(np.float32)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, closeness: float = -1, overlap: float = 0.7) -> DataFrame:
    """Benchmark items that documents contain, word for word or with changes.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text`` and may have ``answer``; other columns are ignored. Every whole text is
    searched for all items, a block of items at a time, in windows of the item's
    length that start a quarter of it apart. Windows below ``closeness`` are passed
    over; without a limit, closeness only says which to check first, and no passage
    is lost by it.
    Returns a row for each document and item found in it: ``doc_id``, ``item_id``,
    ``closeness`` (cosine of the window in the latent space), ``overlap`` (share of
    the item's words in the longest common subsequence) and ``first_word`` (where
    the window starts). Windows without enough of the words that the last check asks
    for are passed over. A document holds an item if ``overlap`` is reached and the
    answer is there; without an answer, half of the most telling quarter of the
    item's words must be. NULL and empty texts hold nothing; repeated rows give
    repeated results.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = word_columns(docs)
    idf = inverse_frequencies(words)
    space = latent_space(words, word_columns(benchmark), idf)
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select("item_id", "text", answer.alias("answer")).where("trim(text) != ''").checkpoint()
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    out = None
    for i in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).collect()
        found = _search(docs, [tuple(r) for r in some], idf, space, closeness, overlap)
        out = found if out is None else out.union(found)
    return out


def _search(docs: DataFrame, items: list[tuple], idf: np.ndarray, space: np.ndarray, closeness: float, overlap: float) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast((items, idf, space))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        claim(_ids)
        items, idf, space = sent.value
        words = [[w for w in map(clean_word, t.lower().split()) if w] for _, t, _ in items]
        points = np.array([space[columns_of(word_ids(t))].sum(0) for _, t, _ in items], np.float32).reshape(-1, DIMENSIONS)
        points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)
        telling = [
            set(map(clean_word, a.lower().split())) - {""} if a else set(sorted(set(w), key=lambda x: (-idf[columns_of(np.array([_ids[x]]))[0]], x))[: max(1, len(set(w)) // 4)])
            for w, (_, _, a) in zip(words, items, strict=True)
        ]
        telling_ids = [{_ids[w] for w in t} for t in telling]
        wanted = np.zeros(1 << 22, bool)
        wanted[[_ids[w] & 0x3FFFFF for t in telling for w in t]] = True
        least = [-(-len(t) // 2) for t in telling]
        fewest = min(least, default=1)

        def holds(k: int, part: list[str]) -> float:
            share = common_subsequence(words[k], part) / max(len(words[k]), 1)
            if share < overlap:
                return 0.0
            if items[k][2]:
                answer = " ".join(w for w in map(clean_word, items[k][2].lower().split()) if w)
                return share if f" {answer} " in f" {' '.join(part)} " else 0.0
            return share if 2 * len(telling[k] & set(part)) >= len(telling[k]) else 0.0

        for b in batches:
            rows = []
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                text = text.as_py()
                ids = word_ids(text)
                told = wanted[ids & 0x3FFFFF]
                if np.count_nonzero(told) < fewest or not len(points):
                    continue
                # Items without enough of their telling words in the whole text can't pass the last check.
                present = set(ids[told].tolist())
                open_items = {k for k, t in enumerate(telling_ids) if 2 * len(t & present) >= len(t)}
                if not open_items:
                    continue
                told_at = np.flatnonzero(told)
                told_ids = ids[told_at]
                sums = bare = None
                for k in sorted(open_items):
                    size = len(words[k])
                    spare = size // 2 + 1
                    at = told_at[np.isin(told_ids, list(telling_ids[k]))]
                    start = np.arange(0, max(1, len(ids) - size // 2), max(1, size // 4))
                    start = start[np.searchsorted(at, start + size + spare) - np.searchsorted(at, start - spare) >= least[k]]
                    if not len(start):
                        continue
                    if sums is None:
                        sums = np.concatenate([np.zeros((1, DIMENSIONS)), np.cumsum(space[columns_of(ids)], axis=0, dtype=float)])
                        bare = [clean_word(w) for w in text.lower().split()]
                    window = sums[np.minimum(start + size, len(ids))] - sums[start]
                    cosine = window @ points[k] / np.maximum(np.linalg.norm(window, axis=1), 1e-9)
                    for i in np.argsort(-cosine, kind="stable"):
                        if closeness > -1 and cosine[i] < closeness:
                            break
                        share = holds(k, [w for w in bare[max(0, start[i] - spare) : start[i] + size + spare] if w])
                        if share:
                            rows.append((doc_id, items[k][0], float(cosine[i]), share, int(start[i])))
                            break
            cols = list(zip(*rows, strict=True)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, cols, kinds)), names=["doc_id", "item_id", "closeness", "overlap", "first_word"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, item_id long, closeness double, overlap double, first_word long")
