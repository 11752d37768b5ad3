"""Exact Jaccard self-join of documents on five-word shingles.

A text's shingles are put in order by hash, and neighbours in that order make the keys it
is found by. One common phrase gives two texts no common key: they need two shingles with no
other between them in either text. Each difference between two sets parts at most one
pair of shared neighbours, so similar texts have a third of their keys in common, and
two of them share a key near the start of both lists. Only these starts are indexed. Keys
with a frequent shingle come last, so that passages quoted by many texts are
indexed only for texts that consist mostly of them.

The texts under a key form a chain by size, broken where neighbours differ too much, and
never pairs: a chain holds together whatever may be similar in it. Chains that share
texts form a group, most of them small. The sets of a group meet in one task, a large group's in blocks, and every pair in it is verified exactly. Links
leave the task as a spanning forest, never as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stellate.llm.caches import claim, keep
from stellate.llm.components import connected_components, local_components
from stellate.session import ensure_checkpoint_dir

WORDS = 5
#: The similarity in per cent.
PERCENT = 80
#: A shingle is frequent from this many documents on, or from a two-millionth of all shingles, which bounds the table of them.
FREQUENT = 24
FREQUENT_SHARE = 2_000_000
#: Bits that tell which texts may be in a group; the others stay where they are.
MARKS = 1 << 25
CHUNK_SHINGLES = 3_000_000
BLOCK = 1000
CACHED_WORDS = 500_000
_FACTORS = [np.uint64(pow(0x9E3779B97F4A7C15, k, 1 << 64)) for k in range(1, WORDS + 2)]


class WordHashes(dict):
    """The 64-bit hash of each word met so far."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxh64_intdigest(word)
        return found


_words = keep(WordHashes())


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a whole text; A-Z count as a-z."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    ids = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    if len(_words) > CACHED_WORDS:
        _words.clear()
    size = min(WORDS, len(ids))
    found = np.full(len(ids) - size + 1, size, np.uint64)
    for k in range(size):
        found += _mix(ids[k : len(ids) - size + 1 + k]) * _FACTORS[k]
    found = np.sort(_mix(found))
    return found[np.concatenate([[True], found[1:] != found[:-1]])]


def set_key(shingles: np.ndarray) -> int:
    """One number for a set: equal sets are one node of the graph."""
    return xxh64_intdigest(shingles.tobytes()) - (1 << 63)


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of the frequent shingles: at most ``FREQUENT_SHARE`` of them, whatever the corpus.

    Each task counts the distinct texts of a chunk at a time and reports shingles
    that occur twice in it. A shingle spread so thinly that it is missed merely
    counts as rare; the join stays exact with any table.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        claim(_words)
        held, seen, size = [], set(), 0

        def counts() -> pa.RecordBatch:
            found = np.sort(np.concatenate([*held, np.zeros(0, np.uint64)]))
            starts = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])) if len(found) else np.zeros(0, np.int64)
            n = np.diff(np.append(starts, len(found)))
            twice = n > 1
            shingles = np.append(found[starts[twice]].view(np.int64), 0)
            return pa.RecordBatch.from_arrays([pa.array(shingles), pa.array(np.append(n[twice], size))], names=["shingle", "n"])

        for b in batches:
            for t in b.column(0):
                s = shingle_set(t.as_py())
                key = set_key(s)
                if key not in seen:
                    seen.add(key)
                    held.append(s)
                    size += len(s)
                if size > CHUNK_SHINGLES:
                    yield counts()
                    held, seen, size = [], set(), 0
        yield counts()

    found = docs.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).where(f"n >= {FREQUENT} or shingle = 0").checkpoint()
    total = (found.where("shingle = 0").first() or (0, 0))[1]
    often = found.where(F.col("n") >= max(FREQUENT, total / FREQUENT_SHARE)).where("shingle != 0").select("shingle").toArrow()
    return np.sort(often.column(0).to_numpy().view(np.uint64))


def prefix(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The keys that are indexed of a set: neighbours by hash, those with a frequent shingle last."""
    n = len(shingles)
    if n < 2:  # only equal sets are similar to a single shingle
        return shingles[:0]
    at = np.minimum(np.searchsorted(frequent, shingles), max(len(frequent) - 1, 0))
    often = frequent[at] == shingles if len(frequent) else np.zeros(n, bool)
    # Shared neighbours among n + m shingles: at least (n + m) / 3 - 1 at 80 per cent, from overlap less differences.
    both = n + -(-PERCENT * n // 100)
    shared = -(-both * (3 * PERCENT - 100 - PERCENT) // (100 + PERCENT)) - 1
    keys = _mix(shingles[:-1] * _FACTORS[0] + shingles[1:] * _FACTORS[1])
    return keys[np.lexsort((keys, often[:-1] | often[1:]))][: n - shared]


def _index(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """One row per document: its set's key and size, and what is indexed of it, once per task for equal sets."""
    sent = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        claim(_words)
        seen: set[int] = set()
        for b in batches:
            rows = []
            for t in b.column(1):
                s = shingle_set(t.as_py())
                node, new = set_key(s), False
                if len(s) and node not in seen:
                    seen.add(node)
                    new = True
                rows.append((node, len(s), prefix(s, sent.value).tobytes() if new else None))
            cols = list(zip(*rows, strict=True)) or [()] * 3
            kinds = [pa.int64()] * 2 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([b.column(0), *map(pa.array, cols, kinds)], names=["doc_id", "node", "n", "keys"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, node long, n long, keys binary")


def _entries(index: DataFrame) -> DataFrame:
    """The index turned round: a row for each key and node, sorted by key and size within partitions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keys = [np.frombuffer(k, np.int64) for k in b.column(2).to_pylist()]
            nodes, sizes = (np.repeat(b.column(i).to_numpy(), [len(k) for k in keys]) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([*map(pa.array, (np.concatenate([*keys, np.zeros(0, np.int64)]), nodes, sizes))], names=["key", "node", "n"])

    rows = index.where(F.octet_length("keys") > 0).select("node", "n", "keys").mapInArrow(run, "key long, node long, n long")
    return rows.repartition("key").sortWithinPartitions("key", "n", "node")


def _chains(entries: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` between neighbours under a key whose sizes allow them to be similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros((3, 0), np.int64)
        for b in batches:
            key, node, n = last = np.concatenate([last[:, -1:], [c.to_numpy() for c in b.columns]], 1)
            near = (key[1:] == key[:-1]) & (100 * n[:-1] >= PERCENT * n[1:]) & (node[1:] != node[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(node[:-1][near]), pa.array(node[1:][near])], names=["a", "b"])

    return entries.mapInArrow(run, "a long, b long").distinct()


def verified_links(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sets whose intersection has ``PERCENT`` of their union, by counting shared shingles."""
    size = np.array([len(s) for s in sets])
    owner, every = np.repeat(np.arange(len(sets)), size), np.concatenate(sets)
    order = np.argsort(every, kind="stable")
    every, owner = every[order], owner[order]
    start = np.concatenate([[True], every[1:] != every[:-1]])
    column = np.cumsum(start) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column.max(initial=-1)) + 1, 4096):
        low, high = np.searchsorted(column, [first, first + 4096])
        has = np.zeros((len(sets), min(4096, int(column.max()) + 1 - first)), np.float32)
        has[owner[low:high], column[low:high] - first] = 1
        common += has @ has.T
    union = size[:, None] + size[None, :] - common
    return np.nonzero(np.triu(100 * common >= PERCENT * union, 1))


def _verify(units: DataFrame) -> DataFrame:
    """Links within each ``unit`` of rows (``unit``, ``node``, ``text``), as edges from a node to the smallest it reaches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        claim(_words)
        unit, nodes, sets = None, [], []

        def links() -> pa.RecordBatch:
            root = local_components(len(nodes), *verified_links(sets)) if len(nodes) > 1 else np.arange(len(nodes))
            ids = np.array(nodes, np.int64)
            linked = root != np.arange(len(nodes))
            return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], names=["a", "b"])

        for b in batches:
            for u, node, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2), strict=True):
                if u != unit:
                    yield links()
                    unit, nodes, sets = u, [], []
                nodes.append(node)
                sets.append(shingle_set(text.as_py()))
        yield links()

    return units.repartition("unit").sortWithinPartitions("unit", "node").mapInArrow(run, "a long, b long")


def _texts_of(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``node`` and ``text`` of the ``members`` (``node``, ``doc_id``); most other texts are left out before the join, by bits of bounded size."""
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))
    marks = members.select(mark.alias("m")).groupBy(F.bitmap_bucket_number("m").alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("m")).alias("bits"))
    bits = np.zeros((MARKS // 32768 + 2, 4096), np.uint8)
    for at, part in marks.collect():
        bits[at] = np.frombuffer(part, np.uint8)
    sent = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at, bit = b.column(2).to_numpy(), b.column(3).to_numpy()
            marked = sent.value[at, bit >> 3] >> (bit & 7).astype(np.uint8) & 1
            yield b.select([0, 1]).filter(pa.array(marked.astype(bool)))

    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    ids = ids.select("doc_id", "text", F.bitmap_bucket_number(mark).alias("at"), F.bitmap_bit_position(mark).alias("bit"))
    return ids.mapInArrow(run, "doc_id long, text string").join(members, "doc_id").select("node", "text")


def join_documents(docs: DataFrame) -> DataFrame:
    """Groups of documents that links of similarity 0.8 or more hold together.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    what ASCII blanks part; a text with fewer than five is one shingle. Returns one
    row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` reachable by links. NULL, empty and blank texts have no
    shingles and link with nothing, not even each other. ``docs`` is read three
    times and must give the same rows each time.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    index = _index(docs, frequent_shingles(docs)).checkpoint()
    groups = connected_components(_chains(_entries(index))).checkpoint()
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    units = groups.join(sizes, "component").select("node", "component", "blocks", block.alias("block"), other.alias("other"))
    units = units.where("blocks <= 2 or block != other").where("blocks != 2 or other = 0")
    units = units.select("node", F.xxhash64("component", F.when(F.col("blocks") > 2, F.least("block", "other")), F.when(F.col("blocks") > 2, F.greatest("block", "other"))).alias("unit"))

    members = index.where("keys is not null").join(groups.select("node"), "node").groupBy("node").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    linked = connected_components(_verify(_texts_of(docs, members).join(units, "node").select("unit", "node", "text")))

    placed = index.select("doc_id", F.col("n").alias("n_shingles"), "node").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = placed.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("first"))
    return placed.join(first, "component", "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id")).alias("component_id"))
