"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated at random by three rounds of sign flips and fast Hadamard
transforms; the axis it then lies closest to, with its sign, is its bucket.
Similar vectors mostly share a bucket in one of several rotations. A vector is
also put in the buckets of its next closest axes, which finds the pairs that a
boundary parts. Every pair that meets in a bucket is checked by its cosine in
double precision.

Equal vectors are one node. Crowded buckets are split into blocks whose pairs go
to different tasks. Tasks hand on numbers of links and spanning forests, not pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.llm.components import connected_components, local_components
from stellate.session import ensure_checkpoint_dir

COSINE = 0.9
TABLES = 10
PROBES = 3
BLOCK = 1000
#: Vectors a bucket should hold; with more, the axes of several rotations together name a bucket.
BUCKET = 200


def rotate(x: np.ndarray, seed: int) -> np.ndarray:
    """Rows of ``x`` after three rounds of random signs and a Hadamard transform; the width is a power of two."""
    signs = np.random.default_rng(seed).integers(0, 2, (3, x.shape[1])) * 2.0 - 1
    for flip in signs:
        x = x * flip
        step = 1
        while step < x.shape[1]:
            x = x.reshape(len(x), -1, 2, step)
            x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), -1)
            step *= 2
    return x


def buckets(x: np.ndarray, joined: int, tables: int, probes: int) -> np.ndarray:
    """For each row, ``probes`` buckets in each table. With ``joined`` rotations to a table, one axis varies at a time."""
    width = 1 << max(1, math.ceil(math.log2(max(x.shape[1], 2))))
    wide = np.zeros((len(x), width))
    wide[:, : x.shape[1]] = x
    out = np.zeros((len(x), tables, probes), np.int64)
    for t in range(tables):
        near, gap = [], []
        for j in range(joined):
            y = rotate(wide, 1000 * t + j + 1)
            size = np.abs(y)
            top = np.argpartition(-size, min(probes, width - 1), axis=1)[:, :probes]
            top = np.take_along_axis(top, np.argsort(-np.take_along_axis(size, top, 1), axis=1, kind="stable"), 1)
            value = np.take_along_axis(y, top, 1)
            near.append(2 * top + (value < 0))
            gap.append(np.abs(value[:, :1]) - np.abs(value))
        base = sum(n[:, 0].astype(np.int64) * (2 * width) ** j for j, n in enumerate(near))
        moves = np.concatenate([(n[:, 1:] - n[:, :1]).astype(np.int64) * (2 * width) ** j for j, n in enumerate(near)], axis=1)
        cost = np.argsort(np.concatenate([g[:, 1:] for g in gap], axis=1), axis=1, kind="stable")[:, : probes - 1]
        found = np.concatenate([base[:, None], base[:, None] + np.take_along_axis(moves, cost, 1)], axis=1)
        out[:, t, : found.shape[1]] = found * tables + t
        out[:, t, found.shape[1] :] = found[:, :1] * tables + t
    return out.reshape(len(x), -1)


def links_in_block(unit: np.ndarray, keys: np.ndarray, key: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of unit vectors with enough cosine whose first common bucket is ``key``, so that each pair counts once."""
    a, b = np.nonzero(np.triu(unit @ unit.T >= COSINE, 1))
    first = np.zeros(len(a), bool)
    for i in range(0, len(a), 50_000):
        x, y = keys[a[i : i + 50_000]], keys[b[i : i + 50_000]]
        common = np.where((x[:, :, None] == y[:, None, :]).any(2), x, np.iinfo(np.int64).max)
        first[i : i + 50_000] = common.min(1) == key
    return a[first], b[first]


def join_vectors(vectors: DataFrame, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """Links of cosine 0.9 or more between embeddings, and the groups they form.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest ``vec_id`` reachable by links) and
    ``kept`` (whether that is the row's own). Vectors that are NULL, empty or zero,
    or hold NULL or non-finite numbers, link with nothing, nor do vectors of
    different lengths. Equal vectors, repeated rows too, are linked.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    usable = F.coalesce(F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & F.exists("v", lambda c: c != 0), F.lit(False))
    rows = rows.select("vec_id", F.when(usable, F.col("v")).alias("v")).withColumn("hash", F.xxhash64("v"))
    nodes = rows.where("v is not null").groupBy("hash", "v").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")).checkpoint()
    total = nodes.count()
    sizes = [r[0] for r in nodes.select(F.size("v")).distinct().limit(2).collect()]
    axes = 2 << max(1, math.ceil(math.log2(max([*sizes, 2]))))
    joined = max(1, math.ceil(math.log(max(total * probes / BUCKET, 2)) / math.log(axes)))
    tables = tables * max(1, joined - 1)  # a third rotation parts more similar vectors

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            each = b.column(2).to_pylist()
            for size in {len(v) for v in each}:
                at = [i for i, v in enumerate(each) if len(v) == size]
                x = np.array([each[i] for i in at])
                x /= np.abs(x).max(1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                keys = buckets(x, joined, tables, probes) * 4096 + size % 4096
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(pa.array(at)), b.column(1).take(pa.array(at)), pa.array(list(x)), pa.array([np.unique(k) for k in keys], pa.list_(pa.int64()))],
                    names=["node", "copies", "v", "keys"],
                )

    spread = nodes.select("node", "copies", "v").mapInArrow(hashed, "node long, copies long, v array<double>, keys array<long>").checkpoint()
    each = spread.select("node", F.explode("keys").alias("key"))
    crowds = each.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    units = each.join(crowds, "key").select("node", "key", "blocks", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    units = units.select("node", "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block")
    units = units.join(spread, "node").select("key", "low", "high", "block", "node", "copies", "v", "keys")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, []

        def links() -> pa.RecordBatch:
            nodes, many = np.array([r[1] for r in held], np.int64), np.array([r[2] for r in held], np.int64)
            a = b = np.zeros(0, np.int64)
            if len(held) > 1:
                block = np.array([r[0] for r in held])
                size = min(len(r[4]) for r in held), max(len(r[4]) for r in held)
                keys = np.full((len(held), size[1]), np.iinfo(np.int64).min)
                for i, r in enumerate(held):
                    keys[i, : len(r[4])] = r[4]
                    keys[i, len(r[4]) :] = -1 - nodes[i]
                a, b = links_in_block(np.array([r[3] for r in held]), keys, at[0])
                if at[1] != at[2]:  # pairs within a block belong to the block's own unit
                    apart = block[a] != block[b]
                    a, b = a[apart], b[apart]
            n = np.bincount(a, many[b], len(held)) + np.bincount(b, many[a], len(held))
            root = local_components(len(held), a, b)
            on = n > 0
            return pa.RecordBatch.from_arrays([pa.array(nodes[on]), pa.array(nodes[root[on]]), pa.array(n[on].astype(np.int64))], names=["a", "b", "n"])

        for batch in batches:
            cols = [batch.column(i).to_pylist() for i in range(8)]
            for key, low, high, *row in zip(*cols, strict=True):
                if (key, low, high) != at:
                    if held:
                        yield links()
                    at, held = (key, low, high), []
                held.append(row)
        if held:
            yield links()

    found = units.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "node").mapInArrow(compare, "a long, b long, n long").checkpoint()
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.select("a", "b"))
    nodes = nodes.join(counts, "node", "left").join(groups, "node", "left")
    nodes = nodes.select("hash", "v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    placed = rows.join(nodes, ["hash", "v"], "left")
    own = F.coalesce("component_id", "vec_id")
    return placed.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), own.alias("component_id"), (own == F.col("vec_id")).alias("kept"))
