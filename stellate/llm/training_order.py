"""Token sequences stored in training order, as shards that are read front to back.

Shuffling a corpus for training by sorting on random numbers has to be repeated
to be checked or resumed. Here a keyed permutation gives every sequence its slot:
a Feistel network shuffles the numbers below a power of four, and a number that
lands beyond the last sequence is shuffled again until it falls inside. Any slot
can be worked out, forwards or back, from the key alone (``slots``).

A shard holds a fixed number of sequences, each with a fixed number of bytes, so
slot ``s`` starts at byte ``(s % per_shard) * stride`` of shard ``s // per_shard``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.llm.tokens import text_encoder

END_ID = 0
ROUNDS = 6


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    """A round's keyed hash of the right halves."""
    x = (x + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def slots(index: np.ndarray, total: int, key: int, back: bool = False) -> np.ndarray:
    """A permutation of the numbers below ``total``, at each of ``index``; with ``back``, the index of each slot."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = [int(k) for k in np.random.default_rng(key).integers(1, 1 << 62, ROUNDS)]
    out = index.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        x = out[walking]
        left, right = x >> half, x & mask
        for k in reversed(keys) if back else keys:
            if back:
                left, right = right ^ (_mix(left, k) & mask), left
            else:
                left, right = right, left ^ (_mix(right, k) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def _sequences(batches: Iterator[pa.RecordBatch], encoder, length: int) -> Iterator[tuple[np.ndarray, list[int]]]:
    """The partition's documents end to end, in runs of ``length`` ids with the documents they come from."""
    parts, owners, have = [], [], 0
    for b in batches:
        for doc_id, text in zip(b.column(0).to_pylist(), b.column(1), strict=True):
            ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(END_ID))
            while len(ids):
                take = ids[: length - have]
                parts.append(take)
                owners.append(doc_id)
                have += len(take)
                ids = ids[len(take) :]
                if have == length:
                    yield np.concatenate(parts), owners
                    parts, owners, have = [], [], 0
    if have:
        yield np.concatenate(parts), owners


def write_training_order(docs: DataFrame, tokenizer_json: str, folder: str, key: int = 1, length: int = 1024, per_shard: int = 4096) -> DataFrame:
    """Writes all documents' tokens to shards in training order and says where each sequence is.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. It is read
    twice, so its plan must give each partition the same rows in the same order
    again, as a scan of files does; a difference is found and raised. Each
    document is followed by the end id (0), also an empty or NULL one. Only a
    partition's last sequence may be shorter than ``length``; the end id fills
    it up. Ids take 2 bytes where the vocabulary allows, else 4, little-endian.

    ``folder`` is a URI or an absolute path that executors share. A new folder is
    made in it for each call. A shard is written under a name of its own and
    renamed when it is whole, so a task that runs again does no harm. All shards
    are written when this returns.

    Returns the index, which is stored beside the shards, with one row per
    sequence: ``slot``, ``shard`` (the file's path), ``byte_offset``, ``n_tokens``,
    ``id_bytes`` (2 or 4), ``ids_crc32`` (of the stored bytes) and ``doc_ids``, in
    order. ``read_sequences`` reads any range of slots by it.
    """
    spark = docs.sparkSession
    spec = spark.sparkContext.broadcast(tokenizer_json)
    parsed = json.loads(tokenizer_json)
    top = max([*parsed["model"]["vocab"].values(), *(t["id"] for t in parsed.get("added_tokens", []))])
    kind = "<u2" if top < 1 << 16 else "<u4"
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens = text_encoder(spec.value), 0
        for b in batches:
            tokens += sum(len(encoder.encode(t.as_py() or "")) + 1 for t in b.column(1))
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([-(-tokens // length)])], names=["part", "n"])

    sizes = dict(sorted((r["part"], r["n"]) for r in rows.mapInArrow(count, "part long, n long").collect()))
    total = sum(sizes.values())
    first = dict(zip(sizes, np.cumsum([0, *sizes.values()])[:-1].tolist(), strict=True))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encoder = TaskContext.get().partitionId(), text_encoder(spec.value)
        made, held = 0, []

        def ready() -> pa.RecordBatch:
            at = slots(np.arange(first[part] + made - len(held), first[part] + made), total, key)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(at),
                    pa.array(at // per_shard),
                    pa.array([len(ids) for ids, _ in held], pa.int64()),
                    pa.array([np.pad(ids, (0, length - len(ids)), constant_values=END_ID).astype(kind).tobytes() for ids, _ in held], pa.binary()),
                    pa.array([owners for _, owners in held], pa.list_(pa.int64())),
                ],
                names=["slot", "shard_no", "n_tokens", "ids", "doc_ids"],
            )

        for sequence in _sequences(batches, encoder, length):
            held.append(sequence)
            made += 1
            if len(held) == 512:
                yield ready()
                held = []
        if made != sizes.get(part, 0):
            raise ValueError("the documents came in other partitions when read again; store them first")
        if held:
            yield ready()

    target = f"{folder.rstrip('/')}/training-order-{uuid.uuid4().hex}"
    stride = length * int(kind[-1])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, path = fs.FileSystem.from_uri(target)
        out, shard, unfinished = None, None, ""

        def close() -> None:
            out.close()
            store.move(unfinished, f"{path}/{shard:08d}.bin")

        for b in batches:
            ids = b.column(3)
            for i, no in enumerate(b.column(1).to_pylist()):
                if no != shard:
                    if out is not None:
                        close()
                    shard, unfinished = no, f"{path}/_{no:08d}-{uuid.uuid4().hex}"
                    store.create_dir(path, recursive=True)
                    out = store.open_output_stream(unfinished)
                out.write(ids[i].as_buffer())
            yield b
        if out is not None:
            close()

    shards = max(1, -(-total // per_shard))
    placed = rows.mapInArrow(place, "slot long, shard_no long, n_tokens long, ids binary, doc_ids array<long>")
    stored = placed.repartitionById(shards, F.col("shard_no").cast("int")).sortWithinPartitions("slot").mapInArrow(write, placed.schema)
    index = stored.select(
        "slot",
        F.format_string(f"{target.replace('%', '%%')}/%08d.bin", "shard_no").alias("shard"),
        (F.col("slot") % per_shard * stride).alias("byte_offset"),
        "n_tokens",
        F.lit(int(kind[-1])).alias("id_bytes"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_ids",
    )
    index.write.parquet(f"{target}/index")
    return spark.read.schema(index.schema).parquet(f"{target}/index")


def read_sequences(index: DataFrame, start: int = 0, stop: int | None = None) -> DataFrame:
    """The stored ``ids`` of the slots from ``start`` up to before ``stop``, without the filling at the end.

    ``index`` is what ``write_training_order`` returned. A training run that stopped
    goes on from its next slot. Each shard is read front to back by one task, from
    the first slot asked for.
    """
    wanted = index.where(F.col("slot") >= start)
    if stop is not None:
        wanted = wanted.where(F.col("slot") < stop)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        shard, file = None, None
        for b in batches:
            found = []
            for path, offset, n, width in zip(*(b.column(i).to_pylist() for i in range(1, 5)), strict=True):
                if path != shard:
                    if file is not None:
                        file.close()
                    store, inside = fs.FileSystem.from_uri(path)
                    shard, file = path, store.open_input_file(inside)
                file.seek(offset)
                found.append(np.frombuffer(file.read(n * width), f"<u{width}").astype(np.int64))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found, pa.list_(pa.int64()))], names=["slot", "ids"])
        if file is not None:
            file.close()

    places = wanted.select("slot", "shard", "byte_offset", "n_tokens", "id_bytes")
    return places.repartition("shard").sortWithinPartitions("slot").mapInArrow(read, "slot long, ids array<long>")
