"""Packing documents into training sequences of several lengths with no padding.

Documents are routed to tiers of window sizes (1024, 512 and 256 tokens by
default), each to the smallest window that holds it. Long windows are packed
first: the longest waiting piece opens a window and the best-fitting shorter
pieces, from any tier, fill its gap; only where nothing fits is a piece cut.
What remains in the shorter tiers fills windows of their own size. Sequences of
a tier then form step groups that all hold the same number of tokens.

Packing is local to a partition: no shuffle, and a task keeps a bounded pool.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.llm.tokens import text_encoder

END_ID = 0
POOL_TOKENS = 2_000_000
_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("window", pa.int64()),
        ("step_id", pa.int64()),
    ]
)


class Packer:
    """Packs pieces ``(length, order, doc_id, start, ids, doc_tokens)``; ``rows`` holds what is ready."""

    def __init__(self, first_id: int, windows: tuple[int, ...], step_tokens: int):
        self.windows = sorted(windows, reverse=True)
        self.step_tokens = step_tokens
        self.rows: list[tuple] = []
        self._pool: list[tuple] = []
        self._pool_tokens = 0
        self._order = 0
        self._next_sequence = self._next_step = first_id
        self._open_steps: dict[int, tuple[int, int]] = {}

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        """Takes a document in; its whole long windows are sequences at once."""
        top, n = self.windows[0], len(ids)
        raw = ids.tobytes()
        for start in range(0, n - n % top, top):
            self._write(top, [(top, 0, doc_id, start, raw[4 * start : 4 * (start + top)], n)])
        if n % top:
            self._wait(n % top, doc_id, n - n % top, raw[4 * (n - n % top) :], n)
        if self._pool_tokens > POOL_TOKENS:
            self._pack(self._pool_tokens // 4)

    def finish(self) -> None:
        """Packs all that waits; the last few tokens fill windows of ever smaller powers of two."""
        self._pack(0)
        while self._pool:
            self._write(w := 1 << (self._pool_tokens.bit_length() - 1), self._fill(w))

    def _wait(self, length: int, doc_id: int, start: int, ids: bytes, doc_tokens: int) -> None:
        self._order += 1
        insort(self._pool, (length, self._order, doc_id, start, ids, doc_tokens))
        self._pool_tokens += length

    def _pack(self, leave: int) -> None:
        for window in self.windows:
            shorter = window // 2 if window != self.windows[-1] else 0
            while self._pool_tokens >= max(window, leave) and self._pool and self._pool[-1][0] > shorter:
                self._write(window, self._fill(window))

    def _fill(self, window: int) -> list[tuple]:
        """Pieces of exactly ``window`` tokens in all: the best fit each time, or else a cut."""
        out, gap = [], window
        while gap:
            at = bisect_left(self._pool, (gap + 1,)) - 1
            piece = self._pool.pop(max(at, 0))
            length, _, doc_id, start, ids, doc_tokens = piece
            self._pool_tokens -= length
            if length > gap:
                self._wait(length - gap, doc_id, start + gap, ids[4 * gap :], doc_tokens)
                piece = (gap, 0, doc_id, start, ids[: 4 * gap], doc_tokens)
            out.append(piece)
            gap -= piece[0]
        return out

    def _write(self, window: int, pieces: list[tuple]) -> None:
        step, room = self._open_steps.get(window, (0, 0))
        if room < window:
            step, room = self._next_step, max(self.step_tokens, window)
            self._next_step += 1
        self._open_steps[window] = (step, room - window)
        offset = 0
        for length, _, doc_id, start, ids, doc_tokens in pieces:
            self.rows.append((doc_id, start, length, ids, doc_tokens, self._next_sequence, offset, window, step))
            offset += length
        self._next_sequence += 1


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    windows: tuple[int, ...] = (1024, 512, 256),
    step_tokens: int = 8192,
) -> DataFrame:
    """Token pieces of every document with their place in a packed sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A
    document is its token ids and one end id (0), so a NULL or empty text still
    has one token, and repeated rows are packed each. Every id lies in exactly
    one piece: ``start`` and ``length`` say which, ``ids`` holds them as
    little-endian unsigned 32-bit integers, ``sequence_id``, ``offset`` and
    ``window`` say where they went. ``windows`` must be powers of two. All
    sequences are full; those of a partition's last tokens may be shorter
    powers of two. ``step_id`` groups sequences of one length into optimizer
    steps of ``step_tokens`` tokens. Ids grow within a partition and are unique
    over all, but have gaps between partitions.
    """
    if any(w < 1 or w & (w - 1) for w in windows):
        raise ValueError("windows must be powers of two")
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(spec.value)
        packer = Packer(TaskContext.get().partitionId() << 36, windows, step_tokens)

        def ready() -> Iterator[pa.RecordBatch]:
            for at in range(0, len(packer.rows), 4096):
                cols = zip(*packer.rows[at : at + 4096], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(cols, _SCHEMA, strict=True)], schema=_SCHEMA)
            packer.rows.clear()

        for b in batches:
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                packer.add(doc_id, np.append(encoder.encode(text.as_py() or ""), np.uint32(END_ID)))
                if len(packer.rows) >= 4096:
                    yield from ready()
        packer.finish()
        yield from ready()

    kinds = {pa.int64(): "long", pa.binary(): "binary"}
    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(run, ", ".join(f"`{f.name}` {kinds[f.type]}" for f in _SCHEMA))
