"""Exact token counts at every prefix of a text, by dynamic programming.

Byte-pair encodings compose: the encoding of a prefix is the encoding of a
shorter prefix followed by one last token, and that last token is the longest
one that may stand behind the shorter prefix's own last token. So one pass over
the characters gives the number of tokens of every prefix. Afterwards "how many
tokens has the first half" and "where must this text be cut to fit a budget" are
lookups; nothing is encoded again.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.llm.caches import claim, keep
from stellate.llm.tokens import CACHED_LENGTH, CACHED_UNITS, PIECES, UNITS, WHITE_SPACE, byte_alphabet, is_byte_level

#: Cut after their first letter, these are no contractions yet: a quote and a letter, hence two tokens.
CUT_CONTRACTIONS = ("'re", "'ve", "'ll")

#: Prefixes of pieces whose last token a worker keeps, so that words with the same beginning share its work.
CACHED_PREFIXES = 1_000_000

_counters: dict[int, PrefixCounter] = keep({})


def _steps(counts: list[int]) -> bytes:
    """Differences of neighbouring counts, the first against 0."""
    return array("h", map(sub, counts, [0, *counts])).tobytes()


class PrefixCounter:
    """Changes of the token count from one character of a text to the next."""

    def __init__(self, tokenizer_json: str):
        import regex

        spec = json.loads(tokenizer_json)
        if not is_byte_level(spec):
            raise ValueError("a byte-level BPE tokenizer without normalisation is needed")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self._rank = {m: i for i, m in enumerate(merges)}
        self._made_of = {"".join(m): (i, *m) for i, m in reversed(list(enumerate(merges)))}
        self._vocab = set(spec["model"]["vocab"])
        self._longest = max(map(len, self._vocab))
        self._table = dict(enumerate(byte_alphabet()))
        self._specials = [t["content"] for t in spec.get("added_tokens", [])]
        self._special = regex.compile("|".join(map(regex.escape, sorted(self._specials, key=len, reverse=True)))) if self._specials else None
        self._pieces = regex.compile(PIECES)
        self._blank = regex.compile(f"[{WHITE_SPACE}]*")
        self._adjoin: dict[tuple[str, str], bool] = {}
        self._last: dict[str, str] = {}
        self._known: dict[str, bytes] = {}
        self._known_pieces: dict[str, bytes] = {}

    def _may_follow(self, last: str, token: str) -> bool:
        """Whether ``token`` may stand behind ``last`` in an encoding; without a ``last``, at its start.

        Takes the merges that made the two tokens back, latest first. The border
        between them holds unless some pair across it would have merged earlier.
        """
        if len(self._adjoin) > 1_000_000:
            self._adjoin.clear()
        ranks, made_of = self._rank, self._made_of
        left, right, latest, holds = last, token, 1 << 60, True
        while left:
            rank = ranks.get((left, right))
            if rank is not None and rank < latest:
                holds = False
                break
            a, b = made_of.get(left), made_of.get(right)
            if a and (not b or a[0] > b[0]):
                latest, left = a[0], a[2]
            elif b:
                latest, right = b[0] + 1, b[1]
            else:
                break
        self._adjoin[last, token] = holds
        return holds

    def _piece(self, piece: str) -> list[int]:
        """Tokens of each prefix of a piece that the split pattern keeps whole; one number per character."""
        raw = piece.encode("utf-8", "surrogatepass")
        plain = len(raw) == len(piece) and piece.isprintable()
        text = piece.replace(" ", self._table[32]) if plain else raw.decode("latin-1").translate(self._table)
        count, last = [0] * (len(text) + 1), [""] * (len(text) + 1)
        vocab, adjoin, longest, known = self._vocab, self._adjoin, self._longest, self._last
        if len(known) > CACHED_PREFIXES:
            known.clear()
        for end in range(1, len(text) + 1):
            token = known.get(text[:end]) if end <= CACHED_LENGTH else None
            if token:
                count[end], last[end] = count[end - len(token)] + 1, token
                continue
            for start in range(max(0, end - longest), end):
                token = text[start:end]
                if token in vocab:
                    follows = adjoin.get((last[start], token))
                    if follows or follows is None and self._may_follow(last[start], token):
                        count[end], last[end] = count[start] + 1, token
                        if end <= CACHED_LENGTH:
                            known[text[:end]] = token
                        break
        if len(raw) == len(piece):
            return count[1:]
        ends = [i for i, b in enumerate(raw[1:], 1) if b & 0xC0 != 0x80]
        return [count[i] for i in [*ends, len(raw)]]

    def _plain(self, unit: str) -> list[int]:
        """Tokens of each prefix of a unit without special tokens.

        Blanks at the end of a text form one piece, but once a character
        follows, the last blank parts from the others; so the counts inside
        the blanks and those behind them come from different splits.
        """
        blanks = self._blank.match(unit).end()
        out = self._piece(unit[:blanks]) if blanks else []
        if blanks == len(unit):
            return out
        before, at = 0, 0
        for piece in self._pieces.findall(unit):
            counts = self._piece(piece)
            if piece in CUT_CONTRACTIONS:
                counts[1] = 2
            out += [before + c for c in counts[max(0, blanks - at) :]]
            before += counts[-1]
            at += len(piece)
        return out

    def _piece_changes(self, piece: str) -> bytes:
        found = self._known_pieces.get(piece)
        if found is None:
            counts = self._piece(piece)
            if piece in CUT_CONTRACTIONS:
                counts[1] = 2
            found = _steps(counts)
            if len(piece) <= CACHED_LENGTH:
                if len(self._known_pieces) > CACHED_UNITS:
                    self._known_pieces.clear()
                self._known_pieces[piece] = found
        return found

    def _unit(self, unit: str) -> bytes:
        special = self._special and self._special.search(unit)
        if not special and self._blank.match(unit).end() < 2:
            return b"".join(map(self._piece_changes, self._pieces.findall(unit)))
        counts: list[int] = []
        before, at = 0, 0
        for m in self._special.finditer(unit) if special else ():
            part = unit[at : m.start()]
            counts += [before + c for c in self._plain(part + m[0][:-1])]
            before += (self._plain(part)[-1] if part else 0) + 1
            counts.append(before)
            at = m.end()
        if at < len(unit):
            counts += [before + c for c in self._plain(unit[at:])]
        return _steps(counts)

    def changes(self, text: str) -> bytes:
        """Per character, the change of the token count (little-endian 16-bit); running sums are the counts."""
        known, out = self._known, []
        for u in UNITS.findall(text):
            v = known.get(u)
            if v is None:
                v = self._unit(u)
                if len(u) <= CACHED_LENGTH:
                    if len(known) > CACHED_UNITS:
                        known.clear()
                    known[u] = v
            out.append(v)
        return b"".join(out)


def prefix_counts(changes: bytes) -> np.ndarray:
    """Tokens of the first 1, 2, ... characters, from a stored ``count_changes`` value."""
    return np.cumsum(np.frombuffer(changes, "<i2"), dtype=np.int64)


def longest_prefix(changes: bytes, budget: int) -> int:
    """Characters of the longest prefix that has at most ``budget`` tokens."""
    fits = np.flatnonzero(prefix_counts(changes) <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


def _counter(tokenizer_json: str) -> PrefixCounter:
    claim(_counters)
    key = hash(tokenizer_json)
    if key not in _counters:
        _counters[key] = PrefixCounter(tokenizer_json)
    return _counters[key]


def count_tokens(docs: DataFrame, tokenizer_json: str, budget: int = 1024, keep_changes: bool = True) -> DataFrame:
    """Token counts of every document at its end and, on request, at every prefix.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``,
    ``budget_chars`` (characters of the longest prefix within ``budget``
    tokens) and ``count_changes``, which ``prefix_counts`` and
    ``longest_prefix`` read; it is NULL without ``keep_changes``. A NULL text
    counts as empty and has 0 tokens; repeated rows are counted each.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(spec.value)
        for b in batches:
            rows = []
            for text in b.column(1).to_pylist():
                text = text or ""
                changes = counter.changes(text)
                counts = prefix_counts(changes)
                total = int(counts[-1]) if len(counts) else 0
                fits = np.flatnonzero(counts <= budget) if total > budget else ()
                cut = (int(fits[-1]) + 1 if len(fits) else 0) if total > budget else len(text)
                rows.append((len(text.encode("utf-8", "surrogatepass")), total, cut, changes if keep_changes else None))
            cols = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [b.column(0), *(pa.array(c, pa.int64()) for c in cols[:3]), pa.array(cols[3], pa.binary())],
                names=["doc_id", "n_bytes", "n_tokens", "budget_chars", "count_changes"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, budget_chars long, count_changes binary")
