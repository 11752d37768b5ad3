"""Secrets in texts, told from examples by how widely they are copied.

Every text is searched for assigned values, access key ids and long hexadecimal
strings, and for other long random-looking strings. What a whole corpus knows
and no single text does is how many repositories and owners have the same
string: a documentation example is copied widely, a live credential stays with
its owner. Strings are compared by hash, so no secret leaves its text.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.session import ensure_checkpoint_dir

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
RUN = re.compile(r"[A-Za-z0-9]{4,}")
TURN = re.compile(r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])")
KEYWORDS = ("passw", "secret", "token", "api")
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "live")


def base_spans(text: str) -> list[tuple[int, int, int, str]]:
    """Assigned values, access key ids and hexadecimal strings: start, kind's number, end and the secret part."""
    found = []
    lower = text.lower()
    if any(k in lower for k in KEYWORDS) or not text.isascii():
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def looks_random(value: str) -> bool:
    """Whether a string has digits and letters, and 3 bits of entropy a character."""
    if value.isalpha() or value.isdigit():
        return False
    n = len(value)
    return sum(c * math.log2(n / c) for c in Counter(value).values()) >= 3 * n


def joins_words(value: str) -> bool:
    """Whether a string is words and numbers joined by signs, as in compounds, paths and web addresses.

    A key mixes digits and letters in an unbroken run. A word may have one number
    at its end, so for shorter runs only further turns between digits, small and
    capital letters count.
    """
    runs = RUN.findall(value)
    mixed = [r for r in runs if not r.isalpha() and not r.isdigit()]
    if not mixed:
        return True
    return max(map(len, mixed)) < 20 and sum(max(0, len(TURN.findall(r)) - 1) for r in runs) < 2


def candidates(text: str, base: list[tuple[int, int, int, str]]) -> list[tuple[int, int, str]]:
    """Strings that may be live credentials: start, end and hash. A string in a base span counts once.

    An assigned value is named as a secret and may consist of words; other strings may not.
    """
    spans = {(end - len(value), end): value for _, _, end, value in base}
    if not text.isalpha():
        inside = sorted(spans)
        for m in RANDOM.finditer(text):
            if not any(s < m.end() and m.start() < e for s, e in inside) and not joins_words(m[0]):
                spans[m.span()] = m[0]
    return [(s, e, hashlib.sha256(v.encode()).hexdigest()[:32]) for (s, e), v in sorted(spans.items()) if looks_random(v)]


def scan_credentials(docs: DataFrame, owner: str = "source", repository: str | None = None, example_owners: int = 3) -> DataFrame:
    """Secrets of every whole text, with those that look live.

    ``docs`` needs ``doc_id``, ``text`` and the column ``owner``. ``repository``
    names a column that says where a text is kept; without one, equal texts count
    as one repository, so mirrors don't make a secret look like an example.

    Returns one row per input row: ``doc_id``, ``repository`` (without a column for it, the
    MD5 of the text, which tells rows with the same id apart), ``n_assign``, ``n_access``,
    ``n_hex``, ``base_spans`` and ``live_spans``: arrays of structs ``start``,
    ``kind`` (place in ``KINDS``) and ``end``, in code points. A live span is a
    random-looking string that fewer than ``example_owners`` owners have, or that
    lies in fewer than as many repositories. A NULL text counts as empty, a NULL
    owner as one owner.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        (F.coalesce(F.col(repository).cast("string"), F.lit("")) if repository else F.md5(F.coalesce(F.col("text"), F.lit("")))).alias("repository"),
    )
    span = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int64()), ("end", pa.int64())]))
    candidate = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("hash", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bases, others = [], []
            for t in b.column(1):
                text = t.as_py()
                found = base_spans(text)
                bases.append([{"start": s, "kind": k, "end": e} for s, k, e, _ in found])
                others.append([{"start": s, "end": e, "hash": h} for s, e, h in candidates(text, found)])
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(2), b.column(3), pa.array(bases, span), pa.array(others, candidate)],
                names=["doc_id", "owner", "repository", "base_spans", "candidates"],
            )

    spans = "array<struct<start: long, kind: long, end: long>>"
    scanned = rows.mapInArrow(
        run, f"doc_id long, owner string, repository string, base_spans {spans}, candidates array<struct<start: long, end: long, hash: string>>"
    ).checkpoint()

    each = scanned.select("doc_id", "owner", "repository", F.explode("candidates").alias("c")).select("doc_id", "owner", "repository", "c.*")
    owners = each.select("hash", "owner").distinct().groupBy("hash").agg(F.count(F.lit(1)).alias("owners"))
    places = each.select("hash", "repository").distinct().groupBy("hash").agg(F.count(F.lit(1)).alias("places"))
    examples = owners.join(places, "hash").where((F.col("owners") >= example_owners) & (F.col("places") >= example_owners)).select("hash")
    live = each.join(examples, "hash", "left_anti")
    live = live.select("doc_id", "repository", F.struct("start", F.lit(3).cast("long").alias("kind"), "end").alias("span")).distinct()
    live = live.groupBy("doc_id", "repository").agg(F.array_sort(F.collect_list("span")).alias("live_spans"))
    def count(kind: int) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")

    return scanned.join(live, ["doc_id", "repository"], "left").select(
        "doc_id",
        "repository",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        "base_spans",
        F.coalesce("live_spans", F.array().cast(spans)).alias("live_spans"),
    )


def spans_text(spans: str | Column) -> Column:
    """A column of spans as text: ``kind:start:end`` by start and then kind, with commas between."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.element_at(names, s["kind"].cast("int") + 1), s["start"], s["end"])), ",")


def redact(text: str, spans: str | Column, mark: str = "[SECRET]") -> Column:
    """The text with each run of overlapping ``spans`` replaced by ``mark``."""
    source = F.coalesce(F.col(text), F.lit(""))
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def step(state: Column, span: Column) -> Column:
        kept = F.when(span["start"] >= state["at"], F.concat(state["done"], F.substr(source, state["at"] + 1, span["start"] - state["at"]), F.lit(mark)))
        return F.struct(kept.otherwise(state["done"]).alias("done"), F.greatest(state["at"], span["end"]).alias("at"))

    rest = F.aggregate(F.array_sort(spans), start, step, lambda s: F.concat(s["done"], F.substr(source, s["at"] + 1)))
    return F.when(F.size(spans) > 0, rest).otherwise(F.col(text))
