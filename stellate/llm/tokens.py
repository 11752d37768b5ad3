"""Tokenizer files: reading them, sending them to tasks and encoding whole texts.

A byte-level BPE tokenizer never lets a token cross from a non-space character
to white space. So a text can be taken unit by unit, a unit being a run of white
space with the non-space characters after it, and what is known of a unit holds
wherever it stands.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np

from stellate.llm.caches import claim, keep

#: Characters with the Unicode property White_Space, which the tokenizer's split pattern calls \s.
WHITE_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
UNITS = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")

#: Units a worker keeps, and the longest unit it keeps; both only bound memory.
CACHED_UNITS = 300_000
CACHED_LENGTH = 64

#: How a byte-level tokenizer cuts a text before merging: contractions, then runs of letters, digits, other signs and blanks.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_encoders: dict[int, TextEncoder] = keep({})


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON text, read where the job is defined and sent to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def is_byte_level(spec: dict) -> bool:
    """Whether units can be encoded one by one with the ids of the whole text."""
    pre = spec.get("pre_tokenizer") or {}
    return (
        spec["model"]["type"] == "BPE"
        and pre.get("type") == "ByteLevel"
        and pre.get("use_regex", True)
        and not pre.get("add_prefix_space", True)
        and spec.get("normalizer") is None
    )


class TextEncoder:
    """Token ids of texts, as the ``tokenizers`` library gives them for a file.

    Where the order of the ids is the order of the merges, as in all byte-level
    vocabularies that were trained once and never edited, ``tiktoken`` gives
    the same ids from the same vocabulary about five times as fast.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self._fast = self._ranked(spec)
        if self._fast is None:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            from tokenizers import Tokenizer

            self._slow = Tokenizer.from_str(tokenizer_json)
            self._slow.no_truncation()
            self._slow.no_padding()

    @staticmethod
    def _ranked(spec: dict):
        if not is_byte_level(spec):
            return None
        import tiktoken

        vocab = spec["model"]["vocab"]
        merges = [m.replace(" ", "", 1) if isinstance(m, str) else "".join(m) for m in spec["model"]["merges"]]
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        if [vocab[m] for m in merges] != list(range(256, 256 + len(merges))):
            return None
        as_byte = {c: b for b, c in enumerate(byte_alphabet())}
        ranks = {bytes(map(as_byte.__getitem__, t)): i for t, i in vocab.items() if t not in special}
        return tiktoken.Encoding("vocabulary", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        if self._fast is not None:
            return self._fast.encode_to_numpy(text, allowed_special="all")
        return np.array(self._slow.encode(text, add_special_tokens=False).ids, "<u4")


def text_encoder(tokenizer_json: str) -> TextEncoder:
    """This worker's encoder for a tokenizer, built on first use."""
    claim(_encoders)
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders[key] = TextEncoder(tokenizer_json)
    return _encoders[key]
