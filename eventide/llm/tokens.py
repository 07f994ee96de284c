"""Exact token counts of whole texts under a byte-level BPE vocabulary.

A vocabulary file of the ``tokenizers`` library defines the tokens. Long texts
are encoded in overlapping chunks that are joined at boundaries proven to be
the same in the whole text, so memory stays bounded and counts exact.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField

from eventide.llm.text import map_texts

#: How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs this long without a change between white space and other characters go
#: to the encoder whose time stays near linear in the length of a word.
LONG_RUN = re.compile(r"\S{2000}|\s{2000}")
#: Where a word always starts, whatever stands before or after: at a space
#: between two solid characters, and where letters, numbers and signs meet. Only
#: an apostrophe may belong to the letters that follow it.
WORD_START = regex.compile(
    r"(?<=\S) (?=\S)|(?<=\p{L})(?=[^\s\p{L}])|(?<=\p{N})(?=[^\s\p{N}])|(?<=[^\s\p{L}\p{N}])(?=\p{N})|(?<=[^\s\p{L}\p{N}'])(?=\p{L})"
)


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenCounter:
    """Counts tokens as the ``tokenizers`` library would for the given vocabulary JSON."""

    def __init__(self, vocabulary: str, chunk_chars: int = 65_536, overlap_chars: int = 256):
        import tiktoken
        from tokenizers import Tokenizer

        spec = json.loads(vocabulary)
        before = spec.get("pre_tokenizer") or {}
        if spec["model"]["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError("only byte-level BPE vocabularies without normalisation or an added first space are supported")
        added = spec.get("added_tokens", [])
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("added tokens that take in white space or depend on word ends are not supported")
        letters = _byte_letters()
        names = {t["content"] for t in added}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in names}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.steady = Tokenizer.from_str(vocabulary)
        self.special = re.compile("|".join(re.escape(t) for t in sorted(names, key=len, reverse=True)) or r"(?!)")
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(t) for t in ranks]
        self.chunk, self.overlap = chunk_chars, overlap_chars

    def encode(self, text: str) -> list[int]:
        """Tokens of a text without added tokens in it."""
        if len(text) >= 2000 and LONG_RUN.search(text):
            return self.steady.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def count(self, text: str) -> int:
        """Tokens of a whole text; the string of an added token in it is one token."""
        parts = self.special.split(text)
        return len(parts) - 1 + sum(self._count_long(p) if len(p) > self.chunk + self.overlap else len(self.encode(p)) for p in parts)

    def _count_long(self, text: str) -> int:
        """Encode overlapping chunks and join each to the next at a common boundary.

        Tokens near a cut may differ from those of the whole text. The join is a
        word start that no context can move and at which both chunks have a
        token boundary: from there on the next chunk's tokens are the text's
        own. Where the overlap has no such place it is doubled; at the end of
        the text the open chunk is the last.
        """
        total, start = 0, 0
        while True:
            overlap = self.overlap
            while True:
                cut = start + self.chunk
                end = min(len(text), cut + overlap)
                ids = self.encode(text[start:end])
                if end == len(text):
                    return total + len(ids)
                join = self._common_boundary(text, start, ids, cut, end)
                if join:
                    break
                overlap *= 2
            start, tokens = join
            total += tokens

    def _common_boundary(self, text: str, start: int, ids: list[int], cut: int, end: int) -> tuple[int, int] | None:
        """A place in ``text[cut:end]`` to join at, and the tokens of ``ids`` before it."""
        left = np.cumsum(self.lengths[ids])
        right = np.cumsum(self.lengths[self.encode(text[cut:end])])
        head = len(text[start:cut].encode())
        for place in WORD_START.finditer(text, cut, end):
            at = len(text[cut : place.start()].encode())
            i, j = np.searchsorted(left, head + at), np.searchsorted(right, at)
            if at and left[i] == head + at and right[j] == at:
                return place.start(), int(i) + 1
        return None


def count_tokens(documents: DataFrame, vocabulary: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text; a null text counts as empty.

    ``vocabulary`` is the content of a tokenizer's JSON file; it travels to the
    tasks with the job, so workers need no copy of the file. ``keep`` names the
    columns to keep, all by default.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def make_kernel():
        counter = TokenCounter(shared.value)

        def kernel(data, offsets):
            raw = data.tobytes()
            tokens = [counter.count(raw[a:b].decode("utf-8", "replace")) for a, b in zip(offsets[:-1], offsets[1:])]
            return np.diff(offsets), pa.array(tokens, pa.int64())

        return kernel

    fields = [StructField("n_bytes", LongType()), StructField("n_tokens", LongType())]
    return map_texts(documents, text, documents.columns if keep is None else keep, fields, make_kernel)
