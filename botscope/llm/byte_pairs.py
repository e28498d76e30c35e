"""Byte-level BPE by dynamic programming over prefixes.

The encoding of a text's prefix ends in exactly one token, and that token is the
only one that both fits the bytes before the prefix's end and may follow the last
token of the prefix it leaves.  Storing that last token for every prefix encodes a
piece in one pass.  Appending bytes only extends the table, and an edit only
recomputes it from the first changed byte on.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import regex
from pyspark.sql import DataFrame

from botscope.llm.texts import as_texts, bound_batches, id_and_text

# Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_CACHED_PIECES = 400_000
MAX_CACHED_PREFIXES = 800_000
MAX_CACHED_LENGTH = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a rank file: one base64 token and its rank per line."""
    fs, at = pafs.FileSystem.from_uri(path if "://" in path else os.path.abspath(path))
    with fs.open_input_stream(at) as f:
        return {base64.b64decode(t): int(r) for t, r in (line.split() for line in f.read().splitlines() if line)}


class BytePairs:
    """A rank vocabulary prepared for encoding: the last merge behind every token."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("the vocabulary lacks single bytes")
        self.ranks = ranks
        self.tokens = {r: t for t, r in ranks.items()}
        self.longest = max(map(len, ranks))
        self.parts: dict[int, tuple[int, int] | None] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.last: dict[bytes, int] = {}
        for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
            if len(token) == 1:
                self.parts[rank] = None
                continue
            for cut in range(1, len(token)):
                a, b = ranks.get(token[:cut]), ranks.get(token[cut:])
                if a is not None and b is not None and a in self.parts and b in self.parts and self._stay_apart(a, b, rank):
                    self.parts[rank] = (a, b)
                    break
        self.usable = {t: r for t, r in ranks.items() if r in self.parts}  # the rest only stand as whole pieces

    def _stay_apart(self, a: int, b: int, before: int) -> bool:
        """Whether merges ranked under ``before`` leave ``a`` and ``b`` as neighbours.

        Merges are undone from the latest back.  While one is undone, the tokens
        that then touch must not have had an earlier merge with each other; of two
        equally ranked merges the left one came first.
        """
        ranks, tokens = self.ranks, self.tokens
        limit = before
        while True:
            joint = ranks.get(tokens[a] + tokens[b])
            if joint is not None and joint < limit and joint in self.parts:
                return False
            pa_, pb = self.parts[a], self.parts[b]
            if pa_ is None and pb is None:
                return True
            if pb is None or (pa_ is not None and a > b):
                limit, a = a, pa_[1]
            else:
                limit, b = b + 1, pb[0]

    def may_follow(self, a: int, b: int) -> bool:
        """Whether token ``b`` can stand right after token ``a`` in an encoding."""
        known = self.fits.get((a, b))
        if known is None:
            if len(self.fits) > MAX_CACHED_PIECES:
                self.fits.clear()
            known = self.fits[a, b] = self._stay_apart(a, b, 1 << 62)
        return known

    def extend(self, data: bytes, last: list[int]) -> list[int]:
        """Complete ``last``, the last token of each prefix of ``data``, from its current length on."""
        usable = self.usable
        for end in range(len(last) + 1, len(data) + 1):
            for start in range(max(0, end - self.longest), end):
                token = usable.get(data[start:end])
                if token is not None and (start == 0 or self.may_follow(last[start - 1], token)):
                    last.append(token)
                    break
            else:
                raise ValueError("no token ends this prefix")
        return last

    def walk(self, last: list[int]) -> list[int]:
        """The encoding that a completed table of last tokens stands for."""
        out, end = [], len(last)
        while end:
            out.append(last[end - 1])
            end -= len(self.tokens[last[end - 1]])
        return out[::-1]

    def last_token(self, prefix: bytes) -> int:
        """The last token of a short prefix, remembered for every piece that starts with it."""
        token = self.last.get(prefix)
        if token is None:
            fits, usable = self.fits, self.usable
            for start in range(max(0, len(prefix) - self.longest), len(prefix)):
                token = usable.get(prefix[start:])
                if token is None:
                    continue
                if start == 0:
                    break
                before = self.last.get(prefix[:start]) or self.last_token(prefix[:start])
                if fits.get((before, token)) or ((before, token) not in fits and self.may_follow(before, token)):
                    break
            if len(self.last) > MAX_CACHED_PREFIXES:
                self.last.clear()
            self.last[prefix] = token
        return token

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece; a piece that is itself a token stays whole."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        if len(piece) > MAX_CACHED_LENGTH:
            return self.walk(self.extend(piece, []))
        out = []
        while piece:
            out.append(self.last_token(piece))
            piece = piece[: -len(self.tokens[out[-1]])]
        return out[::-1]

    def encode_edited(self, data: bytes, last: list[int], changed_from: int) -> list[int]:
        """Encode ``data`` with the table of an earlier version that agrees up to ``changed_from``; updates the table."""
        del last[changed_from:]
        return self.walk(self.extend(data, last))


class PieceCache(dict):
    """Piece to its ids as little-endian unsigned 32-bit integers, filled on demand."""

    def __init__(self, pairs: BytePairs):
        super().__init__()
        self.pairs = pairs

    def __missing__(self, piece: str) -> bytes:
        ids = array("I", self.pairs.encode_piece(piece.encode())).tobytes()
        if len(piece) <= MAX_CACHED_LENGTH:
            if len(self) >= MAX_CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


def encode_texts(docs: DataFrame, ranks_path: str, decode: bool = False) -> DataFrame:
    """Encode every whole text, and on request decode the ids again.

    Returns (doc_id, n_tokens, ids[, decoded]); ``ids`` holds little-endian unsigned
    32-bit integers and ``decoded`` the bytes that the ids stand for.  A null text is
    encoded as the empty one.  One row per input row; other columns are ignored.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(read_ranks(ranks_path))  # a vocabulary: fixed size
    fields = "doc_id long, n_tokens long, ids binary" + ", decoded binary" * decode

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(shared.value)
        pieces_of, cache = regex.compile(SPLIT_PATTERN).findall, PieceCache(pairs)
        for b in batches:
            ids = [b"".join(map(cache.__getitem__, pieces_of(t))) for t in as_texts(b.column("text"))]
            columns = [b.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
            if decode:
                back = [b"".join(map(pairs.tokens.__getitem__, memoryview(x).cast("I"))) for x in ids]
                columns.append(pa.array(back, pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "decoded"][: len(columns)])

    return id_and_text(docs).mapInArrow(encoded, fields)
