"""Byte-level BPE encoding and decoding in time linear in the text.

The vocabulary's byte strings are mapped to Latin-1 characters and put into an
Aho-Corasick automaton.  A piece of text is covered from left to right with the
longest token that starts at each position.  Two adjacent tokens may stand
together only if no merge across their border would come before the merges
that made them; where they may not, the encoder backtracks to the next shorter token.  A cover
whose neighbours are all compatible is exactly the one that merging by rank
gives.  Compatibility is remembered by pair, and dead positions are remembered
too, so that no position is tried twice.

NULL texts count as empty and have no ids.  Lone surrogates become U+FFFD.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator, Mapping
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How a text is cut before merging: contractions, letters, digits, other signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BEFORE_WORD = re.compile(r"(?= \S)")
_REMEMBERED_WORDS, _REMEMBERED_PARTS = 300_000, 60_000  # entries; one takes about 200 bytes
_REMEMBERED_LENGTH = 64
_NEVER = 1 << 40


class BytePairCodec:
    """Encodes texts to packed little-endian 32-bit ids and back; built from ``rank file`` bytes."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = read_ranks(rank_file)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._split = regex.compile(pattern).findall
        self._sizes = {rank: len(token) for rank, token in self.tokens.items()}
        self._edges: tuple[dict, dict] = ({}, {})
        self._compatible = _Remembered(self._judge_pair)
        self._automaton = ahocorasick.Automaton()
        self._shorter: dict[int, int | None] = {}
        self._made_of: dict[bytes, tuple[bytes, bytes]] = {}
        for token, rank in self.ranks.items():
            halves = self._halves(token) if len(token) > 1 else (token, b"")
            if halves:  # other tokens never come out of merging
                self._made_of[token] = halves
                self._automaton.add_word(token.decode("latin-1"), rank)
        self._automaton.make_automaton()
        self._pieces = _Remembered(self._pack_piece)
        self._words = _Remembered(self._encode_pieces)

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two parts whose merge makes a token; None if merging never gets there."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranked = [(self.ranks.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, i = min(ranked)
            if rank == _NEVER:
                return None
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def _edge(self, rank: int, side: int) -> list[tuple[bytes, int]]:
        """The parts a token has had at its left (0) or right (1) end, each with the rank that ended it."""
        known = self._edges[side].get(rank)
        if known is None:
            known, ended, part = [], _NEVER, self.tokens[rank]
            while len(part) > 1:
                known.append((part, ended))
                ended, part = self.ranks[part], self._made_of[part][side]
            known.append((part, ended))
            self._edges[side][rank] = known
        return known

    def _judge_pair(self, pair: tuple[int, int]) -> bool:
        """False if some merge across the border comes before the merges on both sides of it.

        Of two merges of the same rank the left one comes first.
        """
        ranks, right_edge = self.ranks, self._edge(pair[1], 0)
        for a, a_ended in self._edge(pair[0], 1):
            for b, b_ended in right_edge:
                across = ranks.get(a + b)
                if across is not None and across < a_ended and across <= b_ended:
                    return False
        return True

    def _next_shorter(self, rank: int) -> int | None:
        """The longest usable token that is a proper prefix of this one."""
        if rank not in self._shorter:
            text = self.tokens[rank].decode("latin-1")
            prefixes = (text[:n] for n in range(len(text) - 1, 0, -1))
            self._shorter[rank] = next((self._automaton.get(p) for p in prefixes if p in self._automaton), None)
        return self._shorter[rank]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece by backtracking over longest matches."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        text, sizes, may_join = piece.decode("latin-1"), self._sizes, self._compatible
        greedy = [token for _, token in self._automaton.iter_long(text)]
        if all(map(may_join.__getitem__, zip(greedy, greedy[1:]))):
            return greedy
        length, position = len(piece), 0
        longest = [0] * (length + 1)
        for end, token in self._automaton.iter(text):
            longest[end + 1 - sizes[token]] = token  # a later match at a start is longer
        dead = bytearray(length + 1)
        path: list[int] = []
        token: int | None = longest[0]
        while position < length:
            while token is not None:
                after = position + sizes[token]
                if not dead[after] and (not path or may_join[path[-1], token]):
                    break
                token = self._next_shorter(token)
            if token is None:  # nothing fits here: no cover goes through this position
                dead[position] = 1
                last = path.pop()
                position -= sizes[last]
                token = self._next_shorter(last)
            else:
                path.append(token)
                position = after
                token = longest[position]
        return path

    def _pack_piece(self, piece: str) -> bytes:
        return array("I", self.encode_piece(piece.encode("utf-8", "replace"))).tobytes()

    def _encode_pieces(self, text: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, self._split(text)))

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text, each match of the split pattern encoded by itself.

        The pattern never joins a space and a visible character after it to
        what stands before them, so the text can be cut there first and the
        ids of whole words remembered.
        """
        if len(self._words) > _REMEMBERED_WORDS:
            self._words.clear()
        for known in (self._pieces, self._compatible):
            if len(known) > _REMEMBERED_PARTS:
                known.clear()
        return b"".join(map(self._words.__getitem__, _BEFORE_WORD.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return join_tokens(self.tokens, ids)


def join_tokens(tokens: Mapping[int, bytes], ids: bytes) -> bytes:
    """The bytes that packed ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """The tokens of a rank file with their ids."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in rank_file.splitlines() if line)}


class _Remembered(dict):
    """Remembers what a function gave for each key; ``clear`` it when it has grown."""

    def __init__(self, compute):
        super().__init__()
        self._compute = compute

    def __missing__(self, key):
        value = self._compute(key)
        if not isinstance(key, str) or len(key) <= _REMEMBERED_LENGTH:
            self[key] = value
        return value


@lru_cache(maxsize=2)
def _codec(rank_file: bytes, pattern: str) -> BytePairCodec:
    """One codec for each Python worker, kept between tasks."""
    return BytePairCodec(rank_file, pattern)


@lru_cache(maxsize=2)
def _tokens(rank_file: bytes) -> dict[int, bytes]:
    """The bytes of each id, which is all that decoding needs."""
    return {rank: token for token, rank in read_ranks(rank_file).items()}


def _add_from_text(docs: DataFrame, text: str, schema: str, compute) -> DataFrame:
    """Append the struct fields that ``compute`` (a pandas function of texts) returns."""
    udf = F.pandas_udf(compute, schema)
    names = [part.split()[0] for part in schema.split(",")]
    kept = [c for c in docs.columns if c not in names]
    return docs.select(*kept, udf(F.col(text)).alias("__new")).select(
        *kept, *[F.col(f"__new.{n}").alias(n) for n in names]
    )


def encode_documents(docs: DataFrame, rank_path: str, text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``ids`` (binary, little-endian 32-bit) and ``n_tokens``; earlier columns of those names go.

    ``rank_path`` is read where the job is planned and sent to the executors
    with the task; a vocabulary takes about a megabyte.
    """
    rank_file = Path(rank_path).read_bytes()

    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(rank_file, pattern)
        for batch in texts:
            ids = [codec.encode(t) if t else b"" for t in batch]
            yield pd.DataFrame({"ids": ids, "n_tokens": [len(i) // 4 for i in ids]})

    encode.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return _add_from_text(docs, text, "ids binary, n_tokens long", encode)


def decode_documents(docs: DataFrame, rank_path: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded`` (binary): the bytes that ``ids`` stand for; NULL ids give no bytes."""
    rank_file = Path(rank_path).read_bytes()

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokens = _tokens(rank_file)
        for batch in batches:
            yield pd.DataFrame({"decoded": [join_tokens(tokens, i) if i else b"" for i in batch]})

    decode.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return _add_from_text(docs, ids, "decoded binary", decode)
