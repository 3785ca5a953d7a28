"""Byte-level BPE encoding in linear time, and decoding.

A sequence of tokens is the one that merging by rank gives exactly when each
token and the next one would stay apart if merged on their own. The encoder
therefore takes the longest token at each place, tests it against the token
before it, and falls back to shorter ones or steps back when they don't go
together. Matches come from an Aho-Corasick automaton over Latin-1 text, in which
each byte is one character.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from .frames import add_columns

# The split pattern of the rank files: contractions, letters, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

REMEMBERED = 400_000  # pieces or token pairs kept per process before starting afresh
LONGEST_REMEMBERED = 64  # characters


class BytePairEncoder:
    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        self.matcher = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
            self.matcher.add_word(token.decode("latin-1"), (len(token), rank))
        self.matcher.make_automaton()
        self.pieces: dict[str, bytes] = {}
        self.together: dict[tuple[int, int], bool] = {}

    @classmethod
    def from_file(cls, path: str) -> BytePairEncoder:
        """An encoder from a file with a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        pieces = self.split(text)
        known = self.pieces
        if len(known) > REMEMBERED:
            known.clear()
        try:
            return b"".join(map(known.__getitem__, pieces))
        except KeyError:
            return b"".join([known.get(piece) or self._new_piece(piece) for piece in pieces])

    def _new_piece(self, piece: str) -> bytes:
        ids = np.array(self.encode_piece(piece.encode()), dtype="<u4").tobytes()
        if len(piece) <= LONGEST_REMEMBERED:
            self.pieces[piece] = ids
        return ids

    def encode_piece(self, piece: bytes) -> list[int]:
        """Tokens that merging the piece's bytes by rank would end in."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        matches: list[list[tuple[int, int]]] = [[] for _ in piece]  # at each start, shortest first
        for last, (length, rank) in self.matcher.iter(piece.decode("latin-1")):
            matches[last + 1 - length].append((length, rank))
        tokens: list[int] = []
        ends = [0]
        while ends[-1] < len(piece):
            untried = matches[ends[-1]]
            while untried:
                length, rank = untried.pop()
                if not tokens or self.stay_apart(tokens[-1], rank):
                    tokens.append(rank)
                    ends.append(ends[-1] + length)
                    break
            else:  # nothing goes on from here
                tokens.pop()
                ends.pop()
        return tokens

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens by rank gives these two tokens again."""
        known = self.together.get((left, right))
        if known is None:
            if len(self.together) > REMEMBERED:
                self.together.clear()
            merged = self.merge(self.token_bytes[left] + self.token_bytes[right])
            known = self.together[left, right] = merged == [self.token_bytes[left], self.token_bytes[right]]
        return known

    def merge(self, data: bytes) -> list[bytes]:
        """BPE by its definition: join the neighbours of lowest rank, leftmost first, while any can be joined."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], len(self.token_bytes)), i) for i in range(len(parts) - 1))
            if rank == len(self.token_bytes):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@functools.cache
def encoder(path: str) -> BytePairEncoder:
    """One encoder per process, so that tasks which follow each other share what it remembers."""
    return BytePairEncoder.from_file(path)


def encoded(documents: DataFrame, ranks: str) -> DataFrame:
    """``documents`` with ``ids``, the tokens of each text as little-endian unsigned 32-bit integers.

    ``ranks`` is the path of a rank file. Null and empty texts have no tokens.
    """

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        encode = encoder(ranks).encode
        return {"ids": pa.array([encode(text or "") for text in batch.column("text").to_pylist()], pa.binary())}

    return add_columns(documents, compute, "ids binary")


def token_digests(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Number and digest of each document's byte-level BPE tokens, and the digest of what they decode to.

    ``ranks`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        tokens = encoder(ranks)
        ids = [tokens.encode(text or "") for text in batch.column("text").to_pylist()]
        return {"n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                "decoded_sha256": pa.array([hashlib.sha256(tokens.decode(x)).hexdigest() for x in ids], pa.string())}

    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return add_columns(documents, compute, "n_tokens long, ids_sha256 string, decoded_sha256 string", drop=("text",))
