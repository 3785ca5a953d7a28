"""Packing of tokenized documents into training sequences, shortest pack first.

A document's ids are cut into pieces of at most one sequence. Only the number of
pieces of each length is needed to plan the packing: lengths are placed longest
first, each into the packs that are shortest so far, and packs with the same
contents are kept as one pattern with a count. The plan therefore has as many
steps as there are lengths, however many documents there are. Pieces find their
places by their rank among the pieces of their length.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from ..session import saved
from .words import text_slices

KNOWN_PIECES = 400_000  # pieces whose ids a worker remembers before it starts afresh
RANKED_ROWS = 200_000  # pieces of one length that one task ranks
# Characters that lower-casing alone normalizes, without the signs that are white space to Python only.
CLEAR = re.compile(r"[\0-\x1b\x20-\x84\x86-\u02ff\u2010-\u2027]*")


class PieceEncoder:
    """Ids of whole texts under a BPE tokenizer with lower case, dropped white space and word ends.

    Such a tokenizer splits a text into pieces and encodes each alone, so a
    worker remembers the ids of pieces and encodes the new ones of a batch in one
    call. Texts with unclear characters, and all texts under a tokenizer of
    another kind, go through the tokenizer as they are.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.split = None
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        normal = [part["type"] for part in (parts["normalizer"] or {}).get("normalizers", [])]
        first, *others = (parts["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        kinds = [first.get("type"), first.get("behavior"), first.get("invert"), *(part["type"] for part in others)]
        word_end = parts["model"].get("end_of_word_suffix")
        if word_end and normal == ["NFC", "Replace", "Lowercase"] and kinds == ["Split", "Removed", True, "ByteLevel"]:
            self.split = regex.compile(first["pattern"]["Regex"]).findall
            self.pieces = Tokenizer(self.tokenizer.model)
            self.pieces.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
            self.closes = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
            self.closes[[number for token, number in parts["model"]["vocab"].items() if token.endswith(word_end)]] = True

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [self._pieces(text) for text in texts]
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        known = self.known
        self._learn(list({piece for pieces in split if pieces for piece in pieces if piece not in known}))
        return [self._whole(text) if pieces is None else b"".join(map(known.__getitem__, pieces))
                for text, pieces in zip(texts, split)]

    def _pieces(self, text: str) -> list[str] | None:
        """The pieces of a text, or None where only the tokenizer itself can tell; ``<|`` begins special tokens."""
        return self.split(text.lower()) if self.split and CLEAR.fullmatch(text) and "<|" not in text else None

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _learn(self, new: list[str]) -> None:
        ids = np.array(self.pieces.encode_batch_fast([" ".join(new)])[0].ids if new else [], dtype="<u4")
        ends = (4 * np.flatnonzero(self.closes[ids]) + 4).tolist() if new else []
        data = ids.tobytes()
        self.known.update((piece, data[start:end]) for piece, start, end in zip(new, [0, *ends], ends))


@functools.cache
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per process, so that tasks which follow each other share what it remembers."""
    return PieceEncoder(path)


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int, keep_ids: bool = False) -> DataFrame:
    """Pieces of each document's ids, closed by ``end_id``: doc_id, start, length, ids_crc32, doc_tokens.

    ``tokenizer`` is the path of a tokenizers file. With ``keep_ids`` the ids themselves follow as ``ids``. A null text
    counts as empty; its only piece holds ``end_id``.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    fields = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * keep_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        for batch in batches:
            for piece in text_slices(batch):
                rows = []
                texts = [text or "" for text in piece.column("text").to_pylist()]
                for doc_id, ids in zip(piece.column("doc_id").to_pylist(), encoder.encode(texts)):
                    ids += end
                    for start in range(0, len(ids), 4 * capacity):
                        part = ids[start : start + 4 * capacity]
                        rows.append((doc_id, start // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4, part)[: 5 + keep_ids])
                columns = [pa.array(column, pa.binary() if i == 5 else pa.int64()) for i, column in enumerate(zip(*rows))]
                yield pa.RecordBatch.from_arrays(columns, names=[field.split()[0] for field in fields.split(", ")])

    return documents.select("doc_id", "text").mapInArrow(run, fields)


@dataclass
class Slots:
    """Places for pieces: pieces of ``length`` with ranks from ``rank`` on go to sequences from ``sequence`` on."""

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def plan_packs(histogram: dict[int, int], capacity: int) -> Slots:
    """Place every length of the histogram, longest first, each into the packs that are shortest so far."""
    packs: list[tuple[int, int, int, tuple[int, ...]]] = []  # tokens, order of making, count, lengths
    made = 0
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        grown = []
        while left:
            if packs and packs[0][0] + length <= capacity:
                used, _, count, lengths = heapq.heappop(packs)
            else:
                used, count, lengths = 0, -(-left // (capacity // length)), ()  # as many as this length fills
            taken = min(left, count)
            if taken < count:
                heapq.heappush(packs, (used, made, count - taken, lengths))
                made += 1
            fits = capacity - used - length >= length  # then the pack may take this length again
            for_next = (used + length, made, taken, (*lengths, length))
            made += 1
            left -= taken
            heapq.heappush(packs, for_next) if fits else grown.append(for_next)
        for pack in grown:
            heapq.heappush(packs, pack)
    slots, ranks, sequence = [], dict.fromkeys(histogram, 0), 0
    for _, _, count, lengths in sorted(packs):
        offset = 0
        for length in lengths:
            slots.append((length, ranks[length], sequence, offset))
            ranks[length] += count
            offset += length
        sequence += count
    return Slots(*np.array(sorted(slots), dtype=np.int64).reshape(-1, 4).T)


def packed(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each piece in a sequence.

    ``pieces`` has doc_id, start and a length from 1 to ``capacity``. Pieces in a
    sequence follow each other without gaps from 0. Only the histogram and one
    number per ``RANKED_ROWS`` pieces pass through the driver. An empty table
    gives an empty result; repeated rows are placed once each.
    """
    pieces = saved(pieces)
    histogram = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots = plan_packs(histogram, capacity)
    splits = [1 + histogram.get(length, 0) // RANKED_ROWS for length in range(capacity + 1)]
    order = ["doc_id", "start", *(name for name in pieces.columns if name not in ("doc_id", "start", "length", "ids"))]
    split = F.pmod(F.xxhash64(*order), F.get(F.lit(splits), F.col("length").cast("int"))).cast("long")
    divided = pieces.withColumn("split", split)
    first, total = {}, dict.fromkeys(histogram, 0)
    for row in sorted(divided.groupBy("length", "split").count().collect()):
        first[row.length, row.split] = total[row.length]
        total[row.length] += row["count"]
    ranked = divided.withColumn("rank", F.row_number().over(Window.partitionBy("length", "split").orderBy(*order)))
    keys = slots.length << 40 | slots.rank
    columns = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            length, part, rank = (batch.column(name).to_numpy().astype(np.int64) for name in ("length", "split", "rank"))
            rank += np.array([first[key] for key in zip(length.tolist(), part.tolist())]) - 1
            slot = np.searchsorted(keys, length << 40 | rank, side="right") - 1
            made = {"sequence_id": slots.sequence[slot] + rank - slots.rank[slot], "offset": slots.offset[slot]}
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in columns), *map(pa.array, made.values())],
                                             names=[*columns, *made])

    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in pieces.schema.fields)
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as pieces of sequences of at most 2048 tokens, each document closed by id 1.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return packed(token_pieces(documents, tokenizer, capacity=2048, end_id=1), capacity=2048)
