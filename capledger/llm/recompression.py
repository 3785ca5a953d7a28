"""Removal of long passages that earlier documents already hold, found by recompression.

Recompression rewrites a word sequence in rounds. A round first names runs of
one repeated symbol and then pairs of neighbours, a pair being taken where a
left-sided symbol meets a right-sided one. Names and sides are hashes of the
content, so all tasks of a round name the same run or pair alike, and two equal
passages get the same symbols except near their ends, where the text around them
may pull a symbol across the border. Symbols grow to at most 2**round words,
which bounds how far the border can reach.

Each stretch of text then offers the start of one of its symbols, with the words
after it, as an anchor. Equal passages of a window's length always offer a common
anchor, so only text around anchors that several documents share is compared
window by window, under 80-bit names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import add_columns
from .words import Words, joined_words, mix, span_hashes, split_words, text_slices

LAST = np.uint64(2**64 - 1)  # above every anchor name


def _rounds(window: int) -> int:
    """Rounds whose border effects leave two thirds of a window untouched."""
    rounds = 0
    while 2 * 2 * sum(2**r - 1 for r in range(1, rounds + 2)) <= window / 3:
        rounds += 1
    return rounds


def _untouched(window: int) -> int:
    """Words in the middle of a window that get the same symbols wherever the window stands."""
    return window - 2 * 2 * sum(2**r - 1 for r in range(1, _rounds(window) + 1))


def symbol_starts(names: np.ndarray, text: np.ndarray, rounds: int) -> np.ndarray:
    """First words of the symbols that ``rounds`` of naming runs and pairs leave."""
    starts, lengths = np.arange(len(names)), np.ones(len(names), dtype=np.int64)
    for r in range(1, rounds + 1):
        for group in (_runs, _pairs):
            if len(names) < 2:
                return starts
            first = group(names, text[starts], lengths, 2**r, r)
            totals = np.add.reduceat(lengths, first)
            merged = totals > lengths[first]
            new = names[first].copy()
            new[merged] = span_hashes(names, first[merged], np.append(first[1:], len(names))[merged])
            names, starts, lengths = new, starts[first], totals
    return starts


def _runs(names: np.ndarray, text: np.ndarray, lengths: np.ndarray, limit: int, _: int) -> np.ndarray:
    """Where symbols begin once each whole run of one symbol, if not over ``limit`` words, is one symbol."""
    begins = np.append(True, (names[1:] != names[:-1]) | (text[1:] != text[:-1]))
    run = np.flatnonzero(begins)
    long = np.add.reduceat(lengths, run) > limit
    begins |= np.repeat(long, np.diff(np.append(run, len(names))))
    return np.flatnonzero(begins)


def _pairs(names: np.ndarray, text: np.ndarray, lengths: np.ndarray, limit: int, r: int) -> np.ndarray:
    """Where symbols begin once each left-sided symbol is joined with a right-sided one after it."""
    right = (mix(names + np.uint64(r)) & np.uint64(1)).astype(bool)
    joined = ~right[:-1] & right[1:] & (text[1:] == text[:-1]) & (lengths[1:] + lengths[:-1] <= limit)
    return np.flatnonzero(np.append(True, ~joined))


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """pick over values[i:i + width] for every i that has as many."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[: len(values) - step], values[step:])
        done += step
    return values


def anchors(names: np.ndarray, words: Words, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Anchor positions, their names, and how many words a name stands for.

    The untouched middle of a window holds a name's words after any of
    ``stretch`` positions. In every such stretch the smallest name is an anchor.
    """
    middle = _untouched(window)
    size = middle // 3
    stretch = middle - size + 1
    text = words.text_index()
    starts = symbol_starts(names, text, _rounds(window))
    starts = starts[(starts + size <= words.first[1:][text[starts]]) & (words.counts[text[starts]] >= window)]
    values = np.full(len(names) + 2 * stretch, LAST)
    values[starts + stretch] = span_hashes(names, starts, starts + size)
    highest = _sliding(_sliding(values, stretch, np.minimum), stretch, np.maximum)
    chosen = starts[highest[starts + 1] == values[starts + stretch]]
    return chosen, values[chosen + stretch], size


def _whole(names: np.ndarray, words: Words, which: int) -> np.ndarray:
    """Name of each text's whole word sequence, the symbol that recompression would end in."""
    return span_hashes(names, words.first[:-1], words.first[1:], which) + words.counts.astype(np.uint64)


def _anchor_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch):
                words = split_words(piece.column("text"))
                names = words.hashes()
                places, found, _ = anchors(names, words, window)
                text = words.text_index()[places]
                long = np.flatnonzero(words.counts >= window)
                text, found = np.append(text, long), np.append(found, _whole(names, words, 0)[long])
                _, once = np.unique(found ^ mix(text.astype(np.uint64)), return_index=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[once].view(np.int64)), piece.column("doc_id").take(pa.array(text[once]))],
                    names=["anchor", "doc_id"])

    return run


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column as unsigned hashes, and the row of each."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    sizes = np.nan_to_num(pc.list_value_length(column).to_numpy(zero_copy_only=False)).astype(np.int64)
    return values, np.repeat(np.arange(len(column)), sizes)


def _among(values: np.ndarray, rows: np.ndarray, listed: np.ndarray, listed_rows: np.ndarray) -> np.ndarray:
    """Which values stand in their own row's list."""
    return np.isin(values ^ mix(rows.astype(np.uint64)), listed ^ mix(listed_rows.astype(np.uint64)))


def _window_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch):
                words = split_words(piece.column("text"))
                names = words.hashes()
                text = words.text_index()
                shared, shared_rows = _lists(piece.column("shared"))
                places, found, size = anchors(names, words, window)
                places = places[_among(found, text[places], shared, shared_rows)]
                copied = _among(_whole(names, words, 0), np.arange(len(words.counts)), *_lists(piece.column("copied")))
                places = places[~copied[text[places]]]
                change = np.zeros(len(names) + 1, dtype=np.int64)
                np.add.at(change, np.maximum(places + size - window, words.first[:-1][text[places]]), 1)
                np.add.at(change, places + 1, -1)
                starts = np.flatnonzero(np.cumsum(change[:-1]) > 0)
                starts = starts[starts + window <= words.first[1:][text[starts]]]
                near = np.zeros(len(words.counts), dtype=bool)
                near[shared_rows] = True
                whole = np.flatnonzero(near)
                text = np.append(text[starts], whole)
                name = np.append(span_hashes(names, starts, starts + window), _whole(names, words, 0)[whole])
                check = np.append(span_hashes(names, starts, starts + window, 1), _whole(names, words, 1)[whole])
                _, once = np.unique(name ^ mix(text.astype(np.uint64)), return_index=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name[once].view(np.int64)), pa.array(check[once].astype(np.uint16).view(np.int16)),
                     piece.column("doc_id").take(pa.array(text[once]))], names=["name", "check", "doc_id"])

    return run


def without_repeats(documents: DataFrame, window: int = 50, keep_untouched: bool = False) -> DataFrame:
    """``documents`` without their texts, with ``kept_text``, ``n_words`` and ``n_removed``.

    A word goes when a window of ``window`` consecutive words around it also
    stands in a document with a smaller ``doc_id``; windows are judged on the
    texts as they came. ``kept_text`` holds the other words, joined by one space;
    with ``keep_untouched`` a text that loses no word keeps its own white space.
    Null and empty texts have no words. Rows with equal ``doc_id`` are one
    document here and remove nothing from each other; a row without ``doc_id``
    loses nothing and removes nothing. ``window`` is at least 15. Input columns
    named like the new ones are replaced.
    """
    marks = documents.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(
        _anchor_rows(window), "anchor long, doc_id long")
    shared = marks.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    near = marks.join(shared.hint("shuffle_hash"), "anchor").groupBy("doc_id").agg(
        F.collect_set("anchor").alias("shared"), F.collect_set(F.when(F.col("doc_id") > F.col("first"), F.col("anchor"))).alias("copied"))
    # Left joins from the same columns as the last step's, so that the texts are shuffled once for all of them.
    windows = documents.join(near.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "text", "shared", "copied").mapInArrow(
        _window_rows(window), "name long, check smallint, doc_id long")
    first = windows.groupBy("name", "check").agg(F.min("doc_id").alias("first"))
    repeated = windows.join(first.hint("shuffle_hash"), ["name", "check"]).where("doc_id > first").groupBy("doc_id").agg(
        F.collect_set("name").alias("repeated"))

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        words = split_words(batch.column("text"))
        names = words.hashes()
        text = words.text_index()
        listed, rows = _lists(batch.column("repeated"))
        touched = np.zeros(len(words.counts), dtype=bool)
        touched[rows] = True
        starts = np.flatnonzero(touched[text])
        starts = starts[starts + window <= words.first[1:][text[starts]]]
        starts = starts[_among(span_hashes(names, starts, starts + window), text[starts], listed, rows)]
        change = np.zeros(len(names) + 1, dtype=np.int64)
        change[starts] += 1
        change[starts + window] -= 1
        removed = np.cumsum(change[:-1]) > 0
        removed |= (_among(_whole(names, words, 0), np.arange(len(words.counts)), listed, rows) & (words.counts >= window))[text]
        joined, begin, end = joined_words(words)
        keep = np.repeat(~removed, end - begin + 1)
        sizes = np.append(0, np.cumsum(keep))[np.append(0, end + 1)[words.first]]
        data = np.frombuffer(joined, dtype=np.uint8)[keep]
        count = np.bincount(text[removed], minlength=len(words.counts))
        kept = _texts(data, sizes)
        if keep_untouched:
            kept = pc.if_else(pa.array(count > 0), kept, pc.fill_null(batch.column("text"), "").cast(pa.string()))
        return {"kept_text": kept, "n_words": pa.array(words.counts.astype(np.int64)),
                "n_removed": pa.array(count.astype(np.int64))}

    return add_columns(documents.join(repeated.hint("shuffle_hash"), "doc_id", "left"), compute,
                       "kept_text string, n_words long, n_removed long", drop=("text", "repeated"))


def _texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Strings from bytes in which one space follows every word; the last one of each string is left out."""
    raw = data.tobytes()
    return pa.array([raw[a : max(a, b - 1)].decode() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())], pa.string())


def substring_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that no earlier document has in the same 50-word window."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return without_repeats(documents, window=50).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
