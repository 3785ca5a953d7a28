"""Phrase collocations: word sequences that occur together more often than their parts would suggest.

Every word opens one window: itself and the words that follow it in its piece of
text, up to the longest phrase, padded with nulls. Only these windows are counted;
Spark's ROLLUP then sums them over their last words, which gives the count of every
shorter phrase as well, since a phrase stands wherever it begins a window.

Most windows are unique and could never form a phrase. A first pass therefore counts all
phrases in a table of fixed size, indexed by hash. Where a slot stays under the least
count, its phrases do too, and windows are padded from there on. Phrases that share a slot
can only make the table keep too much, never too little. So the table never changes the
result: it saves most of the shuffle up to some gigabytes of text, and less beyond that.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import saved
from .words import mix, split_words, text_slices

UNKNOWN_LANGUAGE = "und"
SLOT_BITS = 26  # phrases are first counted in 2**26 slots; one bit for each is sent to the tasks, 8 MB in all
PART_SLOTS = 1 << 18  # slots of a task's table that travel together
SLICE_BYTES = 1 << 20  # text whose windows are counted at once
TASK_BYTES = 1 << 27  # text that one task counts: the more it sees, the fewer sums of the same phrases are shuffled
RANK_ROWS = 100_000  # phrases of one language that one task ranks

_BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])  # no phrase spans these
_IN_WORD = ~_BREAKS & ~np.isin(np.arange(256), [0x20, 0x09])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32  # A to Z


def _words(batch: pa.RecordBatch, longest: int) -> tuple[pa.Array, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """All words in lower case, the row of each, and its phrases of 1 to ``longest`` words: whether one piece holds them, and their slots."""
    words = split_words(batch.column("text"), _IN_WORD)
    words.data = _LOWER[words.data]
    row = words.text_index()
    offsets = np.append(0, np.cumsum(words.ends - words.starts)).astype(np.int32)
    found = pa.StringArray.from_buffers(len(row), pa.py_buffer(offsets), pa.py_buffer(words.data[_IN_WORD[words.data]]))
    piece = np.cumsum(_BREAKS[words.data], dtype=np.int32)[words.starts] + row
    names = words.hashes()
    phrase = mix(names + np.array([zlib.crc32(lang.encode()) for lang in batch.column("lang").to_pylist()], dtype=np.uint64)[row])
    phrases = []
    for ahead in range(longest):
        if ahead:
            phrase = mix(phrase[: len(row) - ahead] + names[ahead:])
        inside, slots = np.zeros(len(row), dtype=bool), np.zeros(len(row), dtype=np.int64)
        inside[: len(phrase)] = piece[ahead:] == piece[: len(phrase)]
        slots[: len(phrase)] = phrase >> np.uint64(64 - SLOT_BITS)
        phrases.append((inside, slots))
    return found, row, phrases


def in_large_tasks(documents: DataFrame) -> DataFrame:
    """The documents in fewer partitions of up to about ``TASK_BYTES``, but no fewer than there are cores."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return documents.coalesce(max(documents.sparkSession.sparkContext.defaultParallelism, 1 + size // TASK_BYTES))


def frequent_slots(documents: DataFrame, longest: int, least: int) -> np.ndarray:
    """One bit per slot: whether phrases of 1 to ``longest`` words may occur ``least`` times.

    Every task fills a table of its own and counts no slot beyond ``least``, which is all that
    has to be known. Such small numbers take few bits once compressed, so the tables are
    smaller than a row for each slot would be.
    """
    number = np.min_scalar_type(2 * least)  # holds the sum of two counts

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(2**SLOT_BITS, dtype=number)
        for batch in batches:
            for piece in text_slices(batch, limit=SLICE_BYTES):
                slot, times = np.unique(np.concatenate([slots[inside] for inside, slots in _words(piece, longest)[2]]), return_counts=True)
                table[slot] = np.minimum(table[slot] + times, least)
        for part, counts in enumerate(table.reshape(-1, PART_SLOTS)):
            if counts.any():
                yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([pa.compress(counts, "zstd", asbytes=True)])], names=["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, packed in zip(batch.column("part").to_pylist(), batch.column("counts")):
                counts = np.frombuffer(pa.decompress(packed.as_buffer(), PART_SLOTS * number.itemsize, "zstd"), dtype=number)
                sums[part] = np.minimum(sums[part] + counts, least).astype(number) if part in sums else counts
        for part, counts in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([np.packbits(counts >= least, bitorder="little").tobytes()])], names=["part", "bits"])

    tables = documents.mapInArrow(count, "part long, counts binary").repartition("part")
    frequent = np.zeros((2**SLOT_BITS // PART_SLOTS, PART_SLOTS // 8), dtype=np.uint8)
    for row in tables.mapInArrow(add, "part long, bits binary").collect():
        frequent[row.part] = np.frombuffer(row.bits, dtype=np.uint8)
    return frequent.reshape(-1)


def windows(documents: DataFrame, longest: int, least: int) -> DataFrame:
    """How often each longest window occurs: lang, w1, w2 ..., times.

    A window is one string without its padding while Spark sums its counts, and columns only then.
    So the windows of all texts are shuffled once each, not once more for every shorter phrase.
    Windows that occur fewer than ``least`` times in all lose their last word and count for the shorter phrase.
    """
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_slots(documents, longest, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch, limit=SLICE_BYTES):
                found, row, phrases = _words(piece, longest)
                coded = found.dictionary_encode()
                words = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
                languages = piece.column("lang").dictionary_encode()
                # Windows are numbered column by column; -1 stands for padding.
                columns, kept = [], None
                for ahead, (inside, slots) in enumerate(phrases):
                    full = inside & (frequent.value[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
                    # A phrase is no more frequent than what is left without its last or its first word.
                    kept = full & kept & np.roll(kept, -1) if ahead else full
                    columns.append(np.where(kept, np.roll(words, -ahead), -1))
                number = languages.indices.to_numpy(zero_copy_only=False).astype(np.int64)[row]
                for column in columns:
                    _, first, number, times = np.unique(number * (len(coded.dictionary) + 1) + column + 1,
                                                        return_index=True, return_inverse=True, return_counts=True)
                if len(words):
                    picked = [coded.dictionary.take(pa.array(column[first], mask=column[first] < 0)) for column in columns]
                    window = pc.binary_join_element_wise(picked[0].fill_null(""), *picked[1:], " ", null_handling="skip")
                    yield pa.RecordBatch.from_arrays([piece.column("lang").take(pa.array(row[first])), window, pa.array(times)],
                                                     names=["lang", "window", "times"])

    counted = documents.mapInArrow(count, "lang string, window string, times long").groupBy("lang", "window").agg(F.sum("times").alias("times"))
    words = F.split(F.nullif("window", F.lit("")), " ")
    columns = [F.get(words, F.lit(i)) for i in range(longest)]
    columns[-1] = F.when(F.col("times") >= least, columns[-1])
    return counted.select("lang", *(column.alias(f"w{i + 1}") for i, column in enumerate(columns)), "times")


def phrase_counts(documents: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """lang, size, phrase and times for every phrase of up to ``longest`` words that occurs ``least`` times.

    The row of size 0 has the number of all words of the language.
    """
    texts = in_large_tasks(documents.select("text", F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang")))
    names = [f"w{i + 1}" for i in range(longest)]
    summed = windows(texts, longest, least).rollup("lang", *names).agg(F.sum("times").alias("times"), F.grouping_id().alias("left_out"))
    # A sum over the last words belongs to a phrase if exactly those words are missing; otherwise padding is among the rest.
    sized = summed.select("lang", F.concat_ws(" ", *names).alias("phrase"), "times", "left_out",
                          sum(F.col(name).isNotNull().cast("int") for name in names).alias("size"))
    return sized.where(f"left_out = shiftleft(1, {longest} - size) - 1 AND (times >= {least} OR size = 0)").drop("left_out")


def _part(first: Column | int, size: Column | int) -> Column:
    return F.concat_ws(" ", F.slice("words", first, size))


def collocations(documents: DataFrame, top: int = 2000, longest: int = 3, least: int = 10, inside: int = 50) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their parts belong together.

    ``documents`` has text and lang. A phrase of 2 to ``longest`` words that occurs ``a``
    times and is cut into parts that occur ``l`` and ``r`` times has the score
    floor(1000000 * a * a / (l * r)); its weakest cut counts. Phrases that stand inside a
    longer one in ``inside`` percent of all cases or more are left out. Texts that are null or
    have no words add nothing, a null language is ``und``, and repeated rows count each time.
    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score.
    """
    counts = saved(phrase_counts(documents, longest, least))
    found = counts.where("size > 1").select("lang", "phrase", "size", F.col("times").alias("a"), F.split("phrase", " ").alias("words"))

    within = found.where("size > 2").select("lang", "size", "a", "words", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("part")).select(
        "lang", "a", "part", "words", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part") + 1)).alias("first")).groupBy(
        "lang", _part(F.col("first"), F.col("part")).alias("phrase")).agg(F.max("a").alias("longer"))
    free = found.join(within, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < inside * F.col("a"), F.lit(True)))

    cuts = free.select("lang", "phrase", "a", "size", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _part(1, F.col("k")).alias("begin"), _part(F.col("k") + 1, F.col("size")).alias("end"))
    begins, ends = (counts.where("size > 0").select("lang", F.col("phrase").alias(part), F.col("times").alias(name))
                    for part, name in (("begin", "l"), ("end", "r")))
    # 38 digits hold the exact products for up to 10**16 words; no score is above 1000000.
    score = F.expr("1000000 * cast(a AS decimal(16)) * cast(a AS decimal(16)) div (cast(l AS decimal(19)) * cast(r AS decimal(19)))")
    scored = cuts.join(begins, ["lang", "begin"]).join(ends, ["lang", "end"]).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    blocks = 1 + counts.count() // RANK_ROWS
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    near = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(blocks))).orderBy(*best))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best))
    ranked = scored.withColumn("near", near).where(F.col("near") <= top).withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", F.col("times").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 firmest phrases of two or three words in each language of all documents."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet").select("text", "lang"))
