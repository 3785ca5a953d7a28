"""SimHash near-duplicate groups, with candidates filtered by chains of segments.

A text's fingerprint has one bit for each bit of a 64-bit hash: it is set when
more than half of the text's word shingles have it set. Texts whose
fingerprints differ in few bits are near copies.

With a limit of t differing bits, a fingerprint is cut into t + 1 segments on a
ring. Some chain of consecutive segments then keeps within its proportional
budget at every length: its first segment is equal, its first two differ in at
most one bit together, and so on. The search looks up that start of the chain
as one key, which is about twice as long as the single equal segment that the
usual pigeonhole search relies on and so meets far fewer false candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import saved
from .components import components
from .frames import add_columns
from .words import joined_words, split_words

HASH_SEED = 42
BITS = 64


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """One unsigned 64-bit fingerprint per text; zero for a text without words.

    ``A`` to ``Z`` count as lower case. A text with fewer words than a shingle
    has one shingle, all its words.
    """
    words = split_words(texts)
    joined, starts, ends = joined_words(words)
    joined = joined.lower()  # bytes.lower changes ASCII letters only
    counts = words.counts
    shingles = np.where(counts == 0, 0, np.maximum(counts - shingle + 1, 1))
    first = np.cumsum(shingles) - shingles
    text = np.repeat(np.arange(len(counts)), shingles)
    begin = np.arange(len(text)) - first[text] + words.first[:-1][text]
    last = np.minimum(begin + shingle, words.first[1:][text]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts[begin].tolist(), ends[last].tolist())),
                         dtype=np.uint64, count=len(begin))
    return _majority_bits(hashes, first[shingles > 0], shingles, len(counts))


def _majority_bits(hashes: np.ndarray, first: np.ndarray, shingles: np.ndarray, size: int) -> np.ndarray:
    result = np.zeros(size, dtype=np.uint64)
    if not len(hashes):
        return result
    found = shingles > 0
    half = shingles[found]
    for bit in range(BITS):
        ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), first)
        result[found] |= (2 * ones.astype(np.int64) > half).astype(np.uint64) << np.uint64(bit)
    return result


def with_fingerprints(documents: DataFrame, shingle: int = 4) -> DataFrame:
    """``documents`` without their texts, with the ``fingerprint`` of each text as a signed long."""

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"fingerprint": pa.array(fingerprints(batch.column("text"), shingle).view(np.int64))}

    return add_columns(documents, compute, "fingerprint long", drop=("text",))


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of max_distance + 1 segments of nearly equal width."""
    cuts = [BITS * i // (max_distance + 1) for i in range(max_distance + 2)]
    return [(low, high - low) for low, high in zip(cuts, cuts[1:])]


def _chain_keys(max_distance: int) -> tuple[Column, Column]:
    """Keys of the first two segments of every chain: as they are, and with one bit of the second changed.

    A pair that differs in one bit of the second segment has an even and an odd
    fingerprint chain there, so only the even one needs to list changed keys.
    """
    segments = _segments(max_distance)
    exact, changed = [], []
    for chain, (low, width) in enumerate(segments):
        next_low, next_width = segments[(chain + 1) % len(segments)]
        first, second = _bits(low, width), _bits(next_low, next_width)
        exact.append(_key(chain, first, second))
        flipped = F.array(*(_key(chain, first, second.bitwiseXOR(F.lit(1 << bit))) for bit in range(next_width)))
        changed.append(F.when(F.bit_count(second) % 2 == 0, flipped).otherwise(F.slice(flipped, 1, 0)))
    return F.array(*exact), F.concat(F.array(*exact), *changed)


def _bits(low: int, width: int) -> Column:
    return F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << width) - 1))


def _key(chain: int, first: Column, second: Column) -> Column:
    return F.struct(F.lit(chain).alias("chain"), first.alias("first"), second.alias("second"))


def fingerprint_links(marks: DataFrame, max_distance: int) -> DataFrame:
    """Pairs (a, b) of ids whose fingerprints differ in 1 to ``max_distance`` bits; one id per fingerprint.

    ``max_distance`` is 1 to 31. A pair may be listed more than once. The join is
    pinned to sort-merge: its sides list dozens of keys per fingerprint, which size
    estimates don't count, so they could be broadcast though they are far too large.
    """
    exact, near = _chain_keys(max_distance)
    left = marks.select(F.explode(exact).alias("key"), F.col("fingerprint").alias("one"), F.col("id").alias("a"))
    right = marks.select(F.explode(near).alias("key"), F.col("fingerprint").alias("other"), F.col("id").alias("b"))
    differing = F.bit_count(F.col("one").bitwiseXOR(F.col("other")))
    return left.join(right.hint("merge"), (left.key == right.key) & differing.between(1, max_distance)).select("a", "b")


def near_duplicate_groups(documents: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """``documents`` without texts, with ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    between fingerprints at most ``max_distance`` bits apart; a document alone has
    its own. Texts without words share fingerprint zero and are linked like any
    others. Rows with the same fingerprint meet once, as one id, so groups of
    copies never form pairs. A row without ``doc_id`` gets its group's id but links
    no others. Input columns named like the new ones are replaced. All joins are
    pinned to sort-merge: a broadcast would gather every fingerprint in the driver.
    """
    marked = saved(with_fingerprints(documents, shingle))
    marks = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    found = components(fingerprint_links(marks.where("id IS NOT NULL"), max_distance))
    groups = marks.join(found.hint("merge"), marks.id == found.node, "left").select(
        "fingerprint", F.coalesce("root", "id").alias("component_id"))
    return marked.drop("component_id").join(groups.hint("merge"), "fingerprint")


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document: four-word shingles, at most four differing bits."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return near_duplicate_groups(documents, shingle=4, max_distance=4).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
