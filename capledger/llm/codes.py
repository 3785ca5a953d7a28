"""Vector compression: each part of a vector is replaced by the number of its nearest codebook entry.

Codebooks are fitted by k-means. Between two rounds most parts keep their entry, and a
bound proves it without comparing: all codebooks of the past are kept, and each part knows
its distance to its entry and to the next one, with the round in which both were measured.
How far an entry has moved since then is the length of the whole way from its old place to
its new one, which is never longer than the sum of its steps. Only parts whose bounds
overlap are compared with all entries again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import saved

LARGEST = 2**27  # sizes of whole components from here on could overflow 64 bits in a squared distance
SLACK = 1e-6  # far above rounding errors of the bounds, relative to their size


class Codebooks:
    """The codebooks of every round so far, each an array of part x entry x component."""

    def __init__(self, first: np.ndarray) -> None:
        self.rounds = [first]

    def moves(self) -> tuple[np.ndarray, np.ndarray]:
        """Net way of every entry since each round, and the longest one among the other entries of its part."""
        own = np.stack([np.sqrt(((self.rounds[-1] - old) ** 2).sum(axis=2).astype(np.float64)) for old in self.rounds])
        entries = np.arange(own.shape[2])
        others = np.where(entries[:, None] == entries, 0.0, own[:, :, None, :]).max(axis=3)
        return own, others

    def assign(self, points: np.ndarray, code: np.ndarray, measured: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """Bring all codes and bounds up to date, in place; returns which parts had to be compared with every entry.

        ``points`` is vectors x parts x components, the others vectors x parts. A part that was never measured has -1 there.
        """
        own, others = self.moves()
        part = np.arange(points.shape[1])
        reach = (near + own[measured, part, code]) * (1 + SLACK) + SLACK
        open_ = (measured < 0) | (reach >= far - others[measured, part, code])
        for number in part:
            rows = np.flatnonzero(open_[:, number])
            gaps = np.stack([((points[rows, number] - entry) ** 2).sum(axis=1) for entry in self.rounds[-1][number]], axis=1)
            best = np.argmin(gaps, axis=1)
            code[rows, number], measured[rows, number] = best, len(self.rounds) - 1
            near[rows, number] = np.sqrt(gaps[np.arange(len(rows)), best])
            gaps[np.arange(len(rows)), best] = np.iinfo(np.int64).max
            far[rows, number] = np.sqrt(gaps.min(axis=1)) if gaps.shape[1] > 1 else np.inf
        return open_

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.rounds[-1].ravel().tolist())).encode()).hexdigest()


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).copy()


def _assigned(rows: DataFrame, books: Codebooks, parts: int, size: int) -> DataFrame:
    """``rows`` with their codes under the latest codebooks, and bounds that hold for them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("point"), size).astype(np.int64).reshape(batch.num_rows, parts, -1)
            state = [_matrix(batch.column(name), parts) for name in ("code", "measured", "near", "far")]
            books.assign(points, *state)
            starts = pa.array(np.arange(0, state[0].size + 1, parts, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-4], *(pa.ListArray.from_arrays(starts, pa.array(values.ravel())) for values in state)],
                                             names=batch.schema.names)

    return rows.mapInArrow(run, rows.schema)


def _summed(rows: DataFrame, parts: int, size: int) -> DataFrame:
    """part, entry, count and the sum of each component, over all parts that have the entry."""
    width = size // parts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, code = _matrix(batch.column("point"), size).astype(np.int64).reshape(-1, width), _matrix(batch.column("code"), parts)
            key = (code + np.arange(parts) * (code.max(initial=0) + 1)).ravel()
            keys, place, counts = np.unique(key, return_inverse=True, return_counts=True)
            order = np.argsort(place, kind="stable")
            sums = np.add.reduceat(points[order], np.append(0, np.cumsum(counts))[:-1]) if len(keys) else points[:0]
            part, entry = np.divmod(keys, code.max(initial=0) + 1)
            yield pa.RecordBatch.from_arrays([pa.array(values) for values in (part, entry, counts, *sums.T)],
                                             names=["part", "entry", "count", *(f"c{i}" for i in range(width))])

    names = ["count", *(f"c{i}" for i in range(width))]
    return rows.mapInArrow(run, f"part long, entry long, {', '.join(f'{name} long' for name in names)}").groupBy("part", "entry").agg(
        *(F.sum(name).alias(name) for name in names))


def _with_error(rows: DataFrame, books: Codebooks, parts: int, size: int) -> DataFrame:
    """vec_id, label, code and the exact squared distance between each vector and its codes' entries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("point"), size).astype(np.int64).reshape(batch.num_rows, parts, -1)
            entries = books.rounds[-1][np.arange(parts), _matrix(batch.column("code"), parts)]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in ("vec_id", "label", "code")),
                                              pa.array(((points - entries) ** 2).sum(axis=(1, 2)))], names=["vec_id", "label", "code", "error"])

    label = rows.schema["label"].dataType.simpleString()
    return rows.mapInArrow(run, f"vec_id long, label {label}, code array<int>, error long")


def compressed(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> DataFrame:
    """Codes of all vectors: vec_id, label, code (one number per part), error, codebooks_sha256.

    ``vectors`` has vec_id, embedding and label. Components become floor(scale * x). The
    codebooks start as the parts of the ``entries`` smallest vec_ids; each round assigns every
    part to its nearest entry, the first of equally near ones, and moves each entry to the
    rounded-down mean of its parts. ``error`` is the squared distance to the codes' entries.
    Vectors that are null or hold nulls or non-finite numbers are left out, as are those of
    another length than the first one's; that length must be a multiple of ``parts``. Repeated rows count each time.
    A component of ``LARGEST`` or more after scaling stops the job, since its distance might not be exact.
    """
    spark = vectors.sparkSession
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    usable = vectors.where("embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))").select(
        "vec_id", "label", F.when(F.forall(whole, lambda x: F.abs(x) < LARGEST), whole.cast("array<int>")).otherwise(
            F.raise_error(F.lit("a component is too large to compress exactly"))).alias("point"))
    first = usable.where("size(point) > 0").orderBy(F.asc_nulls_last("vec_id"), "point").limit(entries).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, label int, code array<int>, error long, codebooks_sha256 string")
    size = len(first[0].point)
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    books = Codebooks(np.array([row.point for row in first if len(row.point) == size], dtype=np.int64).reshape(-1, parts, size // parts).transpose(1, 0, 2))

    start = {"code": F.lit(0), "measured": F.lit(-1), "near": F.lit(0.0), "far": F.lit(0.0)}
    state = usable.where(F.size("point") == size).select("*", *(F.array_repeat(value, parts).alias(name) for name, value in start.items()))
    kept = []
    for _ in range(rounds):
        # Kept in the executors, with the way to compute it again: what a lost one held is rebuilt from the table.
        state = _assigned(state, books, parts, size).persist()
        kept.append(state)
        moved = books.rounds[-1].copy()
        for part, entry, count, *sums in _summed(state, parts, size).collect():
            moved[part, entry] = np.array(sums) // count
        books.rounds.append(moved)
        for old in kept[:-1]:
            old.unpersist()
        del kept[:-1]
    coded = saved(_with_error(_assigned(state, books, parts, size), books, parts, size))
    state.unpersist()
    return coded.withColumn("codebooks_sha256", F.lit(books.digest()))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as eight 4-bit codes, with what the codes lose of it and of all vectors of its label."""
    coded = compressed(spark.read.parquet(f"{root}/embeddings.parquet"))
    labels = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", F.array_join(F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0"))), "").alias("code"),
        "error", "label_error", "codebooks_sha256")
