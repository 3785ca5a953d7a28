"""Exact search for the highest integer inner products, on bit-sliced indexes.

A block of rows is stored by bits: one bitmap for each bit of each component, over all
rows of the block. A query adds up these bitmaps with the bitwise operations of a binary
adder, which yields the scores of all rows at once, again as one bitmap per bit. Going
through those from the highest bit down finds the best rows without reading any single
score. Components are kept to their leading bits, so the sums are off by a known
amount; all rows that could still be among the best are then scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

KEPT_BITS = 5  # of each component in the index
BLOCK_ROWS = 32_768  # rows that are indexed together
QUERY_ROWS = 512  # queries that one task compares with a block

TOP_PRODUCTS_SQL = """
WITH vectors AS (
  SELECT vec_id, [floor(256 * CAST(x AS DOUBLE)) FOR x IN embedding] AS v FROM embeddings
  WHERE embedding IS NOT NULL AND len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0),
scored AS (
  SELECT q.vec_id AS query_id, c.vec_id, CAST(list_inner_product(q.v, c.v) AS BIGINT) AS score
  FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND c.vec_id <> q.vec_id),
ranked AS (
  SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank, vec_id, score FROM scored)
SELECT * FROM ranked WHERE rank <= 5
"""

Bitmap = np.ndarray  # 64 rows in each number


def _bitmap(flags: np.ndarray) -> Bitmap:
    packed = np.packbits(flags)
    return np.append(packed, np.zeros(-len(packed) % 8, dtype=np.uint8)).view(np.uint64)


def _count(rows: Bitmap) -> int:
    return int(np.bitwise_count(rows).sum())


class SlicedIndex:
    """The rows of one block by bits."""

    def __init__(self, values: np.ndarray) -> None:
        """``values`` is rows x components, as 64-bit integers."""
        self.values = values
        above = values - values.min(axis=0)
        self.dropped = max(0, int(above.max(initial=0)).bit_length() - KEPT_BITS)
        above >>= self.dropped
        self.all = _bitmap(np.ones(len(values), dtype=bool))
        self.slices = [[_bitmap(column >> bit & 1) for bit in range(KEPT_BITS)] for column in above.T]

    def sums(self, query: np.ndarray) -> list[Bitmap]:
        """Bitmaps of the sum over all components, lowest bit first.

        A component counts as often as the query's number says; where that is negative, what the component lacks of its highest value counts.
        """
        waiting: list[list[Bitmap]] = []
        for slices, factor in zip(self.slices, query.tolist()):
            for place in range(abs(factor).bit_length()):
                if abs(factor) >> place & 1:
                    waiting += [[] for _ in range(place + KEPT_BITS - len(waiting))]
                    for bit, rows in enumerate(slices):
                        waiting[place + bit].append(rows if factor > 0 else ~rows)
        total = []
        for place in range(64):
            if place == len(waiting):
                break
            same = waiting[place]
            if len(same) > 1 and place + 1 == len(waiting):
                waiting.append([])
            while len(same) > 1:  # three bitmaps of one place add up to one there and one a place higher
                a, b, c = same.pop(), same.pop(), same.pop() if same else None
                either = a ^ b
                same.insert(0, either if c is None else either ^ c)
                waiting[place + 1].append(a & b if c is None else a & b | either & c)
            total.append(same[0] if same else np.zeros_like(self.all))
        return total

    def best(self, query: np.ndarray, count: int, without: np.ndarray) -> np.ndarray:
        """Numbers of all rows that may be among the ``count`` highest products; rows in ``without`` take no part."""
        allowed = self.all
        if len(without):
            flags = np.ones(len(self.values), dtype=bool)
            flags[without] = False
            allowed = _bitmap(flags)
        total = self.sums(query)
        # The count-th highest sum, bit by bit: ``tied`` rows agree with it so far, ``sure`` of them are higher.
        tied, sure, limit = allowed, 0, 0
        if _count(allowed) > count:
            for place in range(len(total) - 1, -1, -1):
                higher = tied & total[place]
                found = _count(higher)
                if sure + found >= count:
                    tied, limit = higher, limit | 1 << place
                else:
                    tied, sure = tied & ~total[place], sure + found
            # What the dropped bits can add to one row and take from another, in units of the sum.
            limit -= -(-int(np.abs(query).sum()) * ((1 << self.dropped) - 1) >> self.dropped)
        found, tied = np.zeros_like(allowed), allowed
        for place in range(len(total) - 1, -1, -1):
            if max(limit, 0) >> place & 1:
                tied = tied & total[place]
            else:
                found, tied = found | tied & total[place], tied & ~total[place]
        return np.flatnonzero(np.unpackbits((found | tied).view(np.uint8), count=len(self.values)))


def top_products(vectors: DataFrame, queries: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` rows of highest inner product for each query: query_id, rank, vec_id, score.

    Both inputs have vec_id and ``point``, an array of integers; products must fit 64 bits. Equal
    scores rank by smaller vec_id. Rows with the query's own vec_id are no candidates, and
    repeated queries count once. Points that are null, hold nulls or have another length than the
    first query's take no part, nor do rows without an id.
    """
    usable = "vec_id IS NOT NULL AND forall(point, x -> x IS NOT NULL)"
    vectors, queries = (rows.select("vec_id", F.col("point").cast("array<long>")).where(usable) for rows in (vectors, queries.distinct()))
    first = queries.orderBy("vec_id", "point").first()
    if first is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    size = len(first.point)
    vectors, queries = vectors.where(F.size("point") == size), queries.where(F.size("point") == size)
    blocks, parts = 1 + vectors.count() // BLOCK_ROWS, 1 + queries.count() // QUERY_ROWS

    def dealt(rows: DataFrame, own: str, number: int, other: str, copies: int) -> DataFrame:
        """Rows in ``number`` groups, each of which meets every group of the other side."""
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id", "point"), F.lit(number)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    def search(stored: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[np.zeros(0, dtype=np.int64)] * 3]
        if stored.num_rows and asked.num_rows:
            points, wanted = (table.column("point").combine_chunks().flatten().to_numpy().reshape(-1, size) for table in (stored, asked))
            ids, index = stored.column("vec_id").to_numpy(), SlicedIndex(points)
            for name, query in zip(asked.column("vec_id").to_pylist(), wanted):
                rows = index.best(query, count, np.flatnonzero(ids == name))
                scores = points[rows] @ query
                order = np.lexsort((ids[rows], -scores))[:count]
                found.append([np.full(len(order), name), ids[rows][order], scores[order]])
        return pa.table([pa.array(np.concatenate(column)) for column in zip(*found)], names=["query_id", "vec_id", "score"])

    near = dealt(vectors, "block", blocks, "part", parts).groupBy("block", "part").cogroup(
        dealt(queries, "part", parts, "block", blocks).groupBy("block", "part")).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_top_products(spark: SparkSession, root: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth embedding with all others."""
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
    points = spark.read.parquet(f"{root}/embeddings.parquet").where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("point"))
    return top_products(points, points.where("vec_id % 50 = 0"), count=5)
