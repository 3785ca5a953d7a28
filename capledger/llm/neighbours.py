"""Nearest neighbours by inner product: a tree of k-means clusters, searched best cell first.

The tree is fitted on a bounded sample and every vector is put into one of its
cells. A query walks the tree with a priority queue, nearest centre first, and
visits as many cells as it takes to reach the wanted recall; that number is found
by comparing sampled queries with an exact search. Equal vectors are indexed once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 8000  # vectors that the tree is fitted and calibrated on, or CELL_SAMPLE for each cell of a larger tree
CELL_SAMPLE = 16
SAMPLE_QUERIES = 300
BRANCHES = 8
LEVELS = (2, 4)  # fewest and most; a level is added for each BRANCHES-fold growth beyond CELL_ROWS vectors in a cell
CELL_ROWS = 20_000  # vectors of one cell that one task compares with the queries
QUERY_ROWS = 20_000  # queries that it compares them with
RECALL = 0.97


@dataclass
class ClusterTree:
    """Centres of each level; the children of node i are nodes i * BRANCHES and on, one level down."""

    levels: list[np.ndarray]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector, down the nearest centres."""
        node = np.zeros(len(vectors), dtype=np.int64)
        for centres in self.levels:
            children = node[:, None] * BRANCHES + np.arange(BRANCHES)
            gaps = np.stack([((vectors - centres[children[:, k]]) ** 2).sum(axis=1) for k in range(BRANCHES)], axis=1)
            node = node * BRANCHES + np.argmin(gaps, axis=1)
        return node

    def visit(self, query: np.ndarray, count: int) -> list[int]:
        """The first ``count`` cells, best first: the queue always opens the node of largest inner product."""
        scores = [-(np.where(np.isfinite(centres), centres, 0) @ query) for centres in self.levels]
        queue, found = [(0.0, 0, 0)], []
        while queue and len(found) < count:
            _, level, node = heapq.heappop(queue)
            if level == len(self.levels):
                found.append(node)
                continue
            for child in range(node * BRANCHES, (node + 1) * BRANCHES):
                if np.isfinite(self.levels[level][child, 0]):  # others have no vectors
                    heapq.heappush(queue, (float(scores[level][child]), level + 1, child))
        return found


def tree_levels(vectors: int) -> int:
    """Levels that keep cells of so many vectors within CELL_ROWS on average, as far as LEVELS allows."""
    fewest, most = LEVELS
    return next((levels for levels in range(fewest, most) if vectors <= CELL_ROWS * BRANCHES**levels), most)


def fit_tree(sample: np.ndarray, levels_wanted: int = LEVELS[0], seed: int = 0) -> ClusterTree:
    random = np.random.default_rng(seed)
    node, levels = np.zeros(len(sample), dtype=np.int64), []
    for level in range(levels_wanted):
        centres = np.full((BRANCHES ** (level + 1), sample.shape[1]), np.inf)
        for parent in range(BRANCHES**level):
            rows = np.flatnonzero(node == parent)
            points = sample[rows]
            if not len(points):
                continue
            chosen = points[random.permutation(len(points))[:BRANCHES]]
            for _ in range(10):
                nearest = np.argmin((chosen**2).sum(axis=1) - 2 * points @ chosen.T, axis=1)
                chosen = np.stack([points[nearest == k].mean(axis=0) if (nearest == k).any() else chosen[k] for k in range(len(chosen))])
            centres[parent * BRANCHES : parent * BRANCHES + len(chosen)] = chosen
            node[rows] = parent * BRANCHES + np.argmin((chosen**2).sum(axis=1) - 2 * points @ chosen.T, axis=1)
        levels.append(centres)
    return ClusterTree(levels)


def calibrated_visits(tree: ClusterTree, sample: np.ndarray, neighbours: int, recall: float) -> int:
    """Fewest cells to visit so that sampled queries find ``recall`` of their true neighbours."""
    cells, total = tree.cells(sample), BRANCHES ** len(tree.levels)
    needed = []
    for i in range(0, len(sample), max(1, len(sample) // SAMPLE_QUERIES)):
        scores, others = np.delete(sample @ sample[i], i), np.delete(cells, i)
        if len(scores):
            best = others[scores >= np.sort(scores)[-min(neighbours, len(scores))] - 1e-12]
            place = {cell: rank for rank, cell in enumerate(tree.visit(sample[i], total))}
            ranks = [place.get(cell, total) + 1 for cell in best.tolist()]
            # Which of those that tie with the last one count depends on their ids, so the cells of all must be seen.
            needed += ranks if len(ranks) <= neighbours else [max(ranks)] * neighbours
    return int(min(total, np.quantile(needed, recall, method="higher"))) if needed else total


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = 20, recall: float = RECALL) -> DataFrame:
    """The ``neighbours`` rows of largest inner product for each query: query_id, rank, vec_id, score.

    Both inputs have vec_id and embedding; a query is not its own neighbour. Equal
    scores rank by smaller vec_id. Vectors that are null, zero, of another length
    than most, or hold nulls or non-finite numbers take no part, nor do rows without an id.
    """
    spark = vectors.sparkSession
    usable = "vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    vectors, queries = (rows.select("vec_id", F.col("embedding").cast("array<double>")).where(usable) for rows in (vectors, queries))
    # No query can need more than neighbours + 1 of the rows that share a vector (one may be itself).
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = vectors.withColumn("place", place).where(F.col("place") <= neighbours + 1).groupBy("embedding").agg(
        F.sort_array(F.collect_set("vec_id")).alias("ids"))
    levels = tree_levels(vectors.count())
    cells = BRANCHES**levels
    sample = [row.embedding for row in distinct.select("embedding").orderBy(F.xxhash64("embedding")).limit(max(SAMPLE_ROWS, CELL_SAMPLE * cells)).collect()]
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sizes = [len(x) for x in sample]
    size = max(set(sizes), key=lambda n: (sizes.count(n), n))
    points = np.array([x for x in sample if len(x) == size])
    tree = fit_tree(points, levels)
    visits = calibrated_visits(tree, points, neighbours, recall)

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)

    def to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tree.cells(matrix(batch.column("embedding"))))],
                                                 names=["embedding", "ids", "cell"])

    def to_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [tree.visit(query, visits) for query in matrix(batch.column("embedding"))] if batch.num_rows else []
            owner = pa.array(np.repeat(np.arange(len(cells)), [len(x) for x in cells]).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(owner), batch.column("embedding").take(owner), pa.array([c for x in cells for c in x], pa.int64())],
                names=["query_id", "query", "cell"])

    fits = F.size("embedding") == size
    indexed = distinct.where(fits).mapInArrow(to_cells, "embedding array<double>, ids array<long>, cell long")
    asked = queries.where(fits).mapInArrow(to_visits, "query_id long, query array<double>, cell long")

    def divided(rows: DataFrame, most: int) -> Column:
        """Into how many parts each cell's rows are divided, so that none has many more than ``most``."""
        counts = {row.cell: row["count"] for row in rows.groupBy("cell").count().collect()}
        return F.get(F.lit([1 + counts.get(cell, 0) // most for cell in range(cells)]), F.col("cell").cast("int"))

    parts, blocks = divided(indexed, CELL_ROWS), divided(asked, QUERY_ROWS)
    indexed = indexed.withColumn("part", F.pmod(F.xxhash64("embedding"), parts).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), blocks).cast("int")).withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))

    def compare(found: pa.Table, wanted: pa.Table) -> pa.Table:
        rows: list[tuple[int, int, float]] = []
        if found.num_rows and wanted.num_rows:
            stored, ids = matrix(found.column("embedding").combine_chunks()), found.column("ids").to_pylist()
            ask, names = matrix(wanted.column("query").combine_chunks()), wanted.column("query_id").to_pylist()
            for start in range(0, len(ask), 256):
                scores = ask[start : start + 256] @ stored.T
                place = max(0, len(stored) - neighbours - 1)
                least = np.partition(scores, place, axis=1)[:, place]
                least -= 1e-9 * np.abs(scores).max(axis=1)  # rows that tie with the last one may differ by rounding here
                for name, query, near_enough in zip(names[start:], ask[start : start + 256], scores >= least[:, None]):
                    columns = np.flatnonzero(near_enough)
                    exact = (stored[columns] * query).sum(axis=1)  # the same sum for a pair wherever it is computed
                    near = sorted((-score, id) for score, column in zip(exact.tolist(), columns.tolist()) for id in ids[column] if id != name)
                    rows += [(name, id, -score) for score, id in near[:neighbours]]
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else ((), (), ()), (pa.int64(), pa.int64(), pa.float64()))],
                        names=["query_id", "vec_id", "score"])

    near = indexed.groupBy("cell", "part", "block").cogroup(asked.groupBy("cell", "part", "block")).applyInArrow(compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.distinct().withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), neighbours=20)
