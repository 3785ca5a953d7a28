"""Vector codes and exact top products against plain definitions, on small made-up vectors."""

from __future__ import annotations

import hashlib
from collections import Counter

import duckdb
import numpy as np
import pytest

from capledger.llm import codes, topk

SCHEMA = "vec_id long, embedding array<float>, label int"
ODD = [(900, None, 1), (901, [0.5] * 15 + [None], 1), (902, [0.5] * 15 + [float("nan")], 2), (903, [0.5] * 15 + [float("-inf")], None)]


def made_up_vectors(count, size=16, seed=5):
    random = np.random.default_rng(seed)
    values = (random.normal(size=(count, size)) * random.choice([0.05, 0.3], (count, 1))).astype(np.float32)
    values[count // 2 : count // 2 + count // 5] = values[0]  # a large group of copies
    return [(i * 5, row.tolist(), None if i % 7 == 0 else i % 3) for i, row in enumerate(values)]


@pytest.mark.parametrize("count", [400, 20, 9, 1])
def test_vector_codes(spark, tmp_path, count):
    rows = made_up_vectors(count)
    spark.createDataFrame([*ODD, *rows], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    points = np.floor(np.array([row[1] for row in rows], dtype=np.float64) * 4096).astype(np.int64).reshape(count, 8, 2)
    books = points[:16].transpose(1, 0, 2).copy()
    for _ in range(6):
        code = ((points[:, :, None] - books) ** 2).sum(axis=3).argmin(axis=2)
        for part in range(8):
            for entry in set(code[:, part]):
                books[part, entry] = points[code[:, part] == entry, part].sum(axis=0) // (code[:, part] == entry).sum()
    gaps = ((points[:, :, None] - books) ** 2).sum(axis=3)
    code, error, by_label = gaps.argmin(axis=2), gaps.min(axis=2).sum(axis=1), Counter()
    for row, lost in zip(rows, error.tolist()):
        by_label[row[2]] += lost
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    expected = [(row[0], "".join(f"{entry:02x}" for entry in line), lost, by_label[row[2]], digest) for row, line, lost in zip(rows, code.tolist(), error.tolist())]
    assert sorted(map(tuple, codes.vector_codes(spark, str(tmp_path)).collect())) == expected


def test_bounds_save_comparisons():
    """Later rounds compare only some parts with all entries, and still give each its nearest one."""
    points = np.random.default_rng(1).integers(-900, 900, (3000, 2, 4))
    books = codes.Codebooks(points[:8].transpose(1, 0, 2).copy())
    code, measured, near, far = np.zeros((3000, 2), np.int32), np.full((3000, 2), -1, np.int32), np.zeros((3000, 2)), np.zeros((3000, 2))
    compared = []
    for _ in range(12):
        compared.append(books.assign(points, code, measured, near, far).mean())
        assert (code == ((points[:, :, None] - books.rounds[-1]) ** 2).sum(axis=3).argmin(axis=2)).all()
        books.rounds.append(np.stack([np.stack([points[code[:, part] == entry, part].sum(axis=0) // max(1, (code[:, part] == entry).sum())
                                                for entry in range(8)]) for part in range(2)]))
    assert compared[0] == 1 and compared[-1] < 0.5


def test_large_components_stop_the_job(spark):
    with pytest.raises(Exception, match="too large"):
        codes.compressed(spark.createDataFrame([(1, [1e9] * 8, 0)], SCHEMA)).collect()


@pytest.mark.parametrize("block_rows", [topk.BLOCK_ROWS, 60])
def test_top_products(spark, tmp_path, monkeypatch, block_rows):
    monkeypatch.setattr(topk, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(topk, "QUERY_ROWS", 7)
    path = f"{tmp_path}/embeddings.parquet"
    spark.createDataFrame([*ODD, *made_up_vectors(400)], SCHEMA).write.parquet(path)
    duck = duckdb.connect()
    duck.execute(f"CREATE VIEW embeddings AS SELECT * FROM read_parquet('{path}/*.parquet')")
    expected = duck.execute(topk.TOP_PRODUCTS_SQL).fetchall()
    assert len(expected) == 200
    assert sorted(map(tuple, topk.embedding_top_products(spark, str(tmp_path)).collect())) == sorted(expected)


def test_few_large_and_odd_points(spark):
    points = spark.createDataFrame([(1, [1 << 30, 3]), (2, [-(1 << 30), 3]), (3, [0, 0]), (4, None), (5, [1]), (6, [1, None]), (None, [1, 1])],
                                   "vec_id long, point array<long>")
    found = topk.top_products(points, points.where("vec_id IN (3, 2)").unionAll(points.where("vec_id = 3")), count=5).collect()
    assert sorted(map(tuple, found)) == [(2, 1, 3, 0), (2, 2, 1, 9 - (1 << 60)), (3, 1, 1, 0), (3, 2, 2, 0)]
    assert topk.top_products(points.limit(0), points).collect() == []
    assert topk.top_products(points, points.limit(0)).collect() == []


def test_empty_table(spark, tmp_path):
    spark.createDataFrame(ODD, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert codes.vector_codes(spark, str(tmp_path)).collect() == []
    assert topk.embedding_top_products(spark, str(tmp_path)).collect() == []
