"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline

from .test_text_operators import word_list


def test_one_row_of_each_group_stays(spark, tmp_path):
    first, second, third, fourth, fifth = (" ".join(word_list(seed, 60)) for seed in range(20, 25))
    rows = [(1, first), (1, first), (None, first),  # one id on several copies
            (2, second), (2, third),  # one id on different texts
            (None, fourth), (None, fourth), (None, fifth)]  # copies and a single text without ids
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    kept = corpus_pipeline.one_of_each_group(spark, spark.read.parquet(f"{tmp_path}/docs"), "").collect()
    assert Counter(map(tuple, kept)) == Counter([(1, first), (2, second), (2, third), (None, fourth), (None, fifth)])
