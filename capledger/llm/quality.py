"""Quality classifier: n-gram indicators scaled by class log-count ratios, under a linear margin.

The indicators are single words, pairs of words, and runs of three word shapes
(letter case, last sign, and whether the word repeats the one before it). Shapes
let the model see shouting, table rows or repetition in words that it never met.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import add_columns, among_lowest
from .language import held_out
from .linear import fit_hinge, fit_probability
from .words import mix, split_words

FEATURES = 1 << 18
TRAINING_ROWS = 6000  # labelled texts that a model learns from
ACCEPTED = 0.3  # lowest score of a text that counts as good

_UPPER = np.zeros(256, dtype=np.int64)
_UPPER[65:91] = 1
_LOWER = np.zeros(256, dtype=np.int64)
_LOWER[97:123] = 1
_LAST = np.full(256, 7, dtype=np.uint64)  # kind of a word's last byte: other signs
for _kind, _bytes in enumerate((range(48, 58), range(65, 91), [*range(97, 123), *range(128, 256)], b".", b",;:", b"!?", b"|")):
    _LAST[list(_bytes)] = _kind


def indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of all texts, text after text, and where each text's begin (one end more)."""
    words = split_words(texts)
    names, text = words.hashes(), words.text_index()
    if not len(names):
        return np.zeros(0, dtype=np.int64), np.zeros(len(words.counts) + 1, dtype=np.int64)
    upper, lower = (np.add.reduceat(np.append(table[words.data], 0), np.stack([words.starts, words.ends], 1).ravel())[::2]
                    for table in (_UPPER, _LOWER))
    follows = text[1:] == text[:-1]
    again = np.append(False, (names[1:] == names[:-1]) & follows)
    shape = (np.where(upper == 0, 0, np.where((lower == 0) & (upper > 1), 2, 1)).astype(np.uint64) * np.uint64(8)
             + _LAST[words.data[words.ends - 1]]) * np.uint64(2) + again.astype(np.uint64)
    two, three = np.flatnonzero(follows), np.flatnonzero(follows[1:] & follows[:-1])
    hashed = np.concatenate([names, mix(names[two] * np.uint64(3) + names[two + 1]),
                             mix((shape[three] << np.uint64(12) | shape[three + 1] << np.uint64(6) | shape[three + 2]) + np.uint64(1))])
    owner = np.concatenate([text, text[two], text[three]])
    found = np.unique(owner * FEATURES + (hashed % np.uint64(FEATURES)).astype(np.int64))
    return found % FEATURES, np.searchsorted(found, np.arange(len(words.counts) + 1) * FEATURES)


@dataclass
class QualityModel:
    """Log-count ratio and weight of each feature, and how margins become probabilities."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    shift: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        features, cuts = indicators(texts)
        ratios = np.append(self.ratios[features], 0)
        some = cuts[:-1] < cuts[1:]
        margins = np.full(len(cuts) - 1, self.weights[-1])
        if some.any():
            sums, squares = (np.add.reduceat(values, cuts[:-1][some]) for values in (ratios * np.append(self.weights[features], 0), ratios**2))
            margins[some] += sums / np.sqrt(np.maximum(squares, 1e-12))
        return margins

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.shift, -30, 30)))


def fit_quality(labelled: DataFrame) -> QualityModel:
    """A model from rows with text and ``quality`` (1 good, 0 not); at most ``TRAINING_ROWS`` should come in.

    Without rows of both kinds every text gets the same score.
    """

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        features, cuts = indicators(batch.column("text"))
        return {"features": pa.array([features[a:b].astype("<u4").tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())}

    rows = add_columns(labelled.select("doc_id", "quality", "text"), compute, "features binary", drop=("text",)).orderBy("doc_id").collect()
    good = np.array([row.quality == 1 for row in rows], dtype=bool)
    if good.all() or not good.any():
        return QualityModel(np.zeros(FEATURES), np.zeros(FEATURES + 1), 0.0, 3.0 if good.any() or not len(good) else -3.0)
    found = [np.frombuffer(row.features, dtype="<u4").astype(np.int64) for row in rows]

    def ratios(use: np.ndarray) -> np.ndarray:
        counts = [np.bincount(np.concatenate([found[i] for i in use if good[i] == kind] or [np.zeros(0, dtype=np.int64)]), minlength=FEATURES) + 1.0
                  for kind in (True, False)]
        sizes = [max(1, int((good[use] == kind).sum())) for kind in (True, False)]
        return np.log(counts[0] / (sizes[0] + 2)) - np.log(counts[1] / (sizes[1] + 2))

    def fit(use: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ratio = ratios(use)
        inputs = [(found[i], ratio[found[i]] / max(np.linalg.norm(ratio[found[i]]), 1e-6)) for i in use]
        return ratio, fit_hinge(inputs, np.where(good[use], 1, -1), FEATURES)

    every = np.arange(len(rows))
    margins = np.zeros(len(rows))
    for fold in range(3):  # probabilities are fitted to margins of texts that the weights haven't seen
        ratio, weights = fit(every[every % 3 != fold])
        for i in every[every % 3 == fold]:
            values = ratio[found[i]]
            margins[i] = weights[found[i]] @ values / max(np.linalg.norm(values), 1e-6) + weights[-1]
    return QualityModel(*fit(every), *fit_probability(margins, good))


def with_quality(documents: DataFrame, model: QualityModel, drop: tuple[str, ...] = ()) -> DataFrame:
    """``documents`` with ``score``, how likely the whole text is good, from 0 to 1.

    Null and empty texts get the score of a text without any indicator. An input
    column named ``score`` is replaced.
    """

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"score": pa.array(model.scores(batch.column("text")))}

    return add_columns(documents, compute, "score double", drop=drop)


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Documents with a quality label, at most ``rows`` of them, picked by the hash of their ids."""
    graded = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = graded.where(among_lowest("doc_id", rows, graded.count())).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labelled ones."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out(5, 0))
    model = fit_quality(labelled_sample(documents, labels, TRAINING_ROWS))
    rows = documents.select("doc_id", F.coalesce(held_out(5, 0), F.lit(False)).alias("held_out"), "text")
    return with_quality(rows, model, drop=("text",)).withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
