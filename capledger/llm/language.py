"""Language identification in two steps: the family first, then the language within it.

Unrelated languages differ in most letter sequences, related ones in few. A
linear support vector machine per family finds the family; within it, one for
each pair of languages looks only at what tells those two apart.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .frames import add_columns, among_lowest
from .linear import fit_hinge
from .words import text_bytes

# Families of languages by ISO 639-1 code. A language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
}
FEATURES = 1 << 12  # hashed sequences of three bytes
ROWS_PER_LANGUAGE = 1000  # texts of each language that a model learns from
UNDETERMINED = "und"

_SIGNS = np.arange(256, dtype=np.uint32)
_SIGNS[[c for c in range(128) if not chr(c).isalpha()]] = 0  # all that parts words is alike


def _sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed three-byte sequences of all lower-cased texts, where each text's begin, and how many it has."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    signs = np.append(_SIGNS[data], np.zeros(2, dtype=np.uint32))
    found = (signs[:-2] << 16 | signs[1:-1] << 8 | signs[2:]) * np.uint32(2654435761) >> np.uint32(32 - 12)
    return found, offsets[:-1], np.diff(offsets)


def profiles(texts: pa.Array) -> np.ndarray:
    """Share of each feature in each text."""
    found, starts, sizes = _sequences(texts)
    counts = np.stack([np.bincount(found[a : a + n], minlength=FEATURES) for a, n in zip(starts, sizes)])
    return (counts / np.maximum(sizes, 1)[:, None]).astype(np.float32)


@dataclass
class LanguageModel:
    """Weights over feature shares: one row per family, and one per pair of languages of a family."""

    families: list[list[str]]
    family_weights: np.ndarray
    pairs: list[tuple[str, str]]
    pair_weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        found, starts, sizes = _sequences(texts)
        some = sizes > 0
        shares = np.zeros((len(sizes), len(self.family_weights) + len(self.pair_weights)))
        for column, weights in enumerate([*self.family_weights, *self.pair_weights]):
            if some.any():
                shares[some, column] = np.add.reduceat(weights[found], starts[some]) / sizes[some]
            shares[:, column] += weights[-1]
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_pylist()
        languages, scores = [], np.zeros(len(sizes))
        for i, row in enumerate(shares):
            if not letters[i] or not self.families:
                languages.append(UNDETERMINED)
                continue
            family = int(np.argmax(row[: len(self.families)]))
            wins = dict.fromkeys(self.families[family], 0.0)
            nearest = row[family] if len(self.families) > 1 else np.inf
            for (one, other), margin in zip(self.pairs, row[len(self.families) :]):
                if one in wins and other in wins:
                    wins[one if margin >= 0 else other] += 1 + min(abs(margin), 1) / 1000
                    nearest = min(nearest, abs(margin))
            languages.append(max(sorted(wins), key=wins.get))
            scores[i] = 1 / (1 + np.exp(-np.clip(3 * nearest, -30, 30)))
        return languages, scores


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """A model from rows with doc_id, text and lang; rows lacking any of them are left out.

    It learns from up to ``ROWS_PER_LANGUAGE`` texts of each language, picked by
    the hash of their ids, so what reaches the driver doesn't grow with the table.
    """
    known = labelled.where("lang IS NOT NULL AND doc_id IS NOT NULL AND text IS NOT NULL")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    totals = known.groupBy("lang").agg(F.count("*").alias("total"))  # a row per language, like the model
    candidates = known.select("doc_id", "lang").join(F.broadcast(totals), "lang").where(
        among_lowest("doc_id", ROWS_PER_LANGUAGE, F.col("total")))
    chosen = candidates.withColumn("place", place).where(F.col("place") <= ROWS_PER_LANGUAGE).select("doc_id")

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"profile": pa.array([row.astype(np.float16).tobytes() for row in profiles(batch.column("text")) * 1024], pa.binary())}

    picked = known.select("doc_id", "lang", "text").join(F.broadcast(chosen.distinct()), "doc_id", "left_semi")
    rows = add_columns(picked, compute, "profile binary", drop=("text",)).orderBy("doc_id", "lang").collect()
    shares = np.array([np.frombuffer(row.profile, dtype=np.float16) for row in rows], dtype=np.float32).reshape(-1, FEATURES) / 1024
    langs = np.array([row.lang for row in rows], dtype=object)
    family_of = {lang: family for family, members in FAMILIES.items() for lang in members}
    groups: dict[str, list[str]] = {}
    for lang in sorted(set(langs)):
        groups.setdefault(family_of.get(lang, lang), []).append(lang)
    families = list(groups.values())
    scale = 1 / np.sqrt(shares.mean(axis=0) + 1e-5) if len(rows) else np.ones(FEATURES)

    def fit(one: list[str], other: list[str]) -> np.ndarray:
        use = np.flatnonzero(np.isin(langs, one + other))
        everything = np.arange(FEATURES)
        weights = fit_hinge([(everything, shares[i] * scale) for i in use], np.where(np.isin(langs[use], one), 1, -1), FEATURES)
        return np.append(weights[:-1] * scale, weights[-1])

    every = sorted(set(langs))
    pairs = [pair for family in families for pair in combinations(family, 2)]
    return LanguageModel(
        families, np.array([fit(family, [x for x in every if x not in family]) for family in families]).reshape(-1, FEATURES + 1),
        pairs, np.array([fit([one], [other]) for one, other in pairs]).reshape(-1, FEATURES + 1))


def with_language(documents: DataFrame, model: LanguageModel, drop: tuple[str, ...] = ()) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` from 0 to 1, judged by the whole text alone.

    A null text, one without a letter, or a model that has learnt nothing gives
    ``und`` and 0. Input columns named like the new ones are replaced.
    """

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        languages, scores = model.predict(batch.column("text"))
        return {"lang_pred": pa.array(languages, pa.string()), "score": pa.array(scores, pa.float64())}

    return add_columns(documents, compute, "lang_pred string, score double", drop=drop)


def held_out(of: int, remainder: int):
    """Whether a row is kept from learning: the CRC-32 of its id as text leaves ``remainder``."""
    return F.crc32(F.col("doc_id").cast("string")) % of == remainder


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of the labelled ones."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_languages(documents.where(~held_out(4, 2)))
    rows = documents.select("doc_id", F.coalesce(held_out(4, 2), F.lit(False)).alias("held_out"), "text")
    return with_language(rows, model, drop=("text",))
