"""Quality rules: a learned decision list over text statistics, as ordered Spark conditions.

Rules are found by sequential covering. A rule grows by the threshold that best
separates poor texts from good ones, is pruned back on rows it hasn't seen, and is
kept if it holds there too; the texts it catches are set aside and the next rule
is sought. What results is a CASE expression that a person can read and change.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import add_columns
from .quality import labelled_sample
from .words import WORD_BYTE, mix, span_hashes, split_words

REPEAT_WINDOW = 8  # words
TRAINING_ROWS = 20_000  # labelled texts that rules are learnt from
SYMBOLS = b"#*$%&|<>"
SURE = 0.95  # share of poor texts among those that a rule catches, on rows it hasn't seen

# What rules may test, as Spark SQL over the statistics; ratios hold for texts of any length, and are null without words.
MEASURES = tuple(f"try_divide({count}, n_words)" for count in ("n_symbols", "n_upper", "n_dup_lines", "n_repeat_words", "word_chars"))

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_IS_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def text_statistics(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """Counts per text: words, their characters, symbols, ASCII capitals, repeated lines and repeated words."""
    words = split_words(batch.column("text"))
    names, text, size = words.hashes(), words.text_index(), len(words.counts)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[words.offsets])

    starts = np.flatnonzero(np.arange(len(names)) + REPEAT_WINDOW <= words.first[1:][text])
    windows = span_hashes(names, starts, starts + REPEAT_WINDOW) ^ mix(text[starts].astype(np.uint64))
    ordered = np.sort(windows)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    change = np.zeros(len(names) + 1, dtype=np.int64)
    starts = starts[np.isin(windows, twice)]
    change[starts] += 1
    change[starts + REPEAT_WINDOW] -= 1
    repeated = np.bincount(text[np.cumsum(change[:-1]) > 0], minlength=size)
    lines = [[line for line in (value or "").split("\n") if line.strip(" \t\r\x0b\x0c")] for value in batch.column("text").to_pylist()]
    counts = {
        "n_words": words.counts,
        "word_chars": per_text(WORD_BYTE[words.data] & _STARTS_CHARACTER[words.data]),
        "n_symbols": per_text(_IS_SYMBOL[words.data]),
        "n_dup_lines": np.array([len(found) - len(set(found)) for found in lines]),
        "n_repeat_words": repeated,
        "n_upper": per_text(_IS_UPPER[words.data]),
    }
    return {name: pa.array(values.astype(np.int64)) for name, values in counts.items()}


STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_upper long"


@dataclass(frozen=True)
class Test:
    """One threshold on a measure."""

    measure: int
    above: bool
    limit: float

    def holds(self, values: np.ndarray) -> np.ndarray:
        return values[:, self.measure] >= self.limit if self.above else values[:, self.measure] < self.limit

    def sql(self) -> str:
        return f"{MEASURES[self.measure]} {'>=' if self.above else '<'} {self.limit!r}D"


Rule = tuple[Test, ...]


def _caught(rule: Rule, values: np.ndarray) -> np.ndarray:
    caught = np.ones(len(values), dtype=bool)
    for test in rule:
        caught &= test.holds(values)
    return caught


def _best_test(values: np.ndarray, poor: np.ndarray) -> tuple[float, Test | None]:
    """The threshold with the largest gain in information about poor texts, weighed by how many it keeps."""
    base = np.log2(max(poor.mean(), 1e-9))
    best: tuple[float, Test | None] = (0.0, None)
    for measure in range(values.shape[1]):
        order = np.argsort(values[:, measure], kind="stable")
        ordered, hits = values[order, measure], np.cumsum(poor[order])
        cuts = np.flatnonzero(ordered[1:] > ordered[:-1]) + 1
        for above in (False, True):
            kept = len(order) - cuts if above else cuts
            found = hits[-1] - hits[cuts - 1] if above else hits[cuts - 1]
            gains = found * (np.log2(np.maximum(found / kept, 1e-9)) - base)
            if len(gains) and gains.max() > best[0] + 1e-9:
                cut = cuts[int(np.argmax(gains))]
                best = float(gains.max()), Test(measure, above, float((ordered[cut] + ordered[cut - 1]) / 2))
    return best


def learn_rules(values: np.ndarray, poor: np.ndarray, most: int = 12) -> list[Rule]:
    """Rules that catch poor texts, in the order found; fewer than 5 poor texts teach nothing.

    ``values`` has a row per text and a column per measure.
    """
    rules: list[Rule] = []
    misses = 0
    for turn in range(most):
        if poor.sum() < 5 or misses == 3:  # each of three ways to set rows aside has failed
            break
        unseen = (np.arange(len(poor)) + turn) % 3 == 0
        rule: Rule = ()
        inside = ~unseen
        while poor[inside].any() and not poor[inside].all() and len(rule) < 4:
            gain, test = _best_test(values[inside], poor[inside])
            if test is None:
                break
            rule = (*rule, test)
            inside &= test.holds(values)

        def worth(candidate: Rule) -> float:
            caught = _caught(candidate, values[unseen])
            return (2 * poor[unseen][caught].sum() - caught.sum()) / max(1, caught.sum())

        rule = max((rule[:n] for n in range(len(rule), 0, -1)), key=worth, default=())
        caught = _caught(rule, values)
        if not rule or poor[caught & unseen].sum() < SURE * max(1, (caught & unseen).sum()) or poor[caught].sum() < SURE * caught.sum():
            misses += 1
            continue
        misses = 0
        rules.append(rule)
        values, poor = values[~caught], poor[~caught]
    return rules


def verdict(rules: list[Rule]) -> Column:
    """Whether a text is kept: false at the first rule that catches it, true if none does."""
    if not rules:
        return F.lit(True)
    conditions = [" AND ".join(test.sql() for test in rule) for rule in rules]
    return F.expr(f"CASE {' '.join(f'WHEN {condition} THEN false' for condition in conditions)} ELSE true END")


def base_failed() -> Column:
    """Texts under 20 words, or with over 30 % of their words in repeated windows."""
    return F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")


def fit_rules(labelled: DataFrame) -> list[Rule]:
    """Rules from rows with doc_id, text and ``quality``; those that fail the base rules are left out.

    At most ``TRAINING_ROWS`` rows should come in.
    """
    rows = add_columns(labelled.select("doc_id", "quality", "text"), text_statistics, STATISTICS, drop=("text",)).where(
        ~base_failed()).select("doc_id", "quality", *(F.expr(measure) for measure in MEASURES)).orderBy("doc_id").collect()
    values = np.array([row[2:] for row in rows], dtype=np.float64).reshape(-1, len(MEASURES))
    return learn_rules(values, np.array([row.quality == 0 for row in rows], dtype=bool))


def with_verdict(documents: DataFrame, rules: list[Rule], drop: tuple[str, ...] = ()) -> DataFrame:
    """``documents`` with their text statistics, ``base_failed`` and ``kept``.

    Null and empty texts have no words and fail the base rules. Input columns
    named like the new ones are replaced.
    """
    measured = add_columns(documents, text_statistics, STATISTICS, drop=drop)
    return measured.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & verdict(rules))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document and whether the learned rules keep it."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    rules = fit_rules(labelled_sample(documents, spark.read.parquet(f"{root}/labels.parquet"), TRAINING_ROWS))
    return with_verdict(documents, rules, drop=("text",)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_upper")
