"""Phrase collocations against a plain count, on small made-up texts with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from capledger.llm import phrases

WORDS = "the cat sat on a mat New York is É été the the ox".split()


def made_up_texts():
    pick = random.Random(3)
    texts = [" ".join(pick.choice(WORDS) + pick.choice(["", "", "", ",", ".", "\n", "  ", "\t"]) for _ in range(pick.randrange(60))) for _ in range(120)]
    rows = [(text, pick.choice(["en", "de", None])) for text in texts]
    return [*rows, *rows[:20], (None, "en"), ("", "en"), (" .,\n", "fr"), ("x" * 3000 + " yes" * 500, "en"), ("one", None)]


def plain(rows, top, longest, least):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, times in counts.items():
        found = {phrase: a for phrase, a in times.items() if len(phrase) > 1 and a >= least}
        ranked = []
        for phrase, a in found.items():
            if any(len(other) > len(phrase) and 100 * b >= 50 * a and f" {' '.join(phrase)} " in f" {' '.join(other)} " for other, b in found.items()):
                continue
            score, k = min((1000000 * a * a // (times[phrase[:k]] * times[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), times[phrase[:k]], times[phrase[k:]]))
        result += [(lang, place + 1, phrase.decode(), -a, l, r, total[lang], -score)
                   for place, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(result)


@pytest.mark.parametrize("top, longest, least", [(2000, 3, 10), (5, 3, 10), (2000, 4, 5), (2000, 2, 1)])
def test_collocations(spark, top, longest, least):
    rows = made_up_texts()
    documents = spark.createDataFrame([(*row, 1, "old") for row in rows], "text string, lang string, rank long, phrase string")
    found = phrases.collocations(documents, top, longest, least).collect()
    assert found and sorted(map(tuple, found)) == plain(rows, top, longest, least)


def test_no_phrases(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert phrases.collocations(empty).collect() == []
    assert phrases.collocations(spark.createDataFrame([(None, None), ("", "en")], empty.schema)).collect() == []


def test_shared_slots_lose_nothing(spark, monkeypatch):
    """Where every slot is frequent nothing is padded early, and the result stays the same."""
    documents = spark.createDataFrame(made_up_texts(), "text string, lang string")
    expected = phrases.collocations(documents).collect()
    monkeypatch.setattr(phrases, "frequent_slots", lambda *_: phrases.np.full(2**phrases.SLOT_BITS >> 3, 255, dtype=phrases.np.uint8))
    assert sorted(phrases.collocations(documents).collect()) == sorted(expected)
