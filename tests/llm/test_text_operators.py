"""The text operators against plain definitions, on small made-up texts with odd rows."""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from capledger.llm import bpe, html, language, neighbours, packing, quality, recompression, rules, sharding, simhash
from capledger.llm.components import components
from capledger.llm.frames import among_lowest
from capledger.session import saved

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, lang string, kept_text string, shard int, score double"


def word_list(seed: int, count: int) -> list[str]:
    random = np.random.default_rng(seed)
    return ["".join(random.choice(list("abcdeéß"), 5)) for _ in range(count)]


PASSAGE = word_list(1, 70)
TEXTS = [
    " ".join(word_list(2, 30) + PASSAGE), " ".join(PASSAGE + word_list(3, 200)), " ".join(word_list(4, 120)), " ".join(word_list(4, 120)),
    " ".join([*word_list(4, 119), "other"]), "same " * 300, "same\n" * 180, None, "", " \n\t ", "one", "One", "12 34", "Tab\tand\x1cunit", "x" * 5000,
]


@pytest.fixture(scope="module")
def documents(spark):
    """Texts with nulls, copies, ties, very long words and columns named like the operators' own."""
    rows = [(i, text, "en", "old", 7, 0.5) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], (None, TEXTS[0], None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages(documents, nothing):
    first = {}
    for i, text in enumerate(TEXTS):
        words = split(text)
        for start in range(len(words) - 49):
            first.setdefault(tuple(words[start : start + 50]), i)
    expected = {None: " ".join(split(TEXTS[0]))}
    for i, text in enumerate(TEXTS):
        words = split(text)
        gone = {j for start in range(len(words) - 49) if first[tuple(words[start : start + 50])] < i for j in range(start, start + 50)}
        expected[i] = " ".join(word for j, word in enumerate(words) if j not in gone)
    rows = recompression.without_repeats(documents).collect()
    assert len(rows) == len(TEXTS) + 2
    assert all(row.kept_text == expected[row.doc_id] and row.lang in ("en", None) for row in rows)
    assert recompression.without_repeats(nothing).collect() == []


def test_near_duplicates(documents, nothing):
    marks = []
    for text in TEXTS:
        words = [re.sub("[A-Z]", lambda letter: letter[0].lower(), word) for word in split(text)]
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        marks.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
    group = list(range(len(marks)))
    for _ in marks:
        group = [min(group[j] for j, other in enumerate(marks) if (mark ^ other).bit_count() <= 4) for mark in marks]
    rows = simhash.near_duplicate_groups(documents).collect()
    assert len(rows) == len(TEXTS) + 2
    assert all((row.fingerprint % 2**64, row.component_id) == (marks[row.doc_id or 0], group[row.doc_id or 0]) for row in rows)
    assert simhash.near_duplicate_groups(nothing).collect() == []


def test_all_links_within_the_limit_are_found(spark):
    random = np.random.default_rng(0)
    base = random.integers(0, 2**63, 40).tolist()
    marks = sorted({mark ^ sum(1 << int(bit) for bit in random.choice(63, changed, replace=False)) for mark in base for changed in range(7)})
    found = simhash.fingerprint_links(spark.createDataFrame(list(enumerate(marks)), "id long, fingerprint long"), 4)
    expected = {(i, j) for i, one in enumerate(marks) for j, other in enumerate(marks) if i < j and (one ^ other).bit_count() <= 4}
    assert {tuple(sorted(row)) for row in found.collect()} == expected


def test_links_are_never_broadcast(spark):
    marks = spark.range(1000).select("id", F.xxhash64("id").alias("fingerprint"))
    plan = simhash.fingerprint_links(marks, 4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.fixture
def saved_plans(monkeypatch):
    """Final plans of all steps that near-duplicate groups save on their way."""
    plans = []

    def recorded(rows):
        result = saved(rows)
        plans.append(final_plan(rows))
        return result

    monkeypatch.setattr("capledger.llm.simhash.saved", recorded)
    monkeypatch.setattr("capledger.llm.components.saved", recorded)
    return plans


def final_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def test_near_duplicate_groups_are_never_broadcast(documents, saved_plans):
    groups = simhash.near_duplicate_groups(documents)
    assert groups.collect()
    assert final_plan(groups).count("SortMergeJoin") > 1
    assert not any("Broadcast" in plan for plan in [*saved_plans, final_plan(groups)])


def test_passes_over_links_are_never_broadcast(spark, saved_plans):
    chain = spark.range(20).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(row) for row in components(chain).collect()} == {(node, 0) for node in range(1, 21)}
    assert len(saved_plans) > 1 and all("SortMergeJoin" in plan for plan in saved_plans[1:])
    assert not any("Broadcast" in plan for plan in saved_plans)


def test_packing(documents, nothing):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    rows = packing.packed(packing.token_pieces(documents, path, 64, end_id=1, keep_ids=True), 64).collect()
    sequences, texts = defaultdict(list), defaultdict(dict)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
        texts[row.doc_id][row.start] = row.ids
        assert row.ids_crc32 == zlib.crc32(row.ids)
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 64
    tokenizer = packing.piece_encoder(path).tokenizer
    for i, text in enumerate(TEXTS):
        ids = np.frombuffer(b"".join(texts[i][start] for start in sorted(texts[i])), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    assert packing.packed(packing.token_pieces(nothing, path, 64, end_id=1), 64).collect() == []


def test_pieces_encode_like_the_tokenizer():
    encoder = packing.piece_encoder(os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    signs = [*map(chr, range(0x300)), *"''''sSTtlLdD12 \u2013\u2019\u2000\u3000\u03a3\u03c3e\u0301\u4e2d<|>", "<|endoftext|>", "'ll", "'S"]
    choose = random.Random(3).choices
    texts = ["", "'", "x" * 5000, *("".join(choose(signs, k=size % 40)) for size in range(4000))]  # made up for the test
    expected = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encoder.encode(texts) == [np.array(found.ids, dtype="<u4").tobytes() for found in expected]


def test_byte_pairs(documents):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    own = bpe.encoder(path)
    other = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    for row in bpe.encoded(documents, path).collect():
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == other.encode_ordinary(row.text or "")
        assert own.decode(row.ids).decode() == (row.text or "")


def test_shards(documents, nothing):
    rows = sharding.shuffled_shards(documents, shards=4).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert sorted(map(len, slots.values())) == [4, 4, 4, 5]
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert sharding.shuffled_shards(nothing, shards=4).collect() == []


def test_drawn_counts_follow_a_uniform_shuffle():
    draws = np.array([sharding.draw_counts([6, 2], 2, seed)[1, 0] for seed in range(3000)])
    assert np.allclose(np.bincount(draws) / 3000, [3 / 14, 8 / 14, 3 / 14], atol=0.04)  # hypergeometric: 2 of 8 rows, 4 places


def test_drawn_counts_of_billions_of_rows():
    counts = sharding.draw_counts([10**9, 7, 0, 10**9 + 5], 8, seed=1)
    assert counts.sum(axis=1).tolist() == [10**9, 7, 0, 10**9 + 5]
    assert counts.sum(axis=0).tolist() == [250_000_002] * 4 + [250_000_001] * 4
    assert 0 < np.abs(counts[0] - 125_000_000).max() < 100_000


def test_equal_lengths_share_sequences():
    slots = packing.plan_packs({300: 7000, 30: 100, 2048: 3}, 2048)
    assert slots.sequence.max() < 1175 and slots.offset.max() <= 2018


def test_equal_scores_rank_by_id_and_default_recall(spark):
    random = np.random.default_rng(6)
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(np.eye(300))], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [row.vec_id for row in found] == list(range(1, 21))
    points = random.normal(size=(3000, 16))
    table = spark.createDataFrame([(i, point.tolist()) for i, point in enumerate(points)], table.schema)
    hits = 0
    for row in neighbours.nearest(table, table.where("vec_id % 100 = 0")).collect():
        scores = points @ points[row.query_id]
        scores[row.query_id] = -np.inf
        hits += row.vec_id in np.argsort(-scores)[:20]
    assert hits >= 0.9 * 30 * 20


def test_neighbours(spark):
    random = np.random.default_rng(5)
    points = random.normal(size=(400, 8)).astype(np.float32).astype(float)
    rows = [(i, point.tolist()) for i, point in enumerate(points)] + [(i, points[0].tolist()) for i in range(400, 460)]
    odd = [(900, None), (901, [0.0] * 8), (902, [None] * 8), (903, [float("nan")] * 8), (None, points[1].tolist())]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), neighbours=5, recall=1.0).collect()
    expected = {}
    for i, query in rows[::20]:
        best = sorted((-round(float(np.dot(query, vector)), 9), j) for j, vector in rows if j != i)[:5]
        expected |= {(i, rank + 1): j for rank, (_, j) in enumerate(best)}
    hits = sum(expected.get((row.query_id, row.rank)) == row.vec_id for row in found)
    assert len(found) == len(expected) and hits >= 0.95 * len(expected)
    assert neighbours.nearest(table.limit(0), table.limit(0)).collect() == []


def test_page_text(spark):
    aside = "buy this thing now or miss the best offer ever"
    pages = [
        (1, "http://a.example/1", "<nav>Menu</nav><article><h1>Title &amp; more</h1><p>First <b>bo</b>ld.<p>Second<div class=comments>Nice!</div></article><footer>x</footer>"),
        (2, "http://a.example/2", f"<p>{aside}</p><p>" + " ".join(word_list(7, 40)) + "</p>"),
        (3, "http://a.example/3", f"<p>{aside}</p><p>" + " ".join(word_list(8, 40)) + "</p><script>var a = '</p>';</script>"),
        (4, None, None), (5, "", "<article>cut off in the mid"),
    ]
    rows = html.with_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {row.page_id: row.text for row in rows} == {
        1: "Title & more First bold. Second", 2: " ".join(word_list(7, 40)), 3: " ".join(word_list(8, 40)), 4: "", 5: "cut off in the mid"}


def test_short_pages_lose_long_menus_and_copies_stay(spark):
    menu, story, copied = (" ".join(word_list(seed, count)) for seed, count in ((30, 60), (31, 12), (32, 12)))
    texts = {1: f"{menu} {story}", 2: f"{menu} {copied}", 3: f"{menu} {copied}", 4: menu + " end"}
    pages = [(i, "http://a.example/", f"<p>{text}</p>") for i, text in texts.items()]
    pages += [(i, "http://b.example/", f"<p>{story}</p>") for i in (5, 6)]
    rows = html.with_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {row.page_id: row.text for row in rows} == {1: story, 2: copied, 3: copied, 4: "end", 5: story, 6: story}


@pytest.mark.parametrize("page", [
    "<div class='content-sidebar-wrap'><main>Story</main></div>",
    "<div class='sidebar'><main class='widget'>Story</main></div>",
    "<article class='post has-comments'>Story</article>",
    "<main><article class='post share'>Story</article></main>",
    "<article>Story<section class='comments'><article>Nice!</article></section></article>",
    "<article>Story</article><ol class='comment-list'><li><article class='comment-body'>Nice!</article></ol>",
    "<ol class='comment-list'><li><article>Nice!</article></ol><article class='social'>Story</article>",
])
def test_names_of_elements_do_not_hide_the_article(page):
    assert [text for main, text in html.page_blocks(page) if main] == ["Story"]


def test_teasers_images_and_bad_markup(spark):
    menu, story = " ".join(word_list(40, 30)), " ".join(word_list(41, 50))
    pages = [(1, f"<div>{menu}</div><article>A short teaser</article><p>{story}</p>"), (2, f"<div>{menu}</div><article>Whole wo<img src=x>rd article here.</article>"),
             (3, "<div><b>" * 20_000 + "deep" + "</i></span></b>" * 20_000), (4, "<i><div>" + "<b>" * 20_000 + "</i>" * 20_000 + "end")]
    rows = spark.createDataFrame([(i, "http://a.example/", page, "old") for i, page in pages], "page_id long, url string, html string, text string")
    started = time.monotonic()
    assert {row.page_id: row.text for row in html.with_main_text(rows).collect()} == {
        1: f"A short teaser {story}", 2: "Whole word article here.", 3: "deep", 4: "end"}
    assert time.monotonic() - started < 30
    assert html.with_main_text(rows.limit(0)).collect() == []


def test_rules_catch_what_the_labels_call_poor(documents):
    random = np.random.default_rng(3)
    values = random.random((600, len(rules.MEASURES)))
    poor = (values[:, 0] > 0.7) & (values[:, 3] > 0.5)
    learnt = rules.learn_rules(values, poor)
    caught = np.any([rules._caught(rule, values) for rule in learnt], axis=0)
    assert (caught == poor).mean() > 0.97
    again = (*learnt[0], *learnt[0], rules.Test(learnt[0][0].measure, True, 0.0))  # one measure several times, also for texts without words
    assert rules.with_verdict(documents, [again, again]).where("text IS NULL OR text = ''").select("kept").distinct().collect() == [(False,)]
    rows = {row.doc_id: row for row in rules.with_verdict(documents, learnt).collect()}
    assert rows[5].n_repeat_words == 300 and rows[6].n_dup_lines == 179 and not rows[7].kept and rows[2].kept


def test_classifiers_on_held_out_texts(spark, documents, nothing):
    english, german = ["the and of this that with", "what was the house for"], ["der und die nicht mit schön", "was ist das haus für"]
    texts = [(i, " ".join(np.random.default_rng(i).permutation(" ".join(source).split())), lang)
             for i in range(60) for source, lang in [((english, "en"), (german, "de"))[i % 2]]]
    rows = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = language.fit_languages(rows.where("doc_id < 40"))
    assert all(row.lang_pred == row.lang for row in language.with_language(rows.where("doc_id >= 40"), model).collect())
    assert {row.lang_pred for row in language.with_language(documents.where("text IS NULL OR text = '12 34'"), model).collect()} == {"und"}
    assert language.fit_languages(nothing).predict(pa.array(["word"]))[0] == ["und"]
    labelled = rows.withColumn("quality", (F.col("doc_id") % 2).cast("int")).withColumn(
        "text", F.when(F.col("quality") == 0, F.upper("text")).otherwise(F.col("text")))
    judge = quality.fit_quality(labelled.where("doc_id < 40"))
    scored = quality.with_quality(labelled.where("doc_id >= 40"), judge).collect()
    assert all((row.score >= quality.ACCEPTED) == (row.quality == 1) for row in scored)
    assert all(0 <= row.score <= 1 for row in quality.with_quality(documents, judge).collect())
    assert 0 <= quality.fit_quality(nothing.withColumn("quality", F.lit(1))).scores(pa.array([None, "a"])).min() <= 1


def test_lowest_hashes_survive_the_first_cut(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    lowest = rows.orderBy(F.xxhash64("doc_id")).limit(500)
    passed = rows.where(among_lowest("doc_id", 500, 20_000))
    assert passed.count() < 1_500 and lowest.join(passed, "doc_id", "left_anti").isEmpty()
    assert rows.where(among_lowest("doc_id", 500, 0)).count() == 20_000
