"""Main text of web pages, without what a host repeats on its pages.

A page's elements tell what is no article at all (menus, footers, forms ...) and
often where the article stands. Text outside it is judged by the host's other pages: the
words of all its pages form one sequence, whose suffixes are sorted by their
leading words. Neighbours in that suffix array that share a long beginning but come
from different pages are boilerplate, and what they cover is removed. If more words are
left than the article has, it was only a teaser, and the page's text is both together.

Suffixes are compared up to the shortest length that counts as long, since longer
repeats are covered by the ones that start within them. This lets Spark sort the
suffixes of a large host in many tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import saved
from .frames import add_columns
from .words import span_hashes, split_words, text_slices

REPEAT_WORDS = 8  # shortest repeated run that counts as boilerplate

# Elements that never hold an article's text.
ASIDE_TAGS = frozenset("aside button canvas dialog footer form head iframe input label menu nav noscript object option "
                       "script select style svg template textarea title".split())
# Words that say the same as an element's class, id or role.
ASIDE_WORDS = frozenset("ad ads advert advertisement advertisements adverts banner breadcrumb breadcrumbs comment comments "
                        "complementary consent contentinfo cookie cookies disqus dialog footer hidden menu modal nav navbar navigation "
                        "newsletter notice pager pagination popup promo related replies search share sharing sidebar social "
                        "sponsor sponsored subscribe toolbar widget".split())
# Whole names that do: such a word, or one with its place or its kind of box. Others, like has-comments, only tell of a part.
ASIDE_NAMES = ASIDE_WORDS | {"commentlist", "sharedaddy"} | {
    name for word in ASIDE_WORDS - {"hidden"} for name in (
        *(f"{place}-{word}" for place in "bottom main post primary secondary site top".split()),
        *(f"{word}-{box}" for box in ASIDE_WORDS - {"hidden"}),
        *(f"{word}-{box}" for box in "area articles bar block body box buttons form icons item items links list posts section slot thread".split()))}
MAIN_TAGS = frozenset(("article", "main"))
MAIN_NAMES = frozenset(("article", "main", "articlebody", "post-content", "entry-content", "article-body", "article-content"))
INLINE_TAGS = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup "
                        "time tt u var wbr".split())
LOOSE_TAGS = INLINE_TAGS | {"p", "li"}  # their end tags close nothing outside the block they stand in
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())


class PageBlocks(HTMLParser):
    """Blocks of text of one page, in order, each with whether it stands in the page's article."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool]] = []  # tag, what puts it outside any article ("tag", "name" or nothing), within one
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # of each tag among the open elements
        self.firm: list[int] = []  # places of open elements other than LOOSE_TAGS
        self.has_article = False
        self.text: list[str] = []
        self.blocks: list[tuple[bool, str]] = []

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
        if tag in VOID_TAGS:
            return
        aside, main = self.open[-1][1:] if self.open else ("", False)
        names = {name for key, value in attributes if key in ("class", "id", "role") and value for name in value.lower().replace("_", "-").split()}
        if tag == "main" and aside == "name":
            aside = ""
        # The page's own article is its first; later ones may be comments or teasers.
        own = tag in ("html", "body", "main") or tag == "article" and not aside and not self.has_article
        self.has_article |= tag == "article" and not aside
        if tag in ASIDE_TAGS or tag == "header" and not main:
            aside = "tag"
        elif not own and names & ASIDE_NAMES and not names & MAIN_NAMES:
            aside = aside or "name"
        elif tag in MAIN_TAGS or names & MAIN_NAMES:
            main = True
        self.places[tag].append(len(self.open))
        if tag not in LOOSE_TAGS:
            self.firm.append(len(self.open))
        self.open.append((tag, aside, main))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
        if not self.places[tag] or tag in LOOSE_TAGS and self.firm and self.firm[-1] > self.places[tag][-1]:
            return  # a stray end tag closes nothing around it
        for closed, _, _ in reversed(self.open[self.places[tag][-1] :]):
            self.places[closed].pop()
            if closed not in LOOSE_TAGS:
                self.firm.pop()
            self.open.pop()

    def handle_data(self, data: str) -> None:
        if not self.open or not self.open[-1][1]:
            self.text.append(data)

    def end_block(self) -> None:
        block = " ".join("".join(self.text).split())
        self.text.clear()
        if block:
            self.blocks.append((bool(self.open) and self.open[-1][2], block))


def page_blocks(html: str | None) -> list[tuple[bool, str]]:
    """The page's blocks in order; true marks those of its article, the others may or may not belong to it."""
    parser = PageBlocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


def _parsed(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """All blocks of each page in one text, a line each, which begins with + in the article and with - elsewhere."""
    return {"blocks": pa.array(["\n".join("-+"[main] + block for main, block in page_blocks(html)) for html in batch.column("html").to_pylist()], pa.string())}


def _loose(blocks: str) -> list[str]:
    return [block[1:] for block in blocks.split("\n") if block[:1] == "-"]


def _suffixes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, text and leading words' name of every suffix that is long enough, and the name of each whole text."""
    words = split_words(texts)
    text = words.text_index()
    starts = np.flatnonzero(np.arange(len(text)) + REPEAT_WORDS <= words.first[1:][text])
    hashes = words.hashes()
    return (starts - words.first[:-1][text[starts]], text[starts], span_hashes(hashes, starts, starts + REPEAT_WORDS),
            span_hashes(hashes, words.first[:-1], words.first[1:]))


def _suffix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in text_slices(batch, "blocks"):
            _, text, names, whole = _suffixes(pa.array([" ".join(_loose(blocks)) for blocks in piece.column("blocks").to_pylist()], pa.string()))
            owner = pa.array(text)
            yield pa.RecordBatch.from_arrays([piece.column("host").take(owner), piece.column("page_id").take(owner), pa.array(names.view(np.int64)),
                                              pa.array(whole[text].view(np.int64))], names=["host", "page_id", "beginning", "whole"])


def unique_runs(blocks: list[str], repeated: list[int]) -> list[str]:
    """The blocks without the words that repeated runs cover; runs may span blocks."""
    words = [block.split() for block in blocks]
    starts, _, names, _ = _suffixes(pa.array([" ".join(blocks)]))
    covered = np.zeros(sum(map(len, words)) + 1, dtype=np.int64)
    starts = starts[np.isin(names.view(np.int64), np.array(repeated, dtype=np.int64))]
    covered[starts] += 1
    covered[starts + REPEAT_WORDS] -= 1
    gone = iter((np.cumsum(covered[:-1]) > 0).tolist())
    return [" ".join([word for word in block if not next(gone)]) for block in words]


def main_text(blocks: str, repeated: list[int] | None) -> str:
    """The article's blocks; all blocks if those outside it hold more words that are the page's own."""
    rows = [(line[0] == "+", line[1:]) for line in blocks.split("\n") if line]
    loose = _loose(blocks)
    own = iter(unique_runs(loose, repeated) if repeated else loose)
    rows = [(main, text if main else next(own)) for main, text in rows]
    words = {kind: sum(len(text.split()) for main, text in rows if main == kind) for kind in (True, False)}
    return " ".join(text for main, text in rows if text and (main or words[False] > words[True]))


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` without ``html``, with ``text``: the article's blocks in page order, joined by one space.

    An article element gives all of its text but for nested asides such as comments. In text
    outside of it, runs of ``REPEAT_WORDS`` words or more that also stand on another page of
    the host are removed, however much of the page they cover; what is left counts if it has
    more words than the article. Pages whose text outside articles is the same are copies and count as one
    page. Null and empty pages have an empty text. Input columns named ``text``, ``blocks`` or ``repeated`` are replaced.
    """
    # Each page is parsed once. What is saved is its text alone, a part of the page's size.
    parsed = saved(add_columns(pages.drop("repeated", "text"), _parsed, "blocks string", text="html", drop=("html",)))
    hosted = parsed.where("page_id IS NOT NULL").select(
        "page_id", "blocks", F.coalesce(F.regexp_extract("url", r"^\w+://([^/?#]+)", 1), F.lit("")).alias("host"))
    suffixes = hosted.mapInArrow(_suffix_rows, "host string, page_id long, beginning long, whole long")
    shared = suffixes.groupBy("host", "beginning").agg(
        *(pick(name).alias(f"{end}_{name}") for name in ("page_id", "whole") for end, pick in (("low", F.min), ("high", F.max)))).where(
        "low_page_id < high_page_id AND low_whole < high_whole").select("host", "beginning")
    repeated = suffixes.join(shared, ["host", "beginning"]).groupBy("page_id").agg(F.collect_set("beginning").alias("repeated"))

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"text": pa.array(map(main_text, batch.column("blocks").to_pylist(), batch.column("repeated").to_pylist()), pa.string())}

    # Only pages with text outside an article wait for what their hosts repeat.
    loose = F.col("blocks").startswith("-") | F.col("blocks").contains("\n-")
    judged = parsed.where(loose).join(repeated, "page_id", "left").unionByName(parsed.where(~loose), allowMissingColumns=True)
    return add_columns(judged, compute, "text string", text="blocks", drop=("blocks", "repeated"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
