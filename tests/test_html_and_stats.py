"""HTML table extraction against a plain parser; sketches and the regression against exact answers."""

from __future__ import annotations

import html as htmllib
import math
from html.parser import HTMLParser

import numpy as np
import pytest
from pyspark.sql import functions as F

from capledger.operators import draft, stats
from capledger.plans import queries
from capledger.sources.readers import read_chart_pages
from tests import cases
from tests.conftest import data_dir


class _FirstTable(HTMLParser):
    """Cells of the first table of a page, read by a conventional HTML parser."""

    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.depth = 0
        self.done = False
        self.rows: list[list[str]] = []
        self.cell: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            self.depth += 1
        elif self.depth and tag == "tr":
            self.rows.append([])
        elif self.depth and tag in ("td", "th"):
            self.cell = []

    def handle_endtag(self, tag):
        if self.done:
            return
        if tag == "table" and self.depth:
            self.depth -= 1
            self.done = self.depth == 0
        elif tag in ("td", "th") and self.cell is not None:
            self.rows[-1].append("".join(self.cell).strip(" \t\n\r\f\v "))
            self.cell = None

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)

    def handle_entityref(self, name):
        if self.cell is not None:
            self.cell.append(" " if name == "nbsp" else htmllib.unescape(f"&{name};"))

    def handle_charref(self, name):
        if self.cell is not None:
            self.cell.append(htmllib.unescape(f"&#{name};").replace(" ", " "))


def _brute_force_cells(page_id, page_html):
    parser = _FirstTable()
    parser.feed(page_html)
    return [(page_id, r, c, text) for r, row in enumerate(parser.rows) for c, text in enumerate(row)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_html_table_extract_matches_parser(spark, folder):
    pages = read_chart_pages(spark, data_dir(folder))
    expected = []
    for row in pages.select("page_id", "html").toLocalIterator():
        expected += _brute_force_cells(row.page_id, row.html)
    got = [tuple(r) for r in draft.html_table_extract(pages).collect()]
    assert sorted(got) == sorted(expected)


def test_odd_chart_pages(spark):
    values = {p: f"{3000 - 10 * p:,}" for p in range(1, 257)}
    ragged = {p: v for p, v in values.items() if p <= 250}
    nbsp = {p: v + "&nbsp;" for p, v in values.items()}
    pages = cases.chart_pages(spark, [
        (1, cases.chart_page(values)),
        (2, cases.chart_page(ragged, bold=True, closed=False)),
        (3, cases.chart_page(nbsp, legend=True)),
        (4, cases.chart_page(nbsp)),
        (5, "<html><body><p>no chart here</p></body></html>"),
    ])
    check = {r.page_id: (r.has_table, r.chart_rows, r.complete)
             for r in draft.chart_page_check(pages).collect()}
    assert check == {1: (True, 256, True), 2: (True, 250, False), 3: (True, 0, False),
                     4: (True, 256, True), 5: (False, 0, False)}
    chart = {r.pick: r.fs_val for r in draft.pick_value_chart(pages, 4).collect()}
    assert chart[1] == 2990.0 and chart[256] == 440.0 and len(chart) == 256
    spread = {r.pick: (r.pages, r.min_val, r.max_val)
              for r in draft.chart_revision_spread(draft.pick_value_charts_all(pages)).collect()}
    assert spread[1] == (3, 2990.0, 2990.0) and spread[256] == (2, 440.0, 440.0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_players_within_error(spark, folder):
    root = data_dir(folder)
    approx = {(r.year, r.team): (r.players, r.rows)
              for r in queries.approx_players_by_team_year(spark, root).collect()}
    clean = queries.clean_contract_years(spark, root).where(
        F.col("team").isNotNull() & F.col("otc_id").isNotNull())
    exact = {(r.year, r.team): (r.d, r.n) for r in clean.groupBy("year", "team").agg(
        F.countDistinct("otc_id").alias("d"), F.count(F.lit(1)).alias("n")).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k][0] - exact[k][0]) / exact[k][0] for k in exact]
    assert all(approx[k][1] == exact[k][1] for k in exact)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantiles_within_rank_error(spark):
    root = data_dir("sf0.01")
    result = queries.approx_cap_share_quantiles(spark, root).collect()
    alloc = queries.cap_allocation(spark, root).where(
        F.col("cap_pct_team").isNotNull() & F.col("position").isNotNull()
        & (F.col("position") != "VDU")).select("year", "position", "cap_pct_team").collect()
    groups: dict = {}
    for r in alloc:
        groups.setdefault((r.year, r.position), []).append(r.cap_pct_team)
    assert {(r.year, r.position) for r in result} == set(groups)
    for r in result:
        values = sorted(groups[(r.year, r.position)])
        n = len(values)
        assert r.rows == n
        slack = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (r, q)
            assert min(abs(rank - q * n) for rank in ranks) <= slack + 1, (r, q)


def test_regression_matches_numpy(spark):
    root = data_dir("sf0.01")
    rows = queries.allocation_vs_wins(spark, root).collect()
    features = [f"cap_{g}" for g in ("qb", "rb", "wr", "te", "ol", "dl", "lb", "db", "k", "p", "ls")]
    x = np.array([[1.0] + [r[f] for f in features] for r in rows])
    y = np.array([r.win_pct for r in rows])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    fitted = queries.win_pct_cap_regression(spark, root).collect()
    got = {r.term: r for r in fitted}
    for name, c in zip(["intercept"] + features, coef):
        assert got[name].coefficient == pytest.approx(c, rel=1e-6, abs=1e-8)
        assert got[name].n_rows == len(rows)
    r2 = 1 - np.sum((y - x @ coef) ** 2) / np.sum((y - y.mean()) ** 2)
    assert got["intercept"].r2 == pytest.approx(r2, rel=1e-6)


def test_regression_min_norm_on_collinear_design(spark):
    # Made-up rows where two features are always equal: the minimum-norm solution splits them.
    data = [(float(i % 7), float(i % 7), 0.1 * i) for i in range(30)]
    df = spark.createDataFrame(data, "a double, b double, y double")
    fit = {r.term: r.coefficient for r in stats.least_squares(spark, df, "y", ["a", "b"]).collect()}
    x = np.array([[1.0, a, b] for a, b, _ in data])
    want = np.linalg.pinv(x) @ np.array([y for *_, y in data])
    assert fit["a"] == pytest.approx(want[1], rel=1e-6)
    assert fit["b"] == pytest.approx(want[2], rel=1e-6)


def test_entities_match_parser(spark):
    # Made-up page with named and numeric character references in its cells.
    cells = ["A&amp;B", "&#8217;s", "&#x2019;x", "&lt;b&gt;", "5&nbsp;", "&ndash;&hellip;",
             "&amp;lt;", "&#39;q&#34;", "  &#160;7&#160; ", "<i>it</i>&copy;"]
    page = "<html><body><table><tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr></table>"
    pages = cases.chart_pages(spark, [(9, page)])
    got = [tuple(r) for r in draft.html_table_extract(pages).orderBy("col_idx").collect()]
    assert got == _brute_force_cells(9, page)
