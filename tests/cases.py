"""Small hand-made inputs with results worked out by hand.

All names, teams and numbers are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capledger.sources import schemas


def history(*elements):
    """History elements as (year, team, base_salary, cap_number, cap_percent) tuples."""
    return [(y, t, None, None, c) for y, t, c in elements]


def contracts(spark: SparkSession) -> DataFrame:
    ada = history(("2012", "Redskins", 0.05), ("2017", "Redskins", 0.10), ("Total", "Total", 0.15))
    bo = history(("2017", "Washington", 0.06))
    rows = [
        (0, "Ada", "QB", "Redskins", True, 2012, 5, 10.0, 2.0, 5.0, 0.1, "G0", 1, ada, None),
        (1, "Ada", "QB", "Redskins", True, 2016, 5, 10.0, 2.0, 6.0, 0.1, "G0", 1, ada, None),
        (2, "Bo", "CB", "Washington", True, 2016, 1, 1.0, 1.0, 1.0, 0.1, None, 2, bo, None),
        (3, "Bo", "WR", "Washington", True, 2017, 1, 1.0, 1.0, 1.0, 0.1, None, 2, bo, None),
        (4, "Cy", "ZZ", "Bears", True, 2017, 1, 1.0, 1.0, 1.0, 0.1, None, 3,
         history(("2017", "Bears", 0.20)), None),
        (5, "Di", "QB", "Bears", True, 2017, 2, 9.0, 4.5, 9.0, 0.1, None, 4,
         history(("2017", "Bears", 0.90), ("2018", "Bears", None)), None),
        (6, "Ed", "WR", "Bears", True, 2026, 1, 1.0, 1.0, None, 0.1, None, 5, None, None),
        (7, "Flo", "WR", "Bears", True, 2025, 1, 1.0, 1.0, 1.0, 0.1, None, 6, None, None),
        (8, "Gus", "WR", "Bears", True, 2013, 1, 1.0, 1.0, 2.0, 0.1, None, 7, None, None),
    ]
    return spark.createDataFrame(rows, schemas.CONTRACTS)


def odd_contracts(spark: SparkSession) -> DataFrame:
    """Odd rows: empty and summary-only lists, text years, NaN shares, NULL teams and ids."""
    nan = float("nan")
    rows = [
        (10, "Hal", "QB", "Bears", True, 2017, 1, 1.0, 1.0, nan, 0.1, None, 8, [], None),
        (11, "Ivy", "QB", "Bears", True, 2017, 1, 1.0, 1.0, 3.0, 0.1, None, 9,
         history(("Total", "Total", 0.3)), None),
        (12, "Jo", "qb", "Bears", True, 2017, 1, 1.0, 1.0, 1.0, 0.1, None, 10,
         history(("TBD", "Bears", 0.1), (" 2017", "Bears", 0.1), ("+2017", "bears", nan),
                 ("2017", None, 0.4), ("2013", "Lancers", 0.2), ("2016", "Capital City", 0.1)),
         None),
        (13, "Kim", None, "Bears", True, 2017, 1, 1.0, 1.0, 1.0, 0.1, None, None,
         history(("2017", "Bears", 0.25), ("2017", "Bears", 0.25)), None),
        (14, "Lu", "CB", "Bears", True, None, 1, 1.0, 1.0, 1.0, 0.1, None, 0, None, None),
    ]
    return spark.createDataFrame(rows, schemas.CONTRACTS)


def contract_positions(spark: SparkSession) -> DataFrame:
    rows = [("QB", "QB"), ("CB", "DB"), ("WR", "WR"), ("CB", "DB"), ("KR", None)]
    return spark.createDataFrame(rows, schemas.CONTRACT_POSITIONS)


def chart_page(values: dict[int, str], pairs: int = 8, rows: int = 32, bold: bool = False,
               legend: bool = False, closed: bool = True) -> str:
    """A page whose first table is a pick value chart in the wide layout."""
    head = "".join("<th>Pick</th><th>Value</th>" for _ in range(pairs))
    body = []
    for i in range(rows):
        cells = []
        for j in range(pairs):
            pick = 32 * j + i + 1
            value = values.get(pick, "")
            text = "" if value == "" else str(pick)
            if bold and text:
                text = f"<b>{text}</b>"
            cells.append(f"<td>{text}</td><td>{value}</td>")
        body.append("<tr>" + "".join(cells) + "</tr>")
    table = f"<TABLE class='chart'>\n<tr>{head}</tr>\n" + "\n".join(body) + "\n</TABLE>"
    pre = "<table><tr><th>Round</th><th>Picks</th></tr><tr><td>1</td><td>1-32</td></tr></table>" if legend else ""
    tail = "</body></html>" if closed else ""
    return f"<html><body><p>Chart &amp; notes</p>{pre}{table}{tail}"


def chart_pages(spark: SparkSession, pages: list[tuple[int, str]]) -> DataFrame:
    return spark.createDataFrame([(pid, f"https://example.test/{pid}", None, html)
                                  for pid, html in pages], schemas.CHART_PAGES)


def draft_picks(spark: SparkSession) -> DataFrame:
    rows = [
        (2017, 1, 1, "WAS", None, "P1", "QB", None, None, None),
        (2017, 1, 2, "CHI", None, "P2", "T", None, None, None),
        (2017, 10, 300, "WAS", None, "P3", "CB", None, None, None),
        (2025, 1, 1, "CHI", None, "P4", "QB", None, None, None),
    ]
    return spark.createDataFrame(rows, schemas.DRAFT_PICKS)


def draft_teams(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([("WAS", 1, "Commanders"), ("CHI", 2, "Bears")], schemas.DRAFT_TEAMS)


def draft_positions(spark: SparkSession) -> DataFrame:
    rows = [("QB", "QB", "offense"), ("T", "OL", "offense"), ("CB", "DB", "defense")]
    return spark.createDataFrame(rows, schemas.DRAFT_POSITIONS)


def schedules(spark: SparkSession) -> DataFrame:
    games = [
        ("g1", 2017, "REG", 1, "WAS", "CHI", 7),
        ("g2", 2017, "REG", 2, "CHI", "WAS", -3),
        ("g3", 2017, "REG", 3, "WAS", "CLE", 0),
        ("g4", 2017, "REG", 4, "CLE", "CHI", -10),
        ("g5", 2017, "REG", 5, "DET", "CHI", None),
        ("g6", 2017, "POST", 19, "WAS", "CHI", -1),
        ("g7", 2017, "reg", 6, "WAS", "CHI", 3),
        ("g8", 2012, "REG", 1, "WAS", "CHI", 3),
    ]
    rows = [(g, s, t, w, None, h, a, None, None, r, 0, None) for g, s, t, w, h, a, r in games]
    return spark.createDataFrame(rows, schemas.SCHEDULES)


def wins_teams(spark: SparkSession) -> DataFrame:
    rows = [("WAS", "Commanders"), ("CHI", "Bears"), ("CLE", "Browns"), ("DET", "Lions")]
    return spark.createDataFrame(rows, schemas.WINS_TEAMS)
