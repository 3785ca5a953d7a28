"""Extraction of the first HTML table of a page as Spark column expressions.

Pages are parsed where they sit: every expression works on one row's
``html`` value, so extraction is a narrow transformation with no shuffle,
however many pages there are. Patterns are Java regular expressions,
matched case-insensitively across lines. A missing closing tag for the
table or the document is tolerated; nested tables, ``colspan`` and
``rowspan`` are not interpreted.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

TABLE_OPEN = r"(?is)<table\b"
FIRST_TABLE = r"(?is)<table\b[^>]*>(.*?)(?:</table\s*>|$)"
ROW = r"(?is)<tr\b[^>]*>(.*?)(?=</tr\s*>|<tr\b|$)"
CELL = r"(?is)<t[dh]\b[^>]*>(.*?)(?=</t[dh]\s*>|<t[dh]\b|$)"
TAG = r"(?s)<[^>]*>"

COMMENT = r"(?s)<!--.*?(?:-->|$)"

# Text in pieces: numeric and named character references, and what stands between them.
PIECE = r"&#[xX][0-9a-fA-F]+;?|&#[0-9]+;?|&[0-9a-zA-Z]+;?|[^&]+|&"
# What numeric references to the control characters 128 to 159 stand for by the HTML standard.
CONTROLS = {f"#{code}": bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(128, 160)}
# A map is searched from its start, so the names that pages use most stand first.
REFERENCES = {name: html5[name] for name in ("nbsp;", "amp;", "lt;", "gt;", "quot;")} | html5 | CONTROLS
# Names that the standard also accepts without a semicolon, the longest first.
BARE_NAMES = "|".join(sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True))


def has_table(html: Column) -> Column:
    """True when the page contains a ``<table>`` element, tag in any case."""
    return F.coalesce(F.regexp_replace(html, COMMENT, "").rlike(TABLE_OPEN), F.lit(False))


def first_table(html: Column) -> Column:
    """Inner HTML of the first table, or NULL when the page has none."""
    return F.when(has_table(html), F.regexp_extract(F.regexp_replace(html, COMMENT, ""), FIRST_TABLE, 1))


def _numeric_character(piece: Column, known: Column) -> Column:
    """The character of a numeric reference; U+FFFD for a number that is no character."""
    digits = F.regexp_extract(piece, r"^&#[xX]?0*([0-9a-fA-F]*)", 1)
    is_hex = F.lower(F.substring(piece, 3, 1)) == "x"
    code = F.when(F.length(digits) > 8, F.lit(0)).otherwise(
        F.when(is_hex, F.conv(digits, 16, 10)).otherwise(F.conv(digits, 10, 10)).cast("long"))
    valid = ((code > 0) & (code < 0xD800)) | ((code > 0xDFFF) & (code <= 0x10FFFF))
    unused = code.between(1, 8) | code.isin(11, 127) | code.between(14, 31)
    character = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
    return (F.when(~F.coalesce(valid, F.lit(False)), "\ufffd").when(unused, "")
            .otherwise(F.coalesce(F.try_element_at(known, F.concat(F.lit("#"), code.cast("string"))), character)))


def _named_character(piece: Column, known: Column) -> Column:
    """The characters of a named reference; a name's beginning counts when the standard accepts it bare."""
    bare = F.regexp_extract(piece, f"^&({BARE_NAMES})", 1)
    rest = piece.substr(F.length(bare) + 2, F.length(piece))
    return F.coalesce(F.try_element_at(known, F.substring(piece, 2, 64)),
                      F.when(bare != "", F.concat(F.try_element_at(known, bare), rest)), piece)


def decode_references(text: Column) -> Column:
    """Every character reference in ``text`` decoded exactly once; text without any is left as it is."""
    known = F.from_json(F.lit(json.dumps(REFERENCES)), "map<string,string>")
    pieces = F.transform(F.regexp_extract_all(text, F.lit(PIECE), 0), lambda piece: F.when(
        piece.startswith("&#") & (F.length(piece) > 2), _numeric_character(piece, known)).when(
        piece.startswith("&"), _named_character(piece, known)).otherwise(piece))
    return F.when(text.contains("&"), F.array_join(pieces, "")).otherwise(text)


def cell_text(raw: Column) -> Column:
    """Cell text: inner tags removed, references decoded, no-break spaces plain, outer white space trimmed."""
    text = F.replace(decode_references(F.regexp_replace(raw, TAG, "")), F.lit("\u00a0"), F.lit(" "))
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def table_rows(table: Column) -> Column:
    """Array of the table's rows, each an array of cleaned cell texts."""
    rows = F.regexp_extract_all(table, F.lit(ROW), 1)
    return F.transform(
        rows, lambda row: F.transform(F.regexp_extract_all(row, F.lit(CELL), 1), cell_text))
