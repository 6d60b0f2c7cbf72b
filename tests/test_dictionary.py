"""Data dictionary round trip: pages rendered from known rows are parsed back to those rows.

All pages, table names and descriptions below are made up for the test.
"""

from __future__ import annotations

from ledgerlens.functions.html import parse
from ledgerlens.plans import dictionary
from ledgerlens.sources.pages import parse_pages

BASE = "https://docs.example.test/dict"

COLUMNS = {
    "Alpha": [("ID", "int", "NO", "Key of the row"), ("Label", "varchar", "YES", "Shown name")],
    "Beta": [("Code", "char", "NO", "Short code")],
}
DEFINITIONS = {"Alpha": "Alpha rows & their labels", "Beta": "Beta codes"}


def _index_page(entries):
    rows = "".join(f"<tr><td><b>{name}</b></td><td><a href=\"{href}\">open</a></td></tr>"
                   for name, href in entries)
    return f"<html><body><h1>Index</h1><table>{rows}<tr><td>no link here</td></tr></table></body></html>"


def _detail_page(name, loose=False):
    definition = DEFINITIONS[name].replace("&", "&amp;")
    grid = "".join(f"<tr><td>{c}<td>-<td>{t}<td>{n}<td>{d}" if loose else
                   f"<tr><td>{c}</td><td>-</td><td>{t}</td><td>{n}</td><td>{d}</td></tr>"
                   for c, t, n, d in COLUMNS[name])
    body = "<tbody>" if not loose else ""
    end = "</tbody>" if not loose else ""
    return ("<html><body>"
            "<table><tr><td>header</td></tr></table>"
            f"<table>{body}<tr><td>Name</td><td>{name}</td></tr>"
            f"<tr><td>Definition</td><td>{definition}</td></tr>{end}</table>"
            "<table><tr><td>keys</td></tr></table>"
            f"<table><tr><td>Column</td><td></td><td>Type</td><td>Null</td><td>About</td></tr>"
            f"{grid}</table></body></html>")


def _pages(spark):
    rows = [
        (f"{BASE}/index_entities.htm", _index_page([
            ("Alpha", "T_alpha.htm"), ("Beta", "T_beta.htm"), ("GAMMA", "T_gamma.htm"),
            ("Alpha", "T_alpha.htm")])),
        (f"{BASE}/T_alpha.htm", _detail_page("Alpha")),
        (f"{BASE}/T_beta.htm", _detail_page("Beta", loose=True)),
    ]
    return parse_pages(spark.createDataFrame(rows, "url string, html string"))


def test_pages_parse_back_to_their_rows(spark):
    parsed = _pages(spark)
    entries = [(r.table_name, r.url) for r in
               dictionary.index_entries(parsed).orderBy("entry_no").collect()]
    assert entries == [("Alpha", f"{BASE}/T_alpha.htm"), ("Beta", f"{BASE}/T_beta.htm"),
                       ("GAMMA", f"{BASE}/T_gamma.htm"), ("Alpha", f"{BASE}/T_alpha.htm")]
    defs = {r.url.rsplit("/", 1)[1]: r.definition for r in dictionary.definitions(parsed).collect()}
    assert defs == {"T_alpha.htm": DEFINITIONS["Alpha"], "T_beta.htm": DEFINITIONS["Beta"]}
    grid = {}
    for r in dictionary.grid_columns(parsed).orderBy("url", "position").collect():
        grid.setdefault(r.url.rsplit("/", 1)[1], []).append(
            (r.column_name, r.data_type, r.nullable, r.col_description))
    assert grid == {"T_alpha.htm": COLUMNS["Alpha"], "T_beta.htm": COLUMNS["Beta"]}


def test_dictionary_joins_inventory_and_flags_gaps(spark):
    parsed = _pages(spark)
    inventory = spark.createDataFrame(
        [("Alpha", 5), ("Beta", 0), ("Gamma", 3), ("Delta", 2)], "table_name string, row_count bigint")
    rows = sorted((r.table_name, r.row_count, r.column_name) for r in
                  dictionary.data_dictionary(inventory, parsed).collect())
    # Alpha is listed twice, so its columns come twice; Beta is empty.
    assert rows == sorted([("Alpha", 5, c[0]) for c in COLUMNS["Alpha"]] * 2)
    gaps = sorted((r.table_name, r.reason) for r in
                  dictionary.undocumented_tables(inventory, parsed).collect())
    assert gaps == [("Delta", "not_indexed"), ("Gamma", "not_indexed")]
    conflicts = [(r.table_name, r.inventory_name) for r in
                 dictionary.case_conflicts(inventory, parsed).collect()]
    assert conflicts == [("GAMMA", "Gamma")]


def test_deeply_nested_pages_are_read():
    root = parse("<p><b>" * 3_000 + "deep")
    assert root.text() == "deep"
    assert sum(1 for _ in root.iter("b")) == 3_000
