"""Stored data-dictionary pages, parsed once per page inside Spark tasks.

``parse_pages`` turns (url, html) rows into one row per page carrying the
index entries (index pages) or the definition and column grid (detail
pages).  Pages are independent, so the parse is a ``mapInArrow`` that runs
wherever the pages are; only Spark joins relate pages to each other.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame

from ledgerlens.functions import html as pagehtml

INDEX_SUFFIX = "/index_entities.htm"

PARSED_SCHEMA = (
    "url string, is_index boolean, definition string, "
    "entries array<struct<table_name: string, href: string>>, "
    "grid array<struct<position: int, column_name: string, data_type: string, "
    "nullable: string, col_description: string>>")

_ARROW = pa.schema([
    ("url", pa.string()), ("is_index", pa.bool_()), ("definition", pa.string()),
    ("entries", pa.list_(pa.struct([("table_name", pa.string()), ("href", pa.string())]))),
    ("grid", pa.list_(pa.struct([("position", pa.int32()), ("column_name", pa.string()),
                                 ("data_type", pa.string()), ("nullable", pa.string()),
                                 ("col_description", pa.string())]))),
])


def _parse_batches(batches, suffixes):
    for batch in batches:
        urls = batch.column("url").to_pylist()
        docs = batch.column("html").to_pylist()
        out = {name: [] for name in _ARROW.names}
        for url, text in zip(urls, docs):
            doc = pagehtml.parse(text)
            is_index = url is not None and any(url.endswith(s) for s in suffixes)
            out["url"].append(url)
            out["is_index"].append(is_index)
            if is_index:
                out["definition"].append(None)
                out["entries"].append([{"table_name": n, "href": h}
                                       for n, h in pagehtml.index_entries(doc)])
                out["grid"].append([])
            else:
                out["definition"].append(pagehtml.definition(doc))
                out["entries"].append([])
                out["grid"].append(pagehtml.grid_rows(doc))
        yield pa.RecordBatch.from_pydict(out, schema=_ARROW)


def parse_pages(pages: DataFrame, index_suffixes: tuple[str, ...] = (INDEX_SUFFIX,)) -> DataFrame:
    """One row per stored page: url, is_index, definition, entries, grid."""
    def parse(batches):
        return _parse_batches(batches, index_suffixes)

    return pages.select("url", "html").mapInArrow(parse, PARSED_SCHEMA)


register_pickle_by_value(sys.modules[__name__])
