"""Paged-reply collection and CSV landing, checked against plain-Python
versions of the same rules and exact round trips."""

from __future__ import annotations

import json

import pandas as pd
import pytest
from pawledger.vocabulary import MAX_PAGES, SOURCE_FIELDS
from tests.conftest import data_root


def brute_force_collect(pages: pd.DataFrame):
    """The collector's reading of stored pages, page by page, per range."""
    pages = pages.sort_values("fetched_at").drop_duplicates(["load_id", "fetch_year", "page_no"])
    audit, records, resume = [], [], []
    for (load, year), grp in pages.groupby(["load_id", "fetch_year"]):
        by_page = {int(r.page_no): r for r in grp.itertuples()}
        page, last, reason = 1, None, None
        while True:
            if page not in by_page:
                reason = "unfinished"
                break
            r = by_page[page]
            items, is_json = [], True
            try:
                body = json.loads(r.payload) if r.payload is not None else None
                is_json = r.payload is not None
            except ValueError:
                body, is_json = None, False
            if r.status == "200" and is_json and isinstance(body, dict):
                node = body
                for key in ("response", "body", "items", "item"):
                    node = node.get(key) if isinstance(node, dict) else None
                items = [node] if isinstance(node, dict) else (node if isinstance(node, list) else [])
            n = len(items) if r.status == "200" else 0
            stop = ("http_error" if r.status != "200" else "not_json" if not is_json else "empty" if n == 0
                    else "short" if n < r.num_of_rows else "max_pages" if page >= MAX_PAGES else None)
            audit.append([load, year, page, r.status, n, stop])
            for i, it in enumerate(items, 1):
                records.append([*(it.get(f) if isinstance(it.get(f), str) or it.get(f) is None else json.dumps(it.get(f))
                                  for f in SOURCE_FIELDS), load, year, page, i])
            last = page
            if stop:
                reason = stop
                break
            page += 1
        if audit and last is not None and audit[-1][:3] == [load, year, last]:
            audit[-1][5] = reason
        finished = reason != "unfinished"
        resume.append([load, year, last, finished, None if finished else (last or 0) + 1])
    return audit, records, resume


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request):
    return f"{data_root()}/{request.param}"


@pytest.fixture(scope="module")
def expected(source):
    return brute_force_collect(pd.read_parquet(f"{source}/notice_pages.parquet"))


def test_parse_csv_handles_quotes_bom_crlf_and_header_order(spark):
    from pawledger.sources.csv_files import parse_csv_files
    # Made-up files for the test.
    a = '﻿desertionNo,specialMark,orgNm\r\n000123,"a ""b"", c",  X \r\n002,"line1\nline2",""\r\n'
    b = 'orgNm,desertionNo\nY,9\n'
    files = spark.createDataFrame([("a.csv", a), ("b.csv", b)], "file_path string, content string")
    got = {(r.file_path, r.record_no): r for r in parse_csv_files(files).collect()}
    assert got[("a.csv", 1)].desertionNo == "000123"
    assert got[("a.csv", 1)].specialMark == 'a "b", c'
    assert got[("a.csv", 1)].orgNm == "  X "
    assert got[("a.csv", 2)].specialMark == "line1\nline2"
    assert got[("a.csv", 2)].orgNm is None
    assert got[("b.csv", 1)].desertionNo == "9" and got[("b.csv", 1)].orgNm == "Y"
    assert got[("b.csv", 1)].happenDt is None
    assert len(got) == 3


def test_parse_csv_fails_instead_of_shifting(spark):
    from pawledger.sources.csv_files import parse_csv_files
    files = spark.createDataFrame([("bad.csv", "desertionNo,orgNm\n1,A,extra\n")], "file_path string, content string")
    with pytest.raises(Exception, match="fields"):
        parse_csv_files(files).collect()
