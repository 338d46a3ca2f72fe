"""Paged API source, CSV landing guard, inferred reads and catalog publishing."""

from __future__ import annotations

import json
import os
import tempfile

from pawledger.operators.measures import profile_shape, union_batches
from pawledger.sources.catalog import publish_table
from pawledger.sources.csv_files import write_csv
from pawledger.sources.paged_source import PagedNoticeSource


def envelope(items):
    return json.dumps({"response": {"header": {"resultCode": "00"}, "body": {"items": items}}})


# Made-up replies for the test, keyed by (range, page); page size is 2.
REPLIES = {
    ("A", 1): ("200", envelope({"item": [{"desertionNo": "1"}, {"desertionNo": "2"}]})),
    ("A", 2): ("200", envelope({"item": {"desertionNo": "3"}})),
    ("A", 3): ("200", envelope({"item": [{"desertionNo": "9"}, {"desertionNo": "9"}]})),
    ("B", 1): ("200", envelope({"item": [{"desertionNo": "4"}, {"desertionNo": "5"}]})),
    ("B", 2): ("503", "Service Unavailable"),
    ("C", 1): ("200", envelope("")),
    ("D", 1): ("200", "<html>maintenance</html>"),
    ("E", 1): ("200", envelope({"item": [{"desertionNo": "6"}, {"desertionNo": "7"}]})),
    ("E", 2): ("200", envelope({"item": [{"desertionNo": "8"}, {"desertionNo": "10"}]})),
    ("E", 3): ("200", envelope({"item": [{"desertionNo": "11"}, {"desertionNo": "12"}]})),
}


class CannedSource(PagedNoticeSource):
    @classmethod
    def name(cls):
        return "canned_notices"

    def fetch(self, range_key, page, page_size):
        if range_key == "T":
            raise TimeoutError("slow")
        return REPLIES.get((range_key, page), ("200", envelope({})))


def test_paged_source_applies_the_stop_rule_per_range(spark):
    spark.dataSource.register(CannedSource)
    df = (spark.read.format("canned_notices").option("ranges", "A,B,C,D,E,T").option("page_size", "2")
          .option("max_pages", "2").option("pause_seconds", "0").load())
    got = {(r.fetch_year, r.page_no): r.status for r in df.collect()}
    assert got == {("A", 1): "200", ("A", 2): "200", ("B", 1): "200", ("B", 2): "503", ("C", 1): "200",
                   ("D", 1): "200", ("E", 1): "200", ("E", 2): "200", ("T", 1): "timeout"}


def test_csv_round_trip_keeps_spaces_quotes_and_newlines(spark):
    from pawledger.sources.csv_files import read_written_csv
    folder = os.path.join(tempfile.mkdtemp(prefix="pawledger-csv-"), "out")
    # Made-up text for the test.
    rows = [("0001", '  lead and "quoted", comma \n newline  '), ("0002", None), ("0003", "탭\t한글")]
    df = spark.createDataFrame(rows, "desertionNo string, specialMark string")
    write_csv(df, folder)
    back = sorted(tuple(r) for r in read_written_csv(spark, folder, ["desertionNo", "specialMark"]).collect())
    assert back == sorted(rows)


def test_union_batches_and_profile_shape(spark):
    a = spark.createDataFrame([("1", "x")], "desertionNo string, kindNm string")
    b = spark.createDataFrame([("2", "y")], "desertionNo string, vaccinationChk string")
    u = union_batches([a, b])
    assert set(u.columns) == {"desertionNo", "kindNm", "vaccinationChk"}
    assert profile_shape(u).first().asDict() == {"n_rows": 2, "n_columns": 3}


def test_publish_twice_then_drop_keeps_files(spark):
    root = tempfile.mkdtemp(prefix="pawledger-pub-")
    v1, v2 = f"{root}/t/v=1", f"{root}/t/v=2"
    spark.range(3).write.parquet(v1)
    spark.range(5).write.parquet(v2)
    publish_table(spark, "hive_check", v1)
    publish_table(spark, "hive_check", v2)
    assert spark.table("hive_check").count() == 5
    spark.sql("DROP TABLE hive_check")
    assert spark.read.parquet(v2).count() == 5
