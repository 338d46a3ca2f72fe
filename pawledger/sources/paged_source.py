"""A Spark data source that pages through a notice API.

Each range (for example a calendar year) is one input partition, so ranges
are fetched in parallel while the pages of a range are fetched in order,
as the stop rule needs: a range ends after a short page (kept), an empty
page, a non-200 reply, a reply that is not JSON, an exception, or the page
limit. Every reply is returned as a row, ready to be stored in a
``notice_pages``-style table before its records are used, so that a task
retry never changes what was collected.

Subclass :class:`PagedNoticeSource` and implement ``fetch``; register the
subclass with ``spark.dataSource.register`` and read it with
``spark.read.format(<name>).option("ranges", "2023,2024").load()``.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from pawledger.vocabulary import MAX_PAGES

SCHEMA = "fetch_year string, page_no int, num_of_rows int, status string, fetched_at timestamp_ntz, payload string"


def count_records(payload: str) -> int | None:
    """Records in a reply body, or None when the body is not JSON."""
    try:
        body = json.loads(payload)
    except (TypeError, ValueError):
        return None
    node = body
    for key in ("response", "body", "items", "item"):
        node = node.get(key) if isinstance(node, dict) else None
    if isinstance(node, list):
        return len(node)
    return 1 if isinstance(node, dict) else 0


class _RangePartition(InputPartition):
    def __init__(self, key: str):
        super().__init__(key)
        self.key = key


class _PagedReader(DataSourceReader):
    def __init__(self, source: "PagedNoticeSource"):
        self.source = source
        opts = source.options
        self.ranges = [r.strip() for r in opts.get("ranges", "").split(",") if r.strip()]
        self.page_size = int(opts.get("page_size", "1000"))
        self.max_pages = int(opts.get("max_pages", str(MAX_PAGES)))
        self.pause = float(opts.get("pause_seconds", "0.2"))

    def partitions(self):
        return [_RangePartition(r) for r in self.ranges]

    def read(self, partition: _RangePartition) -> Iterator[tuple]:
        for page in range(1, self.max_pages + 1):
            fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            try:
                status, payload = self.source.fetch(partition.key, page, self.page_size)
            except TimeoutError:
                status, payload = "timeout", None
            except Exception as exc:
                status, payload = "error", f"{type(exc).__name__}: {exc}"
            yield (partition.key, page, self.page_size, str(status), fetched_at, payload)
            if str(status) != "200":
                return
            n = count_records(payload)
            if not n or n < self.page_size:
                return
            if self.pause:
                time.sleep(self.pause)


class PagedNoticeSource(DataSource):
    """Base class of paged notice sources; subclasses implement ``fetch``."""

    @classmethod
    def name(cls) -> str:
        return "paged_notices"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _PagedReader(self)

    def fetch(self, range_key: str, page: int, page_size: int) -> tuple[str, str | None]:
        """Returns (HTTP status text, body) of one page of one range."""
        raise NotImplementedError
