"""A paged REST source as a Spark data source.

``spark.read.format("rest_pages")`` reads one source of a REST service as raw
pages, in parallel: the driver asks once for the record total, the pages are
split into blocks of ``pages_per_task`` and each task fetches its block.  The
rows have the shape of ``api_responses`` (one row per page, with status code,
declared total and body), so ``daypanel.sources.rest_pages.ingest`` turns
them into typed rows and rejects an incomplete or invalid fetch as a whole.

Paging follows the HTTP range convention: a request carries
``Range: <first>-<last>`` (record positions, inclusive) and asks for the exact
total, which the answer's ``Content-Range: <first>-<last>/<total>`` announces.
A service may answer a range with status 206; the rows store it as 200.
Reading fails if the service answers but names no total, because the end of
the source is then unknown.  Without an order a service may repeat or skip
records between pages, so name the key in ``order_by``.  The fetch function is a parameter, so other paging schemes (or a test double) plug in
with ``RestPagesDataSource.using(fetch)``.

Options: ``url`` (required), ``source`` (name stored in the rows), ``fetch_id``
(default 0), ``page_size`` (default 100), ``pages_per_task`` (default 16),
``order_by`` (key column, sent as the query parameter ``order=<key>.asc``) and
``header.<name>`` for request headers such as an API key.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGES_SCHEMA = (
    "response_id bigint, fetch_id bigint, source string, page_no int, range_start bigint, "
    "declared_total bigint, status_code int, fetched_at timestamp, body string"
)

# fetch(url, first, last, headers) -> (status code, body text, announced total or None)
Fetch = Callable[[str, int, int, dict], tuple[int, str, "int | None"]]

# Distinct response ids per fetch: fetch_id * PAGE_ID_SPAN + page number.
PAGE_ID_SPAN = 1 << 32


# Statuses of an answer that holds the records asked for.
COMPLETE = (200, 206)


def http_fetch(url: str, first: int, last: int, headers: dict) -> tuple[int, str, int | None]:
    """GET one range of records; a failed request is returned, not raised."""
    asked = {"Prefer": "count=exact", "Range-Unit": "items", "Range": f"{first}-{last}"}
    request = urllib.request.Request(url, headers={**headers, **asked})
    try:
        with urllib.request.urlopen(request, timeout=60) as answer:
            body = answer.read().decode("utf-8")
            return answer.status, body, _total(answer.headers.get("Content-Range"))
    except urllib.error.HTTPError as failed:
        return failed.code, failed.read().decode("utf-8", "replace"), None


def _total(content_range: str | None) -> int | None:
    if not content_range or "/" not in content_range:
        return None
    total = content_range.rsplit("/", 1)[1].strip()
    return int(total) if total.isdigit() else None


class _Block(InputPartition):
    def __init__(self, first_page: int, last_page: int):
        self.first_page = first_page
        self.last_page = last_page


class RestPagesReader(DataSourceReader):
    def __init__(self, options: dict, fetch: Fetch):
        self.url = options["url"]
        if key := options.get("order_by"):
            self.url += ("&" if "?" in self.url else "?") + f"order={urllib.parse.quote(key)}.asc"
        self.source = options.get("source", "")
        self.fetch_id = int(options.get("fetch_id", 0))
        self.page_size = int(options.get("page_size", 100))
        self.pages_per_task = int(options.get("pages_per_task", 16))
        self.headers = {k[len("header."):]: v for k, v in options.items() if k.startswith("header.")}
        self.fetch = fetch
        status, _, total = fetch(self.url, 0, self.page_size - 1, self.headers)
        if status in COMPLETE and total is None:
            raise ValueError(f"{self.url} names no total number of records")
        self.total = total

    def partitions(self) -> list[InputPartition]:
        pages = max(1, -(-(self.total or 0) // self.page_size))
        step = max(1, self.pages_per_task)
        return [_Block(p, min(p + step, pages) - 1) for p in range(0, pages, step)]

    def read(self, partition: _Block) -> Iterator[tuple]:
        for page in range(partition.first_page, partition.last_page + 1):
            first = page * self.page_size
            status, body, total = self.fetch(
                self.url, first, first + self.page_size - 1, self.headers
            )
            yield (
                self.fetch_id * PAGE_ID_SPAN + page,
                self.fetch_id,
                self.source,
                page,
                first,
                total if total is not None else self.total,
                200 if status in COMPLETE else status,
                dt.datetime.now(dt.timezone.utc),
                body,
            )


class RestPagesDataSource(DataSource):
    """Raw pages of one paged REST source, read in parallel blocks."""

    fetch: Fetch = staticmethod(http_fetch)

    @classmethod
    def name(cls) -> str:
        return "rest_pages"

    def schema(self) -> str:
        return PAGES_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return RestPagesReader(dict(self.options), type(self).fetch)

    @classmethod
    def using(cls, fetch: Fetch) -> type[RestPagesDataSource]:
        """This data source with another fetch function."""
        return type("RestPagesDataSource", (cls,), {"fetch": staticmethod(fetch)})
