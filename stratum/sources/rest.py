"""HTTP source: fetch many page URLs on the executors.

``fetch_pages`` maps a DataFrame of URLs to one response row per URL.  The
requests of a partition run on a small thread pool inside its task, so the
load on the API is bounded by ``partitions x threads``.  A failed request is a
row with ``error`` set, never an exception, so one bad page does not fail the
read.  The result does not depend on how URLs are split across tasks.

``RestDataSource`` exposes the same fetch as ``spark.read.format("rest")`` for
a short explicit list of URLs given as an option.

Only the standard library is used, so executors need nothing installed.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.request
from collections import deque
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

RESPONSE_SCHEMA = "url string, status int, body string, error string"

# Statuses worth another try: rate limiting and server-side failures.
RETRY_STATUSES = (429, 500, 502, 503, 504)

# A task hands responses on once their bodies hold this many characters.
MOST_BODY_CHARS = 32 * 1024 * 1024


def fetch(url: str, *, timeout: float = 30.0, retries: int = 0, backoff: float = 1.0):
    """GET one URL; returns ``(status, body, error)``.

    ``file://`` URLs read a local file: status 200 when it was read.  An HTTP
    error status keeps its body and sets ``error``; a transport failure has
    NULL status and body.  Bodies are decoded as UTF-8 (or the declared
    charset); undecodable bytes are an error.  Rate limiting (429), server
    errors and transport failures are retried up to ``retries`` times,
    waiting as long as the server's ``Retry-After`` says or else
    ``backoff * 2**n`` seconds.
    """
    attempt = 0
    while True:
        status, body, error, retry_after = _fetch_once(url, timeout)
        retryable = error is not None and (status is None or status in RETRY_STATUSES)
        if not retryable or attempt >= retries or url.startswith("file:"):
            return status, body, error
        wait = backoff * 2**attempt if retry_after is None else retry_after
        attempt += 1
        time.sleep(wait)


def _retry_after(headers) -> float | None:
    value = headers.get("Retry-After") if headers is not None else None
    try:
        return max(0.0, float(value)) if value is not None else None
    except ValueError:
        return None


def _fetch_once(url: str, timeout: float):
    """One request: ``(status, body, error, retry_after_seconds)``."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            raw = resp.read()
            charset = resp.headers.get_content_charset() or "utf-8"
            status = getattr(resp, "status", None) or 200
            return status, raw.decode(charset), None, None
    except urllib.error.HTTPError as e:
        try:
            body = e.read().decode(e.headers.get_content_charset() or "utf-8")
        except Exception:
            body = None
        return e.code, body, f"HTTPError: {e.code} {e.reason}", _retry_after(e.headers)
    except Exception as e:
        return None, None, f"{type(e).__name__}: {e}", None


def _fetch_batches(url_col: str, threads: int, timeout: float, retries: int, backoff: float):
    def timed(url):
        if url is None:
            return None, None, "no URL", None, None
        start = time.monotonic()
        status, body, error = fetch(url, timeout=timeout, retries=retries, backoff=backoff)
        arrived = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        elapsed = int((time.monotonic() - start) * 1000) if status is not None else None
        return status, body, error, arrived, elapsed

    def answered(rows: pa.RecordBatch, results: list) -> pa.RecordBatch:
        cols = {name: rows.column(i) for i, name in enumerate(rows.schema.names)}
        cols["status"] = pa.array([r[0] for r in results], pa.int32())
        cols["body"] = pa.array([r[1] for r in results], pa.string())
        cols["error"] = pa.array([r[2] for r in results], pa.string())
        cols["fetched_at"] = pa.array([r[3] for r in results], pa.timestamp("us"))
        cols["elapsed_ms"] = pa.array([r[4] for r in results], pa.int32())
        return pa.RecordBatch.from_pydict(cols)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for batch in batches:
                urls = batch.column(batch.schema.get_field_index(url_col)).to_pylist()
                ahead: deque = deque()
                start, size, results = 0, 0, []
                for at, url in enumerate(urls):
                    ahead.append(pool.submit(timed, url))
                    # Few requests run ahead, so few bodies wait in memory.
                    while ahead and (len(ahead) >= 2 * threads or at + 1 == len(urls)):
                        results.append(ahead.popleft().result())
                        size += len(results[-1][1] or "")
                        if size >= MOST_BODY_CHARS:
                            yield answered(batch.slice(start, len(results)), results)
                            start, size, results = start + len(results), 0, []
                if results:
                    yield answered(batch.slice(start), results)

    return run


def fetch_pages(
    urls: DataFrame,
    *,
    url_col: str = "url",
    partitions: int | None = None,
    urls_per_task: int | None = None,
    threads: int = 4,
    timeout: float = 30.0,
    retries: int = 0,
    backoff: float = 1.0,
) -> DataFrame:
    """One response row per input row: its columns plus status, body, error,
    fetched_at (UTC wall clock) and elapsed_ms (NULL when no response came).

    ``partitions`` spreads the URLs over that many tasks (round robin), and
    ``urls_per_task`` over as many as their number calls for; by default the
    input's partitioning is kept.  Each evaluation fetches again,
    so callers write the result once (a responses table) and work from it.
    """
    if urls_per_task and not partitions:
        partitions = max(1, -(-urls.count() // urls_per_task))
    src = urls.repartition(partitions) if partitions else urls
    out_schema = src.select(
        "*",
        F.lit(None).cast("int").alias("status"),
        F.lit(None).cast("string").alias("body"),
        F.lit(None).cast("string").alias("error"),
        F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
        F.lit(None).cast("int").alias("elapsed_ms"),
    ).schema
    return src.mapInArrow(_fetch_batches(url_col, threads, timeout, retries, backoff), out_schema)


class _UrlChunk(InputPartition):
    def __init__(self, urls: list[str]):
        super().__init__(urls)
        self.urls = urls


class _RestReader(DataSourceReader):
    def __init__(self, options):
        self.urls = json.loads(options["urls"])
        self.parts = max(1, int(options.get("partitions", 1)))
        self.timeout = float(options.get("timeout", 30))
        self.retries = int(options.get("retries", 0))

    def partitions(self):
        n = min(self.parts, max(1, len(self.urls)))
        return [_UrlChunk(self.urls[i::n]) for i in range(n)]

    def read(self, partition):
        for url in partition.urls:
            status, body, error = fetch(url, timeout=self.timeout, retries=self.retries)
            yield (url, status, body, error)


class RestDataSource(DataSource):
    """``spark.read.format("rest").option("urls", json_list).load()``.

    Options: ``urls`` (JSON list of URLs), ``partitions`` (tasks, default 1),
    ``timeout`` (seconds, default 30), ``retries`` (default 0).
    """

    @classmethod
    def name(cls):
        return "rest"

    def schema(self):
        return RESPONSE_SCHEMA

    def reader(self, schema):
        return _RestReader(self.options)
