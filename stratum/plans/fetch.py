"""Fetching a run of API pages into the responses table.

The responses table holds one row per HTTP request (``request_id, run_id,
dataset, url, page, per_page, fetched_at, status, elapsed_ms, body, error``).
A fetch run appends its rows once; extract then works from the table, so a
re-run of extract never calls the API again.
"""

from __future__ import annotations

import logging
import random
import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stratum.operators.responses import with_records
from stratum.sources.rest import fetch_pages

log = logging.getLogger(__name__)

RESPONSE_COLUMNS = (
    "request_id", "run_id", "dataset", "url", "page", "per_page",
    "fetched_at", "status", "elapsed_ms", "body", "error",
)


class IncompleteFetchError(RuntimeError):
    """Some pages of an API could not be fetched; ``datasets`` says why, by dataset."""

    def __init__(self, datasets: Mapping[str, str]):
        super().__init__("; ".join(f"{ds}: {why}" for ds, why in sorted(datasets.items())))
        self.datasets = dict(datasets)


def fetch_run(
    spark: SparkSession,
    urls: DataFrame,
    responses_path: str,
    dataset: str,
    *,
    run_id: int | None = None,
    partitions: int | None = None,
    threads: int = 4,
    timeout: float = 30.0,
    retries: int = 2,
    counter: Observation | None = None,
) -> int:
    """Fetch every URL of ``urls`` (column ``url``) and append the responses.

    ``page`` and ``per_page`` are read from the URL's query when the input
    lacks them.  ``request_id`` is a hash of the run, URL and page, stable
    across task retries.  With ``counter``, the appended requests and the
    empty pages among them are counted while writing (``requests`` and
    ``empty_pages``).  Returns the run id.
    """
    run_id = run_id if run_id is not None else random.getrandbits(62)
    src = urls
    if "page" not in src.columns:
        src = src.withColumn("page", F.expr("try_cast(parse_url(url, 'QUERY', 'page') AS INT)"))
    if "per_page" not in src.columns:
        src = src.withColumn(
            "per_page", F.expr("try_cast(parse_url(url, 'QUERY', 'per_page') AS INT)")
        )
    keyed = src.select(
        F.lit(dataset).alias("dataset"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        "url",
        "page",
        "per_page",
    )
    metrics = []
    if counter is not None:
        empty = F.col("_records").isNotNull() & (F.size("_records") == 0)
        metrics = [F.count(F.lit(1)).alias("requests"), F.count_if(empty).alias("empty_pages")]
    _append_responses(
        keyed, responses_path, metrics, counter,
        partitions=partitions, threads=threads, timeout=timeout, retries=retries,
    )
    return run_id


def _append_responses(
    urls: DataFrame,
    responses_path: str,
    metrics: list[Column],
    counter: Observation | None,
    attempt: int = 0,
    **fetch_options,
) -> None:
    """Fetch (dataset, run_id, url, page, per_page) rows and append the responses.

    ``request_id`` hashes the run, URL, page and attempt, so it is stable across
    task retries.  ``metrics`` are observed into ``counter`` while writing; they
    may use ``_records``, the field maps of a usable response's records.  Each
    append writes a folder of its own, so appends don't disturb each other.
    """
    key = F.xxhash64("run_id", "url", "page", "per_page", F.lit(attempt))
    keyed = urls.select(key.bitwiseAND(F.lit(2**63 - 1)).alias("request_id"), "*")
    out = fetch_pages(keyed, **fetch_options).select(*RESPONSE_COLUMNS)
    if counter is not None and metrics:
        out = with_records(out, RESPONSE_COLUMNS).observe(counter, *metrics).select(*RESPONSE_COLUMNS)
    out.write.parquet(f"{responses_path}/write={uuid.uuid4().hex}")


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """A responses table with the rows of every append below ``path``."""
    return spark.read.option("recursiveFileLookup", "true").parquet(path)


def fetch_page_range(
    spark: SparkSession,
    api_url: str,
    responses_path: str,
    dataset: str,
    *,
    per_page: int = 50,
    run_id: int | None = None,
    **options,
) -> int:
    """Fetch pages 1, 2, ... of one paged API until a page is empty.

    The one-API case of ``fetch_page_ranges``, with its options; returns the run id.
    """
    ids = fetch_page_ranges(
        spark,
        [(dataset, api_url, per_page)],
        responses_path,
        run_ids=None if run_id is None else {dataset: run_id},
        **options,
    )
    return ids[dataset]


def fetch_page_ranges(
    spark: SparkSession,
    apis: Sequence[tuple[str, str, int]],
    responses_path: str,
    *,
    pages_per_round: int = 64,
    max_pages_per_round: int | None = None,
    max_pages: int | None = None,
    repeats: int = 3,
    pause: float = 10.0,
    run_ids: Mapping[str, int] | None = None,
    partitions: int | None = None,
    threads: int = 4,
    timeout: float = 30.0,
    retries: int = 2,
) -> dict[str, int]:
    """Fetch pages 1, 2, ... of several paged APIs until each answers an empty page.

    ``apis`` holds ``(dataset, api_url, per_page)``, one entry per dataset.
    Each round is one Spark job over the next ``pages_per_round`` pages of
    every API still being fetched, so the pages of all datasets are fetched
    in parallel and the number of jobs is that of the longest API, not the
    sum over all of them.  An API ends with its first empty page; which pages
    were empty or failed is observed while the round is written, so the
    responses table is never read back.  Each dataset gets one run id for all
    its rounds (``run_ids`` may fix them); returns the run ids by dataset.

    With ``max_pages_per_round`` above ``pages_per_round`` the round size
    doubles after each round up to that cap, so a long API takes a number
    of jobs that grows with the logarithm of its length up to the cap and
    linearly beyond it, at the price of up to one larger round of requests
    past the end of the data.

    Pages before the end that gave no usable response are asked for again, up
    to ``repeats`` times, after ``pause`` seconds and twice as long each time.
    A fetch is complete or fails: when such a page stays unavailable, or
    ``max_pages`` pages hold no empty one, the other APIs are finished and then
    ``IncompleteFetchError`` is raised.
    """
    names = [a[0] for a in apis]
    if len(set(names)) != len(names):
        raise ValueError("give one API per dataset")
    fixed = dict(run_ids or {})
    ids = {ds: fixed.get(ds, random.getrandbits(62)) for ds in names}
    cap = max(pages_per_round, max_pages_per_round or pages_per_round)
    size = pages_per_round
    active = list(apis)
    incomplete: dict[str, str] = {}
    first = 1
    options = dict(partitions=partitions, threads=threads, timeout=timeout, retries=retries)
    while active:
        last = first + size - 1 if max_pages is None else min(first + size - 1, max_pages)
        urls = _round_urls(spark, [(ds, ids[ds], url, pp) for ds, url, pp in active], first, last)
        failed, ends = _fetch_round(urls, responses_path, 0, options)
        for attempt in range(1, repeats + 2):
            # Pages past the end don't matter.
            failed = {(ds, page) for ds, page in failed if ds not in ends or page < ends[ds]}
            if not failed or attempt > repeats:
                break
            log.warning("%s pages failed; asking again", len(failed))
            time.sleep(pause * 2 ** (attempt - 1))
            again = urls.where(_page_key().isin([f"{page} {ds}" for ds, page in sorted(failed)]))
            failed, found = _fetch_round(again, responses_path, attempt, options)
            ends = {ds: min(m[ds] for m in (ends, found) if ds in m) for ds in {**ends, **found}}
        for ds, page in sorted(failed, reverse=True):
            incomplete[ds] = f"page {page} stayed unavailable"
        active = [a for a in active if a[0] not in ends and a[0] not in incomplete]
        log.info("pages %s-%s fetched; %s APIs go on", first, last, len(active))
        if last == max_pages:
            incomplete |= {ds: f"no empty page up to page {last}" for ds, *_ in active}
            break
        first = last + 1
        size = min(size * 2, cap)
    if incomplete:
        raise IncompleteFetchError(incomplete)
    return ids


def _page_key() -> Column:
    """A page of a dataset as one text, page number first."""
    return F.concat_ws(" ", F.col("page").cast("string"), F.col("dataset"))


def _fetch_round(
    urls: DataFrame, responses_path: str, attempt: int, options: dict
) -> tuple[set[tuple[str, int]], dict[str, int]]:
    """Fetch one round; its failed (dataset, page) pairs and each dataset's first empty page."""
    counter = Observation(f"fetch-round-{uuid.uuid4().hex[:12]}")
    usable = F.col("_records").isNotNull()
    metrics = [
        F.collect_set(F.when(~usable, _page_key())).alias("failed"),
        F.collect_set(F.when(usable & (F.size("_records") == 0), _page_key())).alias("empty"),
    ]
    _append_responses(urls, responses_path, metrics, counter, attempt, **options)
    failed, empty = (
        [(ds, int(page)) for page, ds in (key.split(" ", 1) for key in counter.get.get(name) or [])]
        for name in ("failed", "empty")
    )
    ends: dict[str, int] = {}
    for ds, page in empty:
        ends[ds] = min(page, ends.get(ds, page))
    return set(failed), ends


def _round_urls(
    spark: SparkSession, apis: list[tuple[str, int, str, int]], first: int, last: int
) -> DataFrame:
    """(dataset, run_id, url, page, per_page) for pages first..last of every API.

    Built from literals over ``spark.range`` (one row per API and page), so no
    Python task is needed and the rows spread over the default parallelism.
    """
    width = last - first + 1

    def pick(values):
        return F.array(*[F.lit(v) for v in values])[F.expr(f"CAST(id DIV {width} AS INT)")]

    prefixes = [f"{url}{'&' if '?' in url else '?'}page=" for _, _, url, _ in apis]
    page = (F.col("id") % width + first).cast("int")
    per_page = pick([pp for *_, pp in apis]).cast("int")
    return spark.range(len(apis) * width).select(
        pick([ds for ds, *_ in apis]).alias("dataset"),
        pick([run for _, run, *_ in apis]).cast("bigint").alias("run_id"),
        F.concat(
            pick(prefixes), page.cast("string"), F.lit("&per_page="), per_page.cast("string")
        ).alias("url"),
        page.alias("page"),
        per_page.alias("per_page"),
    )
