"""Plain-Python versions of the jobs, used to check the Spark results."""

from __future__ import annotations

import collections
import json

import pyarrow.parquet as pq

STEPS = ("extract", "convert", "aggregate", "publish")


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def parse_body(body):
    """The records of a body, or None when it is not a usable set of records."""
    if body is None:
        return None
    try:
        value = json.loads(body)
    except ValueError:
        return None
    if isinstance(value, dict):
        return [value]
    if isinstance(value, list) and all(isinstance(x, dict) for x in value):
        return value
    return None


def usable(row) -> bool:
    return (
        row["error"] is None
        and row["status"] is not None
        and 200 <= row["status"] <= 299
        and parse_body(row["body"]) is not None
    )


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def decoded(pages) -> list[tuple]:
    out = []
    for p in pages:
        if not usable(p):
            continue
        for i, rec in enumerate(parse_body(p["body"])):
            out.append(
                (p["request_id"], i, *(as_text(rec.get(k)) for k in ("id", "name", "brewery_type", "country")),
                 json.dumps(rec, sort_keys=True))
            )
    return out


def latest_run(pages, dataset):
    runs = collections.defaultdict(list)
    for p in pages:
        if p["dataset"] == dataset:
            runs[p["run_id"]].append(p)
    best = None
    for run_id, rows in runs.items():
        if not any(usable(r) for r in rows):
            continue
        key = (min(r["fetched_at"] for r in rows), run_id)
        if best is None or key > best:
            best = key
    return None if best is None else best[1]


def gold_of_records(records: list[dict]) -> collections.Counter:
    """Counts per (brewery_type, country), '' country read as NULL."""
    return collections.Counter(
        (r.get("brewery_type"), r.get("country") or None) for r in records
    )
