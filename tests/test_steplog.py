import datetime as dt

import pytest

from stratum.operators.steplog import failure_alerts, restart_plan, run_outcomes
from tests import brute
from tests.conftest import data_dir

ORDER = {s: i for i, s in enumerate(brute.STEPS)}


def attempts_of(folder):
    seen = {}
    for r in brute.table(data_dir(folder), "step_runs"):
        seen[r["step_run_id"]] = r
    return list(seen.values())


def expected_outcomes(rows):
    runs = {}
    for r in rows:
        runs.setdefault(r["run_id"], []).append(r)
    out = {}
    for run, rs in runs.items():
        ok = {r["step"] for r in rs if r["state"] == "SUCCEEDED"}
        running = any(r["state"] == "RUNNING" for r in rs)
        outcome = "SUCCEEDED" if "publish" in ok else ("RUNNING" if running else "FAILED")
        ends = [r["ended_at"] for r in rs if r["ended_at"] is not None]
        out[run] = (
            min(r["dataset"] for r in rs),
            len(rs),
            len(ok & set(brute.STEPS)),
            max((r["step"] for r in rs), key=lambda s: ORDER.get(s, -1)),
            outcome,
            min(r["started_at"] for r in rs),
            None if outcome == "RUNNING" else (max(ends) if ends else None),
        )
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outcomes_match_python(spark, folder):
    log = spark.read.parquet(f"{data_dir(folder)}/step_runs.parquet")
    got = {r["run_id"]: tuple(r)[1:] for r in run_outcomes(log).collect()}
    assert got == expected_outcomes(attempts_of(folder))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restart_plan_matches_python(spark, folder):
    rows = attempts_of(folder)
    log = spark.read.parquet(f"{data_dir(folder)}/step_runs.parquet")
    got = {r["dataset"]: (r["run_id"], r["restart_from"], r["in_progress"]) for r in restart_plan(log).collect()}
    expected = {}
    for ds in {r["dataset"] for r in rows}:
        runs = {}
        for r in rows:
            if r["dataset"] == ds:
                runs.setdefault(r["run_id"], []).append(r)
        run = max(runs, key=lambda k: (min(r["started_at"] for r in runs[k]), k))
        ok = {r["step"] for r in runs[run] if r["state"] == "SUCCEEDED"}
        first = next((s for s in brute.STEPS if s not in ok), None)
        expected[ds] = (run, first, any(r["state"] == "RUNNING" for r in runs[run]))
    assert got == expected


def test_failure_alerts_made_up_log(spark):
    # A step log made up for this test: a failure fixed by a restart, an
    # unresolved timeout, a duplicated event and a running attempt.
    t = dt.datetime(2026, 3, 1)
    rows = [
        (1, 10, "d", "extract", 1, "SUCCEEDED", t, t, None, 5),
        (2, 10, "d", "convert", 1, "FAILED", t, t, "boom", None),
        (2, 10, "d", "convert", 1, "FAILED", t, t, "boom", None),
        (3, 10, "d", "convert", 2, "SUCCEEDED", t, t, None, 5),
        (4, 11, "d", "extract", 1, "TIMEOUT", t, t, None, None),
        (5, 11, "d", "extract", 2, "STOPPED", t, t, None, None),
        (6, 11, "d", "extract", 3, "RUNNING", t, None, None, None),
    ]
    log = spark.createDataFrame(
        rows,
        "step_run_id long, run_id long, dataset string, step string, attempt int, state string, "
        "started_at timestamp_ntz, ended_at timestamp_ntz, message string, records_out long",
    )
    got = {r["step_run_id"]: r["resolved"] for r in failure_alerts(log).collect()}
    assert got == {2: True, 4: False, 5: False}
    plan = {r["dataset"]: (r["run_id"], r["restart_from"], r["in_progress"]) for r in restart_plan(log).collect()}
    assert plan == {"d": (11, "extract", True)}
    outcomes = {r["run_id"]: (r["attempts"], r["outcome"], r["ended_at"]) for r in run_outcomes(log).collect()}
    assert outcomes == {10: (3, "FAILED", t), 11: (3, "RUNNING", None)}
