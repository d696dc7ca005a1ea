import datetime as dt
import random

import pytest

from stratum.streaming import read_alerts, step_events, watch_deadlines

START = dt.datetime(2026, 3, 1)
LOG = "step_run_id long, run_id long, dataset string, step string, attempt int, started_at timestamp_ntz, ended_at timestamp_ntz"


@pytest.mark.parametrize("deliveries", [1, 4])
def test_missed_deadlines_are_reported_once(spark, scratch, deliveries):
    random.seed(deliveries)
    log = []
    for k in range(60):
        began = START + dt.timedelta(minutes=random.randint(0, 600), microseconds=k)
        took = random.choice([None, 0, 5, 29, 30, 31, 90])
        log += [(k, k // 4, None if k == 5 else "d", "convert", 1, began, None if took is None else began + dt.timedelta(minutes=took))] * random.choice([1, 1, 2])
    events = sorted(step_events(spark.createDataFrame(log, LOG)).collect(), key=lambda e: e["event_at"])
    columns = step_events(spark.createDataFrame(log, LOG)).schema
    size = len(events) // deliveries + 1
    for at in range(0, len(events), size):
        spark.createDataFrame(events[at : at + size], columns).write.mode("append").parquet(f"{scratch}/events")
        for _ in range(2):  # the second call finds nothing new
            watch_deadlines(spark, f"{scratch}/events", f"{scratch}/alerts", f"{scratch}/checkpoint")
    found = sorted(tuple(r)[:1] + tuple(r)[5:] for r in read_alerts(spark, f"{scratch}/alerts").collect())
    allowed, last = dt.timedelta(minutes=30), events[-1]["event_at"]
    assert found == sorted({(k, began, began + allowed) for k, *_, began, ended in log if (ended is None or ended > began + allowed) and began + allowed < last})
