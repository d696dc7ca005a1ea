"""Each job against the DuckDB statement of its expected result."""

import math
import os

import duckdb
import pytest

from stratum.plans import jobs
from tests.conftest import data_dir

CASES = [
    (jobs.keep_usable_responses, jobs.USABLE_RESPONSES_SQL),
    (jobs.report_extract_runs, jobs.RUN_REPORT_SQL),
    (jobs.land_and_replace_bronze, jobs.RECORDS_SQL),
    (jobs.convert_bronze, jobs.SILVER_SQL),
    (jobs.scan_array_landing, jobs.RECORDS_SQL),
    (jobs.scan_lines_landing, jobs.RECORDS_SQL),
    (jobs.scan_with_declared_schema, jobs.TYPED_RECORDS_SQL),
    (jobs.bronze_inferred_schema, jobs.INFERRED_TYPES_SQL),
    (jobs.write_partitioned_and_read, jobs.SILVER_SQL),
    (jobs.read_country_partitions, jobs.COUNTRY_PARTITIONS_SQL),
    (jobs.overwrite_unpartitioned, jobs.MICRO_RECORDS_SQL),
    (jobs.count_records_by_type_and_country, jobs.RECORD_COUNTS_SQL),
    (jobs.silver_to_gold, jobs.GOLD_SQL),
    (jobs.count_silver_by_country_and_state, jobs.COUNTRY_STATE_COUNTS_SQL),
    (jobs.gold_with_renamed_measure, jobs.GOLD_RENAMED_SQL),
    (jobs.publish_gold, jobs.GOLD_SQL),
    (jobs.republish_changed_gold, jobs.GOLD_FLAGGED_SQL),
    (jobs.total_per_country, jobs.COUNTRY_TOTALS_SQL),
    (jobs.aggregate_then_publish, jobs.GOLD_SQL),
    (jobs.reconcile_gold, jobs.RECONCILIATION_SQL),
    (jobs.rerun_with_new_input, jobs.MICRO_GOLD_SQL),
    (jobs.workflow_outcomes, jobs.RUN_OUTCOMES_SQL),
    (jobs.restart_points, jobs.RESTART_PLAN_SQL),
    (jobs.failed_attempts, jobs.FAILURE_ALERTS_SQL),
    (jobs.archive_step_log, jobs.ARCHIVED_EVENTS_SQL),
]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def expected(folder, sql):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    df = job(spark, root)
    cols, exp = expected(root, sql)
    assert df.columns == cols
    assert rows(tuple(r) for r in df.collect()) == rows(exp)
