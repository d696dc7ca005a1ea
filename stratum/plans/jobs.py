"""Ready-to-run jobs over a folder of input tables.

Each job takes a session and the folder holding the input tables
(``brewery_records``, ``api_pages``, ``step_runs``, ``run_settings``, one
Parquet dataset each) and returns a DataFrame.  Jobs that write layers use a
fresh folder below the session's checkpoint folder for every call and keep it,
so the returned DataFrame stays readable after the call.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratum.functions.records import record_json
from stratum.operators import steplog
from stratum.operators.aggregates import count_by, rename_columns
from stratum.operators.responses import decode_records, run_report, usable_responses
from stratum.plans.catalog import DEFAULT_DATABASE, DEFAULT_TABLE, publish
from stratum.plans.layers import aggregate, convert, extract, read_silver
from stratum.plans.quarantine import convert_with_quarantine
from stratum.plans.reconcile import reconcile
from stratum.plans.schemas import schema_history
from stratum.plans.snapshots import snapshot_changes
from stratum.plans.workflow import DatasetLayout, StepLog, refresh, refresh_many
from stratum.session import fresh_location
from stratum.sources.json_files import ARRAY, LINES, inferred_columns, land_json, read_json
from stratum.sources.parquet_files import read_parquet, read_partitions, write_parquet
from stratum.sources.tables import read_table
from stratum.streaming.events import archive_new_events, read_events

log = logging.getLogger(__name__)

# Columns of a landed record in bronze once read with a declared schema.
TYPED_RECORD_SCHEMA = (
    "id string, brewery_type string, country string, latitude double, longitude double, "
    "tags array<string>"
)


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "brewery_records")


def _silver(spark: SparkSession, root: str) -> tuple[str, StructType]:
    """Write the records as silver (Parquet partitioned by country)."""
    records = _records(spark, root)
    path = fresh_location(spark, "silver")
    write_parquet(records, path, partition_by=["country"])
    return path, records.schema


def _gold(spark: SparkSession, root: str) -> tuple[str, DataFrame]:
    silver_path, schema = _silver(spark, root)
    gold_path = fresh_location(spark, "gold")
    gold = aggregate(spark, silver_path, gold_path, silver_schema=schema)
    return gold_path, gold


# -- counts over records and silver -------------------------------------------


def count_records_by_type_and_country(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (brewery_type, country) of the records as they are."""
    return count_by(_records(spark, root), ["brewery_type", "country"])


def silver_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """Silver written from the records, then gold recomputed and read back."""
    return _gold(spark, root)[1]


def count_silver_by_country_and_state(spark: SparkSession, root: str) -> DataFrame:
    """Rows of silver per (country, state_province)."""
    silver_path, schema = _silver(spark, root)
    silver = read_silver(spark, silver_path, schema)
    return count_by(silver, ["country", "state_province"])


def gold_with_renamed_measure(spark: SparkSession, root: str) -> DataFrame:
    """Gold with record_count renamed to n_records."""
    return rename_columns(_gold(spark, root)[1], {"record_count": "n_records"})


def reconcile_gold(spark: SparkSession, root: str) -> DataFrame:
    """Gold checked against silver: totals, group count and key uniqueness."""
    silver_path, schema = _silver(spark, root)
    gold_path = fresh_location(spark, "gold")
    gold = aggregate(spark, silver_path, gold_path, silver_schema=schema)
    return reconcile(read_silver(spark, silver_path, schema), gold)


# -- JSON landing and scans ------------------------------------------------------


def encode_records(spark: SparkSession, root: str) -> DataFrame:
    """Each record as one JSON object text with null fields written out."""
    records = _records(spark, root)
    return records.select("id", record_json(records).alias("record"))


def land_and_replace_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Land the Canadian records, replace them by all records, read back."""
    records = _records(spark, root)
    path = fresh_location(spark, "bronze")
    land_json(records.where(F.col("country") == "Canada"), path)
    land_json(records, path)
    return read_json(spark, path).select(*records.columns)


def scan_array_landing(spark: SparkSession, root: str) -> DataFrame:
    """Records landed as one-line JSON arrays, scanned with inference.

    They are landed as JSON Lines too; both must scan to the same rows.
    """
    records = _records(spark, root)
    path = fresh_location(spark, "bronze-array")
    land_json(records, path, layout=ARRAY)
    scanned = read_json(spark, path).select(*records.columns)

    def checksum(rows: DataFrame) -> tuple:
        total = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
        return tuple(rows.agg(F.count(F.lit(1)), total).first())

    if checksum(scanned) != checksum(scan_lines_landing(spark, root)):
        raise RuntimeError("the two layouts of bronze scan to different rows")
    return scanned


def scan_lines_landing(spark: SparkSession, root: str) -> DataFrame:
    """Records landed as JSON Lines, scanned with inference."""
    records = _records(spark, root)
    path = fresh_location(spark, "bronze-lines")
    land_json(records, path, layout=LINES)
    return read_json(spark, path).select(*records.columns)


def scan_with_declared_schema(spark: SparkSession, root: str) -> DataFrame:
    """Records landed as JSON Lines, scanned with a declared six-column schema."""
    path = fresh_location(spark, "bronze")
    land_json(_records(spark, root), path)
    return read_json(spark, path, schema=TYPED_RECORD_SCHEMA)


def bronze_inferred_schema(spark: SparkSession, root: str) -> DataFrame:
    """Column names and types that inference gives the landed records."""
    path = fresh_location(spark, "bronze")
    land_json(_records(spark, root), path)
    return inferred_columns(spark, path)


def convert_bronze(spark: SparkSession, root: str) -> DataFrame:
    """The convert job over the records landed as bronze; silver read back."""
    records = _records(spark, root)
    bronze = fresh_location(spark, "bronze")
    land_json(records, bronze)
    silver = convert(spark, bronze, fresh_location(spark, "silver"))
    return silver.select(*records.columns)


# Every column of a landed record.
RECORD_SCHEMA = (
    "id string, name string, brewery_type string, address_1 string, address_2 string, "
    "address_3 string, city string, state_province string, postal_code string, country string, "
    "longitude double, latitude double, phone string, website_url string, state string, "
    "street string, updated_at string, tags array<string>"
)


def convert_lines_with_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Bronze lines converted to silver, malformed records set aside; both read back."""
    work = fresh_location(spark, "quarantine")
    schema = StructType.fromDDL(RECORD_SCHEMA)
    return convert_with_quarantine(
        read_table(spark, root, "bronze_lines"), f"{work}/silver", f"{work}/malformed", schema
    )


# -- Parquet sinks ----------------------------------------------------------------


def write_partitioned_and_read(spark: SparkSession, root: str) -> DataFrame:
    """Records written partitioned by country and read back.

    A second write in error-if-exists mode must raise and leave the first
    data in place.
    """
    records = _records(spark, root)
    path = fresh_location(spark, "silver")
    write_parquet(records, path, partition_by=["country"], mode="errorifexists")
    try:
        write_parquet(records, path, partition_by=["country"], mode="errorifexists")
    except AnalysisException as e:
        log.info("second write refused as expected: %s", e.getCondition())
    else:
        raise AssertionError(f"error-if-exists write to {path} did not raise")
    return read_silver(spark, path, records.schema)


def read_country_partitions(
    spark: SparkSession, root: str, countries: Sequence[str] = ("United States", "Canada")
) -> DataFrame:
    """Only the silver partitions of the given countries (exact match)."""
    path, schema = _silver(spark, root)
    data = [f for f in schema.fields if f.name != "country"]
    on_disk = StructType(data + [schema["country"]])
    return read_partitions(spark, path, "country", countries, schema=on_disk).select(
        *schema.fieldNames()
    )


def overwrite_unpartitioned(spark: SparkSession, root: str) -> DataFrame:
    """All records written, then replaced by the 'micro' ones; read back."""
    records = _records(spark, root)
    path = fresh_location(spark, "parquet")
    write_parquet(records, path)
    write_parquet(records.where(F.col("brewery_type") == "micro"), path, mode="overwrite")
    return read_parquet(spark, path, schema=records.schema)


# -- catalog -----------------------------------------------------------------------


def publish_gold(spark: SparkSession, root: str, table: str = DEFAULT_TABLE) -> DataFrame:
    """Gold published as an external table; the table read by name."""
    gold_path, gold = _gold(spark, root)
    return publish(spark, gold_path, table=table, schema=gold.schema)


def republish_changed_gold(spark: SparkSession, root: str, table: str = DEFAULT_TABLE) -> DataFrame:
    """Gold published, rewritten with a ``repeated`` flag, and published again."""
    gold_path, gold = _gold(spark, root)
    publish(spark, gold_path, table=table, schema=gold.schema)
    flagged = gold.withColumn("repeated", F.col("record_count") > 1)
    staging = fresh_location(spark, "gold-next")
    write_parquet(flagged, staging)
    write_parquet(read_parquet(spark, staging, schema=flagged.schema), gold_path)
    return publish(spark, gold_path, table=table, schema=flagged.schema)


# Ad-hoc SQL over the published gold table: total records per country.
TOTAL_PER_COUNTRY_SQL = (
    "SELECT country, CAST(SUM(record_count) AS BIGINT) AS total "
    "FROM IDENTIFIER(:table) GROUP BY country"
)


def total_per_country(spark: SparkSession, root: str, table: str = DEFAULT_TABLE) -> DataFrame:
    """SQL over the published gold table: total records per country."""
    publish_gold(spark, root, table=table)
    return spark.sql(TOTAL_PER_COUNTRY_SQL, args={"table": f"{DEFAULT_DATABASE}.{table}"})


def aggregate_then_publish(spark: SparkSession, root: str, table: str = DEFAULT_TABLE) -> DataFrame:
    """The aggregate job as deployed: gold recomputed, written, then published."""
    silver_path, schema = _silver(spark, root)
    gold_path = fresh_location(spark, "gold")
    gold = aggregate(spark, silver_path, gold_path, silver_schema=schema)
    return publish(spark, gold_path, table=table, schema=gold.schema)


# -- responses ----------------------------------------------------------------------


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_pages")


def keep_usable_responses(spark: SparkSession, root: str) -> DataFrame:
    """Responses that carry a usable set of records."""
    return usable_responses(_responses(spark, root)).select(
        "request_id", "run_id", "dataset", "body"
    )


def decode_response_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of every usable response."""
    return decode_records(_responses(spark, root))


def report_extract_runs(spark: SparkSession, root: str) -> DataFrame:
    """Per extract run: requests, usable, failed, empty pages, records, span."""
    return run_report(_responses(spark, root))


def extract_latest_run(spark: SparkSession, root: str, dataset: str = "breweries") -> DataFrame:
    """The extract job: the dataset's latest usable run landed as bronze."""
    bronze = fresh_location(spark, "bronze")
    return extract(spark, _responses(spark, root), bronze, dataset).records


def changes_between_runs(spark: SparkSession, root: str) -> DataFrame:
    """Breweries that each extract run added, removed or changed."""
    return snapshot_changes(_responses(spark, root))


def field_types_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Which fields and types each extract run delivered, and where types conflict."""
    return schema_history(_responses(spark, root))


# -- whole workflow --------------------------------------------------------------------


def refresh_dataset(spark: SparkSession, root: str, dataset: str = "breweries") -> DataFrame:
    """The whole workflow for one dataset; the published gold table."""
    work = fresh_location(spark, "workflow")
    layout = DatasetLayout.under(work, dataset)
    return refresh(
        spark, _responses(spark, root), layout, step_log=StepLog(spark, f"{work}/step_log")
    )


def refresh_every_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The workflow for every dataset of the run settings, each into its own gold.

    The settings table has one row per configured dataset, so it is read on
    the driver to plan one workflow per dataset.
    """
    work = fresh_location(spark, "workflow")
    responses = _responses(spark, root)
    step_log = StepLog(spark, f"{work}/step_log")
    settings = read_table(spark, root, "run_settings").orderBy("dataset").collect()
    layouts = [DatasetLayout.from_settings(row.asDict(), f"{work}/storage") for row in settings]
    golds = refresh_many(spark, responses, layouts, step_log=step_log)
    out = spark.createDataFrame(
        [], "dataset string, brewery_type string, country string, record_count bigint"
    )
    for layout, gold in zip(layouts, golds):
        out = out.unionByName(gold.select(F.lit(layout.dataset).alias("dataset"), *gold.columns))
    return out


def rerun_with_new_input(spark: SparkSession, root: str) -> DataFrame:
    """All records, then only the 'micro' ones, through the same layers."""
    records = _records(spark, root)
    work = fresh_location(spark, "rerun")
    bronze, silver, gold = f"{work}/bronze", f"{work}/silver", f"{work}/gold"
    for batch in (records, records.where(F.col("brewery_type") == "micro")):
        land_json(batch, bronze)
        convert(spark, bronze, silver, schema=records.schema)
        result = aggregate(spark, silver, gold)
    return result


# -- step log -------------------------------------------------------------------------


def _step_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "step_runs")


def archive_step_log(spark: SparkSession, root: str) -> DataFrame:
    """The step log archived as a stream, each event once; the archive read back."""
    work = fresh_location(spark, "step-events")
    schema = _step_log(spark, root).schema
    archive = f"{work}/archive"
    # As a pattern, the table may be a folder of files or a single one.
    source = f"{root.rstrip('/')}/step_runs[.]parquet"
    archive_new_events(spark, source, archive, f"{work}/failures", f"{work}/checkpoint", schema)
    return read_events(spark, archive, schema)


def workflow_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One outcome per workflow run."""
    return steplog.run_outcomes(_step_log(spark, root))


def restart_points(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset, the step its latest run must restart from."""
    return steplog.restart_plan(_step_log(spark, root))


def failed_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Failed, stopped and timed-out attempts, marked when a restart resolved them."""
    return steplog.failure_alerts(_step_log(spark, root))


# -- SQL statements of the expected results (DuckDB dialect, tables as views) ----------

# The 18 record columns with a '' country read back as NULL, as silver holds them.
_SILVER_COLUMNS_SQL = (
    "id, name, brewery_type, address_1, address_2, address_3, city, state_province, "
    "postal_code, NULLIF(country, '') AS country, longitude, latitude, phone, website_url, "
    "state, street, updated_at, tags"
)

# Records exactly as stored.
RECORDS_SQL = "SELECT * FROM brewery_records"

# Silver: the records with '' country read back as NULL.
SILVER_SQL = f"SELECT {_SILVER_COLUMNS_SQL} FROM brewery_records"

# Rows per (brewery_type, country) of the records as they are.
RECORD_COUNTS_SQL = (
    "SELECT brewery_type, country, COUNT(*)::BIGINT AS record_count "
    "FROM brewery_records GROUP BY brewery_type, country"
)

# Gold: rows of silver per (brewery_type, country).
GOLD_SQL = (
    "SELECT brewery_type, NULLIF(country, '') AS country, COUNT(*)::BIGINT AS record_count "
    "FROM brewery_records GROUP BY 1, 2"
)

# Gold with the measure renamed.
GOLD_RENAMED_SQL = (
    "SELECT brewery_type, NULLIF(country, '') AS country, COUNT(*)::BIGINT AS n_records "
    "FROM brewery_records GROUP BY 1, 2"
)

# Gold with the added repeated flag.
GOLD_FLAGGED_SQL = (
    "SELECT brewery_type, NULLIF(country, '') AS country, COUNT(*)::BIGINT AS record_count, "
    "COUNT(*) > 1 AS repeated FROM brewery_records GROUP BY 1, 2"
)

# Rows of silver per (country, state_province).
COUNTRY_STATE_COUNTS_SQL = (
    "SELECT NULLIF(country, '') AS country, state_province, COUNT(*)::BIGINT AS record_count "
    "FROM brewery_records GROUP BY 1, 2"
)

# Total records per country of gold.
COUNTRY_TOTALS_SQL = (
    "SELECT NULLIF(country, '') AS country, COUNT(*)::BIGINT AS total "
    "FROM brewery_records GROUP BY 1"
)

# Gold after a second run over only the 'micro' records.
MICRO_GOLD_SQL = (
    "SELECT brewery_type, NULLIF(country, '') AS country, COUNT(*)::BIGINT AS record_count "
    "FROM brewery_records WHERE brewery_type = 'micro' GROUP BY 1, 2"
)

# Reconciliation figures of gold against silver.
RECONCILIATION_SQL = (
    "SELECT COUNT(*)::BIGINT AS silver_rows, COUNT(*)::BIGINT AS gold_total, "
    "(SELECT COUNT(*) FROM (SELECT DISTINCT brewery_type, NULLIF(country, '') "
    "FROM brewery_records))::BIGINT AS gold_groups, 0::BIGINT AS repeated_keys "
    "FROM brewery_records"
)

# Silver rows of the two default countries.
COUNTRY_PARTITIONS_SQL = (
    f"SELECT {_SILVER_COLUMNS_SQL} FROM brewery_records "
    "WHERE country IN ('United States', 'Canada')"
)

# Records whose brewery_type is exactly 'micro'.
MICRO_RECORDS_SQL = "SELECT * FROM brewery_records WHERE brewery_type = 'micro'"

# Records through the declared six-column schema.
TYPED_RECORDS_SQL = (
    "SELECT id, brewery_type, country, latitude, longitude, tags FROM brewery_records"
)

# Inferred bronze column types.
INFERRED_TYPES_SQL = (
    "SELECT column_name, CASE column_type WHEN 'DOUBLE' THEN 'double' "
    "WHEN 'VARCHAR[]' THEN 'array<string>' ELSE 'string' END AS data_type "
    "FROM (DESCRIBE brewery_records)"
)

# A response is usable: no error, a 2xx status, JSON that is an object or an
# array of objects only.
_USABLE_SQL = (
    "error IS NULL AND status BETWEEN 200 AND 299 AND body IS NOT NULL AND CASE "
    "WHEN NOT json_valid(body) THEN FALSE WHEN json_type(body) = 'OBJECT' THEN TRUE "
    "WHEN json_type(body) = 'ARRAY' THEN COALESCE(list_bool_and(list_transform("
    "json_extract(body, '$[*]'), lambda x: json_type(x) = 'OBJECT')), TRUE) ELSE FALSE END"
)

# Usable responses.
USABLE_RESPONSES_SQL = (
    f"SELECT request_id, run_id, dataset, body FROM api_pages WHERE {_USABLE_SQL}"
)

# Per extract run: requests, usable, failed, empty pages, records, span.
RUN_REPORT_SQL = (
    "WITH r AS (SELECT run_id, dataset, fetched_at, body, "
    f"COALESCE({_USABLE_SQL}, FALSE) AS usable FROM api_pages) "
    "SELECT run_id, MIN(dataset) AS dataset, COUNT(*)::BIGINT AS requests, "
    "COUNT(*) FILTER (WHERE usable)::BIGINT AS usable, "
    "COUNT(*) FILTER (WHERE NOT usable)::BIGINT AS failed, "
    "COUNT(*) FILTER (WHERE CASE WHEN usable THEN json_type(body) = 'ARRAY' "
    "AND json_array_length(body) = 0 ELSE FALSE END)::BIGINT AS empty_pages, "
    "COALESCE(SUM(CASE WHEN NOT usable THEN 0 WHEN json_type(body) = 'OBJECT' THEN 1 "
    "ELSE json_array_length(body) END), 0)::BIGINT AS records, "
    "MIN(fetched_at) AS first_fetched_at, MAX(fetched_at) AS last_fetched_at "
    "FROM r GROUP BY run_id"
)

# One outcome per workflow run.
# Every event once: events that repeat an id are copies.
ARCHIVED_EVENTS_SQL = "SELECT DISTINCT * FROM step_runs"

RUN_OUTCOMES_SQL = """
WITH s AS (SELECT DISTINCT * FROM step_runs),
r AS (
  SELECT run_id, MIN(dataset) AS dataset, COUNT(DISTINCT step_run_id)::BIGINT AS attempts,
    COUNT(DISTINCT CASE WHEN state = 'SUCCEEDED' THEN step END)::INT AS succeeded_steps,
    MAX(CASE step WHEN 'extract' THEN 1 WHEN 'convert' THEN 2 WHEN 'aggregate' THEN 3
        WHEN 'publish' THEN 4 END) AS pos,
    BOOL_OR(step = 'publish' AND state = 'SUCCEEDED') AS published,
    BOOL_OR(state = 'RUNNING') AS running,
    MIN(started_at) AS started_at, MAX(ended_at) AS max_ended_at
  FROM s GROUP BY run_id)
SELECT run_id, dataset, attempts, succeeded_steps,
  CASE pos WHEN 1 THEN 'extract' WHEN 2 THEN 'convert' WHEN 3 THEN 'aggregate'
    WHEN 4 THEN 'publish' END AS last_step,
  CASE WHEN published THEN 'SUCCEEDED' WHEN running THEN 'RUNNING' ELSE 'FAILED' END AS outcome,
  started_at,
  CASE WHEN NOT published AND running THEN NULL ELSE max_ended_at END AS ended_at
FROM r
"""

# Per dataset: its latest run and the step a restart begins with.
RESTART_PLAN_SQL = """
WITH runs AS (
  SELECT dataset, run_id, MIN(started_at) AS first_started_at,
    BOOL_OR(step = 'extract' AND state = 'SUCCEEDED') AS e,
    BOOL_OR(step = 'convert' AND state = 'SUCCEEDED') AS c,
    BOOL_OR(step = 'aggregate' AND state = 'SUCCEEDED') AS a,
    BOOL_OR(step = 'publish' AND state = 'SUCCEEDED') AS p,
    BOOL_OR(state = 'RUNNING') AS in_progress
  FROM step_runs GROUP BY dataset, run_id),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY dataset
    ORDER BY first_started_at DESC, run_id DESC) AS rn FROM runs)
SELECT dataset, run_id,
  CASE WHEN NOT e THEN 'extract' WHEN NOT c THEN 'convert' WHEN NOT a THEN 'aggregate'
    WHEN NOT p THEN 'publish' END AS restart_from,
  in_progress
FROM ranked WHERE rn = 1
"""

# Failed, stopped and timed-out attempts, with whether a later attempt succeeded.
FAILURE_ALERTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM step_runs)
SELECT f.step_run_id, f.run_id, f.dataset, f.step, f.attempt, f.state, f.started_at,
  f.ended_at, f.message,
  EXISTS (SELECT 1 FROM s o WHERE o.run_id = f.run_id AND o.step = f.step
          AND o.state = 'SUCCEEDED' AND o.attempt > f.attempt) AS resolved
FROM s f WHERE f.state IN ('FAILED', 'STOPPED', 'TIMEOUT')
"""
