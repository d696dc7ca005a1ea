"""The whole workflow for a dataset: extract, convert, aggregate, publish.

Each step starts only after the previous one succeeded.  Every attempt is
recorded in a step log - a table in the same shape as the deployment's step
log (``step_run_id, run_id, dataset, step, attempt, state, started_at,
ended_at, message, records_out``) - appended to a shared folder.  A stopped
or failed run is resumed from the first step without a succeeded attempt,
which is exactly what ``restart_plan`` computes from that log; the resumed
step rewrites its output as a whole, so partial output of the stopped
attempt never survives.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import random
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stratum.metrics import observed
from stratum.operators.steplog import STEPS
from stratum.plans.catalog import DEFAULT_DATABASE, DEFAULT_TABLE, publish
from stratum.plans.fetch import fetch_page_range, read_responses
from stratum.plans.layers import (
    EMPTY_RECORD_SCHEMA,
    GOLD_KEYS,
    SKIP,
    aggregate,
    convert,
    extract,
)

log = logging.getLogger(__name__)

STEP_LOG_SCHEMA = (
    "step_run_id bigint, run_id bigint, dataset string, step string, attempt int, "
    "state string, started_at timestamp_ntz, ended_at timestamp_ntz, message string, "
    "records_out bigint"
)

# The stage before the four steps, when a run starts from an API's address.
FETCH = "fetch"

GOLD_SCHEMA = "brewery_type string, country string, record_count bigint"


def table_name(dataset: str) -> str:
    """A legal name for a dataset's gold table; catalogs ignore case, so names that differ in it are told apart."""
    plain = re.sub("[^a-z0-9_]", "_", dataset.lower())
    if plain != dataset:
        plain += "_" + hashlib.sha256(dataset.encode()).hexdigest()[:12]
    return f"{plain}_views"


@dataclass(frozen=True)
class DatasetLayout:
    """Where one dataset's layers live and under which name gold is published."""

    dataset: str
    bronze: str
    silver: str
    gold: str
    database: str = DEFAULT_DATABASE
    table: str = DEFAULT_TABLE
    partition_column: str = "country"
    # When set, each run writes gold to a folder of its own (``<gold>.v<run>``)
    # and the catalog entry is moved to it in one step, so table readers see
    # the previous gold until the new one is complete.  Earlier versions stay
    # for the storage's lifecycle rules to expire.
    versioned_gold: bool = False

    def gold_of_run(self, run_id: int) -> str:
        """Where a run writes gold."""
        return f"{self.gold}.v{run_id}" if self.versioned_gold else self.gold

    @classmethod
    def under(cls, root: str, dataset: str, **kwargs) -> DatasetLayout:
        """All layers below one folder: ``<root>/{bronze,silver,gold}/...``."""
        root = root.rstrip("/")
        return cls(
            dataset=dataset,
            bronze=f"{root}/bronze/{dataset}.json",
            silver=f"{root}/silver/{dataset}.parquet",
            gold=f"{root}/gold/{dataset}/views.parquet",
            **kwargs,
        )

    @classmethod
    def from_settings(cls, settings: dict, storage_root: str, **kwargs) -> DatasetLayout:
        """Layers from a row of the run settings.

        Bronze and silver are named by the dataset inside their buckets; gold
        gets a folder and a table name of its own per dataset, so datasets
        that share a gold bucket never overwrite each other.  ``storage_root``
        is prefixed to bucket names (``"s3a://"`` on object storage).
        """
        dataset = settings["dataset"]
        root = storage_root if storage_root.endswith("/") else storage_root + "/"
        return cls(
            dataset=dataset,
            bronze=f"{root}{settings['bronze_bucket']}/{dataset}.json",
            silver=f"{root}{settings['silver_bucket']}/{dataset}.parquet",
            gold=f"{root}{settings['gold_bucket']}/{dataset}/views.parquet",
            table=kwargs.pop("table", table_name(dataset)),
            partition_column=settings.get("partition_column") or "country",
            **kwargs,
        )


class StepLog:
    """Append-only step log stored as Parquet in a shared folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        """All attempts logged so far (none when the log does not exist yet)."""
        try:
            rows = self.spark.read.schema(STEP_LOG_SCHEMA).option("recursiveFileLookup", "true")
            return rows.parquet(self.path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], STEP_LOG_SCHEMA)

    def append(self, **row) -> None:
        """Append one attempt, in a folder of its own, so that several writers can append at once.

        The row is built from literals, without Python tasks.
        """
        values = {
            "step_run_id": random.getrandbits(63),
            "run_id": row["run_id"],
            "dataset": row["dataset"],
            "step": row["step"],
            "attempt": row["attempt"],
            "state": row["state"],
            "started_at": row["started_at"],
            "ended_at": row.get("ended_at"),
            "message": row.get("message"),
            "records_out": row.get("records_out"),
        }
        cols = []
        for field in self.spark.createDataFrame([], STEP_LOG_SCHEMA).schema.fields:
            v = values[field.name]
            if isinstance(v, dt.datetime):
                v = v.isoformat(sep=" ")
            cols.append(F.lit(v).cast(field.dataType).alias(field.name))
        row_df = self.spark.range(1).select(*cols)
        row_df.write.parquet(f"{self.path}/write={uuid.uuid4().hex}")

    def progress(self, run_id: int) -> dict:
        """Succeeded steps, attempt counts and whether extract landed, for one run.

        A succeeded extract with NULL ``records_out`` found nothing to land.
        """
        run = self.read().where(F.col("run_id") == run_id)
        succeeded = F.col("state") == "SUCCEEDED"
        steps = run.groupBy("step").agg(
            F.count_distinct("step_run_id").alias("n"),
            F.coalesce(F.bool_or(succeeded), F.lit(False)).alias("ok"),
            F.bool_or(F.when(succeeded, F.col("records_out").isNotNull())).alias("landed"),
        )
        found = {r["step"]: r for r in steps.collect()}
        return {
            "ok": {step: r["ok"] for step, r in found.items()},
            "attempts": {step: r["n"] for step, r in found.items()},
            "landed": bool("extract" in found and found["extract"]["landed"]),
        }

    def attempt(self, action: Callable[[], int | None], **step) -> None:
        """Run a step and log how it ended; ``action`` returns the rows it wrote."""
        started = _now()
        try:
            rows = action()
        except Exception as e:
            self.append(**step, state="FAILED", started_at=started, ended_at=_now(),
                        message=f"{type(e).__name__}: {e}")
            raise
        self.append(**step, state="SUCCEEDED", started_at=started, ended_at=_now(), records_out=rows)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _empty_gold(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], GOLD_SCHEMA)


def refresh(
    spark: SparkSession,
    responses: DataFrame,
    layout: DatasetLayout,
    *,
    step_log: StepLog,
    run_id: int | None = None,
    on_error: str = SKIP,
    stop_after: str | None = None,
) -> DataFrame:
    """Run (or resume) the workflow for ``layout.dataset``; return gold's table.

    A new ``run_id`` starts from extract.  An existing one resumes from the
    first step that has no succeeded attempt in ``step_log``; a finished run,
    or one whose extract found nothing to land, is left as it is.  A failed step is logged and re-raised, leaving later
    layers untouched.  When the dataset has no usable run, nothing is landed,
    earlier layers stay and an empty result is returned.  ``stop_after``
    ends the run after the named step (the remaining steps stay pending).
    """
    if run_id is None:
        run_id = random.getrandbits(62)
        done, attempts = {}, {}
    else:
        state = step_log.progress(run_id)
        done, attempts = state["ok"], state["attempts"]
        if done.get("extract") and not state["landed"]:
            log.warning("run %s landed nothing for %s; nothing to resume", run_id, layout.dataset)
            return _empty_gold(spark)
    carried: dict = {}

    def bronze_step():
        got = extract(spark, responses, layout.bronze, layout.dataset, on_error=on_error,
                      keep_records=False)
        carried["landed"] = got.landed
        # NULL records_out marks a run that found nothing to land.
        return got.count if got.landed else None

    def silver_step():
        counter = Observation(f"convert-{run_id}-{layout.dataset}")
        silver = convert(
            spark,
            layout.bronze,
            layout.silver,
            partition_column=layout.partition_column,
            empty_schema=EMPTY_RECORD_SCHEMA,
            text_columns=GOLD_KEYS,
            counter=counter,
        )
        carried["silver_schema"] = silver.schema
        return observed(counter)

    def gold_step():
        counter = Observation(f"aggregate-{run_id}-{layout.dataset}")
        gold = aggregate(
            spark,
            layout.silver,
            layout.gold_of_run(run_id),
            keys=GOLD_KEYS,
            partition_column=layout.partition_column,
            silver_schema=carried.get("silver_schema"),
            empty_schema=EMPTY_RECORD_SCHEMA,
            counter=counter,
        )
        carried["gold_schema"] = gold.schema
        return observed(counter)

    def publish_step():
        publish(
            spark,
            layout.gold_of_run(run_id),
            database=layout.database,
            table=layout.table,
            schema=carried.get("gold_schema"),
        )
        return None

    actions: dict[str, Callable[[], int | None]] = {
        "extract": bronze_step,
        "convert": silver_step,
        "aggregate": gold_step,
        "publish": publish_step,
    }
    for step in STEPS:
        if done.get(step):
            continue
        step_log.attempt(
            actions[step], run_id=run_id, dataset=layout.dataset, step=step,
            attempt=attempts.get(step, 0) + 1,
        )
        if step == "extract" and not carried.get("landed", True):
            log.warning("nothing landed for %s; later layers kept", layout.dataset)
            return _empty_gold(spark)
        if step == stop_after:
            return _empty_gold(spark)
    return spark.table(f"`{layout.database}`.`{layout.table}`")


def refresh_from_api(
    spark: SparkSession,
    api_url: str,
    responses_path: str,
    layout: DatasetLayout,
    *,
    step_log: StepLog,
    run_id: int | None = None,
    per_page: int = 50,
    **fetch_options,
) -> DataFrame:
    """From a paged API's address to a table: fetch every page, then ``refresh``.

    The fetch is logged as a stage of the run, before the four steps.  If it
    can't get every page it raises, and the earlier layers and table stay as
    they were.  Resuming a ``run_id`` repeats a failed fetch from its first page
    and skips one that succeeded.  Every attempt stores its responses in a
    folder of its own below ``responses_path``, and only those are landed.
    """
    run_id = random.getrandbits(62) if run_id is None else run_id
    state = step_log.progress(run_id)
    attempt = state["attempts"].get(FETCH, 0)

    def fetched() -> str:
        return f"{responses_path}/{layout.dataset}-{run_id}-{attempt}"

    if not state["ok"].get(FETCH):
        attempt += 1
        step_log.attempt(
            lambda: fetch_page_range(
                spark, api_url, fetched(), layout.dataset, per_page=per_page, **fetch_options
            ) and None,
            run_id=run_id, dataset=layout.dataset, step=FETCH, attempt=attempt,
        )
    return refresh(spark, read_responses(spark, fetched()), layout, step_log=step_log, run_id=run_id)


def refresh_many(
    spark: SparkSession,
    responses: DataFrame,
    layouts: list[DatasetLayout],
    *,
    step_log: StepLog,
    on_error: str = SKIP,
    parallel: int = 8,
) -> list[DataFrame]:
    """Refresh several datasets; independent workflows run side by side.

    Each dataset's steps stay in order; different datasets are submitted
    from separate threads so their Spark jobs share the cluster; at most
    ``parallel`` workflows run at once, since each one's jobs and step-log
    appends are submitted by the driver.  Results
    come back in the order of ``layouts``; the first failure is raised after
    all workflows ended.
    """
    def one(layout: DatasetLayout) -> DataFrame:
        return refresh(spark, responses, layout, step_log=step_log, on_error=on_error)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(one, layout) for layout in layouts]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]
    return [f.result() for f in futures]
