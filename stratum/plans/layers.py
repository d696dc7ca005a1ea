"""The three layer jobs: extract (responses to bronze), convert (bronze to
silver) and aggregate (silver to gold)."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stratum.metrics import observed
from stratum.operators.aggregates import MEASURE, count_by
from stratum.operators.responses import (
    decode_records,
    is_usable_response,
    latest_usable_run,
)
from stratum.session import fresh_location
from stratum.sources.json_files import land_json_texts, read_json
from stratum.sources.parquet_files import read_parquet, write_parquet

log = logging.getLogger(__name__)

SKIP = "skip"
RAISE = "raise"

GOLD_KEYS = ("brewery_type", "country")

# Schema of a landed record, shown to readers when a snapshot has no records.
EMPTY_RECORD_SCHEMA = "id string, name string, brewery_type string, country string"

# Columns of the decoded, landed snapshot.
LANDED_COLUMNS = ("request_id", "element_index", "id", "name", "brewery_type", "country", "record")


class UnusableResponseError(RuntimeError):
    """A response of the run to land is not a usable set of records."""


@dataclass(frozen=True)
class Extracted:
    """What an extract run landed."""

    run_id: int | None
    records: DataFrame | None
    count: int = 0

    @property
    def landed(self) -> bool:
        return self.run_id is not None


def extract(
    spark: SparkSession,
    responses: DataFrame,
    bronze_path: str,
    dataset: str,
    *,
    on_error: str = SKIP,
    keep_records: bool = True,
) -> Extracted:
    """Land the records of ``dataset``'s latest usable run as its bronze snapshot.

    The run is the latest one (by its earliest response) that has at least one
    usable response.  In ``skip`` mode unusable responses of that run are
    dropped; in ``raise`` mode any unusable response fails the job before
    bronze is touched.  When no run qualifies nothing is written and the
    previous snapshot stays in place.

    Bronze is landed as JSON Lines (one record text per line, null fields as
    sent), replacing the previous snapshot.  With ``keep_records`` the decoded
    records, with their request and position, are first stored below the
    checkpoint folder; bronze is landed from there, and the returned records
    are read from there.  Without it no copy is made and none is returned.
    """
    if on_error not in (SKIP, RAISE):
        raise ValueError(f"on_error must be {SKIP!r} or {RAISE!r}")
    run_id = latest_usable_run(responses, dataset)
    if run_id is None:
        log.warning("dataset %s has no run with a usable response; bronze left as it is", dataset)
        empty = spark.createDataFrame(
            [],
            "request_id bigint, element_index int, id string, name string, "
            "brewery_type string, country string, record string",
        )
        return Extracted(None, empty, 0)
    pages = responses.where((F.col("dataset") == dataset) & (F.col("run_id") == run_id))
    if on_error == RAISE:
        bad = pages.where(~is_usable_response()).select("request_id").limit(5).collect()
        if bad:
            ids = [r["request_id"] for r in bad]
            raise UnusableResponseError(
                f"run {run_id} of {dataset} has unusable responses (e.g. request_id {ids})"
            )
    counter = Observation(f"landed-{uuid.uuid4().hex[:8]}")
    decoded = decode_records(pages).observe(counter, F.count(F.lit(1)).alias("rows"))
    if not keep_records:
        land_json_texts(decoded, bronze_path)
        return Extracted(run_id, None, observed(counter))
    staged = fresh_location(spark, "landed-records")
    decoded.write.parquet(staged)
    records = spark.read.parquet(staged)
    land_json_texts(records, bronze_path)
    return Extracted(run_id, records.select(*LANDED_COLUMNS), observed(counter))


def convert(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    *,
    partition_column: str = "country",
    schema: StructType | str | None = None,
    empty_schema: StructType | str | None = None,
    text_columns: Sequence[str] = (),
    counter: Observation | None = None,
) -> DataFrame:
    """Write a bronze JSON snapshot as silver Parquet partitioned by a column.

    Records are copied uncleaned.  The schema is inferred unless given;
    ``text_columns`` are text whatever their values, and null when no record
    has them.  A
    snapshot without any record has no schema to infer: it raises unless
    ``empty_schema`` is given, in which case an empty silver with that schema
    is written.  Missing partition column raises; both checks happen before
    silver is touched.  Silver is replaced as a whole, so partitions of an
    earlier snapshot do not survive.  Returns silver read back, with the
    partition column as text; ``counter`` counts the rows written.
    """
    bronze = read_json(spark, bronze_path, schema=schema)
    if not bronze.schema.fields:
        if empty_schema is None:
            raise ValueError(
                f"bronze snapshot {bronze_path} has no records to infer a schema from; "
                "pass a schema"
            )
        bronze = read_json(spark, bronze_path, schema=empty_schema)
    elif text_columns:
        fields = [f for f in bronze.schema.fields if f.name not in text_columns]
        texts = [StructField(name, StringType()) for name in text_columns]
        bronze = read_json(spark, bronze_path, schema=StructType(fields + texts))
    if partition_column not in bronze.columns:
        raise ValueError(
            f"bronze snapshot {bronze_path} has no partition column {partition_column!r}"
        )
    write_parquet(bronze, silver_path, partition_by=[partition_column], counter=counter)
    return read_silver(spark, silver_path, bronze.schema, partition_column)


def read_silver(
    spark: SparkSession,
    silver_path: str,
    schema: StructType | None = None,
    partition_column: str = "country",
    *,
    empty_schema: StructType | str | None = None,
) -> DataFrame:
    """Read silver with its partition column as text.

    With the written ``schema``, columns come back in its order; the partition
    column keeps its position.  Without it the schema is read from the files;
    a silver without any file (an empty snapshot) then reads as
    ``empty_schema`` when given, else raises.
    """
    if schema is None:
        try:
            return read_parquet(spark, silver_path, string_partitions=[partition_column])
        except AnalysisException as e:
            if empty_schema is None or "UNABLE_TO_INFER_SCHEMA" not in str(e):
                raise
            schema = _as_struct(spark, empty_schema)
    data = [f for f in schema.fields if f.name != partition_column]
    part = [f for f in schema.fields if f.name == partition_column]
    on_disk = StructType(data + part)
    return read_parquet(spark, silver_path, schema=on_disk).select(*schema.fieldNames())


def _as_struct(spark: SparkSession, schema: StructType | str) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return spark.createDataFrame([], schema).schema


def aggregate(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    *,
    keys: Sequence[str] = GOLD_KEYS,
    partition_column: str = "country",
    measure: str = MEASURE,
    silver_schema: StructType | None = None,
    empty_schema: StructType | str | None = None,
    counter: Observation | None = None,
) -> DataFrame:
    """Recompute gold - rows of silver per key combination - and replace it.

    Only the key columns are read (the partition key from directory names).
    Gold is written unpartitioned over any earlier gold and returned as read
    back.  A missing or unreadable silver raises before gold is touched.
    """
    silver = read_silver(
        spark, silver_path, silver_schema, partition_column, empty_schema=empty_schema
    )
    gold = count_by(silver, keys, measure)
    write_parquet(gold, gold_path, counter=counter)
    return read_parquet(spark, gold_path, schema=gold.schema)
