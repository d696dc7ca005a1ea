"""stratum: a layered (bronze / silver / gold) ingest of paged JSON APIs on Spark.

Responses of a paged HTTP API are fetched on executors, their usable bodies are
decoded into records and landed as a raw JSON snapshot (bronze), converted to
Parquet partitioned by a column (silver), counted per key pair into a
materialized aggregate (gold) and published as an external catalog table that
can be queried with SQL.  Every step is a plain function over DataFrames and
paths, so any step can be re-run on its own.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Python tasks (HTTP fetch, array
# landing) are shipped with their code, so executors need not have the
# package installed or on their path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
