"""Row counts taken while a write runs (``DataFrame.observe``)."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import Observation
from py4j.protocol import Py4JJavaError


def observed(counter: Observation, name: str = "rows") -> int:
    """The named count of a finished observation.

    An input without any partition (an empty snapshot has no files) runs no
    task, so no metrics are reported; that count is zero.
    """
    try:
        value = counter.get.get(name)
    except (Py4JJavaError, PySparkException):
        return 0
    return int(value or 0)
