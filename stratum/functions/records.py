"""Encoding of records as JSON text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Options of every JSON encoding written by this package: null fields are
# written out (so a column that is null everywhere survives a round trip) and
# timestamps keep their microseconds.
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def record_json(df: DataFrame, columns: list[str] | None = None) -> Column:
    """One JSON object text per row with the given columns (default: all).

    Null values are written as JSON null, never omitted.
    """
    names = columns if columns is not None else df.columns
    return F.to_json(F.struct(*[df[c] for c in names]), JSON_WRITE_OPTIONS)
