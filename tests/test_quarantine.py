import json

import pytest

from stratum.plans import jobs
from tests import brute
from tests.conftest import data_dir


def strict(text):
    def refuse(name):
        raise ValueError(name)

    return json.loads(text, parse_constant=refuse)


def as_text(value):
    return value if value is None or isinstance(value, str) else json.dumps(value)


def expected(lines):
    fields = [f.split() for f in jobs.RECORD_SCHEMA.split(", ")]
    for row in lines:
        try:
            value = strict(row["line"])
        except ValueError:
            value = None
        for at, record in enumerate(value if isinstance(value, list) else [value]):
            good = isinstance(record, dict)
            for name in ("latitude", "longitude"):
                good = good and type(record.get(name)) in (int, float, type(None))
            good = good and isinstance(record.get("tags"), (list, type(None)))
            if not good:
                yield (row["line_id"], at, True, row["line"], *[None] * len(fields))
                continue
            out = []
            for name, kind in fields:
                v = record.get(name)
                if kind == "string":
                    v = as_text(v)
                elif kind == "double":
                    v = None if v is None else float(v)
                else:
                    v = None if v is None else [as_text(x) for x in v]
                out.append((v or None) if name == "country" else v)
            yield (row["line_id"], at, False, None, *out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_malformed_records_are_set_aside(spark, folder):
    got = [tuple(r) for r in jobs.convert_lines_with_quarantine(spark, data_dir(folder)).collect()]
    want = list(expected(brute.table(data_dir(folder), "bronze_lines")))
    assert any(r[2] for r in want) and not all(r[2] for r in want)
    assert sorted(got, key=repr) == sorted(want, key=repr)
