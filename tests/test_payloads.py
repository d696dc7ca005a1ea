import json

import pytest
from stratum.operators.responses import decode_records, run_report, usable_responses
from tests import brute
from tests.conftest import data_dir

# Response bodies made up for this test: every shape an API can send.
BODIES = [
    ('[{"id":"1","name":null,"x":1.0,"tags":["a"]},{"id":"2","country":"Österreich"}]', True),
    ('{"id":"9","data":[{"id":"1"}]}', True),
    ("[]", True),
    ("{}", True),
    ("[{}]", True),
    (' [ {"a" : 2} ] ', True),
    ('\n\t\r [{"a": 1}]\n', True),
    ('\n{"id": "7"}\n', True),
    ("null", False),
    ("5", False),
    ('"text"', False),
    ('[{"id":"1"},null]', False),
    ('[{"id":"1"}, 5]', False),
    ("[[1]]", False),
    ('[{"id"', False),
    ('[{"id":"1"},{"id":"2"}', False),
    ("<html><body>ok</body></html>", False),
    ("", False),
    (None, False),
    ('[{"id":"1"}] x', False),
    ('[{"id":"1"}]]', False),
    ('[{"id":"1"}],[{"id":"2"}]', False),
    ('[{"id":"1"}],[{"mark":"1"}]]', False),
    ('{"id":"1"}{"id":"2"}', False),
    ('{"id":"1"},{"id":"2"}', False),
    ('{"id":"1"}],[{"id":"2"}', False),
    ("{'id':'1'}", False),
    ('[{"id":NaN}]', False),
    ('[{"id":"1",}]', False),
    ('[{"id":"a\tb"}]', False),
    ('{"mark":"1","e":[],"b":{"id":[1, {"a":null}]}}', True),
    ('{\n "id": "7",\n "name": "two\\nlines"\n}', True),
]


@pytest.fixture
def bodies(spark):
    rows = [(i, 1, "d", 200, b, None) for i, (b, _) in enumerate(BODIES)]
    rows += [
        (100, 1, "d", 429, '{"message":"Too Many Requests"}', "HTTPError: 429"),
        (101, 1, "d", None, None, "ReadTimeout"),
        (102, 1, "d", None, "[]", None),
        (103, 1, "d", 201, "[]", None),
        (104, 1, "d", 200, "[]", "client error"),
    ]
    return spark.createDataFrame(
        rows, "request_id long, run_id long, dataset string, status int, body string, error string"
    )


def test_decode_keeps_order_nulls_and_text(bodies):
    rows = decode_records(bodies).orderBy("request_id", "element_index").collect()
    first = [r for r in rows if r["request_id"] == 0]
    assert [r["element_index"] for r in first] == [0, 1]
    assert first[0]["name"] is None and first[1]["country"] == "Österreich"
    assert json.loads(first[0]["record"]) == {"id": "1", "name": None, "x": 1.0, "tags": ["a"]}
    wrapped = [r for r in rows if r["request_id"] == 1]
    assert len(wrapped) == 1 and json.loads(wrapped[0]["record"])["data"] == [{"id": "1"}]
    no_rows = {i for i, (b, ok) in enumerate(BODIES) if not ok or b == "[]"} | {100}
    assert not [r for r in rows if r["request_id"] in no_rows]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_decode_matches_python(spark, folder):
    pages = brute.table(data_dir(folder), "api_pages")
    df = spark.read.parquet(f"{data_dir(folder)}/api_pages.parquet")
    got = [
        (r["request_id"], r["element_index"], r["id"], r["name"], r["brewery_type"], r["country"],
         json.dumps(json.loads(r["record"]), sort_keys=True))
        for r in decode_records(df).collect()
    ]
    assert sorted(got, key=repr) == sorted(brute.decoded(pages), key=repr)
    ids = {r["request_id"] for r in usable_responses(df).collect()}
    assert ids == {p["request_id"] for p in pages if brute.usable(p)}


def test_run_report_does_not_depend_on_ansi_mode(spark):
    df = spark.read.parquet(f"{data_dir('sf0.001')}/api_pages.parquet")
    expected = sorted(map(tuple, run_report(df).collect()))
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert sorted(map(tuple, run_report(df).collect())) == expected
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_run_report_matches_python(spark):
    folder = data_dir("sf0.01")
    pages = brute.table(folder, "api_pages")
    df = spark.read.parquet(f"{folder}/api_pages.parquet")
    got = {r["run_id"]: r.asDict() for r in run_report(df).collect()}
    runs = {p["run_id"] for p in pages}
    assert set(got) == runs
    for run in runs:
        rows = [p for p in pages if p["run_id"] == run]
        ok = [p for p in rows if brute.usable(p)]
        g = got[run]
        assert g["requests"] == len(rows)
        assert g["usable"] == len(ok) and g["failed"] == len(rows) - len(ok)
        assert g["records"] == sum(len(brute.parse_body(p["body"])) for p in ok)
        assert g["empty_pages"] == sum(1 for p in ok if json.loads(p["body"]) == [])
        assert g["first_fetched_at"] == min(p["fetched_at"] for p in rows)
        assert g["last_fetched_at"] == max(p["fetched_at"] for p in rows)


def test_record_texts_are_single_lines(spark):
    body = '{\n "id": "7",\n "at": [1.50,\n null]\n}'
    df = spark.createDataFrame([(1, 200, body, None)], "request_id long, status int, body string, error string")
    (row,) = decode_records(df).collect()
    assert "\n" not in row["record"] and json.loads(row["record"]) == json.loads(body)
