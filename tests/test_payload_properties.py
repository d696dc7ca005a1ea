import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stratum.operators.responses import decode_records, usable_responses
from tests import brute

# Random JSON values: scalars, nested arrays and objects, with text that has
# spaces, case and non-ASCII characters.
scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**40), 2**40),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.text(max_size=8),
)
values = st.recursive(
    scalars,
    lambda inner: st.one_of(
        st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=5), inner, max_size=3)
    ),
    max_leaves=8,
)
records = st.dictionaries(
    st.sampled_from(["id", "name", "brewery_type", "country", "tags", "x"]), values, max_size=5
)
bodies = st.one_of(
    st.lists(records, max_size=4).map(json.dumps),
    records.map(json.dumps),
    values.map(json.dumps),
    st.lists(st.one_of(records, values), max_size=4).map(json.dumps),
    st.lists(records, min_size=1, max_size=3).map(lambda v: json.dumps(v)[:-3]),
    st.lists(records, max_size=3).map(lambda v: json.dumps(v, ensure_ascii=False, indent=1)),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bodies, min_size=1, max_size=12))
def test_classification_and_decoding_match_python(spark, batch):
    rows = [(i, 1, "d", 200, b, None) for i, b in enumerate(batch)]
    df = spark.createDataFrame(
        rows, "request_id long, run_id long, dataset string, status int, body string, error string"
    )
    pages = [dict(zip(["request_id", "run_id", "dataset", "status", "body", "error"], r)) for r in rows]
    got_ids = sorted(r["request_id"] for r in usable_responses(df).collect())
    assert got_ids == [p["request_id"] for p in pages if brute.usable(p)]
    got = sorted(
        (r["request_id"], r["element_index"], json.loads(r["record"]) == rec)
        for r in decode_records(df).collect()
        for rec in [brute.parse_body(batch[r["request_id"]])[r["element_index"]]]
    )
    expected = sorted(
        (p["request_id"], i, True)
        for p in pages
        if brute.usable(p)
        for i, _ in enumerate(brute.parse_body(p["body"]))
    )
    assert got == expected
