"""Distinct breweries from stored sketches, against exact sets."""

from stratum.plans.distinct_counts import DistinctGold

SCHEMA = "id string, brewery_type string, country string"
GROUPINGS = (("brewery_type", "country"), ("brewery_type",), ("country",), ())


def test_counts_of_merged_landings_are_close_to_exact(spark, scratch):
    rows = [(f"id{n % 6000}", ["micro", "", None][n % 3], ["Chile", "", None, "chile"][n // 5 % 4]) for n in range(20_000)]
    rows += [("", "bar", "Peru"), (None, "bar", "Peru")]
    gold = DistinctGold(spark, f"{scratch}/gold")
    for part in (rows[:9000], rows[7000:], rows[:100]):
        gold.merge(spark.createDataFrame(part, SCHEMA))

    exact = {}
    for brewery, kind, country in rows:
        for keys in GROUPINGS:
            group = (", ".join(keys) or "all", kind if "brewery_type" in keys else None, (country or None) if "country" in keys else None)
            exact.setdefault(group, set()).update([brewery] if brewery is not None else [])
    found = {tuple(r)[:3]: r["breweries"] for r in gold.count(*GROUPINGS).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[g] - len(ids)) <= 0.05 * len(ids) for g, ids in exact.items())


def test_no_records_give_no_groups(spark, scratch):
    gold = DistinctGold(spark, f"{scratch}/gold")
    gold.merge(spark.createDataFrame([], SCHEMA))
    assert gold.count(*GROUPINGS).count() == 0
