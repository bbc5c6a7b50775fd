"""Properties of the retracting table operators on random update logs."""
import collections

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from topicflow.operators.tables import current_group_counts, latest_per_key
from topicflow.plans.movies import signed_count_changelog

KEYS = st.sampled_from(["a", "b", "c", "hot", None])
VALUES = st.sampled_from(["red", "blue", "Red", "", None])
LOGS = st.lists(st.tuples(st.integers(0, 2), KEYS, VALUES), min_size=1, max_size=40)


def _df(spark, log):
    rows = [(p, i, k, v) for i, (p, k, v) in enumerate(log)]
    return spark.createDataFrame(rows, "partition int, offset bigint, key string, value string")


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(log=LOGS)
def test_counts_match_table_and_changelog_ends_there(spark, log):
    keyed = _df(spark, log).where(F.col("key").isNotNull())
    counts = {r["value"]: r["n"] for r in current_group_counts(keyed, "key", "value").collect()}
    table = latest_per_key(keyed, ["key"], ["value"]).where(~F.col("deleted")).collect()
    assert all(n >= 0 for n in counts.values())
    assert sum(counts.values()) == len(table)
    assert set(counts) == {v for _, k, v in log if k is not None and v is not None}
    final = {}
    for r in signed_count_changelog(keyed, "key", "value").orderBy("offset", "step").collect():
        assert r["n"] >= 0
        final[r["value"]] = r["n"]
    assert final == counts
    present = collections.Counter(r["value"] for r in table)
    assert {v: n for v, n in counts.items() if n} == dict(present)
