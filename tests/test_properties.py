"""Property checks against brute-force Python on small random inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from quarry.operators.ranking import positions

BASE = dt.datetime(2021, 3, 1)
minutes = st.integers(min_value=0, max_value=60 * 30)
rows = st.lists(st.tuples(st.integers(0, 2), minutes), min_size=1, max_size=25)
rights = st.lists(st.tuples(st.integers(0, 2), minutes, st.one_of(st.none(), st.integers(-5, 5))), max_size=25)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-3, 3)), min_size=1, max_size=60), parts=st.integers(1, 9))
def test_positions_match_sorted_ranks(spark, values, parts):
    df = spark.createDataFrame(values, "g string, v long")
    got = positions(df, ["g"], ["v"], num_partitions=parts).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append((r.position, r.v))
    for g, items in by_group.items():
        items.sort()
        assert [p for p, _ in items] == list(range(len(items)))
        assert [v for _, v in items] == sorted(v for gg, v in values if gg == g)
