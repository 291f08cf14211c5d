"""Generated histories (made up by Hypothesis for the test) checked against
brute force: the lookups, and the law that backward is contained in mirror."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from histsnap import as_of, bind_roles
from tests.conftest import assert_bags_equal, bag
from tests.test_operators_bruteforce import SCHEMA, brute_backward, brute_mirror

BASE = dt.date(2021, 3, 1)
row = st.tuples(
    st.one_of(st.none(), st.integers(0, 3)),
    st.one_of(st.none(), st.integers(0, 12).map(lambda n: BASE + dt.timedelta(days=n))),
    st.one_of(st.none(), st.sampled_from(["a", "b", "B ", "b́"])),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=0, max_size=25), cut=st.integers(-1, 13))
def test_lookups_match_brute_force(spark, rows, cut):
    d = BASE + dt.timedelta(days=cut)
    h = bind_roles(spark.createDataFrame(rows, SCHEMA))
    back = as_of(h, d).collect()
    mirror = as_of(h, d, match="mirror").collect()
    assert_bags_equal(back, brute_backward(rows, d))
    assert_bags_equal(mirror, brute_mirror(rows, d))
    assert not (bag(back) - bag(mirror))
