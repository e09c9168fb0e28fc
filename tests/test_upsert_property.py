"""Random delivery sequences: the stored table equals a dictionary of latest values per key."""

import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pitwall.operators.writes import TableSpec, read_table, upsert_all

SCHEMA = "k bigint, p int, v string"

# Small random deliveries: keys 0-5, two partitions, values from a tiny alphabet.
row = st.tuples(st.integers(0, 5), st.sampled_from(["a", "b", "c", None]))
delivery = st.lists(row, min_size=0, max_size=6).map(
    lambda rows: list({k: v for k, v in rows}.items()))


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(delivery, min_size=1, max_size=3))
def test_sequential_upserts_match_a_dictionary(spark, deliveries):
    root = spark.sparkContext.getCheckpointDir()
    spec = TableSpec(f"{root}/prop-{uuid.uuid4().hex}", ("k", "p", "v"), "p")
    model = {}
    for rows in deliveries:
        df = spark.createDataFrame([(k, k % 2, v) for k, v in rows], SCHEMA)
        upsert_all(spark, df, spec, ["k"])
        model.update({k: v for k, v in rows})
    got = sorted(tuple(r) for r in read_table(spark, spec).collect())
    assert got == sorted((k, k % 2, v) for k, v in model.items())
