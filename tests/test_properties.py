"""Properties checked on generated inputs: components, aggregation totals."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from floodecon.operators.components import union_find

edge_lists = st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), min_size=1, max_size=80)


def _reference_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


@given(edge_lists)
@settings(max_examples=200, deadline=None)
def test_union_find_equals_reference(edges):
    roots = union_find(np.array([a for a, _ in edges]), np.array([b for _, b in edges]))
    assert all(roots[node] == least for node, least in _reference_components(edges).items())


@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(["x", "y"]), st.integers(-50, 50)), min_size=1, max_size=40))
@settings(max_examples=10, deadline=None)
def test_relabel_and_merge_conserves_totals(spark, rows):
    from floodecon.operators import iotable

    z = spark.createDataFrame(
        [("t", "R", s, "R", d, float(v)) for s, d, v in rows],
        "table_id string, src_region string, src_sector string, dst_region string, dst_sector string, value double",
    )
    m = spark.createDataFrame([("a", "ab"), ("b", "ab")], "original string, target string")
    merged = iotable.aggregate_labels(z, m, ["src_sector", "dst_sector"], iotable.Z_KEY)
    total = merged.agg({"value": "sum"}).first()[0] or 0.0
    assert total == sum(v for _, _, v in rows)
