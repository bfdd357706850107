"""The fused evaluator against direct counting on random small tables."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfcheck.operators import checks as C
from shelfcheck.operators.checks import Check

keys = st.one_of(st.none(), st.integers(min_value=0, max_value=6))
values = st.one_of(st.none(), st.sampled_from(["a", "b", "B", " a", "é"]))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(src=st.lists(st.tuples(keys, values, keys), max_size=30), tgt=st.lists(keys, max_size=10))
def test_evaluator_counts_match_direct_counting(spark, src, tgt):
    left = spark.createDataFrame(src, "k long, v string, q long")
    right = spark.createDataFrame([(t,) for t in tgt], "k long")
    checks = [
        Check("src", "rows", C.ROW_COUNT, op=">", bound=0),
        Check("src", "missing v", C.MISSING_COUNT, ("v",)),
        Check("src", "dup v", C.DUPLICATE_COUNT, ("v",)),
        Check("src", "dup k,v", C.DUPLICATE_COUNT, ("k", "v")),
        Check("src", "min q", C.MIN, ("q",), op=">=", bound=0),
        Check("src", "ref k", C.REFERENCE, ("k",), references=("tgt", "k")),
    ]
    got = {r.check_name: (r.value, r.detail) for r in C.evaluate({"src": left, "tgt": right}, checks).collect()}

    counts_v = Counter(v for _, v, _ in src if v is not None)
    counts_kv = Counter((k, v) for k, v, _ in src if k is not None and v is not None)
    qs = [q for _, _, q in src if q is not None]
    targets = {t for t in tgt if t is not None}
    assert got["rows"][0] == len(src)
    assert got["missing v"][0] == sum(1 for _, v, _ in src if v is None)
    assert got["dup v"] == (sum(1 for n in counts_v.values() if n > 1), sum(n for n in counts_v.values() if n > 1))
    assert got["dup k,v"] == (sum(1 for n in counts_kv.values() if n > 1),
                              sum(n for n in counts_kv.values() if n > 1))
    assert got["min q"][0] == (min(qs) if qs else None)
    assert got["ref k"][0] == sum(1 for k, _, _ in src if k is not None and k not in targets)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=st.integers(min_value=1, max_value=7))
def test_results_do_not_depend_on_partitioning(spark, sf001, parts):
    from shelfcheck import jobs
    from shelfcheck.plans import quality
    frames = {k: v.repartition(parts) for k, v in jobs._retail(spark, sf001).items()}
    base = sorted(map(tuple, quality.check_reference(jobs._retail(spark, sf001)).collect()))
    assert sorted(map(tuple, quality.check_reference(frames).collect())) == base
