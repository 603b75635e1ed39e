"""Longest stage paths of a job against enumeration of every path."""

from hypothesis import given, settings
from hypothesis import strategies as st

from eventlake.operators.executions import _longest_path


def all_paths(weight, parents):
    best = (0, 0) if not weight else None

    def walk(node, total, count, seen):
        nonlocal best
        total, count = total + weight[node], count + 1
        cand = (total, count)
        best = cand if best is None or cand > best else best
        for p in parents[node]:
            if p not in seen:
                walk(p, total, count, seen | {p})

    for n in weight:
        walk(n, 0, 0, {n})
    return best


@st.composite
def dags(draw):
    n = draw(st.integers(0, 8))
    weight = {i: draw(st.integers(-5, 50)) for i in range(n)}
    parents = {i: sorted(draw(st.sets(st.integers(0, i - 1), max_size=3))) if i else [] for i in range(n)}
    return weight, parents


@settings(max_examples=300, deadline=None)
@given(dags())
def test_longest_path_matches_enumeration(dag):
    weight, parents = dag
    total, count, stages = _longest_path(weight, parents)
    assert (total, count) == all_paths(weight, parents)
    assert stages == len(weight)
