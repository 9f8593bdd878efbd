"""Exact quantiles against a sorted scan, with ties, a dominant group and
values spread over many orders of magnitude (rows made up for the test)."""

import random

from listingflow.operators.ranking import exact_quantiles


def _quantile(xs, q):
    xs = sorted(xs)
    pos = (len(xs) - 1) * q
    lo = int(pos)
    hi = min(lo + 1, len(xs) - 1)
    return xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)


def test_exact_quantiles_match_sorted_scan(spark):
    rnd = random.Random(9)
    rows = []
    for _ in range(20000):
        g = "hot" if rnd.random() < 0.5 else rnd.choice(["a", "b", "c", None])
        v = float(rnd.choice([100, 200, 200, 200])) if rnd.random() < 0.3 else rnd.lognormvariate(5, 2)
        rows.append((g, v))
    rows.append(("single_only", 7.0))
    rows.append(("hot", None))
    rows += [(f"size {n}", rnd.lognormvariate(5, 2)) for n in range(1, 41) for _ in range(n)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = [0.0, 0.25, 0.5, 0.75, 1.0]
    names = ["q0", "q25", "q50", "q75", "q100"]
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", qs, names, accuracy=100).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, xs in groups.items():
        assert got[g]["_n"] == len(xs)
        for q, n in zip(qs, names):
            want = _quantile(xs, q)
            assert abs(got[g][n] - want) <= 1e-9 * max(1.0, abs(want)), (g, q, got[g][n], want)
