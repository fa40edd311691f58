"""The forward as-of lookup equals a brute-force search, hot keys included."""

import random

import pytest

from clickcredit.operators.asof import next_at_or_after


@pytest.mark.parametrize("seed,partitions", [(1, 3), (2, 7), (3, 16)])
def test_next_at_or_after_matches_brute_force(spark, seed, partitions):
    rng = random.Random(seed)
    keys = [1, 1, 1, 1, 2, 3]          # key 1 is hot: two thirds of the rows
    probes = [(rng.choice(keys), rng.randint(0, 60), f"p{i}") for i in range(250)]
    targets = [(rng.choice(keys), rng.randint(0, 60), rng.choice(["a", "b", None]), rng.randint(0, 3))
               for _ in range(250)]
    p = spark.createDataFrame(probes, "k int, _t long, pid string")
    t = spark.createDataFrame(targets, "k int, _t long, tid string, tarr long")
    got = {r["pid"]: (r["_target_t"], r["tid"], r["tarr"])
           for r in next_at_or_after(p, t, ["k"], ["tid", "tarr"], partitions=partitions).collect()}

    def order(x):
        return (x[1], x[2] is None, x[2] or "", x[3])

    assert len(got) == len(probes)
    for k, time, pid in probes:
        later = [x for x in targets if x[0] == k and x[1] >= time]
        best = min(later, key=order) if later else None
        want = (None, None, None) if best is None else (best[1], best[2], best[3])
        assert got[pid] == want, pid
