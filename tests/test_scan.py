"""The block scan against a brute-force running total: every level of the
tree engaged (tiny fanout), tied order values, nulls and several groups."""

import random

import pytest
from pyspark.sql import functions as F

from roastery.operators.scan import running


def brute(rows, inclusive):
    out = {}
    for g in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        total, best = None, None
        for r in seq:
            if inclusive:
                total = (total or 0) + (r[3] or 0) if (r[3] is not None or total is not None) else None
                best = r[3] if best is None else (best if r[3] is None else max(best, r[3]))
                out[r[2]] = (total, best)
            else:
                out[r[2]] = (total, best)
                total = (total or 0) + (r[3] or 0) if (r[3] is not None or total is not None) else None
                best = r[3] if best is None else (best if r[3] is None else max(best, r[3]))
    return out


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("levels", [0, 1, 2])
def test_running_matches_brute_force(spark, inclusive, levels):
    rng = random.Random(7 + levels)
    # (group, time, unique id, value): times repeat so ties are broken by id.
    rows = [(rng.choice(["a", "b", "c"]), rng.randrange(0, 400), i,
             None if rng.random() < 0.1 else rng.randrange(-50, 500)) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, t long, id long, v long")
    got = running(df, ["g"], F.floor(F.col("t") / 3), [F.col("t"), F.col("id")],
                  {"run_sum": ("sum", F.col("v")), "run_max": ("max", F.col("v"))},
                  inclusive=inclusive, levels=levels, fanout=2)
    got = {r["id"]: (r["run_sum"], r["run_max"]) for r in got.collect()}
    want = brute(rows, inclusive)
    assert got == want
