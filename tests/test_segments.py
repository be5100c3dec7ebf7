"""Level scores against brute-force counting, including a value held by a third of the rows."""

import math
import random

from mercato.operators.segments import SCORE_LEVELS, level_scores


def _brute(rows):
    out = {}
    for m in {m for _, m, _ in rows}:
        vals = [o for _, mm, o in rows if mm == m]
        n = len(vals)
        for o in set(vals):
            worse = sum(1 for x in vals if x < o)
            out[(m, o)] = min(SCORE_LEVELS, math.floor(SCORE_LEVELS * worse / n) + 1)
    return out


def test_level_scores_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        # A third of the rows share one value; the rest are coarse, so ties occur everywhere.
        rows.append((f"p{i}", "a", 1.0 if i % 3 == 0 else float(rng.randint(-5, 20))))
        rows.append((f"p{i}", "b", round(rng.random() * 100, 1)))
    rows += [("q0", "c", 7.0), ("q1", "c", 7.0)]  # a measure whose only value is shared by everyone
    df = spark.createDataFrame(rows, "customer_unique_id string, measure string, _o double")
    got = {(r["measure"], r["_o"]): r["score"] for r in level_scores(df).collect()}
    assert got == _brute(rows)
    assert got[("c", 7.0)] == 1
