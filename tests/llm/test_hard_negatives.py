"""Hard negatives against scoring every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from aspectra.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, v string, block int"


def every_pair(rows, step=10):
    rows = [(i, np.floor(np.asarray(v, np.float32).astype(float) * 256), label) for i, v, label in rows]
    out = set()
    for anchor, query, label in rows:
        if anchor % step:
            continue
        scored = sorted((-int(v @ query), i, other) for i, v, other in rows if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(i, -s) for s, i, other in scored if other != label and 80 * -minus <= 100 * -s <= 100 * -minus][:5]
            out |= {(anchor, positive, rank, i, -minus, s) for rank, (i, s) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("shard_rows,anchor_block", [(8192, 2048), (60, 7)])
def test_equal_to_every_pair(spark, shard_rows, anchor_block):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 7))
    rows = [(i, centres[i % 6] + 0.6 * rng.normal(size=7), int(rng.integers(4))) for i in range(400)]
    rows += [(1000 + i, centres[0], i % 3) for i in range(60)]  # copies of one vector
    frame = spark.createDataFrame([(i, [float(x) for x in v], label, "x", 0) for i, v, label in rows], SCHEMA)
    got = hard_negatives(frame.repartition(4), F.col("vec_id") % 10 == 0, shard_rows=shard_rows, anchor_block=anchor_block)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert {tuple(r) for r in got.collect()} == every_pair(rows)


def test_odd_rows(spark):
    good = [(i, [1.0, i / 10, 0.5], i % 2) for i in range(12)]
    odd = [(20, None, 1), (30, [1.0, None, 1.0], 1), (40, [float("nan"), 1.0, 1.0], 0), (50, [1.0, 1.0, float("inf")], 0),
           (60, [1.0, 1.0, 1.0], None), (None, [1.0, 1.0, 1.0], 1), (70, [1.0], 1), (80, [], 1)]
    frame = spark.createDataFrame([(*r, "x", 0) for r in good + odd], SCHEMA)
    is_anchor = F.col("vec_id") % 10 == 0
    assert {tuple(r) for r in hard_negatives(frame, is_anchor).collect()} == every_pair(good)
    assert hard_negatives(frame.limit(0), is_anchor).count() == 0
    assert hard_negatives(frame.filter("vec_id = 1"), is_anchor).count() == 0
