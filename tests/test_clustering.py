"""Ward (exact and distributed), other linkages and k-means against brute-force references."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from aspectra.operators.ward import cut_tree, run_key, ward_local, ward_merges
from aspectra.plans import aspects
from ward_naive import cut, greedy_ward

LINE = [0.0, 10.0, 21.0, 33.0, 46.0, 60.0]


def _points(spark, values, grp="g"):
    rows = [(grp, i, [float(v)] if np.isscalar(v) else [float(x) for x in v]) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "grp string, id long, v array<double>")


def test_ward_local_heights_on_a_line():
    merges = ward_local(np.arange(6), np.ones(6), np.array(LINE)[:, None])
    heights = sorted(round(m[3], 4) for m in merges)
    assert heights == [10.0, 12.0, 14.0, 31.1127, 60.4207]


def test_distributed_rounds_equal_greedy(spark, sf001):
    sv = spark.read.parquet(os.path.join(sf001, "sentence_vectors.parquet"))
    sv = sv.where("size(vector) = 32 and exists(vector, x -> x != 0)")
    sizes = sv.groupBy("business_id").count().where("count between 100 and 400")
    business = sizes.orderBy(F.col("count").desc(), "business_id").head()["business_id"]
    pts = sv.where(F.col("business_id") == business).select(
        F.lit("g").alias("grp"), F.col("vec_id").alias("id"),
        F.transform("vector", lambda x: x.cast("double")).alias("v"))
    tree = ward_merges(pts, run_key("test-distributed"), local_max=40, block_size=16)
    p = pts.toPandas()
    ref = greedy_ward(p.id.values, list(p.v.values))
    mine = {(int(r.left_id), int(r.right_id), int(r.size)): r.height for r in tree.toPandas().itertuples()}
    assert set(mine) == {(a, b, s) for a, b, s, _ in ref}
    assert max(abs(mine[(a, b, s)] - h) for a, b, s, h in ref) < 1e-9
    labels = cut_tree(pts.select("grp", "id"), tree, 3).toPandas()
    want = cut(p.id.values, ref, 3)
    assert all(want[int(r.id)] == r.cluster for r in labels.itertuples())


def test_duplicates_merge_first_in_id_order(spark):
    pts = _points(spark, [[0, 0], [0, 0], [5, 5], [0, 0], [6, 5]])
    tree = {(r.left_id, r.right_id, r.size): r.height
            for r in ward_merges(pts, run_key("test-dups")).toPandas().itertuples()}
    assert tree[(0, 1, 2)] == 0.0 and tree[(0, 3, 3)] == 0.0
    ref = greedy_ward([0, 1, 2, 3, 4], [[0, 0], [0, 0], [5, 5], [0, 0], [6, 5]])
    assert set(tree) == {(a, b, s) for a, b, s, _ in ref}


def test_split_aspects_matches_greedy_per_business(spark, sf001):
    out = aspects.split_aspects_frame(spark, sf001).toPandas()
    assert set(out.aspect) <= {"food", "service"}
    assert not out.duplicated(["review_id", "sentence_pos"]).any()
    for _, g in out.groupby("business_id"):
        if len(g) > 800:
            continue
        want = cut(g.vec_id.values, greedy_ward(g.vec_id.values, list(g.vector.values)), 2)
        assert all(want[int(i)] == c for i, c in zip(g.vec_id, g.cluster))
        assert g.loc[g.vec_id.idxmin(), "cluster"] == 0


@pytest.mark.parametrize("hot", [1_000_000, 1])
def test_duplicate_ranking_paths_agree(spark, hot):
    from aspectra.operators.ward import collapse_duplicates

    rows = [("g", i, [float(i % 3), 0.0]) for i in range(30)] + [("h", 100 + i, [1.0, 1.0]) for i in range(5)]
    pts = spark.createDataFrame(rows, "grp string, id long, v array<double>")
    clusters, merges = collapse_duplicates(pts, hot=hot)
    got = sorted((r.grp, r.left_id, r.right_id, r.size) for r in merges.collect())
    want = []
    for grp, members in [("g", {k: [i for i in range(30) if i % 3 == k] for k in range(3)}),
                         ("h", {0: [100 + i for i in range(5)]})]:
        for ids in members.values():
            want += [(grp, ids[0], ids[j], j + 1) for j in range(1, len(ids))]
    assert got == sorted(want)
    assert sorted((r.grp, r.cid, r.n) for r in clusters.collect()) == sorted(
        [("g", 0, 10), ("g", 1, 10), ("g", 2, 10), ("h", 100, 5)])


def test_stopped_run_resumes_to_the_same_tree(spark):
    from aspectra.operators.ward import RoundsPaused

    rng = np.random.default_rng(3)
    rows = [("g", i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(120, 4)))]
    pts = spark.createDataFrame(rows, "grp string, id long, v array<double>")
    key = run_key("test-resume")
    with pytest.raises(RoundsPaused):
        ward_merges(pts, key, local_max=20, block_size=16, max_rounds=2)
    resumed = ward_merges(pts, key, local_max=20, block_size=16)
    whole = ward_merges(pts, run_key("test-resume-whole"), local_max=20, block_size=16)
    a = sorted((r.left_id, r.right_id, r.size, round(r.height, 9)) for r in resumed.collect())
    b = sorted((r.left_id, r.right_id, r.size, round(r.height, 9)) for r in whole.collect())
    assert a == b and len(a) == 119


def test_rounds_carry_only_groups_that_are_still_large(spark):
    from aspectra.session import checkpoint_root

    rng = np.random.default_rng(4)
    rows = [("large" if i < 90 else "small", i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(100, 4)))]
    pts = spark.createDataFrame(rows, "grp string, id long, v array<double>")
    key = run_key("test-carried")
    tree = ward_merges(pts, key, local_max=20, block_size=16)
    assert {r.grp: r["count"] for r in tree.groupBy("grp").count().collect()} == {"large": 89, "small": 9}
    rounds = spark.read.parquet(f"{checkpoint_root(spark)}/aspectra/ward/{key}-k2/rounds")
    assert {r["round"] for r in rounds.where("grp = 'small'").select("round").collect()} == {0}
    assert rounds.where("grp = 'large' and round > 0").count() > 0


def test_listed_pairs_give_the_same_tree(monkeypatch):
    from aspectra.operators import ward

    rng = np.random.default_rng(5)
    spread, grid = rng.normal(size=(300, 4)), np.unique(rng.integers(0, 6, size=(300, 3)), axis=0).astype(float)
    for x in (spread, grid):
        ids = rng.permutation(len(x)) + 1000
        monkeypatch.setattr(ward, "DENSE_MAX", len(x))
        searched = ward_local(ids, np.ones(len(x)), x)
        monkeypatch.setattr(ward, "DENSE_MAX", 10)
        listed = ward_local(ids, np.ones(len(x)), x)
        assert sorted(listed) == sorted(searched)
        if x is spread:
            assert {m[:3] for m in listed} == {m[:3] for m in greedy_ward(ids, list(x))}


def test_group_of_tens_of_thousands_needs_no_rounds(spark):
    from aspectra.session import checkpoint_root

    pts = spark.range(20_000).select(F.lit("g").alias("grp"), "id", F.array(F.rand(1), F.rand(2), F.rand(3)).alias("v"))
    key = run_key("test-one-task")
    assert ward_merges(pts.checkpoint(), key).count() == 19_999
    rounds = spark.read.parquet(f"{checkpoint_root(spark)}/aspectra/ward/{key}-k2/rounds")
    assert rounds.agg(F.max("round")).head()[0] == 0


def test_a_round_makes_all_merges_below_its_limit(spark):
    """Large groups shrink by several levels of their tree in one round, not by one."""
    from aspectra.session import checkpoint_root

    rng = np.random.default_rng(6)
    x = rng.normal(size=(600, 4))
    rows = [("g", i, [float(c) for c in v]) for i, v in enumerate(x)]
    pts = spark.createDataFrame(rows, "grp string, id long, v array<double>")
    key = run_key("test-levels")
    tree = ward_merges(pts, key, local_max=100, block_size=64)
    assert {(r.left_id, r.right_id, r.size) for r in tree.collect()} == {m[:3] for m in greedy_ward(range(600), list(x))}
    rounds = spark.read.parquet(f"{checkpoint_root(spark)}/aspectra/ward/{key}-k2/rounds")
    first = rounds.where("round = 1 and right_id is not null")
    assert first.count() > first.select("cid").distinct().count()


def test_groups_too_large_for_a_list_merge_their_nearest(spark, monkeypatch):
    from aspectra.operators import ward

    monkeypatch.setattr(ward, "LISTED_MAX", 100)
    x = np.random.default_rng(7).normal(size=(240, 4))
    rows = [("huge" if i < 160 else "large", i, [float(c) for c in v]) for i, v in enumerate(x)]
    pts = spark.createDataFrame(rows, "grp string, id long, v array<double>")
    tree = ward_merges(pts, run_key("test-unlisted"), local_max=60, block_size=32)
    want = greedy_ward(range(160), list(x[:160])) + greedy_ward(range(160, 240), list(x[160:]))
    assert {(r.left_id, r.right_id, r.size) for r in tree.collect()} == {m[:3] for m in want}


def test_tiles_that_are_passed_over_hold_no_near_pair(monkeypatch):
    from aspectra.operators import ward

    monkeypatch.setattr(ward, "TILE", 16)
    rng = np.random.default_rng(8)
    x = rng.normal(size=(500, 5)) * 0.1 + rng.normal(size=(9, 5))[rng.integers(0, 9, 500)]
    a, b = (ward._Clusters(np.arange(250), rng.integers(1, 9, 250).astype(float), part) for part in (x[:250], x[250:]))
    for left, right in ((a, a), (a, b)):
        i, j = (m.ravel() for m in np.indices((250, 250)))
        i, j = (i[i < j], j[i < j]) if left is right else (i, j)
        cost = ward._exact_cost(left.cents[i], left.ns[i], right.cents[j], right.ns[j])
        limit = float(np.quantile(cost, 0.05))
        own, other, found = ward._near_pairs(left, right, limit)
        assert set(zip(own, other, found)) == set(zip(i[cost < limit], j[cost < limit], cost[cost < limit]))
