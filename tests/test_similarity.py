"""Distances, strict radius and threshold comparisons, and topic search properties."""

from pyspark.sql import functions as F

from aspectra.functions import vectors as V


def test_distance_and_dot_fixture(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.6, 0.8]), (2, [0.0, 1.0]), (3, [-0.25, 0.0]), (4, [0.75, 0.0])]
    df = spark.createDataFrame(rows, "id int, v array<double>").withColumn("p", F.array(F.lit(1.0), F.lit(0.0)))
    out = {r["id"]: (round(r["d"], 4), r["dot"]) for r in
           df.select("id", V.distance("v", "p").alias("d"), V.dot("v", "p").alias("dot")).collect()}
    assert out == {0: (0.0, 1.0), 1: (0.8944, 0.6), 2: (1.4142, 0.0), 3: (1.25, -0.25), 4: (0.25, 0.75)}
    inside = sorted(i for i, (d, _) in out.items() if d < 1.25)
    above = sorted(i for i, (_, dot) in out.items() if dot > 0.75)
    assert inside == [0, 1, 4] and above == [0]


def test_validity_rules(spark):
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [1.0, 0.0, 0.0])]
    df = spark.createDataFrame(rows, "id int, v array<float>")
    assert [r["id"] for r in df.where(V.is_valid("v", 2)).collect()] == [0]
