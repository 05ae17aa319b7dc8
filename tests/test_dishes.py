"""Dishes found from their contexts, held against term vectors that the search does not use."""

import numpy as np
import pytest

from aspectra.operators.context_names import names_used_alike, with_longer_names
from aspectra.plans.text import dish_phrases


def test_no_known_name_and_no_rows(spark):
    uses = spark.createDataFrame([("desk", ["a", "b"]), ("chair", ["a", "c"])], "name string, contexts array<string>")
    assert names_used_alike(uses, ["soup"]).collect() == []
    assert names_used_alike(uses.limit(0), ["desk"]).collect() == []
    assert {r.name for r in names_used_alike(uses, ["desk"]).collect()} == {"desk", "chair"}


def test_longer_names_end_with_whole_words(spark):
    names = spark.createDataFrame([("hot and sour soup",), ("soup",), ("soup bowl",), ("oxsoup",)], "name string")
    members = spark.createDataFrame([("soup",)], "name string")
    assert {r.name for r in with_longer_names(names, members).collect()} == {"hot and sour soup", "soup"}
    assert with_longer_names(names, members.limit(0)).collect() == []
