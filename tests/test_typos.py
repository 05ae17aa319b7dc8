"""Corrections against comparing every pair of words."""

import random

from aspectra.operators.typos import find_corrections


def one_edit(a, b):
    """Whether some single edit turns ``a`` into ``b``."""
    letters = set(b)
    forms = {a[:i] + a[i + 1:] for i in range(len(a))}
    forms |= {a[:i] + c + a[j:] for i in range(len(a) + 1) for j in (i, i + 1) for c in letters}
    forms |= {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    return a != b and b in forms


def test_every_word_within_one_edit_is_found(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randint(1, 5))) for _ in range(260)}
    known = sorted(words)[::2] + ["brûlée", "fresh"]
    tokens = [w for w in sorted(words) for _ in range(rng.randint(1, 3))] + ["brulée", "fersh", "frsh", "x" * 4000, "fresh"]
    got = {(r.typo, r.correction): (r.n_mentions, r["rank"]) for r in find_corrections(
        spark.createDataFrame([(t,) for t in tokens], "token string"),
        spark.createDataFrame([(w,) for w in known + known[:5]], "word string")).collect()}
    want = {}
    for typo in sorted(set(tokens) - set(known)):
        near = sorted((w for w in known if one_edit(typo, w)), key=lambda w: (-tokens.count(w), w))
        want |= {(typo, w): (tokens.count(typo), rank) for rank, w in enumerate(near, 1)}
    assert got == want and ("fersh", "fresh") in got and ("brulée", "brûlée") in got
