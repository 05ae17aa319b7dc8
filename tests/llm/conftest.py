import random

import pytest

WORDS = "river stone light carry under seven maple drift quiet harbor lantern copper meadow signal winter orchard".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", "s", "ed", ","]) for _ in range(n))


@pytest.fixture(scope="session")
def rows():
    """Invented documents: copies, near copies, shared passages, and odd rows."""
    rng = random.Random(11)
    texts = [sentence(rng, rng.randint(5, 120)) for _ in range(40)]
    base = sentence(rng, 150).split()
    for _ in range(12):
        copy = list(base)
        for _ in range(rng.randint(0, 8)):
            copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    passage = sentence(rng, 30)
    texts += [f"{sentence(rng, 9)} {passage} {sentence(rng, 9)}" for _ in range(4)]
    texts += [texts[0], texts[1], "ab" * 400, "a" * 500, "same line here\n" * 30, "", "  \n ", "one", "ÄÖ é́ " * 40,
              " ".join(texts[:20]) * 5]
    rows = [(i, t) for i, t in enumerate(texts)]
    return [*rows, (500, None), rows[3], rows[3], (None, texts[2]), (None, None)]


@pytest.fixture(scope="session")
def documents(spark, rows):
    """The same rows among columns whose names operators use themselves."""
    return spark.createDataFrame(
        [(i, t, "x", 1, None) for i, t in rows],
        "doc_id long, text string, row_key string, n_words int, key string").repartition(3)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)
