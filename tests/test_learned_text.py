"""Tags by context, lemmas by ending and character sentiment, held to the quality they promise."""

import itertools

import pandas as pd
from aspectra.operators.context_tags import END, START, TagModel, tag_by_context
from aspectra.plans import text
from aspectra.sources.tables import read_table


def test_order_is_tagged_by_its_context(spark, sf001):
    lexicon = read_table(spark, sf001, "lexicon")
    sentences = read_table(spark, sf001, "sentence_vectors").select("vec_id", "sentence")
    more = spark.createDataFrame([(-1, "We order soup every night."), (-2, "WE ORDER SOUP EVERY NIGHT."), (-3, "")], sentences.schema)
    rows = {r.vec_id: r for r in tag_by_context(sentences.unionByName(more), "sentence", lexicon).collect()}
    assert rows[-1].tags[1] == "VB" and rows[-2].tags == rows[-1].tags
    nouns = [tag == "NN" for r in rows.values() if r.tokens for before, word, tag in zip(r.tokens, r.tokens[1:], r.tags[1:])
             if (before.lower(), word.lower()) == ("our", "order")]
    assert len(nouns) > 100 and sum(nouns) >= 0.95 * len(nouns)


def test_context_tags_keep_to_the_lexicon(spark, sf001):
    options = pd.read_parquet(f"{sf001}/lexicon.parquet").groupby("word").tag.agg(set).to_dict()
    got = text.context_tags(spark, sf001).toPandas()
    assert len(got) == text.sentence_tokens(spark, sf001).count()
    for token, tag in got[["token", "tag"]].drop_duplicates().itertuples(index=False):
        assert tag in options.get(token.lower(), {"CD" if token.isdecimal() else "NN"}), token


def test_decoding_and_expected_counts_equal_trying_every_path():
    model = TagModel({("A", "B"): 5, ("A", "C"): 2, ("B", "C"): 4, ("C", "B"): 1, ("B", "A"): 3, (START, "A"): 2, ("C", END): 3})
    classes = ["B|C", "A|B|C", "A|C", "B"]
    options = [["A"], *(c.split("|") for c in classes)]
    weights = {}
    for path in itertools.product(*options):
        weight = 1.0
        for before, tag, choices in zip(path, path[1:], options[1:]):
            weight *= model.step(before, tag, len(choices) > 1)
        weights[path] = weight
    decoded = tuple(model.decode(" ".join(["A", *classes])).split(" "))
    assert abs(weights[decoded] / max(weights.values()) - 1) < 1e-12
    expected = model.expected(" ".join(["A", *classes]))
    for pair in {p for path in weights for p in zip(path, path[1:])}:
        want = sum(w * sum(p == pair for p in zip(path, path[1:])) for path, w in weights.items()) / sum(weights.values())
        assert abs(expected[pair] - want) < 1e-9


def test_lemmas_of_held_out_words(spark, sf001):
    got = text.unknown_word_lemmas(spark, sf001).toPandas()
    assert not got.word.duplicated().any() and (got.lemma.str.len() > 0).all()
    listed = pd.read_parquet(f"{sf001}/lexicon.parquet").groupby("word").lemma.agg(set).to_dict()
    held = got[got.held_out]
    right = [lemma in listed[word] for word, lemma in zip(held.word, held.lemma)]
    changed = [lemma in listed[word] for word, lemma in zip(held.word, held.lemma) if word not in listed[word]]
    assert sum(right) >= 0.8 * len(right) and sum(changed) >= 0.5 * len(changed) and len(changed) > 5
    assert not set(got[~got.held_out].word) & set(listed)


def area_under_curve(scored):
    """Share of pairs of a positive and a negative text that are in the right order."""
    ranks, positive = scored.p_positive.rank(), scored.stars >= 4
    n = positive.sum()
    return (ranks[positive].sum() - n * (n + 1) / 2) / (n * (len(scored) - n))
