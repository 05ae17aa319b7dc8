"""Part-of-speech tags by context: a hidden Markov model over the lexicon's tags.

The lexicon lists the tags a word may have, but no sentence is tagged by hand.
How tags follow one another is learned by expectation maximisation: words with
one tag anchor the counts, and words with several contribute to each tag as far
as it fits their neighbours.  A word with several tags has no preference of its
own; only its context decides (Viterbi decoding).

Between two unambiguous words nothing depends on the rest of the sentence.  So
sentences are cut there, equal stretches of tags are counted once, and every
round of learning reads that table of distinct stretches instead of the texts.
The model itself has one number per pair of tags.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectra.functions.lookups import distinct_text_tokens, join_per_text

START, END = "<s>", "</s>"
#: One round on unambiguous words and one on all.  Further rounds drift: rare tags draw in ever more words.
ROUNDS = 2
#: Added to every count, so that unseen pairs of tags stay possible.
SMOOTHING = 0.1

#: From one unambiguous tag up to the next, which also starts the following stretch.
STRETCH = r"([^ |]+(?: [^ |]+\|[^ ]+)*)(?= ([^ |]+))"


class TagModel:
    """How often one tag follows another."""

    def __init__(self, pairs: dict[tuple[str, str], float]) -> None:
        self.pairs = pairs
        self.before, self.total = defaultdict(float), defaultdict(float)
        for (a, b), n in pairs.items():
            self.before[a] += n
            self.total[b] += n
        self.size = len(self.total) + 1
        self.best = lru_cache(maxsize=100_000)(self._best)

    def step(self, a: str, b: str, open_choice: bool) -> float:
        """Weight of tag ``b`` after ``a``; where ``b`` is one choice of several, against its overall share."""
        chance = (self.pairs.get((a, b), 0.0) + SMOOTHING) / (self.before.get(a, 0.0) + SMOOTHING * self.size)
        return chance / (self.total.get(b, 0.0) + SMOOTHING) if open_choice else chance

    def expected(self, stretch: str) -> dict[tuple[str, str], float]:
        """Expected number of each pair of tags in a stretch (forward-backward)."""
        options = [part.split("|") for part in stretch.split(" ")]
        steps = [{(a, b): self.step(a, b, len(after) > 1) for a in now for b in after}
                 for now, after in zip(options, options[1:])]
        forward = [{options[0][0]: 1.0}]
        for after, step in zip(options[1:], steps):
            sums = {b: sum(v * step[a, b] for a, v in forward[-1].items()) for b in after}
            scale = sum(sums.values())
            forward.append({b: v / scale for b, v in sums.items()})
        backward, out = {options[-1][0]: 1.0}, defaultdict(float)
        for at in range(len(steps) - 1, -1, -1):
            joint = {(a, b): forward[at][a] * w * backward[b] for (a, b), w in steps[at].items()}
            scale = sum(joint.values())
            for pair, weight in joint.items():
                out[pair] += weight / scale
            sums = {a: sum(steps[at][a, b] * v for b, v in backward.items()) for a in options[at]}
            scale = sum(sums.values())
            backward = {a: v / scale for a, v in sums.items()}
        return out

    def _best(self, stretch: str) -> str:
        """The likeliest tags of a stretch, ties to the first in code point order."""
        options = [sorted(part.split("|")) for part in stretch.split(" ")]
        paths = {options[0][0]: (1.0, options[0])}
        for after in options[1:]:
            found = {}
            for b in after:
                weight, path = max(((w * self.step(a, b, len(after) > 1), p) for a, (w, p) in paths.items()),
                                   key=lambda option: option[0])
                found[b] = weight, [*path, b]
            scale = max(weight for weight, _ in found.values())
            paths = {b: (weight / scale, path) for b, (weight, path) in found.items()}
        return " ".join(max(paths.values(), key=lambda option: option[0])[1])

    def decode(self, classes: str) -> str:
        """One tag for every word of a sentence, from the tags each may have."""
        tags, stretch = [START], [START]
        for options in [*classes.split(" "), END]:
            stretch.append(options)
            if "|" not in options:
                tags += self.best(" ".join(stretch)).split(" ")[1:] if len(stretch) > 2 else [options]
                stretch = [options]
        return " ".join(tags[1:-1])


def _text_classes(df: DataFrame, text_col: str, lexicon: DataFrame) -> DataFrame:
    """``text_key``, its ``tokens`` and ``classes``: the tags each token may have, as in "PRP NN|VB"."""
    entries = lexicon.groupBy(F.lower("word").alias("lower")).agg(
        F.array_join(F.array_sort(F.collect_set("tag")), "|").alias("options"))
    found = distinct_text_tokens(df, text_col).withColumn("lower", F.lower("token")).join(entries, "lower", "left")
    guess = F.when(F.col("token").rlike(r"^\p{Nd}+$"), "CD").otherwise("NN")
    ordered = F.array_sort(F.collect_list(F.struct("pos", "token", F.coalesce("options", guess).alias("options"))))
    return found.groupBy("text_key").agg(ordered.alias("all")).select(
        "text_key", F.col("all.token").alias("tokens"), F.array_join("all.options", " ").alias("classes"))


def _expected_pairs(pairs: dict):
    def run(batches):
        model = TagModel(pairs)
        for batch in batches:
            sums = defaultdict(float)
            for stretch, n in zip(batch["stretch"], batch["n"]):
                for pair, weight in model.expected(stretch).items():
                    sums[pair] += n * weight
            yield pd.DataFrame([(a, b, n) for (a, b), n in sums.items()], columns=["a", "b", "n"])
    return run


def learn_tag_model(classes: DataFrame, rounds: int = ROUNDS) -> TagModel:
    """Fit the model to ``classes`` (see :func:`tag_by_context`), every distinct text counting once."""
    framed = F.concat(F.lit(f"{START} "), "classes", F.lit(f" {END}"))
    left, right = (F.regexp_extract_all(framed, F.lit(STRETCH), group) for group in (1, 2))
    stretches = (classes.select(F.explode(F.zip_with(left, right, lambda a, b: F.concat_ws(" ", a, b))).alias("stretch"))
                 .groupBy("stretch").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    pairs: dict[tuple[str, str], float] = {}
    for number in range(rounds):
        # The first round learns from words with one tag only: an even guess for the others would mislead it.
        read = stretches.where(~F.col("stretch").contains("|")) if number == 0 else stretches
        sums = read.mapInPandas(_expected_pairs(pairs), "a string, b string, n double").groupBy("a", "b").agg(F.sum("n").alias("n"))
        # Rounded, so that the order of the additions leaves no trace.
        pairs = {(r.a, r.b): round(r.n, 6) for r in sums.collect()}
    return TagModel(pairs)


def tag_by_context(df: DataFrame, text_col: str, lexicon: DataFrame) -> DataFrame:
    """Add ``tokens`` and ``tags`` arrays, each token tagged by its context.

    A token that the lexicon lacks is tagged CD when it is all digits, else NN.
    """
    classes = _text_classes(df, text_col, lexicon).checkpoint()
    pairs = learn_tag_model(classes).pairs

    @F.pandas_udf("string")
    def decode(batches: "pd.Series") -> "pd.Series":
        model = TagModel(pairs)
        return batches.map(model.decode)

    tags = F.when(F.col("classes").contains("|"), decode("classes")).otherwise(F.col("classes"))
    return join_per_text(df, text_col, classes.select("text_key", "tokens", F.split(tags, " ").alias("tags")))
