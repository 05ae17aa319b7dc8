"""Names that sentences use like a few known ones.

What stands around a name tells what kind of thing it names: dishes are ordered,
come with a side and are overcooked; waiters are not.  Every name gets a vector
over its contexts (the two words before it, the two after it, and one on each
side).  Names whose vectors point the way the known names do are taken in, and
the direction is found again with them until no name is added or lost.

Only the table of distinct names and contexts is read in the rounds, not the
texts, and every step is an aggregation or a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aspectra.operators.phrases import chunk
from aspectra.session import stored

#: A name belongs if it is at least this share as similar as the known names are on average.
SHARE = 0.5
MAX_ROUNDS = 10


def name_uses(annotated: DataFrame, id_cols: list[str], grammar: str) -> DataFrame:
    """One row per phrase of the grammar: ``id_cols``, lower-cased ``name`` and its three ``contexts``.

    ``annotated`` has ``tokens`` and ``tags`` as stored columns: the words
    around a phrase are picked out by position.
    """
    def around(m: Column) -> Column:
        end = m["start"] + m["n_tokens"]
        places = (m["start"] - 2, m["start"] - 1, end, end + 1)
        words = [F.when(at >= 0, F.get("tokens", at)).alias(f"w{i}") for i, at in enumerate(places)]
        return F.struct(m["phrase"].alias("name"), *words)

    # numbers are alike, and so are the edges of sentences
    words = [F.coalesce(F.regexp_replace(F.lower(f"w{i}"), r"^\p{Nd}+$", "0"), F.lit("")) for i in range(4)]
    pairs = (("before", 0, 1), ("after", 2, 3), ("both", 1, 2))
    return (annotated.select(*id_cols, F.inline(F.transform(chunk("tokens", "tags", grammar), around)))
            .select(*id_cols, F.lower("name").alias("name"),
                    F.array(*[F.concat_ws(" ", F.lit(side), words[a], words[b]) for side, a, b in pairs]).alias("contexts")))


def _context_vectors(uses: DataFrame) -> DataFrame:
    """``(name, context, weight)``: unit vectors over the contexts that more than one name has."""
    counts = uses.select("name", F.explode("contexts").alias("context")).groupBy("name", "context").agg(
        F.log1p(F.count(F.lit(1))).alias("weight"))
    shared = counts.groupBy("context").agg(F.count(F.lit(1)).alias("names")).where("names > 1").select("context")
    counts = stored(counts.join(shared, "context"))
    lengths = counts.groupBy("name").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    return stored(counts.join(lengths, "name").select("name", "context", (F.col("weight") / F.col("length")).alias("weight")))


def names_used_alike(uses: DataFrame, known: list[str], share: float = SHARE) -> DataFrame:
    """``(name)``: the known names that occur, and all names used as they are."""
    vectors = _context_vectors(uses)
    is_known = F.col("name").isin(known)
    seeds = stored(uses.where(is_known).select("name").distinct())
    members = seeds
    for _ in range(MAX_ROUNDS):
        direction = vectors.join(members, "name", "left_semi").groupBy("context").agg(F.sum("weight").alias("pull"))
        scores = stored(vectors.join(direction, "context").groupBy("name").agg(F.sum(F.col("weight") * F.col("pull")).alias("score")))
        bar = scores.where(is_known).agg(F.avg("score") * share).scalar()
        found = stored(scores.where(F.col("score") >= bar).select("name").unionByName(seeds).distinct())
        same = found.join(members, "name", "left_anti").isEmpty() and members.join(found, "name", "left_anti").isEmpty()
        members = found
        if same:
            break
    return members


def with_longer_names(names: DataFrame, members: DataFrame) -> DataFrame:
    """``(name)``: every row of ``names`` that is a member or ends with the words of one."""
    longest = members.agg(F.max(F.size(F.split("name", " ")))).scalar()
    words = names.select("name").distinct().withColumn("words", F.split("name", " ")).withColumn("longest", longest)
    ends = F.transform(F.sequence(F.lit(1), F.least(F.size("words"), F.col("longest"))),
                       lambda n: F.array_join(F.slice("words", -n, n), " "))
    return (words.where("longest IS NOT NULL").select(F.col("name").alias("whole"), F.explode(ends).alias("name"))
            .join(members, "name", "left_semi").select(F.col("whole").alias("name")).distinct())
