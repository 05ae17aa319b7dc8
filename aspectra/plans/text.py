"""Token-level jobs over the encoded sentences table.

Every sentence keeps its ``vec_id``; tags and lemmas come from the lexicon,
polarity from the polarity list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectra.functions.hashing import in_holdout
from aspectra.functions.text import is_alpha
from aspectra.operators import phrases as ph
from aspectra.operators import tokens as tk
from aspectra.operators.context_tags import tag_by_context
from aspectra.operators.embedding import DEFAULT_DIM, hash_embed
from aspectra.operators.lemma_rules import learn_endings, lemmatize_by_ending
from aspectra.operators.sentiment import score_text
from aspectra.plans.reviews import NON_WS_RE2
from aspectra.sources.tables import read_table, spread


def _sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "sentence_vectors").select("vec_id", "sentence"))


def _annotated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tk.annotate(_sentences(spark, tables_dir), "sentence", read_table(spark, tables_dir, "lexicon"))


def sentence_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and punctuation tokens of every encoded sentence, case kept."""
    return tk.explode_tokens(_sentences(spark, tables_dir), ["vec_id"], "sentence")


def tagged_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token with its lexicon part-of-speech tag."""
    return tk.explode_tagged(_annotated(spark, tables_dir), ["vec_id"]) \
        .select("vec_id", "token_pos", "token", "tag")


def sentence_lemmas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased lemma string of every encoded sentence."""
    return tk.lemma_string(_sentences(spark, tables_dir), "sentence",
                           read_table(spark, tables_dir, "lexicon")).select("vec_id", "lemma")


def token_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-token text, lemma, fine and coarse tag, shape, alphabetic and stop-word flags."""
    tagged = tk.explode_tagged(_annotated(spark, tables_dir), ["vec_id"])
    return tk.token_features(tagged).select(
        "vec_id", "token_pos", "token", "lemma", "tag", "upos", "shape", "is_alpha", "is_stop")


def sentence_nouns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Common nouns (NN, NNS) of every encoded sentence."""
    tagged = tk.explode_tagged(_annotated(spark, tables_dir), ["vec_id"])
    return tk.nouns(tagged).select("vec_id", "token_pos", F.col("token").alias("noun"))


def sentence_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbouring white-space word pairs of every encoded sentence."""
    return tk.explode_bigrams(_sentences(spark, tables_dir), ["vec_id"], "sentence")


def _phrases(spark: SparkSession, tables_dir: str, grammar: str) -> DataFrame:
    return ph.explode_phrases(_annotated(spark, tables_dir), ["vec_id"], grammar) \
        .select("vec_id", "start", "n_tokens", "phrase")


def loose_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases of the loose grammar J?C?J?D?N+."""
    return _phrases(spark, tables_dir, ph.LOOSE_GRAMMAR)


def noun_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of nouns, proper nouns included."""
    return _phrases(spark, tables_dir, ph.NOUN_RUN_GRAMMAR)


def dish_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dish phrases: (JC)?J?N+, so 'hot and sour soup' is one phrase."""
    return _phrases(spark, tables_dir, ph.DISH_GRAMMAR)


def sentence_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polarity score of every encoded sentence, flipped after negators."""
    return score_text(_sentences(spark, tables_dir), "sentence",
                      read_table(spark, tables_dir, "polarity")).select("vec_id", "score", "n_hits")


def embed_sentences(spark: SparkSession, tables_dir: str, dim: int = DEFAULT_DIM) -> DataFrame:
    """Hashed trigram vectors of every sentence's lemma string."""
    lemmas = tk.lemma_string(_sentences(spark, tables_dir), "sentence", read_table(spark, tables_dir, "lexicon"))
    return hash_embed(lemmas, "vec_id", "lemma", dim)


def context_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token with the tag that fits its context: 'order' is a noun in 'took our order'."""
    tagged = tag_by_context(_sentences(spark, tables_dir), "sentence", read_table(spark, tables_dir, "lexicon"))
    pairs = F.arrays_zip(F.col("tokens").alias("token"), F.col("tags").alias("tag"))
    return tagged.select("vec_id", F.posexplode(pairs).alias("token_pos", "pair")).select("vec_id", "token_pos", "pair.*")


def unknown_word_lemmas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lemmas of review words that the lexicon lacks, and of a held-out fifth of its own words.

    Endings are learned from the other lexicon words.
    """
    lexicon = read_table(spark, tables_dir, "lexicon")
    held_out = is_alpha("word") & in_holdout("word")
    endings = learn_endings(lexicon.where(~F.coalesce(held_out, F.lit(False)))).checkpoint()
    tokens = (sentence_tokens(spark, tables_dir).select(F.lower("token").alias("word")).distinct().where(is_alpha("word"))
              .join(lexicon.select(F.lower("word").alias("word")), "word", "left_anti"))
    words = lexicon.where(held_out).select("word").distinct().withColumn("held_out", F.lit(True)).unionByName(
        tokens.withColumn("held_out", F.lit(False)))
    return lemmatize_by_ending(words, endings).select("word", "lemma", "held_out")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above; tables are views named after them.
# ---------------------------------------------------------------------------


TOKEN_RE2 = r"[\pL\pM\p{Nd}]+(?:['’][\pL\pM\p{Nd}]+)*|" + NON_WS_RE2

SENTENCE_TOKENS_SQL = f"""
WITH t AS (SELECT vec_id, regexp_extract_all(sentence, '{TOKEN_RE2.replace("'", "''")}') AS toks
           FROM sentence_vectors)
SELECT vec_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS token_pos, unnest(toks) AS token FROM t
"""

LEXICON_WORDS_SQL = """
SELECT word, min(tag) AS tag, arg_min(lemma, tag) AS lemma FROM lexicon GROUP BY word
"""

TAGGED_TOKENS_SQL = f"""
WITH tok AS ({SENTENCE_TOKENS_SQL}), lex AS ({LEXICON_WORDS_SQL})
SELECT tok.vec_id, tok.token_pos, tok.token,
       coalesce(lex.tag, CASE WHEN regexp_full_match(tok.token, '\\p{{Nd}}+') THEN 'CD' ELSE 'NN' END) AS tag
FROM tok LEFT JOIN lex ON lex.word = lower(tok.token)
"""

SENTENCE_LEMMAS_SQL = f"""
WITH tok AS ({SENTENCE_TOKENS_SQL}), lex AS ({LEXICON_WORDS_SQL}),
lem AS (SELECT tok.vec_id, string_agg(coalesce(lex.lemma, lower(tok.token)), ' ' ORDER BY tok.token_pos) AS lemma
        FROM tok LEFT JOIN lex ON lex.word = lower(tok.token) GROUP BY tok.vec_id)
SELECT s.vec_id, coalesce(lem.lemma, '') AS lemma FROM sentence_vectors s LEFT JOIN lem USING (vec_id)
"""

SENTENCE_NOUNS_SQL = f"""
SELECT vec_id, token_pos, token AS noun FROM ({TAGGED_TOKENS_SQL}) WHERE tag IN ('NN', 'NNS')
"""

SENTENCE_BIGRAMS_SQL = f"""
WITH w AS (SELECT vec_id, regexp_extract_all(sentence, '{NON_WS_RE2}+') AS ws FROM sentence_vectors),
b AS (SELECT vec_id, [ws[i] || ' ' || ws[i + 1] FOR i IN range(1, len(ws))] AS bg FROM w)
SELECT vec_id, CAST(generate_subscripts(bg, 1) - 1 AS INTEGER) AS bigram_pos, unnest(bg) AS bigram FROM b
"""

SENTENCE_SENTIMENT_SQL = f"""
WITH tok AS (SELECT vec_id, token_pos, lower(token) AS t FROM ({SENTENCE_TOKENS_SQL})),
marked AS (
  SELECT tok.vec_id, p.score,
         coalesce(lag(n.negates) OVER (PARTITION BY tok.vec_id ORDER BY tok.token_pos), false) AS after_neg
  FROM tok LEFT JOIN (SELECT word, score FROM polarity WHERE score IS NOT NULL) p ON p.word = tok.t
           LEFT JOIN (SELECT word, negates FROM polarity WHERE negates) n ON n.word = tok.t),
agg AS (SELECT vec_id, avg(CASE WHEN after_neg THEN -score ELSE score END) AS score,
               CAST(count(score) AS INTEGER) AS n_hits
        FROM marked GROUP BY vec_id)
SELECT s.vec_id, agg.score, coalesce(agg.n_hits, 0) AS n_hits FROM sentence_vectors s LEFT JOIN agg USING (vec_id)
"""

TEXT_SQL = {
    "sentence_tokens": SENTENCE_TOKENS_SQL,
    "tagged_tokens": TAGGED_TOKENS_SQL,
    "sentence_lemmas": SENTENCE_LEMMAS_SQL,
    "sentence_nouns": SENTENCE_NOUNS_SQL,
    "sentence_bigrams": SENTENCE_BIGRAMS_SQL,
    "sentence_sentiment": SENTENCE_SENTIMENT_SQL,
}


def _chunk_sql(grammar: str) -> str:
    units = "".join(f"(?:{ch}\\d+\\x{{E001}}[^\\x{{E002}}]*\\x{{E002}})" if ch in "NJCD" else ch for ch in grammar)
    return f"""
WITH tagged AS ({TAGGED_TOKENS_SQL}),
u AS (SELECT vec_id, string_agg(
        CASE WHEN tag IN ('NN', 'NNS', 'NNP', 'NNPS') THEN 'N' WHEN tag = 'JJ' THEN 'J' WHEN tag = 'CC' THEN 'C'
             WHEN tag = 'DT' THEN 'D' ELSE 'x' END
        || CAST(token_pos AS VARCHAR) || chr(57345) || regexp_replace(token, '[\\x{{E001}}\\x{{E002}}]', chr(65533), 'g')
        || chr(57346), '' ORDER BY token_pos) AS units
      FROM tagged GROUP BY vec_id),
m AS (SELECT vec_id, unnest(regexp_extract_all(units, '{units}')) AS m FROM u)
SELECT vec_id, CAST(regexp_extract(m, '^[A-Za-z](\\d+)', 1) AS INTEGER) AS start,
       CAST(len(regexp_extract_all(m, chr(57346))) AS INTEGER) AS n_tokens,
       array_to_string(regexp_extract_all(m, '\\x{{E001}}([^\\x{{E002}}]*)\\x{{E002}}', 1), ' ') AS phrase
FROM m
"""


LOOSE_PHRASES_SQL = _chunk_sql(ph.LOOSE_GRAMMAR)
NOUN_RUNS_SQL = _chunk_sql(ph.NOUN_RUN_GRAMMAR)
DISH_PHRASES_SQL = _chunk_sql(ph.DISH_GRAMMAR)

_UPOS_CASE = "CASE " + " ".join(f"WHEN tag = '{fine}' THEN '{coarse}'" for fine, coarse in tk.UPOS.items()) \
    + " WHEN starts_with(tag, 'VB') THEN 'VERB' ELSE 'X' END"
_STOP_LIST = ", ".join(f"'{w}'" for w in tk.STOP_WORDS)

TOKEN_FEATURES_SQL = f"""
WITH tagged AS ({TAGGED_TOKENS_SQL}), lex AS ({LEXICON_WORDS_SQL}),
s AS (SELECT *, regexp_replace(regexp_replace(regexp_replace(token, '\\p{{Lu}}', 'X', 'g'),
                  '[\\p{{Ll}}\\p{{Lt}}\\p{{Lm}}\\p{{Lo}}]', 'x', 'g'), '\\p{{Nd}}', 'd', 'g') AS raw_shape
      FROM tagged)
SELECT s.vec_id, s.token_pos, s.token, coalesce(lex.lemma, lower(s.token)) AS lemma, s.tag,
       CASE WHEN starts_with(s.tag, 'VB') AND s.tag NOT IN ({", ".join(f"'{t}'" for t in tk.UPOS)}) THEN 'VERB'
            ELSE {_UPOS_CASE.replace("tag", "s.tag")} END AS upos,
       regexp_replace(regexp_replace(regexp_replace(raw_shape, 'X{{5,}}', 'XXXX', 'g'), 'x{{5,}}', 'xxxx', 'g'),
                      'd{{5,}}', 'dddd', 'g') AS shape,
       regexp_full_match(s.token, '\\pL+') AS is_alpha,
       lower(s.token) IN ({_STOP_LIST}) AS is_stop
FROM s LEFT JOIN lex ON lex.word = lower(s.token)
"""

EMBED_SENTENCES_SQL = f"""
WITH lem AS ({SENTENCE_LEMMAS_SQL}),
w AS (SELECT vec_id, unnest(regexp_extract_all(lemma, '{NON_WS_RE2}+')) AS word FROM lem),
g AS (SELECT vec_id, unnest([substr(x, i, 3) FOR i IN range(1, length(x) - 1)]) AS gram
      FROM (SELECT vec_id, '<' || lower(word) || '>' AS x FROM w)),
hsh AS (SELECT vec_id, ('0x' || substr(md5(gram), 1, 8))::BIGINT AS h FROM g),
b AS (SELECT vec_id, h % 512 AS bucket, sum(CASE WHEN h < 2147483648 THEN 1 ELSE -1 END) AS v
      FROM hsh GROUP BY vec_id, bucket),
d AS (SELECT vec_id, map_from_entries(list((bucket, v))) AS m, sqrt(sum(v * v)) AS norm FROM b GROUP BY vec_id)
SELECT s.vec_id,
       CASE WHEN d.norm > 0 THEN CAST([coalesce(d.m[j], 0) / d.norm FOR j IN range(0, 512)] AS FLOAT[]) END
         AS embedding
FROM sentence_vectors s LEFT JOIN d USING (vec_id)
"""

TEXT_SQL.update({
    "loose_phrases": LOOSE_PHRASES_SQL,
    "noun_runs": NOUN_RUNS_SQL,
    "dish_phrases": DISH_PHRASES_SQL,
    "token_features": TOKEN_FEATURES_SQL,
    "embed_sentences": EMBED_SENTENCES_SQL,
})
