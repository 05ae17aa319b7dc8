"""Personal data in text: fixed patterns, and identifiers found by their context.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
They also serve as seeds, as do strings that look like keys or tokens: the labels and phrases that stand before them
("contact:", "call me at") form a graph with all identifier-like strings they introduce.  Trust flows through the graph a
few rounds, and a context that mostly introduces trusted strings marks the
others too.  Everything is DataFrame work: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aspectra.llm import texts

KINDS = ["email", "ip", "card", "phone"]

#: Java patterns.  Possessive repeats and look-behinds keep them linear on long runs of one character.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must hold for the pattern to be tried at all.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){12}", "phone": r"\+[0-9]"}
#: Strings of at least six characters with three digits, between blanks.
IDENTIFIER = r"(?<![^\s])(?=[^\s]{6,80}(?![^\s]))[^\s0-9]*+[0-9](?:[^\s0-9]*+[0-9]){2}[^\s]*+"

#: Those that look like keys or tokens are seeds too: long, without blanks, letters and digits mixed.
KEY_LIKE = r"^[^A-Za-z0-9]?(?=[^0-9]*[0-9])(?=[^A-Za-z]*[A-Za-z])[A-Za-z0-9+/_=.-]{20,}[^A-Za-z0-9]?$"

#: What can introduce one: a word with a colon, an equals sign or the like after it.
LABEL = r"([\p{L}\p{N}_-]+\s*[:=#])\s*$"
#: Or the last two or three words without punctuation.
PHRASE = r"(?<![\p{L}\p{N}])(\p{L}+(?:\s+\p{L}+){1,2})\s+$"

ROUNDS = 3
#: A context is trusted with at least this many different trusted strings and this share of trust.
SUPPORT, TRUST = 5, 0.8


def matches(text: str, pattern: str, hint: str) -> Column:
    """All matches with their code point offsets, and the text before each (up to 60 characters).

    The pieces between matches and the matches alternate, so lengths add up to offsets.
    They are added up in runs of 256, as growing one long array would copy it for every match.
    """
    pattern, hint = (part.replace("\\", "\\\\") for part in (pattern, hint))
    kind = "ARRAY<STRUCT<start: INT, end: INT, value: STRING, before: STRING>>"
    size = "char_length(x['0']) + coalesce(char_length(x['1']), 0)"
    return F.expr(f"""
        CASE WHEN {text} RLIKE '{hint}' THEN
        transform(array(arrays_zip(split({text}, '{pattern}', -1), regexp_extract_all({text}, '{pattern}', 0))), pieces ->
        transform(array(transform(sequence(0, (size(pieces) - 1) DIV 256), i -> slice(pieces, int(i * 256 + 1), 256))), runs ->
        flatten(zip_with(runs,
            aggregate(runs, named_struct('at', 0, 'starts', CAST(array() AS ARRAY<INT>)),
                (a, run) -> named_struct('at', a.at + aggregate(run, 0, (n, x) -> n + {size}), 'starts', array_append(a.starts, a.at)),
                a -> a.starts),
            (run, first) -> aggregate(run, named_struct('at', first, 'found', CAST(array() AS {kind})),
                (a, x) -> named_struct('at', a.at + {size},
                    'found', CASE WHEN x['1'] IS NULL THEN a.found ELSE array_append(a.found, named_struct(
                        'start', a.at + char_length(x['0']), 'end', a.at + char_length(x['0']) + char_length(x['1']),
                        'value', x['1'], 'before', right(x['0'], 60))) END),
                a -> a.found))))[0])[0]
        ELSE CAST(array() AS {kind}) END""")


_DIGITS = "regexp_replace(x.value, '[^0-9]', '')"
#: Which matches count: address parts up to 255, card numbers that pass the Luhn sum, phone numbers of 9 to 15 digits.
VALID = {
    "email": "true",
    "ip": "forall(split(x.value, '[.]'), p -> length(ltrim('0', p)) <= 3 AND int(right(p, 3)) <= 255)",
    "card": f"length({_DIGITS}) BETWEEN 13 AND 19 AND luhn_check({_DIGITS})",
    "phone": f"length({_DIGITS}) BETWEEN 9 AND 15",
}


def _joined(spans: str, kind: str) -> str:
    return f"transform({spans}, x -> concat('{kind}:', x.start, ':', x.end))"


def scan(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row with an array of matches per kind and of identifier-like strings."""
    rows = texts.text_rows(documents, id_col, text_col).withColumn("row_key", F.xxhash64("doc_id", "text"))
    rows = rows.select("doc_id", "row_key", *[matches("text", PATTERNS[k], HINTS[k]).alias(k) for k in KINDS],
                       matches("text", IDENTIFIER, "[0-9]").alias("identifiers"))
    return rows.select("doc_id", "row_key", *[F.expr(f"filter({k}, x -> {VALID[k]})").alias(k) for k in KINDS],
                       "identifiers")


def trusted_contexts(mentions: DataFrame) -> DataFrame:
    """Contexts that introduce mostly personal data, from mentions (``context``, ``value``, ``seed``).

    Seeds have trust 1.  In each round a context takes the mean trust of the
    distinct strings it introduces, and a string that is no seed the highest
    trust among its contexts with enough support.
    """
    edges = mentions.groupBy("context", "value").agg(F.max("seed").alias("seed")).checkpoint()
    trust = edges.groupBy("value").agg(F.max(F.col("seed").cast("double")).alias("trust"))
    for _ in range(ROUNDS):
        contexts = (edges.join(trust, "value").groupBy("context")
                    .agg(F.avg("trust").alias("share"), F.sum(F.expr("int(trust >= 0.5)")).alias("support"))
                    .filter(F.col("support") >= SUPPORT).checkpoint())
        trust = (edges.join(contexts, "context", "left").groupBy("value")
                 .agg(F.max(F.when(F.col("seed"), 1.0).otherwise(F.coalesce("share", F.lit(0.0)))).alias("trust")))
    return contexts.filter(F.col("share") >= TRUST).select("context")


def personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  keyed: bool = False) -> DataFrame:
    """One row per input row with the personal data in its text.

    Columns: ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``,
    ``base_sha256`` (of the pattern matches as ``kind:start:end``, by kind, then
    start, comma-joined), ``spans`` (all spans, joined likewise, with those
    found by context as kind ``id``), ``found`` (their offsets as an array) and
    with ``keyed`` the ``row_key``, a hash of id and text.
    Offsets count code points; ends are exclusive.  A null text is empty; a
    null id is passed on; repeated rows get equal results.
    """
    scanned = scan(documents, id_col, text_col).checkpoint()
    overlap = " OR ".join(f"exists({k}, x -> x.start < m.end AND m.start < x.end)" for k in KINDS)
    label, phrase = (F.regexp_extract("m.before", pattern, 1) for pattern in (LABEL, PHRASE))
    mentions = (scanned.select("row_key", F.explode(F.expr(f"""concat(
                    transform(concat({', '.join(KINDS)}), m -> struct(m, true AS seed, true AS base)),
                    transform(filter(identifiers, m -> NOT ({overlap})), m -> struct(m, m.value RLIKE '{KEY_LIKE}' AS seed, false AS base)))""")).alias("mention"))
                .select("row_key", "mention.*")
                .select("row_key", "m.start", "m.end", "m.value", "seed", "base",
                        F.regexp_replace(F.lower(F.when(label != "", label).otherwise(phrase)), r"\s+", " ").alias("context"))
                .filter("context != ''"))
    found = (mentions.filter("NOT base").join(trusted_contexts(mentions), "context")
             .groupBy("row_key").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("id")))
    result = scanned.join(found, "row_key", "left").withColumn(
        "id", F.coalesce("id", F.array().cast("array<struct<start:int,end:int>>")))
    base = f"concat({', '.join(_joined(k, k) for k in KINDS)})"
    offsets = ", ".join(f"transform({k}, x -> struct(x.start AS start, x.end AS end, '{k}' AS kind))" for k in [*KINDS, "id"])
    return result.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
        F.expr(f"sha2(array_join({base}, ','), 256)").alias("base_sha256"),
        F.expr(f"array_join(concat({base}, {_joined('id', 'id')}), ',')").alias("spans"),
        F.expr(f"array_sort(concat({offsets}))").alias("found"), *(["row_key"] if keyed else []))


def mask_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with every span of personal data replaced by its kind, as in ``<email>``.

    Overlapping spans become one mask, named for the first.  All other columns
    stay as they are, and so do texts without personal data.
    """
    key_name, spans_name = (texts.unused_name(documents, name) for name in ("masked_key", "masked_spans"))
    found = (personal_data(documents, id_col, text_col, keyed=True).filter("size(found) > 0")
             .select("row_key", "found").dropDuplicates(["row_key"])
             .select(F.col("row_key").alias(key_name), F.col("found").alias(spans_name)))
    masked = F.expr(f"""
        aggregate(`{spans_name}`, named_struct('at', 0, 'text', ''),
            (a, x) -> named_struct('at', greatest(a.at, x.end), 'text', CASE WHEN x.start < a.at THEN a.text
                ELSE concat(a.text, substr(`{text_col}`, a.at + 1, x.start - a.at), '<', x.kind, '>') END),
            a -> concat(a.text, substr(`{text_col}`, a.at + 1)))""")
    key = F.xxhash64(id_col, F.coalesce(F.col(text_col), F.lit("")))
    return (documents.join(found, key == F.col(key_name), "left")
            .withColumn(text_col, F.when(F.col(key_name).isNull(), F.col(text_col)).otherwise(masked))
            .drop(key_name, spans_name))
