"""Secrets in text, with a ledger of what has been scanned before.

Texts are addressed by their content: every distinct text is a *blob*, named by
its SHA-256, wherever and in however many versions it occurs.  A ledger in a
shared folder records which blob was scanned with which version of which rule
and what was found.  A scan reads only blobs that some rule has not seen yet,
applies just those rules, and joins the findings back to every row that holds
the blob.  Adding a rule, or changing its pattern, scans old blobs for that
rule alone.

Findings are written before the entries that make them count, both under the
name of the run, so a run that stops halfway leaves nothing that is believed.

Everything is DataFrame work: no Python runs on the executors.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from aspectra.llm import texts
from aspectra.session import scratch_path


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what it looks like and what a text must hold for the pattern to be tried."""

    kind: str
    pattern: str
    hint: str
    #: The group of the pattern that must have at least ``min_chars`` characters.
    group: int = 0
    min_chars: int = 1

    @property
    def version(self) -> str:
        """Changes whenever the rule can find something else."""
        parts = (self.kind, self.pattern, self.hint, self.group, self.min_chars)
        return f"{self.kind}-{hashlib.sha256(repr(parts).encode()).hexdigest()[:12]}"


BASE_RULES = [
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         r"(?i:password|passwd|secret|token|api_?key)", group=1, min_chars=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}+", "AKIA"),
    Rule("hex", r"[0-9a-f]{24,}+", r"[0-9a-f]{24}"),
]
#: Published formats of keys and tokens.
FORMAT_RULES = [
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----", "PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}+", r"gh[pousr]_[A-Za-z0-9]{36}"),
    Rule("slack", r"xox[abeoprs]-[A-Za-z0-9-]{10,}+", "xox[abeoprs]-"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}", "AIza"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{20,}+", "k_live_"),
    Rule("jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+", "eyJ"),
    Rule("url_login", r"[a-z][a-z0-9+]{1,15}://[^\s/:@]{1,64}:[^\s/:@]{3,128}@", "://"),
]
RULES = BASE_RULES + FORMAT_RULES

FINDINGS = "blob string, rule string, start bigint, end bigint"
SCANNED = "blob string, rule string"


def _sql(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _pieces(rule: Rule) -> Column:
    """Lengths of the text before each match and of the match, and whether the match counts."""
    pattern = _sql(rule.pattern)
    return F.expr(f"""
        CASE WHEN array_contains(todo, '{rule.version}') AND text RLIKE {_sql(rule.hint)} THEN
            transform(arrays_zip(split(text, {pattern}, -1), regexp_extract_all(text, {pattern}, 0),
                                 regexp_extract_all(text, {pattern}, {rule.group})),
                      x -> struct('{rule.version}' AS rule, CAST(char_length(x['0']) AS BIGINT) AS before,
                                  CAST(char_length(x['1']) AS BIGINT) AS size,
                                  coalesce(char_length(x['2']) >= {rule.min_chars}, false) AS counts))
        END""")


def find_secrets(blobs: DataFrame) -> DataFrame:
    """``blob``, ``rule``, ``start`` and ``end`` of every secret in ``blobs`` (``blob``, ``text``, ``todo``).

    ``todo`` lists the versions of the rules to apply.  Offsets count code
    points.  Matches and the text between them alternate, so a match starts
    where the lengths before it add up to; only lengths are shuffled for that.
    """
    matched = blobs.select("blob", F.explode(F.array(*[_pieces(rule) for rule in RULES])).alias("pieces")) \
        .select("blob", F.posexplode("pieces").alias("at", "piece")).select("blob", "at", "piece.*")
    before = Window.partitionBy("blob", "rule").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("before") + F.coalesce("size", F.lit(0))).over(before)
    return (matched.withColumn("end", end).filter("counts")
            .select("blob", "rule", (F.col("end") - F.col("size")).alias("start"), "end"))


def _entries(spark: SparkSession, ledger: str, name: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(f"{schema}, run string").parquet(f"{ledger}/{name}")
    except AnalysisException:  # nothing written yet
        return spark.createDataFrame([], f"{schema}, run string")


def update_ledger(documents: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Scan every text of ``documents`` that ``ledger`` lacks for some rule, and record it."""
    spark = documents.sparkSession
    versions = F.array(*[F.lit(rule.version) for rule in RULES])
    seen = _entries(spark, ledger, "scanned", SCANNED).groupBy("blob").agg(F.collect_set("rule").alias("done"))
    blobs = texts.text_rows(documents, id_col, text_col).select(blob_name().alias("blob"), "text")
    todo = F.array_except(versions, F.coalesce("done", F.array().cast("array<string>")))

    def unseen(distinct: DataFrame) -> DataFrame:
        return distinct.join(seen, "blob", "left").withColumn("todo", todo).filter("size(todo) > 0").drop("done")

    run = uuid.uuid4().hex
    # Copies are dropped before the join, so that they are dropped before the shuffle too.
    find_secrets(unseen(blobs.groupBy("blob").agg(F.first("text").alias("text")))).write.parquet(
        f"{ledger}/findings/run={run}")
    (unseen(blobs.select("blob").distinct()).select("blob", F.explode("todo").alias("rule"))
     .write.parquet(f"{ledger}/scanned/run={run}"))


def blob_name() -> Column:
    return F.sha2(F.col("text").cast("binary"), 256)


def scan_secrets(documents: DataFrame, ledger: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per input row with the secrets in its text.

    Columns: ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256``
    (of those three kinds' spans as ``kind:start:end``, by start, then kind,
    comma-joined), ``spans`` (all kinds, joined likewise) and ``found`` (an
    array of kind, start and end).  ``ledger`` is a folder that every executor
    reaches and that later scans are given again; without one, a new folder
    under the checkpoint folder serves this scan alone.  A null text is empty,
    a null id is passed on, repeated rows get equal results.
    """
    spark = documents.sparkSession
    ledger = ledger or scratch_path(spark, "secrets")
    update_ledger(documents, ledger, id_col, text_col)
    order = {rule.version: (number, rule.kind) for number, rule in enumerate(RULES)}
    rules = spark.createDataFrame([(v, n, k) for v, (n, k) in order.items()], "rule string, number int, kind string")
    runs = _entries(spark, ledger, "scanned", SCANNED).select("run").distinct()
    findings = (_entries(spark, ledger, "findings", FINDINGS).join(runs, "run", "left_semi").join(F.broadcast(rules), "rule")
                .groupBy("blob").agg(F.array_sort(F.collect_set(F.struct("start", "number", "end", "kind"))).alias("all")))
    rows = texts.text_rows(documents, id_col, text_col).select("doc_id", blob_name().alias("blob"))
    joined = "array_join(transform({}, x -> concat(x.kind, ':', x.start, ':', x.end)), ',')"
    base = f"filter(all, x -> x.number < {len(BASE_RULES)})"
    counts = [F.expr(f"CAST(size(filter(all, x -> x.number = {n})) AS BIGINT)").alias(f"n_{rule.kind}")
              for n, rule in enumerate(BASE_RULES)]
    nothing = F.array().cast("array<struct<start:bigint,number:int,end:bigint,kind:string>>")
    return (rows.join(findings, "blob", "left").withColumn("all", F.coalesce("all", nothing))
            .select("doc_id", *counts, F.expr(f"sha2({joined.format(base)}, 256)").alias("base_sha256"),
                    F.expr(joined.format("all")).alias("spans"),
                    F.expr("transform(all, x -> struct(x.kind, x.start, x.end))").alias("found")))
