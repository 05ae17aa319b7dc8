"""Run a job and its reference SQL over the same tables and compare the rows."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["venues", "reviews", "review_feed", "sentence_vectors", "sentence_labels", "term_vectors",
          "lexicon", "polarity", "topics"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).isoformat() if v.tzinfo else v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in df.to_dict("records")]
    return sorted(out, key=repr)


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    """True when both sides hold the same rows (floats to 9 places)."""
    columns = spark_df.columns
    got = spark_df.toPandas()
    want = con.execute(sql).fetchdf()
    missing = [c for c in columns if c not in want.columns]
    if missing:
        return False, f"reference lacks columns {missing}"
    a, b = rows(got, columns), rows(want, columns)
    if a == b:
        return True, f"{len(a)} rows"
    sa, sb = set(a), set(b)
    return False, (f"{len(a)} vs {len(b)} rows; only job: {list(sa - sb)[:3]}; only reference: "
                   f"{list(sb - sa)[:3]}")
