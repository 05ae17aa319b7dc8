"""Personal data against plain regular expressions, keys found by context, long texts and clashing columns.

All identifiers and keys are made up for the tests.
"""

import hashlib
import re

from pyspark.sql import functions as F

from aspectra.llm.near_duplicates import drop_near_duplicates
from aspectra.llm.personal_data import mask_personal_data, personal_data


def test_keys_are_found_by_their_context(spark):
    key = lambda n: hashlib.sha1(str(n).encode()).hexdigest()
    rows = [(n, f'see token = "{key(n)}" there') for n in range(12)]
    rows += [(20, "token = ab12-34cd here"), (21, "release 1234567 is out"), (22, "mail bob@host.example")]
    found = {r.doc_id: r.spans for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[n] == f"id:12:{12 + 42}" for n in range(12))
    assert found[20] == "id:8:17" and found[21] == "" and found[22] == "email:5:21"


def test_a_text_of_numbers(spark):
    """300,000 numbers in one text; offsets still equal a plain search."""
    text = " ".join(f"{n}.{n % 256}.7.1" if n % 1000 == 0 else str(1000 + n % 9000) for n in range(300_000))
    row = personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).head()
    spans = [f"ip:{m.start()}:{m.end()}" for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
             if all(int(part) <= 255 for part in m[0].split("."))]
    assert [s for s in row.spans.split(",") if s.startswith("ip")] == spans and row.n_ip == len(spans) > 0


def test_columns_with_the_same_names(spark):
    frame = spark.createDataFrame([(1, "mail bob@host.example"), (2, "mail bob@host.example")], "doc_id long, text string")
    for name in ("kept_id", "masked_key", "masked_spans"):
        frame = frame.withColumn(name, F.lit("own"))
    assert {r.text for r in mask_personal_data(frame).collect()} == {"mail <email>"}
    assert [(r.doc_id, r.kept_id) for r in drop_near_duplicates(frame).collect()] == [(1, "own")]
    assert mask_personal_data(frame).columns == frame.columns
