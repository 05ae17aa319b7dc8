import hashlib
import re

import numpy as np
import pytest

from aspectra.llm.decontamination import contamination
from aspectra.llm import repeated_strings
from aspectra.llm.near_duplicates import drop_near_duplicates, linked_pairs, near_duplicates
from aspectra.llm.repeated_strings import remove_repeated_strings, suffix_array

ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return frozenset(tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def test_near_duplicates_match_all_pairs(documents, rows):
    sets = {i: shingles(t, 4) for i, t in rows if i is not None}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = near_duplicates(documents, shingle_words=4).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id is not None} == {
        (i, len(s), root(i), root(i) == i) for i, s in sets.items()}
    assert {r.component_id for r in found if r.doc_id is None} == {2, None}


def test_drop_near_duplicates_keeps_one_row_with_its_columns(documents):
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(3) == 1 and 0 in ids and 2 in ids


def test_links_span_groups_without_all_pairs():
    sets = [np.arange(k, k + 20, dtype=np.uint64) for k in range(10)]  # a chain: only neighbours are similar
    links = linked_pairs(np.arange(10), sets, 90)
    assert len(links) == 9 and {abs(a - b) for a, b in links} == {1}


@pytest.mark.parametrize("text", [b"a", b"ab" * 90, b"a" * 300, b"banana$bandana" * 20, bytes(range(1, 256)) * 2])
def test_suffix_array_is_sorted(text):
    order, _ = suffix_array(np.frombuffer(text, np.uint8))
    suffixes = [text[i:i + 100] for i in order]
    assert sorted(order) == list(range(len(text))) and suffixes == sorted(suffixes)


def test_repeated_strings_match_a_set_of_all_strings(documents, rows):
    found = {r.doc_id: r for r in remove_repeated_strings(documents).collect()}
    seen = set()
    for i, text in sorted({(i, t or "") for i, t in rows if i is not None}):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(data[at:at + 100])
        rest = np.frombuffer(data, np.uint8)[~gone].tobytes()
        runs = int((gone & ~np.append(False, gone[:-1])[:len(gone)]).sum())
        assert tuple(found[i])[1:] == (len(data), int(gone.sum()), runs, hashlib.sha256(rest).hexdigest(), rest), i


def test_anchors_dealt_out_in_parts_remove_the_same_strings(spark, documents, monkeypatch):
    passage = " ".join(f"shared{i}" for i in range(40))
    table = documents.select("doc_id", "text").unionByName(
        spark.createDataFrame([(1000 + i, f"{i * 7919} begins {passage} ends {i * 104729}") for i in range(60)], "doc_id long, text string"))
    whole = sorted(map(str, remove_repeated_strings(table).collect()))
    monkeypatch.setattr(repeated_strings, "PART_TEXTS", 4)
    assert sorted(map(str, remove_repeated_strings(table).collect())) == whole


def test_contamination_matches_a_search_for_every_window(spark, documents, rows):
    texts = dict(r for r in rows if r[0] is not None)
    items = [(1, " ".join(texts[5].split()[:16]).upper()), (2, " ".join(texts[45].split()[20:60])), (3, "one"), (4, ""),
             (5, None), (1, texts[7])]
    windows = {}
    for item, text in items:
        words = ALPHANUMERIC.findall(ascii_lower(text))
        for k in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[k:k + 13]), set()).add(str(item))
    found = contamination(documents, spark.createDataFrame(items, "item_id int, text string"), carry=True).collect()
    assert len(found) == len(rows)
    for r in found:
        words = ALPHANUMERIC.findall(ascii_lower(r.document.text))
        hit, names = set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    names |= owners
        assert (r.n_words, r.n_hit, r.items) == (len(words), len(hit), sorted(names))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_empty_tables(spark, no_documents):
    nothing = spark.createDataFrame([], "item_id int, text string")
    for result in (near_duplicates(no_documents), remove_repeated_strings(no_documents), contamination(no_documents, nothing)):
        assert result.collect() == []
