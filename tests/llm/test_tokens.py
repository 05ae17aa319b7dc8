import os
import random

import pytest
from tokenizers import Tokenizer

from aspectra.llm.token_counts import count_tokens, token_counts
from aspectra.llm.word_codec import encode_documents, encode_texts, encoding_digests

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts(rows):
    """Odd strings made up for the test, among them pieces of special tokens."""
    rng = random.Random(5)
    letters = "aábc'strevemdl 1½́\n.,!<|>endoftx🙂ＡΣ​\x1c\x85İǅ"
    made = ["".join(rng.choice(letters) for _ in range(60)) for _ in range(400)]
    return [t or "" for _, t in rows] + made + ["it's <|endoftext|> b<|startoftext|>x <|endoftext|", "aaaaaaaa" * 9, "汉字 カナ 👨‍👩‍👧"]


def test_counts_ids_and_decoded_text_equal_the_library(texts):
    library = Tokenizer.from_file(PATH)
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert count_tokens(texts, PATH) == [len(ids) for ids in expected]
    assert list(encode_texts(texts, PATH)) == [
        (len(ids), " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)) for ids in expected]


def test_words_of_thousands_of_tokens():
    """Endless words, made up for the test."""
    rng = random.Random(6)
    long = ["".join(rng.choice("acgt") for _ in range(5_000)), "a" * 20_000, "=" * 50_000, "汉" * 3_000]
    library = Tokenizer.from_file(PATH)
    for text, (count, ids, _) in zip(long, encode_texts(long, PATH), strict=True):
        expected = library.encode(text, add_special_tokens=False).ids
        assert count == len(expected) > 1_000 and ids == " ".join(map(str, expected))


def test_tables(documents, no_documents, rows):
    library = Tokenizer.from_file(PATH)
    counts = token_counts(documents, PATH, limit=100).collect()
    encoded = encode_documents(documents, PATH).collect()
    assert len(counts) == len(encoded) == encoding_digests(documents, PATH).count() == len(rows)
    texts = dict(rows)
    assert all(r.over_limit == (r.n_tokens > 100) for r in counts)
    for r in encoded:
        if r.doc_id is not None:
            assert r.ids == library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
    assert token_counts(no_documents, PATH).collect() == encode_documents(no_documents, PATH).collect() == []
