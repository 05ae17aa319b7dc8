"""Byte-pair encoding and decoding with a trie of words.

The encoding of a word is fixed by one number per prefix: the last token of
the prefix's encoding.  Words are visited in sorted order, which walks their
trie depth first, so a prefix shared by many words is worked out once.  A
token can end a prefix exactly if it and the last token before it would stay
apart when merged on their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aspectra.llm import texts
from aspectra.llm.word_pieces import parts, vocabulary

#: What a Python worker may remember: bytes of encoded parts of text, and pairs of tokens.
BYTES_REMEMBERED = 128 << 20
PAIRS_REMEMBERED = 200_000
#: What a remembered part takes besides its letters.
ENTRY_BYTES = 400


class TrieEncoder:
    """Encodes words by the last tokens of their prefixes."""

    def __init__(self, path: str):
        self.vocabulary = vocabulary(path)
        self._ranks = {}
        self._made = {}
        for rank, (a, b, merged) in enumerate(self.vocabulary.merges):
            if (a, b) not in self._ranks:
                self._ranks[a, b] = rank
                self._made.setdefault(merged, (a, b, rank))
        self._apart: dict[tuple[int, int], bool] = {}
        # How long tokens can be that end in given letters (three, or two if no longer token does), longest
        # first; one table for tokens within a word and one for those that end it.
        mark = self.vocabulary.end_mark
        self._inner: dict[str, tuple[int, ...]] = {}
        self._final: dict[str, tuple[int, ...]] = {} if mark else self._inner
        lengths: dict[tuple[str, bool], set[int]] = {}
        for token in self.vocabulary.ids:
            final = bool(mark) and token.endswith(mark)
            letters = token[:-len(mark)] if final else token
            if len(letters) == 2:
                (self._final if final else self._inner)[letters] = (2, 1)
            elif len(letters) > 2:
                lengths.setdefault((letters[-3:], final), set()).add(len(letters))
        for (letters, final), found in lengths.items():
            table = self._final if final else self._inner
            table[letters] = (*sorted(found, reverse=True), *table.get(letters[1:], (1,)))

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the letters of both tokens ends in just these two.

        Undo the later of the two tokens' last merges again and again; a pair
        across the border that ranks before the undone merge would have won.
        """
        known = self._apart.get((left, right))
        if known is not None:
            return known
        pair, limit, apart = (left, right), 1 << 40, True
        while True:
            rank = self._ranks.get(pair)
            if rank is not None and rank < limit:
                apart = False
                break
            a, b = self._made.get(pair[0]), self._made.get(pair[1])
            if a is None and b is None:
                break
            # of equal merges the left one came first, so the right is undone first
            if b is None or (a is not None and a[2] > b[2]):
                limit = a[2]
                pair = (a[1], pair[1])
            else:
                limit = b[2] + 1
                pair = (pair[0], b[0])
        if len(self._apart) >= PAIRS_REMEMBERED:
            self._apart.clear()
        self._apart[left, right] = apart
        return apart

    def _last(self, word: str, states: list[tuple[int, int] | None]) -> tuple[int, int]:
        """The last token of a word and where it starts; states of its prefixes are filled in on need."""
        ids, whole = self.vocabulary.ids, len(word)
        # prefixes still to be worked out, each needed by the one before it, and the token length to go on from
        waiting = [(whole, 0)]
        while True:
            end, tried = waiting.pop()
            ending, table = (self.vocabulary.end_mark, self._final) if end == whole else ("", self._inner)
            lengths = (end > 2 and table.get(word[end - 3:end])) or (end > 1 and table.get(word[end - 2:end])) or (1,)
            for at in range(tried, len(lengths)):
                start = end - lengths[at]
                if start < 0:
                    continue
                token = ids.get(word[start:end] + ending)
                if token is None:
                    continue
                if start and states[start] is None:
                    waiting += (end, at), (start, 0)
                    break
                if not start or self._stay_apart(states[start][0], token):
                    if not waiting:
                        return token, start
                    states[end] = token, start
                    break
            else:
                raise ValueError(f"no token of the vocabulary ends {word!r}")

    def encode(self, words: list[str]) -> Iterator[tuple[str, list[int]]]:
        """Each word with its token ids, in sorted order."""
        before, states = "", [None]
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            states[shared + 1:] = [None] * (len(word) - shared)
            token, start = self._last(word, states)
            found = [token]
            while start:
                token, start = states[start]
                found.append(token)
            yield word, found[::-1]
            before = word


class _Memory:
    """Ids and decoded text of the parts that a worker met lately.

    Once the newer half is full it becomes the older one, whose parts move
    back when they are met again.  So frequent parts stay and rare ones go.
    """

    def __init__(self) -> None:
        self.ids, self.decoded, self.size = {}, {}, 0
        self.older: tuple[dict[str, str], dict[str, str]] = {}, {}

    def put(self, part: str, ids: str, decoded: str) -> None:
        self.ids[part], self.decoded[part] = ids, decoded
        self.size += len(part) + len(ids) + len(decoded) + ENTRY_BYTES

    def missing(self, wanted: set[str]) -> list[str]:
        """The parts that are not remembered; room is made for them first."""
        if self.size > BYTES_REMEMBERED // 2:
            self.older, self.ids, self.decoded, self.size = (self.ids, self.decoded), {}, {}, 0
        wanted -= self.ids.keys()
        ids, decoded = self.older
        for part in wanted & ids.keys():
            self.put(part, ids[part], decoded[part])
        return list(wanted - ids.keys())


@lru_cache(maxsize=2)
def _worker_state(path: str) -> tuple[TrieEncoder, _Memory]:
    return TrieEncoder(path), _Memory()


def encode_texts(column: list[str], path: str) -> Iterator[tuple[int, str, str]]:
    """Per text: the number of tokens, their ids and the decoded text, both joined by blanks."""
    encoder, memory = _worker_state(path)
    cut = [parts(text) for text in column]
    new = memory.missing(set().union(*cut))
    spelt = encoder.vocabulary.words(new)
    tokens = encoder.vocabulary.tokens
    encoded: dict[str | int, tuple[str, str]] = {
        i: (str(i), token) for token, i in encoder.vocabulary.added.items()}
    for word, found in encoder.encode([w for w in set().union(*spelt) if isinstance(w, str)]):
        encoded[word] = " ".join(map(str, found)), " ".join([tokens[i] for i in found])
    for part, words in zip(new, spelt, strict=True):
        if len(words) == 1:
            memory.put(part, *encoded[words[0]])
        else:
            memory.put(part, " ".join([encoded[w][0] for w in words]), " ".join([encoded[w][1] for w in words]))
    ids, decoded = memory.ids, memory.decoded
    for pieces in cut:
        joined = " ".join(map(ids.__getitem__, pieces))
        yield joined.count(" ") + 1 if pieces else 0, joined, " ".join(map(decoded.__getitem__, pieces))


def _encode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ids, decoded = [], [], []
            for first, last, _, _ in texts.slices(batch["text"]):
                for n, i, text in encode_texts(batch["text"].slice(first, last - first).to_pylist(), path):
                    counts.append(n)
                    ids.append(np.fromstring(i, np.int32, sep=" "))
                    decoded.append(text)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids, pa.list_(pa.int32())),
                 pa.array(decoded, pa.string())], names=["doc_id", "n_tokens", "ids", "decoded"])
    return run


def _digest(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ids, decoded = [], [], []
            for first, last, _, _ in texts.slices(batch["text"]):
                for n, i, text in encode_texts(batch["text"].slice(first, last - first).to_pylist(), path):
                    counts.append(n)
                    ids.append(hashlib.sha256(i.encode()).hexdigest())
                    decoded.append(hashlib.sha256(text.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids), pa.array(decoded)],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return run


def encode_documents(documents: DataFrame, vocabulary_path: str,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``n_tokens``, ``ids`` (array) and ``decoded``.

    ``decoded`` spells the tokens as the vocabulary does, with end marks.  A
    null text is empty and has no tokens.  Rows are independent: repeated rows
    get equal results and a null id is passed on.
    """
    rows = texts.text_rows(documents, id_col, text_col)
    return rows.mapInArrow(_encode(vocabulary_path), "doc_id long, n_tokens long, ids array<int>, decoded string")


def encoding_digests(documents: DataFrame, vocabulary_path: str,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As :func:`encode_documents`, with SHA-256 digests of ids and decoded text for comparing two runs.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids
    joined by one blank) and ``decoded_sha256``.
    """
    rows = texts.text_rows(documents, id_col, text_col)
    return rows.mapInArrow(_digest(vocabulary_path),
                           "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
