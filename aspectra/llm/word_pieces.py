"""What both byte-pair operators share: the vocabulary and the words of a text.

The vocabulary file is a public tokenizer's JSON with merges over words that
carry an end mark.  Its normalizer works within white-space separated parts,
so a part is normalized and cut into words once and then looked up.
"""

from __future__ import annotations

import json
from functools import lru_cache

import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

_CONTROLS = regex.compile("[\x1c-\x1f]").search
_WHITE_SPACE = regex.compile(r"[\p{White_Space}]+").split

#: Parts remembered per Python worker; beyond it the memory starts anew.
REMEMBERED = 600_000


class Vocabulary:
    """Token ids, merge ranks, added tokens and the rules that cut text into words."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        self.ids: dict[str, int] = model["model"]["vocab"]
        self.end_mark: str = model["model"]["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["model"]["merges"]]
        self.merges = [(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in merges]
        self.added: dict[str, int] = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.tokens: dict[int, str] = {i: t for t, i in [*self.ids.items(), *self.added.items()]}
        rules = {**model, "model": {**model["model"], "vocab": {}, "merges": []}, "added_tokens": [], "post_processor": None}
        self._normalize = Tokenizer.from_str(json.dumps(rules)).normalizer.normalize_str
        splits = [p["pattern"]["Regex"] for p in model["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self._find = regex.compile(splits[0]).findall
        self._special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added))) + ")")
        self._marker = next(iter(self.added))[:2]
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self._as_bytes = lambda word: byte_level.pre_tokenize_str(word)[0][0]
        self._letters: dict[str, str] = {}

    def byte_letters(self, word: str) -> str:
        """A word spelt with one printable letter per UTF-8 byte, as the vocabulary spells it."""
        if word.isascii() and word.isprintable():
            return word
        letters = self._letters
        for c in set(word) - letters.keys():
            letters[c] = self._as_bytes(c)
        return "".join([letters[c] for c in word])

    def _with_added(self, part: str) -> list[str | int]:
        found: list[str | int] = []
        for piece in self._special.split(part):
            if piece in self.added:
                found.append(self.added[piece])
            elif piece:
                found += map(self.byte_letters, self._find(self._normalize(piece)))
        return found

    def words(self, parts: list[str]) -> list[list[str | int]]:
        """The words of each part of text in order; an added token stands as its id.

        ASCII parts only need lower case; the others are normalized together.
        """
        lower = [part.lower() if part.isascii() else None for part in parts]
        others = [k for k, part in enumerate(lower) if part is None]
        if others:
            for k, part in zip(others, self._normalize(" ".join([parts[k] for k in others])).split(" "), strict=True):
                lower[k] = part
        spell, find = self.byte_letters, self._find
        return [[spell(low)] if low.isalpha() else self._with_added(part) if self._marker in part
                else [spell(w) for w in find(low)] for part, low in zip(parts, lower, strict=True)]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, read once per Python worker."""
    return Vocabulary(path)


def parts(text: str) -> list[str]:
    """Cut a text at white space; words never cross it.

    ``str.split`` also cuts at four control characters that are no white space
    to the vocabulary's rules; a text that holds one is cut by pattern.
    """
    if _CONTROLS(text):
        return [part for part in _WHITE_SPACE(text) if part]
    return text.split()
