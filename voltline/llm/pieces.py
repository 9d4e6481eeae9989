"""Splits text into the pieces that a word-level BPE vocabulary encodes one by one.

A piece's tokens don't depend on its surroundings, so a task encodes every
distinct piece once and keeps the result.  The vocabulary is a file of the
``tokenizers`` library whose steps are NFC, lower case and a split by pattern.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import chain, count, groupby, islice

import numpy as np
import regex
from tokenizers import Tokenizer

#: Words whose tokens a task remembers; then it starts afresh.
REMEMBERED = 200_000

WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACE = regex.compile(f"[{WHITE}]+").split
#: White space to Python's own split only.
SEPARATOR = regex.compile(r"[\x1c-\x1f]").search
#: Beyond the Latin letters, Unicode versions differ: the library itself splits such words.
BEYOND_LATIN = regex.compile(r"[^\x00-\u024f]").search


@lru_cache(maxsize=2)
def read_vocabulary(path: str) -> dict:
    with open(path, encoding="utf-8") as f:
        return json.load(f)


class Splitter:
    """Text to pieces, as the vocabulary's file lays down."""

    def __init__(self, vocabulary: dict):
        steps = vocabulary["normalizer"]["normalizers"]
        split = vocabulary["pre_tokenizer"]["pretokenizers"][0]
        if [s["type"] for s in steps] != ["NFC", "Replace", "Lowercase"] or split["type"] != "Split":
            raise ValueError("only vocabularies with NFC, lower case and a split pattern are read")
        pattern = split["pattern"]["Regex"].replace(r"[^\s", f"[^{WHITE}")
        self.pieces = regex.compile(f"{pattern}|\n", regex.V0).findall
        self.special = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
        found = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.parts = regex.compile(f"({found})").split if found else lambda text: [text]
        steps_only = vocabulary | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}
        self.library = Tokenizer.from_str(json.dumps(steps_only))

    def __call__(self, text: str) -> list[str]:
        """The pieces, line feeds among them where all is Latin.  Special tokens are
        pieces of their own, found before anything else."""
        plain = self.by_library if BEYOND_LATIN(text) else self.latin
        if len(parts := self.parts(text)) == 1:
            return plain(text)
        return [piece for part in parts for piece in ([part] if part in self.special else plain(part))]

    def latin(self, text: str) -> list[str]:
        return self.pieces(text.lower())

    def by_library(self, text: str) -> list[str]:
        text = self.library.normalizer.normalize_str(text)
        return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]


def gather(ids: np.ndarray, ends: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen lists of a flat array one after the other, and their offsets."""
    first, count = ends[chosen], ends[chosen + 1] - ends[chosen]
    until = np.append(0, np.cumsum(count))
    return ids[np.repeat(first - until[:-1], count) + np.arange(until[-1])], until


class Lists:
    """Lists of token ids in one flat array, each worked out once for its name."""

    def __init__(self, make: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.make, self.number = make, defaultdict(count().__next__)
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def add(self, ids: np.ndarray, ends: np.ndarray) -> None:
        self.ends = np.append(self.ends, self.ends[-1] + ends[1:])
        self.ids = np.concatenate([self.ids, ids]).astype(np.int32)

    def __call__(self, names: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The names' ids in one array, and the names' offsets in it."""
        chosen = np.fromiter(map(self.number.__getitem__, names), np.int64)  # numbers new names
        if new := len(self.number) - len(self.ends) + 1:
            self.add(*self.make([*islice(reversed(self.number), new)][::-1]))
        return gather(self.ids, self.ends, chosen)


class PieceTokens:
    """Token ids of texts, with ``encode`` for pieces not met before.

    No piece crosses white space, so that whole words with their punctuation are
    remembered as well.  ``encode`` gives the ids of all pieces in one array, and
    the pieces' offsets in it.
    """

    def __init__(self, vocabulary: dict,
                 encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 remembered: int = REMEMBERED):
        self.split, self.encode, self.remembered = Splitter(vocabulary), encode, remembered
        self.forget()

    def forget(self) -> None:
        self.words, self.pieces = Lists(self.learn), Lists(self.encode)
        known = {"\n": [], **{name: [i] for name, i in self.split.special.items()}}
        for name in known:
            self.pieces.number[name]
        self.pieces.add(np.array(sum(known.values(), []), np.int32),
                        np.cumsum([0, *map(len, known.values())]))

    def learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Latin words are split as one text, a line each."""
        text = "\n".join([*words, ""])
        if not BEYOND_LATIN(text):
            pieces = self.split(text)
        else:
            pieces = []
            for beyond, some in groupby(words, lambda word: BEYOND_LATIN(word) is not None):
                if beyond:
                    for word in some:
                        pieces += [*self.split(word), "\n"]
                else:
                    pieces += self.split("\n".join([*some, ""]))
        ids, ends = self.pieces(pieces)
        lines = np.fromiter(map("\n".__eq__, pieces), bool, len(pieces))
        return ids, np.append(0, ends[1:][lines])

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and the texts' offsets in it."""
        texts = [SPACE(text) if SEPARATOR(text) else text.split() for text in texts]
        if len(self.words.number) > self.remembered:
            self.forget()
        ids, ends = self.words(chain.from_iterable(texts))
        return ids, ends[np.cumsum([0, *map(len, texts)])]
