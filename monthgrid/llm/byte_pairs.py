"""Byte-pair vocabularies: which tokens may follow each other, and exact encoding.

Byte-pair encoding of a text is the one sequence of tokens in which every two
neighbours, taken alone, would be encoded as just these two tokens.  So a text
can be encoded by looking tokens up and checking neighbours, without merging.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable
from typing import Any

import ahocorasick
import regex

#: How byte-level vocabularies split a text before encoding.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(PATTERN)

#: A word with the white space before it, up to a comma or full stop.  No match of PATTERN goes beyond one.
SEGMENT = re.compile(r"[ \t\n\r]*(?:[A-Za-z]+(?=[.,])|[^ \t\n\r]+)|[ \t\n\r]+")
#: Rarer characters that some definition calls white space; SEGMENT isn't used with them.
OTHER_SPACE = re.compile(r"[\x0b\x0c\x1c-\x1f\x85\xa0 ᠎ -‏    ⁠　﻿]")


def segments(text: str) -> list[str]:
    """Cut a text where encoding starts afresh whatever came before."""
    return SEGMENT.findall(text) if not OTHER_SPACE.search(text) else [text]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or else in the one that TOKENIZER_DIR names in this process."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Memo(dict):
    """Results of ``compute`` by argument; starts anew at ``limit`` entries, which bounds its memory."""

    def __init__(self, compute: Callable[[Any], Any], limit: int = 300_000, longest: int = 64) -> None:
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, key: Any) -> Any:
        value = self.compute(key)
        if not isinstance(key, str) or len(key) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


class BytePairs:
    """A vocabulary's tokens by rank, the order in which merges are tried.

    ``merge(a, b)`` gives the rank of the token that the neighbours ``a`` and
    ``b`` merge into, or None; ``halves[t]`` the two tokens that ``t`` is merged
    from, None for a single byte.
    """

    def __init__(self, tokens: list[bytes], halves: list[tuple[int, int] | None], merge: Callable[[int, int], int | None]) -> None:
        self.tokens, self.halves, self.merge = tokens, halves, merge
        self.ranks = {t: i for i, t in enumerate(tokens)}
        self.fit = Memo(self._fit, limit=200_000)

    @classmethod
    def from_merges(cls, path: str) -> BytePairs:
        """Read the merge list of a tokenizer's JSON file."""
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        own = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as the character of that number
        moved = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in own)}  # the others, from 256 on
        byte = {chr(moved.get(b, b)): b for b in range(256)}
        tokens, halves = [bytes([b]) for b in range(256)], [None] * 256
        ranks = {t: i for i, t in enumerate(tokens)}
        merges = {}
        for pair in model["merges"]:
            a, b = (bytes(byte[c] for c in part) for part in (pair.split(" ") if isinstance(pair, str) else pair))
            merges[ranks[a], ranks[b]] = ranks[a + b] = len(tokens)
            halves.append((ranks[a], ranks[b]))
            tokens.append(a + b)
        return cls(tokens, halves, lambda a, b: merges.get((a, b)))

    @classmethod
    def from_ranks(cls, path: str) -> BytePairs:
        """Read a file of base64 tokens and their ranks; any neighbours that together form a token merge."""
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        tokens = sorted(ranks, key=ranks.__getitem__)
        if [ranks[t] for t in tokens] != list(range(len(tokens))):
            raise ValueError(f"{path}: ranks have gaps")
        halves = []
        for rank, token in enumerate(tokens):
            parts = [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 2:
                best, at = min((ranks.get(parts[i] + parts[i + 1], rank), i) for i in range(len(parts) - 1))
                if best >= rank:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            # A token that merging can't reach has no halves; only a piece equal to it gets it.
            halves.append(tuple(ranks[p] for p in parts) if len(parts) == 2 else None)
        return cls(tokens, halves, lambda a, b: ranks.get(tokens[a] + tokens[b]))

    def reachable(self, rank: int) -> bool:
        return self.halves[rank] is not None or len(self.tokens[rank]) == 1

    def _fit(self, pair: tuple[int, int]) -> bool:
        """Whether two tokens stay as they are side by side.

        Undoes merges from the latest to the earliest.  The tokens don't fit if
        those at the border would have merged before the merge last undone;
        of equal merges the left one comes first.
        """
        a, b = pair
        before = len(self.tokens)
        while True:
            joined = self.merge(a, b)
            if joined is not None and joined < before:
                return False
            left, right = self.halves[a], self.halves[b]
            if left and (a > b or not right):
                before, a = a, left[1]
            elif right:
                before, b = b + 1, right[0]
            else:
                return True


class Encoder:
    """Encodes pieces exactly, in time linear in their length."""

    def __init__(self, pairs: BytePairs) -> None:
        self.pairs = pairs
        usable = {t: i for t, i in pairs.ranks.items() if pairs.reachable(i)}
        self.matches = ahocorasick.Automaton()
        for token, rank in usable.items():
            self.matches.add_word(token.decode("latin-1"), (rank, len(token)))
        self.matches.make_automaton()
        #: For each token, the longest shorter one that it begins with.
        self.shorter = [next((usable[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in usable), None) for t in pairs.tokens]

    def encode(self, piece: bytes) -> list[int]:
        """Token ranks of one match of the split pattern."""
        whole = self.pairs.ranks.get(piece)
        if whole is not None:
            return [whole]
        longest = [0] * len(piece)
        for end, (rank, size) in self.matches.iter(piece.decode("latin-1")):
            longest[end - size + 1] = rank  # later matches from the same start are longer
        tokens, fit = self.pairs.tokens, self.pairs.fit
        found: list[int] = []
        dead = set()  # offsets from which the rest can't be encoded
        at, token = 0, longest[0] if piece else None
        while at < len(piece):
            end = at + len(tokens[token])
            if end not in dead and (not found or fit[found[-1], token]):
                found.append(token)
                at, token = end, longest[end] if end < len(piece) else None
                continue
            token = self.shorter[token]
            while token is None:
                dead.add(at)
                token = found.pop()
                at -= len(tokens[token])
                token = self.shorter[token]
        return found
