"""Token counts by a transducer that reads bytes and puts out counts.

The tokenizer is compiled into a deterministic transducer.  Its state is what
encoding still has to know of the bytes read: the longest ending that may grow
into a token, and the last token and the count at each offset in it.  An arc
carries how much a byte changes the count.  Arcs are compiled when first used.

Texts are counted in chunks.  Where a word ends the transducer is back in its
first state, so a chunk comes down to a count between an open head and an open
tail; joining two such summaries is associative.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthgrid.llm.byte_pairs import OTHER_SPACE, SPLIT, BytePairs, Memo, segments, vocabulary_path
from monthgrid.llm.corpus import slices, text_of

#: Characters in a chunk.
CHUNK = 1 << 16
BLANK = " \t\n\r"
#: Stands for no change of the count in an arc.
ZERO = 1 << 15
#: Where a word has ended and white space begins.
WORD_END = re.compile(r"(?<=[^ \t\n\r])(?=[ \t\n\r])")


class Transducer:
    """Counts the tokens of a piece, byte by byte."""

    def __init__(self, pairs: BytePairs, limit: int = 150_000) -> None:
        self.pairs, self.limit = pairs, limit
        self.heads = {t[:n] for t in pairs.tokens for n in range(1, len(t))} | {b""}
        self._restart()

    def _restart(self) -> None:
        """Forget all states but the first; this bounds the memory."""
        self.states = [(b"", (None,), (0,))]
        self.numbers = {self.states[0]: 0}
        #: Next state and change of the count by state and byte, each packed into one number.
        self.arcs: dict[int, int] = {}

    def count(self, piece: bytes) -> int:
        if len(self.states) > self.limit:
            self._restart()
        state = total = 0
        arcs = self.arcs
        for byte in piece:
            arc = arcs.get(state << 8 | byte)
            if arc is None:
                after, more = self._compile(state, byte)
                arc = arcs[state << 8 | byte] = after << 16 | more + ZERO
            state = arc >> 16
            total += arc & 0xFFFF
        return total - ZERO * len(piece)

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """The arc for ``byte``: next state, change of the count.

        ``last[k]`` and ``counts[k]`` are the last token and the count, relative
        to now, ``k`` bytes ago.  Exactly one token ends here and fits what is
        before it.
        """
        tail, last, counts = self.states[state]
        tail += bytes([byte])
        for back in range(len(tail)):
            token = self.pairs.ranks.get(tail[len(tail) - 1 - back :])
            if token is not None and (last[back] is None or self.pairs.fit[last[back], token]):
                break
        else:
            raise AssertionError("a single byte is always a token")
        more = counts[back] + 1
        keep = next(n for n in range(len(tail), -1, -1) if tail[len(tail) - n :] in self.heads)
        key = (tail[len(tail) - keep :], (token, *last[:keep]), (0, *(c - more for c in counts[:keep])))
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
        return self.numbers[key], more


class Summary(NamedTuple):
    """A chunk: text up to its first word end, tokens from there to the last one, text after it.

    ``tokens`` is None, and ``tail`` empty, if no word ends in the chunk.
    """

    head: str
    tokens: int | None
    tail: str


class Counter:
    """Counts the tokens of texts."""

    def __init__(self, path: str) -> None:
        transducer = Transducer(BytePairs.from_merges(path))

        def count(word: str) -> int:
            pieces = SPLIT.findall(word)
            return transducer.count(word.encode()) if len(pieces) == 1 else sum(map(self.words.__getitem__, pieces))

        self.words = Memo(count)
        with open(path, encoding="utf-8") as file:
            self.special = [t["content"] for t in json.load(file)["added_tokens"] if t["special"]]

    def plain(self, text: str) -> int:
        return sum(map(self.words.__getitem__, segments(text)))

    def summary(self, chunk: str) -> Summary:
        first = WORD_END.search(chunk)
        if not first:
            return Summary(chunk, None, "")
        last = len(chunk[: max(map(chunk.rfind, BLANK)) + 1].rstrip(BLANK))
        return Summary(chunk[: first.start()], self.plain(chunk[first.start() : last]), chunk[last:])

    def join(self, a: Summary, b: Summary) -> Summary:
        """The summary of two neighbouring chunks."""
        if a.tokens is None:
            return Summary(a.head + b.head, b.tokens, b.tail)
        if b.tokens is None:
            return Summary(a.head, a.tokens, a.tail + b.head)
        return Summary(a.head, a.tokens + self.plain(a.tail + b.head) + b.tokens, b.tail)

    def count(self, text: str) -> int:
        """Tokens of a text; special tokens written out in it count as one each."""
        for special in self.special:
            if special in text:
                parts = text.split(special)
                return sum(map(self.count, parts)) + len(parts) - 1
        if len(text) <= CHUNK or OTHER_SPACE.search(text):
            return self.plain(text)
        whole = reduce(self.join, (self.summary(text[i : i + CHUNK]) for i in range(0, len(text), CHUNK)))
        return self.plain(whole.head) + (whole.tokens or 0) + self.plain(whole.tail)


@lru_cache(1)
def _counter(path: str) -> Counter:
    return Counter(path)


def count_tokens(docs: DataFrame, limit: int = 512, vocabulary: str = "byte_bpe_50k.json", folder: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over ``limit`` tokens.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each row
    of ``docs``, repeated ones too; a null text has no tokens.  ``vocabulary`` is
    a byte-level BPE file of the tokenizers library in ``folder``, by default
    the folder that TOKENIZER_DIR names on each machine.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    counted = rows.mapInArrow(partial(_count, vocabulary, folder), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def _count(vocabulary: str, folder: str | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counter = _counter(vocabulary_path(vocabulary, folder))
    for batch in slices(batches):
        text = batch.column("text")
        tokens = pa.array(map(counter.count, text.to_pylist()), pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pc.binary_length(text).cast(pa.int64()), tokens], ["doc_id", "n_bytes", "n_tokens"])
